"""Transfers that netting loses through stray white space or letter case in their legs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import flows, pairing
from ledgerflow.operators.joins import join_keys
from ledgerflow.plans import landing
from ledgerflow.plans.leg_jobs import account_map, load_legs
from ledgerflow.schemas import LEG_FIELDS

WHITE_SPACE = " \t\r\n"
# Fields whose ASCII letters count as upper case; portfolios keep theirs, as the map tells them apart.
CASELESS = ["transfer_id", "product_id", "side"]
PAIR = ["transfer_id", "product_id"]


def cleaned(field: str) -> Column:
    """A leg field without white space at its ends, letter case evened out where it carries no meaning."""
    text = F.btrim(F.col(field), F.lit(WHITE_SPACE))
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase) if field in CASELESS else text


def clean_legs(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs with every field cleaned; a portfolio that the map knows as delivered stays as it is."""
    known = pairing.resolve_accounts(legs, accounts)
    fields = {f: cleaned(f) for f in LEG_FIELDS}
    fields["portfolio"] = F.when(F.col("account").isNotNull(), F.col("portfolio")).otherwise(fields["portfolio"])
    return known.withColumns(fields).drop("account")


def lost_transfers(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers that pair only once their legs are cleaned: transfer_id, product_id, acc_from, acc_to, quantity.

    Both accounts have to be known and differ. A transfer that already pairs as delivered, with both
    accounts known, isn't lost.
    """
    def pairs(some: DataFrame) -> DataFrame:
        found = pairing.pair_legs(pairing.resolve_accounts(landing.valid_legs(some), accounts)).drop("side_count")
        return found.where(F.col("acc_from").isNotNull() & F.col("acc_to").isNotNull())

    netted = pairs(legs).select(*[cleaned(k).alias(k) for k in PAIR])
    return join_keys(flows.drop_self_transfers(pairs(clean_legs(legs, accounts))), netted, PAIR, "left_anti")


def recover_lost_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lost transfers of the leg table."""
    return lost_transfers(load_legs(spark, data_dir), account_map(spark, data_dir))

"""Jobs over the leg table (transfer_legs) and the map documents (account_map_docs).

Pairs for netting are formed from landed legs (valid records, repeats once), accounts from
the effective map of valid documents, and pair_legs ordered by arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import EPS, LEG_SUM, RECONCILE_TOL
from ledgerflow.functions.amounts import amount_literal, as_decimals, is_beyond, total
from ledgerflow.operators import flows, leg_reports, pairing, positions, quality
from ledgerflow.operators.cycles import cancel_cycles
from ledgerflow.operators.joins import join_keys
from ledgerflow.operators.map_history import ownership_periods
from ledgerflow.operators.materialize import materialize
from ledgerflow.operators.ordering import numbered
from ledgerflow.plans import landing
from ledgerflow.plans.netting import compress, compress_within, netted_edges
from ledgerflow.session import output_dir
from ledgerflow.sources import map_docs
from ledgerflow.sources.tables import read_account_map_docs, read_transfer_legs, table_path


BEFORE_AFTER = ["before", "after", "difference"]


def load_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transfer_legs(spark, table_path(data_dir, "transfer_legs"))


def load_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_account_map_docs(spark, table_path(data_dir, "account_map_docs"))


def account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effective portfolio-to-account map of the valid documents."""
    return map_docs.effective_map(load_docs(spark, data_dir))


# ---------------------------------------------------------------- map documents

def json_account_map_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per portfolio: the account of its last entry among valid documents."""
    return account_map(spark, data_dir)


def validate_account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each map document breaks."""
    return map_docs.validate_account_map(load_docs(spark, data_dir))


def account_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios that valid documents map to more than one account."""
    return map_docs.account_map_conflicts(load_docs(spark, data_dir))


def account_map_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which account each portfolio belonged to, from when until when."""
    return ownership_periods(map_docs.valid_entries(load_docs(spark, data_dir)))


def map_document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: validity, entries, distinct keys and entries overridden later."""
    return map_docs.map_document_summary(load_docs(spark, data_dir))


# ---------------------------------------------------------------- leg quality

def validate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each leg record breaks."""
    return quality.validate_legs(load_legs(spark, data_dir))


def leg_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation failures per field and rule."""
    return quality.leg_violation_summary(load_legs(spark, data_dir))


def duplicate_leg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg records present more than once."""
    return leg_reports.duplicate_leg_report(load_legs(spark, data_dir))


def split_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose legs arrived in different files."""
    return leg_reports.split_transfer_report(load_legs(spark, data_dir))


def transfer_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose legs disagree on the product."""
    return leg_reports.transfer_product_conflicts(load_legs(spark, data_dir))


def leg_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each leg file."""
    return leg_reports.leg_file_summary(load_legs(spark, data_dir))


def land_leg_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land valid leg records typed and quarantine the rest; returns the landed table."""
    target = target or output_dir(spark, "landed_leg_records")
    return landing.land_leg_records(spark, load_legs(spark, data_dir), target)


# ---------------------------------------------------------------- pairing

def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg row with its portfolio's account, null when unmapped."""
    return pairing.resolve_accounts(load_legs(spark, data_dir), account_map(spark, data_dir))


def pair_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leg rows paired per (transfer_id, product_id)."""
    return pairing.pair_legs(resolve_accounts(spark, data_dir))


def pair_legs_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict pairing per transfer_id with its status."""
    return pairing.pair_legs_strict(resolve_accounts(spark, data_dir)).drop("legs")


def pairing_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and legs per strict pairing status."""
    return pairing.pairing_status_summary(pairing.pair_legs_strict(resolve_accounts(spark, data_dir)))


def landed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of landed legs (valid records) with accounts of the effective map.

    Pairs of all valid rows equal pairs of the records kept once, as copies are identical.
    """
    valid = landing.valid_legs(load_legs(spark, data_dir))
    return pairing.pair_legs(pairing.resolve_accounts(valid, account_map(spark, data_dir)))


def unmapped_portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios of landed legs that no valid map document resolves."""
    landed = landing.landed_legs(load_legs(spark, data_dir))
    return leg_reports.unmapped_portfolio_report(landed, account_map(spark, data_dir))


def dropped_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pairs that netting drops without notice."""
    return leg_reports.dropped_transfers(landed_pairs(spark, data_dir))


# ---------------------------------------------------------------- netting from legs

def positions_from_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position of each account in each product implied by the landed pairs."""
    pairs = pairing.as_transfers(landed_pairs(spark, data_dir))
    return as_decimals(positions.net_positions(pairs), LEG_SUM, "net_balance")


def bilateral_obligations_from_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account owes each other per product after bilateral netting of landed pairs."""
    pairs = pairing.as_transfers(landed_pairs(spark, data_dir))
    return as_decimals(flows.net_bilateral(pairs), LEG_SUM, "quantity")


def settle_leg_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Net the landed pairs with cycle cancellation and write the instructions as a table.

    The result replaces any earlier table at target and is returned as written; invalid legs
    and the rules they break are written beside it, to target with "_quarantine" added.
    """
    target = (target or output_dir(spark, "settled_leg_table")).rstrip("/")
    landing.quarantined_legs(load_legs(spark, data_dir)).write.mode("overwrite").parquet(f"{target}_quarantine")
    netted = as_decimals(compress(pairing.as_transfers(landed_pairs(spark, data_dir))), LEG_SUM, "quantity")
    netted.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def position_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every account's position before and after settling the landed pairs, as a sorted report.

    Lines are numbered by product and account and written in that order: the files at target, taken
    in order of their names, hold them in sequence. An earlier report at target is replaced. moved
    marks accounts whose position changed by more than 1e-8, as routes with a negative total or with
    one unknown end cause.
    """
    target = target or output_dir(spark, "position_report")
    pairs = materialize(pairing.as_transfers(landed_pairs(spark, data_dir)), "pairs")
    both = positions.positions_before_after(pairs, compress(pairs))
    lines = numbered(positions.in_report_order(both), "line")
    moved = is_beyond("difference", str(RECONCILE_TOL))
    report = as_decimals(lines.select("line", *positions.POSITION, *BEFORE_AFTER, moved.alias("moved")), LEG_SUM, *BEFORE_AFTER)
    report.orderBy("line").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


ROUTE_AMOUNTS = {"route_total": "total", "route_netted": "netted", "route_settled": "settled"}


def trace_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed pair with what netting did to its route.

    The outcome is the first that applies: missing_end and self (never netted), dropped (the route's
    total is no more than dust), offset (by opposite transfers), cancelled (by cycles) or settled.
    All pairs of a route share its outcome and its amounts.
    """
    pairs = materialize(landed_pairs(spark, data_dir), "pairs")
    totals = flows.route_totals(pairs)
    netted = netted_edges(pairs)
    stages = {"total": totals, "netted": netted, "settled": cancel_cycles(netted)}
    tagged = [df.select(*flows.ROUTE, "quantity", F.lit(name).alias("stage")) for name, df in stages.items()]
    routes = reduce(DataFrame.unionByName, tagged).groupBy(*flows.ROUTE).agg(
        *[total(F.when(F.col("stage") == stage, F.col("quantity"))).alias(name) for name, stage in ROUTE_AMOUNTS.items()])
    traced = join_keys(pairs, routes, flows.ROUTE, "left")
    nothing = amount_literal(0)
    outcome = (F.when(F.col("acc_from").isNull() | F.col("acc_to").isNull(), "missing_end")
               .when(F.col("acc_from") == F.col("acc_to"), "self")
               .when(F.col("route_total") <= amount_literal(EPS), "dropped")
               .when(F.col("route_netted") == nothing, "offset")
               .when(F.col("route_settled") == nothing, "cancelled").otherwise("settled"))
    return as_decimals(traced.select("transfer_id", *flows.ROUTE, "quantity", outcome.alias("outcome"), *ROUTE_AMOUNTS), LEG_SUM, *ROUTE_AMOUNTS)


def settle_each_file(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Net each leg file on its own; files with any invalid record produce nothing.

    Writes two tables under target, replacing earlier ones: transfers, which is returned, and
    rejected, the refused files with their numbers of violations and invalid records.

    Files and products are combined into one netting key, so all files are netted in the
    same distributed plan, not one job per file. Copies of a record never change a pair,
    so rows are not deduplicated first.
    """
    target = target or output_dir(spark, "settled_files")
    legs = load_legs(spark, data_dir)
    rejected_files(spark, data_dir).write.mode("overwrite").parquet(f"{target}/rejected")
    bad_files = spark.read.parquet(f"{target}/rejected").select("source_file")
    accepted = landing.valid_legs(legs.join(bad_files, "source_file", "left_anti"))
    resolved = pairing.resolve_accounts(accepted, account_map(spark, data_dir))
    pairs = pairing.pair_legs(resolved, order_cols=("leg_order",), within=("source_file",))
    as_decimals(compress_within(pairs, ["source_file"]), LEG_SUM, "quantity").write.mode("overwrite").parquet(f"{target}/transfers")
    return spark.read.parquet(f"{target}/transfers")


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg files refused as batches, with their number of violations and invalid records."""
    return (quality.invalid_records(load_legs(spark, data_dir)).groupBy("source_file")
            .agg(F.sum(F.size("violations")).cast("bigint").alias("violations"),
                 F.count(F.lit(1)).cast("bigint").alias("invalid_records")))


def account_map_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """All map documents merged into a map table, empty at first, latest entry winning."""
    from ledgerflow.plans.map_table import merge_documents
    from ledgerflow.session import new_run_dir
    return merge_documents(spark, load_docs(spark, data_dir), table or new_run_dir(spark, "account_map"))

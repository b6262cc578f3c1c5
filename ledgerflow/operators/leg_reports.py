"""Data-quality reports over the leg table: copies, split and conflicting transfers, files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.quality import RECORD, leg_violations
from ledgerflow.schemas import TRANSFER_LEGS


def duplicate_leg_report(legs: DataFrame) -> DataFrame:
    """Records present in two or more rows, and whether those rows are equal in every column."""
    everything = F.struct(*[F.col(f.name) for f in TRANSFER_LEGS.fields])
    return (legs.groupBy(*RECORD)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(everything).alias("_versions"))
            .filter(F.col("copies") >= 2)
            .select(*RECORD, "copies", (F.col("_versions") == 1).alias("identical")))


def split_transfer_report(legs: DataFrame) -> DataFrame:
    """Transfers whose legs came in two or more files, and how late the last one came."""
    g = (legs.filter(F.col("transfer_id").isNotNull()).groupBy("transfer_id")
         .agg(F.count_distinct("source_file").alias("files"),
              F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
         .filter(F.col("files") >= 2))
    lag = F.floor((F.unix_micros("last_received") - F.unix_micros("first_received")) / F.lit(1_000_000))
    return g.select("transfer_id", F.col("files").cast("bigint"), "first_received", "last_received",
                    lag.cast("bigint").alias("lag_seconds"))


def transfer_product_conflicts(legs: DataFrame) -> DataFrame:
    """Transfers whose legs name two or more products (null counting as one)."""
    g = (legs.filter(F.col("transfer_id").isNotNull()).groupBy("transfer_id")
         .agg(F.array_sort(F.collect_set("product_id")).alias("products"),
              F.bool_or(F.col("product_id").isNull()).alias("has_null"),
              F.count(F.lit(1)).alias("legs")))
    return g.filter(F.size("products") + F.col("has_null").cast("int") >= 2).select(
        "transfer_id", "products", "has_null", F.col("legs").cast("bigint"))


def leg_file_summary(legs: DataFrame) -> DataFrame:
    """Per leg file: first arrival, rows, records, invalid records, transfers and products."""
    invalid = F.when(F.size(leg_violations(legs)) > 0, F.col("leg_order"))
    return (legs.groupBy("source_file")
            .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("leg_order").alias("records"), F.count_distinct(invalid).alias("invalid_records"),
                 F.count_distinct("transfer_id").alias("transfers"), F.count_distinct("product_id").alias("products"))
            .select("source_file", "received_at", *[F.col(c).cast("bigint") for c in
                                                    ("rows", "records", "invalid_records", "transfers", "products")]))


def unmapped_portfolio_report(landed: DataFrame, account_map: DataFrame) -> DataFrame:
    """Portfolios of landed legs that no map key equals, with their legs, transfers and dates."""
    keys = account_map.select(F.col("portfolio").alias("_key"))
    unmapped = landed.join(keys, landed["portfolio"] == keys["_key"], "left_anti")
    return (unmapped.groupBy("portfolio")
            .agg(F.count(F.lit(1)).cast("bigint").alias("legs"), F.count_distinct("transfer_id").cast("bigint").alias("transfers"),
                 F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))


def dropped_transfers(pairs: DataFrame) -> DataFrame:
    """Pairs that netting drops silently: an end is missing or both ends share an account."""
    reason = (F.when(F.col("acc_from").isNull(), F.lit("null_from"))
              .when(F.col("acc_to").isNull(), F.lit("null_to"))
              .when(F.col("acc_from") == F.col("acc_to"), F.lit("self")))
    return (pairs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("transfer_id", "product_id", "reason", "acc_from", "acc_to", "quantity"))

"""From legs to transfers: resolve accounts through the map and pair SELL with BUY legs.

Pairing is one aggregate per transfer key. Ordered picks (the first SELL, the first
BUY, the first leg) use min_by over an ordering struct, which aggregates partially on
the map side, so even a hot key such as a null transfer id never gathers its legs in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import BUY, SELL
from ledgerflow.functions.quantities import is_numeric_text, text_quantity, text_value
from ledgerflow.operators.quality import distinct_records


def resolve_accounts(legs: DataFrame, account_map: DataFrame) -> DataFrame:
    """Every leg with the account its portfolio maps to, null when unmapped; no row added or lost.

    account_map has one row per portfolio. The join lets adaptive execution broadcast the
    map when its measured size is small and split partitions of hot portfolios otherwise.
    """
    m = account_map.select(F.col("portfolio").alias("_portfolio"), "account")
    return legs.join(m, legs["portfolio"] == m["_portfolio"], "left").drop("_portfolio")


def pair_legs(resolved: DataFrame, order_cols=("received_at", "source_file", "leg_order"), within=(), more=()) -> DataFrame:
    """One transfer per (transfer_id, product_id): first SELL account to first BUY account.

    within names further key columns, such as a file, whose legs are only paired with each other;
    more has further aggregates over the legs of a transfer.

    quantity is the first leg's, whatever its side; side_count counts distinct sides with
    null as one value (a set of side texts per key, bounded by the distinct side values,
    avoids the row expansion of a distinct count). Nothing is rejected.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    quantity = text_quantity("quantity") if dict(resolved.dtypes)["quantity"] == "string" else F.col("quantity")
    return (resolved.groupBy(*within, "transfer_id", "product_id")
            .agg((F.size(F.collect_set("side")) + F.max(F.col("side").isNull().cast("int"))).cast("bigint").alias("side_count"),
                 F.min_by("account", F.when(F.col("side") == SELL, order)).alias("acc_from"),
                 F.min_by("account", F.when(F.col("side") == BUY, order)).alias("acc_to"),
                 F.min_by(quantity, order).alias("quantity"), *more))


STATUSES = ["leg_count", "sides", "quantity_mismatch", "unmapped", "ok"]


def strict_aggregates() -> list:
    """Per-transfer aggregates that decide strict pairing; all merge incrementally.

    Equal quantities are tested as min == max of the text values, which streaming
    aggregation supports as well as batch.
    """
    is_sell = F.col("side") == SELL
    is_buy = F.col("side") == BUY
    value = text_value("quantity")
    return [
        F.count(F.lit(1)).alias("legs"),
        F.count_if(is_sell).alias("sells"),
        F.count_if(is_buy).alias("buys"),
        F.count_if(~F.coalesce(is_numeric_text("quantity"), F.lit(False))).alias("not_numeric"),
        F.min(value).alias("low_value"),
        F.max(value).alias("high_value"),
        F.count_if(F.col("account").isNull()).alias("unmapped"),
        F.min_by("product_id", F.when(is_sell, F.lit(0))).alias("sell_product"),
        F.min_by("account", F.when(is_sell, F.lit(0))).alias("sell_account"),
        F.min_by(text_quantity("quantity"), F.when(is_sell, F.lit(0))).alias("sell_quantity"),
        F.min_by("account", F.when(is_buy, F.lit(0))).alias("buy_account"),
    ]


def strict_status(aggregated: DataFrame) -> DataFrame:
    """Status and transfer fields from strict_aggregates, one row per transfer_id."""
    sides_ok = (F.col("sells") == 1) & (F.col("buys") == 1)
    status = (F.when(F.col("legs") != 2, F.lit("leg_count"))
              .when(~sides_ok, F.lit("sides"))
              .when((F.col("not_numeric") > 0) | (F.col("low_value") != F.col("high_value")), F.lit("quantity_mismatch"))
              .when(F.col("unmapped") > 0, F.lit("unmapped"))
              .otherwise(F.lit("ok")))
    ok_sides = (F.col("legs") == 2) & sides_ok
    return aggregated.select(
        "transfer_id", status.alias("status"),
        F.when(ok_sides, F.col("sell_product")).alias("product_id"),
        F.when(ok_sides, F.col("sell_account")).alias("acc_from"),
        F.when(ok_sides, F.col("buy_account")).alias("acc_to"),
        F.when(ok_sides, F.col("sell_quantity")).alias("quantity"),
        F.col("legs").cast("bigint").alias("legs"))


def pair_legs_strict(resolved: DataFrame) -> DataFrame:
    """One row per transfer_id with the first failing check, or ok.

    Checks in order: exactly two legs; one exactly SELL and one exactly BUY; both quantity
    texts numeric and equal in value; both accounts mapped. Fields come from the SELL leg
    (acc_to from the BUY leg) once the sides check passes. Repeated records count once.
    """
    return strict_status(distinct_records(resolved).groupBy("transfer_id").agg(*strict_aggregates()))


def pairing_status_summary(strict: DataFrame) -> DataFrame:
    """Per status: transfers (the null id counts as one) and their legs."""
    return strict.groupBy("status").agg(F.count(F.lit(1)).alias("transfers"), F.sum("legs").cast("bigint").alias("legs"))


def as_transfers(pairs: DataFrame) -> DataFrame:
    """Pairs as transfers for netting: product_id, acc_from, acc_to, quantity."""
    return pairs.select("product_id", "acc_from", "acc_to", "quantity")

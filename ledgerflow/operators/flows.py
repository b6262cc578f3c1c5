"""Route-level netting: drop self transfers, merge parallel routes, offset opposite routes.

Every operator keys on product_id, so products never mix; a null product_id is grouped
as a product of its own. Quantities are summed as exact amounts, and callers round to
double or to a decimal at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import EPS
from ledgerflow.functions.amounts import amount_literal, exact_quantity, exceeds, minus, total
from ledgerflow.functions.pairs import high_account, low_account

ROUTE = ["product_id", "acc_from", "acc_to"]


def drop_self_transfers(transfers: DataFrame) -> DataFrame:
    """Keep transfers whose two accounts are both present and differ as exact text."""
    return transfers.filter(F.col("acc_from").isNotNull() & F.col("acc_to").isNotNull()
                            & (F.col("acc_from") != F.col("acc_to")))


def route_totals(transfers: DataFrame) -> DataFrame:
    """Exact total of every directed route, self and null-ended transfers excluded.

    Null and non-finite quantities count 0. Map-side partial sums keep a hot route cheap.
    """
    kept = drop_self_transfers(transfers)
    return (kept.select(*ROUTE, exact_quantity(kept).alias("quantity"))
            .groupBy(*ROUTE).agg(total("quantity").alias("quantity")))


def merge_parallel(transfers: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """One edge per directed route whose exact total exceeds eps.

    Negative totals are dropped, not reversed, which is what conservation checks catch.
    """
    return route_totals(transfers).filter(F.col("quantity") > amount_literal(eps))


def pair_totals(transfers: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per product and unordered account pair, the exact totals of both directions, fwd and rev.

    within names further columns, such as a day, whose values have totals of their own.

    fwd runs from the smaller account, acc_lo, to the larger, acc_hi. Both routes of a pair come
    from one aggregate, so netting needs one shuffle instead of two.
    """
    kept = drop_self_transfers(transfers)
    forward = F.col("acc_from") < F.col("acc_to")
    pairs = kept.select(*within, "product_id", low_account().alias("acc_lo"), high_account().alias("acc_hi"),
                        forward.alias("forward"), exact_quantity(kept).alias("q"))
    return (pairs.groupBy(*within, "product_id", "acc_lo", "acc_hi")
            .agg(total(F.when(F.col("forward"), F.col("q"))).alias("fwd"), total(F.when(~F.col("forward"), F.col("q"))).alias("rev")))


def net_pairs(pairs: DataFrame, eps: Decimal = EPS, more: tuple[str, ...] = ()) -> DataFrame:
    """The edge that each pair of totals leaves, if any.

    A direction whose total is at most eps counts 0, and the pair survives when the difference
    exceeds eps. more names further columns to keep.
    """
    limit, zero = amount_literal(eps), amount_literal(0)
    fwd, rev = [F.when(F.col(c) > limit, F.col(c)).otherwise(zero) for c in ("fwd", "rev")]
    flows = pairs.select(*more, "product_id", "acc_lo", "acc_hi", (fwd >= rev).alias("forward"),
                         F.greatest(fwd, rev).alias("larger"), F.least(fwd, rev).alias("smaller"))
    return flows.filter(exceeds("larger", "smaller", eps)).select(
        *more, "product_id",
        F.when(F.col("forward"), F.col("acc_lo")).otherwise(F.col("acc_hi")).alias("acc_from"),
        F.when(F.col("forward"), F.col("acc_hi")).otherwise(F.col("acc_lo")).alias("acc_to"),
        minus("larger", "smaller").alias("quantity"))


def net_bilateral(transfers: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """At most one edge per product and unordered account pair, in the larger flow's direction."""
    return net_pairs(pair_totals(transfers), eps)


def dropped_routes(transfers: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """Directed routes whose exact total is at most eps, with the reason they are dropped."""
    return (route_totals(transfers).filter(F.col("quantity") <= amount_literal(eps))
            .select(*ROUTE, F.col("quantity").alias("total"),
                    F.when(F.col("quantity.whole") < 0, F.lit("negative")).otherwise(F.lit("dust")).alias("reason")))

"""Account positions and the audit of a netting result.

A position is inflow minus outflow of one account in one product. Before/after audits
tag both transfer sets and aggregate them together, so the comparison is a single
shuffle on (product_id, account) rather than two aggregates and a full outer join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import EPS, MAGNITUDE_TOL, RECONCILE_TOL
from ledgerflow.functions.amounts import amount_literal, exact_quantity, exceeds, is_beyond, minus, signed_for_sum, size_of, total

POSITION = ["product_id", "account"]


def _entries(transfers: DataFrame) -> DataFrame:
    """Two rows per transfer: the sender's and the receiver's, with the exact amount and its direction.

    Null accounts carry no flow; the other end still counts. A self transfer counts on
    both sides.
    """
    sides = F.array(F.struct(F.col("acc_from").alias("account"), F.lit(False).alias("receives")),
                    F.struct(F.col("acc_to").alias("account"), F.lit(True).alias("receives")))
    exact = transfers.select("product_id", "acc_from", "acc_to", exact_quantity(transfers).alias("q"))
    return (exact.select("product_id", "q", F.inline(sides))
            .filter(F.col("account").isNotNull()))


def account_flows(transfers: DataFrame) -> DataFrame:
    """Gross exact inflow and outflow of every account that is an end of some transfer."""
    return (_entries(transfers).groupBy(*POSITION)
            .agg(total(F.when(F.col("receives"), F.col("q"))).alias("inflow"),
                 total(F.when(~F.col("receives"), F.col("q"))).alias("outflow")))


def positions(transfers: DataFrame) -> DataFrame:
    """Exact net position (inflow minus outflow) of every account; flat accounts included."""
    return account_flows(transfers).select(*POSITION, minus("inflow", "outflow").alias("net_balance"))


def net_positions(transfers: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """Net positions whose absolute value exceeds eps."""
    moved = exceeds("inflow", "outflow", eps) | exceeds("outflow", "inflow", eps)
    return account_flows(transfers).filter(moved).select(*POSITION, minus("inflow", "outflow").alias("net_balance"))


def active_accounts(transfers: DataFrame) -> DataFrame:
    """Distinct (product_id, account) pairs where the account sends or receives the product."""
    ends = F.array(F.col("acc_from"), F.col("acc_to"))
    return (transfers.select("product_id", F.explode(ends).alias("account"))
            .filter(F.col("account").isNotNull()).distinct())


def positions_before_after(before: DataFrame, after: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """Each account's net position in both transfer sets, 0 where it is flat or absent.

    One row per (product_id, account) whose position exceeds eps in either set;
    difference is before minus after.
    """
    def signed(df: DataFrame, is_before: bool) -> DataFrame:
        return _entries(df).select(*POSITION, F.lit(is_before).alias("is_before"),
                                   signed_for_sum("q", F.col("receives")).alias("q"))

    sums = (signed(before, True).unionByName(signed(after, False)).groupBy(*POSITION)
            .agg(total(F.when(F.col("is_before"), F.col("q"))).alias("before"),
                 total(F.when(~F.col("is_before"), F.col("q"))).alias("after")))
    held = sums.filter(is_beyond("before", eps) | is_beyond("after", eps)).select(
        *POSITION, *[F.when(is_beyond(c, eps), F.col(c)).otherwise(amount_literal(0)).alias(c) for c in ("before", "after")])
    return held.withColumn("difference", minus("before", "after"))


def reconcile_positions(before: DataFrame, after: DataFrame, tol: float = RECONCILE_TOL) -> DataFrame:
    """Accounts whose position moved by more than tol: before, after and |before - after|."""
    both = positions_before_after(before, after)
    return both.filter(is_beyond("difference", str(tol))).withColumn("difference", size_of("difference"))


def magnitude_check(before: DataFrame, after: DataFrame, tol: float = MAGNITUDE_TOL) -> DataFrame:
    """One row: summed absolute positions before and after, their gap, and whether it is within tol."""
    both = positions_before_after(before, after)
    totals = both.agg(total(size_of("before")).alias("magnitude_before"),
                      total(size_of("after")).alias("magnitude_after"))
    gap = size_of(minus("magnitude_before", "magnitude_after"))
    return totals.select("magnitude_before", "magnitude_after", gap.alias("difference"),
                         (gap <= amount_literal(str(tol))).alias("passed"))


def conservation_summary(before: DataFrame, after: DataFrame, reconcile_tol: float = RECONCILE_TOL,
                         magnitude_tol: float = MAGNITUDE_TOL) -> DataFrame:
    """One row deciding whether after keeps every position of before.

    mismatched_accounts counts accounts moved by more than reconcile_tol; passed also
    requires the summed absolute positions to agree within magnitude_tol. All from one
    aggregate over the before/after comparison.
    """
    both = positions_before_after(before, after)
    moved = is_beyond("difference", str(reconcile_tol))
    totals = both.agg(F.count_if(moved).alias("mismatched_accounts"),
                      total(size_of("before")).alias("magnitude_before"),
                      total(size_of("after")).alias("magnitude_after"))
    gap = size_of(minus("magnitude_before", "magnitude_after"))
    return totals.select(F.col("mismatched_accounts").cast("bigint").alias("mismatched_accounts"),
                         "magnitude_before", "magnitude_after",
                         ((F.col("mismatched_accounts") == 0) & (gap <= amount_literal(str(magnitude_tol)))).alias("passed"))


def in_report_order(df: DataFrame) -> DataFrame:
    """Positions or differences sorted by product, then account, for presentation only."""
    return df.orderBy("product_id", "account")


class ConservationError(ValueError):
    """Raised when a netting result does not keep every account position."""


def assert_conserved(summary_row) -> None:
    """Raise ConservationError unless a collected conservation_summary row passed."""
    if not summary_row["passed"]:
        raise ConservationError(
            f"netting does not keep positions: {summary_row['mismatched_accounts']} mismatched accounts, "
            f"magnitude {summary_row['magnitude_before']} before and {summary_row['magnitude_after']} after")

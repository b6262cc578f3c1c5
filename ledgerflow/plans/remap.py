"""Jobs on changes of the portfolio-to-account map over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import LEG_SUM, RECONCILE_TOL
from ledgerflow.functions.amounts import as_decimals, is_beyond
from ledgerflow.operators import pairing, positions
from ledgerflow.operators.map_history import accounts_at
from ledgerflow.operators.materialize import materialize
from ledgerflow.plans import landing
from ledgerflow.plans.leg_jobs import load_docs, load_legs
from ledgerflow.sources import map_docs


def position_corrections(legs: DataFrame, docs: DataFrame) -> DataFrame:
    """Positions that change when legs are booked under the latest map instead of that at their arrival.

    legs are valid legs. Both accounts of a leg travel together through one pairing; a leg whose
    portfolio no document had mapped yet was booked nowhere.
    """
    entries = materialize(map_docs.valid_entries(docs), "map-entries")
    latest = entries.groupBy("portfolio").agg(F.max_by("account", map_docs.entry_order()).alias("restated"))
    booked = accounts_at(legs, entries).withColumnRenamed("account", "booked")
    both = legs.join(booked, ["portfolio", "received_at"], "left").join(latest, "portfolio", "left")
    pairs = materialize(pairing.pair_legs(both.withColumn("account", F.struct("booked", "restated"))), "pairs")

    def under(which: str) -> DataFrame:
        return pairs.select("product_id", F.col(f"acc_from.{which}").alias("acc_from"), F.col(f"acc_to.{which}").alias("acc_to"), "quantity")

    moved = positions.positions_before_after(under("restated"), under("booked")).where(
        is_beyond("difference", str(RECONCILE_TOL)))
    return moved.select("product_id", "account", F.col("after").alias("booked"), F.col("before").alias("restated"),
                        F.col("difference").alias("correction"))


def restate_positions_after_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position corrections of landed legs after portfolios were mapped to other accounts."""
    corrections = position_corrections(landing.valid_legs(load_legs(spark, data_dir)), load_docs(spark, data_dir))
    return as_decimals(corrections, LEG_SUM, "booked", "restated", "correction")

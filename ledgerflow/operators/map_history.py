"""Accounts of portfolios over time: at given moments, and as unbroken periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import utc_date
from ledgerflow.operators.materialize import materialize


def accounts_at(times: DataFrame, entries: DataFrame) -> DataFrame:
    """The account of each (portfolio, received_at) of times: that of the last map entry until then.

    entries are those of valid map documents; one received at the same time counts already. A time
    before any entry has a null account. Returns every distinct pair once.

    Entries and times of a portfolio are put in order and the last account is carried forward,
    without a range join. That happens day by day, starting from the account at the day's begin, so
    that a portfolio used at every moment is split by days.
    """
    place = F.struct("doc_id", "entry")
    asked = times.select("portfolio", "received_at", F.lit(True).alias("asked"))
    moments = asked.unionByName(entries.select("portfolio", "received_at", "account", "doc_id", "entry"), allowMissingColumns=True).groupBy(
        "portfolio", "received_at").agg(F.bool_or("asked").alias("asked"), F.max_by("account", F.when(F.col("account").isNotNull(), place)).alias("account"))
    dated = moments.withColumn("day", utc_date("received_at"))
    days = dated.groupBy("portfolio", "day").agg(F.max_by("account", F.when(F.col("account").isNotNull(), F.col("received_at"))).alias("last"))
    earlier = Window.partitionBy("portfolio").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begins = days.select("portfolio", "day", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    until_now = Window.partitionBy("portfolio", "day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, 0)
    carried = dated.withColumn("account", F.last("account", ignorenulls=True).over(until_now)).where("asked")
    return carried.join(begins, ["portfolio", "day"]).select("portfolio", "received_at", F.coalesce("account", "before").alias("account"))


def ownership_periods(entries: DataFrame) -> DataFrame:
    """One row per portfolio and unbroken period with one account: portfolio, account, valid_from, valid_to.

    entries are those of valid map documents. Of entries received at the same time the last one
    counts, and one that repeats the current account begins no period. valid_to is null for the
    period that still runs. Each day of a portfolio is compared on its own, starting from the
    account at the end of its last day before, so that a portfolio mapped at every moment is split.
    """
    moments = materialize(entries.groupBy("portfolio", "received_at").agg(F.max_by("account", F.struct("doc_id", "entry")).alias("account"))
                          .withColumn("day", utc_date("received_at")), "map-moments")
    by_day = Window.partitionBy("portfolio").orderBy("day")
    in_day = Window.partitionBy("portfolio", "day").orderBy("received_at")
    ends = moments.groupBy("portfolio", "day").agg(F.max_by("account", "received_at").alias("last"))
    begins = ends.select("portfolio", "day", F.lag("last").over(by_day).alias("held"))
    held = F.coalesce(F.lag("account").over(in_day), "held")
    changes = moments.join(begins, ["portfolio", "day"]).withColumn("held", held).where(~F.col("held").eqNullSafe(F.col("account")))
    firsts = changes.groupBy("portfolio", "day").agg(F.min("received_at").alias("first"))
    later = firsts.select("portfolio", "day", F.lead("first").over(by_day).alias("later"))
    return changes.join(later, ["portfolio", "day"]).select(
        "portfolio", "account", F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_day), "later").alias("valid_to"))

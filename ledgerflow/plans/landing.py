"""Landing: validated, typed tables written next to a quarantine of what failed.

Each landing writes two Parquet tables under one target folder, replacing earlier
output, so running again on the same input leaves both unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import LEG_QUANTITY
from ledgerflow.functions.quantities import text_quantity
from ledgerflow.operators.quality import RECORD, distinct_records, invalid_records, leg_violations
from ledgerflow.schemas import LANDED_LEG_COLUMNS, TRANSFER_LEGS

# Partition values of the records table: landed legs and quarantined records.
LANDED = "landed"
QUARANTINED = "quarantined"
# The records table as stored; declared because a landing of no legs leaves no file to infer it from.
RECORDS = T.StructType([
    *TRANSFER_LEGS.fields,
    T.StructField("violations", T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in ("field", "rule", "value")]))),
    T.StructField("quantity_value", LEG_QUANTITY),
    T.StructField("outcome", T.StringType()),
])


def checked_records(legs: DataFrame) -> DataFrame:
    """Each record once, with the array of its violations."""
    return distinct_records(legs).withColumn("violations", leg_violations(legs))


def landed_legs(legs: DataFrame) -> DataFrame:
    """Records breaking no rule, text kept exactly, quantity as decimal(28,12) rounded half up."""
    return (checked_records(legs).filter(F.size("violations") == 0)
            .withColumn("quantity", text_quantity("quantity"))
            .select(*LANDED_LEG_COLUMNS))


def valid_legs(legs: DataFrame) -> DataFrame:
    """Rows of valid records typed like landed legs, repeated copies not removed.

    Repeated rows of a record are exact copies, so they never change which leg comes
    first in pairing; jobs that only pair legs use this and skip the shuffle that
    keeping each record once costs.
    """
    return (legs.filter(F.size(leg_violations(legs)) == 0)
            .withColumn("quantity", text_quantity("quantity"))
            .select(*LANDED_LEG_COLUMNS))


def quarantined_legs(legs: DataFrame) -> DataFrame:
    """Records breaking at least one rule, with their text and the rules they break."""
    return (invalid_records(legs)
            .select(*RECORD, "received_at", "transfer_id", "product_id", "portfolio", "side", "quantity",
                    F.col("violations")))


def land_leg_records(spark: SparkSession, legs: DataFrame, target: str) -> DataFrame:
    """Write the landed legs and the quarantine under target; return the landed table as written.

    Both outcomes are partitions of one records table written in a single pass, so the
    input is read and validated once and a rerun replaces both together.
    """
    checked = checked_records(legs)
    typed = (checked.withColumn("quantity_value", text_quantity("quantity"))
             .withColumn("outcome", F.when(F.size("violations") == 0, F.lit(LANDED)).otherwise(F.lit(QUARANTINED))))
    typed.write.mode("overwrite").partitionBy("outcome").parquet(f"{target}/records")
    return read_landed(spark, target)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed legs of an earlier land_leg_records run."""
    rows = spark.read.schema(RECORDS).parquet(f"{target}/records").filter(F.col("outcome") == LANDED)
    return rows.withColumn("quantity", F.col("quantity_value")).select(*LANDED_LEG_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined records of an earlier land_leg_records run, with their rules."""
    rows = spark.read.schema(RECORDS).parquet(f"{target}/records").filter(F.col("outcome") == QUARANTINED)
    return rows.select(*RECORD, "received_at", "transfer_id", "product_id", "portfolio", "side", "quantity",
                       "violations")

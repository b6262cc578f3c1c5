"""Validation rules for leg records, as arrays of violations computed row by row.

A record breaks present when a field is null, non_empty when it is the empty string,
side when a non-empty side is neither exactly BUY nor exactly SELL, and numeric when a
non-empty quantity is not a plain decimal number below 1e16 in size. Rules are built as
one array column per record, so validating needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import BUY, SELL
from ledgerflow.functions.quantities import is_numeric_text
from ledgerflow.schemas import LEG_FIELDS

RECORD = ["source_file", "leg_order"]


def _violation(field: str, rule: str, value: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"), value.alias("value"))


def field_violations(fields: dict[str, Column], side: str, quantity: str) -> Column:
    """Array of (field, rule, value) broken by one record.

    fields maps the reported field names to the columns holding their text; side and
    quantity name the fields the side and numeric rules apply to.
    """
    checks = []
    for name, col in fields.items():
        checks.append(F.when(col.isNull(), _violation(name, "present", F.lit(None).cast("string"))))
        checks.append(F.when(col == "", _violation(name, "non_empty", col)))
    side_col, qty_col = fields[side], fields[quantity]
    checks.append(F.when((side_col != "") & ~side_col.isin(BUY, SELL), _violation(side, "side", side_col)))
    checks.append(F.when((qty_col != "") & ~is_numeric_text(qty_col), _violation(quantity, "numeric", qty_col)))
    return F.array_compact(F.array(*checks))


def leg_violations(legs: DataFrame) -> Column:
    """The violation array of a row of the leg table."""
    return field_violations({f: F.col(f) for f in LEG_FIELDS}, side="side", quantity="quantity")


def distinct_records(legs: DataFrame) -> DataFrame:
    """One row per record (source_file, leg_order); repeated rows of a record are copies."""
    return legs.dropDuplicates(RECORD)


def invalid_records(legs: DataFrame) -> DataFrame:
    """Each record that breaks a rule once, with its violations.

    Copies of a record break the same rules, so valid rows go before repeats are looked for.
    """
    return distinct_records(legs.withColumn("violations", leg_violations(legs)).filter(F.size("violations") > 0))


def validate_legs(legs: DataFrame) -> DataFrame:
    """Every rule each record breaks: (source_file, leg_order, field, rule, value)."""
    return (invalid_records(legs).select(*RECORD, F.explode("violations").alias("v"))
            .select(*RECORD, "v.field", "v.rule", "v.value"))


def leg_violation_summary(legs: DataFrame) -> DataFrame:
    """Per field and rule: violating records, files among them, and the smallest offending value."""
    return (validate_legs(legs).groupBy("field", "rule")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source_file").alias("files"),
                 F.min("value").alias("example")))

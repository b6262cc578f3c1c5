"""Transfer instructions as XML: a Transfers root with one Transfer element per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Element names of an instruction, in output order, and the columns they hold.
INSTRUCTION_ELEMENTS = [
    ("ProductId", "product_id"),
    ("AccFrom", "acc_from"),
    ("AccTo", "acc_to"),
    ("Quantity", "quantity"),
    ("TransferId", "batch_id"),
]


# The instruction file of a batch without transfers.
EMPTY_DOCUMENT = "<Transfers>\n</Transfers>"


def write_instructions(df: DataFrame, path: str) -> None:
    """Write rows with batch_id as Transfers/Transfer XML at path, replacing earlier output.

    Decimal quantities are written as plain decimal text and doubles in their shortest
    round-trip form, so reading back gives the same value.
    """
    cols = [F.col(column).cast("string").alias(element) for element, column in INSTRUCTION_ELEMENTS]
    (df.select(cols).write.mode("overwrite").format("xml")
     .option("rootTag", "Transfers").option("rowTag", "Transfer").option("nullValue", "")
     .save(path))
    spark = df.sparkSession
    if read_instructions(spark, path).isEmpty():
        # Without rows the writer emits no root element; an empty batch is still a document.
        (spark.createDataFrame([(EMPTY_DOCUMENT,)], "value string").coalesce(1)
         .write.mode("overwrite").text(path))


def write_instruction_sets(df: DataFrame, path: str, key: str) -> None:
    """Write one XML document for each value of key, in folders key=value below path.

    The rows of one set have to fit in a task, as those of one delivered file do.
    """
    cols = [F.col(column).cast("string").alias(element) for element, column in INSTRUCTION_ELEMENTS]
    (df.repartition(key).select(key, *cols).write.format("xml").partitionBy(key)
     .option("rootTag", "Transfers").option("rowTag", "Transfer").option("nullValue", "").save(path))


def read_instructions(spark: SparkSession, path: str, quantity_type: str = "double") -> DataFrame:
    """Read written instructions back: one row per Transfer element, quantity as a number."""
    schema = T.StructType([T.StructField(element, T.StringType()) for element, _ in INSTRUCTION_ELEMENTS])
    raw = (spark.read.format("xml").schema(schema).option("rowTag", "Transfer")
           .option("ignoreSurroundingSpaces", "false").option("mode", "FAILFAST").load(path))
    return raw.select(*[(F.col(e).cast(quantity_type) if c == "quantity" else F.col(e)).alias(c)
                        for e, c in INSTRUCTION_ELEMENTS])

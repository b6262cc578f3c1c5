"""Declared schemas of the input tables and of the tables the jobs produce."""

from pyspark.sql import types as T

S = T.StringType()

# One row per Transfer record extracted from a leg file, text as delivered.
TRANSFER_LEGS = T.StructType([
    T.StructField("source_file", S),
    T.StructField("leg_order", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("transfer_id", S),
    T.StructField("product_id", S),
    T.StructField("portfolio", S),
    T.StructField("side", S),
    T.StructField("quantity", S),
])

# One row per delivered XML leg file.
LEG_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", S),
])

# One row per delivered JSON portfolio-to-account document.
ACCOUNT_MAP_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", S),
])

# Paired transfers between accounts.
TRANSFER_EDGES = T.StructType([
    T.StructField("product_id", S),
    T.StructField("acc_from", S),
    T.StructField("acc_to", S),
    T.StructField("quantity", T.DoubleType()),
])

# The four columns every netting operator reads and writes.
TRANSFER_COLUMNS = ["product_id", "acc_from", "acc_to", "quantity"]

# A typed leg, as landed from the leg table.
LANDED_LEG_COLUMNS = ["source_file", "leg_order", "received_at", "transfer_id", "product_id",
                      "portfolio", "side", "quantity"]

LEG_FIELDS = ["transfer_id", "product_id", "portfolio", "side", "quantity"]

__all__ = ["TRANSFER_LEGS", "LEG_FILES", "ACCOUNT_MAP_DOCS", "TRANSFER_EDGES", "TRANSFER_COLUMNS",
           "LANDED_LEG_COLUMNS", "LEG_FIELDS"]

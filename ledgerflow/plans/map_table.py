"""A maintained portfolio-to-account map table, merged from delivered documents.

The table is Parquet partitioned by version; each merge appends the next version and
readers take the latest. Merging keeps, per portfolio, the entry latest in order of
(received_at, doc_id, position), so applying a document again changes nothing.
Documents breaking a rule are appended to a quarantine with their rules instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.joins import join_keys
from ledgerflow.sources import map_docs

MAP_COLUMNS = ["portfolio", "account", "doc_id", "updated_at"]
STORED = T.StructType([
    T.StructField("portfolio", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("entry", T.LongType()),
])
REFUSED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
    T.StructField("version", T.IntegerType()),
])


def _versions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/map")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table: str) -> int:
    df = _versions(spark, table)
    if df is None:
        return 0
    return df.agg(F.max("version")).first()[0] or 0


def read_map(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the map table (with each entry's position kept for merging)."""
    df = _versions(spark, table)
    if df is None:
        return spark.createDataFrame([], STORED)
    latest = current_version(spark, table)
    return df.filter(F.col("version") == latest).select(*[f.name for f in STORED.fields])


def merge_documents(spark: SparkSession, docs: DataFrame, table: str) -> DataFrame:
    """Merge documents into the map table at table; returns the new version's rows."""
    checked = map_docs.with_violations(map_docs.parsed(docs))
    version = current_version(spark, table) + 1
    refused = (checked.filter(F.size("violations") > 0)
               .select("doc_id", "path", "received_at", F.transform("violations", lambda v: v["rule"]).alias("rules"),
                       F.lit(version).alias("version")))
    (join_keys(refused.dropDuplicates(["doc_id"]), read_quarantine(spark, table), ["doc_id"], "left_anti")
     .write.mode("append").partitionBy("version").parquet(f"{table}/quarantine"))
    incoming = (checked.filter(F.size("violations") == 0)
                .select("doc_id", "received_at", F.explode("entries").alias("e"))
                .select("doc_id", "received_at", F.col("e.entry").alias("entry"),
                        F.col("e.key").alias("portfolio"), F.col("e.value").alias("account")))
    existing = read_map(spark, table).select(
        "doc_id", F.col("updated_at").alias("received_at"), "entry", "portfolio", "account")
    merged = map_docs.map_with_provenance(existing.unionByName(incoming))
    (merged.withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(f"{table}/map"))
    return read_map(spark, table).select(*MAP_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Every quarantined document once, with its rules and the version that first refused it."""
    try:
        return spark.read.schema(REFUSED).parquet(f"{table}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], REFUSED)

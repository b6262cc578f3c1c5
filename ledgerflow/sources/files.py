"""Leg files and map documents read straight from storage paths (files, folders or globs).

Each file becomes one row shaped like the delivered tables: an id, its path, its
modification time as the arrival time, and the whole text. Files are read by many
tasks at once; a single huge file is still one task, so large deliveries should arrive
as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import spread


def _whole_files(spark: SparkSession, path: str, id_name: str) -> DataFrame:
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"))
    return spread(raw.select(F.xxhash64("path", "received_at").alias(id_name), "path", "received_at", "body"))


def read_leg_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """XML leg files as (file_id, path, received_at, body)."""
    return _whole_files(spark, path, "file_id")


def read_map_doc_paths(spark: SparkSession, path: str) -> DataFrame:
    """JSON map documents as (doc_id, path, received_at, body)."""
    return _whole_files(spark, path, "doc_id")

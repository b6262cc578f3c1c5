"""Readers of the delivered tables, each with a declared schema.

Timestamps are stored without a zone and mean UTC; they are exposed as instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.times import utc_instant


def stored_schema(schema: T.StructType) -> T.StructType:
    """The schema as stored in Parquet: timestamps without a zone."""
    return T.StructType([
        T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in schema.fields])


def spread(df: DataFrame) -> DataFrame:
    """Spread a read over the cluster when its files give fewer splits than cores.

    A table stored as one unsplittable file (a single row group) is read by one task,
    which then also runs every operator up to the first shuffle. Below the default
    parallelism the rows are dealt round-robin to that many partitions; a table that
    already splits into enough partitions is left as read, so no shuffle is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Stored columns as the declared schema; zone-less timestamps become UTC instants."""
    return df.select([(utc_instant(F.col(f.name)) if isinstance(f.dataType, T.TimestampType)
                       else F.col(f.name).cast(f.dataType)).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spread(declared(spark.read.schema(stored_schema(schema)).parquet(path), schema))


def table_path(data_dir: str, name: str) -> str:
    """Location of a delivered table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transfer_legs(spark: SparkSession, path: str) -> DataFrame:
    """Leg records as delivered: one row per Transfer record of a leg file, text as is."""
    return _read(spark, path, schemas.TRANSFER_LEGS)


def read_leg_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered XML leg files, one row per delivery with the whole file text."""
    return _read(spark, path, schemas.LEG_FILES)


def read_account_map_docs(spark: SparkSession, path: str) -> DataFrame:
    """Delivered JSON portfolio-to-account documents, one row per document."""
    return _read(spark, path, schemas.ACCOUNT_MAP_DOCS)


def read_transfer_edges(spark: SparkSession, path: str) -> DataFrame:
    """Paired transfers between accounts: product_id, acc_from, acc_to, quantity (double).

    Fails when one of the four columns is missing; any other column is dropped.
    """
    df = spark.read.parquet(path)
    missing = [c for c in schemas.TRANSFER_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"transfer table {path} lacks required columns: {', '.join(missing)}")
    return spread(df.select(
        F.col("product_id").cast(T.StringType()).alias("product_id"),
        F.col("acc_from").cast(T.StringType()).alias("acc_from"),
        F.col("acc_to").cast(T.StringType()).alias("acc_to"),
        F.col("quantity").cast(T.DoubleType()).alias("quantity"),
    ))

"""Cutting lineage by writing a table to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerflow.session import checkpoint_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and return the written table.

    One pass computes and writes the rows (a reliable checkpoint computes them twice when
    nothing is cached), the result survives the loss of executors, and later reads are
    columnar with pruning. Every call writes to a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)

"""Cleans a corpus and packs it for training: one function a stage, each over all that came before.

Toxic documents go, one document of each group of near duplicates stays, documents that hold
benchmark passages go, private data is replaced by its kind, and the rest is packed into
sequences. Every stage's result is written to shared storage and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import decontamination, jobs, near_documents, packing, private_data, toxicity
from ledgerflow.operators.materialize import materialize
from ledgerflow.sources.tables import table_path


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns beside all others in one, so that no column of a stage's own can clash with them."""
    others = [docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("none"), *others).alias("other_columns"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again, in their order; used ones as the stage left them."""
    others = found.schema["other_columns"].dataType.names
    return found.select(*[(F.col(f"other_columns.c{i}") if f"c{i}" in others else F.col(c)).alias(c) for i, c in enumerate(docs.columns)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts at their language's threshold."""
    scored = toxicity.score_toxicity(_set_aside(docs, "doc_id", "text", "lang"), jobs.toxicity_model(docs, sf_dir))
    return _restored(scored.where(~F.col("toxic")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class whose five-word runs agree to 80 % or more."""
    return near_documents.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any stretch of 10 words of a benchmark item."""
    found = decontamination.contaminated_words(_set_aside(docs, "doc_id", "text"), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _restored(found.where(F.size("hits") == 0), docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind in brackets."""
    found = _restored(private_data.find_private_data(_set_aside(docs, "doc_id", "text"), redact=True), docs)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048."""
    return jobs.with_checksums(packing.pack_documents(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("private data", redact_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

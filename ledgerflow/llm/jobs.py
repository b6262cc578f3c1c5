"""The operators applied to the tables of a data folder, each as (spark, data_folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (decontamination, near_documents, near_vectors, packing, piece_codec, private_data, repeated_text,
                            token_counts, toxicity, url_filter, warc, whitening)
from ledgerflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed 1,024."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048, with a checksum for each piece."""
    return with_checksums(packing.pack_documents(_table(spark, data_dir, "documents"))).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids, which come last."""
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "token_ids")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and the rule that says so."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    index = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_records(index).drop("payload")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in stretches of 10 words of a benchmark item."""
    found = decontamination.contaminated_words(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                               _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document, or place, already has."""
    return repeated_text.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, and the groups that they form."""
    return near_vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def private_document_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document: counts by kind, and where they stand."""
    found = private_data.find_private_data(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    ruled = F.filter("private_spans", lambda s: s.by_rule)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(ruled, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.RULED), F.sha2(listed(ruled), 256).alias("base_sha256"),
                        listed(F.col("private_spans")).alias("spans"))


def _held_out() -> Column:
    """Documents whose labels are kept for measuring accuracy and never trained on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.TextConvolution:
    """A classifier trained on the labels that are not held out."""
    labels = _table(docs.sparkSession, data_dir, "labels").where(~_held_out())
    return toxicity.train_on_table(docs, labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out third of labels."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), toxicity_model(docs, data_dir))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), F.col("toxic").alias("toxic_for_language"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose five-word runs agree to 80 % or more, and the classes that they form."""
    return near_documents.near_duplicate_documents(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding projected on the eight directions in which all of them vary most, each with a variance of one."""
    grid = whitening.on_grid(_table(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(grid)
    whitened = whitening.whiten(grid, model)
    error = whitening.identity_error(whitened, len(model.eigenvalues))
    rows = whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       explained[F.col("place")].cast("double").alias("explained"), F.lit(error).alias("identity_error"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again, as counts and digests."""
    encoded = piece_codec.encode_texts(_table(spark, data_dir, "documents"))
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return piece_codec.decode_pieces(encoded).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))

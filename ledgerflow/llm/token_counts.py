"""Token counts of texts: lengths leave the Python workers, ids never do."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.token_units import ByteLevelCounter, row_slices, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024,
                 vocabulary: str = VOCABULARY, folder: str | None = None, batch_bytes: int = 1 << 20) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed limit.

    vocabulary is a byte-level BPE file of the tokenizers library in folder (default: the
    folder that TOKENIZER_DIR names on each worker). Texts are encoded whole, without added
    special tokens, in batches of about batch_bytes; long texts are cut only where no token
    can continue. One row per input row, repeated rows and
    null ids included; a null or empty text has 0 bytes and 0 tokens. Other input columns
    are dropped. No rows are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ByteLevelCounter(tokenizer_file(vocabulary, folder))
        for batch in batches:
            counts = []
            for start, end in row_slices(batch.column(1), batch_bytes):
                counts += counter.lengths(batch.column(1)[start:end].to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

"""Passages that repeat within or across documents, found by hashing lines and sentences.

Whole lines and the sentences within them are units, compared in lower case without punctuation
and spacing. The earliest occurrence of a unit, by document id and place, is the one to keep.
Every later occurrence of a whole line is removed. Later sentences within a line are removed where
they form a passage of enough words, so a short phrase that many documents use stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.words import words_of
from ledgerflow.operators.materialize import materialize

#: A run of signs that white space or the line's end may follow; it ends a sentence if it holds one of ENDS.
SIGNS = re.compile(r"[!-/:-@\[-`{-~…。！？]++(\s|$)?")
ENDS = frozenset(".!?…。！？")
UNITS = "doc {id}, row long, place int, last int, whole boolean, start long, end long, words int, digest long, digest2 long"


def sentences(line: str) -> list[tuple[int, int]]:
    """Start and end of each sentence of a line, with the signs and the white space that follow it."""
    cuts = [0, *(m.end() for m in SIGNS.finditer(line) if m[1] is not None and not ENDS.isdisjoint(m[0])), len(line)]
    return list(zip(cuts, cuts[1:]))


def text_units(text: str) -> list[tuple[int, int, bool, int, int, int, bytes]]:
    """(place, last, whole, start, end, number of words, 128-bit digest of the words) of each unit with a word.

    Sentences are numbered through the text; a unit covers those from place to last. A line of
    several sentences is a unit beside them, and whole tells lines from sentences within one.
    start and end are code points in the original text, end exclusive.
    """
    found, place, at = [], 0, 0

    def add(start: int, end: int, words: list[bytes], last: int, whole: bool) -> None:
        value = text[start:end]
        found.append((place, last, whole, start + len(value) - len(value.lstrip()), start + len(value.rstrip()), len(words),
                      xxhash.xxh3_128_digest(b" ".join(words))))

    for line in text.split("\n"):
        parts = [(at + s, at + e, words) for s, e in sentences(line) if (words := words_of(line[s:e]))]
        if parts:
            add(at, at + len(line), [w for part in parts for w in part[2]], place + len(parts) - 1, True)
        for part in parts:
            if len(parts) > 1:
                add(*part, place, False)
            place += 1
        at += len(line) + 1
    return found


def _units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))

    def batch_of(docs_here: list, starts: list, units: list, rows_here: list) -> pa.RecordBatch:
        counts = np.asarray(starts)
        digests = np.frombuffer(b"".join([u[-1] for u in units]), "<i8").reshape(-1, 2)
        repeat = np.repeat(np.arange(len(counts)), counts)
        column = lambda i, t: pa.array([u[i] for u in units], t)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs_here, id_type).take(pa.array(repeat)), pa.array(np.asarray(rows_here, np.int64)[repeat]),
             *map(column, range(6), (pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.int32())),
             pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_here, rows_here, counts, units = [], [], [], []
            for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = text_units(text.as_py() or "")
                docs_here.append(doc)
                rows_here.append(row)
                counts.append(len(found))
                units += found
                if len(units) > 50_000:
                    yield batch_of(docs_here, counts, units, rows_here)
                    docs_here, rows_here, counts, units = [], [], [], []
            if units:
                yield batch_of(docs_here, counts, units, rows_here)

    id_type = to_arrow_type(rows.schema["doc"].dataType)
    names = ["doc", "row", "place", "last", "whole", "start", "end", "words", "digest", "digest2"]
    return rows.mapInArrow(run, UNITS.format(id=rows.schema["doc"].dataType.simpleString()))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """Passages to remove: one row for each run of consecutive units that all occur earlier.

    Columns: the document's id, start and end of the passage (code points in the original
    text, end exclusive), n_words, and kept_id, the smallest id of a document in which a unit of
    the passage occurs first. Whole lines are passages at any length; sentences within a line
    only in runs of least_words words or more, adjoining lines included. "Earlier" is by
    document id, then by place; rows that share an id rank in the order in which they are
    read, and null ids come last.

    Every unit keeps one occurrence. Null and empty texts have no units, an empty table gives
    no rows, and other input columns are dropped.
    """
    units = materialize(_units(docs, id_col, text_col), "text-units")
    rank = F.struct(F.col("doc").isNull().alias("last"), F.col("doc").alias("doc"), F.col("row").alias("row"),
                    F.col("place").alias("place"))
    first = (units.groupBy("digest", "digest2").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "digest2", "first"))
    later = (units.join(first, ["digest", "digest2"])
             .where((F.col("first.row") != F.col("row")) | (F.col("first.place") != F.col("place")))
             .select("doc", "row", "place", "last", "whole", "start", "end", "words", F.col("first.doc").alias("kept_id")))
    # a line comes before its sentences, which then count for nothing more
    in_order = Window.partitionBy("row").orderBy("place", F.desc("last"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    inside = F.coalesce(F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("place"), F.lit(False))
    run = F.max("last").over(so_far) - F.sum("covers").over(so_far)
    runs = (later.withColumn("inside", inside)
            .withColumn("covers", F.when(F.col("inside"), 0).otherwise(F.col("last") - F.col("place") + 1))
            .withColumn("words", F.when(F.col("inside"), 0).otherwise(F.col("words")))
            .withColumn("run", run).withColumn("run_words", F.sum("words").over(Window.partitionBy("row", "run")))
            .where(F.col("whole") | F.col("inside") | (F.col("run_words") >= least_words)).withColumn("run", run))
    return (runs.groupBy("row", "run")
            .agg(F.first("doc").alias(id_col), F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("words").alias("n_words"), F.min("kept_id").alias("kept_id"))
            .select(id_col, "start", "end", "n_words", "kept_id"))


def without_passages(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """A text with the given (start, end) passages cut out."""
    if text is None or not spans:
        return text
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:start])
        at = max(at, end)
    return "".join([*kept, text[at:]])

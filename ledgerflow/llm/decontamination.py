"""Benchmark decontamination: documents that contain stretches of test items.

A window is a run of consecutive item words (items shorter than a window are one window).
Since a window must occur whole, any one of its words is a necessary prefix token; the
rarest in the corpus makes the fewest candidates. Documents meet windows only on that word,
the word's place in the window and the document's length bound where it could lie, and the
window's words are then compared one by one.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import words_of
from ledgerflow.operators.materialize import materialize


def _windows(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of all items: words joined by spaces, with the items that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                for i in range(max(len(words) - size, 0) + 1 if words else 0):
                    ids.append(item)
                    windows.append(b" ".join(words[i:i + size]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())], names=["item", "window"])

    rows = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item is not null")
    return rows.mapInArrow(run, "item string, window binary").distinct()


def word_frequencies(docs: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Number of documents with each word of a bounded vocabulary, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(shared.value.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.toLocalIterator()}


def _index(windows: list[tuple[bytes, list[str]]], frequency: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """Windows by their rarest word: (its place, words of the window, items)."""
    index = defaultdict(list)
    for window, items in windows:
        words = window.split(b" ")
        rarest = min(range(len(words)), key=lambda i: (frequency.get(words[i], 0), words[i], i))
        index[words[rarest]].append((rarest, words, items))
    return dict(index)


def find_windows(words: list[bytes], index: dict[bytes, list[tuple]]) -> tuple[set[int], set[str]]:
    """Places of all words inside an occurrence of a window, and the items that occur."""
    hit: set[int] = set()
    items: set[str] = set()
    if index.keys().isdisjoint(words):
        return hit, items
    for at, word in enumerate(words):
        for place, window, owners in index.get(word, ()):
            start = at - place
            if start >= 0 and words[start:start + len(window)] == window:
                hit.update(range(start, start + len(window)))
                items.update(owners)
    return hit, items


def contaminated_words(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = 10, max_windows: int = 200_000) -> DataFrame:
    """docs with three columns more: n_words, hits (places of words inside an occurring window,
    ascending) and items (ids of items with occurring windows, sorted as text).

    Words are runs of ASCII letters and digits and of other scripts' characters, compared in
    lower case. At most max_windows windows are held in memory and broadcast at a time; a
    larger benchmark is searched in several passes over the documents, each written out,
    with the same result. Nothing is shuffled but counts.

    Null and empty texts have no words and no hits; repeated rows are judged alike; items
    without words or id occur nowhere; with no items nothing is hit. The input may have other
    columns, but none called n_words, hits or items.
    """
    spark = docs.sparkSession
    taken = {"n_words", "hits", "items"} & set(docs.columns)
    if taken:
        raise ValueError(f"rename the input's columns {sorted(taken)}: results use these names")
    windows = materialize(_windows(items, item_col, item_text_col, window).groupBy("window")
                          .agg(F.sort_array(F.collect_set("item")).alias("items")), "item-windows")
    passes = max(1, -(-windows.count() // max_windows))
    nothing = F.array().cast("array<int>"), F.array().cast("array<string>")
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"), nothing[0].alias("hits"), nothing[1].alias("items"))
    for i in range(passes):
        part = [(bytes(r["window"]), list(r["items"]))
                for r in windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i).toLocalIterator()]
        vocabulary = frozenset(w for text, _ in part for w in text.split(b" "))
        index = _index(part, word_frequencies(docs, text_col, vocabulary) if part else {})
        found = _search(found, text_col, spark.sparkContext.broadcast(pickle.dumps(index)))
        if i + 1 < passes:
            found = materialize(found, "contaminated")
    return found


def _search(docs: DataFrame, text_col: str, stored) -> DataFrame:
    at = {name: i for i, name in enumerate(docs.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(stored.value)
        for batch in batches:
            counts, hits, items = [], batch.column(at["hits"]).to_pylist(), batch.column(at["items"]).to_pylist()
            for i, text in enumerate(batch.column(at[text_col])):
                words = words_of(text.as_py())
                counts.append(len(words))
                places, owners = find_windows(words, index)
                if places:
                    hits[i], items[i] = sorted(places.union(hits[i])), sorted(owners.union(items[i]))
            columns = dict(zip(docs_columns, batch.columns))
            columns |= {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())),
                        "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=docs_columns)

    docs_columns = docs.columns
    return docs.mapInArrow(run, docs.schema)

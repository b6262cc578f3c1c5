"""Documents that share most of their word runs: a Jaccard join over all pairs.

Texts with equal sets of five-word runs form one class and are joined once. For the others a
chosen-path search proposes groups: a run of it files each class under a few sampled tokens
of its set, splits buckets that stay large on two further tokens each, and compares small
buckets by brute force. A sampled token is the set's minimum under a random order, so two
sets share it with a probability equal to their similarity. Every run has tokens of its own, and
there are as many runs as find a pair at the threshold with the target probability even where
buckets are split to the end. Within each proposed group all pairs are then compared exactly, in
blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import LocalGroups, connected_components
from ledgerflow.llm.words import WordHashes, shingle_hashes, words_of
from ledgerflow.operators.materialize import materialize

SKETCH = "id {id}, row long, key1 long, key2 long, size int, tokens array<int>, shingles binary"


def search_runs(similarity: float, recall: float, start_tokens: int, splits: int) -> int:
    """How many independent runs propose a pair at the threshold with this probability.

    A run keeps the pair together if its sets share all start tokens and, at each split, at
    least one of two tokens.
    """
    once = similarity ** start_tokens * (1 - (1 - similarity) ** 2) ** splits
    return math.ceil(math.log(1 - recall) / math.log(1 - once))


def sampled_tokens(shingles: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """The smallest value of a set of 32-bit hashes under `count` random orders."""
    rng = np.random.default_rng(seed)
    factor, shift = rng.integers(0, 1 << 32, (2, count), np.uint32)
    factor |= np.uint32(1)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), 512):  # so few that the products stay in the processor's cache
        mixed = shingles[start:start + 512, None] * factor
        mixed += shift
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> np.uint32(13)
        np.minimum(least, mixed.min(0), out=least)
    return least.view(np.int32)


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, tokens: int) -> DataFrame:
    """Every document with a digest of its set, sampled tokens and the set itself."""
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                columns: list[list] = [[], [], [], [], []]
                for text in part.column(2):
                    shingles = np.unique((shingle_hashes(words_of(text.as_py()), hashes, words) >> np.uint64(32)).astype("<u4"))
                    packed = shingles.tobytes()
                    digest = np.frombuffer(xxhash.xxh3_128_digest(packed), "<i8").tolist() if packed else (None, None)
                    sampled = sampled_tokens(shingles, tokens) if packed else None
                    for column, value in zip(columns, (*digest, len(shingles), sampled, packed or None)):
                        column.append(value)
                types = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, columns, types)],
                                                 names=["id", "row", "key1", "key2", "size", "tokens", "shingles"])

    return rows.mapInArrow(run, SKETCH.format(id=rows.schema["id"].dataType.simpleString()))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Groups of rows that agree in the first `keys` columns, from a stream sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        values = np.stack([table.column(i).to_numpy() for i in range(keys)])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1]) if table.num_rows else rest
    if rest is not None and rest.num_rows:
        yield rest


def _by_group(df: DataFrame, keys: list[str], schema: str, function: Callable[[pa.Table], list[tuple]]) -> DataFrame:
    """function for each group of rows that agree in the keys; groups must fit one task."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in sorted_groups(batches, len(keys)):
            out += function(group)
            if len(out) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    others = [c for c in df.columns if c not in keys]
    return df.select(*keys, *others).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def bucket_links(nodes: np.ndarray, tokens: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Links that join all sets of a bucket which agree in at least this share of tokens.

    A set that has been linked is not compared again, so copies cost little; the links are a
    spanning forest of the similar sets.
    """
    found, rest = [], np.arange(len(nodes))
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = (tokens[rest] == tokens[at]).mean(1) >= share
            found += [(nodes[at], nodes[i]) for i in rest[near]]
            front += rest[near].tolist()
            rest = rest[~near]
    return found


def _proposed_links(sets: DataFrame, similarity: float, runs: int, start_tokens: int, splits: int, bucket_rows: int) -> DataFrame:
    """Candidate links (u, v) between sets (node, tokens); each run uses the next tokens."""
    orders = np.arange(runs * (start_tokens + 2 * splits)).reshape(runs, -1)
    token = lambda i: F.col("tokens")[int(i)]
    starts = F.array(*(F.xxhash64(F.lit(r), *map(token, order[:start_tokens])) for r, order in enumerate(orders)))
    filed = sets.select("node", F.posexplode(starts).alias("run", "path"))
    links = None
    for split in range(splits + 1):
        filed = materialize(filed, "paths")
        shared = filed.join(filed.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path")
        shared = materialize(shared, "shared-paths")
        small = shared.where(F.col("n") <= bucket_rows).select("path", "node").join(sets, "node")
        # four standard errors below the threshold at this number of tokens is never a near pair missed by chance
        share = similarity - 4 * math.sqrt(similarity * (1 - similarity) / orders.size)
        near = _by_group(small.select("path", "node", "tokens"), ["path"], "u long, v long", lambda g: bucket_links(
            g.column(1).to_numpy(), g.column(2).combine_chunks().flatten().to_numpy().reshape(g.num_rows, orders.size), share) if g.num_rows > 1 else [])
        links = near if links is None else links.union(near)
        large = shared.where(F.col("n") > bucket_rows)
        if large.isEmpty():
            return links
        if split < splits:
            pairs = F.array(*(F.array(*map(token, order[start_tokens + 2 * split:start_tokens + 2 * split + 2])) for order in orders))
            next_tokens = F.posexplode(pairs[F.col("run")]).alias("branch", "token")
            filed = (large.select("node", "run", "path").join(sets, "node").select("node", "run", "path", next_tokens)
                     .select("node", "run", F.xxhash64("path", "branch", "token").alias("path")))
    # buckets that no token splits are groups of copies: each set is linked to the first one
    heads = large.groupBy("path").agg(F.min("node").alias("v"))
    return links.union(large.join(heads, "path").select(F.col("node").alias("u"), "v").where("u != v"))


def exact_links(group: pa.Table, similarity: float) -> list[tuple]:
    """Compare all pairs of a block by their whole sets.

    Columns: group, block, left and right half of the block, node, copies, shingles. Returns
    (node, links, u, v) rows: link counts weighted by copies, then a star for each group.
    """
    a, b = group.column(1)[0].as_py(), group.column(2)[0].as_py()
    part, nodes, copies = (group.column(i).to_numpy() for i in (3, 4, 5))
    sets = [np.frombuffer(s, "<u4") for s in group.column(6).to_pylist()]
    if len(nodes) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = times[column] > 1  # what only one set has can't be shared
    number = np.cumsum(times > 1) - 1
    row, column = row[common], number[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 8_000_000 // len(sets))
    for start in range(0, int((times > 1).sum()), width):
        first, last = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[first:last], column[first:last] - start] = 1
        shared += has @ has.T
    # integers below 2**24 are exact in single precision; the comparison is made in doubles
    near = shared.astype(float) >= similarity / (1 + similarity) * (sizes[:, None] + sizes[None]) - 1e-9
    np.fill_diagonal(near, False)
    if a != b:
        near &= part[:, None] != part[None]
    groups = LocalGroups(len(nodes))
    for i in np.flatnonzero(near.any(1)).tolist():
        groups.link(i, np.flatnonzero(near[i]))
    items, heads = groups.edges()
    links = near @ copies
    return ([(int(nodes[i]), int(links[i]), None, None) for i in np.flatnonzero(links)]
            + [(None, None, int(nodes[i]), int(nodes[j])) for i, j in zip(items, heads)])


def near_duplicate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8,
                             recall: float = 0.999, start_tokens: int = 3, splits: int = 3, bucket_rows: int = 200,
                             block_rows: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """One row per document: class_id, n_links and kept.

    Two documents are linked when the Jaccard similarity of their sets of `words`-word runs is
    at least `similarity`; a shorter text is one run. n_links counts the other documents linked
    directly, copies included; class_id is the smallest document id that links lead to, and
    kept marks one document for each class. `recall` is the least chance that a search proposes
    a pair right at the threshold, large buckets included; closer pairs are surer, and proposed groups are compared in
    full.

    Documents without words (null, empty or punctuation only) link with nothing and are kept.
    Rows that repeat an id are documents of their own, of which at most one is kept; null ids
    come last in a class. Other input columns are dropped.
    """
    runs = search_runs(similarity, recall, start_tokens, splits)
    rows = materialize(_sketches(docs, id_col, text_col, words, runs * (start_tokens + 2 * splits)), "text-sketches")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
    classes = materialize(rows.where("key1 is not null").groupBy("key1", "key2").agg(F.min("row").alias("node"), F.count("*").alias("copies"), first),
                          "text-classes")
    sets = materialize(rows.select(F.col("row").alias("node"), "tokens").join(classes.select("node"), "node"), "sampled-tokens")
    proposed = connected_components(_proposed_links(sets, similarity, runs, start_tokens, splits, bucket_rows))
    found = materialize(_compared(rows, classes, proposed, similarity, block_rows, block_shingles), "text-links")
    groups = connected_components(found.where("u is not null").select("u", "v"))
    links = found.where("node is not null").groupBy("node").agg(F.sum("links").alias("links"))
    near = (classes.join(links, "node", "left").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
    heads = near.groupBy("component").agg(F.min("first").alias("head"))
    near = near.join(heads, "component").select("key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "head")
    out = rows.select("id", "row", "key1", "key2").join(near, ["key1", "key2"], "left")
    return out.select(F.col("id").alias(id_col), F.when(F.col("head").isNull(), F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      (F.col("head").isNull() | (F.col("head.row") == F.col("row"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """docs with one document of each class of near duplicates, all columns kept.

    Options are those of near_duplicate_documents. Of rows that agree in id and text one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    found = near_duplicate_documents(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", **options)
    found = materialize(found.where("key is not null").groupBy("key").agg(F.max("kept").alias("stays"), F.count("*").alias("times"), F.max("n_links").alias("n")),
                        "kept-texts")
    gone = found.where("not stays").select("key")
    rest = docs.join(gone, key.eqNullSafe(gone["key"]), "left_anti")
    repeated = found.where("stays and times > 1 and n > 0").select("key")
    if repeated.isEmpty():
        return rest
    once = rest.join(repeated, key.eqNullSafe(repeated["key"]), "left_anti")
    return once.union(rest.join(repeated, key.eqNullSafe(repeated["key"]), "left_semi").dropDuplicates([id_col, text_col]))


def _compared(rows: DataFrame, classes: DataFrame, proposed: DataFrame, similarity: float, block_rows: int, block_shingles: int) -> DataFrame:
    """Exact links within proposed groups, each pair of blocks of a group in one task."""
    members = (proposed.join(classes.select("node", "copies"), "node")
               .join(rows.select(F.col("row").alias("node"), "size", "shingles"), "node"))
    members = materialize(members, "compared-texts")
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / block_rows, F.sum("size") / block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    halves = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, own).alias("a"), F.greatest(o, own).alias("b")))
    dealt = members.join(sizes, "component").withColumn("pair", F.explode(halves)).select(
        "component", F.col("pair.a").cast("long").alias("a"), F.col("pair.b").cast("long").alias("b"), own.cast("long").alias("part"), "node", "copies", "shingles")
    return _by_group(dealt, ["component", "a", "b"], "node long, links long, u long, v long", lambda g: exact_links(g, similarity))

"""Near-duplicate embeddings by product quantisation with an exact check.

Vectors lie in coarse inverted lists. Members of a list are described by short codes of their
residuals, and a query's distance to all of them is estimated with table lookups. Both filters
use bounds instead of guesses: a query visits every list that could hold a vector within the
wanted distance, and a member is checked unless its code error rules it out. So every pair at
or above the wanted cosine is found, and exact cosines in double precision decide.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import LocalGroups, connected_components
from ledgerflow.operators.materialize import materialize

PLACED = "label long, list int, member boolean, node long, copies long, vector binary"
FOUND = "node long, links long, u long, v long"


def k_means(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """At most k centres of the rows of x; centres that lose all rows are dropped."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (np.square(centres).sum(1) - 2 * x @ centres.T).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantiser:
    """Coarse centres and, for each part of the residual, a codebook."""

    def __init__(self, sample: np.ndarray, lists: int, parts: int = 8, codes: int = 64):
        self.centres = k_means(sample, lists)
        residual = sample - self.centres[self.distances(sample).argmin(1)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        self.books = [k_means(residual[:, c], codes) for c in self.cuts]

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Squared distances of unit vectors to all centres."""
        return np.maximum(1 + np.square(self.centres).sum(1) - 2 * x @ self.centres.T, 0)

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list, and which lists can hold anything within `reach` of it.

        A vector that is nearer to another centre lies beyond the plane halfway between both
        centres, so a list counts if that plane is within reach.
        """
        d = self.distances(x)
        own = d.argmin(1)
        squares = np.square(self.centres).sum(1)
        # from products, which take no memory for each dimension; rounding can't make centres seem nearer than they are
        apart = np.sqrt(np.maximum(squares[own][:, None] + squares - 2 * self.centres[own] @ self.centres.T, 1e-14))
        return own, (d - d[np.arange(len(x)), own][:, None]) / (2 * apart) <= reach + 1e-6

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each coded residual is from the true one."""
        codes, error = [], np.zeros(len(residual))
        for cut, book in zip(self.cuts, self.books):
            d = np.square(residual[:, cut][:, None] - book[None]).sum(2)
            codes.append(d.argmin(1))
            error += d.min(1)
        return np.stack(codes, 1), np.sqrt(error)

    def tables(self, residual: np.ndarray) -> list[np.ndarray]:
        """For each part, squared distances from queries to all codes."""
        return [np.square(residual[:, cut][:, None] - book[None]).sum(2) for cut, book in zip(self.cuts, self.books)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1)[:, None]  # squares of very large or small components would leave the range
    return scaled / np.sqrt(np.square(scaled).sum(1))[:, None]


def search_list(quantiser: Quantiser, rows: pd.DataFrame, number: int, cosine: float) -> pd.DataFrame:
    """Links from the queries of one block to its members, as counts and a spanning star for each group."""
    vectors = np.frombuffer(b"".join(rows["vector"]), "<f8").reshape(len(rows), -1)
    unit, nodes, copies = _unit(vectors), rows["node"].to_numpy(), rows["copies"].to_numpy()
    members, queries = np.flatnonzero(rows["is_member"]), np.flatnonzero(rows["is_query"])
    residual = unit - quantiser.centres[number]
    codes, error = quantiser.encode(residual[members])
    reach = math.sqrt(2 - 2 * cosine) + error + 1e-6
    names, places = np.unique(nodes, return_inverse=True)
    groups, links = LocalGroups(len(names)), np.zeros(len(names), np.int64)
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        estimate = sum(t[:, codes[:, i]] for i, t in enumerate(quantiser.tables(residual[part])))
        for q, near in zip(part, estimate <= np.square(reach)):
            near = members[near]
            near = near[nodes[near] != nodes[q]]
            near = near[unit[near] @ unit[q] >= cosine] if len(near) else near
            if len(near):
                links[places[q]] += copies[near].sum()
                groups.link(places[q], places[near])
    items, heads = groups.edges()
    counted = np.flatnonzero(links)
    return pd.concat([pd.DataFrame({"node": names[counted], "links": links[counted], "u": None, "v": None}),
                      pd.DataFrame({"node": None, "links": None, "u": names[items], "v": names[heads]})]).astype("Int64")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = 0.98, list_rows: int = 2000, sample_rows: int = 20_000, block_rows: int = 4000) -> DataFrame:
    """One row per vector: n_links, component_id and kept.

    Vectors are linked when their labels are equal and their cosine is at least `cosine`.
    n_links counts the other vectors linked directly, component_id is the smallest id that
    links lead to, and kept marks the vector with that id. Equal vectors are searched once and
    count as many times as they occur.

    Centres and codebooks are fitted to at most sample_rows vectors; there is about one list
    for list_rows vectors of the commonest label, and every vector is indexed. Larger lists
    are searched in blocks of about block_rows members and queries.

    Null labels, and vectors that are null, empty, zero or hold a null or non-finite number,
    link with nothing: n_links is 0 and component_id their own id. Vectors of different
    lengths never link. Rows that repeat an id count as vectors of their own. Other input
    columns are dropped.
    """
    spark = vectors.sparkSession
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    usable = F.coalesce(finite & F.col(label_col).isNotNull(), F.lit(False))
    key = F.xxhash64(F.size(value), F.col(label_col)), F.xxhash64(value), F.xxhash64(F.lit(1), value)
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.when(usable, F.struct(*(k.alias(f"k{i}") for i, k in enumerate(key)))).alias("key"),
                                      F.monotonically_increasing_id().alias("row"), F.when(usable, value).alias("value")), "vectors")
    # k0 stands for the label and the vector's length: only equal ones are compared
    classes = materialize(rows.where("key is not null").groupBy("key").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first_id"), F.first("value").alias("value")), "vector-classes")
    labels = classes.groupBy(F.col("key.k0").alias("label"), F.size("value").alias("length")).agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in labels.groupBy("length").agg(F.max("n").alias("n")).collect()}
    links, edges = None, None
    for length, most in sorted(lengths.items()):
        own = classes.where(F.size("value") == length)
        found = materialize(_search(own, length, max(1, round(most / list_rows)), cosine, sample_rows, block_rows), "vector-links")
        links = found.where("node is not null").select("node", "links") if links is None else links.union(found.where("node is not null").select("node", "links"))
        pairs = found.where("u is not null").select("u", "v")
        edges = pairs if edges is None else edges.union(pairs)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    groups = connected_components(edges)
    near = (classes.select("key", "node", "copies", "first_id").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = near.groupBy("component").agg(F.min("first_id").alias("component_id"))
    near = near.join(smallest, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("id", "key").join(near, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      component.eqNullSafe(F.col("id")).alias("kept"))


def _search(classes: DataFrame, length: int, lists: int, cosine: float, sample_rows: int, block_rows: int) -> DataFrame:
    """Link counts and spanning edges between vectors of one length."""
    spark = classes.sparkSession
    sample = [r["value"] for r in classes.orderBy(F.xxhash64("key"), "key").limit(sample_rows).select("value").collect()]
    stored = spark.sparkContext.broadcast(pickle.dumps(Quantiser(_unit(np.array(sample, float)), lists)))
    reach = math.sqrt(2 - 2 * cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = pickle.loads(stored.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                vectors = part.column(3).flatten().to_numpy().reshape(part.num_rows, length)
                own, near = quantiser.probes(_unit(vectors), reach)
                row, number = np.nonzero(near | (np.arange(near.shape[1]) == own[:, None]))
                packed = pa.array([v.tobytes() for v in vectors], pa.binary())
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), pa.array(number.astype(np.int32)), pa.array(number == own[row]), part.column(1).take(at),
                     part.column(2).take(at), packed.take(at)], names=["label", "list", "member", "node", "copies", "vector"])

    placed = materialize(classes.select(F.col("key.k0").alias("label"), "node", "copies", "value").mapInArrow(place, PLACED), "vector-lists")
    sizes = placed.groupBy("label", "list").agg(F.ceil(F.count_if("member") / block_rows).cast("int").alias("member_blocks"),
                                                F.ceil(F.count("*") / block_rows).cast("int").alias("query_blocks"))
    # every query meets every member block of its list once
    blocks = placed.join(sizes.where("member_blocks > 0"), ["label", "list"])
    own_member, own_query = F.pmod(F.xxhash64("node"), F.col("member_blocks")).cast("int"), F.pmod(F.hash("node"), F.col("query_blocks"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_query = F.transform(every("member_blocks"), lambda m: F.struct(m.alias("m"), own_query.alias("q")))
    as_member = F.when(F.col("member"), F.transform(every("query_blocks"), lambda q: F.struct(own_member.alias("m"), q.alias("q")))).otherwise(
        F.array().cast("array<struct<m:int,q:int>>"))
    dealt = blocks.withColumn("block", F.explode(F.array_union(as_query, as_member))).select(
        "label", "list", "block", "node", "copies", "vector", (F.col("member") & (F.col("block.m") == own_member)).alias("is_member"),
        (F.col("block.q") == own_query).alias("is_query"))

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return search_list(pickle.loads(stored.value), rows, int(key[1]), cosine)

    return dealt.groupBy("label", "list", "block").applyInPandas(search, FOUND)

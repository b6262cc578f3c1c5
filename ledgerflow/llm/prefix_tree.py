"""The tree of shared beginnings of conversations, with what storing them once would save.

A node is a distinct sequence of first turns. Last turns that only one conversation has are taken
off at once. The rest of the tree is taken apart from its deepest level: conversations that end at
a level join the nodes left over from the level below, equal sequences become one node with its
totals, and their last turn is taken off for the next level. So nodes are found and summed up in
one pass, with one aggregate for each level.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.materialize import materialize
from ledgerflow.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string")
IDS_IN_PART = 1000


def _digest(content: Column) -> Column:
    """The first 16 bytes of the SHA-256 of some bytes."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, the digest of every beginning (path, the empty one first) and the words of every turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn"), _digest(content).alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    longer = lambda path, said: F.concat(path, F.array(_digest(F.concat(F.element_at(path, -1), said.digest))))
    return listed.select("conv_id", F.aggregate("said", F.array(F.lit(b"")), longer).alias("path"), F.col("said.words").alias("words"))


COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
LEVEL = "path array<binary>, words array<long>, conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _counts(*values: Column | int) -> list[Column]:
    return [(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(c) for c, v in zip(COUNTS, values)]


def _level(found: DataFrame) -> DataFrame:
    """Nodes of one depth from the conversations that end there and the nodes below them.

    No expression names the depth, so that all levels run the same generated code.
    """
    summed = found.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS])
    own = (F.col("n_convs") - 1) * F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0))
    return summed.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + own})


def _deepest_shared(paths: DataFrame) -> int:
    """The greatest depth at which two conversations still agree; 0 for a single one."""
    beginnings = paths.select(F.posexplode("path").alias("depth", "key")).groupBy("key").agg(F.max("depth").alias("depth"), F.count("*").alias("n"))
    return beginnings.where("n > 1").agg(F.max("depth")).first()[0] or 0


def _own_tails(paths: DataFrame, start: int) -> DataFrame:
    """Nodes below the depth start, where every conversation is on its own."""
    length = F.size("words")
    tails = paths.where(length > start).select("conv_id", "path", length.alias("length"), F.explode(F.sequence(F.lit(start + 1), length)).alias("depth"))
    return tails.select("conv_id", "depth", *_counts(1, F.col("depth") < F.col("length"), 1, 0), F.get("path", F.col("depth")).alias("key"),
                        F.get("path", F.col("depth") - 1).alias("above"))


def _end_digests(paths: DataFrame) -> DataFrame:
    """key of every node where conversations end, and the SHA-256 of their ids in order, with commas.

    Ids are first joined in parts of a bounded range each, since a node may hold the end of very
    many equal conversations. Its parts are then read in order and never held together.
    """
    part = F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_IN_PART))
    parts = paths.groupBy(F.element_at("path", -1).alias("key"), part.alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            keys, digests = [], []
            for k, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k == key:
                    state.update(b",")
                else:
                    if state:
                        keys.append(key)
                        digests.append(state.hexdigest())
                    key, state = k, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    return parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns of conversations, one row per node.

    turns has conv_id, turn, role and text; further columns are ignored. A conversation's turns
    are taken in the order of turn, null first; equal ones in an order that their role and text
    decide. Null roles and texts count as empty, repeated rows as turns of their own, and turns
    without a conv_id belong to no conversation. conversations may name more conv_ids, which have
    no turn. The turns of one conversation have to fit in a task (as digests, without their texts).

    conv_id is the smallest conversation that starts with the node's turns, parent_conv_id that of
    the node above (null at the root, which has depth 0 and no turn), n_convs the conversations that
    start with them, n_children the nodes right below, n_leaves the childless nodes at or below it.
    saved_tokens sums over the node and all below it what sharing saves: words of the last turn
    times the conversations beyond the first. ends_sha256 is the SHA-256 of the conv_ids that end
    there, ascending and with commas between. Without conversations there is no row.
    """
    spark = turns.sparkSession
    paths = materialize(_paths(turns, conversations), "conversation-paths")
    if paths.isEmpty():
        return spark.createDataFrame([], NODES)
    start = _deepest_shared(paths)
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/conversation-nodes-{uuid.uuid4().hex}"
    kept = paths.select("conv_id", F.slice("path", 1, start + 1).alias("path"), F.slice("words", 1, start).alias("words"),
                        (F.size("words") > start).cast("long").alias("longer"))
    kept.withColumn("level", F.size("words")).hint("rebalance", "level").write.partitionBy("level").parquet(f"{folder}/ends")
    below = None
    for depth in range(start, -1, -1):
        ends = spark.read.schema("conv_id long, path array<binary>, words array<long>, longer long, level int").parquet(f"{folder}/ends")
        found = ends.where(F.col("level") == depth).select("path", "words", "conv_id", *_counts(1, F.col("longer"), F.col("longer"), 0))
        if below is not None:
            shorter = [F.slice(c, F.lit(1), F.size(c) - 1).alias(c) for c in ("path", "words")]
            found = found.unionByName(below.select(*shorter, "conv_id", *_counts(F.col("n_convs"), 1, F.col("n_leaves"), F.col("saved_tokens"))))
        _level(found).write.parquet(f"{folder}/nodes/depth={depth}")
        below = spark.read.schema(LEVEL).parquet(f"{folder}/nodes/depth={depth}")
    shared = spark.read.schema(f"{LEVEL}, depth int").parquet(f"{folder}/nodes").select(
        "conv_id", "depth", *COUNTS, F.element_at("path", -1).alias("key"), F.try_element_at("path", F.lit(-2)).alias("above"))
    nodes = shared.unionByName(_own_tails(paths, start))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    none = F.sha2(F.lit(b""), 256)
    return nodes.join(parents, "above", "left").join(_end_digests(paths), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))

"""Short directed cycles of netted transfer graphs, and their cancellation.

After bilateral netting every product is a directed graph with at most one edge per
account pair. A cycle is written in travel direction from its smallest account (binary
string order) and cycles are visited in ascending (length, path) order. At its visit a
cycle whose smallest current quantity exceeds eps has that amount subtracted from all its
edges. Edges only shrink, so no new route or cycle appears, positions are unchanged and
no edge reverses.

Listing runs as self-joins under a degree ordering, rank = (degree, account): every
triangle is found once from its lowest-ranked account and every four-edge cycle once from
its highest-ranked one, so a clearing account that trades with everybody is never the
middle of a path and the work stays within m^1.5.

Cancellation has two strategies with identical results:
- grouped: one Arrow task per product drains its cycles in visit order; a product's
  group is bounded by its account pairs, not by the number of transfers;
- rounds: for products too large for one task, each round settles every cycle whose drain
  no longer depends on open earlier cycles. This is the parallel form of the sequential pass.
"""

from __future__ import annotations

import decimal
import uuid
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_GROUP_EDGE_LIMIT, DEFAULT_GROUP_PATH_LIMIT, DEFAULT_MAX_CYCLE, EPS
from ledgerflow.functions.amounts import AMOUNT, PART, WHOLE, amount, amount_literal, exact_quantity, minus, total
from ledgerflow.operators.joins import join_keys
from ledgerflow.operators.materialize import materialize
from ledgerflow.operators.ordering import numbered, ordinal_within
from ledgerflow.session import checkpoint_dir

EDGE = ["product_id", "acc_from", "acc_to"]
CYCLE = ["product_id", "path"]

# Output of the per-product drain: residual edges (kind "edge") and visited cycles (kind "cycle"),
# with the amount that is left or was drained.
DRAIN_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("acc_from", T.StringType()),
    T.StructField("acc_to", T.StringType()),
    T.StructField("path", T.ArrayType(T.StringType())),
    T.StructField("length", T.IntegerType()),
    T.StructField("visit", T.LongType()),
    T.StructField("whole", WHOLE),
    T.StructField("part", PART),
])
DRAINED = pa.schema([
    ("product_id", pa.string()), ("kind", pa.string()), ("acc_from", pa.string()), ("acc_to", pa.string()),
    ("path", pa.list_(pa.string())), ("length", pa.int32()), ("visit", pa.int64()),
    ("whole", pa.decimal128(WHOLE.precision, WHOLE.scale)), ("part", pa.decimal128(PART.precision, PART.scale)),
])


# ---------------------------------------------------------------- listing (self-joins)

def _rotate_to_smallest(seq, n: int):
    """Rotate an array column of n accounts so that it starts at its smallest account."""
    start = F.array_position(seq, F.array_min(seq))
    return F.transform(seq, lambda _x, i: F.element_at(seq, ((i + start - 1) % n + 1).cast("int")))


def _ranked_undirected(netted: DataFrame) -> DataFrame:
    """Each netted edge once as (u, v) with rank(u) < rank(v), rank = (degree, account).

    fwd tells whether the directed edge runs u -> v.
    """
    ends = netted.select("product_id", F.explode(F.array("acc_from", "acc_to")).alias("account"))
    degree = ends.groupBy("product_id", "account").agg(F.count(F.lit(1)).alias("degree"))
    deg_from = degree.select("product_id", F.col("account").alias("acc_from"), F.col("degree").alias("deg_from"))
    deg_to = degree.select("product_id", F.col("account").alias("acc_to"), F.col("degree").alias("deg_to"))
    e = join_keys(join_keys(netted, deg_from, ["product_id", "acc_from"]), deg_to, ["product_id", "acc_to"])
    from_first = F.struct("deg_from", "acc_from") < F.struct("deg_to", "acc_to")
    return e.select(
        "product_id",
        F.when(from_first, F.col("acc_from")).otherwise(F.col("acc_to")).alias("u"),
        F.when(from_first, F.col("acc_to")).otherwise(F.col("acc_from")).alias("v"),
        F.when(from_first, F.col("deg_from")).otherwise(F.col("deg_to")).alias("deg_u"),
        F.when(from_first, F.col("deg_to")).otherwise(F.col("deg_from")).alias("deg_v"),
        from_first.alias("fwd"),
        F.col("quantity").alias("q"),
    )


def ranked_edges(netted: DataFrame) -> DataFrame:
    """The degree-ranked undirected edges, written once; every listing branch reads them."""
    return materialize(_ranked_undirected(netted), "ranked-edges")


def list_triangles(netted: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Directed 3-cycles: (product_id, path, length, bottleneck)."""
    f = ranked if ranked is not None else ranked_edges(netted)
    f1 = f.select("product_id", "u", F.col("v").alias("v1"), F.col("deg_v").alias("d1"),
                  F.col("fwd").alias("f1"), F.col("q").alias("q1"))
    f2 = f.select("product_id", "u", F.col("v").alias("v2"), F.col("deg_v").alias("d2"),
                  F.col("fwd").alias("f2"), F.col("q").alias("q2"))
    wedges = join_keys(f1, f2, ["product_id", "u"]).filter(F.struct("d1", "v1") < F.struct("d2", "v2"))
    f3 = f.select("product_id", F.col("u").alias("v1"), F.col("v").alias("v2"),
                  F.col("fwd").alias("f3"), F.col("q").alias("q3"))
    tri = join_keys(wedges, f3, ["product_id", "v1", "v2"])
    # cyclic iff u->v1->v2->u (f1, f3, not f2) or u->v2->v1->u (f2, not f3, not f1)
    cyclic = (F.col("f1") == F.col("f3")) & (F.col("f2") != F.col("f1"))
    seq = F.when(F.col("f1"), F.array("u", "v1", "v2")).otherwise(F.array("u", "v2", "v1"))
    return (tri.filter(cyclic)
            .select("product_id", _rotate_to_smallest(seq, 3).alias("path"),
                    F.lit(3).alias("length"), F.least("q1", "q2", "q3").alias("bottleneck")))


def _paths_at_top(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two-edge paths top -> w1 -> u and u -> w2 -> top between a top account and lower-ranked ones."""
    f = ranked
    # edge between w and a higher-ranked top account; fwd means w -> top
    tops = f.select("product_id", F.col("u").alias("w"), F.col("v").alias("top"), F.col("deg_v").alias("d_top"),
                    (~F.col("fwd")).alias("top_to_w"), F.col("q").alias("q_top"))
    # every edge at w, seen from w
    around = (f.select("product_id", F.col("u").alias("w"), F.col("v").alias("x"), F.col("deg_v").alias("d_x"),
                       F.col("fwd").alias("w_to_x"), F.col("q").alias("q_x"))
              .unionByName(f.select("product_id", F.col("v").alias("w"), F.col("u").alias("x"),
                                    F.col("deg_u").alias("d_x"), (~F.col("fwd")).alias("w_to_x"),
                                    F.col("q").alias("q_x"))))
    paths = (join_keys(tops, around, ["product_id", "w"])
             .filter((F.col("x") != F.col("top")) & (F.struct("d_x", "x") < F.struct("d_top", "top"))))
    outward = paths.filter(F.col("top_to_w") & F.col("w_to_x")).select(
        "product_id", "top", "d_top", F.col("x").alias("u"), F.col("w").alias("w1"),
        F.col("q_top").alias("q1"), F.col("q_x").alias("q2"))
    inward = paths.filter(~F.col("top_to_w") & ~F.col("w_to_x")).select(
        "product_id", "top", F.col("x").alias("u"), F.col("w").alias("w2"),
        F.col("q_x").alias("q3"), F.col("q_top").alias("q4"))
    return outward, inward


def list_squares(netted: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Directed 4-cycles through four distinct accounts: (product_id, path, length, bottleneck).

    Every 4-cycle has one highest-ranked account t (rank = (degree, account)) and one
    account u opposite it. Two-edge paths t - w - u are built only with w and u ranked
    below t, so a clearing account is never the middle of a path and the work stays
    within m^1.5. A path running t -> w -> u meets a path running u -> w' -> t on (t, u)
    exactly when the four edges form a directed cycle, so the join emits cycles only.
    """
    outward, inward = _paths_at_top(ranked if ranked is not None else ranked_edges(netted))
    sq = join_keys(outward.drop("d_top"), inward, ["product_id", "top", "u"])
    seq = F.array("top", "w1", "u", "w2")
    return sq.select("product_id", _rotate_to_smallest(seq, 4).alias("path"), F.lit(4).alias("length"),
                     F.least("q1", "q2", "q3", "q4").alias("bottleneck"))


def list_pentagons(netted: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Directed 5-cycles through five distinct accounts: (product_id, path, length, bottleneck).

    From the highest-ranked account t a path t -> w1 -> u grows by one edge u -> x and meets a path
    x -> w2 -> t. All other accounts rank below t, so no path runs through a clearing account.
    Several cycles on the same five accounts are all listed.
    """
    ranked = ranked if ranked is not None else ranked_edges(netted)
    outward, inward = _paths_at_top(ranked)
    down = F.col("fwd")
    steps = ranked.select("product_id", F.when(down, F.col("u")).otherwise(F.col("v")).alias("u"),
                          F.when(down, F.col("v")).otherwise(F.col("u")).alias("x"),
                          F.when(down, F.col("deg_v")).otherwise(F.col("deg_u")).alias("d_x"), F.col("q").alias("q5"))
    longer = join_keys(outward, steps, ["product_id", "u"]).filter(
        (F.col("x") != F.col("w1")) & (F.struct("d_x", "x") < F.struct("d_top", "top")))
    closing = inward.withColumnRenamed("u", "x")
    found = join_keys(longer.drop("d_top", "d_x"), closing, ["product_id", "top", "x"]).filter(
        (F.col("w2") != F.col("w1")) & (F.col("w2") != F.col("u")))
    return found.select("product_id", _rotate_to_smallest(F.array("top", "w1", "u", "x", "w2"), 5).alias("path"), F.lit(5).alias("length"),
                        F.least("q1", "q2", "q3", "q4", "q5").alias("bottleneck"))


def list_long_cycles(netted: DataFrame, length: int) -> DataFrame:
    """Directed cycles of exactly `length` edges: (product_id, path, length, bottleneck).

    Paths grow from their smallest account by one edge a join, so the work grows with the
    number of paths; three to five edges have cheaper listings.
    """
    step = netted.select("product_id", F.col("acc_from").alias("last"), F.col("acc_to").alias("next"), F.col("quantity").alias("q"))
    paths = netted.filter(F.col("acc_from") < F.col("acc_to")).select(
        "product_id", F.array("acc_from", "acc_to").alias("path"), F.col("acc_to").alias("last"), F.col("quantity").alias("bottleneck"))
    smaller = F.least("bottleneck", "q").alias("bottleneck")
    for _ in range(length - 2):
        paths = (join_keys(paths, step, ["product_id", "last"])
                 .filter((F.col("next") > F.element_at("path", 1)) & ~F.array_contains("path", F.col("next")))
                 .select("product_id", F.array_append("path", F.col("next")).alias("path"), F.col("next").alias("last"), smaller))
    closing = join_keys(paths.withColumn("next", F.element_at("path", 1)), step, ["product_id", "last", "next"])
    return closing.select("product_id", "path", F.lit(length).alias("length"), smaller)


def find_cycles(netted: DataFrame, max_len: int = DEFAULT_MAX_CYCLE) -> DataFrame:
    """Every directed cycle of at most max_len edges of netted edges, with its bottleneck.

    netted must hold at most one edge per account pair and no self loops, as net_bilateral
    guarantees, so the shortest possible cycle has three edges.
    """
    if max_len < 3:
        return list_triangles(netted).filter(F.lit(False))
    ranked = ranked_edges(netted)
    return reduce(DataFrame.unionByName, [_cycles_of_length(netted, length, ranked) for length in range(3, max_len + 1)])


def _cycles_of_length(netted: DataFrame, length: int, ranked: DataFrame | None = None) -> DataFrame:
    listings = {3: list_triangles, 4: list_squares, 5: list_pentagons}
    return listings[length](netted, ranked) if length in listings else list_long_cycles(netted, length)


# ---------------------------------------------------------------- sequential drain (one product)

def _simple_cycles(succ: dict, succ_sets: dict, pred: dict, length: int):
    """Simple cycles of exactly `length` edges in lexicographic order of their path.

    succ maps an account to its sorted successors, succ_sets and pred to the sets of its
    successors and predecessors; edges taken out of these sets meanwhile are on no further
    cycle. Each path starts at its smallest account. Triangles close through a
    set intersection (successors of b that are predecessors of a), which never walks the
    whole neighbourhood of a clearing account.
    """
    for start in sorted(succ):
        into_start = pred.get(start, set())
        if not into_start:
            continue
        if length == 3:
            for b in succ[start]:
                if b > start and b in succ_sets[start]:
                    for c in sorted(x for x in succ_sets.get(b, set()) & into_start if x > start):
                        yield [start, b, c]
            continue

        def extend(path):
            last = path[-1]
            if len(path) == length - 1:
                for nxt in sorted(x for x in succ_sets.get(last, set()) & into_start if x > start and x not in path):
                    yield path + [nxt]
                return
            for nxt in succ.get(last, ()):
                if nxt > start and nxt in succ_sets[last] and nxt not in path:
                    yield from extend(path + [nxt])

        yield from extend([start])


def drain_cycles(edges, max_len: int = DEFAULT_MAX_CYCLE, eps: Decimal = EPS, with_log: bool = True,
                 drained_only: bool = False):
    """Cancel the cycles of one product's netted edges in visit order.

    edges is an iterable of (acc_from, acc_to, Decimal quantity) with one edge per pair.
    Returns the residual quantity of every edge and the visited cycles as
    (path, visit, drained), drained being 0 when the bottleneck was at most eps. There can be
    far more cycles than edges, so the list stays empty without with_log and has only drained
    cycles with drained_only. Used-up edges are then taken out of the search.
    """
    every_visit = with_log and not drained_only
    with decimal.localcontext() as ctx:
        ctx.prec = 80
        flow = {}
        succ_sets = {}
        pred = {}
        for a, b, q in edges:
            flow[(a, b)] = Decimal(q)
            succ_sets.setdefault(a, set()).add(b)
            succ_sets.setdefault(b, set())
            pred.setdefault(b, set()).add(a)
        succ = {a: sorted(bs) for a, bs in succ_sets.items()}
        log = []
        visit = 0
        for length in range(3, max_len + 1):
            for path in _simple_cycles(succ, succ_sets, pred, length):
                visit += 1
                hops = [(path[i], path[(i + 1) % length]) for i in range(length)]
                bottleneck = min(flow[h] for h in hops)
                drained = bottleneck if bottleneck > eps else Decimal(0)
                if drained:
                    for h in hops:
                        flow[h] -= drained
                        if flow[h] <= eps and not every_visit:
                            succ_sets[h[0]].discard(h[1])
                            pred[h[1]].discard(h[0])
                if every_visit or (with_log and drained):
                    log.append((path, visit, drained))
        return flow, log


def _on_closed_walks(start: np.ndarray, end: np.ndarray, accounts: int) -> np.ndarray:
    """Positions of the edges left after taking out, again and again, those that nothing leads to or on from."""
    kept = np.arange(len(start))
    while True:
        reached = np.bincount(end[kept], minlength=accounts) > 0
        left = np.bincount(start[kept], minlength=accounts) > 0
        on = reached[start[kept]] & left[end[kept]]
        if on.all():
            return kept
        kept = kept[on]


def _drain_group(max_len: int, eps: Decimal, with_log: bool, drained_only: bool = False):
    """The drain of one product's Arrow table.

    Accounts are numbered in text order for the search. Only edges that can lie on a cycle become
    Python values, and only changed ones are written anew; the others pass through as they are.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        product = table["product_id"][0].as_py() if len(table) else None
        ends = [table[c].combine_chunks() for c in ("acc_from", "acc_to")]
        names = pc.unique(pa.chunked_array(ends))
        names = names.take(pc.array_sort_indices(names))
        start, end = (pc.index_in(c, names).to_numpy(zero_copy_only=False) for c in ends)
        kept = _on_closed_walks(start, end, len(names))
        some = table.select(["whole", "part"]).take(pa.array(kept))
        with decimal.localcontext(prec=80):
            before = [w + p for w, p in zip(some["whole"].to_pylist(), some["part"].to_pylist())]
            flow, log = drain_cycles(zip(start[kept].tolist(), end[kept].tolist(), before), max_len, eps, with_log, drained_only)
            changed = [(i, q) for i, q, old in zip(kept.tolist(), flow.values(), before) if q != old]
            rows = {f.name: [] for f in DRAIN_SCHEMA.fields}

            def add(value, **values):
                values["whole"] = value.to_integral_value(decimal.ROUND_FLOOR)
                values["part"] = value % 1
                for f in DRAIN_SCHEMA.fields:
                    rows[f.name].append(values.get(f.name))

            text = names.to_pylist() if changed or log else []
            for i, q in changed:
                if q > eps:
                    add(q, product_id=product, kind="edge", acc_from=text[start[i]], acc_to=text[end[i]])
            for path, visit, drained in log:
                add(drained, product_id=product, kind="cycle", path=[text[a] for a in path], length=len(path), visit=visit)
        as_before = np.ones(len(table), dtype=bool)
        as_before[[i for i, _ in changed]] = False
        whole, part = (pa.scalar(v, table.schema.field(c).type) for c, v in (("whole", eps // 1), ("part", eps % 1)))
        above = pc.or_(pc.greater(table["whole"], whole), pc.and_(pc.equal(table["whole"], whole), pc.greater(table["part"], part)))
        same = table.filter(pc.and_(above, pa.array(as_before)))
        fixed = {"kind": pa.array(["edge"] * len(same), pa.string())}
        unchanged = [same[f.name].cast(f.type) if f.name in same.column_names else fixed.get(f.name, pa.nulls(len(same), f.type)) for f in DRAINED]
        return pa.concat_tables([pa.table(unchanged, schema=DRAINED), pa.table(rows, schema=DRAINED)])
    return run


def _cancel_grouped(netted: DataFrame, max_len: int, eps: Decimal, with_log: bool, drained_only: bool = False) -> DataFrame:
    edges = netted.select(*EDGE, exact_quantity(netted).alias("quantity")).select(*EDGE, "quantity.whole", "quantity.part")
    return edges.groupBy("product_id").applyInArrow(_drain_group(max_len, eps, with_log, drained_only), DRAIN_SCHEMA)


def _drained_edges(drained: DataFrame) -> DataFrame:
    return drained.filter(F.col("kind") == "edge").select(*EDGE, F.struct("whole", "part").alias("quantity"))


# ---------------------------------------------------------------- parallel rounds

def cycle_edges(cycles: DataFrame, amount_col: str = "bottleneck") -> DataFrame:
    """One row per (cycle, edge): the edge path[i] -> path[i+1], wrapping around."""
    n = F.size("path")
    return (cycles.select(*CYCLE, "length", amount_col, F.posexplode("path").alias("pos", "acc_from"))
            .withColumn("acc_to", F.element_at("path", ((F.col("pos") + 1) % n + 1).cast("int")))
            .drop("pos"))


def _settle_round(state: DataFrame, eps: Decimal) -> DataFrame:
    """One round over the (cycle, edge) rows of open cycles and of those settled since the last such round.

    At its visit a cycle finds on each edge what earlier cycles left there. Drains of settled
    earlier cycles are known; an open earlier one takes at most its own bottleneck, most. This
    gives an upper and a lower bound of the cycle's drain, and where they meet it is settled.
    """
    earlier = Window.partitionBy(*EDGE).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    zero = amount_literal(0)

    def over_earlier(c: Column, whole_sum=F.sum) -> Column:
        whole, part = whole_sum(c["whole"]).over(earlier), F.sum(c["part"]).over(earlier)
        return F.when(part.isNull(), zero).otherwise(amount(whole, part))

    # a sum of claims beyond the exact range is null: the bound is then useless and the cycle waits
    still_open = F.when(F.col("drained").isNull(), F.col("most"))
    bounds = (state.select(*VISIT, "acc_from", "acc_to", "quantity", over_earlier(F.col("drained")).alias("gone"),
                           over_earlier(still_open, F.try_sum).alias("claimed"), "drained")
              .filter(F.col("drained").isNull())
              .withColumn("quantity", minus("quantity", "gone"))
              .withColumn("least", F.when(F.col("claimed").isNull(), amount_literal(-1)).otherwise(minus("quantity", "claimed"))))
    cycle = Window.partitionBy("place")
    known = bounds.select(*VISIT, "acc_from", "acc_to", "quantity", F.min("quantity").over(cycle).alias("most"),
                          F.min("least").over(cycle).alias("least"))
    drained = (F.when(F.col("most") <= amount_literal(eps), zero)
               .when(F.col("least") >= F.col("most"), F.col("most")))
    return known.withColumn("drained", drained).drop("least")


# A cycle's columns in its edge rows: place is its position in visit order, and only its first edge has the path.
VISIT = ["product_id", "place", "path", "length"]
SETTLED = (f"product_id string, place long, path array<string>, length int, acc_from string, acc_to string, "
           f"whole {WHOLE.simpleString()}, part {PART.simpleString()}")
# Parts into which the cycles that one task can settle are cut, to fill tasks well when cycles drop out.
TASK_SLICES = 16


def _settle_first(state: DataFrame, eps: Decimal) -> DataFrame:
    """The open cycles of state settled in visit order, one task a product.

    state has to hold the first open cycles of each product and all settled ones before them that
    were not yet taken off the edges' quantities.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        length = table["length"][0].as_py()
        hops = list(zip(table["acc_from"].to_pylist(), table["acc_to"].to_pylist()))
        each = table.take(np.arange(0, len(hops), length))
        gone, found = {}, []
        with decimal.localcontext(prec=80):
            quantity = [w + p for w, p in zip(table["whole"].to_pylist(), table["part"].to_pylist())]
            known = [None if w is None else w + p for w, p in zip(each["drained_whole"].to_pylist(), each["drained_part"].to_pylist())]
            for drained, i in zip(known, range(0, len(hops), length)):
                edges = hops[i:i + length]
                if drained is None:
                    drained = min(q - gone[h] if h in gone else q for q, h in zip(quantity[i:i + length], edges))
                    drained = drained if drained > eps else Decimal(0)
                    found.append(drained)
                if drained:
                    for h in edges:
                        gone[h] = gone.get(h, 0) + drained
            parts = {"whole": [d.to_integral_value(decimal.ROUND_FLOOR) for d in found], "part": [d % 1 for d in found]}
        now = table.filter(pc.is_null(table["drained_whole"])).select([*VISIT, "acc_from", "acc_to"])
        of_cycle = np.repeat(np.arange(len(found)), length)
        for name, values in parts.items():
            now = now.append_column(DRAINED.field(name), pa.array(values, DRAINED.field(name).type).take(of_cycle))
        return now

    flat = state.select(*VISIT, "acc_from", "acc_to", "quantity.*", F.col("drained.whole").alias("drained_whole"),
                        F.col("drained.part").alias("drained_part"))
    drained = F.struct("whole", "part")
    return flat.groupBy("product_id").applyInArrow(run, SETTLED).select(
        *VISIT, "acc_from", "acc_to", drained.alias("quantity"), drained.alias("most"), drained.alias("drained"))


def _first_places(state: DataFrame, length: int, task_rows: int) -> DataFrame:
    """Per product, the place before which its first cycles fill one task with at most task_rows rows."""
    cycles = max(1, task_rows // (TASK_SLICES * length))
    slices = state.groupBy("product_id", F.floor(F.col("place") / cycles).alias("slice")).agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("product_id").orderBy("slice"))
    return (slices.withColumn("upto", upto).filter(F.col("upto") <= task_rows)
            .groupBy("product_id").agg(((F.max("slice") + 1) * cycles).alias("before")))


def cancel_in_rounds(netted: DataFrame, max_len: int, eps: Decimal, task_rows: int = 0, drained_only: bool = False):
    """Cancel cycles in rounds; returns (residual edges, visited cycles with drained amounts and round).

    Lengths are settled one after the other, each with rounds of its own. The earliest open cycle of every product is settled in
    each round, so the rounds end without a limit; cycles that share only ample edges are settled
    together. Where many cycles wait for each other, that takes many rounds. Every other round therefore
    settles the first open cycles of each product in turn, as many as have task_rows edges, in one task
    a product. The round after it drops the cycles whose edges these used up.

    Most longer cycles run through edges that shorter ones use up. With drained_only these are not
    listed, so the log lacks most cycles that nothing was drained from.
    """
    spark = netted.sparkSession
    edges = materialize(netted.select(*EDGE, exact_quantity(netted).alias("quantity")), "round-edges")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/cycle-rounds-{uuid.uuid4().hex}"
    is_open = F.col("drained").isNull()

    def settled() -> DataFrame:
        return spark.read.parquet(folder).filter(~is_open)

    def remaining() -> DataFrame:
        cuts = settled().groupBy(*EDGE).agg(total("drained").alias("cut"))
        left = minus(F.col("quantity"), F.coalesce("cut", amount_literal(0)))
        return join_keys(edges, cuts, EDGE, "left").select(*EDGE, left.alias("quantity"))

    above = F.col("quantity") > amount_literal(eps)
    left = edges
    for length in range(3, max(max_len, 3) + 1):
        if length > 3:
            left = materialize(remaining().filter(above) if drained_only else remaining(), "round-edges")
        cycles = materialize(_cycles_of_length(left, length).filter(F.lit(length <= max_len)), "cycles")
        places = numbered(cycles.orderBy(*CYCLE), "place")
        hops = places.select("product_id", "place", "path", "length", "bottleneck", F.posexplode("path").alias("pos", "acc_from")).select(
            "product_id", "place", F.when(F.col("pos") == 0, F.col("path")).alias("path"), "length", "bottleneck", "acc_from",
            F.element_at("path", ((F.col("pos") + 1) % length + 1).cast("int")).alias("acc_to"))
        start = join_keys(hops, left, EDGE).select(
            *VISIT, "acc_from", "acc_to", "quantity", F.col("bottleneck").alias("most"), F.lit(None).cast(AMOUNT).alias("drained"))
        rounds, number = f"{folder}/edges={length}", 0

        def written(rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{rounds}/round={number}")
            # settled cycles that took nothing matter to no other
            return spark.read.parquet(f"{rounds}/round={number}").filter(is_open | (F.col("drained") > amount_literal(0)))

        state = written(start)
        while True:
            rows = state.groupBy("product_id").agg(F.count("*").alias("rows"), F.count_if(is_open).alias("open"))
            most = rows.where("open > 0").agg(F.max("rows")).first()[0]
            if most is None:
                break
            number += 1
            if most <= task_rows:
                written(_settle_first(state, eps))
                break
            if task_rows and number % 2 == 0:
                first = materialize(_first_places(state, length, task_rows), "first-places")
                tagged = join_keys(state, first, ["product_id"], "left").withColumn("now", F.coalesce(F.col("place") < F.col("before"), F.lit(False)))
                later = tagged.filter(~(F.col("now") & is_open)).select(*state.columns)
                state = later.unionByName(written(_settle_first(tagged.filter("now"), eps)))
            else:
                state = written(_settle_round(state, eps))
    log = settled().filter(F.col("path").isNotNull()).select(*CYCLE, "length", "drained", "round")
    return remaining().filter(above), log


# ---------------------------------------------------------------- entry points

def _large_products(netted: DataFrame, group_edge_limit: int, group_path_limit: int) -> list:
    """Products too large for one task: more netted edges, or more two-edge paths, than the limits.

    Two-edge paths (the sum over accounts of in-degree times out-degree) bound the work
    of listing a product's cycles in one task; a clearing account with many counterparties
    raises them long before the edge count does. The list is small (one entry per large
    product), so it is collected.
    """
    ends = netted.select("product_id", F.explode(F.array(
        F.struct(F.col("acc_from").alias("account"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("acc_to").alias("account"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    per_account = ends.groupBy("product_id", "e.account").agg(F.sum("e.o").alias("o"), F.sum("e.i").alias("i"))
    sizes = (per_account.groupBy("product_id")
             .agg(F.sum("o").alias("edges"), F.sum(F.col("o").cast("long") * F.col("i")).alias("paths"))
             .filter((F.col("edges") > group_edge_limit) | (F.col("paths") > group_path_limit)))
    return [r["product_id"] for r in sizes.select("product_id").collect()]


def _split(netted: DataFrame, products: list):
    in_list = F.col("product_id").isin([p for p in products if p is not None])
    if None in products:
        in_list = in_list | F.col("product_id").isNull()
    return netted.filter(in_list), netted.filter(~F.coalesce(in_list, F.lit(False)))


def cancel_cycles_with_log(netted: DataFrame, max_len: int = DEFAULT_MAX_CYCLE, eps: Decimal = EPS,
                           strategy: str = "auto", group_edge_limit: int = DEFAULT_GROUP_EDGE_LIMIT,
                           group_path_limit: int = DEFAULT_GROUP_PATH_LIMIT, drained_only: bool = False):
    """Residual edges (quantity > eps, exact) and the visit log of every listed cycle.

    With drained_only the log has no cycle that nothing was drained from, and visit counts only
    the cycles that were still searched.
    The log has (product_id, path, length, drained) and, for the grouped strategy, visit.
    strategy is "grouped", "rounds" or "auto" (rounds only for products above the limit).
    """
    if strategy == "rounds":
        residual, log = cancel_in_rounds(netted, max_len, eps, drained_only=drained_only)
        return residual, with_visit_order(log.filter(F.col("drained") > amount_literal(0)) if drained_only else log)
    large = _large_products(netted, group_edge_limit, group_path_limit) if strategy == "auto" else []
    if strategy not in ("auto", "grouped"):
        raise ValueError(f"unknown strategy {strategy}")
    big, small = _split(netted, large) if large else (None, netted)
    drained = _cancel_grouped(small, max_len, eps, with_log=True, drained_only=drained_only)
    edges = _drained_edges(drained)
    log = drained.filter(F.col("kind") == "cycle").select(*CYCLE, "length", "visit", F.struct("whole", "part").alias("drained"))
    if big is not None:
        big_edges, big_log = cancel_in_rounds(big, max_len, eps, group_edge_limit, drained_only)
        edges = edges.unionByName(big_edges)
        if drained_only:
            big_log = big_log.filter(F.col("drained") > amount_literal(0))
        log = log.unionByName(with_visit_order(big_log), allowMissingColumns=False)
    return edges, log


def cancel_cycles(netted: DataFrame, max_len: int = DEFAULT_MAX_CYCLE, eps: Decimal = EPS,
                  strategy: str = "auto", group_edge_limit: int = DEFAULT_GROUP_EDGE_LIMIT,
                  group_path_limit: int = DEFAULT_GROUP_PATH_LIMIT) -> DataFrame:
    """Residual edges after cancelling cycles of at most max_len edges, quantities exact."""
    if strategy == "rounds":
        return cancel_in_rounds(netted, max_len, eps, drained_only=True)[0]
    large = _large_products(netted, group_edge_limit, group_path_limit) if strategy == "auto" else []
    if strategy not in ("auto", "grouped"):
        raise ValueError(f"unknown strategy {strategy}")
    big, small = _split(netted, large) if large else (None, netted)
    edges = _drained_edges(_cancel_grouped(small, max_len, eps, with_log=False))
    if big is not None:
        edges = edges.unionByName(cancel_in_rounds(big, max_len, eps, group_edge_limit, True)[0])
    return edges


def with_visit_order(log: DataFrame) -> DataFrame:
    """Add visit, the 1-based position of each cycle in (length, path) order within its product."""
    return ordinal_within(log, ["product_id"], ["length", "path"], "visit").select(
        *CYCLE, "length", "visit", "drained")

"""Cycle listing and cancellation: brute force, strategy agreement and invariants."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerflow.config import EPS
from ledgerflow.operators import cycles, flows, positions
from ledgerflow.plans.netting import compress, compress_with_log
from tests.helpers import as_set, edges, plain


def random_transfers(seed, products=3, accounts=6, n=60, negative=False):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b = rnd.sample(range(accounts), 2)
        q = rnd.randint(1, 1000) / (1 if rnd.random() < 0.7 else 4)
        if negative and rnd.random() < 0.05:
            q = -q
        rows.append((f"P{rnd.randrange(products)}", f"A{a}", f"A{b}", q))
    return rows


def brute_force(rows, max_len):
    """Sequential drain over every simple cycle found by trying all vertex orders."""
    eps = Decimal("1e-10")
    route = defaultdict(Decimal)
    for p, a, b, q in rows:
        if a is not None and b is not None and a != b and q is not None:
            route[(p, a, b)] += Decimal(str(q))
    route = {k: v for k, v in route.items() if v > eps}
    net = defaultdict(Decimal)
    for (p, a, b), q in route.items():
        lo, hi = min(a, b), max(a, b)
        net[(p, lo, hi)] += q if a < b else -q
    out = {}
    for p in {k[0] for k in net}:
        flow = {}
        for (pp, lo, hi), v in net.items():
            if pp == p and abs(v) > eps:
                flow[(lo, hi) if v > 0 else (hi, lo)] = abs(v)
        verts = sorted({x for e in flow for x in e})
        found = []
        for k in range(3, max_len + 1):
            for combo in itertools.permutations(verts, k):
                if combo[0] != min(combo):
                    continue
                hops = [(combo[i], combo[(i + 1) % k]) for i in range(k)]
                if all(h in flow for h in hops):
                    found.append((k, list(combo), hops))
        for _, _, hops in sorted(found, key=lambda c: (c[0], c[1])):
            m = min(flow[h] for h in hops)
            if m > eps:
                for h in hops:
                    flow[h] -= m
        for (a, b), q in flow.items():
            if q > eps:
                out[(p, a, b)] = float(q)
    return sorted((p, a, b, round(q, 12)) for (p, a, b), q in out.items())


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("max_len", [3, 4, 5])
def test_grouped_matches_brute_force(spark, seed, max_len):
    rows = random_transfers(seed)
    assert as_set(compress(edges(spark, rows), max_len=max_len, strategy="grouped")) == brute_force(rows, max_len)


@pytest.mark.parametrize("max_len", [3, 4, 5])
def test_rounds_match_grouped(spark, max_len):
    rows = random_transfers(11, products=2, accounts=7, n=80)
    df = edges(spark, rows)
    grouped_edges, grouped_log = compress_with_log(df, max_len=max_len, strategy="grouped")
    round_edges, round_log = compress_with_log(df, max_len=max_len, strategy="rounds")
    assert as_set(round_edges) == as_set(grouped_edges)

    def log_rows(log):
        return sorted((r["product_id"], tuple(r["path"]), r["visit"], float(plain(r["drained"]))) for r in log.collect())

    assert log_rows(round_log) == log_rows(grouped_log)


def test_five_edge_listing_has_every_cycle_on_the_same_accounts(spark):
    rows = [(p, f"A{a}", f"A{b}", 1 + (3 * a + b) % 7) for p in "PQ" for a in range(7) for b in range(7) if (b - a) % 7 in (1, 2, 4)]
    got = Counter((r.product_id, tuple(r.path), float(plain(r.bottleneck)))
                  for r in cycles.list_pentagons(flows.net_bilateral(edges(spark, rows))).collect())
    flow = {(a, b): q for p, a, b, q in rows if p == "P"}
    want = Counter()
    for combo in itertools.permutations([f"A{i}" for i in range(7)], 5):
        hops = list(zip(combo, combo[1:] + combo[:1]))
        if combo[0] == min(combo) and all(h in flow for h in hops):
            want.update((p, combo, float(min(flow[h] for h in hops))) for p in "PQ")
    assert got == want and max(Counter(frozenset(path) for _, path, _ in want).values()) > 2


def test_rounds_leave_out_longer_cycles_on_used_up_edges(spark):
    # the triangle uses up A1 -> A2, on which all but one of the four-edge cycles run
    rows = [("A1", "A2", 5), ("A2", "A3", 9), ("A3", "A1", 9)]
    rows += [row for i in range(4, 9) for row in [("A2", f"A{i}", 2), (f"A{i}", "B", 2)]] + [("B", "A1", 20)]
    rows += [("C1", "C2", 3), ("C2", "C3", 4), ("C3", "C4", 5), ("C4", "C1", 6)]
    netted = flows.net_bilateral(edges(spark, rows))
    left, log = cycles.cancel_in_rounds(netted, 4, EPS, drained_only=True)
    assert sorted(tuple(r.path) for r in log.collect()) == [("A1", "A2", "A3"), ("C1", "C2", "C3", "C4")]
    assert as_set(left) == brute_force([("P", *r) for r in rows], 4)
    assert cycles.cancel_in_rounds(netted, 4, EPS)[1].count() == 2 + 5


@pytest.mark.parametrize("shared", [1e6, 2500.0])
def test_many_triangles_on_one_edge_settle_in_rounds(spark, shared, monkeypatch):
    rows = [("A", "B", shared)] + [r for i in range(1000) for r in (("B", f"C{i:03d}", 5 + i % 7), (f"C{i:03d}", "A", 4 + i % 5))]
    rounds = []
    settle_round = cycles._settle_round
    monkeypatch.setattr(cycles, "_settle_round", lambda *a: rounds.append(1) or settle_round(*a))
    df = edges(spark, rows)
    assert as_set(compress(df, strategy="rounds")) == as_set(compress(df, strategy="grouped"))
    assert len(rounds) <= 4


def test_auto_routes_large_products_to_rounds(spark):
    rows = random_transfers(5, products=2, accounts=7, n=80)
    df = edges(spark, rows)
    expected = as_set(compress(df, strategy="grouped"))
    assert as_set(compress(df, strategy="auto", group_edge_limit=5)) == expected


def test_listing_matches_python_enumeration(spark):
    rows = random_transfers(3, products=2, accounts=8, n=120)
    netted = flows.net_bilateral(edges(spark, rows))
    got = Counter((r["product_id"], tuple(r["path"])) for r in cycles.find_cycles(netted, 4).collect())
    want = Counter()
    per_product = defaultdict(list)
    for r in netted.collect():
        per_product[r["product_id"]].append((r["acc_from"], r["acc_to"], plain(r["quantity"])))
    for p, es in per_product.items():
        _, log = cycles.drain_cycles(es, 4)
        want.update((p, tuple(path)) for path, _, _ in log)
    assert got == want


def test_two_cycles_on_the_same_accounts_are_both_listed(spark):
    # A->B->C->D->A and A->C? no: A->B->D->C->A needs pairs that clash; use five accounts
    rows = [("A", "B", 1), ("B", "C", 1), ("C", "D", 1), ("D", "A", 1), ("B", "E", 1), ("E", "D", 1)]
    netted = flows.net_bilateral(edges(spark, rows))
    paths = sorted(tuple(r["path"]) for r in cycles.find_cycles(netted, 4).collect())
    assert paths == [("A", "B", "C", "D"), ("A", "B", "E", "D")]


@pytest.mark.parametrize("seed", range(3))
def test_invariants(spark, seed):
    rows = random_transfers(100 + seed, products=3, accounts=6, n=50)
    before = edges(spark, rows)
    after = compress(before)
    summary = positions.conservation_summary(before, after).first()
    assert summary["passed"] and summary["mismatched_accounts"] == 0
    out = as_set(after)
    assert len(out) <= len(rows)
    pairs = {(p, a, b) for p, a, b, _ in out}
    assert not any(a == b for _, a, b in pairs)
    assert not any((p, b, a) in pairs for p, a, b in pairs)
    assert cycles.find_cycles(after.select("product_id", "acc_from", "acc_to", "quantity"), 3).count() == 0
    assert as_set(compress(after)) == out


def test_order_and_partitioning_do_not_matter(spark):
    rows = random_transfers(7)
    a = as_set(compress(edges(spark, rows)))
    b = as_set(compress(edges(spark, list(reversed(rows))).repartition(7)))
    assert a == b


def test_drain_log_lists_every_cycle_once_in_visit_order(spark):
    rows = [("A", "B", 10), ("B", "C", 10), ("C", "A", 10), ("B", "D", 10), ("D", "A", 10)]
    _, log = compress_with_log(edges(spark, rows))
    got = sorted((tuple(r["path"]), r["visit"], float(plain(r["drained"]))) for r in log.collect())
    assert got == [(("A", "B", "C"), 1, 10.0), (("A", "B", "D"), 2, 0.0)]


def test_grouped_drain_handles_longer_cycles(spark):
    rows = random_transfers(21, products=2, accounts=6, n=60)
    assert as_set(compress(edges(spark, rows), max_len=5, strategy="grouped")) == brute_force(rows, 5)


def _tangled(spark):
    rng = random.Random(7)
    pairs = {(min(p), max(p)): p for p in (tuple(rng.sample("abcdefg", 2)) for _ in range(40))}
    return edges(spark, [(a, b, rng.randint(1, 30)) for a, b in pairs.values()])


def test_rest_of_the_rounds_in_one_task_drains_the_same(spark):
    netted = _tangled(spark)
    (left, log), (rest_left, rest_log) = (cycles.cancel_in_rounds(netted, 4, EPS, rows) for rows in (0, 10_000))

    def drains(found):
        return sorted((r.path, plain(r.drained)) for r in found.collect())
    assert as_set(left) == as_set(rest_left)
    assert drains(log) == drains(rest_log)
    assert log.agg({"round": "max"}).first()[0] > 1 == rest_log.agg({"round": "max"}).first()[0]


def test_cycles_that_wait_for_each_other_are_settled_in_turn(spark):
    # what a triangle takes depends on what the one before it left on their common edge
    names = [f"A{i:02d}" for i in range(42)]
    rows = [(a, b, 10 + i) for i, (a, b) in enumerate(zip(names, names[1:]))] + [(b, a, 1000) for a, b in zip(names, names[2:])]
    netted = flows.net_bilateral(edges(spark, rows))
    left, log = cycles.cancel_in_rounds(netted, 3, EPS, 45)
    drained = {tuple(r.path): (plain(r.drained), r.round) for r in log.collect()}
    expected = cycles.drain_cycles([(a, b, Decimal(q)) for a, b, q in rows])[1]
    assert {path: d for path, (d, _) in drained.items()} == {tuple(path): d for path, _, d in expected}
    assert as_set(left) == as_set(compress(edges(spark, rows), strategy="grouped"))
    assert len(drained) == 40 and max(number for _, number in drained.values()) <= 8

"""Shortened chains and delivery waves against plain Python over random transfers made up for the test."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from ledgerflow.operators import waves
from tests.helpers import edges, plain


def random_transfers(seed, products=(None, "P", "Q", "R"), accounts=14, density=0.11):
    dice = random.Random(seed)
    names = [f"a{i}" for i in range(accounts)]
    return [(p, a, b, dice.randint(1, 40) / 4) for p in products for a in names for b in names if a < b and dice.random() < density * 2
            for a, b in [(a, b) if dice.random() < 0.85 else (b, a)]]


def expected_short(rows):
    """Deliverers beside receivers of each linked group, overlaps found by walking both lists."""
    held, linked = defaultdict(Fraction), {}
    for p, a, b, q in rows:
        held[p, a] -= Fraction(q)
        held[p, b] += Fraction(q)
        one, other = (linked.setdefault((p, x), {(p, x)}) for x in (a, b))
        if one is not other:
            one |= other
            linked.update(dict.fromkeys(other, one))
    found = {}
    for group in {id(g): g for g in linked.values()}.values():
        give = [[a, -held[p, a]] for p, a in sorted(group, key=lambda n: n[1]) if held[p, a] < 0]
        take = [[a, held[p, a]] for p, a in sorted(group, key=lambda n: n[1]) if held[p, a] > 0]
        product = next(iter(group))[0]
        while give and take:
            q = min(give[0][1], take[0][1])
            if q > Fraction("1e-10"):
                found[product, give[0][0], take[0][0]] = float(q)
            for side in (give, take):
                side[0][1] -= q
                if not side[0][1]:
                    side.pop(0)
    return found


def expected_waves(rows):
    """The longest way to each deliverer, by repeated relaxing; none where it has no end."""
    wave = {(p, a): 1 for p, a, _, _ in rows}
    for _ in range(len(wave) + 1):
        for p, a, b, _ in rows:
            if (p, b) in wave:
                wave[p, b] = max(wave[p, b], wave[p, a] + 1)
    return {k: n if n <= len(wave) else None for k, n in wave.items()}


@pytest.mark.parametrize("limit", [0, 10 ** 6])
def test_waves_equal_the_longest_way_to_each_deliverer(spark, limit):
    rows = random_transfers(3) + [("loop", *e, 1) for e in [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "e"), ("e", "f"), ("x", "a"), ("x", "y")]]
    want = expected_waves(rows)
    found = waves.delivery_waves(edges(spark, rows), limit).collect()
    assert {(r.product_id, r.acc_from, r.acc_to): r.wave for r in found} == {(p, a, b): want[p, a] for p, a, b, _ in rows}
    assert len(found) == len(rows)
    assert want["loop", "x"] == 1 and want["loop", "e"] is None


def as_rows(like, netted, wave):
    make = type(like[0])
    return [make(product_id=p, acc_from=a, acc_to=b, quantity=q, wave=wave[p, a]) for p, a, b, q in netted]

"""Hand-worked netting cases: parallel, opposite, cancelling, cycles, dust and negatives."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import as_doubles, exact_quantity
from ledgerflow.operators import flows, positions
from ledgerflow.plans.netting import compress
from tests.helpers import as_set, edges, plain


def run(spark, rows, **kw):
    return as_set(compress(edges(spark, rows), **kw))


CASES = [
    ("empty", [], []),
    ("single", [("K", "M", 37.5)], [("P", "K", "M", 37.5)]),
    ("opposite", [("K", "M", 91), ("M", "K", 26)], [("P", "K", "M", 65.0)]),
    ("cancelling", [("M", "K", 12.25), ("K", "M", 12.25)], []),
    ("parallel", [("K", "M", 7), ("K", "M", 11), ("K", "M", 4.5), ("K", "M", 0.5)], [("P", "K", "M", 23.0)]),
    ("three accounts", [("T", "K", 33), ("K", "T", 3), ("M", "T", 64), ("T", "M", 9), ("K", "M", 70), ("M", "K", 25)],
     [("P", "K", "M", 15.0), ("P", "M", "T", 25.0)]),
    ("self transfer", [("K", "M", 3), ("M", "M", 8)], [("P", "K", "M", 3.0)]),
    ("very large", [("M", "K", 2e14), ("K", "M", 7e14)], [("P", "K", "M", 5e14)]),
    ("very small", [("K", "M", 8e-11), ("M", "K", 3e-11)], []),
    ("triangle", [("K", "T", 42), ("T", "M", 42), ("M", "K", 42)], []),
    ("direction flips", [("K", "M", 12), ("M", "K", 57.5)], [("P", "M", "K", 45.5)]),
    ("chain kept", [("A", "B", 10), ("B", "C", 10)], [("P", "A", "B", 10.0), ("P", "B", "C", 10.0)]),
    ("shared edge", [("A", "B", 10), ("B", "C", 10), ("C", "A", 10), ("B", "D", 10), ("D", "A", 10)],
     [("P", "B", "D", 10.0), ("P", "D", "A", 10.0)]),
    ("negative route", [("A", "B", -5), ("B", "A", 3)], [("P", "B", "A", 3.0)]),
    ("dust per direction", [("A", "B", 1.5e-10), ("B", "A", 0.9e-10)], [("P", "A", "B", 1.5e-10)]),
    ("null end", [("A", None, 10)], []),
    ("null quantity", [("A", "B", None), ("A", "B", 4)], [("P", "A", "B", 4.0)]),
]


@pytest.mark.parametrize("name,rows,expected", CASES, ids=[c[0] for c in CASES])
def test_compress_cases(spark, name, rows, expected):
    assert run(spark, rows) == expected


def test_float_residue_is_kept_exactly(spark):
    out = run(spark, [("M", "K", 64), ("K", "M", 64.000000003)])
    assert len(out) == 1 and out[0][:3] == ("P", "K", "M")
    assert abs(out[0][3] - 3e-9) < 1e-15


def test_star_of_unequal_spokes(spark):
    rows = [r for i in range(12) for r in ((f"T{i:02d}", "Hub", 35), ("Hub", f"T{i:02d}", 90 + i))]
    assert run(spark, rows) == [("P", "Hub", f"T{i:02d}", 55.0 + i) for i in range(12)]


def test_square_needs_depth_four(spark):
    rows = [("A", "B", 10), ("B", "C", 10), ("C", "D", 10), ("D", "A", 10)]
    assert len(run(spark, rows, max_len=3)) == 4
    assert run(spark, rows, max_len=4) == []


def test_products_are_isolated(spark):
    df = edges(spark, [("Q", "M", "K", 19), ("P", "K", "M", 31), ("R", "K", "M", 6), ("Q", "K", "M", 5), ("P", "M", "K", 8), ("R", "M", "K", 6)])
    assert as_set(compress(df)) == [("P", "K", "M", 23.0), ("Q", "M", "K", 14.0)]


def test_huge_quantities_are_summed_beside_small_ones(spark):
    df = edges(spark, [("K", "M", 1e20), ("K", "M", 5), ("M", "T", 6e19), ("M", "T", 6e19), ("T", "K", 1e20), ("T", "K", 1.0000000000000002e-10)])
    assert [plain(r["quantity"]) for r in flows.merge_parallel(df).orderBy("acc_from").collect()] == [
        Decimal("100000000000000000005"), Decimal("120000000000000000000"), Decimal("100000000000000000000.00000000010000000000000002")]
    assert [float(plain(r["net_balance"])) for r in positions.net_positions(df).orderBy("account").collect()] == [-4.9999999999, -2e19, 2e19]
    for strategy in ("grouped", "rounds"):
        assert as_set(compress(df, strategy=strategy)) == [("P", "K", "M", 4.9999999999), ("P", "M", "T", 2e19)]
    assert positions.conservation_summary(df, compress(df)).first()["passed"]


def test_a_route_just_above_the_threshold_is_kept(spark):
    df = edges(spark, [("K", "M", 1.0000000000000002e-10), ("M", "T", 1e-10)])
    assert as_doubles(compress(df), "quantity").collect() == [("P", "K", "M", 1.0000000000000002e-10)]


def test_amounts_round_once_to_the_nearest_double(spark):
    values = [0.1, -0.1, -2.75, 12345678.9, 9007199254740993.0, 1.7e31, -3e-26, 99999999999.99998, 100000000000.00002, 0.0]
    df = edges(spark, [("A", f"{i}", v) for i, v in enumerate(values)])
    out = as_doubles(df.select("acc_to", exact_quantity(df).alias("q")), "q").orderBy(F.col("acc_to").cast("int"))
    assert [r["q"] for r in out.collect()] == values


def test_quantity_beyond_the_exact_range_fails_instead_of_vanishing(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        flows.merge_parallel(edges(spark, [("K", "M", 1e33), ("K", "M", 5)])).collect()


def test_null_product_is_a_product_of_its_own(spark):
    df = edges(spark, [(None, "A", "B", 5), (None, "B", "A", 2), ("P", "A", "B", 1)])
    assert as_set(compress(df)) == [(None, "A", "B", 3.0), ("P", "A", "B", 1.0)]


def test_text_is_compared_exactly(spark):
    df = edges(spark, [("A", "a", 5), ("A ", "A", 2)])
    assert len(as_set(flows.drop_self_transfers(df))) == 2


def test_merge_drops_negative_totals_instead_of_reversing(spark):
    df = edges(spark, [("A", "B", -5), ("A", "B", 2), ("B", "A", 1)])
    assert as_set(flows.merge_parallel(df)) == [("P", "B", "A", 1.0)]
    assert [(r["reason"], plain(r["total"])) for r in flows.dropped_routes(df).collect()] == [("negative", -3.0)]

"""Physical plans: no cartesian products or nested-loop joins, Python only where it must be."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from ledgerflow.functions import amounts
from ledgerflow.operators import flows, positions
from ledgerflow.plans import edge_jobs, leg_jobs, settle
from tests.oracle import data_dir

JOBS = [edge_jobs.net_bilateral, edge_jobs.find_cycles, edge_jobs.find_cycles_depth4, edge_jobs.compress_transfers,
        edge_jobs.positions_before_after, edge_jobs.conservation_report, edge_jobs.product_reduction_stats,
        leg_jobs.pair_legs, leg_jobs.pair_legs_strict, leg_jobs.positions_from_legs, leg_jobs.validate_legs,
        leg_jobs.unmapped_portfolio_report, settle.xml_leg_scan]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text, "row-at-a-time Python UDF in plan"


def test_netting_is_one_aggregate_over_the_scan(spark):
    text = plan_text(edge_jobs.net_bilateral(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1


def test_netting_filters_compare_amounts_without_working_out_differences(spark):
    transfers = spark.createDataFrame([], "product_id string, acc_from string, acc_to string, quantity double")
    for df in (flows.net_bilateral(transfers), positions.net_positions(transfers), positions.positions_before_after(transfers, transfers)):
        plan = df.selectExpr("*")._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert not any("pmod" in line for line in filters)


def test_doubles_become_exact_amounts(spark):
    values = [125.16000000000001, -125.16000000000001, 0.1, -0.1, 0.0, -0.0, 3.0, -3.0, 4e-27, -4e-27, 6e-27, -6e-27, -1e-30, 9999999999.999998,
              -9999999999.999998, 1e10, -1e10, 99999999999.98999, 123456789012.34567, -1e15, 1e31, 0.9999999999999999, -0.9999999999999999]
    df = spark.createDataFrame([(v,) for v in values], "quantity double")
    rows = df.select("quantity", amounts.exact_quantity(df).alias("a")).collect()
    with localcontext(prec=80):
        for r in rows:
            assert 0 <= r.a.part < 1
            assert r.a.whole + r.a.part == Decimal(repr(r.quantity)).quantize(Decimal("1e-26"), ROUND_HALF_UP)

"""Netting of transfers derived from the order tables, against independently computed figures.

Each line item is a transfer of its quantity from the supplier's nation account to the
customer's nation account, per part brand. The expected figures were computed apart
from this library, with SQL and a sequential pass in (length, path) order.
"""

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import total
from ledgerflow.operators import cycles, flows, positions
from ledgerflow.plans.netting import compress
from tests.helpers import plain

EXPECTED = {
    "sf0.001": {"transfers": 6000, "self": 235, "routes": 3472, "netted": 3028, "netted_quantity": 121661,
                "triangles": 391, "out": 2774, "out_quantity": 110915, "positions": 622, "magnitude": 173176},
    "sf0.01": {"transfers": 60000, "self": 2372, "routes": 13734, "netted": 7427, "netted_quantity": 655860,
               "triangles": 7084, "out": 5397, "out_quantity": 521265, "positions": 625, "magnitude": 710654},
}


def lineitem_transfers(spark, folder):
    def table(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    li = table("lineitem").select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity")
    orders = table("orders").select("o_orderkey", "o_custkey")
    customer = table("customer").select("c_custkey", "c_nationkey")
    supplier = table("supplier").select("s_suppkey", "s_nationkey")
    part = table("part").select("p_partkey", "p_brand")

    def account(c):
        return F.concat(F.lit("ACC_"), F.lpad(F.col(c).cast("string"), 2, "0"))

    joined = (li.join(orders, li.l_orderkey == orders.o_orderkey)
              .join(customer, F.col("o_custkey") == customer.c_custkey)
              .join(supplier, li.l_suppkey == supplier.s_suppkey)
              .join(part, li.l_partkey == part.p_partkey))
    return joined.select(F.col("p_brand").alias("product_id"), account("s_nationkey").alias("acc_from"),
                         account("c_nationkey").alias("acc_to"), F.col("l_quantity").cast("double").alias("quantity"))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_lineitem_fixture_figures(spark, sf):
    want = EXPECTED[sf]
    t = lineitem_transfers(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf)).cache()
    netted = flows.net_bilateral(t).cache()
    out = compress(t).cache()
    got = {
        "transfers": t.count(),
        "self": t.filter(F.col("acc_from") == F.col("acc_to")).count(),
        "routes": flows.merge_parallel(t).count(),
        "netted": netted.count(),
        "netted_quantity": round(float(plain(netted.agg(total("quantity")).first()[0]))),
        "triangles": cycles.find_cycles(netted, 3).count(),
        "out": out.count(),
        "out_quantity": round(float(plain(out.agg(total("quantity")).first()[0]))),
        "positions": positions.net_positions(t).count(),
        "magnitude": round(float(plain(positions.magnitude_check(t, out).first()["magnitude_before"]))),
    }
    assert got == want
    assert positions.conservation_summary(t, out).first()["passed"]

"""Sizing profiles of the netting problem per product."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import edge_jobs
from tests.oracle import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_approximate_profile_is_within_five_percent(spark, sf):
    folder = data_dir(sf)
    t = edge_jobs.load_transfers(spark, folder)
    ends = t.select("product_id", F.explode(F.array("acc_from", "acc_to")).alias("a")).filter(F.col("a").isNotNull())
    accounts = {r[0]: r[1] for r in ends.groupBy("product_id").agg(F.count_distinct("a")).collect()}
    routes = {r[0]: r[1] for r in t.filter(F.col("acc_from").isNotNull() & F.col("acc_to").isNotNull())
              .groupBy("product_id").agg(F.count_distinct("acc_from", "acc_to")).collect()}
    rows = {r[0]: r[1] for r in t.groupBy("product_id").count().collect()}
    got = edge_jobs.approx_product_profile(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["rows"] == rows[r["product_id"]]
        for approx, exact in ((r["approx_accounts"], accounts.get(r["product_id"], 0)),
                              (r["approx_routes"], routes.get(r["product_id"], 0))):
            assert abs(approx - exact) <= round(0.05 * exact), (r["product_id"], approx, exact)

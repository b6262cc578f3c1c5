"""Refused deliveries, lost transfers, the map's history and sorted reports, on small inputs made up for the test."""

import glob
import random

import pyarrow.parquet as pq
import pytest

from ledgerflow.operators.map_history import ownership_periods
from ledgerflow.plans import leg_jobs, recovery, settle
from ledgerflow.sources.xml_sink import read_instructions
from tests.oracle import data_dir
from tests.test_settlement_runs import FILES, LEGS, day, leg_file

MAP_DOCS = "doc_id long, path string, received_at timestamp, body string"
GOOD = leg_file(("P", "p1", 5, "SELL", "t1"), ("P", "p2", 5, "BUY", "t1"))


def test_a_delivery_with_a_fault_is_refused_and_leaves_earlier_output(spark, scratch):
    docs = spark.createDataFrame([(1, "m", day(1), '{"p1": "A1", "p2": "A2"}')], MAP_DOCS)
    bad = leg_file(("P", "p1", 5, "SELL", "t1"), ("", "p1", "x", "bye", "t1"), ("P", "", 5, "SELL", "t1"))
    good_files = spark.createDataFrame([(1, "a", day(1), GOOD)], FILES)
    bad_files = spark.createDataFrame([(1, "a", day(3), "<Transfers>"), (2, "b", day(2), bad), (3, "c", day(2), GOOD)], FILES)
    out = f"{scratch}/out"

    done = settle.settle_if_valid(spark, good_files, docs, out).first().asDict()
    assert done == {"accepted": True, "invalid_files": 0, "invalid_documents": 0, "fault_file_id": None, "fault_leg_order": None,
                    "fault_field": None, "fault_rule": None, "transfers_in": 1, "transfers_out": 1, "written": True}
    written = read_instructions(spark, out).collect()
    refused = settle.settle_if_valid(spark, bad_files, docs, out, enforce=False).first()
    assert refused[:7] == (False, 2, 0, 2, refused.fault_leg_order, "ProductId", "non_empty")
    assert refused[7:] == (None, None, False)
    with pytest.raises(settle.RefusedDelivery, match="leg file 2, record .*ProductId.*non_empty"):
        settle.settle_if_valid(spark, bad_files, docs, out)
    with pytest.raises(settle.RefusedDelivery, match="1 invalid map documents"):
        settle.settle_if_valid(spark, good_files, spark.createDataFrame([(1, "m", day(1), "[]")], MAP_DOCS), out)
    assert read_instructions(spark, out).collect() == written


def test_legs_parted_by_white_space_or_case_are_found(spark):
    rows = [("T1 ", "P", "p1", "SELL", "5"), ("t1", "P", "p2", "buy", " 5\n"),      # parted by case and white space
            ("T2", "P", "p1", "SELL", "5"), ("T2", "P", "p2", "BUY", "5"),          # pairs as delivered
            ("T3", "P", "p1", "SELL", "5"), ("T3", "P", "\tp2", "BUY", "5"),        # one account unknown as delivered
            ("T4", "P", "p1", "SELL", "5"), ("T4", "P", "p1 ", "BUY", "5"),         # "p1 " is a portfolio of its own
            ("T5", "P", "p1", "SELL", "5"), ("T5", "P", " p1", "BUY", "5"),         # the same account on both sides
            ("T6", "P", "p1", "SELL", "5"), ("T6", None, "p2", "BUY", "5"),         # no partner even when cleaned
            ("T2 ", "P", "p1", "SELL", "9"), (" t2", "P", "p2", "BUY", "9")]        # netting has this transfer already
    legs = spark.createDataFrame([("f", i, day(1), *r) for i, r in enumerate(rows)], LEGS)
    accounts = spark.createDataFrame([("p1", "A1"), ("p2", "A2"), ("p1 ", "A3")], "portfolio string, account string")
    found = recovery.lost_transfers(legs, accounts)
    assert sorted((r.transfer_id, r.acc_from, r.acc_to, int(r.quantity)) for r in found.collect()) == [("T1", "A1", "A2", 5), ("T3", "A1", "A2", 5)]
    assert recovery.lost_transfers(legs.limit(0), accounts).count() == 0


def test_periods_of_the_map_equal_a_replay_of_its_entries(spark):
    dice = random.Random(3)
    entries = [(dice.choice("abc"), day(dice.randint(1, 9), dice.randint(0, 3)), f"acc{dice.randint(0, 2)}", i % 4, i) for i in range(70)]
    df = spark.createDataFrame(entries, "portfolio string, received_at timestamp, account string, doc_id long, entry long")
    want = []
    for p in "abc":
        last_at = {}
        for r in sorted((r for r in df.collect() if r.portfolio == p), key=lambda r: (r.received_at, r.doc_id, r.entry)):
            last_at[r.received_at] = r.account
        starts = []
        for at, account in last_at.items():
            if not starts or starts[-1][1] != account:
                starts.append((at, account))
        want += [(p, account, at, until) for (at, account), until in zip(starts, [at for at, _ in starts[1:]] + [None])]
    assert sorted(map(tuple, ownership_periods(df).collect()), key=str) == sorted(want, key=str)


def test_the_position_report_is_in_order_within_and_across_its_files(spark, scratch):
    report = leg_jobs.position_report(spark, data_dir("sf0.001"), f"{scratch}/report")
    lines = [n for name in sorted(glob.glob(f"{scratch}/report/*.parquet")) for n in pq.ParquetFile(name).read(["line"])["line"].to_pylist()]
    assert lines == list(range(1, report.count() + 1))

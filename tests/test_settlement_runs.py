"""Settlements that go on from run to run, on small deliveries made up for the test."""

import datetime
import random

import pytest

from ledgerflow.operators.map_history import accounts_at
from ledgerflow.plans import  deliveries
from ledgerflow.plans.netting import compress
from ledgerflow.sources.xml_sink import read_instructions
from tests.helpers import plain

LEGS = ("source_file string, leg_order long, received_at timestamp, transfer_id string, product_id string, portfolio string, side string, "
        "quantity string")
FILES = "file_id long, path string, received_at timestamp, body string"


def day(n, hour=12):
    return datetime.datetime(2026, 9, n, hour, tzinfo=datetime.UTC)


def test_accounts_at_equal_a_lookup_for_each_time(spark):
    dice = random.Random(2)
    entries = [(dice.choice("abc"), day(dice.randint(1, 9), dice.randint(0, 3)), f"acc{i}", dice.randint(1, 3), i) for i in range(60)]
    times = [(p, day(n, hour)) for p in "abcd" for n in range(1, 12) for hour in (0, 2, 23)]
    found = accounts_at(spark.createDataFrame(times * 2, "portfolio string, received_at timestamp"),
                        spark.createDataFrame(entries, "portfolio string, received_at timestamp, account string, doc_id long, entry long"))
    stamp = spark.createDataFrame(times, "portfolio string, received_at timestamp").collect()
    local = {(p, at): (r.portfolio, r.received_at) for (p, at), r in zip(times, stamp)}
    want = {local[p, at]: max(((t, d, e, a) for q, t, a, d, e in entries if q == p and t <= at), default=[None])[-1] for p, at in times}
    assert {(r.portfolio, r.received_at): r.account for r in found.collect()} == want
    assert found.count() == len(want)
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


@pytest.fixture()
def legs_of_five_days(spark):
    dice = random.Random(4)
    rows = []
    for i in range(120):
        first = dice.randint(1, 4)
        sides = dice.choice([("SELL", "BUY"), ("BUY", "SELL"), ("SELL",), ("SELL", "BUY", "BUY"), ("SELL", "SELL", "BUY"), ("no side", "BUY")])
        for k, side in enumerate(sides):
            n = min(5, first + dice.choice([0, 0, 1, 2]) * (k > 0))
            rows.append((f"file{n}", i * 10 + k, day(n), f"T{i}", f"P{i % 3}", f"p{dice.randint(0, 4)}", side, str(dice.randint(1, 99))))
    accounts = spark.createDataFrame([(f"p{i}", f"A{i}") for i in range(4)], "portfolio string, account string")
    return spark.createDataFrame(rows, LEGS), accounts


def leg_file(*records):
    names = ("ProductId", "PortfolioNumber", "Quantity", "Side", "TransferId")
    body = "".join("<Transfer>" + "".join(f"<{n}>{v}</{n}>" for n, v in zip(names, r)) + "</Transfer>" for r in records)
    return f"<Transfers>{body}</Transfers>"


@pytest.fixture()
def delivered(spark):
    good = leg_file(("P", "p1", 5, "SELL", "t1"), ("P", "p2", 5, "BUY", "t1"), ("Q", "p1", 7, "SELL", "t2"))
    cancels = leg_file(("P", "p1", 5, "SELL", "t1"), ("P", "p2", 5, "BUY", "t1"), ("P", "p2", 5, "SELL", "t3"), ("P", "p1", 5, "BUY", "t3"))
    partner = leg_file(("Q", "p2", 7, "BUY", "t2"))
    bad = leg_file(("P", "p1", 5, "SELL", "t1"), ("P", "p2", "x", "bye", "t1"))
    files = [(1, "a", day(1), good), (2, "a", day(2), good), (3, "b", day(2), good), (4, "c", day(2), cancels), (5, "d", day(2), partner),
             (6, "e", day(2), bad), (7, "f", day(2), "<Transfers>")]
    return (spark.createDataFrame(files, FILES),
            spark.createDataFrame([("p1", "A1"), ("p2", "A2")], "portfolio string, account string"))


def test_each_delivery_is_a_batch(spark, scratch, delivered):
    deliveries.settle_deliveries(spark, *delivered, scratch)
    transfers = deliveries.kept(spark, scratch, "transfers").collect()
    assert sorted((r.file_id, r.path, r.product_id, r.acc_from, r.acc_to, plain(r.quantity)) for r in transfers) == [
        (1, "a", "P", "A1", "A2", 5), (3, "b", "P", "A1", "A2", 5)]
    assert len({r.batch_id for r in transfers}) == 2
    refused = {r.file_id: (r.violations, r.invalid_records) for r in deliveries.kept(spark, scratch, "refused").collect()}
    assert refused == {6: (2, 1), 7: (1, 0)}
    written = read_instructions(spark, f"{scratch}/instructions/*/*/*.xml", "decimal(38,12)").collect()
    assert {(r.batch_id, r.acc_to, r.quantity) for r in written} == {(r.batch_id, r.acc_to, r.quantity) for r in transfers}

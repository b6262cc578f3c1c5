"""File outputs: XML instructions round trip, landing reruns and the map table merge."""

from pyspark.sql import functions as F

from ledgerflow.plans import landing, map_table
from ledgerflow.schemas import ACCOUNT_MAP_DOCS, TRANSFER_LEGS
from ledgerflow.sources.xml_sink import read_instructions, write_instructions


def test_instructions_round_trip(spark, scratch):
    rows = [("P", " A", "B ", 5e14, "id"), ("Q", "A&B", "<C>", 1.3999999999999998e-10, "id"), ("R", "x", "y", 34.0, "id")]
    df = spark.createDataFrame(rows, "product_id string, acc_from string, acc_to string, quantity double, batch_id string")
    write_instructions(df, f"{scratch}/out")
    write_instructions(df, f"{scratch}/out")
    back = sorted(tuple(r) for r in read_instructions(spark, f"{scratch}/out").collect())
    assert back == sorted(rows)


def test_empty_instructions_read_back_as_no_rows(spark, scratch):
    df = spark.createDataFrame([], "product_id string, acc_from string, acc_to string, quantity double, batch_id string")
    write_instructions(df, f"{scratch}/empty")
    assert read_instructions(spark, f"{scratch}/empty").count() == 0
    text = "".join(r[0] for r in spark.read.text(f"{scratch}/empty", wholetext=True).collect())
    assert "<Transfers>" in text and "<Transfer>" not in text


def test_landing_rerun_is_unchanged(spark, scratch):
    legs = spark.createDataFrame([("f", 0, None, "T", "P", "PF", "BUY", "1.5"), ("f", 0, None, "T", "P", "PF", "BUY", "1.5"),
                                  ("f", 1, None, "T", "P", "PF", "SELL", "n/a")], TRANSFER_LEGS)
    first = sorted(tuple(r) for r in landing.land_leg_records(spark, legs, scratch).collect())
    second = sorted(tuple(r) for r in landing.land_leg_records(spark, legs, scratch).collect())
    assert first == second and len(first) == 1
    quarantined = landing.read_quarantine(spark, scratch).collect()
    assert len(quarantined) == 1 and quarantined[0]["violations"][0]["rule"] == "numeric"


def test_landing_no_legs_gives_empty_tables(spark, scratch):
    assert landing.land_leg_records(spark, spark.createDataFrame([], TRANSFER_LEGS), scratch).collect() == []
    assert landing.read_quarantine(spark, scratch).collect() == []


def test_leg_jobs_write_what_they_refuse(spark, scratch):
    from ledgerflow.plans import leg_jobs
    # made-up legs: file f pairs one transfer from A to B, file g holds a side that is none
    legs = [("f", 0, None, "T", "P", "p1", "SELL", "3"), ("f", 1, None, "T", "P", "p2", "BUY", "3"),
            ("g", 0, None, "U", "P", "p1", "HOLD", "x"), ("g", 0, None, "U", "P", "p1", "HOLD", "x")]
    spark.createDataFrame(legs, TRANSFER_LEGS).write.parquet(f"{scratch}/in/transfer_legs.parquet")
    docs = spark.createDataFrame([(1, "a", None, '{"p1": "A", "p2": "B"}')], ACCOUNT_MAP_DOCS)
    docs.write.parquet(f"{scratch}/in/account_map_docs.parquet")
    table = leg_jobs.settle_leg_table(spark, f"{scratch}/in", f"{scratch}/table")
    assert [(r["acc_from"], r["acc_to"], float(r["quantity"])) for r in table.collect()] == [("A", "B", 3.0)]
    refused = spark.read.parquet(f"{scratch}/table_quarantine").collect()
    assert [(r["source_file"], [v["rule"] for v in r["violations"]]) for r in refused] == [("g", ["side", "numeric"])]
    files = leg_jobs.settle_each_file(spark, f"{scratch}/in", f"{scratch}/files")
    assert [(r["source_file"], float(r["quantity"])) for r in files.collect()] == [("f", 3.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/files/rejected").collect()] == [("g", 2, 1)]


def test_map_table_merge_is_idempotent(spark, scratch):
    docs = spark.createDataFrame([(1, "a", None, '{"p1": "A", "p2": "B"}'), (2, "b", None, '{"p1": "C"}'),
                                  (3, "c", None, '{"p3": ""}')], ACCOUNT_MAP_DOCS)
    docs = docs.withColumn("received_at", F.timestamp_seconds(F.col("doc_id")))
    once = sorted(tuple(r) for r in map_table.merge_documents(spark, docs, scratch).collect())
    twice = sorted(tuple(r) for r in map_table.merge_documents(spark, docs.filter("doc_id >= 2"), scratch).collect())
    assert [(p, a, d) for p, a, d, _ in once] == [("p1", "C", 2), ("p2", "B", 1)]
    assert once == twice
    assert [r["doc_id"] for r in map_table.read_quarantine(spark, scratch).collect()] == [3]


# Made-up delivery for the test: north and south belong to desk-1, east to desk-2; north sells
# 7.25 to east and east sells 2.5 to south, so 4.75 remain from desk-1 to desk-2.
LEGS_XML = """<Transfers>
  <Transfer><TransferId>t-1</TransferId><Side>SELL</Side><PortfolioNumber>north</PortfolioNumber><ProductId>bond</ProductId><Quantity>7.25</Quantity></Transfer>
  <Transfer><TransferId>t-2</TransferId><Side>BUY</Side><PortfolioNumber>south</PortfolioNumber><ProductId>bond</ProductId><Quantity>2.5</Quantity></Transfer>
  <Transfer><TransferId>t-2</TransferId><Side>SELL</Side><PortfolioNumber>east</PortfolioNumber><ProductId>bond</ProductId><Quantity>2.5</Quantity></Transfer>
  <Transfer><TransferId>t-1</TransferId><Side>BUY</Side><PortfolioNumber>east</PortfolioNumber><ProductId>bond</ProductId><Quantity>7.25</Quantity></Transfer>
</Transfers>
"""
ACCOUNTS_JSON = '{"east": "desk-2", "north": "desk-1", "south": "desk-1"}'


def test_settle_files_from_paths(spark, scratch):
    import os
    from ledgerflow.plans.settle import settle_paths
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/transfers.xml", "w") as f:
        f.write(LEGS_XML)
    with open(f"{scratch}/in/accounts.json", "w") as f:
        f.write(ACCOUNTS_JSON)
    result = settle_paths(spark, f"{scratch}/in/transfers.xml", f"{scratch}/in/accounts.json", f"{scratch}/out",
                          check=True, batch_id="b-1")
    rows = [tuple(r) for r in result.instructions.collect()]
    assert [(p, a, b, float(q), t) for p, a, b, q, t in rows] == [("bond", "desk-1", "desk-2", 4.75, "b-1")]
    assert result.summary["passed"] and result.stats["transfers_in"] == 2
    assert spark.read.parquet(f"{scratch}/out_reduction").first()["transfers_out"] == 1
    assert spark.read.parquet(f"{scratch}/out_landing/landed").count() == 4


def test_checked_settlement_refuses_to_write_when_positions_move(spark, scratch):
    import os

    import pytest

    from ledgerflow.operators.positions import ConservationError
    from ledgerflow.plans.settle import settle_paths
    os.makedirs(f"{scratch}/in")
    # made-up delivery: only a transfer of a negative quantity, whose route is dropped
    legs = "\n".join(line for line in LEGS_XML.splitlines() if "t-2" not in line)
    legs = legs.replace("<Quantity>7.25</Quantity>", "<Quantity>-7.25</Quantity>")
    with open(f"{scratch}/in/transfers.xml", "w") as f:
        f.write(legs)
    with open(f"{scratch}/in/accounts.json", "w") as f:
        f.write(ACCOUNTS_JSON)
    with pytest.raises(ConservationError, match="2 mismatched accounts"):
        settle_paths(spark, f"{scratch}/in/transfers.xml", f"{scratch}/in/accounts.json", f"{scratch}/out", check=True)
    assert not os.path.exists(f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out_conservation").first()["mismatched_accounts"] == 2
    summary = spark.read.parquet(f"{scratch}/out_summary").first()
    assert (summary["mismatched_accounts"], summary["passed"], summary["written"]) == (2, False, False)

"""Validation rules: numeric quantity text, leg records, map documents and XML leg files."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.quantities import is_numeric_text, text_quantity, text_value
from ledgerflow.operators import quality
from ledgerflow.sources import map_docs
from ledgerflow.schemas import ACCOUNT_MAP_DOCS, LEG_FILES, TRANSFER_LEGS

NUMERIC = ["1", "-1", "+1.5", "12.", ".5", "1e-10", "1E+3", "000012.50", "9999999999999999.99", "0.1234567890123456789012", "0e99",
           "0.0e50", "9999999999999999.99999999999999999999", "1e-99999999999999999999", "0000000000000000000000000000000000000000001",
           "0.00000000000000000000001e30"]
NOT_NUMERIC = ["n/a", "1,250.00", "NaN", "inf", "-Infinity", " 12", "12 ", "１２", "1e16", "10000000000000000",
               "1e", ".", "+", "1.2.3", "0x10", "1e400", "12\n", "1e99999999999999999999",
               "-10000000000000000.00000000000000000001", "0.1e17"]


@pytest.mark.parametrize("text", NUMERIC)
def test_numeric_texts(spark, text):
    assert spark.createDataFrame([(text,)], "q string").select(is_numeric_text("q")).first()[0] is True


@pytest.mark.parametrize("text", NOT_NUMERIC)
def test_not_numeric_texts(spark, text):
    assert spark.createDataFrame([(text,)], "q string").select(is_numeric_text("q")).first()[0] is False


def test_quantity_rounds_half_up_to_twelve_places(spark):
    df = spark.createDataFrame([("1.0000000000005",), ("-1.0000000000005",), ("2.5e-13",), ("n/a",)], "q string")
    got = [r[0] for r in df.select(text_quantity("q").cast("string")).collect()]
    assert got == ["1.000000000001", "-1.000000000001", "0.000000000000", None]


def test_quantities_at_the_ends_of_the_range(spark):
    df = spark.createDataFrame([("0e99",), ("-9999999999999999.99999999999999999999",), ("1e-500",), ("1e15",)], "q string")
    got = [r[0] for r in df.select(text_quantity("q").cast("string")).collect()]
    assert got == ["0.000000000000", "-9999999999999999.999999999999", "0.000000000000", "1000000000000000.000000000000"]


def test_texts_share_a_key_when_their_values_are_equal(spark):
    same = [["1", "+1.0", "10e-1", "0.001E3", "1."], ["0", "-0.0", "0e9"], ["1e-23", "0.00000000000000000000001"], ["2e-23"], ["-1"], ["10"]]
    rows = [(i, t) for i, texts in enumerate(same) for t in texts]
    found = {(r[0], r[1]) for r in spark.createDataFrame(rows, "i int, q string").select("i", text_value("q")).collect()}
    assert len(found) == len(same) == len({key for _, key in found})


def test_long_whole_numbers_are_valid_json(spark):
    df = docs(spark, ['{"a": ' + "9" * 5000 + "}"])
    assert [r["rule"] for r in map_docs.validate_account_map(df).collect()] == ["value_string"]


def legs(spark, rows):
    full = [("f1", i, None, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, TRANSFER_LEGS)


def test_leg_rules(spark):
    df = legs(spark, [
        ("T1", "P", "PF1", "BUY", "10"),
        (None, "P", "PF1", "SELL", "10"),
        ("T2", "", "PF1", "buy", "1,0"),
        ("T3", "P", "PF1", " SELL", ""),
    ])
    got = sorted((r["leg_order"], r["field"], r["rule"], r["value"]) for r in quality.validate_legs(df).collect())
    assert got == [(1, "transfer_id", "present", None), (2, "product_id", "non_empty", ""),
                   (2, "quantity", "numeric", "1,0"), (2, "side", "side", "buy"),
                   (3, "quantity", "non_empty", ""), (3, "side", "side", " SELL")]


def test_repeated_rows_are_one_record(spark):
    row = ("f1", 0, None, "T1", "P", "PF1", "HOLD", "1")
    df = spark.createDataFrame([row, row], TRANSFER_LEGS)
    assert quality.validate_legs(df).count() == 1


def docs(spark, bodies):
    return spark.createDataFrame([(i, f"d{i}.json", None, b) for i, b in enumerate(bodies)], ACCOUNT_MAP_DOCS)


def test_map_document_rules(spark):
    df = docs(spark, ['{"a": "x"}', '{"a": "x"} trailing', '[{"a": "x"}]', '{}', '{"": "x", "b": "", "c": 5, "d": null}',
                      '{"a": NaN}', '{"a": "x", "a": "y"}', '{"a"'])
    got = sorted((r["doc_id"], r["rule"], r["entry"], r["key"]) for r in map_docs.validate_account_map(df).collect())
    assert got == [(1, "valid_json", None, None), (2, "object", None, None), (3, "non_empty", None, None),
                   (4, "key_non_empty", 0, ""), (4, "value_non_empty", 1, "b"), (4, "value_string", 2, "c"),
                   (4, "value_string", 3, "d"), (5, "valid_json", None, None), (7, "valid_json", None, None)]


def test_effective_map_last_entry_wins_and_keys_unescape(spark):
    df = spark.createDataFrame([
        (1, "a.json", None, '{"p\\u0030": "A1", "p1": "B1", "p1": "B2", "p2 ": "C"}'),
        (2, "b.json", None, '{"p0": "A2"}'),
        (3, "c.json", None, '{"p1": 7}'),
    ], ACCOUNT_MAP_DOCS).withColumn("received_at", F.timestamp_seconds(F.col("doc_id")))
    got = sorted(tuple(r) for r in map_docs.effective_map(df).collect())
    assert got == [("p0", "A2"), ("p1", "B2"), ("p2 ", "C")]


def leg_files(spark, bodies):
    return spark.createDataFrame([(i, f"f{i}.xml", None, b) for i, b in enumerate(bodies)], LEG_FILES)


# Made-up leg file bodies for the test.
GOOD = ("<?xml version='1.0'?>\r\n<Batch><Transfer><ProductId>P</ProductId><PortfolioNumber> PF1</PortfolioNumber>"
        "<Quantity>1</Quantity><Quantity>2</Quantity><Side>SELL</Side><TransferId>T&amp;1</TransferId>"
        "<Comment>café &lt;x&gt;</Comment></Transfer><!-- note --><Group><Transfer><ProductId>Q</ProductId>"
        "</Transfer></Group><Transfer><ProductId/><Side>BUY</Side></Transfer></Batch>")


def test_times_do_not_depend_on_the_session_zone(spark, data_root):
    import os
    from ledgerflow.plans import leg_jobs
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")

    def micros():
        df = leg_jobs.split_transfer_report(spark, folder)
        return sorted(tuple(r) for r in df.select("transfer_id", F.unix_micros("first_received")).collect())

    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = micros()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert micros() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

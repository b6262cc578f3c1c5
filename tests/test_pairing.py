"""Pairing legs into transfers, loose and strict."""

from pyspark.sql import functions as F

from ledgerflow.operators import pairing
from ledgerflow.schemas import TRANSFER_LEGS


def resolved(spark, rows, mapping):
    legs = spark.createDataFrame([("f1", i, None, *r) for i, r in enumerate(rows)], TRANSFER_LEGS)
    legs = legs.withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    amap = spark.createDataFrame(list(mapping.items()), "portfolio string, account string")
    return pairing.resolve_accounts(legs, amap)


MAP = {"C1": "ACC_1", "S1": "ACC_2", "S0": "ACC_3"}


def test_first_leg_quantity_wins_whatever_its_side(spark):
    r = resolved(spark, [("T", "P", "C1", "BUY", "7"), ("T", "P", "S1", "SELL", "9")], MAP)
    row = pairing.pair_legs(r).first()
    assert (row["acc_from"], row["acc_to"], float(row["quantity"]), row["side_count"]) == ("ACC_2", "ACC_1", 7.0, 2)
    strict = pairing.pair_legs_strict(r).first()
    assert strict["status"] == "quantity_mismatch" and strict["product_id"] == "P"


def test_strict_statuses(spark):
    rows = [
        ("ok", "P", "C1", "BUY", "5"), ("ok", "P", "S1", "SELL", "5.0"),
        ("one", "P", "S1", "SELL", "5"),
        ("three", "P", "C1", "BUY", "5"), ("three", "P", "S1", "SELL", "5"), ("three", "P", "S0", "SELL", "5"),
        ("hold", "P", "C1", "HOLD", "5"), ("hold", "P", "S1", "SELL", "5"),
        ("unmapped", "P", "UNKNOWN", "BUY", "5"), ("unmapped", "P", "S1", "SELL", "5"),
    ]
    got = {r["transfer_id"]: r["status"] for r in pairing.pair_legs_strict(resolved(spark, rows, MAP)).collect()}
    assert got == {"ok": "ok", "one": "leg_count", "three": "leg_count", "hold": "sides", "unmapped": "unmapped"}


def test_unmapped_and_missing_sides_give_null_ends(spark):
    rows = [("T", "P", "UNKNOWN", "BUY", "5"), ("T", "P", "S1", "SELL", "5"), ("U", "P", "S1", "SELL", "3")]
    got = {r["transfer_id"]: (r["acc_from"], r["acc_to"]) for r in pairing.pair_legs(resolved(spark, rows, MAP)).collect()}
    assert got == {"T": ("ACC_2", None), "U": ("ACC_2", None)}


def test_null_side_counts_as_a_side(spark):
    rows = [("T", "P", "C1", None, "5"), ("T", "P", "S1", "SELL", "5")]
    assert pairing.pair_legs(resolved(spark, rows, MAP)).first()["side_count"] == 2

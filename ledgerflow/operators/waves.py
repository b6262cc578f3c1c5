"""The order of deliveries: every account receives before it has to deliver."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_GROUP_EDGE_LIMIT
from ledgerflow.operators.joins import join_keys
from ledgerflow.operators.materialize import materialize
from ledgerflow.session import new_run_dir

DELIVERER = ["product_id", "acc_from"]
WAVES = "product_id string, acc_from string, wave long"


def _waves_of_product(edges: pd.DataFrame) -> pd.DataFrame:
    """The wave of each deliverer of one product that some order can serve."""
    receivers = defaultdict(list)
    for deliverer, receiver in zip(edges["acc_from"], edges["acc_to"]):
        receivers[deliverer].append(receiver)
    awaited = Counter(edges["acc_to"])
    wave = [account for account in receivers if account not in awaited]
    found = []
    number = 1
    while wave:
        found += [(account, number) for account in wave]
        served = Counter(r for account in wave for r in receivers[account])
        awaited -= served
        wave = [r for r in served if r in receivers and r not in awaited]
        number += 1
    return pd.DataFrame({"product_id": edges["product_id"].iloc[0], "acc_from": [a for a, _ in found], "wave": [n for _, n in found]})


def _waves_in_rounds(edges: DataFrame) -> DataFrame:
    """The same for products of any size: one round of joins serves one wave of all products."""
    spark = edges.sparkSession
    folder = new_run_dir(spark, "delivery_waves")
    waiting, number = materialize(edges, "undelivered"), 1
    while True:
        awaiting = waiting.select("product_id", F.col("acc_to").alias("acc_from")).distinct()
        path = f"{folder}/wave={number}"
        join_keys(waiting.select(*DELIVERER).distinct(), awaiting, DELIVERER, "left_anti").write.parquet(path)
        served = spark.read.schema("product_id string, acc_from string").parquet(path)
        if served.isEmpty():
            return spark.read.schema(WAVES).parquet(folder)
        waiting, number = materialize(join_keys(waiting, served, DELIVERER, "left_anti"), "undelivered"), number + 1


def delivery_waves(transfers: DataFrame, group_edge_limit: int = DEFAULT_GROUP_EDGE_LIMIT) -> DataFrame:
    """Transfers with the wave in which each is delivered, starting from 1 in every product.

    An account delivers one wave after the last transfer it receives. wave is null where no order
    works: the account lies on a closed loop of transfers or behind one. Products with up to
    group_edge_limit transfers are ordered in one task each, larger ones in rounds for each wave.
    """
    transfers = materialize(transfers, "netted")
    edges = transfers.select("product_id", "acc_from", "acc_to")
    large = edges.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_edge_limit).select("product_id")
    large = materialize(large, "large-products")
    waves = join_keys(edges, large, ["product_id"], "left_anti").groupBy("product_id").applyInPandas(_waves_of_product, WAVES)
    if not large.isEmpty():
        waves = waves.unionByName(_waves_in_rounds(join_keys(edges, large, ["product_id"], "left_semi")))
    return join_keys(transfers, waves, DELIVERER, "left").select(*transfers.columns, "wave")

"""The netting pipeline: self transfers out, routes merged and netted, cycles cancelled."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_GROUP_EDGE_LIMIT, DEFAULT_MAX_CYCLE, EPS
from ledgerflow.operators.cycles import cancel_cycles, cancel_cycles_with_log
from ledgerflow.operators.flows import net_bilateral
from ledgerflow.operators.materialize import materialize


def netted_edges(transfers: DataFrame, eps: Decimal = EPS) -> DataFrame:
    """Bilaterally netted edges, materialised once in the shared checkpoint folder.

    Cycle listing reads the netted edges several times (degrees and three self-join
    branches) and cancellation reads them twice (size routing, then the drain). The table
    is bounded by the number of account pairs, far smaller than the transfers, so
    writing it once replaces repeated scans and aggregates of the input with reads of a
    small table.
    """
    return materialize(net_bilateral(transfers, eps), "netted")


def compress(transfers: DataFrame, max_len: int = DEFAULT_MAX_CYCLE, eps: Decimal = EPS,
             strategy: str = "auto", group_edge_limit: int = DEFAULT_GROUP_EDGE_LIMIT) -> DataFrame:
    """Shrink transfers per product while keeping every account's position.

    Drops null-ended and self transfers, merges parallel routes, nets opposite routes and
    cancels cycles of up to max_len edges. Products that cancel completely disappear and
    empty input gives empty output. Quantities of the result are exact decimals.
    """
    return cancel_cycles(netted_edges(transfers, eps), max_len, eps, strategy, group_edge_limit)


def compress_with_log(transfers: DataFrame, max_len: int = DEFAULT_MAX_CYCLE, eps: Decimal = EPS,
                      strategy: str = "auto", group_edge_limit: int = DEFAULT_GROUP_EDGE_LIMIT):
    """compress, also returning the visit log of every cycle (drained amounts)."""
    return cancel_cycles_with_log(netted_edges(transfers, eps), max_len, eps, strategy, group_edge_limit)


def compress_within(transfers: DataFrame, keys: list[str], **options) -> DataFrame:
    """compress for every combination of keys (a file, a date) on its own, all in one plan.

    Keys and product together are the product while netting, so cost and skew are those of
    single products however many combinations there are.
    """
    columns = [*keys, "product_id"]
    schema = T.StructType([transfers.schema[c] for c in columns])
    one = transfers.withColumn("product_id", F.to_json(F.struct(*columns)))
    out = compress(one.select("product_id", "acc_from", "acc_to", "quantity"), **options)
    return out.select(F.from_json("product_id", schema).alias("key"), "acc_from", "acc_to", "quantity").select(
        *[F.col(f"key.{c}").alias(c) for c in columns], "acc_from", "acc_to", "quantity")

"""Jobs over the paired transfer table (transfer_edges) of a data folder.

Each job takes a session and the folder holding the delivered tables, and returns a
DataFrame with rounded double quantities; exact amounts are used up to the last step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import EPS
from ledgerflow.functions.amounts import amount_literal, as_doubles, exact_quantity, total
from ledgerflow.functions.quantities import is_finite, percent_removed
from ledgerflow.operators import cycles as cyc
from ledgerflow.operators import flows, positions
from ledgerflow.operators.materialize import materialize
from ledgerflow.plans.netting import compress, compress_with_log, netted_edges
from ledgerflow.sources.tables import read_transfer_edges, table_path

EDGE_COLS = ["product_id", "acc_from", "acc_to"]


def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paired transfers of a data folder, requiring the four transfer columns."""
    return read_transfer_edges(spark, table_path(data_dir, "transfer_edges"))


def parquet_transfer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paired transfer unchanged; fails when a transfer column is missing."""
    return load_transfers(spark, data_dir)


def drop_self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers whose two accounts are present and differ, repeated rows kept."""
    return flows.drop_self_transfers(load_transfers(spark, data_dir))


def merge_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each directed route above 1e-10 after dropping self and null-ended transfers."""
    return as_doubles(flows.merge_parallel(load_transfers(spark, data_dir)), "quantity")


def net_bilateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one edge per product and account pair after offsetting opposite routes."""
    return as_doubles(flows.net_bilateral(load_transfers(spark, data_dir)), "quantity")


def dropped_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes dropped before netting because their total is negative, zero or dust."""
    return as_doubles(flows.dropped_routes(load_transfers(spark, data_dir)), "total")


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross inflow and outflow of each account in each product."""
    return as_doubles(positions.account_flows(load_transfers(spark, data_dir)), "inflow", "outflow")


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position of each account in each product, flat accounts omitted."""
    return as_doubles(positions.net_positions(load_transfers(spark, data_dir)), "net_balance")


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts sending or receiving each product."""
    return positions.active_accounts(load_transfers(spark, data_dir))


def find_cycles(spark: SparkSession, data_dir: str, max_len: int = 3) -> DataFrame:
    """Directed cycles of up to max_len edges of each product's netted graph, with bottleneck."""
    netted = netted_edges(load_transfers(spark, data_dir))
    return as_doubles(cyc.find_cycles(netted, max_len), "bottleneck")


def find_cycles_depth4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed cycles of three or four edges of each product's netted graph."""
    return find_cycles(spark, data_dir, max_len=4)


def compress_transfers(spark: SparkSession, data_dir: str, max_len: int = 3, strategy: str = "auto") -> DataFrame:
    """Paired transfers shrunk per product, cycles of up to max_len edges cancelled."""
    return as_doubles(compress(load_transfers(spark, data_dir), max_len, strategy=strategy), "quantity")


def compress_transfers_depth4(spark: SparkSession, data_dir: str) -> DataFrame:
    """compress_transfers with cycles of up to four edges cancelled."""
    return compress_transfers(spark, data_dir, max_len=4)


def compress_transfers_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """compress_transfers computed with parallel cancellation rounds for every product."""
    return compress_transfers(spark, data_dir, strategy="rounds")


def cycle_drain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount drained from each three-edge cycle at its visit during cancellation."""
    _, log = compress_with_log(load_transfers(spark, data_dir), 3)
    return as_doubles(log.select("product_id", "path", "visit", "drained"), "drained")


def residual_cycles_depth4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-edge cycles left in the output of three-edge cancellation."""
    out = compress(load_transfers(spark, data_dir), 3)
    return as_doubles(cyc.list_squares(out).select("product_id", "path", "bottleneck"), "bottleneck")


def _before_after(spark: SparkSession, data_dir: str):
    before = load_transfers(spark, data_dir)
    return before, compress(before, 3)


def positions_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's position before and after netting, and their signed difference."""
    before, after = _before_after(spark, data_dir)
    return as_doubles(positions.positions_before_after(before, after), "before", "after", "difference")


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose position moved by more than 1e-8 through netting."""
    before, after = _before_after(spark, data_dir)
    return as_doubles(positions.reconcile_positions(before, after), "before", "after", "difference")


def magnitude_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed absolute positions before and after netting, within 1e-6 or not."""
    before, after = _before_after(spark, data_dir)
    return as_doubles(positions.magnitude_check(before, after), "magnitude_before", "magnitude_after", "difference")


def conservation_report(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """One row deciding whether netting keeps every position; raises when enforced and not passed."""
    before, after = _before_after(spark, data_dir)
    report = as_doubles(positions.conservation_summary(before, after), "magnitude_before", "magnitude_after")
    if enforce:
        positions.assert_conserved(report.first())
    return report


def reduction_stats_of(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: transfers in and out, percent removed, products, quantity remaining.

    Both sets are tagged and unioned so that every figure comes from one aggregate.
    """
    b = before.select(F.lit(True).alias("is_in"), "product_id", amount_literal(0).alias("q"))
    a = after.select(F.lit(False).alias("is_in"), F.lit(None).cast("string").alias("product_id"),
                     exact_quantity(after).alias("q"))
    agg = b.unionByName(a).agg(F.count_if("is_in").alias("transfers_in"),
                               F.count_if(~F.col("is_in")).alias("transfers_out"),
                               F.count_distinct("product_id").alias("products"),
                               total("q").alias("quantity_out"))
    return as_doubles(agg, "quantity_out").select(F.col("transfers_in").cast("bigint"), F.col("transfers_out").cast("bigint"),
                      percent_removed(F.col("transfers_in"), F.col("transfers_out")).alias("percent_removed"),
                      F.col("products").cast("bigint"), "quantity_out")


def reduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far netting shrank the paired transfers."""
    before, after = _before_after(spark, data_dir)
    return reduction_stats_of(before, after)


def stamp_batch_id(spark: SparkSession, data_dir: str,
                   batch_id: str | None = "5f0c2a9e-0000-4000-8000-000000000001") -> DataFrame:
    """Every transfer with one batch id shared by all rows."""
    return stamp(load_transfers(spark, data_dir), batch_id)


def stamp(df: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Add batch_id: the given id, or one random version-4 UUID drawn once for the whole run."""
    return df.withColumn("batch_id", F.lit(batch_id or str(uuid.uuid4())))


def validate_transfer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and rule, the number of paired transfers unfit for netting."""
    t = load_transfers(spark, data_dir)
    q = F.col("quantity")
    rules = [
        ("acc_from_null", F.col("acc_from").isNull()),
        ("acc_to_null", F.col("acc_to").isNull()),
        ("self_transfer", F.col("acc_from").isNotNull() & (F.col("acc_from") == F.col("acc_to"))),
        ("quantity_null", q.isNull()),
        ("quantity_not_finite", q.isNotNull() & ~is_finite(q)),
        ("quantity_negative", q < 0),
        ("quantity_dust", is_finite(q) & (q >= 0) & (q <= F.lit(float(EPS)))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (t.select("product_id", F.explode(broken).alias("rule"))
            .groupBy("product_id", "rule").agg(F.count(F.lit(1)).alias("rows")))


def product_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: rows, accounts, routes, netted edges and triangles of its netting problem."""
    t = load_transfers(spark, data_dir)
    pairs = materialize(flows.pair_totals(t), "pair-totals")
    netted = flows.net_pairs(pairs)
    return _stage_counts(t, {
        "accounts": positions.active_accounts(t).select("product_id"),
        "routes": _routes_of(pairs),
        "netted_edges": netted.select("product_id"),
        "triangles": cyc.list_triangles(netted).select("product_id"),
    }, rows_name="rows")


def _routes_of(pairs: DataFrame) -> DataFrame:
    """The product of each directed route above 1e-10, from the totals of account pairs."""
    return pairs.select("product_id", F.explode(F.array("fwd", "rev")).alias("route")).filter(
        F.col("route") > amount_literal(EPS)).select("product_id")


def _stage_counts(transfers: DataFrame, stages: dict, rows_name: str) -> DataFrame:
    """Per product, the number of transfer rows and of each stage table's rows.

    Stage tables are tagged and unioned so that one aggregate yields every count.
    """
    parts = transfers.select("product_id", F.lit(rows_name).alias("stage"))
    for name, df in stages.items():
        parts = parts.unionByName(df.select("product_id", F.lit(name).alias("stage")))
    aggs = [F.count_if(F.col("stage") == n).cast("bigint").alias(n) for n in [rows_name, *stages]]
    return parts.groupBy("product_id").agg(*aggs).filter(F.col(rows_name) > 0)


def product_reduction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: rows in, routes, netted edges, edges out, quantity in and out, percent removed."""
    t = load_transfers(spark, data_dir)
    pairs = materialize(flows.pair_totals(t), "pair-totals")
    netted = flows.net_pairs(pairs)
    out = materialize(cyc.cancel_cycles(netted), "netted")

    def stage(df: DataFrame, name: str, quantity: Column | None = None) -> DataFrame:
        return df.select("product_id", F.lit(name).alias("stage"), (amount_literal(0) if quantity is None else quantity).alias("q"))

    stages = ["rows_in", "routes", "netted_edges", "edges_out"]
    union = (stage(t, "rows_in", exact_quantity(t)).unionByName(stage(_routes_of(pairs), "routes"))
             .unionByName(stage(netted, "netted_edges")).unionByName(stage(out, "edges_out", F.col("quantity"))))
    stats = union.groupBy("product_id").agg(
        *[F.count_if(F.col("stage") == s).cast("bigint").alias(s) for s in stages],
        total(F.when(F.col("stage") == "rows_in", F.col("q"))).alias("quantity_in"),
        total(F.when(F.col("stage") == "edges_out", F.col("q"))).alias("quantity_out"))
    return as_doubles(stats.filter(F.col("rows_in") > 0), "quantity_in", "quantity_out").select(
        "product_id", *stages, "quantity_in", "quantity_out",
        percent_removed(F.col("rows_in"), F.col("edges_out")).alias("percent_removed"))


def account_netting_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and product, gross deliveries and receipts before and after netting."""
    t = load_transfers(spark, data_dir)
    before = flows.drop_self_transfers(t)
    after = compress(t, 3)

    def entries(df: DataFrame, is_before: bool) -> DataFrame:
        sides = F.array(F.struct(F.col("acc_from").alias("account"), F.lit("out").alias("side")),
                        F.struct(F.col("acc_to").alias("account"), F.lit("in").alias("side")))
        exact = df.select("product_id", "acc_from", "acc_to", exact_quantity(df).alias("q"))
        return exact.select("product_id", F.lit(is_before).alias("is_before"), "q", F.inline(sides))

    def gross(side: str, is_before: bool) -> Column:
        return total(F.when((F.col("side") == side) & (F.col("is_before") == is_before), F.col("q")))

    sums = entries(before, True).unionByName(entries(after, False)).groupBy("product_id", "account").agg(
        F.bool_or("is_before").alias("seen_before"),
        gross("out", True).alias("out_before"), gross("in", True).alias("in_before"),
        gross("out", False).alias("out_after"), gross("in", False).alias("in_after"))
    figures = ["out_before", "in_before", "out_after", "in_after"]
    return as_doubles(sums.filter("seen_before").select("product_id", "account", *figures), *figures)


def approx_product_profile(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per product, exact rows and approximate distinct accounts and routes.

    DataSketches HLL sketches keep small sets as lists of hashed coupons, so small
    products are counted exactly, and switch to a dense sketch of 2^lg_config_k buckets
    (about 0.8 % standard error at 14) for large ones. Sketches merge map-side, so a hot
    product costs one sketch per task. Accounts get a prefix, since sketches skip empty text.
    """
    t = load_transfers(spark, data_dir)
    ends = F.array(F.col("acc_from"), F.col("acc_to"))
    route = F.when(F.col("acc_from").isNotNull() & F.col("acc_to").isNotNull(),
                   F.concat_ws("\u0000", "acc_from", "acc_to"))
    per_row = t.select("product_id", ends.alias("ends"), route.alias("route"))
    accounts = per_row.select("product_id", F.explode("ends").alias("account"), F.lit(None).cast("string").alias("route"),
                              F.lit(0).alias("row"))
    routes = per_row.select("product_id", F.lit(None).cast("string").alias("account"), "route", F.lit(1).alias("row"))
    sketches = (accounts.unionByName(routes).groupBy("product_id")
                .agg(F.sum("row").cast("bigint").alias("rows"),
                     F.hll_sketch_agg(F.concat(F.lit("="), "account"), lg_config_k).alias("a"),
                     F.hll_sketch_agg("route", lg_config_k).alias("r")))
    return sketches.select("product_id", "rows",
                           F.hll_sketch_estimate("a").cast("bigint").alias("approx_accounts"),
                           F.hll_sketch_estimate("r").cast("bigint").alias("approx_routes"))

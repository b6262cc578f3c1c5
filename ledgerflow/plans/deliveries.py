"""Settlement of delivered XML leg files, each delivery as a batch of its own.

All deliveries are settled in one plan. Under the target folder, each run writes
- accepted: the batch id of every settled delivery;
- transfers: the netted transfers, and instructions: the same as one XML document a delivery;
- refused: deliveries that break a rule, with their violations and invalid records;
- stats: what netting saved in each settled delivery.

The tables are kept from run to run; settling a delivery again replaces what it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import LEG_SUM
from ledgerflow.functions.amounts import as_decimals
from ledgerflow.functions.quantities import percent_removed
from ledgerflow.operators import pairing
from ledgerflow.operators.materialize import materialize
from ledgerflow.operators.run_tables import finished_runs, read_parts, write_run
from ledgerflow.plans.netting import compress_within
from ledgerflow.plans.settle import load_docs, load_leg_files
from ledgerflow.session import new_run_dir
from ledgerflow.sources import leg_xml, map_docs
from ledgerflow.sources.xml_sink import write_instruction_sets

ACCEPTED = "file_id long, path string, received_at timestamp, batch_id string"
REFUSED = "file_id long, path string, received_at timestamp, violations long, invalid_records long"
TRANSFERS = "file_id long, path string, product_id string, acc_from string, acc_to string, quantity decimal(38,12), batch_id string"
STATS = "file_id long, received_at timestamp, transfers_in long, transfers_out long, percent_removed double, products long"
SCHEMAS = {"accepted": ACCEPTED, "refused": REFUSED, "transfers": TRANSFERS, "stats": STATS}


def kept(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A table with the rows that the last finished run with a delivery wrote for it."""
    runs = finished_runs(spark, target)
    seen = [read_parts(spark, target, t, SCHEMAS[t]).select("file_id", "run") for t in ("accepted", "refused")]
    last = seen[0].unionByName(seen[1]).join(runs, "run").groupBy("file_id").agg(F.max_by("run", "number").alias("run"))
    return read_parts(spark, target, table, SCHEMAS[table]).join(last, ["file_id", "run"], "left_semi").drop("run")


def _refused(records: DataFrame, files: DataFrame) -> DataFrame:
    """Deliveries that break a rule in the file or in any record, with how often."""
    whole = files.select("file_id", "path", "received_at", F.lit(1).alias("violations"), F.lit(0).alias("invalid"))
    single = records.where(F.size("violations") > 0).select("file_id", "path", "received_at", F.size("violations").alias("violations"), F.lit(1).alias("invalid"))
    return whole.unionByName(single).groupBy("file_id", "path", "received_at").agg(
        F.sum("violations").alias("violations"), F.sum("invalid").alias("invalid_records"))


def settle_deliveries(spark: SparkSession, leg_files: DataFrame, accounts: DataFrame, target: str) -> None:
    """Pair and net every delivery on its own and write its transfers, instructions and figures.

    A delivery that repeats the path and body of an earlier one of leg_files is skipped; one that breaks any
    rule is refused as a whole. Legs whose partner came in another delivery settle with nobody.
    """
    parsed = materialize(leg_xml.parsed_files(leg_xml.first_deliveries(leg_files)), "parsed-leg-files")
    records = leg_xml.raw_records(parsed).withColumn("violations", leg_xml.record_violations())
    refused = materialize(_refused(records, leg_xml.file_violations(parsed)), "refused-deliveries")
    # written once, since a batch id drawn again would be another one
    accepted = materialize(parsed.select("file_id", "path", "received_at").join(refused, "file_id", "left_anti")
                           .withColumn("batch_id", F.expr("uuid()")), "accepted-deliveries")

    legs = leg_xml.landed_file_legs(records.join(refused, "file_id", "left_anti"))
    pairs = materialize(pairing.pair_legs(pairing.resolve_accounts(legs, accounts), order_cols=("leg_order",), within=("file_id",)), "pairs")
    netted = as_decimals(compress_within(pairs, ["file_id"]), LEG_SUM, "quantity")
    transfers = materialize(netted.join(accepted, "file_id").select("file_id", "path", "product_id", "acc_from", "acc_to", "quantity", "batch_id"),
                            "delivery-transfers")

    paired = pairs.groupBy("file_id").agg(F.count("*").alias("transfers_in"), F.count_distinct("product_id").alias("products"))
    left = transfers.groupBy("file_id").agg(F.count("*").alias("transfers_out"))
    stats = accepted.join(paired, "file_id").join(left, "file_id", "left").withColumn("transfers_out", F.coalesce("transfers_out", F.lit(0)))
    write_run(spark, target, {
        "accepted": accepted, "refused": refused, "transfers": transfers,
        "stats": stats.select("file_id", "received_at", "transfers_in", "transfers_out",
                              percent_removed(F.col("transfers_in"), F.col("transfers_out")).alias("percent_removed"), "products"),
    }, write_more=lambda run: write_instruction_sets(transfers, f"{target}/instructions/run={run}", "file_id"))


def settle_leg_files_each_delivery(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Netted transfers of every accepted delivery, each under its own batch id."""
    target = target or new_run_dir(spark, "settled_deliveries")
    settle_deliveries(spark, load_leg_files(spark, data_dir), map_docs.effective_map(load_docs(spark, data_dir)), target)
    return kept(spark, target, "transfers")


def settlement_batch_stats(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Transfers in and out, percent removed and products of every settled delivery."""
    target = target or new_run_dir(spark, "settled_deliveries")
    settle_deliveries(spark, load_leg_files(spark, data_dir), map_docs.effective_map(load_docs(spark, data_dir)), target)
    return kept(spark, target, "stats")

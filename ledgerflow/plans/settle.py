"""Settlement jobs: XML leg files and JSON map documents in, netted XML instructions out.

Intermediate tables that several actions reuse (pairs, netted transfers) are written to
the shared folder, which cuts their lineage and survives the loss of executors.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import LEG_SUM
from ledgerflow.functions.amounts import as_decimals, as_doubles, to_decimal
from ledgerflow.operators import pairing, positions
from ledgerflow.operators.materialize import materialize
from ledgerflow.plans.edge_jobs import load_transfers, reduction_stats_of
from ledgerflow.plans.netting import compress
from ledgerflow.session import output_dir
from ledgerflow.sources import leg_xml, map_docs
from ledgerflow.sources.tables import read_account_map_docs, read_leg_files, table_path
from ledgerflow.sources.xml_sink import read_instructions, write_instructions

log = logging.getLogger(__name__)

FIXED_BATCH_ID = "5f0c2a9e-0000-4000-8000-000000000001"
MAGNITUDES = ["magnitude_before", "magnitude_after"]


def load_leg_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_leg_files(spark, table_path(data_dir, "leg_files"))


def load_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_account_map_docs(spark, table_path(data_dir, "account_map_docs"))


# ---------------------------------------------------------------- XML leg files

def xml_leg_scan(spark: SparkSession, data_dir: str, malformed_path: str | None = None) -> DataFrame:
    """One row per Transfer record of every well-formed delivered leg file, fields as text.

    Files that are not well-formed are listed in a table at malformed_path, replacing an earlier one.
    """
    parsed = materialize(leg_xml.parsed_files(load_leg_files(spark, data_dir)), "parsed-leg-files")
    leg_xml.malformed_files(parsed).write.mode("overwrite").parquet(malformed_path or output_dir(spark, "malformed_leg_files"))
    return leg_xml.xml_leg_scan(parsed)


def validate_leg_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule each delivered leg file, or one of its records, breaks."""
    return leg_xml.validate_leg_files(load_leg_files(spark, data_dir))


def land_files(spark: SparkSession, leg_files: DataFrame, target: str) -> DataFrame:
    """Land first deliveries' valid records and quarantine bad files and records under target.

    Returns the landed legs as written; both tables are replaced on every run.
    """
    records, files = leg_xml.checked_file_records(leg_files)
    leg_xml.landed_file_legs(records).write.mode("overwrite").parquet(f"{target}/landed")
    leg_xml.quarantined_file_records(records, files).write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/landed")


def land_leg_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Typed legs landed from the delivered XML leg files."""
    return land_files(spark, load_leg_files(spark, data_dir), target or output_dir(spark, "landed_leg_files"))


def pair_leg_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers paired from the valid records of first deliveries of the XML leg files.

    Records are ordered by (received_at, path, leg_order); accounts come from the
    effective map of the valid documents.
    """
    records, _ = leg_xml.checked_file_records(load_leg_files(spark, data_dir))
    resolved = pairing.resolve_accounts(leg_xml.landed_file_legs(records),
                                        map_docs.effective_map(load_docs(spark, data_dir)))
    return pairing.pair_legs(resolved, order_cols=("received_at", "path", "leg_order"))


# ---------------------------------------------------------------- settlement

@dataclass
class Settlement:
    """Outcome of one settlement run."""
    instructions: DataFrame
    stats: dict
    summary: dict | None = None


def _pairs_from_files(spark: SparkSession, leg_files: DataFrame, docs: DataFrame, target: str) -> DataFrame:
    landed = land_files(spark, leg_files, f"{target}_landing")
    map_docs.validate_account_map(docs).write.mode("overwrite").parquet(f"{target}_map_quarantine")
    resolved = pairing.resolve_accounts(landed, map_docs.effective_map(docs))
    pairs = pairing.pair_legs(resolved, order_cols=("received_at", "path", "leg_order"))
    return materialize(pairing.as_transfers(pairs), "pairs")


def _report(figures: DataFrame, path: str) -> dict:
    """Write a report of one row as a table, replacing an earlier one, and return the row."""
    figures.write.mode("overwrite").parquet(path)
    return figures.sparkSession.read.schema(figures.schema).parquet(path).first().asDict()


CHECKED = ("transfers_in bigint, transfers_out bigint, percent_removed double, products bigint, mismatched_accounts bigint, "
           "magnitude_before decimal(38,12), magnitude_after decimal(38,12), passed boolean, written boolean")


def _write_summary(spark: SparkSession, figures: dict, path: str) -> None:
    """Write the figures of a checked settlement as a table of one row, replacing an earlier one."""
    row = tuple(figures[f.split()[0]] for f in CHECKED.split(", "))
    spark.createDataFrame([row], CHECKED).coalesce(1).write.mode("overwrite").parquet(path)


def settle(spark: SparkSession, leg_files: DataFrame, docs: DataFrame, out_path: str,
           check: bool = False, enforce: bool = True, batch_id: str | None = None) -> Settlement:
    """Land, pair, net with cycle cancellation, stamp one batch id and write XML instructions.

    Tables written beside out_path, named after it: _landing holds the landed legs and the
    quarantined files and records, _map_quarantine the map documents that break a rule,
    _reduction the reduction statistics and, with check, _conservation the position check and
    _summary all figures with whether the file was written.

    With check, positions of the pairs and of the netted transfers are compared first and
    the file is written only when they agree; with enforce a failed check then raises.
    """
    out_path = out_path.rstrip("/")
    pairs = _pairs_from_files(spark, leg_files, docs, out_path)
    netted = materialize(compress(pairs), "settled")
    batch = batch_id or str(uuid.uuid4())
    stats = _report(reduction_stats_of(pairs, netted), f"{out_path}_reduction")
    log.info("settlement: %s transfers in, %s out, %s%% removed, %s products", stats["transfers_in"],
             stats["transfers_out"], stats["percent_removed"], stats["products"])
    summary = None
    if check:
        summary = _report(as_decimals(positions.conservation_summary(pairs, netted), LEG_SUM, *MAGNITUDES), f"{out_path}_conservation")
        summary["written"] = bool(summary["passed"])
        if not summary["passed"]:
            _write_summary(spark, {**stats, **summary}, f"{out_path}_summary")
            if enforce:
                positions.assert_conserved(summary)
            return Settlement(netted.filter(F.lit(False)), stats, summary)
    stamped = netted.select("product_id", "acc_from", "acc_to", to_decimal("quantity", LEG_SUM).alias("quantity"),
                            F.lit(batch).alias("batch_id"))
    write_instructions(stamped, out_path)
    if check:
        _write_summary(spark, {**stats, **summary}, f"{out_path}_summary")
    written = read_instructions(spark, out_path, "decimal(38,12)")
    return Settlement(written, stats, summary)


def settle_paths(spark: SparkSession, legs_path: str, map_path: str, out_path: str, check: bool = False,
                 batch_id: str | None = None) -> Settlement:
    """Settle XML leg files and JSON map documents read from storage paths (files or globs).

    With check, the instruction file is written only when every position is kept, and a
    failed check raises with the number of mismatched accounts.
    """
    from ledgerflow.sources.files import read_leg_file_paths, read_map_doc_paths
    return settle(spark, read_leg_file_paths(spark, legs_path), read_map_doc_paths(spark, map_path), out_path,
                  check=check, enforce=True, batch_id=batch_id)


def settle_end_to_end(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Netted transfer instructions of the delivered leg files, as written to XML."""
    out_path = out_path or output_dir(spark, "instructions_end_to_end")
    return settle(spark, load_leg_files(spark, data_dir), load_docs(spark, data_dir), out_path).instructions


def settle_end_to_end_checked(spark: SparkSession, data_dir: str, out_path: str | None = None,
                              enforce: bool = False) -> DataFrame:
    """Settle with every check on; one summary row, the XML written only when positions are kept."""
    out_path = out_path or output_dir(spark, "instructions_end_to_end_checked")
    settle(spark, load_leg_files(spark, data_dir), load_docs(spark, data_dir), out_path, check=True, enforce=enforce)
    return spark.read.schema(CHECKED).parquet(f"{out_path.rstrip('/')}_summary")


class RefusedDelivery(ValueError):
    """Raised when a delivery is refused because one of its files breaks a rule."""


VERDICT = ("accepted boolean, invalid_files bigint, invalid_documents bigint, fault_file_id bigint, fault_leg_order bigint, "
           "fault_field string, fault_rule string, transfers_in bigint, transfers_out bigint, written boolean")
# Within a record, missing fields are named first, in this order, then a faulty quantity, then a faulty side.
FAULT_FIELDS = ["ProductId", "PortfolioNumber", "Quantity", "Side", "TransferId"]
LATER_FAULTS = {"numeric": 1, "side": 2}


def leg_file_faults(leg_files: DataFrame) -> dict:
    """The number of invalid leg files, and the first fault in order of arrival, file and record."""
    rank = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(n)) for rule, n in LATER_FAULTS.items()], F.lit(0))
    field_rank = F.array_position(F.array(*[F.lit(f) for f in FAULT_FIELDS]), F.col("field"))
    faults = leg_xml.validate_leg_files(leg_files).join(leg_files.select("file_id", "received_at"), "file_id")
    fault = F.min_by(F.struct("file_id", "leg_order", "field", "rule"), F.struct("received_at", "file_id", "leg_order", rank, field_rank))
    found = faults.agg(F.count_distinct("file_id").alias("invalid_files"), fault.alias("fault")).first()
    first = found["fault"].asDict() if found["fault"] else dict.fromkeys(["file_id", "leg_order", "field", "rule"])
    return {"invalid_files": found["invalid_files"], **{f"fault_{name}": value for name, value in first.items()}}


def settle_if_valid(spark: SparkSession, leg_files: DataFrame, docs: DataFrame, out_path: str, enforce: bool = True) -> DataFrame:
    """Settle with every check on, but only when no leg file and no map document breaks a rule.

    Returns one row with the verdict. A refused delivery is not netted and nothing is written, so
    earlier output stays; with enforce it raises RefusedDelivery, naming the first fault.
    """
    verdict = leg_file_faults(leg_files)
    verdict["invalid_documents"] = map_docs.validate_account_map(docs).agg(F.count_distinct("doc_id")).first()[0]
    verdict["accepted"] = verdict["invalid_files"] == 0 and verdict["invalid_documents"] == 0
    verdict |= {"transfers_in": None, "transfers_out": None, "written": False}
    if verdict["accepted"]:
        done = settle(spark, leg_files, docs, out_path, check=True, enforce=enforce)
        verdict |= {name: {**done.stats, **done.summary}[name] for name in ("transfers_in", "transfers_out", "written")}
    elif enforce:
        record = "" if verdict["fault_leg_order"] is None else f", record {verdict['fault_leg_order']}, {verdict['fault_field']}"
        raise RefusedDelivery(f"leg file {verdict['fault_file_id']}{record} breaks the rule {verdict['fault_rule']}"
                              if verdict["invalid_files"] else f"{verdict['invalid_documents']} invalid map documents")
    return spark.createDataFrame([tuple(verdict[column.split()[0]] for column in VERDICT.split(", "))], VERDICT)


def settle_or_refuse(spark: SparkSession, data_dir: str, out_path: str | None = None, enforce: bool = False) -> DataFrame:
    """Settle the delivered leg files if all input is valid; one row with the verdict and the first fault."""
    out_path = out_path or output_dir(spark, "instructions_if_valid")
    return settle_if_valid(spark, load_leg_files(spark, data_dir), load_docs(spark, data_dir), out_path, enforce)


def settle_parquet_transfers(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             batch_id: str | None = None) -> DataFrame:
    """Net paired Parquet transfers into XML instructions.

    Reduction statistics and the position check are written as tables beside out_path, named
    after it with _reduction and _conservation added.
    """
    out_path = (out_path or output_dir(spark, "instructions_parquet")).rstrip("/")
    before = load_transfers(spark, data_dir)
    netted = materialize(compress(before), "settled")
    _report(reduction_stats_of(before, netted), f"{out_path}_reduction")
    _report(as_doubles(positions.conservation_summary(before, netted), *MAGNITUDES), f"{out_path}_conservation")
    stamped = as_doubles(netted, "quantity").withColumn("batch_id", F.lit(batch_id or str(uuid.uuid4())))
    write_instructions(stamped, out_path)
    return read_instructions(spark, out_path, "double")


def xml_sink_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Netted transfers written as XML instructions with a fixed batch id, then read back."""
    out_path = out_path or output_dir(spark, "instructions_roundtrip")
    netted = as_doubles(compress(load_transfers(spark, data_dir)), "quantity")
    write_instructions(netted.withColumn("batch_id", F.lit(FIXED_BATCH_ID)), out_path)
    return read_instructions(spark, out_path, "double")

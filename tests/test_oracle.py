"""Jobs over the delivered tables against DuckDB expected-result SQL."""

import pytest

from ledgerflow.plans import leg_jobs, recovery, remap, settle
from ledgerflow.plans.sql import load
from tests.oracle import assert_same_rows, data_dir

NAMES = ["parquet_transfer_scan", "drop_self_transfers", "merge_parallel", "net_bilateral", "dropped_route_report",
         "account_flows", "net_positions", "active_accounts", "find_cycles", "validate_transfer_edges", "stamp_batch_id"]


LEG_NAMES = ["duplicate_leg_report", "split_transfer_report", "transfer_product_conflicts", "validate_legs",
             "land_leg_records", "leg_violation_summary", "leg_file_summary", "rejected_files"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LEG_NAMES)
def test_leg_jobs_match_expected_sql(spark, name, sf):
    folder = data_dir(sf)
    assert_same_rows(getattr(leg_jobs, name)(spark, folder), load(name), folder)


NETTED_NAMES = ["compress_transfers", "positions_before_after", "reconcile_positions", "magnitude_check",
                "conservation_report", "reduction_stats", "product_reduction_stats", "account_netting_savings",
                "residual_cycles_depth4", "cycle_drain_log", "find_cycles_depth4", "compress_transfers_depth4",
                "product_size_profile"]


def test_instruction_round_trip_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(settle.xml_sink_roundtrip(spark, folder), load("xml_sink_roundtrip"), folder)


MAP_AND_PAIR_NAMES = ["validate_account_map", "json_account_map_scan", "account_map_upsert", "account_map_conflicts",
                      "map_document_summary", "resolve_accounts", "pair_legs", "pair_legs_strict",
                      "pairing_status_summary", "positions_from_legs", "bilateral_obligations_from_legs",
                      "dropped_transfer_report", "unmapped_portfolio_report", "settle_leg_table", "settle_each_file"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [leg_jobs.trace_transfers, remap.restate_positions_after_remap,
                                 leg_jobs.account_map_history,
                                 leg_jobs.position_report, recovery.recover_lost_transfers,
                                 ])
def test_settlement_follow_ups_match_expected_sql(spark, job, sf):
    folder = data_dir(sf)
    assert_same_rows(job(spark, folder), load(job.__name__), folder)

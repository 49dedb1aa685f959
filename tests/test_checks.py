"""Data-quality, manifest, published-output and analytics jobs against the reference SQL."""

from __future__ import annotations

import pytest

from skylanes.plans import analytics as an
from skylanes.plans import published as pb
from skylanes.plans import quality as qa
from tests.support import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (qa.airports_without_admin, qa.AIRPORTS_WITHOUT_ADMIN_SQL.format(id_column="id_1")),
    (lambda s, d: qa.airports_without_admin(s, d, "admin4"), qa.AIRPORTS_WITHOUT_ADMIN_SQL.format(id_column="id_4")),
    (qa.validate_extract_rows, qa.QUARANTINED_ROWS_SQL),
    (qa.duplicate_extract_rows, qa.DUPLICATE_EXTRACT_ROWS_SQL),
    (qa.late_rows_report, qa.LATE_ROWS_SQL),
    (qa.lookup_duplicate_codes, qa.LOOKUP_DUPLICATE_CODES_SQL),
    (qa.lookup_coverage_by_level, qa.LOOKUP_COVERAGE_SQL),
    (qa.calendar_check, qa.CALENDAR_CHECK_SQL),
    (qa.level_reconciliation, qa.LEVEL_RECONCILIATION_SQL),
    (qa.cabin_split_mismatch, qa.CABIN_SPLIT_MISMATCH_SQL),
    (qa.airport_code_variants, qa.AIRPORT_CODE_VARIANTS_SQL),
    (qa.input_manifest, qa.INPUT_MANIFEST_SQL),
    (qa.processed_manifest, qa.PROCESSED_MANIFEST_SQL),
    (qa.pending_files, qa.PENDING_BY_MONTH_SQL.format(level="admin1")),
    (lambda s, d: qa.pending_files(s, d, "admin0"), qa.PENDING_BY_MONTH_SQL.format(level="admin0")),
    (qa.ledger_current_state, qa.LEDGER_CURRENT_STATE_SQL),
    (qa.extract_file_summary, qa.EXTRACT_FILE_SUMMARY_SQL),
    (an.node_strength_weekly, an.NODE_STRENGTH_SQL),
    (an.net_flow_pairs, an.NET_FLOW_PAIRS_SQL),
    (an.domestic_share_weekly, an.DOMESTIC_SHARE_SQL),
    (an.week_over_week_change, an.WEEK_OVER_WEEK_SQL),
    (an.monthly_od_rollup, an.MONTHLY_OD_ROLLUP_SQL),
    (an.top_destinations_per_origin, an.TOP_DESTINATIONS_SQL),
    (an.transit_hub_volume, an.TRANSIT_HUB_VOLUME_SQL),
    (an.new_routes_report, an.NEW_ROUTES_SQL),
    (an.flow_anomalies, an.FLOW_ANOMALIES_SQL),
    (an.yearly_country_totals, an.YEARLY_COUNTRY_TOTALS_SQL),
    (an.cabin_class_flows, an.CABIN_CLASS_FLOWS_SQL),
    (an.flight_leg_flows, an.FLIGHT_LEG_FLOWS_SQL),
    (an.route_stopover_share, an.ROUTE_STOPOVER_SHARE_SQL),
    (an.week_completeness, an.WEEK_COMPLETENESS_SQL),
    (an.od_admin_levels_summary, an.OD_ADMIN_LEVELS_SUMMARY_SQL),
    (pb.published_week_totals, pb.PUBLISHED_WEEK_TOTALS_SQL),
    (pb.compact_published_weeks, pb.COMPACT_PUBLISHED_SQL),
    (pb.published_drift, pb.PUBLISHED_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"case{i}" for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    d = data_dir(folder)
    expected = duckdb_rows(sql, d)
    actual = spark_rows(job(spark, d))
    assert_same_rows(actual, expected)

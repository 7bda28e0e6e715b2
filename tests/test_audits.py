import pytest

from ledgerlens.plans import accounts as account_plans
from ledgerlens.plans import audit, extracts, meters

from conftest import assert_same_rows

CASES = [
    (audit.ledger_balance_check, audit.LEDGER_BALANCE_CHECK_SQL),
    (audit.segment_continuity_check, audit.SEGMENT_CONTINUITY_CHECK_SQL),
    (audit.ledger_duplicate_loads, audit.LEDGER_DUPLICATE_LOADS_SQL),
    (audit.ledger_column_profile, audit.LEDGER_COLUMN_PROFILE_SQL),
    (audit.ledger_exclusion_reasons, audit.LEDGER_EXCLUSION_REASONS_SQL),
    (audit.period_format_audit, audit.PERIOD_FORMAT_AUDIT_SQL),
    (audit.channel_mapping_coverage, audit.CHANNEL_MAPPING_COVERAGE_SQL),
    (audit.unmapped_channel_report, audit.UNMAPPED_CHANNEL_REPORT_SQL),
    (extracts.consolidate_extract_files, extracts.CONSOLIDATE_EXTRACT_FILES_SQL),
    (extracts.extract_overlap_conflicts, extracts.EXTRACT_OVERLAP_CONFLICTS_SQL),
    (extracts.source_overlap_report, extracts.SOURCE_OVERLAP_REPORT_SQL),
    (meters.meter_read_quality, meters.METER_READ_QUALITY_SQL),
    (meters.meter_read_gaps, meters.METER_READ_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), sql, data_dir)

EXTRA = [
    (extracts.extract_quarantine, extracts.EXTRACT_QUARANTINE_SQL),
    (account_plans.account_determination_changes, account_plans.ACCOUNT_DETERMINATION_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", EXTRA, ids=[c[0].__name__ for c in EXTRA])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_added_reports_match_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    df = query(spark, data_dir)
    assert_same_rows(df, sql, data_dir)

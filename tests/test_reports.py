import pytest

from ledgerlens.plans import accounts, actuals, allocation, meters, performance, quality, runs, trends

from conftest import assert_same_rows

CASES = [
    (allocation.build_allocation_swimlanes, allocation.BUILD_ALLOCATION_SWIMLANES_SQL),
    (allocation.swimlane_lane_totals, allocation.SWIMLANE_LANE_TOTALS_SQL),
    (allocation.swimlane_lane_pivot, allocation.SWIMLANE_LANE_PIVOT_SQL),
    (allocation.swimlane_dropped_gains, allocation.SWIMLANE_DROPPED_GAINS_SQL),
    (allocation.portfolio_movement_bridge, allocation.PORTFOLIO_MOVEMENT_BRIDGE_SQL),
    (trends.gains_year_to_date, trends.GAINS_YEAR_TO_DATE_SQL),
    (trends.rolling_three_month_gains, trends.ROLLING_THREE_MONTH_GAINS_SQL),
    (trends.gains_year_over_year, trends.GAINS_YEAR_OVER_YEAR_SQL),
    (trends.quarterly_gains_by_channel, trends.QUARTERLY_GAINS_BY_CHANNEL_SQL),
    (trends.top_channels_per_month, trends.TOP_CHANNELS_PER_MONTH_SQL),
    (trends.channel_mix_share, trends.CHANNEL_MIX_SHARE_SQL),
    (trends.term_mix_by_premise, trends.TERM_MIX_BY_PREMISE_SQL),
    (trends.channel_gain_concentration, trends.CHANNEL_GAIN_CONCENTRATION_SQL),
    (quality.publish_qc_report, quality.PUBLISH_QC_REPORT_SQL),
    (quality.qc_mom_spikes, quality.QC_MOM_SPIKES_SQL),
    (quality.qc_zero_channels, quality.QC_ZERO_CHANNELS_SQL),
    (quality.qc_min_rows, quality.QC_MIN_ROWS_SQL),
    (quality.qc_expected_channels, quality.QC_EXPECTED_CHANNELS_SQL),
    (quality.qc_discrepancies, quality.QC_DISCREPANCIES_SQL),
    (performance.actual_vs_projected, performance.ACTUAL_VS_PROJECTED_SQL),
    (performance.reconcile_gain_counts, performance.RECONCILE_GAIN_COUNTS_SQL),
    (performance.projection_attainment_ytd, performance.PROJECTION_ATTAINMENT_YTD_SQL),
    (performance.projection_version_changes, performance.PROJECTION_VERSION_CHANGES_SQL),
    (performance.reconcile_accounts_to_ledger, performance.RECONCILE_ACCOUNTS_TO_LEDGER_SQL),
    (performance.ledger_plan_vs_actual, performance.LEDGER_PLAN_VS_ACTUAL_SQL),
    (accounts.accounts_current_state, accounts.ACCOUNTS_CURRENT_STATE_SQL),
    (accounts.allocation_extended, accounts.ALLOCATION_EXTENDED_SQL),
    (accounts.tax_determination_audit, accounts.TAX_DETERMINATION_AUDIT_SQL),
    (accounts.account_retention_by_channel, accounts.ACCOUNT_RETENTION_BY_CHANNEL_SQL),
    (accounts.usage_under_wrong_tax, accounts.USAGE_UNDER_WRONG_TAX_SQL),
    (actuals.resolve_mirrored_gains, actuals.RESOLVE_MIRRORED_GAINS_SQL),
    (actuals.mirror_conflict_rows, actuals.MIRROR_CONFLICT_ROWS_SQL),
    (allocation.extend_swimlanes_by_account_mix, allocation.EXTEND_SWIMLANES_BY_ACCOUNT_MIX_SQL),
    (meters.calendar_month_usage, meters.CALENDAR_MONTH_USAGE_SQL),
    (performance.full_year_outlook, performance.FULL_YEAR_OUTLOOK_SQL),
    (runs.customer_level_run, runs.CUSTOMER_LEVEL_RUN_SQL),
    (runs.performance_tracking_run, runs.PERFORMANCE_TRACKING_RUN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), sql, data_dir)

"""Physical plans keep the properties the reports rely on at scale."""

import contextlib
import io

import pytest

from ledgerlens.plans import accounts, actuals, allocation, audit, meters, performance, quality, trends


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scope_filters_reach_the_scan_and_columns_are_pruned(spark, sf_small):
    plan = _plan(actuals.consolidate_actual_rollup(spark, sf_small))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for test in (
        "EqualTo(CATEGORY,MASS_PORTFOLIO_ACTUAL)",
        "StringStartsWith(YEARMONTH,2024)",
        "StringStartsWith(YEARMONTH,2025)",
        "In(CUSTOMER_FLAG, [B_MASS_MTM,B_MASS_TERM])",
        "Not(EqualTo(CHANNEL,BD_MASS))",
        "IsNull(BRAND_NAME)",
    ):
        assert test in pushed
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "loaded_at" not in schema


def test_ledger_is_pre_aggregated_before_it_moves(spark, sf_small):
    plan = _plan(actuals.extract_usage_by_source(spark, sf_small))
    # Node details are listed from the scan upwards: the partial sums come before the shuffle.
    details = plan[plan.index("\n(1) "):]
    assert details.index("partial_sum") < details.index(") Exchange")


def test_latest_versions_aggregate_partially(spark, sf_small):
    plan = _plan(accounts.accounts_current_state(spark, sf_small))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_whole_ledger_rows_are_compared_only_if_their_hash_repeats(spark, sf_small):
    plan = _plan(audit.ledger_duplicate_loads(spark, sf_small))
    details = plan[plan.index("\n(1) "):]
    assert details.index("LeftSemi") < details.index("Keys [14]")
    assert "SortMergeJoin" not in plan
    # Node names at the start of the plan: whole rows pass the bitmap between the scan and their first shuffle.
    tree = plan[:plan.index("\n(1) ")].split("ShuffledHashJoin LeftSemi")[1].splitlines()
    assert "Exchange" in tree[1] and "BroadcastHashJoin LeftSemi" in tree[2]


@pytest.mark.parametrize("report", [accounts.usage_band_migration, meters.meter_read_quality])
def test_account_ids_are_not_sent_to_every_task(spark, sf_small, report):
    assert "BroadcastHashJoin" not in _plan(report(spark, sf_small))


CORE = [
    actuals.consolidate_actual_rollup, allocation.build_allocation_swimlanes,
    trends.gains_year_over_year, quality.qc_mom_spikes, performance.actual_vs_projected,
    performance.reconcile_gain_counts, accounts.usage_buckets, accounts.tax_determination_audit,
    audit.ledger_column_profile, audit.ledger_duplicate_loads, meters.meter_read_quality,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_core_reports_stay_in_the_jvm(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_ledger_is_read_once_per_findings_table(spark, sf_small):
    plan = _plan(quality.qc_discrepancies(spark, sf_small))
    assert "Scan parquet" not in plan

"""Laws the reports must keep, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.plans import accounts, actuals, allocation, audit, trends
from ledgerlens.sources import tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def _one(df, expr):
    return df.agg(expr).collect()[0][0]


def test_classification_keeps_rows(spark, data_dir):
    assert actuals.classify_segments(spark, data_dir).count() == actuals.ledger_rows_in_scope(spark, data_dir).count()


def test_rollup_total_equals_deduplicated_gains(spark, data_dir):
    usage = actuals.union_dedupe_usage(spark, data_dir)
    rollup = actuals.consolidate_actual_rollup(spark, data_dir)
    assert _one(rollup, F.sum("GainCount")) == _one(usage, F.sum(F.coalesce("Gains", F.lit(0))))


def test_repeating_a_warehouse_changes_nothing(spark, data_dir):
    ledger = tables.ledger(spark, data_dir)
    base = usage_ops.extract_usage_by_source(ledger)
    # A fourth warehouse whose rows all repeat the snowflake extract.
    mirror = base.where("source_system = 'snowflake'").withColumn("source_system", F.lit("mirror"))
    a = rollup_ops.actual_rollup(usage_ops.union_dedupe(base)).collect()
    b = rollup_ops.actual_rollup(usage_ops.union_dedupe(base.unionByName(mirror))).collect()
    assert a == b


def test_swimlanes_plus_dropped_equal_rollup(spark, data_dir):
    rollup_total = _one(actuals.consolidate_actual_rollup(spark, data_dir), F.sum("GainCount"))
    lanes_total = _one(allocation.build_allocation_swimlanes(spark, data_dir), F.sum("GainCount"))
    dropped = allocation.swimlane_dropped_gains(spark, data_dir)
    assert lanes_total + _one(dropped, F.sum("dropped_gains")) == rollup_total
    assert dropped.where("rollup_gains <> swimlane_gains + dropped_gains").count() == 0


def test_lane_totals_add_up_per_month(spark, data_dir):
    lanes = allocation.build_allocation_swimlanes(spark, data_dir).groupBy("YearLook", "MonthLook").agg(
        F.sum("GainCount").alias("t")
    )
    totals = allocation.swimlane_lane_totals(spark, data_dir).groupBy("YearLook", "MonthLook").agg(
        F.sum("GainCount").alias("t")
    )
    assert sorted(map(tuple, lanes.collect())) == sorted(map(tuple, totals.collect()))
    pivot = allocation.swimlane_lane_pivot(spark, data_dir)
    assert pivot.where("Total <> RES_MTM + RES_TERM + BUS_MTM + BUS_TERM + UNALLOCATED").count() == 0


def test_shares_add_to_one_hundred(spark, data_dir):
    shares = trends.channel_mix_share(spark, data_dir).where("MonthGains <> 0")
    sums = shares.groupBy("YearLook", "MonthLook").agg(F.sum("SharePct").alias("s")).collect()
    assert sums and all(abs(r["s"] - 100.0) < 1e-6 for r in sums)


def test_profile_counts_add_up(spark, data_dir):
    n = tables.ledger(spark, data_dir).count()
    profile = audit.ledger_column_profile(spark, data_dir).collect()
    assert len(profile) == 14
    assert all(r["non_null"] + r["nulls"] == n for r in profile)


def test_duplicate_copies_add_up(spark, data_dir):
    ledger = tables.ledger(spark, data_dir)
    extra = _one(audit.ledger_duplicate_loads(spark, data_dir), F.sum(F.col("copies") - 1))
    assert extra == ledger.count() - ledger.distinct().count()


def test_exclusion_reasons_add_up(spark, data_dir):
    reasons = audit.ledger_exclusion_reasons(spark, data_dir)
    assert _one(reasons, F.sum("rows")) == tables.ledger(spark, data_dir).count()
    in_scope = {r[0]: r[1] for r in reasons.where("reason = 'IN_SCOPE'").select("source_system", "rows").collect()}
    scoped = {r[0]: r[1] for r in actuals.ledger_rows_in_scope(spark, data_dir).groupBy("source_system").count().collect()}
    assert in_scope == scoped


def test_allocation_conserves_accounts_and_gains(spark, data_dir):
    current = accounts.current_accounts(spark, data_dir)
    alloc = accounts.allocation_extended(spark, data_dir)
    assert _one(alloc, F.sum("Accounts")) == current.count()
    assert _one(alloc, F.sum("GainCount")) == _one(current, F.sum("GainCount"))

"""Hand-checked cases: each row of the small ledger below targets one rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.channels import matrix_channel, term_mtm
from ledgerlens.operators import accounts as acct_ops
from ledgerlens.operators import allocation, quality, rollup, trends, usage
from ledgerlens.operators.scope import rows_in_scope
from ledgerlens.sources import tables

LOADED = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)

# Made-up ledger rows: 1-7 are in scope; 8-12 fail the category, brand, year, flag and
# channel tests in that order; 13 has a null channel, which the channel test also drops.
GOLDEN = [
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "WEB SEARCH", "RES", "B_MASS_MTM", 100, 10, 1, 2, 3, 106),
    ("202401", "MASS_PORTFOLIO_ACTUAL", None, "WEB SEARCH", "RES", "B_MASS_MTM", 50, 5, 0, 0, 1, 54),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "WEB_SEARCH", "RES", "B_MASS_MTM", 20, 7, 0, 0, 0, 27),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "REACTIVE", "BUS", "B_MASS_TERM", 30, -4, 0, 0, 0, 26),
    ("202402", "MASS_PORTFOLIO_ACTUAL", "TXU", "", "RES", "B_MASS_MTM", 10, 3, 0, 0, 0, 13),
    ("202402", "MASS_PORTFOLIO_ACTUAL", "TXU", "KIOSK", None, "B_MASS_TERM", 10, 6, 0, 0, 0, 16),
    ("202512", "MASS_PORTFOLIO_ACTUAL", "TXU", "BD_MASS - POLR", "RES", "B_MASS_MTM", 10, None, 0, 0, 0, 10),
    ("202401", "MASS_PORTFOLIO_PROJ", "TXU", "DM", "RES", "B_MASS_MTM", 0, 99, 0, 0, 0, 99),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "ACME", "DM", "RES", "B_MASS_MTM", 0, 99, 0, 0, 0, 99),
    ("202312", "MASS_PORTFOLIO_ACTUAL", "TXU", "DM", "RES", "B_MASS_MTM", 0, 99, 0, 0, 0, 99),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "DM", "RES", "B_LARGE", 0, 99, 0, 0, 0, 99),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "BD_MASS", "RES", "B_MASS_MTM", 0, 99, 0, 0, 0, 99),
    ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", None, "RES", "B_MASS_MTM", 0, 99, 0, 0, 0, 99),
]


@pytest.fixture
def ledger(spark):
    rows = [(*r, "snowflake", LOADED) for r in GOLDEN]
    return spark.createDataFrame(rows, schemas.LEDGER)


def _rollup(ledger_df):
    return rollup.actual_rollup(usage.union_dedupe(usage.extract_usage_by_source(ledger_df)))


def test_scope_keeps_seven_rows(ledger):
    assert rows_in_scope(ledger).count() == 7


def test_usage_merges_rows_one_and_two(ledger):
    u = usage.extract_usage_by_source(ledger).where("CHANNEL = 'WEB SEARCH'").collect()
    assert len(u) == 1
    assert [u[0][m] for m in ("BegCount", "Gains", "RollIn", "RollOut", "Loss", "EndCount")] == [150, 15, 1, 2, 4, 160]


def test_golden_rollup_rows_and_order(ledger):
    got = [tuple(r) for r in _rollup(ledger).collect()]
    assert got == [
        (2024, 1, "REACTIVE", "CALL CENTER", "Reactive", "BUS", "TERM", -4),
        (2024, 1, "WEB SEARCH", "Web Search", "Web Search", "RES", "MTM", 15),
        (2024, 1, "WEB_SEARCH", "Web Search", "Web Search", "RES", "MTM", 7),
        (2024, 2, "", "Other", "Reactive", "RES", "MTM", 3),
        (2024, 2, "KIOSK", "Unknown", "Reactive", None, "TERM", 6),
        (2025, 12, "BD_MASS - POLR", "POLR", "POLR", "RES", "MTM", 0),
    ]


def test_swimlanes_drop_null_keys_unless_asked(ledger):
    r = _rollup(ledger)
    lanes = allocation.allocation_swimlanes(r).collect()
    assert len(lanes) == 4 and sum(x["GainCount"] for x in lanes) == 21
    kept = allocation.allocation_swimlanes(r, drop_null_keys=False).collect()
    assert len(kept) == 5 and sum(x["GainCount"] for x in kept) == 27


def test_qc_report_golden_and_empty(ledger):
    r = quality.qc_report(_rollup(ledger)).collect()[0]
    assert (r["rows"], r["min_gain"], r["max_gain"], r["issues"]) == (6, -4, 15, ["Negative GainCount detected."])
    empty = quality.qc_report(_rollup(ledger.where(F.lit(False)))).collect()[0]
    assert (empty["rows"], empty["min_gain"], empty["max_gain"], empty["issues"]) == (0, 0, 0, [])


def test_channel_and_term_rules_are_exact(spark):
    # Made-up channel and flag spellings around the exact ones.
    df = spark.createDataFrame(
        [("web search", None), (" DM", "B_LARGE"), ("BD_MASS", "b_mass_term"), (None, "B_MASS_TERM")],
        "CHANNEL string, CUSTOMER_FLAG string",
    )
    got = df.select(matrix_channel().alias("m"), term_mtm().alias("t")).collect()
    assert [(r["m"], r["t"]) for r in got] == [
        ("Unknown", "MTM"), ("Unknown", "MTM"), ("Unknown", "MTM"), ("Other", "TERM")
    ]


def test_repeated_and_conflicting_extract_rows(spark):
    # Made-up extract rows: the same row in two warehouses, then a version with another Loss.
    base = (2024, 1, "DM", "RES", "B_MASS_MTM", 1, 10, 0, 0, 1, 10)
    same = spark.createDataFrame([("snowflake", *base), ("sqlserver", *base)], schemas.SOURCE_USAGE)
    assert rollup.actual_rollup(usage.union_dedupe(same)).collect()[0]["GainCount"] == 10
    changed = (*base[:9], 2, base[10])
    conflict = spark.createDataFrame([("snowflake", *base), ("sqlserver", *changed)], schemas.SOURCE_USAGE)
    assert rollup.actual_rollup(usage.union_dedupe(conflict)).collect()[0]["GainCount"] == 20


def test_period_spellings_stay_separate_groups(spark):
    # Made-up ledger rows that differ only in how the period is written.
    rows = [(p, "MASS_PORTFOLIO_ACTUAL", "TXU", "DM", "RES", "B_MASS_MTM", 1, 1, 0, 0, 0, 2, "hana", LOADED)
            for p in ("202401", "2024-01")]
    u = usage.extract_usage_by_source(spark.createDataFrame(rows, schemas.LEDGER)).collect()
    assert sorted((r["YearLook"], r["MonthLook"]) for r in u) == [(2024, 1), (2024, 1)]


def test_spike_threshold_and_gaps(spark):
    # Made-up monthly totals: +150% exactly is no spike, +151% is; 0 -> 5 has no percentage;
    # January then March has no previous month to compare with.
    rows = [
        (2024, 1, "A", 100), (2024, 2, "A", 250),
        (2024, 1, "B", 100), (2024, 2, "B", 251),
        (2024, 1, "C", 0), (2024, 2, "C", 5),
        (2024, 1, "D", 100), (2024, 3, "D", 900),
        (2024, 12, "E", 10), (2025, 1, "E", 100),
    ]
    totals = spark.createDataFrame(rows, "YearLook int, MonthLook int, MatrixChannel string, Gains bigint")
    got = {(r["MatrixChannel"], r["MonthLook"]): (r["ChangePct"], r["Spike"])
           for r in trends.month_over_month(totals, 150.0).collect()}
    assert got[("A", 2)] == (150.0, False)
    assert got[("B", 2)] == (151.0, True)
    assert got[("C", 2)] == (None, False)
    assert ("D", 3) not in got
    assert got[("E", 1)] == (900.0, True)


def test_min_rows_boundary(spark):
    nine = spark.range(9).withColumnRenamed("id", "GainCount")
    assert quality.min_rows(nine, 10).collect()[0]["passed"] is False
    ten = spark.range(10).withColumnRenamed("id", "GainCount")
    assert quality.min_rows(ten, 10).collect()[0]["passed"] is True


def test_band_edges(spark):
    # Made-up bands and annual usages on and around the band edges.
    bands = spark.createDataFrame(
        [("LOW", 0.0, 10.0), ("MEDIUM", 10.0, 25.0), ("HIGH", 25.0, 50.0), ("VERY_HIGH", 50.0, None)],
        "band string, low_mwh double, high_mwh double",
    )
    values = spark.createDataFrame([(1, 10.0), (2, 9.999), (3, None), (4, -1.0), (5, 5000.0)], "AccountId int, annual_mwh double")
    got = {r["AccountId"]: r["band"] for r in acct_ops.assign_bands(values, bands).collect()}
    assert got == {1: "MEDIUM", 2: "LOW", 3: "Unknown", 4: "Unknown", 5: "VERY_HIGH"}


def test_rollup_does_not_depend_on_partitioning(spark, sf_small):
    ledger = tables.ledger(spark, sf_small)
    a = [tuple(r) for r in _rollup(ledger).collect()]
    b = [tuple(r) for r in _rollup(ledger.repartition(13, "CHANNEL")).collect()]
    assert a == b
    # Repeating an extract in the input changes nothing.
    extracts = usage.extract_usage_by_source(ledger)
    twice = rollup.actual_rollup(usage.union_dedupe(extracts.unionByName(extracts)))
    assert [tuple(r) for r in twice.collect()] == a


def test_blank_channel_can_be_relabelled(spark):
    # Made-up channels: empty, missing and a mapped spelling.
    df = spark.createDataFrame([("",), (None,), ("DM",)], "CHANNEL string")
    got = [r[0] for r in df.select(matrix_channel(blank_as="Unknown")).collect()]
    assert got == ["Unknown", "Unknown", "DM"]


def test_zero_and_absent_channels_across_year_end(spark):
    # Made-up rollup rows: December and February have rows, January has none; DM sums to 0
    # in December (+3 and -3).
    keys = "YearLook int, MonthLook int, MassActualChannel string, MatrixChannel string, ScottChannel string, ESID_PREMISE string, TermMTM string, GainCount bigint"
    rows = [(2024, 12, "DM", "DM", "DM", "RES", "MTM", 3), (2024, 12, "DM", "DM", "DM", "BUS", "MTM", -3),
            (2024, 12, "RAQ", "RAQ", "RAQ", "RES", "MTM", 5), (2025, 2, "RAQ", "RAQ", "RAQ", "RES", "MTM", 1)]
    got = {(r[0], r[1], r[2]): r[3] for r in quality.zero_channels(spark.createDataFrame(rows, keys), ("DM", "RAQ")).collect()}
    assert got == {
        (2024, 12, "DM"): "ZERO",
        (2025, 1, "DM"): "ABSENT", (2025, 1, "RAQ"): "ABSENT",
        (2025, 2, "DM"): "ABSENT",
    }


def test_swimlane_labels_are_exact(spark):
    from ledgerlens.functions.channels import swimlane

    # Made-up premise and contract pairs: only exact configured lanes keep their label.
    rows = [("RES", "MTM"), ("BUS", "TERM"), ("res", "MTM"), ("RES ", "MTM"), ("IND", "TERM"), (None, "MTM")]
    df = spark.createDataFrame(rows, "ESID_PREMISE string, TermMTM string")
    got = [r[0] for r in df.select(swimlane()).collect()]
    assert got == ["RES-MTM", "BUS-TERM", "UNALLOCATED", "UNALLOCATED", "UNALLOCATED", "UNALLOCATED"]

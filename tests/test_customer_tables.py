"""Hand-worked rows for mirrored gains, calendar months, retention and the outlook, and the laws of the
customer-level job. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import accounts as account_ops
from ledgerlens.operators import meters, mirrors, models, performance, retention, wrong_tax
from ledgerlens.plans import accounts as account_reports
from ledgerlens.plans import runs
from ledgerlens.sources import sinks, tables

D, T = dt.date, dt.datetime


def _ledger(spark, rows):
    """Rows of (period, channel, gain, warehouse, day loaded), all in scope."""
    full = [(p, "MASS_PORTFOLIO_ACTUAL", "TXU", c, "RES", "B_MASS_MTM", None, g, 1, 0, 0, 5, w, T(2025, 2, day)) for p, c, g, w, day in rows]
    return spark.createDataFrame(full, tables.TABLE_SCHEMAS["gain_ledger"])


def _reads(spark, rows):
    full = [(i, a, start, end, 30, kwh, "ACTUAL", T(2025, 1, 1)) for i, a, start, end, kwh in rows]
    return spark.createDataFrame(full, tables.TABLE_SCHEMAS["meter_reads"])


def test_one_warehouse_settles_each_group(spark):
    found = mirrors.resolve_mirrored(
        _ledger(
            spark,
            [
                ("202501", "DM", 5, "snowflake", 1), ("202501", "DM", 5, "snowflake", 1), ("2025-01", "DM", 7, "snowflake", 1),
                ("202501", "DM", 5, "hana", 9),  # fewer rows, though later
                ("202502", "DM", 3, "snowflake", 1), ("202502", "DM", 4, "hana", 1),  # equal: the greater name
                ("202503", "DM", 3, "snowflake", 2), ("202503", "DM", 4, "hana", 1),  # equal: the later load
                ("202504", "DM", None, "hana", 1),
            ],
        )
    ).orderBy("MonthLook")
    rows = [(r["MonthLook"], r["source_system"], r["warehouses"], r["Gains"], r["RollupGains"], r["Overstated"]) for r in found.collect()]
    assert rows == [
        # The rollup counts snowflake's doubled 10, its 7 and hana's 5.
        (1, "snowflake", 2, 12, 22, 10),
        (2, "snowflake", 2, 3, 7, 4),
        (3, "snowflake", 2, 3, 7, 4),
        (4, "hana", 1, None, 0, 0),
    ]


def test_rollup_gains_add_up_to_the_rollup(spark, odd_dir):
    from ledgerlens.plans import actuals

    total = actuals.resolve_mirrored_gains(spark, odd_dir).agg(F.sum("RollupGains")).first()[0]
    assert total == actuals.consolidate_actual_rollup(spark, odd_dir).agg(F.sum("GainCount")).first()[0]


def test_reads_are_spread_over_calendar_months(spark):
    reads = [
        (1, 1, D(2024, 1, 31), D(2024, 2, 2), 10),  # a day in each month
        (1, 1, D(2024, 1, 31), D(2024, 2, 2), 10),  # sent again
        (2, 1, D(2024, 2, 5), D(2024, 2, 5), 4),  # one day
        (3, 1, D(2024, 2, 9), D(2024, 2, 1), -1),  # reversed: its first day
        (4, 2, D(2023, 12, 1), D(2024, 3, 1), None),
        (5, 2, D(2024, 1, 1), D(2024, 1, 2), 6),
    ]
    rows = meters.calendar_months(_reads(spark, reads)).orderBy("AccountId", "YearLook", "MonthLook").collect()
    assert [tuple(r) for r in rows] == [
        (1, 2024, 1, 1, 1, 5.0), (1, 2024, 2, 3, 3, 8.0),
        (2, 2023, 12, 1, 31, None), (2, 2024, 1, 2, 32, 6.0), (2, 2024, 2, 1, 29, None),
    ]


def _accounts(spark, rows):
    """Rows of (account, year, month, channel, gains, day updated)."""
    names = schemas.column_names(schemas.ACCOUNTS)
    known = [dict(AccountId=a, YearLook=y, MonthLook=m, CHANNEL=c, GainCount=g, updated_at=T(2025, 1, day), CUSTOMER_FLAG="B_MASS_TERM") for a, y, m, c, g, day in rows]
    return spark.createDataFrame([tuple(k.get(n) for n in names) for k in known], schemas.ACCOUNTS)


def test_retention_counts_down_over_every_month(spark):
    current = _accounts(
        spark,
        [(1, 2024, 11, "DM", 1, 1), (2, 2024, 11, "DM", 1, 1), (3, 2024, 11, "DM", 1, 1), (4, 2024, 11, "DM", 0, 1), (5, 2024, 12, None, 1, 1), (6, 2024, 13, "DM", 1, 1)],
    )
    reads = _reads(spark, [(1, 1, D(2025, 1, 1), D(2025, 2, 1), 1), (2, 2, D(2024, 11, 1), D(2024, 11, 30), 1), (3, 5, D(2024, 1, 1), D(2024, 2, 1), 1)])
    rows = retention.retention(current, reads).orderBy("MonthLook", "months_since").collect()
    assert [(r["MonthLook"], r["MatrixChannel"], r["months_since"], r["accounts"], r["retained"]) for r in rows] == [
        (11, "DM", 0, 3, 2), (11, "DM", 1, 3, 1), (11, "DM", 2, 3, 1), (11, "DM", 3, 3, 1), (12, "Other", 0, 1, 0),
    ]


def test_outlook_joins_actuals_projections_and_the_first_plan(spark):
    rollup = spark.createDataFrame([(2025, 1, "DM", 10), (2025, 8, "DM", 99), (2024, 1, "DM", 50), (2025, 7, "SOE", None)], "YearLook int, MonthLook int, MatrixChannel string, GainCount bigint")
    plans = [("B", 2025, m, c, g, T(2025, 1, 1)) for m, c, g in [(1, "DM", 20), (9, "DM", 5), (9, "DM", 5), (2, "dm", None)]]
    plans += [("A", 2025, 1, "RAQ", 7, T(2025, 1, 2)), ("C", 2025, 9, "DM", 4, T(2025, 6, 1)), ("C", 2025, 3, "DM", 4, T(2025, 6, 1))]
    projections = spark.createDataFrame(plans, "plan_version string, YearLook int, MonthLook int, MatrixChannel string, ProjectedGains bigint, published_at timestamp")
    rows = performance.full_year_outlook(rollup, projections, 2025, 7).orderBy("MatrixChannel").collect()
    assert [tuple(r) for r in rows] == [
        (2025, "DM", 10, 4, 14, 30, -16, pytest.approx(-1600 / 30)), (2025, "SOE", 0, 0, 0, 0, 0, None), (2025, "dm", 0, 0, 0, 0, 0, None),
    ]


def test_usage_estimates_beat_the_median(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    known = account_reports.account_buckets(spark, data_dir, models.USAGE_FEATURES).where("annual_mwh is not null")
    held_out = F.pmod(F.xxhash64("AccountId"), F.lit(5)) == 0
    learned, asked = known.where(~held_out), known.where(held_out)
    median = learned.agg(F.percentile("annual_mwh", 0.5)).first()[0]
    both = models.estimate_usage(learned, asked).join(asked.select("AccountId", "annual_mwh"), "AccountId")
    n, lowest, own, flat = both.agg(
        F.count("EstimatedMwh"), F.min("EstimatedMwh"), F.avg(F.abs(F.col("EstimatedMwh") - F.col("annual_mwh"))), F.avg(F.abs(F.lit(median) - F.col("annual_mwh")))
    ).first()
    assert n == asked.count() and lowest >= 0 and own <= 0.8 * flat
    assert models.estimate_usage(learned.where("false"), asked).count() == 0


def _published(spark, location):
    return {n: sorted(map(str, sinks.read_published(spark, location, n).collect())) for n in sinks.published_run(spark, location)["outputs"]}


def test_customer_level_run_is_the_same_in_any_order(spark, odd_dir, tmp_path, monkeypatch):
    versions, reads = tables.accounts(spark, odd_dir), tables.meter_reads(spark, odd_dir)
    rules, bands = (tables.read_table(spark, odd_dir, n) for n in ("tax_rules", "usage_bands"))
    third = F.pmod(F.xxhash64("AccountId", "updated_at"), F.lit(3))

    def run(batch, name):
        return runs.customer_level(spark, batch, reads, rules, bands, str(tmp_path / name))

    run(versions, "whole")
    for k in (2, 0, 2, 1):
        counts = run(versions.where(third == k), "parts")
    whole = _published(spark, str(tmp_path / "whole"))
    assert _published(spark, str(tmp_path / "parts")) == whole
    assert {r["output_name"]: r["rows"] for r in counts.collect()} == {n: len(rows) for n, rows in whole.items()}

    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(account_ops, "usage_buckets", fail)
    with pytest.raises(RuntimeError):
        run(versions.where("false"), "whole")
    assert _published(spark, str(tmp_path / "whole")) == whole


def test_customer_level_run_without_rows_lists_four_tables(spark, odd_dir, tmp_path):
    reads = tables.meter_reads(spark, odd_dir)
    rules, bands = (tables.read_table(spark, odd_dir, n) for n in ("tax_rules", "usage_bands"))
    counts = runs.customer_level(spark, tables.accounts(spark, odd_dir).where("false"), reads, rules, bands, str(tmp_path / "none"))
    assert sorted(r["rows"] for r in counts.collect()) == [0, 0, 0, 0]


def test_reads_fall_under_the_version_of_their_day(spark):
    def version(account, time, product, tax):
        return (account, 2025, 1, "DM", None, None, None, None, tax, None, product, 1, time)

    versions = [
        version(1, T(2025, 1, 10), "RES", "TAX_COMM"),  # from the very start of a day: holds from the next day on
        version(1, T(2025, 2, 1, 12), "RES", "TAX_RES"),
        version(1, T(2025, 2, 1, 18), None, "TAX_RES"),
        version(2, T(2025, 3, 1), "COMM", None),
        version(3, T(2025, 3, 1), "RES", "TAX_COMM"),  # without reads
    ]
    accounts = spark.createDataFrame(versions + versions[:2], schemas.ACCOUNTS)
    reads = [
        (1, 1, D(2024, 12, 1), D(2025, 1, 5), 10),  # before the first version
        (2, 1, D(2025, 1, 5), D(2025, 2, 1), 20),
        (3, 1, D(2025, 2, 1), D(2025, 2, 2), None),
        (4, 2, D(2025, 2, 1), D(2025, 3, 1), -5),
        (5, 9, D(2025, 2, 1), D(2025, 3, 1), 7),  # unknown account
    ]
    rules = spark.createDataFrame([(1, "RES", "TAX_RES")], tables.TABLE_SCHEMAS["tax_rules"])
    found = wrong_tax.usage_under_wrong_tax(accounts, _reads(spark, reads + reads[:2]), rules)
    rows = [(r["AccountId"], r["Status"], r["reads"], r["kwh"], r["first_start"], r["last_end"]) for r in found.orderBy("AccountId", "updated_at").collect()]
    assert rows == [
        (1, "MISMATCH", 2, 30, D(2024, 12, 1), D(2025, 2, 1)),
        (1, "MISSING", 1, None, D(2025, 2, 1), D(2025, 2, 2)),
        (2, "MISSING", 1, -5, D(2025, 2, 1), D(2025, 3, 1)),
    ]

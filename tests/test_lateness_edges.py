"""A row landing exactly at the close is on time; a microsecond later it is late."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import rollup, usage
from ledgerlens.operators.classify import classify_segments
from ledgerlens.streaming import jobs

CLOSE = dt.datetime(2024, 2, 11, tzinfo=dt.timezone.utc)  # January ends at Feb 1, plus 10 days
LATE = CLOSE + dt.timedelta(microseconds=1)


def _ledger(spark):
    # Made-up ledger rows for January 2024: one lands at the close, one just after it, and
    # December 2024 checks the year change of the close.
    rows = [
        ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "DM", "RES", "B_MASS_MTM", 1, 5, 0, 0, 0, 6, "hana", CLOSE),
        ("202401", "MASS_PORTFOLIO_ACTUAL", "TXU", "RAQ", "RES", "B_MASS_MTM", 1, 7, 0, 0, 0, 8, "hana", LATE),
        ("202412", "MASS_PORTFOLIO_ACTUAL", "TXU", "DM", "BUS", "B_MASS_TERM", 1, 3, 0, 0, 0, 4, "hana",
         dt.datetime(2025, 1, 11, tzinfo=dt.timezone.utc)),
    ]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_restatement_close_boundary(spark):
    extracts = usage.extract_usage_as_of_close(_ledger(spark), close_days=10)
    rolled = rollup.monthly_rollup(classify_segments(usage.union_dedupe_by_version(extracts)),
                                   ["version", "YearLook", "MonthLook", "MassActualChannel", "MatrixChannel",
                                    "ScottChannel", "ESID_PREMISE", "TermMTM"])
    got = {(r["YearLook"], r["MonthLook"]): tuple(r)[2:] for r in rollup.restatements(rolled).collect()}
    assert got[(2024, 1)] == (5, 12, 7, 140.0)
    assert got[(2024, 12)] == (3, 3, 0, 0.0)


def test_late_load_stream_boundary(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _ledger(spark).write.parquet(os.path.join(landing, "batch_001"))
    jobs.run_to_end(jobs.start_late_loads(spark, f"{landing}/*", state))
    got = {(r["YearLook"], r["MonthLook"]): (r["rows"], r["late_rows"], r["late_gain"])
           for r in jobs.current_late_loads(spark, state).where(F.col("source_system") == "hana").collect()}
    assert got == {(2024, 1): (2, 1, 7), (2024, 12): (1, 0, 0)}


def test_meter_read_arrival_boundary(spark):
    from ledgerlens.operators import meters

    end = dt.date(2024, 3, 31)
    due = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)  # midnight ending March 31, plus 30 days
    # Made-up reads: one arrives exactly when due, one a microsecond later.
    reads = spark.createDataFrame(
        [(1, 9, dt.date(2024, 3, 1), end, 31, 100, "ACTUAL", due),
         (2, 9, dt.date(2024, 3, 1), end, 31, 100, "ACTUAL", due + dt.timedelta(microseconds=1))],
        schemas.METER_READS,
    )
    accounts = spark.createDataFrame([(9, due)], "AccountId bigint, updated_at timestamp")
    got = {r["issue"]: r["reads"] for r in meters.read_quality(reads, accounts).collect()}
    assert got["LATE_ARRIVAL"] == 1

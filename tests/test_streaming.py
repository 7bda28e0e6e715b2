"""Streaming jobs against their batch equivalents, with rows landing in several batches."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.plans import accounts, actuals, streams
from ledgerlens.sources import tables
from ledgerlens.streaming import jobs

from conftest import assert_same_rows, normalized


def _land(df, landing, parts, order_col, first=1):
    """Write ``df`` into ``parts`` folders under ``landing`` in order of ``order_col``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(parts):
        part = ranked.where(F.col("_part") == i + 1).drop("_part")
        part.write.parquet(os.path.join(landing, f"batch_{first + i:03d}"))


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_stream_rollup_matches_batch(spark, sf_small):
    streamed = streams.stream_gain_rollup(spark, sf_small)
    assert _rows(streamed) == _rows(actuals.consolidate_actual_rollup(spark, sf_small))


def test_stream_rollup_resumes_and_takes_late_rows(spark, sf_small, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    ledger = tables.ledger(spark, sf_small)
    # Rows land in loaded_at order, so late rows arrive long after their period's rows.
    _land(ledger.where(F.col("loaded_at") < "2025-01-01"), landing, 3, "loaded_at")
    jobs.run_to_end(jobs.start_gain_rollup(spark, f"{landing}/*", state, max_files_per_trigger=1))
    partial = jobs.current_gain_rollup(spark, state).count()
    assert partial > 0
    _land(ledger.where(F.col("loaded_at") >= "2025-01-01"), landing, 3, "loaded_at", first=100)
    jobs.run_to_end(jobs.start_gain_rollup(spark, f"{landing}/*", state, max_files_per_trigger=2))
    # The resumed run read only the new folders; the final table equals the batch rollup.
    streamed = jobs.current_gain_rollup(spark, state)
    assert _rows(streamed) == _rows(actuals.consolidate_actual_rollup(spark, sf_small))


def test_stream_late_loads_matches_sql(spark, sf_small):
    assert_same_rows(streams.stream_late_loads(spark, sf_small), streams.STREAM_LATE_LOADS_SQL, sf_small)


def test_stream_meter_usage_counts_resent_reads_once(spark, odd_dir, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    reads = tables.meter_reads(spark, odd_dir)
    _land(reads, landing, 4, "received_at")
    # Every read is sent again in a later batch.
    reads.write.parquet(os.path.join(landing, "batch_999_resent"))
    jobs.run_to_end(jobs.start_meter_usage(spark, f"{landing}/*", state, max_files_per_trigger=1))
    assert_same_rows(jobs.current_meter_usage(spark, state), streams.STREAM_METER_USAGE_SQL, odd_dir)


def test_stream_account_upserts_keep_latest_version(spark, odd_dir, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    versions = tables.accounts(spark, odd_dir)
    # Newest versions arrive first, older ones afterwards and must not replace them.
    _land(versions, landing, 4, F.col("updated_at").desc())
    jobs.run_to_end(jobs.start_account_upserts(spark, f"{landing}/*", state, max_files_per_trigger=1))
    current = jobs.current_accounts(spark, state)
    assert _rows(current) == _rows(accounts.accounts_current_state(spark, odd_dir))
    # Replaying every version again leaves the table unchanged.
    versions.write.parquet(os.path.join(landing, "batch_999_replay"))
    jobs.run_to_end(jobs.start_account_upserts(spark, f"{landing}/*", state))
    assert _rows(jobs.current_accounts(spark, state)) == _rows(current)

"""Streaming jobs: keep the gain rollup, late-load counts, meter usage and current accounts
up to date as rows land.

Each job is a Structured Streaming query with a checkpoint (offsets, commits and aggregation
state), so a restart resumes where it stopped without losing or double counting rows. No watermark
is set: rows arriving months late still count, in their own period.

Tables bounded by periods and segments are published whole after each batch. Tables with a row for each
account grow with the business, so a batch appends only the accounts it changed, and readers take each
account's latest row. They never hold more rows than the stream has delivered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import rules, schemas
from ledgerlens.functions.periods import month_look, period_format, period_start, year_look
from ledgerlens.operators import accounts as acct_ops
from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.operators.classify import classify_segments
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope, rows_in_scope
from ledgerlens.sources import sinks

LATE_LOADS = "source_system string, YearLook int, MonthLook int, rows bigint, late_rows bigint, late_gain bigint"
METER_USAGE = "AccountId bigint, reads bigint, kwh bigint, days bigint"
ACCOUNT_ARRIVALS = f"{schemas.ACCOUNTS}, batch bigint"


def read_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or a glob naming files)."""
    reader = spark.readStream.schema(schemas.struct(ddl))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _publish(df: DataFrame, location: str, name: str) -> None:
    """Make ``df`` the current table ``name``; readers see the previous one until it is complete."""
    out = sinks.OutputSet(df.sparkSession, location)
    out.write(name, df, "parquet")
    out.publish()


def _published(spark: SparkSession, location: str, name: str, ddl: str) -> DataFrame:
    """The current table ``name``, empty before the first batch."""
    if sinks.published_run(spark, location) is None:
        return spark.createDataFrame([], ddl)
    return sinks.read_published(spark, location, name)


def _appended(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows appended to a table, none before the first batch."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if not sinks.is_missing_path(error):
            raise
        return spark.createDataFrame([], ddl)


# --- Gain rollup ---------------------------------------------------------------------------


def start_gain_rollup(
    spark: SparkSession,
    source: str,
    location: str,
    scope: LedgerScope = DEFAULT_SCOPE,
    warehouses=rules.WAREHOUSES,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the consolidated monthly gain rollup under ``location`` current.

    Streaming state holds the per-warehouse usage sums (bounded by periods x segments). Each batch
    deduplicates them across warehouses exactly as the batch consolidation does, and publishes the
    rollup anew.
    """
    ledger = read_stream(spark, source, schemas.LEDGER, max_files_per_trigger)
    rows = rows_in_scope(ledger, scope).where(F.col("source_system").isin(*warehouses))
    usage = rows.groupBy("source_system", "YEARMONTH", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG").agg(
        *[F.sum(src).alias(dst) for src, dst in rules.LEDGER_MEASURES.items()]
    )

    def handle(sums: DataFrame, batch_id: int) -> None:
        dated = sums.withColumns({"YearLook": year_look("YEARMONTH"), "MonthLook": month_look("YEARMONTH")})
        rollup = rollup_ops.monthly_rollup(classify_segments(usage_ops.union_dedupe(dated)))
        _publish(rollup, location, "rollup")

    return _start(usage, handle, f"{location}/_checkpoint", "complete", available_now)


def current_gain_rollup(spark: SparkSession, location: str) -> DataFrame:
    return rollup_ops.sort_nulls_last(_published(spark, location, "rollup", schemas.ROLLUP), rules.ROLLUP_KEYS)


# --- Late loads ----------------------------------------------------------------------------


def start_late_loads(
    spark: SparkSession,
    source: str,
    location: str,
    late_days: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Rows, late rows and late gains per warehouse and well-formed period.

    A row is late when it lands more than ``late_days`` days after midnight UTC ending its
    period's month.
    """
    ledger = read_stream(spark, source, schemas.LEDGER, max_files_per_trigger)
    fmt = period_format("YEARMONTH")
    rows = ledger.where(fmt.isin("YYYYMM", "YYYY-MM")).select(
        "source_system", "GAIN", "loaded_at",
        year_look("YEARMONTH").alias("YearLook"),
        month_look("YEARMONTH").alias("MonthLook"),
    )
    period_end = period_start(
        F.when(F.col("MonthLook") == 12, F.col("YearLook") + 1).otherwise(F.col("YearLook")),
        F.when(F.col("MonthLook") == 12, F.lit(1)).otherwise(F.col("MonthLook") + 1),
    )
    late = F.col("loaded_at") > period_end + F.make_dt_interval(F.lit(late_days))
    counts = rows.withColumn("_late", late).groupBy("source_system", "YearLook", "MonthLook").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("_late"), F.lit(1))).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("GAIN"))), F.lit(0)).cast("bigint").alias("late_gain"),
    )

    def handle(current: DataFrame, batch_id: int) -> None:
        _publish(current, location, "late_loads")

    return _start(counts, handle, f"{location}/_checkpoint", "complete", available_now)


def current_late_loads(spark: SparkSession, location: str) -> DataFrame:
    return _published(spark, location, "late_loads", LATE_LOADS)


# --- Meter usage ---------------------------------------------------------------------------

def start_meter_usage(
    spark: SparkSession,
    source: str,
    location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Distinct reads, kWh and service days per account as reads arrive.

    Streaming deduplication on read_id keeps every seen read id in state, so a read sent
    again months later still counts once.
    """
    reads = read_stream(spark, source, schemas.METER_READS, max_files_per_trigger)
    per_account = reads.dropDuplicates(["read_id"]).groupBy("AccountId").agg(
        F.count(F.lit(1)).cast("bigint").alias("reads"),
        F.sum("UsageKWh").cast("bigint").alias("kwh"),
        F.sum("ServiceDays").cast("bigint").alias("days"),
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("append").parquet(f"{location}/meter_usage")

    return _start(per_account, handle, f"{location}/_checkpoint", "update", available_now)


def current_meter_usage(spark: SparkSession, location: str) -> DataFrame:
    """Usage of each account. Its reads only grow in number, so the row with most reads is the latest."""
    rows = _appended(spark, f"{location}/meter_usage", METER_USAGE)
    latest = acct_ops.latest_versions(rows, "AccountId", "reads", schemas.column_names(METER_USAGE))
    return latest.withColumn("annual_mwh", acct_ops.annual_mwh())


# --- Account upserts -----------------------------------------------------------------------

def start_account_upserts(
    spark: SparkSession,
    source: str,
    location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert arriving account versions into the current-state table keyed by AccountId.

    Each batch is reduced to its latest version per account; the table keeps, per account,
    the version with the greatest updated_at, so older or repeated versions change nothing.
    """
    versions = read_stream(spark, source, schemas.ACCOUNTS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = acct_ops.current_accounts(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
        latest.write.mode("append").parquet(f"{location}/accounts")

    return _start(versions, handle, f"{location}/_checkpoint", "append", available_now)


def current_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Each account's version with the greatest updated_at; of equal ones, the first to arrive."""
    rows = _appended(spark, f"{location}/accounts", ACCOUNT_ARRIVALS)
    place = F.when(F.col("updated_at").isNotNull(), F.struct("updated_at", -F.col("batch")))
    return acct_ops.latest_versions(rows.withColumn("_place", place), "AccountId", "_place", acct_ops.ACCOUNT_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

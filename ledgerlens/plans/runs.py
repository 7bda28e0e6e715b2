"""Scheduled jobs that write outputs: the export bundle and the monthly actuals run.

Both compute the per-warehouse extracts once and checkpoint them (one ledger scan; every later
step reads the small stored table), write every output, and publish the run only when all
outputs are complete. A third job keeps the current-account table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.operators import accounts as account_ops
from ledgerlens.operators import allocation as alloc_ops
from ledgerlens.operators import extract_files as file_ops
from ledgerlens.operators import performance as perf_ops
from ledgerlens.operators import quality as qc_ops
from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.operators.classify import classify_segments
from ledgerlens.plans.accounts import (
    ACCOUNTS_CURRENT_STATE_SQL,
    ALLOCATION_EXTENDED_SQL,
    TAX_DETERMINATION_AUDIT_SQL,
    USAGE_BUCKETS_SQL,
)
from ledgerlens.plans.actuals import CONSOLIDATE_ACTUAL_ROLLUP_SQL, EXTRACT_USAGE_BY_SOURCE_SQL
from ledgerlens.plans.allocation import BUILD_ALLOCATION_SWIMLANES_SQL
from ledgerlens.plans.performance import (
    ACTUAL_VS_PROJECTED_SQL,
    FULL_YEAR_OUTLOOK_SQL,
    OUTLOOK,
    PROJECTION_ATTAINMENT_YTD_SQL,
    RECONCILE_GAIN_COUNTS_SQL,
)
from ledgerlens.sources import sinks, tables
from ledgerlens.sources.extract_files import read_extract_files
from ledgerlens.sources.rule_files import QcSettings

log = logging.getLogger("ledgerlens")

MANIFEST_SCHEMA = "table_name string, rows bigint"
TYPED_ROLLUP = "_rollup_typed"
CURRENT_ACCOUNTS = "current_accounts"
OUTPUTS_SCHEMA = "output_name string, rows bigint"

# Reports this module offers by name.
REPORTS = (
    "export_report_bundle",
    "monthly_actuals_run",
    "customer_level_run",
    "performance_tracking_run",
)


def _extract_counts(staged: DataFrame) -> dict[str, int]:
    # One row per warehouse, so collecting it is bounded by the configured warehouses.
    per_source = staged.groupBy("source_system").agg(F.count(F.lit(1)).alias("n"))
    return {r["source_system"]: r["n"] for r in per_source.orderBy("source_system").collect()}


def _write_bundle_tables(out: sinks.OutputSet, staged: DataFrame) -> dict[str, int]:
    written: dict[str, int] = {}
    counts = _extract_counts(staged)
    if counts:
        # One write for all warehouses; each warehouse's folder is its named table.
        base = out.path("_extracts")
        sinks.write_csv(staged, base, ("source_system",))
        for w, rows in counts.items():
            name = f"mtm_usage_{w}"
            out.register(name, f"{base}/source_system={w}", "csv", rows)
            written[name] = rows
        # A typed copy for the steps that read the rollup later.
        out.write(TYPED_ROLLUP, rollup_ops.actual_rollup(usage_ops.union_dedupe(staged)), fmt="parquet")
        written["mtm_rollup_actuals"] = out.write("mtm_rollup_actuals", _typed_rollup(out))
    return written


def _typed_rollup(out: sinks.OutputSet) -> DataFrame:
    return out.spark.read.parquet(out.path(TYPED_ROLLUP))


def export_bundle(
    spark: SparkSession,
    ledger: DataFrame,
    location: str,
    warehouses: Iterable[str] = rules.WAREHOUSES,
) -> DataFrame:
    """Write each non-empty warehouse extract and the rollup as named flat tables, plus a
    manifest of their row counts; returns the manifest. Nothing is written without tables."""
    out = sinks.OutputSet(spark, location)
    staged = sinks.materialize(usage_ops.extract_usage_by_source(ledger, warehouses))
    written = _write_bundle_tables(out, staged)
    manifest = spark.createDataFrame(list(written.items()), MANIFEST_SCHEMA)
    if written:
        out.write("manifest", manifest)
        out.publish()
    else:
        log.info("no extract has rows; nothing to export")
    return manifest


def monthly_actuals(
    spark: SparkSession,
    ledger: DataFrame,
    location: str,
    warehouses: Iterable[str] = rules.WAREHOUSES,
) -> DataFrame:
    """The end-to-end run over one ledger table that holds the rows of all warehouses."""
    return publish_actuals(spark, usage_ops.extract_usage_by_source(ledger, warehouses), location)


def publish_actuals(spark: SparkSession, extracts: DataFrame, location: str) -> DataFrame:
    """From the warehouses' extracts: rollup, swimlanes, QC report and export bundle.

    Returns one row per output with its row count. Outputs replace the previous run's only
    when all of them are written; a rerun writes a new complete set with the same rows.
    """
    out = sinks.OutputSet(spark, location)
    written = _write_bundle_tables(out, sinks.materialize(extracts))
    if not written:
        log.info("no extract has rows; the run wrote no outputs")
        return spark.createDataFrame([], OUTPUTS_SCHEMA)
    rollup = _typed_rollup(out)
    written["allocation_swimlanes"] = out.write(
        "allocation_swimlanes", alloc_ops.allocation_swimlanes(rollup)
    )
    written["qc_report"] = out.write("qc_report", qc_ops.qc_report(rollup), fmt="json")
    manifest = spark.createDataFrame(
        [(k, v) for k, v in written.items() if k.startswith("mtm_")], MANIFEST_SCHEMA
    )
    out.write("manifest", manifest)
    out.publish()
    for name, rows in written.items():
        log.info("output %s: %d rows", name, rows)
    return spark.createDataFrame(list(written.items()), OUTPUTS_SCHEMA)


def update_current_accounts(spark: SparkSession, batch: DataFrame, location: str) -> int:
    """Merge a batch of account versions into the current-account table published under
    ``location``, or start the table, and publish the result; returns its row count.

    A version replaces the stored one only when it is later, so batches may repeat or come late.
    """
    out = sinks.OutputSet(spark, location)
    rows = out.write(CURRENT_ACCOUNTS, _merged_accounts(spark, batch, location), fmt="parquet")
    out.publish()
    return rows


def _merged_accounts(spark: SparkSession, batch: DataFrame, location: str) -> DataFrame:
    if sinks.published_run(spark, location) is None:
        return account_ops.current_accounts(batch)
    return account_ops.merge_account_versions(sinks.read_published(spark, location, CURRENT_ACCOUNTS), batch)


def _publish_tables(spark: SparkSession, out: sinks.OutputSet, results: dict[str, DataFrame]) -> DataFrame:
    """Write the tables, publish them with those already in ``out``, and return every table's row count."""
    for name, df in results.items():
        out.write(name, df, fmt="parquet")
    out.publish()
    return spark.createDataFrame([(name, o["rows"]) for name, o in out.outputs.items()], OUTPUTS_SCHEMA)


def customer_level(
    spark: SparkSession, batch: DataFrame, reads: DataFrame, tax_rules: DataFrame, bands: DataFrame, location: str
) -> DataFrame:
    """Merge account versions into the current accounts published under ``location`` and rebuild the tables that
    rest on them: allocation, tax audit and usage bands. Returns one row per table with its row count.

    Readers see the previous four tables until all new ones are complete. Batches may repeat or come in any
    order: a version replaces the stored one only when it is later.
    """
    out = sinks.OutputSet(spark, location)
    out.write(CURRENT_ACCOUNTS, _merged_accounts(spark, batch, location), fmt="parquet")
    current = spark.read.parquet(out.path(CURRENT_ACCOUNTS))
    audit = account_ops.tax_audit(current, tax_rules).select("AccountId", "ProductType", "AccountDetermination", "Status")
    return _publish_tables(spark, out, {
        "allocation_extended": alloc_ops.allocation_by_dimensions(current),
        "tax_determination_audit": audit,
        "usage_buckets": account_ops.usage_buckets(current, reads, bands),
    })


def performance_tracking(spark: SparkSession, ledger: DataFrame, projections: DataFrame, target: DataFrame, location: str) -> DataFrame:
    """Compare actual gains with projections and the reconciled target, and publish the four result tables together
    under ``location``; returns their row counts. Differences found don't fail the run.

    The rollup is computed once, so all tables show the same state of the ledger.
    """
    extracts = usage_ops.extract_usage_by_source(ledger)
    rollup = sinks.materialize(rollup_ops.monthly_rollup(classify_segments(usage_ops.union_dedupe(extracts))))
    compared = perf_ops.actual_vs_projected(rollup, projections)
    return _publish_tables(spark, sinks.OutputSet(spark, location), {
        "actual_vs_projected": compared,
        "reconcile_gain_counts": perf_ops.reconcile(rollup, target),
        "projection_attainment_ytd": perf_ops.attainment_ytd(compared),
        "full_year_outlook": perf_ops.full_year_outlook(rollup, projections, **OUTLOOK),
    })


def _published_rollup(spark: SparkSession, location: str) -> DataFrame | None:
    marker = sinks.published_run(spark, location)
    if marker is None or TYPED_ROLLUP not in marker["outputs"]:
        log.warning("no published rollup under %s; run the monthly actuals job first", location)
        return None
    return sinks.read_published(spark, location, TYPED_ROLLUP)


def refresh_swimlanes(spark: SparkSession, location: str) -> int | None:
    """Rebuild the swimlane table from the published rollup and publish it with the other
    outputs kept; returns its row count, or None (with a message) when there is no rollup."""
    rollup = _published_rollup(spark, location)
    if rollup is None:
        return None
    out = sinks.OutputSet(spark, location, carry_forward=True)
    rows = out.write("allocation_swimlanes", alloc_ops.allocation_swimlanes(rollup))
    out.publish()
    return rows


def refresh_qc_report(spark: SparkSession, location: str) -> int | None:
    """Rewrite the one-record QC report from the published rollup; findings never fail the
    run. None, with a message, when there is no rollup."""
    rollup = _published_rollup(spark, location)
    if rollup is None:
        return None
    out = sinks.OutputSet(spark, location, carry_forward=True)
    rows = out.write("qc_report", qc_ops.qc_report(rollup), fmt="json")
    out.publish()
    return rows


def refresh_qc_findings(
    spark: SparkSession, location: str, settings: QcSettings | None = None
) -> int | None:
    """Write the findings table of every quality check on the published rollup, with the
    thresholds and expected channels of ``settings`` (defaults when None)."""
    rollup = _published_rollup(spark, location)
    if rollup is None:
        return None
    s = settings or QcSettings()
    out = sinks.OutputSet(spark, location, carry_forward=True)
    findings = qc_ops.discrepancies(
        sinks.materialize(rollup), s.spike_threshold_pct, s.min_rows_expected, s.channels_expected
    )
    rows = out.write("qc_discrepancies", findings)
    out.publish()
    return rows


def consolidate_files(spark: SparkSession, paths: dict[str, str], location: str) -> dict[str, int]:
    """Consolidate per-warehouse extract CSV files (name -> path; absent files skipped, an
    error when none exists) into the gain rollup, write it with the quarantined rows, and
    publish both; returns their row counts."""
    raw = read_extract_files(spark, paths)
    parsed = sinks.materialize(file_ops.parse_extracts(raw))
    out = sinks.OutputSet(spark, location)
    written = {
        "mtm_rollup_actuals": out.write(
            "mtm_rollup_actuals", rollup_ops.actual_rollup(file_ops.dedupe_parsed(file_ops.valid_rows(parsed)))
        ),
        "quarantined_rows": out.write("quarantined_rows", file_ops.quarantined_rows(parsed)),
    }
    out.publish()
    return written


def export_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-warehouse extracts and the rollup as named flat tables with a manifest,
    under the session's shared work folder."""
    location = f"{sinks.work_dir(spark)}/export_report_bundle"
    return export_bundle(spark, tables.ledger(spark, data_dir), location)


def monthly_actuals_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly actuals job on the ledger, all warehouses enabled, into the session's
    shared work folder; returns the row count of every output written."""
    location = f"{sinks.work_dir(spark)}/monthly_actuals"
    return monthly_actuals(spark, tables.ledger(spark, data_dir), location)


def customer_level_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer-level job on all account versions, from an empty state, into a new folder under the
    session's shared work folder; returns the row count of every table written."""
    batch, reads = tables.accounts(spark, data_dir), tables.meter_reads(spark, data_dir)
    tax_rules, bands = (tables.read_table(spark, data_dir, name) for name in ("tax_rules", "usage_bands"))
    return customer_level(spark, batch, reads, tax_rules, bands, f"{sinks.work_dir(spark)}/customer_level/{sinks.new_run_id()}")


def performance_tracking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the performance job into the session's shared work folder; returns the row count of every table written."""
    target = tables.read_table(spark, data_dir, "reconciled_gains")
    location = f"{sinks.work_dir(spark)}/performance_tracking"
    return performance_tracking(spark, tables.ledger(spark, data_dir), tables.projections(spark, data_dir), target, location)


# --- Reference SQL -----------------------------------------------------------------------

EXPORT_REPORT_BUNDLE_SQL = f"""SELECT 'mtm_usage_' || source_system AS table_name, CAST(count(*) AS BIGINT) AS rows
FROM ({EXTRACT_USAGE_BY_SOURCE_SQL}) AS e GROUP BY source_system
UNION ALL
SELECT 'mtm_rollup_actuals', CAST(count(*) AS BIGINT) FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS r
HAVING count(*) > 0"""

MONTHLY_ACTUALS_RUN_SQL = f"""SELECT table_name AS output_name, rows FROM ({EXPORT_REPORT_BUNDLE_SQL}) AS bundle
UNION ALL
SELECT 'allocation_swimlanes', CAST(count(*) AS BIGINT) FROM ({BUILD_ALLOCATION_SWIMLANES_SQL}) AS s
WHERE EXISTS (SELECT 1 FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS r)
UNION ALL
SELECT 'qc_report', CAST(1 AS BIGINT) WHERE EXISTS (SELECT 1 FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS r)"""


def _row_counts_sql(results: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS output_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) AS t" for name, sql in results.items())


CUSTOMER_LEVEL_RUN_SQL = _row_counts_sql({
    "current_accounts": ACCOUNTS_CURRENT_STATE_SQL,
    "allocation_extended": ALLOCATION_EXTENDED_SQL,
    "tax_determination_audit": TAX_DETERMINATION_AUDIT_SQL,
    "usage_buckets": USAGE_BUCKETS_SQL,
})

PERFORMANCE_TRACKING_RUN_SQL = _row_counts_sql({
    "actual_vs_projected": ACTUAL_VS_PROJECTED_SQL,
    "reconcile_gain_counts": RECONCILE_GAIN_COUNTS_SQL,
    "projection_attainment_ytd": PROJECTION_ATTAINMENT_YTD_SQL,
    "full_year_outlook": FULL_YEAR_OUTLOOK_SQL,
})

import json

from pyspark.sql import functions as F

from ledgerlens.plans import actuals, allocation
from ledgerlens.plans.runs import export_bundle, monthly_actuals
from ledgerlens.sources import sinks, tables


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_monthly_run_outputs_match_queries(spark, sf_small, tmp_path):
    location = str(tmp_path / "out")
    outputs = _counts(monthly_actuals(spark, tables.ledger(spark, sf_small), location))
    extracts = actuals.extract_usage_by_source(spark, sf_small)
    per_source = _counts(extracts.groupBy("source_system").count())
    for w, n in per_source.items():
        assert outputs[f"mtm_usage_{w}"] == n
    assert outputs["mtm_rollup_actuals"] == actuals.consolidate_actual_rollup(spark, sf_small).count()
    assert outputs["allocation_swimlanes"] == allocation.build_allocation_swimlanes(spark, sf_small).count()
    assert outputs["qc_report"] == 1
    report = sinks.read_published(spark, location, "qc_report").collect()[0]
    assert report["rows"] == outputs["mtm_rollup_actuals"]
    rollup = sinks.read_published(spark, location, "mtm_rollup_actuals")
    assert rollup.count() == outputs["mtm_rollup_actuals"]


def test_rerun_replaces_and_matches(spark, sf_small, tmp_path):
    location = str(tmp_path / "out")
    first = _counts(monthly_actuals(spark, tables.ledger(spark, sf_small), location))
    run1 = sinks.published_run(spark, location)["run_id"]
    second = _counts(monthly_actuals(spark, tables.ledger(spark, sf_small), location))
    run2 = sinks.published_run(spark, location)["run_id"]
    assert first == second
    assert run2 > run1
    a = sinks.read_published(spark, location, "allocation_swimlanes")
    b = spark.read.option("header", True).csv(f"{location}/runs/{run1}/allocation_swimlanes")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_unpublished_run_leaves_previous_outputs(spark, sf_small, tmp_path):
    location = str(tmp_path / "out")
    monthly_actuals(spark, tables.ledger(spark, sf_small), location)
    before = sinks.published_run(spark, location)
    # A run that stops after writing one output never publishes.
    stopped = sinks.OutputSet(spark, location)
    stopped.write("mtm_rollup_actuals", spark.range(3).select(F.col("id").alias("x")))
    assert sinks.published_run(spark, location) == before
    assert sinks.read_published(spark, location, "mtm_rollup_actuals").count() == (
        before["outputs"]["mtm_rollup_actuals"]["rows"]
    )


def test_bundle_without_rows_writes_nothing(spark, sf_small, tmp_path):
    location = str(tmp_path / "bundle")
    empty = tables.ledger(spark, sf_small).where(F.lit(False))
    manifest = export_bundle(spark, empty, location)
    assert manifest.count() == 0
    assert not (tmp_path / "bundle").exists()


def test_current_accounts_take_later_versions_only(spark, sf_small, tmp_path):
    from ledgerlens.operators.accounts import current_accounts
    from ledgerlens.plans.runs import CURRENT_ACCOUNTS, update_current_accounts

    location = str(tmp_path / "accounts")
    versions = tables.accounts(spark, sf_small)
    newest = current_accounts(versions)
    # The newest versions come first and all older ones late, with repeats.
    assert update_current_accounts(spark, newest, location) == newest.count()
    assert update_current_accounts(spark, versions, location) == newest.count()
    stored = sinks.read_published(spark, location, CURRENT_ACCOUNTS)
    assert stored.exceptAll(newest).isEmpty()


def test_bundle_manifest_and_tables(spark, sf_small, tmp_path):
    location = str(tmp_path / "bundle")
    manifest = _counts(export_bundle(spark, tables.ledger(spark, sf_small), location))
    marker = sinks.published_run(spark, location)
    assert set(manifest) == {k for k in marker["outputs"] if k != "manifest" and not k.startswith("_")}
    for name, rows in manifest.items():
        table = sinks.read_published(spark, location, name)
        assert table.count() == rows
        if name.startswith("mtm_usage_"):
            assert table.columns == ["YearLook", "MonthLook", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG",
                                     "BegCount", "Gains", "RollIn", "RollOut", "Loss", "EndCount"]
    assert json.dumps(marker)


def test_steps_refresh_from_published_rollup(spark, sf_small, tmp_path):
    from ledgerlens.plans.runs import refresh_qc_findings, refresh_qc_report, refresh_swimlanes

    location = str(tmp_path / "out")
    # Without a published rollup the steps stop with a message, not a failure.
    assert refresh_swimlanes(spark, location) is None
    assert refresh_qc_report(spark, location) is None
    outputs = _counts(monthly_actuals(spark, tables.ledger(spark, sf_small), location))
    assert refresh_swimlanes(spark, location) == outputs["allocation_swimlanes"]
    assert refresh_qc_report(spark, location) == 1
    findings = refresh_qc_findings(spark, location)
    marker = sinks.published_run(spark, location)
    assert marker["outputs"]["qc_discrepancies"]["rows"] == findings
    # Earlier outputs stay published alongside the refreshed ones.
    assert marker["outputs"]["mtm_rollup_actuals"]["rows"] == outputs["mtm_rollup_actuals"]
    assert sinks.read_published(spark, location, "mtm_rollup_actuals").count() == outputs["mtm_rollup_actuals"]

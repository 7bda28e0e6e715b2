"""Every report runs when the ledger has no rows, and the one-record reports say so."""

import pytest

from ledgerlens import schemas
from ledgerlens.plans import audit, catalog, quality
from ledgerlens.sources import tables

OTHER_TABLES = ("acquired_accounts", "meter_reads", "gain_projections", "reconciled_gains",
                "usage_extracts", "tax_rules", "usage_bands")


@pytest.fixture(scope="module")
def empty_ledger_dir(spark, sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-ledger")
    spark.createDataFrame([], schemas.LEDGER).write.parquet(str(folder / "gain_ledger.parquet"))
    for name in OTHER_TABLES:
        spark.read.parquet(tables.table_path(sf_small, name)).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(catalog.reports()))
def test_report_runs_on_empty_ledger(spark, empty_ledger_dir, name):
    catalog.reports()[name](spark, empty_ledger_dir).collect()


def test_one_record_reports_on_empty_ledger(spark, empty_ledger_dir):
    report = quality.publish_qc_report(spark, empty_ledger_dir).collect()
    assert [tuple(r) for r in report] == [(0, 0, 0, [])]
    assert [tuple(r) for r in quality.qc_min_rows(spark, empty_ledger_dir).collect()] == [(0, 10, False)]
    assert quality.qc_zero_channels(spark, empty_ledger_dir).count() == 0
    profile = audit.ledger_column_profile(spark, empty_ledger_dir).collect()
    assert len(profile) == 14 and all(tuple(r)[1:] == (0, 0, 0) for r in profile)

"""Account reports with reference SQL, and the approximate ones against their error bounds."""

import math

import pytest

from ledgerlens.plans import accounts, runs

from conftest import assert_same_rows, duckdb_rows

CASES = [
    (accounts.tax_mismatch_by_channel, accounts.TAX_MISMATCH_BY_CHANNEL_SQL),
    (accounts.usage_buckets, accounts.USAGE_BUCKETS_SQL),
    (accounts.usage_band_mix_by_lane, accounts.USAGE_BAND_MIX_BY_LANE_SQL),
    (accounts.usage_band_migration, accounts.USAGE_BAND_MIGRATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query,sql", [
    (runs.export_report_bundle, runs.EXPORT_REPORT_BUNDLE_SQL),
    (runs.monthly_actuals_run, runs.MONTHLY_ACTUALS_RUN_SQL),
])
def test_run_manifests_match_sql(spark, sf_small, query, sql):
    assert_same_rows(query(spark, sf_small), sql, sf_small)


EXACT_DISTINCT_SQL = """SELECT YearLook, MonthLook,
  CASE WHEN ESID_PREMISE || '-' || (CASE WHEN CUSTOMER_FLAG = 'B_MASS_TERM' THEN 'TERM' ELSE 'MTM' END)
            IN ('RES-MTM', 'RES-TERM', 'BUS-MTM', 'BUS-TERM')
       THEN ESID_PREMISE || '-' || (CASE WHEN CUSTOMER_FLAG = 'B_MASS_TERM' THEN 'TERM' ELSE 'MTM' END)
       ELSE 'UNALLOCATED' END AS Swimlane,
  count(DISTINCT AccountId) AS exact
FROM acquired_accounts GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r[0], r[1], r[2]): r[3] for r in accounts.approx_distinct_accounts_by_lane(spark, data_dir).collect()}
    _, exact = duckdb_rows(EXACT_DISTINCT_SQL, data_dir)
    assert set(got) == {(r[0], r[1], r[2]) for r in exact}
    for y, m, lane, n in exact:
        assert abs(got[(y, m, lane)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_usage_quantiles_within_rank_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    buckets = {r["AccountId"]: r["annual_mwh"] for r in accounts.usage_buckets(spark, data_dir).collect()}
    premise = {r["AccountId"]: r["ESID_PREMISE"] for r in accounts.current_accounts(spark, data_dir).collect()}
    values = {}
    for acct, v in buckets.items():
        if v is not None:
            values.setdefault(premise[acct], []).append(v)
    got = {r["ESID_PREMISE"]: r for r in accounts.approx_usage_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[p]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= got[p][col] <= vs[hi - 1]

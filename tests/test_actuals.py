import pytest

from ledgerlens.plans import actuals

from conftest import assert_same_rows

CASES = [
    (actuals.ledger_rows_in_scope, actuals.LEDGER_ROWS_IN_SCOPE_SQL),
    (actuals.classify_segments, actuals.CLASSIFY_SEGMENTS_SQL),
    (actuals.extract_usage_by_source, actuals.EXTRACT_USAGE_BY_SOURCE_SQL),
    (actuals.union_dedupe_usage, actuals.UNION_DEDUPE_USAGE_SQL),
    (actuals.consolidate_actual_rollup, actuals.CONSOLIDATE_ACTUAL_ROLLUP_SQL),
    (actuals.monthly_rollup_view, actuals.MONTHLY_ROLLUP_VIEW_SQL),
    (actuals.late_load_restatements, actuals.LATE_LOAD_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), sql, data_dir)

"""Outputs that promise an order come out in it (multiset comparisons cannot see order)."""

import pytest

from ledgerlens import rules
from ledgerlens.plans import actuals, allocation


def _nulls_last_key(row, keys):
    return tuple((row[k] is None, row[k] if row[k] is not None else 0) for k in keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_sorted_by_keys_nulls_last(spark, data_root, folder):
    rows = actuals.consolidate_actual_rollup(spark, f"{data_root}/{folder}").collect()
    keys = list(rules.ROLLUP_KEYS)
    assert rows == sorted(rows, key=lambda r: _nulls_last_key(r, keys))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_view_sorted_by_period(spark, data_root, folder):
    rows = actuals.monthly_rollup_view(spark, f"{data_root}/{folder}").collect()
    periods = [(r["YearLook"], r["MonthLook"]) for r in rows]
    assert periods == sorted(periods, key=lambda p: tuple((v is None, v or 0) for v in p))


def test_swimlanes_sorted_by_keys(spark, data_root):
    rows = allocation.build_allocation_swimlanes(spark, f"{data_root}/sf0.01").collect()
    keys = list(rules.SWIMLANE_KEYS)
    assert rows == sorted(rows, key=lambda r: tuple(r[k] for k in keys))

"""Warehouse overlap compares multisets; consolidation ignores repeats and order."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens import schemas
from ledgerlens.operators import overlap, rollup, usage

KEY = (2024, 1, "DM", "RES", "B_MASS_MTM")
M1 = (10, 1, 0, 0, 0, 11)
M2 = (20, 2, 0, 0, 0, 22)


def test_overlap_compares_measure_multisets(spark):
    # Made-up extracts: hana and snowflake hold the same two rows for one key in a different
    # order, sqlserver holds only one of them, and only snowflake has a second key.
    rows = [
        ("hana", *KEY, *M2), ("hana", *KEY, *M1),
        ("snowflake", *KEY, *M1), ("snowflake", *KEY, *M2),
        ("snowflake", 2024, 1, "RAQ", "BUS", "B_MASS_TERM", *M1),
        ("sqlserver", *KEY, *M1),
    ]
    extracts = spark.createDataFrame(rows, schemas.SOURCE_USAGE)
    got = {(r["source_a"], r["source_b"]): tuple(r)[4:] for r in overlap.source_overlap(extracts).collect()}
    # shared, identical, conflicting, only_a, only_b
    assert got[("hana", "snowflake")] == (1, 1, 0, 0, 1)
    assert got[("hana", "sqlserver")] == (1, 0, 1, 0, 0)
    assert got[("snowflake", "sqlserver")] == (1, 0, 1, 1, 0)


MEASURE = st.one_of(st.none(), st.integers(-5, 50))
ROW = st.tuples(
    st.sampled_from(["snowflake", "sqlserver", "hana"]),
    st.sampled_from([1, 2]),
    st.sampled_from(["DM", "WEB SEARCH", "", "KIOSK"]),
    st.sampled_from(["RES", "BUS", None]),
    st.sampled_from(["B_MASS_MTM", "B_MASS_TERM"]),
    MEASURE, MEASURE,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60), st.integers(0, 1000))
def test_rollup_ignores_repeats_and_order(spark, rows, seed):
    # Made-up extract rows from generated values.
    full = [(w, 2024, m, ch, p, f, 1, g, 0, 0, 0, e) for w, m, ch, p, f, g, e in rows]
    shuffled = full * 2
    random.Random(seed).shuffle(shuffled)

    def rolled(data):
        df = spark.createDataFrame(data, schemas.SOURCE_USAGE)
        return sorted(map(tuple, rollup.actual_rollup(usage.union_dedupe(df)).collect()), key=repr)

    once = rolled(full)
    assert rolled(shuffled) == once
    distinct = {r[1:] for r in full}
    assert sum(r[-1] for r in once) == sum((r[6] or 0) for r in distinct)

"""Usage bands: one band for each account, whatever the band table holds."""

import pytest

from ledgerlens.operators.accounts import assign_bands

SCHEMA = "band string, low_mwh double, high_mwh double"


@pytest.mark.parametrize("n", [4, 10_001])
def test_many_bands_follow_the_same_rule(spark, n):
    bands = spark.createDataFrame([(f"b{i}", float(i), float(i + 1) if i < n - 1 else None) for i in range(n)], SCHEMA)
    values = spark.createDataFrame([(1, 0.0), (2, 2.5), (3, 1e9), (4, -1.0), (5, None)], "id int, annual_mwh double")
    got = {r["id"]: r["band"] for r in assign_bands(values, bands).collect()}
    assert got == {1: "b0", 2: "b2", 3: f"b{n - 1}", 4: "Unknown", 5: "Unknown"}


def test_overlapping_and_absent_bands(spark):
    values = spark.createDataFrame([(1, 5.0), (2, 15.0)], "id int, annual_mwh double")
    bands = spark.createDataFrame([("wide", 0.0, None), ("narrow", 4.0, 10.0)], SCHEMA)
    assert sorted((r["id"], r["band"]) for r in assign_bands(values, bands).collect()) == [(1, "narrow"), (2, "wide")]
    assert {r["band"] for r in assign_bands(values, bands.limit(0)).collect()} == {"Unknown"}

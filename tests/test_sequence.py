"""Next-row pairing across blocks of a key, including one very hot key."""

import random

from pyspark.sql import functions as F

from ledgerlens.operators.sequence import next_in_key


def test_next_in_key_matches_sorted_pairs_with_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: key 1 holds most rows, spread over a hundred blocks.
    rows = [(1, rng.randrange(10_000), i) for i in range(3000)]
    rows += [(k, rng.randrange(100), 10_000 + i) for i, k in enumerate(rng.choices(range(2, 40), k=600))]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    paired = next_in_key(df, "k", ["t", "id"], ["id", "t"], F.floor(F.col("t") / 100))
    got = {r["id"]: r["next_id"] for r in paired.collect()}
    expected = {}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, items in by_key.items():
        items.sort()
        for (t, i), nxt in zip(items, items[1:] + [None]):
            expected[i] = None if nxt is None else nxt[1]
    assert got == expected


def test_rows_without_key_or_order_and_no_job_while_planning(spark):
    # Made-up rows: a missing time comes first, and rows without a key have no next row.
    rows = [(1, None, 1), (1, 5, 2), (1, 900, 3), (None, 5, 4), (None, 6, 5), (2, 7, 6)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    sc = spark.sparkContext
    sc.setJobGroup("pairing-plan", "planning only")
    paired = next_in_key(df, "k", ["t", "id"], ["id"], F.floor(F.col("t") / 100))
    assert not sc.statusTracker().getJobIdsForGroup("pairing-plan")
    assert {r["id"]: r["next_id"] for r in paired.collect()} == {1: 2, 2: 3, 3: None, 4: None, 5: None, 6: None}


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_evenly_spread_keys_move_once_and_are_not_joined(spark):
    # Made-up rows: 20,000 keys of two rows each.
    df = spark.range(40_000).selectExpr("id % 20000 AS k", "id AS t")
    paired = next_in_key(df, "k", ["t"], ["t"], F.floor(F.col("t") / 100))
    plan = _final_plan(paired)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert {r["t"]: r["next_t"] for r in paired.collect()} == {t: t + 20_000 if t < 20_000 else None for t in range(40_000)}


def test_busy_and_quiet_keys_and_rows_without_key_together(spark):
    # Made-up rows: key -1 and rows without a key hold many rows each, the other keys two. Times may be missing.
    quiet = spark.range(20_000).selectExpr("id % 10000 AS k", "id AS t", "id")
    hot = spark.range(20_000, 25_000).selectExpr("-1L AS k", "IF(id < 20003, NULL, id % 1000) AS t", "id")
    none = spark.range(25_000, 30_000).selectExpr("CAST(NULL AS LONG) AS k", "id AS t", "id")
    df = quiet.union(hot).union(none)
    got = {r["id"]: r["next_id"] for r in next_in_key(df, "k", ["t", "id"], ["id"], F.floor(F.col("t") / 100)).collect()}
    by_key = {}
    for r in df.collect():
        by_key.setdefault(r["k"], []).append((r["t"] is not None, r["t"] or 0, r["id"]))
    expected = dict.fromkeys((x[-1] for x in by_key.pop(None)))
    for rows in by_key.values():
        ids = [x[-1] for x in sorted(rows)]
        expected.update(zip(ids, [*ids[1:], None]))
    assert got == expected

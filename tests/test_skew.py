"""Reports stay exact when one key or one group of copies holds a third of all rows."""

import datetime as dt
import random

import pytest

from ledgerlens import schemas
from ledgerlens.operators import accounts as acct_ops
from ledgerlens.operators import ledger_audit, meters

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_version_with_one_hot_account(spark):
    rng = random.Random(3)
    # Made-up account versions: account 1 has a third of all rows, in random order.
    rows = []
    for i in range(1500):
        rows.append((1, 2024, 1, "DM", "B_MASS_MTM", "PERSON", "RES", "P", f"D{i}", "FIXED", "RES", 1,
                     BASE + dt.timedelta(minutes=rng.randrange(10**6))))
    for k in range(2, 1002):
        for v in range(3):
            rows.append((k, 2024, 2, "RAQ", None, "ORG", "BUS", None, f"E{v}", None, "COMM", 1,
                         BASE + dt.timedelta(days=v, minutes=k)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, schemas.ACCOUNTS).repartition(12)
    got = {r["AccountId"]: r["AccountDetermination"] for r in acct_ops.current_accounts(df).collect()}
    expected = {}
    for r in rows:
        if r[0] not in expected or r[12] > expected[r[0]][12]:
            expected[r[0]] = r
    assert got == {k: v[8] for k, v in expected.items()}


def test_duplicate_reads_and_gaps_with_one_hot_group(spark):
    day = dt.date(2024, 1, 1)
    # Made-up reads: read 7 is sent 2000 times (a third of all rows); account 5 holds the rest.
    hot = [(7, 5, day, day + dt.timedelta(days=30), 30, 900, "ACTUAL", BASE)] * 2000
    rest = [
        (100 + i, 5, day + dt.timedelta(days=31 * (i + 1) + (i % 3)), day + dt.timedelta(days=31 * (i + 1) + 30),
         30, 800, "ACTUAL", BASE)
        for i in range(4000)
    ]
    reads = spark.createDataFrame(hot + rest, schemas.METER_READS).repartition(12)
    accounts = spark.createDataFrame([(5, BASE)], "AccountId bigint, updated_at timestamp")
    quality = {r["issue"]: r["reads"] for r in meters.read_quality(reads, accounts).collect()}
    assert quality["DUPLICATE_READ"] == 1999
    assert quality["ORPHAN_ACCOUNT"] == 0
    distinct = sorted({r[:4] for r in hot + rest}, key=lambda r: (r[2], r[3], r[0]))
    expected = {}
    for a, b in zip(distinct, distinct[1:]):
        gap = (b[2] - a[3]).days
        if gap < 0 or gap > 1:
            expected[a[0]] = (b[0], gap)
    got = {r["read_id"]: (r["next_read_id"], r["Gap"]) for r in meters.read_gaps(reads).collect()}
    assert got == expected and got


def test_duplicate_loads_with_one_hot_group_of_copies(spark):
    row = ("202407", "MASS_PORTFOLIO_ACTUAL", "TXU", "WEB SEARCH", "RES", "B_MASS_MTM", 1, 1, 0, 0, 0, 2, "hana", BASE)
    others = [(f"2024{m:02d}", "MASS_PORTFOLIO_ACTUAL", None, "DM", "BUS", "B_MASS_TERM", m, i, 0, 0, 0, m + i, "snowflake", BASE)
              for m in range(1, 13) for i in range(300)]
    df = spark.createDataFrame([row] * 1800 + others + others[:10], schemas.LEDGER).repartition(12)
    got = {r["CHANNEL"] + r["YEARMONTH"] + str(r["GAIN"]): r["copies"] for r in ledger_audit.duplicate_loads(df).collect()}
    assert got["WEB SEARCH2024071"] == 1800
    assert sum(got.values()) - len(got) == 1799 + 10


@pytest.mark.parametrize("word_bits", [1, 18])
def test_duplicate_loads_with_nulls_and_a_full_bitmap(spark, monkeypatch, word_bits):
    monkeypatch.setattr(ledger_audit, "BITMAP_WORD_BITS", word_bits)
    # Made-up rows: 600 pairs of copies, more than a bitmap of two words can tell apart, and 600 single rows.
    pairs = [(None, None, None, "DM", None, None, i, None, None, None, None, None, "hana", BASE) for i in range(600)]
    single = [(None, None, None, None, "DM", None, i, None, None, None, None, None, "hana", BASE) for i in range(600)]
    df = spark.createDataFrame(pairs + single + pairs, schemas.LEDGER)
    got = {(r["CHANNEL"], r["ESID_PREMISE"], r["BEGINNING"]): r["copies"] for r in ledger_audit.duplicate_loads(df).collect()}
    assert got == {("DM", None, i): 2 for i in range(600)}

"""Channel spelling audit and the audit sample, checked against direct computations."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.operators.ledger_audit import normalize_spelling
from ledgerlens.plans import audit
from ledgerlens.sources import tables


def _brute_force_near_misses(ledger_rows):
    known = {}
    for spelling, target in rules.MATRIX_CHANNEL_BY_SPELLING.items():
        known.setdefault(" ".join(unicodedata.normalize("NFKC", spelling).split()).upper(), target)
    out = {}
    for ch, gain in ledger_rows:
        if ch is None or ch in rules.MATRIX_CHANNEL_BY_SPELLING:
            continue
        norm = " ".join(unicodedata.normalize("NFKC", ch).split()).upper()
        if norm in known:
            rows, total = out.get(ch, (norm, known[norm], 0, 0))[2:]
            out[ch] = (norm, known[norm], rows + 1, total + (gain or 0))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_miss_spellings_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [(r[0], r[1]) for r in tables.ledger(spark, data_dir).select("CHANNEL", "GAIN").collect()]
    expected = _brute_force_near_misses(rows)
    got = {r["CHANNEL"]: (r["normalized"], r["SuggestedChannel"], r["rows"], r["gain"])
           for r in audit.channel_near_miss_spellings(spark, data_dir).collect()}
    assert got == expected
    assert got, "the test tables hold case and spacing variants"


def test_normalization_folds_case_space_and_unicode():
    # Made-up spellings for the test: a no-break space, a tab and lower case.
    assert normalize_spelling("web search") == "WEB SEARCH"
    assert normalize_spelling("  call \t center ") == "CALL CENTER"
    assert normalize_spelling("") == ""


def test_sample_is_a_reproducible_subset_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    ledger = tables.ledger(spark, data_dir)
    first = audit.sample_ledger_for_audit(spark, data_dir)
    second = audit.sample_ledger_for_audit(spark, data_dir)
    a = sorted(map(tuple, first.collect()), key=repr)
    assert a == sorted(map(tuple, second.collect()), key=repr)
    assert first.columns == ledger.columns
    # No row appears more often than in the ledger.
    over = first.groupBy(*first.columns).count().alias("s").join(
        ledger.groupBy(*ledger.columns).count().alias("l"),
        [F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ledger.columns], "left",
    ).where(F.col("l.count").isNull() | (F.col("s.count") > F.col("l.count")))
    assert over.count() == 0
    sizes = {(r[0], r[1]): r[2] for r in ledger.groupBy("source_system", "YEARMONTH").count().collect()}
    kept = {(r[0], r[1]): r[2] for r in first.groupBy("source_system", "YEARMONTH").count().collect()}
    for stratum, n in sizes.items():
        k = kept.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_sample_does_not_depend_on_task_layout(spark, data_root):
    from ledgerlens.operators.ledger_audit import sample_rows

    ledger = tables.read_table(spark, f"{data_root}/sf0.01", "gain_ledger", with_position=True)
    a = sorted(map(tuple, sample_rows(ledger, 0.05, 7).collect()), key=repr)
    b = sorted(map(tuple, sample_rows(ledger.repartition(13), 0.05, 7).collect()), key=repr)
    c = sorted(map(tuple, sample_rows(ledger, 0.05, 8).collect()), key=repr)
    assert a == b and a != c

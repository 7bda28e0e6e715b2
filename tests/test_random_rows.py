"""Scope filter and channel mapping against plain-Python versions on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens import rules, schemas
from ledgerlens.functions.channels import matrix_channel, scott_channel, term_mtm
from ledgerlens.operators.scope import rows_in_scope

# Made-up values around the real ones: case, spaces, no-break space, truncation and nulls.
TEXT = st.sampled_from(["", " ", " ", "x", "2024", "24-07", "2O2407"])
CATEGORIES = st.one_of(st.none(), st.sampled_from(["MASS_PORTFOLIO_ACTUAL", "mass_portfolio_actual", "MASS_PORTFOLIO_PROJ", "MASS_PORTFOLIO_ACTUAL "]))
BRANDS = st.one_of(st.none(), st.sampled_from(["TXU", "txu", "TXU ", "ACME", ""]))
PERIODS = st.one_of(st.none(), TEXT, st.sampled_from(["202401", "2024-07", "202513", "2025M03", "202312", "20241"]))
FLAGS = st.one_of(st.none(), st.sampled_from(["B_MASS_MTM", "B_MASS_TERM", "b_mass_term", "B_LARGE", "B_MASS_TERM "]))
CHANNELS = st.one_of(
    st.none(), TEXT,
    st.sampled_from(sorted(rules.MATRIX_CHANNEL_BY_SPELLING) + ["BD_MASS", "web search", " DM", "WEB SEARCH", "KIOSK"]),
)
ROW = st.tuples(PERIODS, CATEGORIES, BRANDS, CHANNELS, FLAGS)
LOADED = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _in_scope(period, category, brand, channel, flag):
    return (
        category == "MASS_PORTFOLIO_ACTUAL"
        and (brand is None or brand == "TXU")
        and period is not None and period[:4] in ("2024", "2025")
        and flag in ("B_MASS_MTM", "B_MASS_TERM")
        and channel is not None and channel != "BD_MASS"
    )


def _matrix(channel):
    if channel is None:
        return "Other"
    return rules.MATRIX_CHANNEL_BY_SPELLING.get(channel, "Unknown")


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=300))
def test_scope_and_labels_match_plain_python(spark, rows):
    full = [(p, c, b, ch, None, f, 1, i, 0, 0, 0, 1, "hana", LOADED) for i, (p, c, b, ch, f) in enumerate(rows)]
    df = spark.createDataFrame(full, schemas.LEDGER)
    kept = sorted(r["GAIN"] for r in rows_in_scope(df).collect())
    assert kept == [i for i, r in enumerate(rows) if _in_scope(*r)]
    labels = df.select("GAIN", matrix_channel().alias("m"), scott_channel(matrix_channel()).alias("s"), term_mtm().alias("t")).collect()
    for r in labels:
        period, category, brand, channel, flag = rows[r["GAIN"]]
        m = _matrix(channel)
        assert r["m"] == m
        assert r["s"] == ("Reactive" if m in rules.REACTIVE_CHANNELS else m)
        assert r["t"] == ("TERM" if flag == "B_MASS_TERM" else "MTM")

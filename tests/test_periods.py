"""Period text rules: the first four characters are the year, the last two the month."""

from ledgerlens.functions.periods import in_years, month_index, month_look, period_format, year_look

# Made-up period spellings: regular, hyphenated, truncated, out of range and malformed.
CASES = [
    ("202401", 2024, 1, "YYYYMM", True),
    ("2024-07", 2024, 7, "YYYY-MM", True),
    ("202413", 2024, 13, "OTHER", True),
    ("2024", 2024, 24, "OTHER", True),
    ("24-07", None, 7, "OTHER", False),
    ("2O2407", None, 7, "OTHER", False),
    ("2025M03", 2025, 3, "OTHER", True),
    ("202312", 2023, 12, "YYYYMM", False),
    ("202401\n", 2024, None, "OTHER", True),
    ("2024-07\n", 2024, None, "OTHER", True),
    ("", None, None, "OTHER", False),
    (None, None, None, "NULL", False),
]


def test_period_slicing(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "YEARMONTH string")
    got = df.select(
        "YEARMONTH", year_look().alias("y"), month_look().alias("m"),
        period_format().alias("f"), in_years().alias("in"),
    ).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in CASES]


def test_month_index_is_consecutive_across_year_end(spark):
    # Made-up consecutive months across a year end.
    df = spark.createDataFrame([(2024, 12), (2025, 1)], "YearLook int, MonthLook int")
    a, b = [r[0] for r in df.select(month_index()).collect()]
    assert b - a == 1

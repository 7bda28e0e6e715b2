"""Usage extracts: monthly movement totals per warehouse, and their consolidation.

"Usage" here means customer movement counts (beginning, gains, roll-ins, roll-outs, losses,
ending), not energy use. The extract groups in-scope ledger rows by the raw period text, so
``202401`` and ``2024-01`` stay separate groups that both map to year 2024, month 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import rules, schemas
from ledgerlens.functions.periods import month_look, period_start, year_look
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope, rows_in_scope

#: Columns whose distinct values make one row of an extract.
GROUP_COLUMNS = ["YEARMONTH", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG"]


def _measure_sums() -> list:
    # SQL sums: nulls ignored, null when every value of the group is null.
    return [F.sum(src).alias(dst) for src, dst in rules.LEDGER_MEASURES.items()]


def _split_period(grouped: DataFrame, lead: list[str]) -> DataFrame:
    return grouped.select(
        *lead,
        year_look("YEARMONTH").alias("YearLook"),
        month_look("YEARMONTH").alias("MonthLook"),
        "CHANNEL",
        "ESID_PREMISE",
        "CUSTOMER_FLAG",
        *rules.USAGE_MEASURES,
    )


def usage_snapshot(ledger: DataFrame, scope: LedgerScope = DEFAULT_SCOPE) -> DataFrame:
    """One warehouse's extract: in-scope rows summed by raw period, channel, premise and flag.

    Aggregation is partial then final, so a hot group (one period and channel holding a large
    share of the rows) is pre-summed inside every task before the shuffle.
    """
    grouped = rows_in_scope(ledger, scope).groupBy(*GROUP_COLUMNS).agg(*_measure_sums())
    return _split_period(grouped, [])


def extract_usage_by_source(
    ledger: DataFrame,
    warehouses: Iterable[str] = rules.WAREHOUSES,
    scope: LedgerScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Per-warehouse extracts of a ledger that carries its warehouse in ``source_system``.

    All enabled warehouses are extracted in one scan and one aggregation, keyed by warehouse;
    a warehouse with no in-scope rows contributes no rows.
    """
    enabled = list(warehouses)
    rows = rows_in_scope(ledger, scope).where(F.col("source_system").isin(*enabled))
    grouped = rows.groupBy("source_system", *GROUP_COLUMNS).agg(*_measure_sums())
    return _split_period(grouped, ["source_system"])


def extract_usage_from_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], scope: LedgerScope = DEFAULT_SCOPE
) -> DataFrame:
    """Extracts of separately connected warehouses, each read through its own reader.

    ``sources`` maps a warehouse name to its ledger DataFrame; the result is tagged with the
    name in ``source_system``. No sources gives a typed empty frame.
    """
    parts = [
        usage_snapshot(df, scope).select(F.lit(name).alias("source_system"), "*")
        for name, df in sources.items()
    ]
    if not parts:
        return spark.createDataFrame([], schemas.SOURCE_USAGE)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_dedupe(extracts: DataFrame) -> DataFrame:
    """Union of the extracts without their warehouse tag, one copy per identical row.

    Rows compare on all eleven columns with nulls equal. Rows with equal keys but a differing
    measure all survive, so a month two warehouses report differently counts twice downstream.
    """
    cols = schemas.column_names(schemas.USAGE)
    return extracts.select(*cols).dropDuplicates()


def extract_usage_by_category(
    ledger: DataFrame,
    categories: Iterable[str],
    warehouses: Iterable[str] = rules.WAREHOUSES,
    scope: LedgerScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Per-warehouse extracts of several ledger categories in one scan, tagged by CATEGORY.

    Every scope test except the category applies unchanged; the category test becomes
    membership in ``categories``.
    """
    test = F.col("CATEGORY").isin(*categories) & F.col("source_system").isin(*warehouses)
    for name, t in scope.tests():
        if name != "CATEGORY":
            test = test & t
    grouped = ledger.where(test).groupBy("CATEGORY", "source_system", *GROUP_COLUMNS).agg(
        *_measure_sums()
    )
    return _split_period(grouped, ["CATEGORY", "source_system"])


def union_dedupe_by_category(extracts: DataFrame) -> DataFrame:
    """``union_dedupe`` within each CATEGORY."""
    cols = schemas.column_names(schemas.USAGE)
    return extracts.select("CATEGORY", *cols).dropDuplicates()


def extract_usage_as_of_close(
    ledger: DataFrame,
    close_days: int = 10,
    warehouses: Iterable[str] = rules.WAREHOUSES,
    scope: LedgerScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Per-warehouse extracts in two versions from one scan, tagged in ``version``:
    'FINAL' (every row) and 'FIRST_CLOSE' (rows loaded by midnight UTC ``close_days`` days
    after the end of their period's month).

    Rows whose period text gives no calendar month count in both versions, since their
    close cannot be placed. A group whose rows all landed late is absent from the
    first-close version.
    """
    year, month = year_look("YEARMONTH"), month_look("YEARMONTH")
    valid = year.isNotNull() & month.between(1, 12)
    next_year = F.when(month == 12, year + 1).otherwise(year)
    next_month = F.when(month == 12, F.lit(1)).otherwise(month + 1)
    close = period_start(next_year, next_month) + F.make_dt_interval(F.lit(close_days))
    on_time = ~valid | (F.col("loaded_at") <= close)
    rows = rows_in_scope(ledger, scope).where(F.col("source_system").isin(*warehouses))
    sums = [F.sum(src).alias(dst) for src, dst in rules.LEDGER_MEASURES.items()]
    first = [F.sum(F.when(on_time, F.col(src))).alias(f"_f_{dst}") for src, dst in rules.LEDGER_MEASURES.items()]
    grouped = rows.withColumn("_on_time", on_time).groupBy("source_system", *GROUP_COLUMNS).agg(
        *sums, *first, F.max(F.col("_on_time").cast("int")).alias("_any_on_time")
    )
    versions = F.array(
        F.struct(F.lit("FINAL").alias("version"), *[F.col(m).alias(m) for m in rules.USAGE_MEASURES]),
        F.when(
            F.col("_any_on_time") == 1,
            F.struct(F.lit("FIRST_CLOSE").alias("version"), *[F.col(f"_f_{m}").alias(m) for m in rules.USAGE_MEASURES]),
        ),
    )
    exploded = grouped.select(
        "source_system", *GROUP_COLUMNS, F.explode(F.array_compact(versions)).alias("_v")
    ).select("source_system", *GROUP_COLUMNS, "_v.*")
    return _split_period(exploded, ["version", "source_system"])


def union_dedupe_by_version(extracts: DataFrame) -> DataFrame:
    """``union_dedupe`` within each ``version``."""
    cols = schemas.column_names(schemas.USAGE)
    return extracts.select("version", *cols).dropDuplicates()

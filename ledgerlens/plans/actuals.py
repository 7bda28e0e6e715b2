"""Monthly actuals: ledger scope, per-warehouse extracts, consolidation and the gain rollup.

Each ``(spark, data_dir)`` function reads the reporting tables from ``data_dir`` and returns a
lazy DataFrame; nothing runs until a sink or an action does. The ``*_SQL`` constants state
the same results in plain SQL over the tables (DuckDB dialect) and serve as the tests'
reference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import classify as classify_ops
from ledgerlens.operators import mirrors
from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope, rows_in_scope
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "ledger_rows_in_scope",
    "classify_segments",
    "extract_usage_by_source",
    "union_dedupe_usage",
    "consolidate_actual_rollup",
    "monthly_rollup_view",
    "late_load_restatements",
    "resolve_mirrored_gains",
    "mirror_conflict_rows",
)


def ledger_rows_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows feeding monthly actuals: actual category, house brand or none, reporting
    years, mass-market flags and a usable channel."""
    return rows_in_scope(tables.ledger(spark, data_dir))


def classify_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-scope ledger row with its channel, consolidated channel and contract labels."""
    return classify_ops.classify_segments(ledger_rows_in_scope(spark, data_dir))


def source_extracts(
    spark: SparkSession,
    data_dir: str,
    warehouses: Iterable[str] = rules.WAREHOUSES,
    scope: LedgerScope = DEFAULT_SCOPE,
) -> DataFrame:
    return usage_ops.extract_usage_by_source(tables.ledger(spark, data_dir), warehouses, scope)


def extract_usage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly movement totals per warehouse, one extract per warehouse with rows."""
    return source_extracts(spark, data_dir)


def consolidated_usage(
    spark: SparkSession, data_dir: str, scope: LedgerScope = DEFAULT_SCOPE
) -> DataFrame:
    return usage_ops.union_dedupe(source_extracts(spark, data_dir, scope=scope))


def union_dedupe_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All warehouses' extracts with exact cross-warehouse repeats counted once."""
    return consolidated_usage(spark, data_dir)


def actual_rollup(
    spark: SparkSession, data_dir: str, scope: LedgerScope = DEFAULT_SCOPE
) -> DataFrame:
    return rollup_ops.actual_rollup(consolidated_usage(spark, data_dir, scope))


def consolidate_actual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gains by year, month, raw and normalized channels, premise and contract type."""
    return actual_rollup(spark, data_dir)


def monthly_rollup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse-side rollup statement: SQL sums, so an all-null group gives null."""
    return rollup_ops.rollup_view(rollup_ops.classified_view(consolidated_usage(spark, data_dir)))


def late_load_restatements(spark: SparkSession, data_dir: str, close_days: int = 10) -> DataFrame:
    """Per reporting month, gains as reported at the first close (rows loaded within
    ``close_days`` days after month end) against the final rollup, and the restatement
    that late loads caused."""
    extracts = usage_ops.extract_usage_as_of_close(tables.ledger(spark, data_dir), close_days)
    rollups = rollup_ops.monthly_rollup(
        classify_ops.classify_segments(usage_ops.union_dedupe_by_version(extracts)),
        ["version", *rules.ROLLUP_KEYS],
    )
    return rollup_ops.restatements(rollups)


def resolve_mirrored_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movement counted once: each usage group from the warehouse that knows most of it, and by how
    much the rollup overstates its gains."""
    return mirrors.resolve_mirrored(tables.ledger(spark, data_dir))


def mirror_conflict_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rows that make two warehouses disagree on a usage group, for repairing the loads."""
    return mirrors.mirror_conflicts(tables.ledger(spark, data_dir))


# --- Reference SQL -----------------------------------------------------------------------

# Normalized channel of CHANNEL, as a SQL CASE expression.
MATRIX_CHANNEL_CASE_SQL = """CASE
    WHEN CHANNEL IS NULL THEN 'Other'
    WHEN CHANNEL IN ('WEB PHONE REACTIVE', 'REACTIVE', 'CALL CENTER') THEN 'CALL CENTER'
    WHEN CHANNEL IN ('WEB SEARCH', 'WEB_SEARCH') THEN 'Web Search'
    WHEN CHANNEL IN ('ONLINE PARTNER') THEN 'SOE'
    WHEN CHANNEL IN ('RAQ', 'REQUEST A QUOTE', 'TEE.COM') THEN 'RAQ'
    WHEN CHANNEL IN ('OUTBOUND', 'AGILE', 'OBTM') THEN 'Agile'
    WHEN CHANNEL IN ('DIRECT MAIL', 'DM') THEN 'DM'
    WHEN CHANNEL IN ('BAAT') THEN 'BAAT'
    WHEN CHANNEL IN ('PARTNERSHIPS/EVENTS') THEN 'Partnerships/Events'
    WHEN CHANNEL IN ('BD_MASS - POLR') THEN 'POLR'
    WHEN CHANNEL IN ('UNK', 'BD_LBM', 'LBM', 'DOOR TO DOOR', 'SPECIALTY_MKT', '') THEN 'Other'
    ELSE 'Unknown' END"""

SCOTT_CHANNEL_CASE_SQL = f"""CASE WHEN ({MATRIX_CHANNEL_CASE_SQL}) IN
    ('CALL CENTER', 'Partnerships/Events', 'Other', 'Unknown') THEN 'Reactive'
    ELSE ({MATRIX_CHANNEL_CASE_SQL}) END"""

TERM_MTM_CASE_SQL = "CASE WHEN CUSTOMER_FLAG = 'B_MASS_TERM' THEN 'TERM' ELSE 'MTM' END"


def scope_filter_sql(category: str = rules.ACTUAL_CATEGORY) -> str:
    """WHERE clause of the ledger scope tests for one category."""
    return DEFAULT_SCOPE.with_category(category).sql()


LEDGER_ROWS_IN_SCOPE_SQL = f"SELECT * FROM gain_ledger WHERE {scope_filter_sql()}"

CLASSIFY_SEGMENTS_SQL = f"""SELECT *,
  CHANNEL AS MassActualChannel,
  {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
  {SCOTT_CHANNEL_CASE_SQL} AS ScottChannel,
  {TERM_MTM_CASE_SQL} AS TermMTM
FROM ({LEDGER_ROWS_IN_SCOPE_SQL}) AS scoped"""


def usage_by_source_sql(category: str = rules.ACTUAL_CATEGORY) -> str:
    return f"""SELECT source_system,
  CASE WHEN regexp_full_match(left(YEARMONTH, 4), '[0-9]+')
       THEN CAST(left(YEARMONTH, 4) AS INTEGER) END AS YearLook,
  CASE WHEN regexp_full_match(right(YEARMONTH, 2), '[0-9]+')
       THEN CAST(right(YEARMONTH, 2) AS INTEGER) END AS MonthLook,
  CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
  CAST(sum(BEGINNING) AS BIGINT) AS BegCount,
  CAST(sum(GAIN) AS BIGINT) AS Gains,
  CAST(sum(ROLL_IN) AS BIGINT) AS RollIn,
  CAST(sum(ROLL_OUT) AS BIGINT) AS RollOut,
  CAST(sum(LOSS) AS BIGINT) AS Loss,
  CAST(sum(ENDING) AS BIGINT) AS EndCount
FROM gain_ledger
WHERE {scope_filter_sql(category)}
  AND source_system IN ('snowflake', 'sqlserver', 'hana')
GROUP BY source_system, YEARMONTH, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG"""


EXTRACT_USAGE_BY_SOURCE_SQL = usage_by_source_sql()


def union_dedupe_sql(category: str = rules.ACTUAL_CATEGORY) -> str:
    return f"""SELECT DISTINCT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
  BegCount, Gains, RollIn, RollOut, Loss, EndCount
FROM ({usage_by_source_sql(category)}) AS extracts"""


UNION_DEDUPE_USAGE_SQL = union_dedupe_sql()


def actual_rollup_sql(category: str = rules.ACTUAL_CATEGORY) -> str:
    return f"""SELECT YearLook, MonthLook, MassActualChannel, MatrixChannel, ScottChannel,
  ESID_PREMISE, TermMTM, CAST(coalesce(sum(Gains), 0) AS BIGINT) AS GainCount
FROM (
  SELECT *, CHANNEL AS MassActualChannel,
    {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
    {SCOTT_CHANNEL_CASE_SQL} AS ScottChannel,
    {TERM_MTM_CASE_SQL} AS TermMTM
  FROM ({union_dedupe_sql(category)}) AS usage
) AS classified
GROUP BY YearLook, MonthLook, MassActualChannel, MatrixChannel, ScottChannel, ESID_PREMISE, TermMTM"""


CONSOLIDATE_ACTUAL_ROLLUP_SQL = actual_rollup_sql()

MONTHLY_ROLLUP_VIEW_SQL = f"""SELECT YearLook, MonthLook, MassActualChannel, MatrixChannel,
  ScottChannel, ESID_PREMISE, TermMTM, CAST(sum(GainCount) AS BIGINT) AS GainCount
FROM (
  SELECT YearLook, MonthLook, CHANNEL AS MassActualChannel,
    {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
    {SCOTT_CHANNEL_CASE_SQL} AS ScottChannel,
    ESID_PREMISE, {TERM_MTM_CASE_SQL} AS TermMTM, Gains AS GainCount
  FROM ({UNION_DEDUPE_USAGE_SQL}) AS usage
) AS view_rows
GROUP BY YearLook, MonthLook, MassActualChannel, MatrixChannel, ScottChannel, ESID_PREMISE, TermMTM"""


def _version_totals_sql(on_time_only: bool, close_days: int = 10) -> str:
    close = f"""timezone('UTC', make_timestamp(
        CASE WHEN m = 12 THEN y + 1 ELSE y END, CASE WHEN m = 12 THEN 1 ELSE m + 1 END, 1, 0, 0, 0))
        + INTERVAL {close_days} DAY"""
    where = f"AND (y IS NULL OR m NOT BETWEEN 1 AND 12 OR loaded_at <= {close})" if on_time_only else ""
    return f"""SELECT YearLook, MonthLook, sum(coalesce(Gains, 0)) AS g FROM (
  SELECT DISTINCT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
    BegCount, Gains, RollIn, RollOut, Loss, EndCount
  FROM (
    SELECT source_system, y AS YearLook, m AS MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
      sum(BEGINNING) AS BegCount, sum(GAIN) AS Gains, sum(ROLL_IN) AS RollIn,
      sum(ROLL_OUT) AS RollOut, sum(LOSS) AS Loss, sum(ENDING) AS EndCount
    FROM (
      SELECT *,
        CASE WHEN regexp_full_match(left(YEARMONTH, 4), '[0-9]+') THEN CAST(left(YEARMONTH, 4) AS INTEGER) END AS y,
        CASE WHEN regexp_full_match(right(YEARMONTH, 2), '[0-9]+') THEN CAST(right(YEARMONTH, 2) AS INTEGER) END AS m
      FROM gain_ledger
      WHERE {scope_filter_sql()} AND source_system IN ('snowflake', 'sqlserver', 'hana')
    ) AS r
    WHERE true {where}
    GROUP BY source_system, YEARMONTH, y, m, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG
  ) AS extracts
) AS usage
GROUP BY YearLook, MonthLook"""


LATE_LOAD_RESTATEMENTS_SQL = f"""WITH f AS ({_version_totals_sql(True)}), l AS ({_version_totals_sql(False)})
SELECT l.YearLook, l.MonthLook,
  CAST(coalesce(f.g, 0) AS BIGINT) AS FirstCloseGains, CAST(l.g AS BIGINT) AS FinalGains,
  CAST(l.g - coalesce(f.g, 0) AS BIGINT) AS RestatedGains,
  CASE WHEN coalesce(f.g, 0) <> 0 THEN 100.0 * (l.g - coalesce(f.g, 0)) / abs(f.g) END AS RestatedPct
FROM l LEFT JOIN f ON l.YearLook IS NOT DISTINCT FROM f.YearLook AND l.MonthLook IS NOT DISTINCT FROM f.MonthLook"""

_DATED_ROWS_SQL = f"""SELECT *,
  CASE WHEN regexp_full_match(left(YEARMONTH, 4), '[0-9]+') THEN CAST(left(YEARMONTH, 4) AS INTEGER) END AS YearLook,
  CASE WHEN regexp_full_match(right(YEARMONTH, 2), '[0-9]+') THEN CAST(right(YEARMONTH, 2) AS INTEGER) END AS MonthLook
FROM (SELECT DISTINCT * FROM ({LEDGER_ROWS_IN_SCOPE_SQL}) AS scoped) AS single"""

RESOLVE_MIRRORED_GAINS_SQL = f"""WITH s AS (
  SELECT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG, source_system, count(*) AS n, max(loaded_at) AS loaded,
    sum(BEGINNING) AS BegCount, sum(GAIN) AS Gains, sum(ROLL_IN) AS RollIn, sum(ROLL_OUT) AS RollOut, sum(LOSS) AS Loss,
    sum(ENDING) AS EndCount
  FROM ({_DATED_ROWS_SQL}) AS d GROUP BY 1, 2, 3, 4, 5, 6),
r AS (
  SELECT *, count(*) OVER g AS warehouses, row_number() OVER (g ORDER BY n DESC, loaded DESC, source_system DESC) AS place
  FROM s WINDOW g AS (PARTITION BY YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG)),
u AS (
  SELECT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG, sum(coalesce(Gains, 0)) AS total
  FROM ({UNION_DEDUPE_USAGE_SQL}) AS usage GROUP BY 1, 2, 3, 4, 5)
SELECT r.YearLook, r.MonthLook, r.CHANNEL, r.ESID_PREMISE, r.CUSTOMER_FLAG, r.source_system,
  CAST(r.warehouses AS BIGINT) AS warehouses, CAST(r.BegCount AS BIGINT) AS BegCount, CAST(r.Gains AS BIGINT) AS Gains,
  CAST(r.RollIn AS BIGINT) AS RollIn, CAST(r.RollOut AS BIGINT) AS RollOut, CAST(r.Loss AS BIGINT) AS Loss,
  CAST(r.EndCount AS BIGINT) AS EndCount, CAST(coalesce(u.total, 0) AS BIGINT) AS RollupGains,
  CAST(coalesce(u.total, 0) - coalesce(r.Gains, 0) AS BIGINT) AS Overstated
FROM r LEFT JOIN u ON r.YearLook IS NOT DISTINCT FROM u.YearLook AND r.MonthLook IS NOT DISTINCT FROM u.MonthLook
  AND r.CHANNEL IS NOT DISTINCT FROM u.CHANNEL AND r.ESID_PREMISE IS NOT DISTINCT FROM u.ESID_PREMISE
  AND r.CUSTOMER_FLAG IS NOT DISTINCT FROM u.CUSTOMER_FLAG
WHERE r.place = 1"""

_ALIKE = "YEARMONTH, CATEGORY, BRAND_NAME, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG, BEGINNING, GAIN, ROLL_IN, ROLL_OUT, LOSS, ENDING"

MIRROR_CONFLICT_ROWS_SQL = f"""WITH r AS (
  SELECT * FROM ({LEDGER_ROWS_IN_SCOPE_SQL}) AS scoped WHERE source_system IN ('snowflake', 'sqlserver', 'hana')),
p AS (SELECT * FROM (VALUES ('hana', 'snowflake'), ('hana', 'sqlserver'), ('snowflake', 'sqlserver')) AS v(source_a, source_b)),
both_have AS (
  SELECT source_a, source_b, YEARMONTH, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG FROM p JOIN r ON source_system IN (source_a, source_b)
  GROUP BY ALL HAVING count(DISTINCT source_system) = 2),
c AS (
  SELECT source_a, source_b, {_ALIKE}, count(*) FILTER (WHERE source_system = source_a) AS copies_a,
    count(*) FILTER (WHERE source_system = source_b) AS copies_b
  FROM p JOIN r ON source_system IN (source_a, source_b) GROUP BY ALL)
SELECT c.* FROM c JOIN both_have AS b ON c.source_a = b.source_a AND c.source_b = b.source_b
  AND c.YEARMONTH IS NOT DISTINCT FROM b.YEARMONTH AND c.CHANNEL IS NOT DISTINCT FROM b.CHANNEL
  AND c.ESID_PREMISE IS NOT DISTINCT FROM b.ESID_PREMISE AND c.CUSTOMER_FLAG IS NOT DISTINCT FROM b.CUSTOMER_FLAG
WHERE copies_a <> copies_b"""

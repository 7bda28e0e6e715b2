"""Extract consolidation from text files, and overlap between warehouses' extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import extract_files as file_ops
from ledgerlens.operators import overlap as overlap_ops
from ledgerlens.plans.actuals import (
    EXTRACT_USAGE_BY_SOURCE_SQL,
    MATRIX_CHANNEL_CASE_SQL,
    SCOTT_CHANNEL_CASE_SQL,
    TERM_MTM_CASE_SQL,
    source_extracts,
)
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "consolidate_extract_files",
    "extract_overlap_conflicts",
    "source_overlap_report",
    "extract_quarantine",
)


def consolidate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain rollup from the per-warehouse text extracts: parse, dedupe, classify, roll up."""
    return file_ops.consolidate(tables.read_table(spark, data_dir, "usage_extracts"))


def extract_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage groups the text extracts report in conflicting versions."""
    return file_ops.overlap_conflicts(tables.read_table(spark, data_dir, "usage_extracts"))


def source_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse pair and month: identical, conflicting and one-sided usage groups."""
    return overlap_ops.source_overlap(source_extracts(spark, data_dir))


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text extract rows left out of the consolidation because a count does not parse,
    with their file and the failing columns."""
    return file_ops.quarantine_report(tables.read_table(spark, data_dir, "usage_extracts"))


# --- Reference SQL -----------------------------------------------------------------------

_TOKENS = "('', 'NA', 'N/A', 'NULL', 'None')"


def _count_sql(col: str) -> str:
    t = f"trim({col})"
    return f"""CASE WHEN {col} IS NULL OR {t} IN {_TOKENS} THEN NULL
       WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?')
       THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS BIGINT) END"""


def _bad_sql(col: str) -> str:
    t = f"trim({col})"
    return f"""({col} IS NOT NULL AND {t} NOT IN {_TOKENS}
   AND (NOT regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?')
        OR TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS BIGINT) IS NULL))"""


_MEASURES = ("BegCount", "Gains", "RollIn", "RollOut", "Loss", "EndCount")

PARSED_EXTRACTS_SQL = f"""SELECT source_file,
  CASE WHEN regexp_full_match(trim(YearLook), '[0-9]+') THEN TRY_CAST(trim(YearLook) AS INTEGER) END AS YearLook,
  CASE WHEN regexp_full_match(trim(MonthLook), '[0-9]+') THEN TRY_CAST(trim(MonthLook) AS INTEGER) END AS MonthLook,
  CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
  {", ".join(f"{_count_sql(m)} AS {m}" for m in _MEASURES)}
FROM usage_extracts
WHERE NOT ({" OR ".join(_bad_sql(m) for m in _MEASURES)})"""

CONSOLIDATE_EXTRACT_FILES_SQL = f"""SELECT YearLook, MonthLook, MassActualChannel, MatrixChannel,
  ScottChannel, ESID_PREMISE, TermMTM, CAST(coalesce(sum(Gains), 0) AS BIGINT) AS GainCount
FROM (
  SELECT *, CHANNEL AS MassActualChannel, {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
    {SCOTT_CHANNEL_CASE_SQL} AS ScottChannel, {TERM_MTM_CASE_SQL} AS TermMTM
  FROM (SELECT DISTINCT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
          BegCount, Gains, RollIn, RollOut, Loss, EndCount FROM ({PARSED_EXTRACTS_SQL}) AS p) AS d
) AS c
GROUP BY YearLook, MonthLook, MassActualChannel, MatrixChannel, ScottChannel, ESID_PREMISE, TermMTM"""

EXTRACT_OVERLAP_CONFLICTS_SQL = f"""WITH p AS ({PARSED_EXTRACTS_SQL}),
d AS (SELECT DISTINCT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
        BegCount, Gains, RollIn, RollOut, Loss, EndCount FROM p),
v AS (SELECT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
        CAST(count(*) AS BIGINT) AS variants, CAST(min(Gains) AS BIGINT) AS gains_min,
        CAST(max(Gains) AS BIGINT) AS gains_max, CAST(coalesce(sum(Gains), 0) AS BIGINT) AS gains_total
      FROM d GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2),
f AS (SELECT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
        CAST(count(DISTINCT source_file) AS BIGINT) AS files FROM p GROUP BY 1, 2, 3, 4, 5)
SELECT v.YearLook, v.MonthLook, v.CHANNEL, v.ESID_PREMISE, v.CUSTOMER_FLAG, v.variants, f.files,
  v.gains_min, v.gains_max, v.gains_total
FROM v JOIN f
  ON v.YearLook IS NOT DISTINCT FROM f.YearLook AND v.MonthLook IS NOT DISTINCT FROM f.MonthLook
 AND v.CHANNEL IS NOT DISTINCT FROM f.CHANNEL AND v.ESID_PREMISE IS NOT DISTINCT FROM f.ESID_PREMISE
 AND v.CUSTOMER_FLAG IS NOT DISTINCT FROM f.CUSTOMER_FLAG"""

_KEYS = ("YearLook", "MonthLook", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG")
_TUPLE = ("BegCount", "Gains", "RollIn", "RollOut", "Loss", "EndCount")


def _same(cols, left, right):
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


# Multisets compared by counting each measure tuple per warehouse and key: two warehouses
# report a key identically when no tuple's count differs between them.
SOURCE_OVERLAP_REPORT_SQL = f"""WITH e AS ({EXTRACT_USAGE_BY_SOURCE_SQL}),
tc AS (SELECT source_system, {", ".join(_KEYS)}, {", ".join(_TUPLE)}, count(*) AS n
       FROM e GROUP BY ALL),
k AS (SELECT DISTINCT source_system, {", ".join(_KEYS)} FROM e),
pairs AS (SELECT * FROM (VALUES ('hana', 'snowflake'), ('hana', 'sqlserver'), ('snowflake', 'sqlserver'))
          AS pr(source_a, source_b)),
months AS (SELECT DISTINCT source_system, YearLook, MonthLook FROM e),
pm AS (SELECT pr.source_a, pr.source_b, ma.YearLook, ma.MonthLook FROM pairs AS pr
       JOIN months AS ma ON ma.source_system = pr.source_a
       JOIN months AS mb ON mb.source_system = pr.source_b
        AND ma.YearLook IS NOT DISTINCT FROM mb.YearLook AND ma.MonthLook IS NOT DISTINCT FROM mb.MonthLook),
ka AS (SELECT pm.source_a, pm.source_b, k.* FROM pm JOIN k ON k.source_system = pm.source_a
       AND k.YearLook IS NOT DISTINCT FROM pm.YearLook AND k.MonthLook IS NOT DISTINCT FROM pm.MonthLook),
kb AS (SELECT pm.source_a, pm.source_b, k.* FROM pm JOIN k ON k.source_system = pm.source_b
       AND k.YearLook IS NOT DISTINCT FROM pm.YearLook AND k.MonthLook IS NOT DISTINCT FROM pm.MonthLook),
shared AS (SELECT ka.source_a, ka.source_b, {", ".join(f"ka.{c}" for c in _KEYS)} FROM ka JOIN kb
           ON ka.source_a = kb.source_a AND ka.source_b = kb.source_b AND {_same(_KEYS, "ka", "kb")}),
diff AS (SELECT DISTINCT s.source_a, s.source_b, {", ".join(f"s.{c}" for c in _KEYS)}
         FROM shared AS s
         JOIN tc AS t ON t.source_system IN (s.source_a, s.source_b) AND {_same(_KEYS, "t", "s")}
         WHERE coalesce((SELECT sum(n) FROM tc AS x WHERE x.source_system = s.source_a
                          AND {_same(_KEYS + _TUPLE, "x", "t")}), 0)
            <> coalesce((SELECT sum(n) FROM tc AS y WHERE y.source_system = s.source_b
                          AND {_same(_KEYS + _TUPLE, "y", "t")}), 0)),
counts AS (
  SELECT source_a, source_b, YearLook, MonthLook, 'shared' AS what, count(*) AS n FROM shared GROUP BY ALL
  UNION ALL
  SELECT source_a, source_b, YearLook, MonthLook, 'conflict', count(*) FROM diff GROUP BY ALL
  UNION ALL
  SELECT source_a, source_b, YearLook, MonthLook, 'only_a', count(*) FROM (
    SELECT * FROM ka WHERE NOT EXISTS (SELECT 1 FROM kb WHERE kb.source_a = ka.source_a
      AND kb.source_b = ka.source_b AND {_same(_KEYS, "ka", "kb")})) GROUP BY ALL
  UNION ALL
  SELECT source_a, source_b, YearLook, MonthLook, 'only_b', count(*) FROM (
    SELECT * FROM kb WHERE NOT EXISTS (SELECT 1 FROM ka WHERE kb.source_a = ka.source_a
      AND kb.source_b = ka.source_b AND {_same(_KEYS, "ka", "kb")})) GROUP BY ALL)
SELECT pm.source_a, pm.source_b, pm.YearLook, pm.MonthLook,
  CAST(coalesce(sum(n) FILTER (WHERE what = 'shared'), 0) AS BIGINT) AS shared_keys,
  CAST(coalesce(sum(n) FILTER (WHERE what = 'shared'), 0)
       - coalesce(sum(n) FILTER (WHERE what = 'conflict'), 0) AS BIGINT) AS identical_keys,
  CAST(coalesce(sum(n) FILTER (WHERE what = 'conflict'), 0) AS BIGINT) AS conflicting_keys,
  CAST(coalesce(sum(n) FILTER (WHERE what = 'only_a'), 0) AS BIGINT) AS only_a_keys,
  CAST(coalesce(sum(n) FILTER (WHERE what = 'only_b'), 0) AS BIGINT) AS only_b_keys
FROM pm LEFT JOIN counts AS c ON c.source_a = pm.source_a AND c.source_b = pm.source_b
  AND c.YearLook IS NOT DISTINCT FROM pm.YearLook AND c.MonthLook IS NOT DISTINCT FROM pm.MonthLook
GROUP BY pm.source_a, pm.source_b, pm.YearLook, pm.MonthLook"""

EXTRACT_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {_bad_sql(m)} THEN '{m}' END" for m in _MEASURES)}],
                        lambda x: x IS NOT NULL) AS unparsed_columns
  FROM usage_extracts) AS flagged
WHERE len(unparsed_columns) > 0"""

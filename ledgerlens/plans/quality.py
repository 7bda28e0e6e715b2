"""Quality reports on the monthly gain rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import quality as qc_ops
from ledgerlens.plans.actuals import CONSOLIDATE_ACTUAL_ROLLUP_SQL, actual_rollup
from ledgerlens.plans.trends import CHANNEL_TOTALS_SQL
from ledgerlens.sources import sinks
from ledgerlens.sources.rule_files import QcSettings

# Reports this module offers by name.
REPORTS = (
    "publish_qc_report",
    "qc_mom_spikes",
    "qc_zero_channels",
    "qc_min_rows",
    "qc_expected_channels",
    "qc_discrepancies",
)


def publish_qc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-record profile of the rollup with the negative-gain issue flag."""
    return qc_ops.qc_report(actual_rollup(spark, data_dir))


def qc_mom_spikes(
    spark: SparkSession, data_dir: str, threshold_pct: float = rules.SPIKE_THRESHOLD_PCT
) -> DataFrame:
    """Month-over-month change per channel, flagged above the spike threshold."""
    return qc_ops.mom_spikes(actual_rollup(spark, data_dir), threshold_pct)


def qc_zero_channels(
    spark: SparkSession, data_dir: str, expected=rules.EXPECTED_CHANNELS
) -> DataFrame:
    """Months in which an expected channel has zero gains or no rows."""
    return qc_ops.zero_channels(actual_rollup(spark, data_dir), expected)


def qc_min_rows(
    spark: SparkSession, data_dir: str, minimum: int = rules.MIN_ROWS_EXPECTED
) -> DataFrame:
    """Whether the rollup has at least the configured number of rows."""
    return qc_ops.min_rows(actual_rollup(spark, data_dir), minimum)


def qc_expected_channels(
    spark: SparkSession, data_dir: str, expected=rules.EXPECTED_CHANNELS
) -> DataFrame:
    """Expected channels missing from the rollup, and observed channels not expected."""
    return qc_ops.expected_channels(actual_rollup(spark, data_dir), expected)


def qc_discrepancies(
    spark: SparkSession, data_dir: str, settings: QcSettings | None = None
) -> DataFrame:
    """All quality findings on the rollup in one table; thresholds and expected channels
    come from ``settings`` (for example loaded from a rule file) or the defaults.

    The five checks all read the rollup, so it is computed once and checkpointed.
    """
    s = settings or QcSettings()
    return qc_ops.discrepancies(
        sinks.materialize(actual_rollup(spark, data_dir)),
        s.spike_threshold_pct, s.min_rows_expected, s.channels_expected,
    )


# --- Reference SQL -----------------------------------------------------------------------

PUBLISH_QC_REPORT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(min(GainCount), 0) AS BIGINT) AS min_gain,
  CAST(coalesce(max(GainCount), 0) AS BIGINT) AS max_gain,
  CASE WHEN coalesce(bool_or(GainCount < 0), false) THEN ['Negative GainCount detected.']
       ELSE CAST([] AS VARCHAR[]) END AS issues
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup"""

QC_MOM_SPIKES_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL})
SELECT a.YearLook, a.MonthLook, a.MatrixChannel, b.Gains AS PrevGains, a.Gains,
  CASE WHEN b.Gains <> 0 THEN 100.0 * (a.Gains - b.Gains) / abs(b.Gains) END AS ChangePct,
  coalesce(CASE WHEN b.Gains <> 0 THEN 100.0 * (a.Gains - b.Gains) / abs(b.Gains) END > 150, false) AS Spike
FROM t AS a JOIN t AS b
  ON b.MatrixChannel = a.MatrixChannel
 AND b.YearLook * 12 + b.MonthLook = a.YearLook * 12 + a.MonthLook - 1"""

# The expected channels as an inline table aliased ``e``.
EXPECTED_CHANNELS_VALUES_SQL = """(VALUES ('CALL CENTER'), ('Web Search'), ('SOE'), ('RAQ'),
  ('Agile'), ('DM'), ('BAAT'), ('Partnerships/Events'), ('POLR'), ('Other'), ('Unknown'))
  AS e(MatrixChannel)"""

QC_ZERO_CHANNELS_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL}),
span AS (SELECT min(YearLook * 12 + MonthLook - 1) AS lo, max(YearLook * 12 + MonthLook - 1) AS hi FROM t),
months AS (SELECT CAST(idx // 12 AS INTEGER) AS YearLook, CAST(idx % 12 + 1 AS INTEGER) AS MonthLook
           FROM span, range(span.lo, span.hi + 1) AS r(idx) WHERE span.lo IS NOT NULL)
SELECT m.YearLook, m.MonthLook, e.MatrixChannel,
  CASE WHEN t.Gains IS NULL THEN 'ABSENT' ELSE 'ZERO' END AS Status
FROM months AS m CROSS JOIN {EXPECTED_CHANNELS_VALUES_SQL}
LEFT JOIN t AS t
  ON t.YearLook = m.YearLook AND t.MonthLook = m.MonthLook AND t.MatrixChannel = e.MatrixChannel
WHERE t.Gains IS NULL OR t.Gains = 0"""

QC_MIN_ROWS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS rows, CAST(10 AS BIGINT) AS min_rows,
  count(*) >= 10 AS passed
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup"""

QC_EXPECTED_CHANNELS_SQL = f"""WITH observed AS (
  SELECT DISTINCT MatrixChannel FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
  WHERE MatrixChannel IS NOT NULL),
expected AS (SELECT * FROM {EXPECTED_CHANNELS_VALUES_SQL})
SELECT MatrixChannel, 'MISSING' AS Status FROM expected
WHERE MatrixChannel NOT IN (SELECT MatrixChannel FROM observed)
UNION ALL
SELECT MatrixChannel, 'UNEXPECTED' AS Status FROM observed
WHERE MatrixChannel NOT IN (SELECT MatrixChannel FROM expected)"""

QC_DISCREPANCIES_SQL = f"""SELECT 'NEGATIVE_GAIN' AS "check", YearLook, MonthLook, MatrixChannel,
  CAST(GainCount AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS threshold
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup WHERE GainCount < 0
UNION ALL
SELECT 'MOM_SPIKE', YearLook, MonthLook, MatrixChannel, ChangePct, 150.0
FROM ({QC_MOM_SPIKES_SQL}) AS spikes WHERE Spike
UNION ALL
SELECT Status || '_CHANNEL', YearLook, MonthLook, MatrixChannel,
  CASE WHEN Status = 'ZERO' THEN 0.0 END, CAST(NULL AS DOUBLE)
FROM ({QC_ZERO_CHANNELS_SQL}) AS zeros
UNION ALL
SELECT 'MIN_ROWS', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
  CAST(rows AS DOUBLE), 10.0
FROM ({QC_MIN_ROWS_SQL}) AS minimum WHERE NOT passed
UNION ALL
SELECT Status || '_CHANNEL', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), MatrixChannel,
  CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM ({QC_EXPECTED_CHANNELS_SQL}) AS listed"""

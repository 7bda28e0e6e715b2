"""Account-level reports: current state, allocation, tax audit and usage bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import accounts as acct_ops
from ledgerlens.operators import allocation as alloc_ops
from ledgerlens.operators import retention, wrong_tax
from ledgerlens.plans.actuals import MATRIX_CHANNEL_CASE_SQL, TERM_MTM_CASE_SQL
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "accounts_current_state",
    "allocation_extended",
    "tax_determination_audit",
    "tax_mismatch_by_channel",
    "usage_buckets",
    "usage_band_mix_by_lane",
    "approx_usage_quantiles",
    "approx_distinct_accounts_by_lane",
    "account_determination_changes",
    "usage_band_migration",
    "account_retention_by_channel",
    "usage_under_wrong_tax",
)


def current_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct_ops.current_accounts(tables.accounts(spark, data_dir))


def accounts_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per account, the latest version winning."""
    return current_accounts(spark, data_dir)


def allocation_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and gains by month and six account dimensions."""
    return alloc_ops.allocation_by_dimensions(current_accounts(spark, data_dir))


def tax_determination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current account's tax determination against the allowed pairs."""
    audit = acct_ops.tax_audit(
        current_accounts(spark, data_dir), tables.read_table(spark, data_dir, "tax_rules")
    )
    return audit.select("AccountId", "ProductType", "AccountDetermination", "Status")


def tax_mismatch_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax audit outcomes per acquisition month and normalized channel."""
    audit = acct_ops.tax_audit(
        current_accounts(spark, data_dir), tables.read_table(spark, data_dir, "tax_rules")
    )
    return acct_ops.tax_outcomes_by_channel(audit)


def account_buckets(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return acct_ops.usage_buckets(
        current_accounts(spark, data_dir),
        tables.meter_reads(spark, data_dir),
        tables.read_table(spark, data_dir, "usage_bands"),
        keep,
    )


def usage_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized metered usage and usage band of every current account."""
    return account_buckets(spark, data_dir)


def usage_band_mix_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, gains and average annual usage per swimlane and usage band."""
    buckets = account_buckets(spark, data_dir, ("ESID_PREMISE", "CUSTOMER_FLAG", "GainCount"))
    return acct_ops.band_mix_by_lane(buckets)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate annual-usage percentiles per premise type, for reviewing the bands."""
    return acct_ops.usage_quantiles(account_buckets(spark, data_dir, ("ESID_PREMISE",)))


def approx_distinct_accounts_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct acquired accounts per month and swimlane, all versions included."""
    return acct_ops.approx_distinct_by_lane(tables.accounts(spark, data_dir))


def account_determination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions that changed the tax determination or contract class of the
    previous version, to trace re-determinations behind audit findings."""
    return acct_ops.determination_changes(tables.accounts(spark, data_dir))


def usage_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts moved from each usage band to each other band between consecutive
    calendar years, from each year's annualized metered usage."""
    yearly = acct_ops.yearly_bands(
        tables.meter_reads(spark, data_dir),
        tables.accounts(spark, data_dir),
        tables.read_table(spark, data_dir, "usage_bands"),
    )
    return acct_ops.band_migration(yearly)


def account_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts of each acquisition month, channel and contract type are still metered after so many
    months, to see which channels bring lasting gains."""
    return retention.retention(current_accounts(spark, data_dir), tables.meter_reads(spark, data_dir))


def usage_under_wrong_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered usage that fell under a missing or disallowed tax determination, so that those bills can be
    corrected."""
    return wrong_tax.usage_under_wrong_tax(
        tables.accounts(spark, data_dir), tables.meter_reads(spark, data_dir), tables.read_table(spark, data_dir, "tax_rules")
    )


# --- Reference SQL -----------------------------------------------------------------------

CURRENT_ACCOUNTS_SQL = """SELECT DISTINCT a.* FROM acquired_accounts AS a
JOIN (SELECT AccountId, max(updated_at) AS updated_at FROM acquired_accounts GROUP BY AccountId) AS m
  ON a.AccountId = m.AccountId AND a.updated_at = m.updated_at"""

ACCOUNTS_CURRENT_STATE_SQL = CURRENT_ACCOUNTS_SQL

ALLOCATION_EXTENDED_SQL = f"""SELECT YearLook, MonthLook, CustomerType, ESID_PREMISE, Product,
  AccountDetermination, ContractClass, ProductType,
  CAST(count(*) AS BIGINT) AS Accounts, CAST(sum(GainCount) AS BIGINT) AS GainCount
FROM ({CURRENT_ACCOUNTS_SQL}) AS cur
GROUP BY YearLook, MonthLook, CustomerType, ESID_PREMISE, Product, AccountDetermination,
  ContractClass, ProductType"""

TAX_DETERMINATION_AUDIT_SQL = f"""SELECT AccountId, ProductType, AccountDetermination,
  CASE WHEN ProductType IS NULL OR AccountDetermination IS NULL THEN 'MISSING'
       WHEN EXISTS (SELECT 1 FROM tax_rules AS r WHERE r.ProductType = cur.ProductType
                    AND r.AccountDetermination = cur.AccountDetermination) THEN 'OK'
       ELSE 'MISMATCH' END AS Status
FROM ({CURRENT_ACCOUNTS_SQL}) AS cur"""

TAX_MISMATCH_BY_CHANNEL_SQL = f"""SELECT YearLook, MonthLook, MatrixChannel,
  CAST(count(*) FILTER (WHERE Status = 'OK') AS BIGINT) AS ok,
  CAST(count(*) FILTER (WHERE Status = 'MISMATCH') AS BIGINT) AS mismatch,
  CAST(count(*) FILTER (WHERE Status = 'MISSING') AS BIGINT) AS missing,
  100.0 * count(*) FILTER (WHERE Status = 'MISMATCH') / count(*) AS MismatchPct
FROM (
  SELECT cur.YearLook, cur.MonthLook, {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel, audit.Status
  FROM ({CURRENT_ACCOUNTS_SQL}) AS cur JOIN ({TAX_DETERMINATION_AUDIT_SQL}) AS audit USING (AccountId)
) AS labeled
GROUP BY YearLook, MonthLook, MatrixChannel"""

USAGE_BUCKETS_SQL = f"""WITH cur AS ({CURRENT_ACCOUNTS_SQL}),
d AS (SELECT DISTINCT ON (read_id) * FROM meter_reads),
u AS (SELECT AccountId, count(*) AS reads, sum(UsageKWh) AS kwh, sum(ServiceDays) AS days
      FROM d GROUP BY AccountId),
a AS (SELECT cur.AccountId, coalesce(u.reads, 0) AS reads,
        CASE WHEN u.days <> 0 THEN CAST(u.kwh AS DOUBLE) * 365.0 / CAST(u.days AS DOUBLE) / 1000.0 END
          AS annual_mwh
      FROM cur LEFT JOIN u ON cur.AccountId = u.AccountId)
SELECT a.AccountId, CAST(a.reads AS BIGINT) AS reads, a.annual_mwh,
  coalesce((SELECT min(b.band) FROM usage_bands AS b
            WHERE a.annual_mwh >= b.low_mwh AND (b.high_mwh IS NULL OR a.annual_mwh < b.high_mwh)),
           'Unknown') AS band
FROM a"""

USAGE_BAND_MIX_BY_LANE_SQL = f"""SELECT
  CASE WHEN cur.ESID_PREMISE || '-' || ({TERM_MTM_CASE_SQL})
            IN ('RES-MTM', 'RES-TERM', 'BUS-MTM', 'BUS-TERM')
       THEN cur.ESID_PREMISE || '-' || ({TERM_MTM_CASE_SQL}) ELSE 'UNALLOCATED' END AS Swimlane,
  b.band, CAST(count(*) AS BIGINT) AS Accounts, CAST(sum(cur.GainCount) AS BIGINT) AS GainCount,
  avg(b.annual_mwh) AS AvgAnnualMwh
FROM ({USAGE_BUCKETS_SQL}) AS b JOIN ({CURRENT_ACCOUNTS_SQL}) AS cur ON b.AccountId = cur.AccountId
GROUP BY 1, 2"""

ACCOUNT_DETERMINATION_CHANGES_SQL = """WITH v AS (
  SELECT DISTINCT ON (AccountId, updated_at) AccountId, updated_at, AccountDetermination, ContractClass
  FROM acquired_accounts),
p AS (
  SELECT *, lead(updated_at) OVER w AS nu, lead(AccountDetermination) OVER w AS nd,
    lead(ContractClass) OVER w AS nc
  FROM v WINDOW w AS (PARTITION BY AccountId ORDER BY updated_at))
SELECT AccountId, updated_at AS FromUpdatedAt, nu AS ToUpdatedAt,
  AccountDetermination AS FromDetermination, nd AS ToDetermination,
  ContractClass AS FromContractClass, nc AS ToContractClass,
  AccountDetermination IS DISTINCT FROM nd AS DeterminationChanged,
  ContractClass IS DISTINCT FROM nc AS ContractClassChanged
FROM p
WHERE nu IS NOT NULL AND (AccountDetermination IS DISTINCT FROM nd OR ContractClass IS DISTINCT FROM nc)"""

USAGE_BAND_MIGRATION_SQL = """WITH d AS (SELECT DISTINCT ON (read_id) * FROM meter_reads
           WHERE AccountId IN (SELECT AccountId FROM acquired_accounts)),
y AS (SELECT AccountId, year(read_end) AS Year,
        CASE WHEN sum(ServiceDays) <> 0
             THEN CAST(sum(UsageKWh) AS DOUBLE) * 365.0 / CAST(sum(ServiceDays) AS DOUBLE) / 1000.0 END AS mwh
      FROM d GROUP BY 1, 2),
b AS (SELECT y.AccountId, y.Year,
        coalesce((SELECT min(u.band) FROM usage_bands AS u
                  WHERE y.mwh >= u.low_mwh AND (u.high_mwh IS NULL OR y.mwh < u.high_mwh)), 'Unknown') AS band
      FROM y)
SELECT CAST(f.Year AS INTEGER) AS FromYear, CAST(t.Year AS INTEGER) AS ToYear, f.band AS FromBand,
  t.band AS ToBand, CAST(count(*) AS BIGINT) AS Accounts
FROM b AS f JOIN b AS t ON f.AccountId = t.AccountId AND t.Year = f.Year + 1
GROUP BY 1, 2, 3, 4"""

ACCOUNT_RETENTION_BY_CHANNEL_SQL = f"""WITH a AS (
  SELECT AccountId, YearLook, MonthLook, {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel, {TERM_MTM_CASE_SQL} AS TermMTM
  FROM ({CURRENT_ACCOUNTS_SQL}) AS cur WHERE GainCount > 0 AND YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12),
l AS (SELECT AccountId, max(read_end) AS last FROM meter_reads GROUP BY AccountId),
t AS (
  SELECT a.*, (year(last) * 12 + month(last)) - (YearLook * 12 + MonthLook) AS tenure
  FROM a LEFT JOIN l ON a.AccountId = l.AccountId),
c AS (
  SELECT YearLook, MonthLook, MatrixChannel, TermMTM, count(*) AS accounts,
    unnest(generate_series(0, greatest(coalesce(max(tenure), 0), 0))) AS months_since
  FROM t GROUP BY 1, 2, 3, 4)
SELECT c.YearLook, c.MonthLook, c.MatrixChannel, c.TermMTM, CAST(c.months_since AS INTEGER) AS months_since,
  CAST(c.accounts AS BIGINT) AS accounts, CAST(count(t.AccountId) AS BIGINT) AS retained, 100.0 * count(t.AccountId) / c.accounts AS RetainedPct
FROM c LEFT JOIN t ON c.YearLook = t.YearLook AND c.MonthLook = t.MonthLook AND c.MatrixChannel = t.MatrixChannel
  AND c.TermMTM = t.TermMTM AND t.tenure >= c.months_since
GROUP BY c.YearLook, c.MonthLook, c.MatrixChannel, c.TermMTM, c.months_since, c.accounts"""

USAGE_UNDER_WRONG_TAX_SQL = """WITH v AS (
  SELECT DISTINCT AccountId, updated_at, ProductType, AccountDetermination FROM acquired_accounts
  WHERE updated_at IS NOT NULL),
r AS (SELECT DISTINCT ON (read_id) * FROM meter_reads),
dated AS (
  SELECT r.read_id, coalesce(
      max(v.updated_at) FILTER (WHERE v.updated_at < timezone('UTC', CAST(r.read_end AS TIMESTAMP))),
      min(v.updated_at)) AS updated_at
  FROM r JOIN v ON v.AccountId = r.AccountId GROUP BY r.read_id),
judged AS (
  SELECT v.*, CASE WHEN ProductType IS NULL OR AccountDetermination IS NULL THEN 'MISSING'
    WHEN EXISTS (SELECT 1 FROM tax_rules AS t WHERE t.ProductType = v.ProductType
                 AND t.AccountDetermination = v.AccountDetermination) THEN 'OK'
    ELSE 'MISMATCH' END AS Status
  FROM v)
SELECT j.AccountId, j.updated_at, j.ProductType, j.AccountDetermination, j.Status,
  CAST(count(*) AS BIGINT) AS reads, CAST(sum(r.UsageKWh) AS BIGINT) AS kwh,
  min(r.read_start) AS first_start, max(r.read_end) AS last_end
FROM r JOIN dated AS d ON d.read_id = r.read_id
JOIN judged AS j ON j.AccountId = r.AccountId AND j.updated_at = d.updated_at
WHERE j.Status <> 'OK'
GROUP BY ALL"""

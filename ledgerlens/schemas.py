"""Spark schemas of the tables the reporting reads and writes, as DDL strings."""

from __future__ import annotations

from pyspark.sql import types as T

LEDGER = (
    "YEARMONTH string, CATEGORY string, BRAND_NAME string, CHANNEL string, ESID_PREMISE string, "
    "CUSTOMER_FLAG string, BEGINNING bigint, GAIN bigint, ROLL_IN bigint, ROLL_OUT bigint, "
    "LOSS bigint, ENDING bigint, source_system string, loaded_at timestamp"
)
USAGE = (
    "YearLook int, MonthLook int, CHANNEL string, ESID_PREMISE string, CUSTOMER_FLAG string, "
    "BegCount bigint, Gains bigint, RollIn bigint, RollOut bigint, Loss bigint, EndCount bigint"
)
SOURCE_USAGE = "source_system string, " + USAGE
ROLLUP = (
    "YearLook int, MonthLook int, MassActualChannel string, MatrixChannel string, "
    "ScottChannel string, ESID_PREMISE string, TermMTM string, GainCount bigint"
)
SWIMLANES = (
    "YearLook int, MonthLook int, ESID_PREMISE string, TermMTM string, MatrixChannel string, "
    "ScottChannel string, GainCount bigint"
)
QC_REPORT = "rows bigint, min_gain bigint, max_gain bigint, issues array<string>"
ACCOUNTS = (
    "AccountId bigint, YearLook int, MonthLook int, CHANNEL string, CUSTOMER_FLAG string, "
    "CustomerType string, ESID_PREMISE string, Product string, AccountDetermination string, "
    "ContractClass string, ProductType string, GainCount bigint, updated_at timestamp"
)
METER_READS = (
    "read_id bigint, AccountId bigint, read_start date, read_end date, ServiceDays int, "
    "UsageKWh bigint, read_type string, received_at timestamp"
)
PROJECTIONS = (
    "plan_version string, YearLook int, MonthLook int, MatrixChannel string, "
    "ProjectedGains bigint, published_at timestamp"
)


def struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T.StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL column list (no Spark session needed)."""
    return [part.strip().split()[0] for part in ddl.split(",")]

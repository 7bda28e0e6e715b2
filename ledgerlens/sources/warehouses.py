"""Warehouse readers: the ledger mirrored in Snowflake, SQL Server and SAP HANA, over JDBC.

One reader serves all three; each warehouse only differs in its connection preset, built
from settings named like the environment variables the scheduled job uses. Credentials go
into JDBC connection properties, never into the URL, so they do not appear in logs or plans.

For the extract, each warehouse runs the monthly sums itself and returns only those
(``read_extract``), so ledger rows never cross the network. Reports that need ledger rows
read them split into one partition per reporting month (plus one for odd period text), so
executors read in parallel and the scope filters are sent to the warehouse as WHERE
clauses (``read_ledger``).

The vendor JDBC drivers must be on the cluster's class path; they are not bundled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import rules, schemas
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope
from ledgerlens.operators.usage import GROUP_COLUMNS, extract_usage_from_sources
from ledgerlens.sources.tables import conform

LEDGER_TABLE = "Mass_Plan_Proj_Actual"
TRUE_WORDS = ("1", "true", "yes")
# Warehouses read when their ENABLE_ setting is absent.
ENABLED_BY_DEFAULT = {"snowflake": True, "sqlserver": False, "hana": False}


@dataclass(frozen=True)
class WarehouseConnection:
    """JDBC URL, driver class and connection properties of one warehouse."""

    name: str
    url: str
    driver: str
    properties: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def options(self) -> dict[str, str]:
        return {"url": self.url, "driver": self.driver, **self.properties}


def snowflake_connection(settings: Mapping[str, str]) -> WarehouseConnection | None:
    """From SNOWFLAKE_USER, _PASSWORD, _ACCOUNT (required) and _WAREHOUSE, _DATABASE, _SCHEMA."""
    user, password, account = (settings.get(f"SNOWFLAKE_{k}") for k in ("USER", "PASSWORD", "ACCOUNT"))
    if not (user and password and account):
        return None
    params = {
        "warehouse": settings.get("SNOWFLAKE_WAREHOUSE"),
        "db": settings.get("SNOWFLAKE_DATABASE"),
        "schema": settings.get("SNOWFLAKE_SCHEMA"),
    }
    query = "&".join(f"{k}={v}" for k, v in params.items() if v)
    url = f"jdbc:snowflake://{account}.snowflakecomputing.com/" + (f"?{query}" if query else "")
    return WarehouseConnection(
        "snowflake", url, "net.snowflake.client.jdbc.SnowflakeDriver",
        {"user": user, "password": password},
    )


def _odbc_pairs(conn: str) -> dict[str, str]:
    pairs = {}
    for part in conn.split(";"):
        if "=" in part:
            key, value = part.split("=", 1)
            pairs[key.strip().lower()] = value.strip().strip("{}")
    return pairs


def sqlserver_connection(settings: Mapping[str, str]) -> WarehouseConnection | None:
    """From SQLSERVER_CONN, an ODBC-style ``Server=host,port;Database=db;Uid=..;Pwd=..`` string,
    or SQLSERVER_URL (a JDBC URL) with SQLSERVER_USER and SQLSERVER_PASSWORD."""
    driver = "com.microsoft.sqlserver.jdbc.SQLServerDriver"
    url = settings.get("SQLSERVER_URL")
    if url:
        props = {
            k: settings[f"SQLSERVER_{k.upper()}"]
            for k in ("user", "password")
            if settings.get(f"SQLSERVER_{k.upper()}")
        }
        return WarehouseConnection("sqlserver", url, driver, props)
    conn = settings.get("SQLSERVER_CONN")
    if not conn:
        return None
    pairs = _odbc_pairs(conn)
    server = pairs.get("server", "").removeprefix("tcp:")
    host, _, port = server.partition(",")
    url = f"jdbc:sqlserver://{host}" + (f":{port}" if port else "")
    if pairs.get("database"):
        url += f";databaseName={pairs['database']}"
    props = {}
    if pairs.get("uid"):
        props["user"] = pairs["uid"]
    if pairs.get("pwd"):
        props["password"] = pairs["pwd"]
    if pairs.get("encrypt"):
        props["encrypt"] = pairs["encrypt"]
    return WarehouseConnection("sqlserver", url, driver, props)


def hana_connection(settings: Mapping[str, str]) -> WarehouseConnection | None:
    """From HANA_HOST, HANA_PORT, HANA_USER, HANA_PASSWORD (required) and HANA_SCHEMA.

    The schema qualifies table names rather than being set per session, because Spark
    resolves the table's columns before any session statement would run.
    """
    host, port, user, password = (settings.get(f"HANA_{k}") for k in ("HOST", "PORT", "USER", "PASSWORD"))
    if not (host and port and user and password):
        return None
    return WarehouseConnection(
        "hana", f"jdbc:sap://{host}:{int(port)}/", "com.sap.db.jdbc.Driver",
        {"user": user, "password": password}, settings.get("HANA_SCHEMA") or None,
    )


CONNECTIONS = {
    "snowflake": snowflake_connection,
    "sqlserver": sqlserver_connection,
    "hana": hana_connection,
}


def enabled_warehouses(settings: Mapping[str, str]) -> list[str]:
    """Warehouses whose ENABLE_<NAME> setting is 1, true or yes (any case)."""
    out = []
    for name, default in ENABLED_BY_DEFAULT.items():
        value = settings.get(f"ENABLE_{name.upper()}", "true" if default else "false")
        if value.strip().lower() in TRUE_WORDS:
            out.append(name)
    return out


def configured_connections(settings: Mapping[str, str] | None = None) -> dict[str, WarehouseConnection]:
    """Connections of the enabled warehouses that have complete settings."""
    settings = os.environ if settings is None else settings
    out = {}
    for name in enabled_warehouses(settings):
        conn = CONNECTIONS[name](settings)
        if conn is not None:
            out[name] = conn
    return out


def period_predicates(years: Sequence[str] | None = rules.REPORTING_YEARS) -> list[str]:
    """WHERE clauses that split the reporting years' rows into one partition per month,
    plus one per year for period text whose last two characters are not a month.

    Together they cover every row whose period starts with a reporting year exactly once, or
    every row with a period when ``years`` is None.
    """
    months = [f"{m:02d}" for m in range(1, 13)]
    preds = []
    for y in [""] if years is None else years:
        for m in months:
            preds.append(f"YEARMONTH LIKE '{y}%' AND YEARMONTH LIKE '%{m}'")
        other = " OR ".join(f"YEARMONTH LIKE '%{m}'" for m in months)
        preds.append(f"YEARMONTH LIKE '{y}%' AND NOT ({other})")
    return preds


def read_ledger(
    spark: SparkSession,
    conn: WarehouseConnection,
    table: str = LEDGER_TABLE,
    scope: LedgerScope = DEFAULT_SCOPE,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The warehouse's ledger rows of the reporting years, read in monthly partitions and
    conformed to the ledger schema, tagged with the warehouse name."""
    df = spark.read.jdbc(
        conn.url,
        conn.qualified(table),
        predicates=period_predicates(scope.years),
        properties={"driver": conn.driver, "fetchsize": str(fetch_size), **conn.properties},
    )
    return conform(df, schemas.LEDGER).withColumn("source_system", F.lit(conn.name))


def extract_statement(table: str, scope: LedgerScope = DEFAULT_SCOPE) -> str:
    """SQL that a warehouse runs to return only its monthly sums of the rows in scope."""
    groups = ", ".join(GROUP_COLUMNS)
    sums = ", ".join(f"SUM({m}) AS {m}" for m in rules.LEDGER_MEASURES)
    return f"SELECT {groups}, {sums} FROM {table} WHERE {scope.sql()} GROUP BY {groups}"


def extract_as_ledger_rows(sums: DataFrame, warehouse: str, scope: LedgerScope = DEFAULT_SCOPE) -> DataFrame:
    """The warehouse's monthly sums shaped as ledger rows (one per group), so the regular
    extract applies unchanged: summing one row per group gives the same sums."""
    shaped = sums.withColumn("CATEGORY", F.lit(scope.category)).withColumn(
        "BRAND_NAME", F.lit(None).cast("string")
    )
    return conform(shaped, schemas.LEDGER).withColumn("source_system", F.lit(warehouse))


def read_extract(
    spark: SparkSession,
    conn: WarehouseConnection,
    table: str = LEDGER_TABLE,
    scope: LedgerScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Monthly sums computed by the warehouse itself, as ledger rows for the extract."""
    df = (
        spark.read.format("jdbc")
        .options(**conn.options())
        .option("query", extract_statement(conn.qualified(table), scope))
        .load()
    )
    return extract_as_ledger_rows(df, conn.name, scope)


def multi_source_extract(
    spark: SparkSession,
    settings: Mapping[str, str] | None = None,
    scope: LedgerScope = DEFAULT_SCOPE,
    read: Callable[..., DataFrame] = read_extract,
) -> DataFrame:
    """Extracts of every enabled, configured warehouse in one DataFrame tagged by warehouse.

    By default each warehouse runs the extract statement and returns only its monthly sums,
    so no ledger rows cross the network; ``read=read_ledger`` reads the ledger rows in monthly
    partitions and sums them in Spark instead. Disabled and unconfigured warehouses are skipped;
    one that returns no rows contributes none. No warehouse at all gives a typed empty frame.
    """
    connections = configured_connections(settings)
    sources = {name: read(spark, conn, scope=scope) for name, conn in connections.items()}
    return extract_usage_from_sources(spark, sources, scope)

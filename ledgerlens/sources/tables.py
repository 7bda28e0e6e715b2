"""Reading the reporting tables from a folder of Parquet tables.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of part files). Columns are
selected by name, case-insensitively, and cast to the documented types, so a warehouse that
upper-cases its column names still lines up. Only the named columns are read, which keeps
the Parquet scan pruned to what a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas

TABLE_SCHEMAS = {
    "gain_ledger": schemas.LEDGER,
    "acquired_accounts": schemas.ACCOUNTS,
    "meter_reads": schemas.METER_READS,
    "gain_projections": schemas.PROJECTIONS,
    "reconciled_gains": (
        "YearLook int, MonthLook int, MatrixChannel string, ESID_PREMISE string, TermMTM string, "
        "GainCount bigint, tab_name string"
    ),
    "usage_extracts": (
        "source_file string, YearLook string, MonthLook string, CHANNEL string, ESID_PREMISE string, "
        "CUSTOMER_FLAG string, BegCount string, Gains string, RollIn string, RollOut string, "
        "Loss string, EndCount string"
    ),
    "tax_rules": "rule_id bigint, ProductType string, AccountDetermination string",
    "usage_bands": "band string, low_mwh double, high_mwh double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the columns of ``ddl`` by name (any case) and cast them; absent columns are null.

    Columns named in ``keep`` are carried through unchanged after them.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schemas.struct(ddl).fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_position: bool = False
) -> DataFrame:
    """Read one reporting table; known tables are conformed to their schema.

    ``with_position`` adds ``_position``: the file name and the row's index within that
    file, an identity of each stored row that does not depend on how files are split
    into tasks (copies of a row at different positions get different identities).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    keep: tuple[str, ...] = ()
    if with_position:
        df = df.withColumn(
            "_position",
            F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
        keep = ("_position",)
    ddl = TABLE_SCHEMAS.get(name)
    return conform(df, ddl, keep) if ddl else df


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gain_ledger")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "acquired_accounts")


def meter_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_reads")


def projections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gain_projections")


def table_glob(data_dir: str, name: str) -> str:
    """Path pattern of a table for file-stream sources, which need a folder or a glob: the
    one-character class matches the table whether it is a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"

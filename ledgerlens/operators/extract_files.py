"""Text extracts: parse, quarantine, deduplicate and roll up per-warehouse extract files.

Extract files are read as text and conformed by column name. Counts written by different
tools look different (``12``, ``12.0``, `` 12``), so periods and counts are trimmed, a handful of
missing-value tokens become null, and whole numbers written with a zero fraction become
integers. Labels stay exactly as written: `` DM`` is not the channel ``DM``, as in the ledger. A count that still does not parse sends its row to quarantine, with its file name,
instead of silently becoming null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules, schemas
from ledgerlens.operators.rollup import actual_rollup

# Measure text read as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "None")
_WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?\z"
_DIGITS = r"^[0-9]+\z"

LABELS = ("CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG")


def _parse_count(text: Column) -> Column:
    whole = F.regexp_replace(text, r"\.0+\z", "")
    return F.when(text.rlike(_WHOLE_NUMBER), whole.try_cast("bigint"))


def parse_extracts(raw: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Typed extract rows plus ``_bad``: the names of measures whose text did not parse.

    Columns: source_file, the eleven usage columns and ``_bad`` (array of column names).
    """
    trimmed = {c: F.trim(F.col(c)) for c in raw.columns}
    cols = [F.col("source_file")] if "source_file" in raw.columns else []
    for part in ("YearLook", "MonthLook"):
        t = trimmed[part]
        cols.append(F.when(t.rlike(_DIGITS), t.try_cast("int")).alias(part))
    cols += [F.col(c) for c in LABELS]
    bad = []
    for m in rules.USAGE_MEASURES:
        t = trimmed[m]
        is_missing = t.isNull() | t.isin(*missing)
        value = F.when(~is_missing, _parse_count(t))
        cols.append(value.alias(m))
        bad.append(F.when(~is_missing & value.isNull(), F.lit(m)))
    cols.append(F.array_compact(F.array(*bad)).alias("_bad"))
    return raw.select(*cols)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("_bad") == 0).drop("_bad")


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rows with a count that does not parse, with the file they came from and why."""
    return parsed.where(F.size("_bad") > 0).withColumnRenamed("_bad", "unparsed_columns")


def dedupe_parsed(rows: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in the eleven parsed columns (file ignored)."""
    return rows.select(*schemas.column_names(schemas.USAGE)).dropDuplicates()


def consolidate(raw: DataFrame) -> DataFrame:
    """Parsed, deduplicated, classified and rolled-up gains of the extract files."""
    return actual_rollup(dedupe_parsed(valid_rows(parse_extracts(raw))))


def overlap_conflicts(raw: DataFrame) -> DataFrame:
    """Usage groups that the extracts report in two or more differing versions.

    ``variants`` counts the differing versions, ``files`` the distinct files behind the
    group's rows, and the Gains columns show the spread the rollup would add up.
    """
    rows = valid_rows(parse_extracts(raw))
    keys = list(rules.USAGE_KEYS)
    versions = dedupe_parsed(rows).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.min("Gains").cast("bigint").alias("gains_min"),
        F.max("Gains").cast("bigint").alias("gains_max"),
        F.coalesce(F.sum("Gains"), F.lit(0)).cast("bigint").alias("gains_total"),
    ).where(F.col("variants") >= 2)
    files = rows.groupBy(*keys).agg(F.countDistinct("source_file").cast("bigint").alias("files"))
    cond = None
    for k in keys:
        t = versions[k].eqNullSafe(files[k])
        cond = t if cond is None else cond & t
    joined = versions.join(files, cond, "left")
    return joined.select(
        *[versions[k] for k in keys],
        "variants", "files", "gains_min", "gains_max", "gains_total",
    )


def _unparsed(raw: DataFrame, missing: Sequence[str]) -> Column:
    bad = []
    for m in rules.USAGE_MEASURES:
        t = F.trim(F.col(m))
        is_missing = t.isNull() | t.isin(*missing)
        bad.append(F.when(~is_missing & _parse_count(t).isNull(), F.lit(m)))
    return F.array_compact(F.array(*bad))


def quarantine_report(raw: DataFrame, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Extract rows whose counts do not parse, as written, with their file and the columns
    that failed; these rows are left out of the consolidation."""
    flagged = raw.withColumn("unparsed_columns", _unparsed(raw, missing))
    return flagged.where(F.size("unparsed_columns") > 0)

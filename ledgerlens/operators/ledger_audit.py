"""Ledger audits: balance, continuity, duplicate loads, column profile, exclusion reasons,
period formats, channel mapping coverage and unmapped or near-miss channel spellings.

Each audit is one scan of the ledger and one hash aggregation; text is compared exactly,
byte for byte.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import rules, schemas
from ledgerlens.functions.channels import matrix_channel, scott_channel
from ledgerlens.functions.periods import in_years, month_index, month_look, period_format, year_look
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope, exclusion_reason

LEDGER_COLUMNS = schemas.column_names(schemas.LEDGER)

#: The bitmap of repeated hashes has two to this power words of 64 bits: a few megabytes however long the ledger is.
BITMAP_WORD_BITS = 18


def _gain_total(condition=None):
    value = F.col("GAIN") if condition is None else F.when(condition, F.col("GAIN"))
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


def balance_check(ledger: DataFrame) -> DataFrame:
    """Per warehouse and period: rows, rows with all counts present, rows whose ending differs
    from beginning + gains + roll-ins - roll-outs - losses (null gains as 0), and the sum
    of those differences."""
    checked = (
        F.col("BEGINNING").isNotNull() & F.col("ROLL_IN").isNotNull()
        & F.col("ROLL_OUT").isNotNull() & F.col("LOSS").isNotNull() & F.col("ENDING").isNotNull()
    )
    expected = (
        F.col("BEGINNING") + F.coalesce(F.col("GAIN"), F.lit(0)) + F.col("ROLL_IN")
        - F.col("ROLL_OUT") - F.col("LOSS")
    )
    diff = F.col("ENDING") - expected
    broken = checked & (diff != 0)
    return ledger.groupBy("source_system", "YEARMONTH").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(checked, F.lit(1))).cast("bigint").alias("checked_rows"),
        F.count(F.when(broken, F.lit(1))).cast("bigint").alias("broken_rows"),
        F.coalesce(F.sum(F.when(broken, diff)), F.lit(0)).cast("bigint").alias("difference"),
    )


def continuity_breaks(usage: DataFrame) -> DataFrame:
    """Segments whose ending count in a month differs from the next month's beginning count.

    Segment totals are small (months by segments), so the window over each segment is cheap.
    The range frame finds the previous calendar month only when it has a total.
    """
    seg = ["CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG"]
    totals = (
        usage.where(F.col("YearLook").isNotNull() & F.col("MonthLook").between(1, 12))
        .groupBy("YearLook", "MonthLook", *seg)
        .agg(
            F.sum("BegCount").cast("bigint").alias("BegCount"),
            F.sum("EndCount").cast("bigint").alias("EndCount"),
        )
    )
    w = Window.partitionBy(*seg).orderBy(month_index("YearLook", "MonthLook")).rangeBetween(-1, -1)
    paired = totals.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_has_prev"),
        F.sum("EndCount").over(w).cast("bigint").alias("PrevEndCount"),
    ).where((F.col("_has_prev") > 0) & ~F.col("PrevEndCount").eqNullSafe(F.col("BegCount")))
    return paired.select(
        *seg, "YearLook", "MonthLook", "PrevEndCount", "BegCount",
        (F.col("BegCount") - F.col("PrevEndCount")).cast("bigint").alias("Gap"),
    )


def duplicate_loads(ledger: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) that occur more than once.

    Few rows have copies, so a hash of each row is counted first: it takes far less memory than the row.
    Hashes that repeat are marked in a bitmap of fixed size, so most other rows are dropped where they are read.
    Only rows whose hash repeats are then compared whole.
    """
    hashed = ledger.withColumn("_hash", F.xxhash64(*LEDGER_COLUMNS))
    # Counted after the shuffle, as nearly all hashes are different. With a fixed number of partitions Spark does
    # not merge them: hashes are small when shuffled but take several times that memory when counted.
    partitions = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = hashed.select("_hash").repartition(partitions, "_hash").groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = counted.where(F.col("_n") > 1).select("_hash")
    word, bit = F.shiftrightunsigned("_hash", 64 - BITMAP_WORD_BITS), F.col("_hash").bitwiseAND(63).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = repeated.groupBy(word.alias("_word")).agg(F.bit_or(mark).alias("_marks"))
    marked = hashed.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.getbit("_marks", bit) == 1), "left_semi")
    # A hash join streams the rows past the repeated hashes; a merge join would have to sort them.
    suspects = marked.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    counted = suspects.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return counted.where(F.col("copies") > 1)


def column_profile(df: DataFrame) -> DataFrame:
    """Filled, null and exact distinct counts for every column.

    Each column is profiled in its own branch of one plan: the branch reads only that
    column from the Parquet files, so all branches together read the table's bytes once,
    and it groups the column's own values (native type, no conversion) with partial
    aggregation before the shuffle. The per-value counts then give filled rows, null rows
    and distinct values. This avoids unpivoting every row into one row per column.
    """
    parts = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f"`{f.name}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            values.agg(
                F.lit(f.name).alias("column_name"),
                F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
                F.count("v").cast("bigint").alias("distinct_values"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exclusion_reasons(ledger: DataFrame, scope: LedgerScope = DEFAULT_SCOPE) -> DataFrame:
    """Rows and gains per warehouse by the first scope test each row fails ('IN_SCOPE' if none)."""
    return ledger.withColumn("reason", exclusion_reason(scope)).groupBy("source_system", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _gain_total().alias("gain")
    )


def period_audit(ledger: DataFrame, years=rules.REPORTING_YEARS) -> DataFrame:
    """Every distinct period value with its row count, format, derived year and month, and
    whether it falls in the reporting years."""
    counted = ledger.groupBy("YEARMONTH").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select(
        "YEARMONTH", "rows",
        period_format("YEARMONTH").alias("format"),
        year_look("YEARMONTH").alias("YearLook"),
        month_look("YEARMONTH").alias("MonthLook"),
        in_years("YEARMONTH", years).alias("in_years"),
    )


def channel_coverage(ledger: DataFrame, scope: LedgerScope = DEFAULT_SCOPE) -> DataFrame:
    """Every distinct raw channel with its labels, all rows, in-scope rows and in-scope gains."""
    inside = F.coalesce(scope.predicate(), F.lit(False))
    counted = ledger.groupBy("CHANNEL").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(inside, F.lit(1))).cast("bigint").alias("in_scope_rows"),
        _gain_total(inside).alias("in_scope_gain"),
    )
    matrix = matrix_channel("CHANNEL")
    return counted.select(
        "CHANNEL", matrix.alias("MatrixChannel"), scott_channel(matrix).alias("ScottChannel"),
        "rows", "in_scope_rows", "in_scope_gain",
    )


def unmapped_channels(classified: DataFrame) -> DataFrame:
    """Raw channels that fall to 'Unknown', with rows, gains and first and last period."""
    rows = classified.where(F.col("MatrixChannel") == F.lit(rules.UNKNOWN_CHANNEL))
    return rows.groupBy("CHANNEL").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        _gain_total().alias("gain"),
        F.min("YEARMONTH").alias("first_period"),
        F.max("YEARMONTH").alias("last_period"),
    )


def normalize_spelling(text: str) -> str:
    """Unicode NFKC, trimmed, white-space runs collapsed to one space, upper case."""
    return " ".join(unicodedata.normalize("NFKC", text).split()).upper()


@F.pandas_udf(T.StringType())
def _normalized(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else normalize_spelling(v))


def near_miss_spellings(ledger: DataFrame, mapping=rules.MATRIX_CHANNEL_BY_SPELLING) -> DataFrame:
    """Raw channels that map to 'Unknown' only because of case, spacing or Unicode form.

    The ledger is first reduced to one row per distinct channel; normalization runs as a
    vectorized UDF over those few values only, and the known spellings' normal forms are
    a small literal map.
    """
    known: dict[str, str] = {}
    for spelling, target in mapping.items():
        known.setdefault(normalize_spelling(spelling), target)
    lookup = F.create_map(*[x for k, v in known.items() for x in (F.lit(k), F.lit(v))])
    counted = ledger.where(F.col("CHANNEL").isNotNull()).groupBy("CHANNEL").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), _gain_total().alias("gain")
    )
    unknown = counted.where(matrix_channel("CHANNEL", mapping) == F.lit(rules.UNKNOWN_CHANNEL))
    normed = unknown.withColumn("normalized", _normalized(F.col("CHANNEL")))
    suggested = normed.withColumn("SuggestedChannel", F.try_element_at(lookup, F.col("normalized")))
    return suggested.where(F.col("SuggestedChannel").isNotNull()).select(
        "CHANNEL", "normalized", "SuggestedChannel", "rows", "gain"
    )


def sample_rows(ledger: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    Every stratum (warehouse and period) is sampled at the same rate, so strata keep their
    proportions. When the rows carry ``_position`` (file and row index), a row is kept when
    a hash of its position and ``seed``, scaled to [0, 1), falls below ``fraction``: the
    sample then depends only on the stored files and the seed, not on how the files are
    split into tasks, and a recomputed task keeps the same rows. Without positions Spark's
    own sampler is used, which is reproducible for the same input layout.
    """
    if "_position" not in ledger.columns:
        return ledger.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = float(1 << 53)
    u = F.pmod(F.xxhash64(F.col("_position"), F.lit(seed)), F.lit(1 << 53)) / F.lit(scale)
    return ledger.where(u < F.lit(fraction)).drop("_position")

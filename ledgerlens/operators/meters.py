"""Meter read checks: read problems and gaps or overlaps between consecutive reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.periods import day_start_utc
from ledgerlens.operators.accounts import distinct_reads, known_accounts
from ledgerlens.operators.sequence import next_in_key

READ_ISSUES = (
    "DUPLICATE_READ",
    "ZERO_DAYS",
    "NULL_DAYS",
    "NEGATIVE_USAGE",
    "NULL_USAGE",
    "ORPHAN_ACCOUNT",
    "LATE_ARRIVAL",
)


def _count(cond):
    return F.coalesce(F.sum(F.when(cond, F.col("_w"))), F.lit(0))


def read_quality(reads: DataFrame, accounts: DataFrame, late_days: int = 30) -> DataFrame:
    """Seven counts of read problems, always seven rows.

    DUPLICATE_READ counts rows beyond the first per read_id; the others count distinct
    reads. A read is late when it arrives more than ``late_days`` days after midnight UTC
    ending its read_end day. Reads are reduced to one row per (account, problem pattern)
    before the join with the account list, so a busy account never dominates the join.
    """
    per_read = reads.groupBy("read_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("AccountId").alias("AccountId"),
        F.first("ServiceDays").alias("ServiceDays"),
        F.first("UsageKWh").alias("UsageKWh"),
        F.first("read_end").alias("read_end"),
        F.first("received_at").alias("received_at"),
    )
    deadline = day_start_utc(F.date_add(F.col("read_end"), 1 + late_days))
    flags = per_read.select(
        "AccountId",
        (F.col("_copies") - 1).alias("dup"),
        (F.col("ServiceDays") == 0).alias("zero_days"),
        F.col("ServiceDays").isNull().alias("null_days"),
        (F.col("UsageKWh") < 0).alias("neg"),
        F.col("UsageKWh").isNull().alias("null_usage"),
        (F.col("received_at") > deadline).alias("late"),
    )
    pattern = ["zero_days", "null_days", "neg", "null_usage", "late"]
    grouped = flags.groupBy("AccountId", *pattern).agg(
        F.count(F.lit(1)).alias("_w"), F.sum("dup").alias("_dup")
    )
    known = known_accounts(accounts).withColumn("_known", F.lit(True))
    joined = grouped.join(known, "AccountId", "left")
    totals = joined.agg(
        F.coalesce(F.sum("_dup"), F.lit(0)).alias("DUPLICATE_READ"),
        _count(F.col("zero_days")).alias("ZERO_DAYS"),
        _count(F.col("null_days")).alias("NULL_DAYS"),
        _count(F.col("neg")).alias("NEGATIVE_USAGE"),
        _count(F.col("null_usage")).alias("NULL_USAGE"),
        _count(F.col("_known").isNull()).alias("ORPHAN_ACCOUNT"),
        _count(F.col("late")).alias("LATE_ARRIVAL"),
    )
    rows = F.array(
        *[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("reads")) for i in READ_ISSUES]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.issue", "r.reads")


def read_gaps(reads: DataFrame) -> DataFrame:
    """Gaps (more than one day) and overlaps (negative) between an account's consecutive reads.

    Reads are ordered per account by read_start, read_end and read_id; copies of a read
    collapse first. An account with a very large share of all reads is paired by first day, so it
    is split across many tasks.
    """
    distinct = reads.dropDuplicates(["read_id"]).select("AccountId", "read_id", "read_start", "read_end")
    paired = next_in_key(
        distinct, "AccountId", ["read_start", "read_end", "read_id"], ["read_id", "read_start"], F.col("read_start"),
        counted=reads,
    ).where(F.col("next_read_id").isNotNull())
    gap = F.datediff(F.col("next_read_start"), F.col("read_end")).cast("int")
    kind = F.when(gap < 0, F.lit("OVERLAP")).when(gap > 1, F.lit("GAP"))
    return paired.select(
        "AccountId", "read_id", "next_read_id", "read_end", "next_read_start",
        gap.alias("Gap"), kind.alias("Kind"),
    ).where(F.col("Kind").isNotNull())


def calendar_months(reads: DataFrame) -> DataFrame:
    """Usage of each account in each calendar month that its distinct reads cover.

    A read covers the days from its start up to the day before its end, or its first day alone if it ends
    no later. Its usage is shared equally among those days, so the months of an account add up to its reads.
    Negative usage counts as given.
    """
    first = F.col("read_start")
    last = F.greatest(F.date_sub("read_end", 1), first)
    month = F.explode(F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH")))
    parts = distinct_reads(reads).select("AccountId", "UsageKWh", first.alias("first"), last.alias("last"), month.alias("month"))
    days = F.date_diff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    share = F.col("UsageKWh") * days / (F.date_diff("last", "first") + 1)
    return parts.groupBy("AccountId", F.year("month").alias("YearLook"), F.month("month").alias("MonthLook")).agg(
        F.count(F.lit(1)).cast("bigint").alias("reads"), F.sum(days).cast("bigint").alias("days"), F.sum(share).alias("kwh")
    )

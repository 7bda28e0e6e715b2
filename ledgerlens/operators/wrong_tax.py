"""Metered usage billed under a missing or disallowed tax determination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import utc_day
from ledgerlens.operators.accounts import distinct_reads, tax_audit

VERSION = ["updated_at", "ProductType", "AccountDetermination"]


def usage_under_wrong_tax(accounts: DataFrame, reads: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """Account versions with a wrong tax determination, and the reads that fell under each.

    A read falls under the account's latest version from before the day it ended (UTC), or under the
    earliest version if there is none. Versions and reads that were sent again count once; versions without
    a time are left out.

    Both sides are first reduced to one row for each account and day: a day's last version, and the totals of
    the reads that end on it. So one task never holds more rows of an account than the calendar has days.
    """
    version = F.struct(*VERSION)
    days = accounts.where("AccountId is not null and updated_at is not null").groupBy("AccountId", utc_day("updated_at").alias("day"))
    versions = days.agg(F.min_by(version, "updated_at").alias("first"), F.max_by(version, "updated_at").alias("last"))
    totals = distinct_reads(reads).groupBy("AccountId", F.unix_date("read_end").cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("reads"),
        F.sum("UsageKWh").alias("kwh"),
        F.min("read_start").alias("first_start"),
        F.max("read_end").alias("last_end"),
    )
    both = versions.unionByName(totals, allowMissingColumns=True)
    # On the same day reads come before the version, which holds from the next day on.
    in_order = Window.partitionBy("AccountId").orderBy("day", F.col("last").isNotNull())
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = F.coalesce(F.last("last", ignorenulls=True).over(so_far), F.first("first", ignorenulls=True).over(whole))
    dated = both.withColumn("valid", valid).where("reads is not null and valid is not null")
    billed = dated.groupBy("AccountId", *[F.col(f"valid.{c}").alias(c) for c in VERSION]).agg(
        F.sum("reads").cast("bigint").alias("reads"),
        F.sum("kwh").cast("bigint").alias("kwh"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    return tax_audit(billed, tax_rules).where("Status <> 'OK'").select(
        "AccountId", *VERSION, "Status", "reads", "kwh", "first_start", "last_end"
    )

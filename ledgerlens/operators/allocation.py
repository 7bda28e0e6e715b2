"""Allocation tables: swimlanes (premise by contract type), lane totals and the movement bridge.

The swimlane table has no column axis, so it is a group-by, not a pivot. Like the
spreadsheet pivot it replaces, it leaves out rollup rows with a missing key; the
``dropped_gains`` report measures what that costs per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.functions.channels import matrix_channel, swimlane, term_mtm

#: Account columns that extend a swimlane.
ACCOUNT_MIX = ("CustomerType", "ProductType", "AccountDetermination", "ContractClass")


def _all_present(keys: Sequence[str]):
    test = None
    for k in keys:
        t = F.col(k).isNotNull()
        test = t if test is None else test & t
    return test


def allocation_swimlanes(
    rollup: DataFrame,
    keys: Sequence[str] = rules.SWIMLANE_KEYS,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Gains by month, premise, contract type and channels; raw spellings merge.

    Rows with any null key are left out unless ``drop_null_keys`` is false. Sorted by the keys.
    """
    rows = rollup.where(_all_present(keys)) if drop_null_keys else rollup
    out = rows.groupBy(*keys).agg(
        F.coalesce(F.sum("GainCount"), F.lit(0)).cast("bigint").alias("GainCount")
    )
    return out.orderBy(*keys)


def lane_totals(swimlanes: DataFrame, lanes: Sequence[str] = rules.SWIMLANES) -> DataFrame:
    """Gains per month and configured lane; every other premise and term is unallocated."""
    return (
        swimlanes.withColumn("Swimlane", swimlane("ESID_PREMISE", "TermMTM", lanes))
        .groupBy("YearLook", "MonthLook", "Swimlane")
        .agg(F.sum("GainCount").cast("bigint").alias("GainCount"))
    )


def lane_column(lane: str) -> str:
    return lane.replace("-", "_")


def lane_pivot(totals: DataFrame, lanes: Sequence[str] = rules.SWIMLANES) -> DataFrame:
    """One row per month with a column per lane (0 when absent) and the month's total.

    The pivot values are listed, so Spark needs no extra pass to discover them.
    """
    values = [*lanes, rules.UNALLOCATED_LANE]
    wide = totals.groupBy("YearLook", "MonthLook").pivot("Swimlane", values).agg(
        F.sum("GainCount")
    )
    cols = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(lane_column(v)) for v in values]
    wide = wide.select("YearLook", "MonthLook", *cols)
    total = None
    for v in values:
        total = F.col(lane_column(v)) if total is None else total + F.col(lane_column(v))
    return wide.withColumn("Total", total.cast("bigint"))


def dropped_gains(rollup: DataFrame, keys: Sequence[str] = rules.SWIMLANE_KEYS) -> DataFrame:
    """Per rollup month: total gains, gains the swimlane table keeps, and rows and gains it drops."""
    kept = _all_present(keys)
    return rollup.groupBy("YearLook", "MonthLook").agg(
        F.sum("GainCount").cast("bigint").alias("rollup_gains"),
        F.coalesce(F.sum(F.when(kept, F.col("GainCount"))), F.lit(0)).cast("bigint").alias(
            "swimlane_gains"
        ),
        F.count(F.when(~kept, F.lit(1))).cast("bigint").alias("dropped_rows"),
        F.coalesce(F.sum(F.when(~kept, F.col("GainCount"))), F.lit(0)).cast("bigint").alias(
            "dropped_gains"
        ),
    )


def movement_bridge(usage: DataFrame, lanes: Sequence[str] = rules.SWIMLANES) -> DataFrame:
    """Monthly portfolio bridge per swimlane with residual and gain and loss rates."""
    lane = swimlane("ESID_PREMISE", term_mtm("CUSTOMER_FLAG"), lanes)
    sums = usage.withColumn("Swimlane", lane).groupBy("YearLook", "MonthLook", "Swimlane").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in rules.USAGE_MEASURES]
    )

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    residual = z("EndCount") - (z("BegCount") + z("Gains") + z("RollIn") - z("RollOut") - z("Loss"))

    def rate(num):
        return F.when(
            (F.col("BegCount") != 0) & F.col(num).isNotNull(),
            F.lit(100.0) * F.col(num) / F.col("BegCount"),
        )

    return sums.select(
        "YearLook",
        "MonthLook",
        "Swimlane",
        *rules.USAGE_MEASURES,
        residual.cast("bigint").alias("Residual"),
        rate("Gains").alias("GainRatePct"),
        rate("Loss").alias("LossRatePct"),
    )


def allocation_by_dimensions(
    accounts: DataFrame,
    dimensions: Sequence[str] = (
        "CustomerType",
        "ESID_PREMISE",
        "Product",
        "AccountDetermination",
        "ContractClass",
        "ProductType",
    ),
) -> DataFrame:
    """Accounts and gains by month and account dimensions; nulls are groups of their own."""
    return accounts.groupBy("YearLook", "MonthLook", *dimensions).agg(
        F.count(F.lit(1)).cast("bigint").alias("Accounts"),
        F.sum("GainCount").cast("bigint").alias("GainCount"),
    )


def lanes_by_account_mix(lanes: DataFrame, current: DataFrame) -> DataFrame:
    """Each swimlane row's gains shared out by the partner type, product type, tax determination and contract
    class of the accounts acquired in the same month, premise, contract type and channel.

    Shares follow the number of accounts, so they add up to the swimlane row. A row without such accounts
    stays whole, with none of the four known.
    """
    lane, mix = ["YearLook", "MonthLook", "ESID_PREMISE", "TermMTM", "MatrixChannel"], list(ACCOUNT_MIX)
    labeled = current.where("GainCount > 0").select(
        "YearLook", "MonthLook", "ESID_PREMISE", term_mtm("CUSTOMER_FLAG").alias("TermMTM"), matrix_channel("CHANNEL").alias("MatrixChannel"), *mix
    )
    # Both sides are monthly totals by now.
    counts = labeled.groupBy(*lane, *mix).agg(F.count(F.lit(1)).alias("Accounts"))
    counts = counts.withColumn("_all", F.sum("Accounts").over(Window.partitionBy(*lane)))
    share = F.coalesce(F.col("GainCount") * F.col("Accounts") / F.col("_all"), F.col("GainCount").cast("double"))
    return lanes.join(counts, lane, "left").select(
        *lane, "ScottChannel", *mix, F.coalesce("Accounts", F.lit(0)).cast("bigint").alias("Accounts"), share.alias("GainCount")
    )

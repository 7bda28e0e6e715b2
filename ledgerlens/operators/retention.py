"""How long acquired accounts stay metered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.channels import matrix_channel, term_mtm
from ledgerlens.functions.periods import month_index

COHORT = ("YearLook", "MonthLook", "MatrixChannel", "TermMTM")


def retention(current: DataFrame, reads: DataFrame) -> DataFrame:
    """Accounts of each cohort that were still metered so many months after they were acquired.

    A cohort is an acquisition month, channel and contract type. An account counts up to the month of its
    latest read; one without reads, or with reads before its acquisition only, is in the cohort and never
    counts. Every month from 0 to the cohort's longest tenure has a row.
    """
    gained = current.where((F.col("GainCount") > 0) & F.col("YearLook").isNotNull() & F.col("MonthLook").between(1, 12))
    last = reads.groupBy("AccountId").agg(F.max("read_end").alias("_last"))
    months = month_index(F.year("_last"), F.month("_last")) - month_index()
    tenure = F.when(months >= 0, months)
    labeled = gained.join(last, "AccountId", "left").select(
        "YearLook", "MonthLook", matrix_channel("CHANNEL").alias("MatrixChannel"), term_mtm("CUSTOMER_FLAG").alias("TermMTM"),
        tenure.cast("int").alias("months_since"),
    )
    # From here on there is one row for each cohort and tenure.
    ended = labeled.groupBy(*COHORT, "months_since").agg(F.count(F.lit(1)).alias("_n"))
    cohorts = ended.groupBy(*COHORT).agg(
        F.sum("_n").cast("bigint").alias("accounts"), F.coalesce(F.max("months_since"), F.lit(0)).alias("_longest")
    )
    every = cohorts.select(*COHORT, "accounts", F.explode(F.sequence(F.lit(0), "_longest")).alias("months_since"))
    later = Window.partitionBy(*COHORT).orderBy(F.desc("months_since")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    retained = F.coalesce(F.sum("_n").over(later), F.lit(0)).cast("bigint")
    out = every.join(ended, [*COHORT, "months_since"], "left").select(*COHORT, "months_since", "accounts", retained.alias("retained"))
    return out.withColumn("RetainedPct", F.lit(100.0) * F.col("retained") / F.col("accounts"))

"""Model-based views: imputed tax determinations, gain forecasts, anomaly scores and the
projection raked onto the actual swimlane mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.channels import swimlane
from ledgerlens.operators import models as model_ops
from ledgerlens.operators import performance as perf_ops
from ledgerlens.operators import raking
from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.operators.accounts import assign_bands
from ledgerlens.operators.classify import classify_segments
from ledgerlens.operators.scope import WHOLE_HISTORY, plausible_periods
from ledgerlens.operators.trends import monthly_channel_totals, valid_months
from ledgerlens.plans.accounts import account_buckets, current_accounts
from ledgerlens.plans.allocation import build_allocation_swimlanes
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "impute_account_determination",
    "forecast_channel_gains",
    "gain_anomaly_scores",
    "rake_allocation_to_projection",
    "estimate_unmetered_usage",
)


def impute_account_determination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tax determination, with confidence, for current accounts that lack one.

    Learned from the current accounts that have one, by the most specific matching cell of
    product type, premise and customer type; existing determinations are never changed.
    """
    current = current_accounts(spark, data_dir)
    labeled = current.where(F.col("AccountDetermination").isNotNull())
    missing = current.where(F.col("AccountDetermination").isNull())
    return model_ops.predict_labels(missing, model_ops.fit_label_cells(labeled))


def whole_history(ledger: DataFrame) -> DataFrame:
    """The rollup over every month of the ledger, but for rows whose period is plainly mistyped."""
    extracts = usage_ops.extract_usage_by_source(plausible_periods(ledger), scope=WHOLE_HISTORY)
    return rollup_ops.monthly_rollup(classify_segments(usage_ops.union_dedupe(extracts)))


def forecast_channel_gains(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Gains per channel in the months after the ledger's last actual one, with an interval, from
    the whole actual history; an alternative to planning projections."""
    rollup = whole_history(tables.ledger(spark, data_dir))
    return model_ops.forecast_gains(monthly_channel_totals(rollup), horizon)


def lane_channel_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    lanes = build_allocation_swimlanes(spark, data_dir).withColumn(
        "Swimlane", swimlane("ESID_PREMISE", "TermMTM")
    )
    return lanes.groupBy("YearLook", "MonthLook", "Swimlane", "MatrixChannel").agg(
        F.sum("GainCount").cast("bigint").alias("GainCount")
    )


def gain_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's gains per channel and swimlane scored against that series' whole history."""
    rollup = valid_months(whole_history(tables.ledger(spark, data_dir)))
    lane = swimlane("ESID_PREMISE", "TermMTM").alias("Swimlane")
    series = rollup.groupBy("YearLook", "MonthLook", "MatrixChannel", lane).agg(F.sum("GainCount").alias("Gains"))
    return model_ops.anomaly_scores(series)


def rake_allocation_to_projection(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Each month's projected channel gains allocated across swimlanes in the actual mix."""
    projections = perf_ops.current_projections(tables.projections(spark, data_dir))
    return raking.rake_to_projection(lane_channel_gains(spark, data_dir), projections, year)


def estimate_unmetered_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated annual usage and usage band of current accounts without usable meter reads, learned from the
    metered accounts."""
    accounts = account_buckets(spark, data_dir, model_ops.USAGE_FEATURES)
    metered = F.col("annual_mwh").isNotNull()
    estimates = model_ops.estimate_usage(accounts.where(metered), accounts.where(~metered))
    return assign_bands(estimates, tables.read_table(spark, data_dir, "usage_bands"), "EstimatedMwh")

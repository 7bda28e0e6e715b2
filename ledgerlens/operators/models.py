"""Statistical views of the gain data built from Spark aggregations and windows:
tax-determination imputation, channel gain forecasts and gain anomaly scores.

Every model here is a handful of grouped sums, so fitting is one distributed pass and the
fitted tables are small (one row per feature cell, channel or series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import month_index

# --- Imputation of missing tax determinations ---------------------------------------------

# Feature sets from most to least specific; a prediction uses the most specific cell that
# has enough labeled accounts.
DETERMINATION_FEATURES = (
    ("ProductType", "ESID_PREMISE", "CustomerType"),
    ("ProductType", "ESID_PREMISE"),
    ("ProductType",),
    ("ESID_PREMISE",),
    (),
)


def fit_label_cells(
    labeled: DataFrame,
    label: str = "AccountDetermination",
    feature_sets: Sequence[Sequence[str]] = DETERMINATION_FEATURES,
) -> list[tuple[list[str], DataFrame]]:
    """Per feature set, each cell's most frequent label, its share and the cell's support.

    Ties between labels go to the greater label text, so the fit is deterministic.
    """
    cells = []
    for features in feature_sets:
        feats = list(features)
        counts = labeled.groupBy(*feats, label).agg(F.count(F.lit(1)).alias("_n"))
        per_cell = counts.groupBy(*feats).agg(
            F.max_by(F.col(label), F.struct(F.col("_n"), F.col(label))).alias("_pred"),
            F.max("_n").alias("_top"),
            F.sum("_n").alias("_support"),
            F.count(F.lit(1)).alias("_labels"),
        )
        cells.append((feats, per_cell))
    return cells


def predict_labels(
    accounts: DataFrame,
    cells: list[tuple[list[str], DataFrame]],
    min_support: int = 5,
) -> DataFrame:
    """Predicted label and confidence for each account, from the most specific cell with at
    least ``min_support`` labeled accounts (the last, feature-free cell always applies).

    Confidence is the Laplace-smoothed share of the predicted label in that cell. Feature
    values match null-safe, so a missing value is a category of its own.
    """
    out = accounts.select("AccountId", *{f for feats, _ in cells for f in feats})
    pred, conf = None, None
    for i, (feats, table) in enumerate(cells):
        t = table.select(
            *[F.col(f).alias(f"_f{i}_{f}") for f in feats],
            F.col("_pred").alias(f"_pred{i}"),
            ((F.col("_top") + 1) / (F.col("_support") + F.col("_labels") + 1)).alias(f"_conf{i}"),
            F.col("_support").alias(f"_sup{i}"),
        )
        if feats:
            cond = None
            for f in feats:
                c = out[f].eqNullSafe(t[f"_f{i}_{f}"])
                cond = c if cond is None else cond & c
            out = out.join(t, cond, "left")
        else:
            # The feature-free cell is one row: attach it by a broadcast lookup on a constant.
            out = out.withColumn("_g", F.lit(0)).join(
                F.broadcast(t.withColumn("_g", F.lit(0))), "_g", "left"
            ).drop("_g")
        usable = F.col(f"_sup{i}") >= min_support if feats else F.col(f"_sup{i}").isNotNull()
        p = F.when(usable, F.col(f"_pred{i}"))
        c = F.when(usable, F.col(f"_conf{i}"))
        pred = p if pred is None else F.coalesce(pred, p)
        conf = c if conf is None else F.coalesce(conf, c)
    return out.select("AccountId", pred.alias("Predicted"), conf.cast("double").alias("Confidence"))


# --- Usage of accounts without reads --------------------------------------------------------

#: Attributes that tell usage apart, the most telling first.
USAGE_FEATURES = ("ProductType", "ESID_PREMISE", "CustomerType")


def estimate_usage(learned: DataFrame, wanted: DataFrame, features: Sequence[str] = USAGE_FEATURES, weight: int = 20) -> DataFrame:
    """Annual usage of the accounts in ``wanted``, from the ``annual_mwh`` of those in ``learned``.

    The estimate starts from the median of all accounts and moves to the median of those that share the first
    feature, then the first two, and so on. With n accounts a median counts n / (n + ``weight``), so a few odd
    accounts move it little. Missing attributes are values of their own. Estimates are never below 0; with
    nothing to learn from there are none.
    """
    features = list(features)
    cells = learned.rollup(*features).agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("_n"), F.percentile_approx("annual_mwh", 0.5, 10_000).alias("_median")
    )
    # Medians and combinations are few; accounts are joined once, with the finished estimates.
    found = wanted.select(*features).distinct().withColumn("EstimatedMwh", F.lit(None).cast("double"))
    for size in range(len(features) + 1):
        level = cells.where(F.col("_level") == 2 ** (len(features) - size) - 1)
        level = level.select("_n", "_median", *(F.col(f).alias(f"_{f}") for f in features[:size]))
        same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in features[:size]]
        found = found.join(level, same, "left") if same else found.crossJoin(level)  # one row for all accounts
        before = F.coalesce("EstimatedMwh", "_median")
        moved = before + (F.col("_median") - before) * F.col("_n") / (F.col("_n") + weight)
        found = found.select(*features, F.coalesce(moved, "EstimatedMwh").alias("EstimatedMwh"))
    table = found.select(*(F.col(f).alias(f"_{f}") for f in features), F.greatest("EstimatedMwh", F.lit(0.0)).alias("EstimatedMwh"))
    return wanted.join(table, [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in features]).select("AccountId", "EstimatedMwh")


# --- Forecast of channel gains -------------------------------------------------------------


def every_month(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``series`` with a row of 0 gains for each month without one, from the first month of the
    keys to the last month of all."""
    t = month_index("YearLook", "MonthLook")
    last = series.agg(F.max(t).alias("_last"))
    # The aggregate has exactly one row.
    spans = series.groupBy(*keys).agg(F.min(t).alias("_first")).crossJoin(F.broadcast(last))
    months = spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias("_t"))
    blank = months.select(
        F.floor(F.col("_t") / 12).cast("int").alias("YearLook"), (F.col("_t") % 12 + 1).cast("int").alias("MonthLook"),
        *keys, F.lit(0).cast("bigint").alias("Gains"),
    )
    both = series.select(*blank.columns).union(blank)
    return both.groupBy("YearLook", "MonthLook", *keys).agg(F.sum("Gains").cast("bigint").alias("Gains"))


def forecast_gains(totals: DataFrame, horizon: int = 6, memory: float = 0.9) -> DataFrame:
    """Gains per channel for the ``horizon`` months after the last month of ``totals``.

    The forecast is the weighted median of all the channel's months since its first one, and the
    interval holds 95% of their weight; a month weighs ``memory`` times as much as the month after
    it. A median keeps one extreme month from moving the forecast. Months without a total count
    as 0, so a channel that stopped fades out. The totals are small: months by channels.
    """
    t = month_index("YearLook", "MonthLook")
    history = every_month(totals, ["MatrixChannel"]).select("MatrixChannel", t.alias("t"), "Gains")
    age = F.max("t").over(Window.partitionBy("MatrixChannel")) - F.col("t")
    weight = F.greatest(F.round(F.lit(1000) * F.pow(F.lit(memory), age)), F.lit(1)).cast("int")
    fit = history.withColumn("weight", weight).groupBy("MatrixChannel").agg(
        F.percentile("Gains", [0.025, 0.5, 0.975], F.col("weight")).alias("q"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    ahead = F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("ti")
    return fit.select("MatrixChannel", "q", "n", ahead).select(
        F.floor(F.col("ti") / 12).cast("int").alias("YearLook"),
        (F.col("ti") % 12 + 1).cast("int").alias("MonthLook"),
        "MatrixChannel",
        F.col("q")[1].alias("ForecastGains"),
        F.col("q")[0].alias("Lower"),
        F.col("q")[2].alias("Upper"),
        F.col("n").cast("bigint").alias("HistoryMonths"),
    )


# --- Anomaly scores ------------------------------------------------------------------------


def anomaly_scores(
    series: DataFrame,
    keys: Sequence[str] = ("MatrixChannel", "Swimlane"),
    threshold: float = 3.5,
) -> DataFrame:
    """Score each month of each series against that series' earlier months.

    Score = (gains - baseline) / spread. The baseline is the median of the earlier months and the
    spread their interquartile range divided by 1.349 (the standard deviation of a normal
    distribution with that range), so one earlier spike does not hide later ones. The spread is
    at least the square root of the baseline, by which counts vary on their own, and at least 1.
    With n earlier months it is 1 + 6 / n times as wide, as a short history tells less. Only the
    first month of a series has no score. Absolute scores above ``threshold`` are anomalous.

    Months without a row count as 0, so a series that stops is scored. Series are monthly totals
    (months by channels by lanes), so the window percentiles are cheap.
    """
    w = Window.partitionBy(*keys).orderBy(month_index("YearLook", "MonthLook")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    x = F.col("Gains").cast("double")
    s = every_month(series, keys).select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.percentile(x, F.lit(0.5)).over(w).alias("_median"),
        F.percentile(x, F.lit(0.25)).over(w).alias("_q1"),
        F.percentile(x, F.lit(0.75)).over(w).alias("_q3"),
    )
    least = F.greatest(F.sqrt(F.abs("_median")), F.lit(1.0))
    spread = F.when(
        F.col("_n") > 0,
        F.greatest((F.col("_q3") - F.col("_q1")) / F.lit(1.349), least) * (1 + F.lit(6.0) / F.col("_n")),
    )
    score = (x - F.col("_median")) / spread
    return s.select(
        "YearLook", "MonthLook", *keys, "Gains",
        F.col("_median").alias("BaselineMedian"),
        spread.alias("BaselineSpread"),
        F.col("_n").cast("bigint").alias("HistoryMonths"),
        score.alias("Score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("Anomalous"),
    )

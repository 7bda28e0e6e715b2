"""Raking (iterative proportional fitting) of projected gains onto the actual swimlane mix.

For each month, the seed is the actual gains by swimlane and channel (negatives as 0). The
result x = a(channel) * b(lane) * seed matches the projected gains per channel (row targets)
and the projected total split in proportion to the seed's lane totals (column targets).
Fitting is iterative, so it runs per month in ``applyInPandas``; a month's cells are bounded
by lanes times channels, so each group is small whatever the data volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAKE_SCHEMA = "YearLook int, MonthLook int, Swimlane string, MatrixChannel string, Allocated double"


def rake_cells(seed: np.ndarray, row_targets: np.ndarray, col_targets: np.ndarray,
               tolerance: float = 1e-3, max_rounds: int = 1000) -> np.ndarray | None:
    """Alternate row and column scaling until every margin is within ``tolerance``
    (relative); None when that takes more than ``max_rounds`` rounds."""
    x = seed.astype(float).copy()

    def within(actual, target):
        return bool(np.all(np.abs(actual - target) <= tolerance * np.abs(target)))

    for _ in range(max_rounds):
        if within(x.sum(axis=1), row_targets) and within(x.sum(axis=0), col_targets):
            return x
        rows = x.sum(axis=1)
        x *= np.divide(row_targets, rows, out=np.zeros_like(rows), where=rows > 0)[:, None]
        cols = x.sum(axis=0)
        x *= np.divide(col_targets, cols, out=np.zeros_like(cols), where=cols > 0)[None, :]
    if within(x.sum(axis=1), row_targets) and within(x.sum(axis=0), col_targets):
        return x
    return None


def _rake_month(pdf: pd.DataFrame) -> pd.DataFrame:
    channels = sorted(pdf["MatrixChannel"].unique())
    lanes = sorted(pdf["Swimlane"].unique())
    ci = {c: i for i, c in enumerate(channels)}
    li = {lane: j for j, lane in enumerate(lanes)}
    seed = np.zeros((len(channels), len(lanes)))
    targets = np.zeros(len(channels))
    for row in pdf.itertuples(index=False):
        seed[ci[row.MatrixChannel], li[row.Swimlane]] = row.seed
        targets[ci[row.MatrixChannel]] = row.target
    lane_seed = seed.sum(axis=0)
    col_targets = targets.sum() * lane_seed / lane_seed.sum()
    x = rake_cells(seed, targets, col_targets)
    if x is None:
        return pd.DataFrame(columns=["YearLook", "MonthLook", "Swimlane", "MatrixChannel", "Allocated"])
    out = [
        (int(pdf["YearLook"].iloc[0]), int(pdf["MonthLook"].iloc[0]), lane, ch, float(x[ci[ch], li[lane]]))
        for ch in channels for lane in lanes if seed[ci[ch], li[lane]] > 0
    ]
    return pd.DataFrame(out, columns=["YearLook", "MonthLook", "Swimlane", "MatrixChannel", "Allocated"])


def rake_to_projection(lane_channel_gains: DataFrame, projections: DataFrame, year: int = 2025) -> DataFrame:
    """Allocate each month's projected channel gains across lanes in the actual mix.

    ``lane_channel_gains``: YearLook, MonthLook, Swimlane, MatrixChannel, GainCount.
    ``projections``: YearLook, MonthLook, MatrixChannel, ProjectedGains (current version).
    Channels without a positive seed or a positive projection get no rows.
    """
    seed = (
        lane_channel_gains.where(F.col("YearLook") == year)
        .groupBy("YearLook", "MonthLook", "Swimlane", "MatrixChannel")
        .agg(F.greatest(F.sum("GainCount"), F.lit(0)).cast("double").alias("seed"))
    )
    target = projections.where((F.col("YearLook") == year) & (F.col("ProjectedGains") > 0)).select(
        "YearLook", "MonthLook", "MatrixChannel", F.col("ProjectedGains").cast("double").alias("target")
    )
    cells = seed.join(target, ["YearLook", "MonthLook", "MatrixChannel"])
    positive = cells.groupBy("YearLook", "MonthLook", "MatrixChannel").agg(F.sum("seed").alias("_row"))
    kept = cells.join(positive.where(F.col("_row") > 0), ["YearLook", "MonthLook", "MatrixChannel"], "left_semi")
    return kept.groupBy("YearLook", "MonthLook").applyInPandas(_rake_month, RAKE_SCHEMA)

"""Model queries checked by held-out accuracy and against direct numpy computations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import models as model_ops
from ledgerlens.plans import accounts, models, trends
from ledgerlens.operators.performance import current_projections
from ledgerlens.sources import tables


def test_imputation_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    current = accounts.current_accounts(spark, data_dir)
    labeled = current.where(F.col("AccountDetermination").isNotNull())
    held_out = F.col("AccountId") % 5 == 0
    cells = model_ops.fit_label_cells(labeled.where(~held_out))
    test = labeled.where(held_out)
    pred = model_ops.predict_labels(test, cells).join(
        test.select("AccountId", "AccountDetermination"), "AccountId"
    )
    rows = pred.collect()
    assert len(rows) == test.count() > 0
    accuracy = sum(r["Predicted"] == r["AccountDetermination"] for r in rows) / len(rows)
    assert accuracy >= 0.90
    assert all(0.0 <= r["Confidence"] <= 1.0 for r in rows)


def test_imputation_only_fills_missing(spark, odd_dir):
    out = models.impute_account_determination(spark, odd_dir)
    current = accounts.current_accounts(spark, odd_dir)
    missing = current.where(F.col("AccountDetermination").isNull()).select("AccountId")
    assert sorted(r[0] for r in out.select("AccountId").collect()) == sorted(r[0] for r in missing.collect())
    seen = {r[0] for r in current.select("AccountDetermination").distinct().collect() if r[0] is not None}
    assert {r[0] for r in out.select("Predicted").distinct().collect()} <= seen


def test_forecast_matches_direct_fit(spark):
    # Made-up totals: one channel with a month missing, one that stopped a year before the end.
    months = {"DM": {0: 10, 1: 30, 3: 50, 17: 20}, "RAQ": {2: 400, 5: 100}}
    rows = [(2025 + t // 12, t % 12 + 1, c, x) for c, totals in months.items() for t, x in totals.items()]
    totals = spark.createDataFrame(rows, "YearLook int, MonthLook int, MatrixChannel string, Gains bigint")
    got = model_ops.forecast_gains(totals, horizon=2).toPandas()
    for channel, hist in months.items():
        ages = np.arange(17 - min(hist), -1, -1)
        x = np.repeat([hist.get(17 - age, 0) for age in ages], np.round(1000 * 0.9**ages).astype(int))
        lower, level, upper = np.percentile(x, [2.5, 50, 97.5])
        mine = got[got.MatrixChannel == channel].sort_values("MonthLook")
        assert list(zip(mine.YearLook, mine.MonthLook)) == [(2026, 7), (2026, 8)]
        assert np.allclose(mine.ForecastGains, level)
        assert np.allclose(mine.Lower, lower) and np.allclose(mine.Upper, upper)


def test_forecast_starts_after_the_last_actual_month(spark, data_root):
    got = models.forecast_channel_gains(spark, f"{data_root}/sf0.01", horizon=1)
    assert {tuple(r) for r in got.select("YearLook", "MonthLook").collect()} == {(2026, 7)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_value_on_held_out_months(spark, data_root, folder):
    """Rolling-origin backtest: fit on months up to an origin, score the next three."""
    totals = trends.channel_totals(spark, f"{data_root}/{folder}")
    pdf = totals.toPandas().assign(i=lambda d: d.YearLook * 12 + d.MonthLook - 1)
    last = pdf.i.max()
    ours, baseline = [], []
    for origin in range(last - 9, last - 2):
        train = totals.where((F.col("YearLook") * 12 + F.col("MonthLook") - 1) <= origin)
        fc = model_ops.forecast_gains(train, horizon=3).toPandas()
        fc = fc.assign(i=fc.YearLook * 12 + fc.MonthLook - 1)
        for channel, g in pdf[pdf.i <= origin].groupby("MatrixChannel"):
            naive = g.sort_values("i").Gains.iloc[-1]
            actual = pdf[(pdf.MatrixChannel == channel) & (pdf.i > origin) & (pdf.i <= origin + 3)]
            for row in actual.itertuples():
                pred = fc[(fc.MatrixChannel == channel) & (fc.i == row.i)].ForecastGains
                if len(pred):
                    scale = max(1.0, abs(row.Gains))
                    ours.append(abs(pred.iloc[0] - row.Gains) / scale)
                    baseline.append(abs(naive - row.Gains) / scale)
    assert len(ours) > 50
    assert np.mean(ours) < np.mean(baseline)


@pytest.mark.parametrize("period", ["302501", "020201", "2O2407"])
def test_mistyped_periods_leave_the_history_alone(spark, sf_small, period):
    ledger = tables.ledger(spark, sf_small)
    # A made-up slip of the hand: one row of the ledger with another period.
    one = ledger.where("YEARMONTH = '202405' AND CHANNEL = 'WEB SEARCH' AND CATEGORY = 'MASS_PORTFOLIO_ACTUAL'").limit(1)
    both = ledger.unionByName(one.withColumn("YEARMONTH", F.lit(period)))
    assert both.count() == ledger.count() + 1
    assert sorted(map(str, models.whole_history(both).collect())) == sorted(map(str, models.whole_history(ledger).collect()))


def test_anomaly_scores_match_direct_computation(spark, sf_small):
    got = models.gain_anomaly_scores(spark, sf_small).toPandas()
    assert (got.Swimlane == "UNALLOCATED").any()
    for _, g in got.groupby(["MatrixChannel", "Swimlane"]):
        g = g.assign(idx=g.YearLook * 12 + g.MonthLook).sort_values("idx")
        # No month is left out, and every series goes on to the last one.
        assert list(g.idx) == list(range(g.idx.min(), 2026 * 12 + 6 + 1))
        gains = g.Gains.to_numpy(float)
        assert pd.isna(g.Score.iloc[0])
        for n, score in enumerate(g.Score.iloc[1:], 1):
            low, median, high = np.percentile(gains[:n], [25, 50, 75])
            spread = max((high - low) / 1.349, abs(median) ** 0.5, 1) * (1 + 6 / n)
            assert np.isclose(score, (gains[n] - median) / spread)
            assert g.Anomalous.iloc[n] == (abs(score) > 3.5)


def test_jump_after_a_level_history_and_a_stop_are_flagged(spark):
    # Made-up series: eleven equal months and a jump; and a channel that stops while another goes on.
    rows = [(2024, m, "DM", "RES-MTM", 50_000 if m == 12 else 100) for m in range(1, 13)]
    rows += [(2024, m, "RAQ", "RES-MTM", 100) for m in range(1, 11)]
    series = spark.createDataFrame(rows, "YearLook int, MonthLook int, MatrixChannel string, Swimlane string, Gains bigint")
    flagged = model_ops.anomaly_scores(series).where("Anomalous").select("MatrixChannel", "MonthLook").collect()
    assert {tuple(r) for r in flagged} == {("DM", 12), ("RAQ", 11), ("RAQ", 12)}


def test_one_spike_does_not_mask_a_later_one(spark):
    # Made-up monthly series: a huge spike in month 8, a smaller one in month 11.
    gains = [100, 104, 98, 101, 97, 102, 99, 100000, 103, 100, 400, 102]
    rows = [(2024, m + 1, "DM", "RES-MTM", g) for m, g in enumerate(gains)]
    series = spark.createDataFrame(rows, "YearLook int, MonthLook int, MatrixChannel string, Swimlane string, Gains bigint")
    flagged = {r["MonthLook"] for r in model_ops.anomaly_scores(series).where("Anomalous").collect()}
    assert flagged == {8, 11}


def test_rake_matches_both_margins(spark, sf_small):
    got = models.rake_allocation_to_projection(spark, sf_small).toPandas()
    assert len(got) > 0
    seed = models.lane_channel_gains(spark, sf_small).where("YearLook = 2025").toPandas()
    proj = current_projections(tables.projections(spark, sf_small)).toPandas()
    for (y, m), cells in got.groupby(["YearLook", "MonthLook"]):
        for ch, rows in cells.groupby("MatrixChannel"):
            target = proj[(proj.YearLook == y) & (proj.MonthLook == m) & (proj.MatrixChannel == ch)].ProjectedGains.sum()
            assert abs(rows.Allocated.sum() - target) <= 1e-3 * target
        s = seed[(seed.YearLook == y) & (seed.MonthLook == m) & seed.MatrixChannel.isin(cells.MatrixChannel.unique())]
        s = s.assign(GainCount=s.GainCount.clip(lower=0))
        lane_share = s.groupby("Swimlane").GainCount.sum() / s.GainCount.sum()
        total = cells.Allocated.sum()
        for lane, rows in cells.groupby("Swimlane"):
            assert abs(rows.Allocated.sum() - total * lane_share[lane]) <= 2e-3 * total * lane_share[lane]
        # The fit has the form a(channel) * b(lane) * seed: ratios to the seed are rank one.
        merged = cells.merge(s, on=["YearLook", "MonthLook", "Swimlane", "MatrixChannel"])
        ratio = merged.pivot(index="MatrixChannel", columns="Swimlane", values="Allocated") / merged.pivot(
            index="MatrixChannel", columns="Swimlane", values="GainCount"
        )
        full = ratio.dropna(axis=0, how="any")
        if len(full) >= 2 and full.shape[1] >= 2:
            logs = np.log(full.to_numpy())
            centered = logs - logs.mean(axis=1, keepdims=True)
            assert np.allclose(centered, centered[0], atol=1e-6)

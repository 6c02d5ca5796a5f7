"""Learned estimates beat naive baselines on held-out report time."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.plans import models


def _rmse(df, truth, guess):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(truth) - F.col(guess), 2)))).collect()[0][0]


def test_delay_forecast_beats_persistence(spark, data_root):
    pred = jobs.delay_forecast(spark, str(data_root / "sf0.01")).cache()
    assert pred.count() > 100
    # Persistence: the delay five minutes ahead equals the delay now.
    assert _rmse(pred, "future_delay", "predicted_delay") < _rmse(pred, "future_delay", "delay")


def test_future_delay_is_first_report_after_horizon(spark):
    # Made-up reports of one vehicle, 1 minute apart; the 5-minute-ahead target is the report at +5 min.
    rows = [("v", i * 60_000, float(i), 7, 2) for i in range(12)]
    df = spark.createDataFrame(rows, "id string, lastupdate bigint, delay double, lineid int, vtype int")
    got = {r["lastupdate"]: r["future_delay"] for r in models.future_delay(df).collect()}
    assert got == {i * 60_000: float(i + 5) for i in range(7)}


def test_forecast_rows_are_prepared_once(spark):
    # Made-up reports of two vehicles. The forecasts read stored rows, they don't order the reports again.
    rows = [(v, i * 60_000, float(i), 7, 2) for v in "ab" for i in range(40)]
    df = spark.createDataFrame(rows, "id string, lastupdate bigint, delay double, lineid int, vtype int")
    pred = models.delay_forecast(df)
    plan = pred._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Window" not in plan
    assert pred.where("future_delay = delay + 5").count() == pred.count() > 0


def _mae(df, truth, guess):
    return df.agg(F.avg(F.abs(F.col(truth) - F.col(guess)))).collect()[0][0]


def test_travel_time_model_recovers_group_medians(spark):
    # Made-up hops: stop pair (1 -> 2) takes 60 s at 06:00 and 120 s at 07:00, pair (2 -> 3) 30 s.
    hour = 3_600_000
    rows = []
    for day in range(4):
        base = day * 24 * hour
        for k in range(10):
            rows.append((7, 1, 2, 60_000 + (k % 3) * 10, base + 6 * hour + k * 60_000))
            rows.append((7, 1, 2, 120_000 + (k % 3) * 10, base + 7 * hour + k * 60_000))
            rows.append((7, 2, 3, 30_000 + (k % 3) * 10, base + 6 * hour + k * 60_000))
    hops = spark.createDataFrame(rows, "lineid int, from_stop int, to_stop int, travel_ms bigint, arrived_at bigint")
    pred = models.travel_time_model(hops, train_share=0.7)
    got = {(r["from_stop"], r["hour"]): r["predicted_ms"] for r in pred.collect()}
    assert got == {(1, 6): 60_010.0, (1, 7): 120_010.0, (2, 6): 30_010.0}


def test_stray_times_do_not_move_the_split(spark):
    # Made-up hops of two stop pairs; a few arrival times are in seconds instead of milliseconds.
    start = 1_777_870_800_000
    rows = [(7, 1 + k % 2, 3, 30_000 + 60_000 * (k % 2), start + k * 1000) for k in range(400)]
    rows += [(7, 1, 3, 30_000, start // 1000 + k) for k in range(3)]
    hops = spark.createDataFrame(rows, "lineid int, from_stop int, to_stop int, travel_ms bigint, arrived_at bigint")
    pred = models.travel_time_model(hops).toPandas()
    assert 95 <= len(pred) <= 105
    assert set(zip(pred["from_stop"], pred["predicted_ms"])) == {(1, 30_000.0), (2, 90_000.0)}


def test_travel_time_model_covers_held_out_hops(spark, data_root):
    pred = jobs.travel_time_model(spark, str(data_root / "sf0.01"))
    total, missing = pred.agg(F.count(F.lit(1)), F.count(F.when(F.col("predicted_ms").isNull(), 1))).collect()[0]
    assert total > 50 and missing == 0


def test_travel_times_learned_from_past_mornings_beat_the_median(spark, data_root):
    pred = jobs.travel_time_model(spark, str(data_root / "sf0.01")).toPandas()
    assert len(pred) > 100 and (pred["predicted_ms"] > 0).all()
    hops = jobs._past_hops(spark, str(data_root / "sf0.01")).where(F.col("departed_at") < jobs.LATEST_MORNING_MS)
    median = hops.agg(F.median("travel_ms")).first()[0]
    error = (pred["travel_ms"] - pred["predicted_ms"]).abs().mean()
    assert error <= 0.95 * (pred["travel_ms"] - median).abs().mean()


def test_hops_like_none_before_get_an_estimate(spark):
    columns = "lineid int, from_stop int, to_stop int, hour int, travel_ms bigint"
    hops = spark.createDataFrame([(9, 1, 2, 6, 5)], columns)
    for seen, want in (([], models.DEFAULT_HOP_MS), ([(7, 1, 2, 6, 40_000)], 40_000.0), ([(7, 1, 2, 6, 0)], 1.0)):
        model = models.learn_travel_times(spark.createDataFrame(seen, columns))
        assert models.predict_travel_times(model, hops).first()["predicted_ms"] == want

"""Learned estimates: delay some minutes ahead, and travel time between stops.

Both are trained on one period of report time and judged on the following one,
so their outputs are held-out predictions next to what actually happened.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.timecols import utc_hour_of_day
from fleetpulse.operators.sequence import fill_forward, split_hot_keys, with_previous
from fleetpulse.session import work_dir

# How far ahead the delay is forecast, in milliseconds (five minutes).
FORECAST_AHEAD_MS = 300_000
# Longest wait after the forecast time for the report that settles it, in milliseconds.
FORECAST_TOLERANCE_MS = 120_000
# Share of the rows, by report time, used for training; the rest is held out.
TRAIN_SHARE = 0.75
# Groups whose travel times are estimated, from the widest to the narrowest.
TRAVEL_LEVELS = [[], ["lineid"], ["lineid", "from_stop", "to_stop"], ["lineid", "from_stop", "to_stop", "hour"]]
# Travel time assumed before any hop has been seen, in milliseconds.
DEFAULT_HOP_MS = 60_000.0


def _split_time(df: DataFrame, time: str, share: float):
    """The time up to which ``share`` of the rows lie; a few stray times don't move it."""
    return df.agg(F.percentile_approx(time, share, 10_000)).scalar()


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back, so later steps don't compute it again."""
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def future_delay(active: DataFrame, ahead_ms: int = FORECAST_AHEAD_MS,
                 tolerance_ms: int = FORECAST_TOLERANCE_MS) -> DataFrame:
    """Each distinct report with the delay its vehicle reported ``ahead_ms`` later.

    The later report is the vehicle's first one at or after ``lastupdate + ahead_ms``
    (and within ``tolerance_ms`` of it): an as-of lookup done by sorting probe rows
    among real reports per vehicle, in reverse time, and filling the newest real
    report forward.  A probe row carries what was known at its report, so its result
    needs no join back.  Steps that are read several times are stored once.
    """
    reports = _kept(latest_by_time(active).where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull()), "forecast-reports")
    seq = with_previous(split_hot_keys(reports, ["id"], "lastupdate"), ["id"], ["lastupdate"], ["delay"], "lastupdate")
    features = _kept(seq.select("id", "lastupdate", "lineid", "vtype", "delay",
                                F.coalesce(F.col("delay") - F.col("prev_delay"), F.lit(0.0)).alias("delay_change")),
                     "forecast-features")
    known = ["lastupdate", "lineid", "vtype", "delay", "delay_change"]
    real = features.select("id", (-F.col("lastupdate")).alias("_rt"), F.lit(0).alias("_probe"),
                           F.struct(F.col("lastupdate").alias("t"), F.col("delay").alias("d")).alias("_mark"))
    probes = (features.where(F.col("delay").isNotNull())
              .select("id", (-(F.col("lastupdate") + F.lit(ahead_ms))).alias("_rt"), F.lit(1).alias("_probe"), *known))
    merged = split_hot_keys(real.unionByName(probes, allowMissingColumns=True), ["id"], "_rt")
    filled = fill_forward(merged, ["id"], ["_rt", "_probe"], "_rt", "_mark", "_next")
    return (filled.where((F.col("_probe") == 1) & F.col("_next.d").isNotNull()
                         & (F.col("_next.t") <= F.col("lastupdate") + F.lit(ahead_ms + tolerance_ms)))
            .select("id", *known, F.col("_next.d").alias("future_delay")))


def latest_by_time(active: DataFrame) -> DataFrame:
    """One report per (vehicle, time): the largest delay among equal times."""
    return active.groupBy("id", "lastupdate").agg(
        F.max(F.struct("delay", "lineid", "vtype")).alias("_r")).select(
        "id", "lastupdate", "_r.delay", "_r.lineid", "_r.vtype")


def delay_forecast(active: DataFrame, ahead_ms: int = FORECAST_AHEAD_MS,
                   train_share: float = TRAIN_SHARE) -> DataFrame:
    """Held-out forecasts of each vehicle's delay ``ahead_ms`` later.

    A linear model over the current delay, its last change, the line (one-hot),
    vehicle type and hour of day is fitted on the first ``train_share`` of the
    rows by report time and applied to the rest.  Columns: id, lastupdate, lineid,
    delay, future_delay, predicted_delay.
    """
    data = (_kept(future_delay(active, ahead_ms), "forecast-data")
            .withColumn("hour", utc_hour_of_day("lastupdate").cast("double"))
            .withColumn("line", F.coalesce(F.col("lineid").cast("string"), F.lit("none")))
            .withColumn("vt", F.coalesce(F.col("vtype"), F.lit(0)).cast("double")))
    cut = _split_time(data, "lastupdate", train_share)
    train = data.where(F.col("lastupdate") <= cut)
    test = data.where(F.col("lastupdate") > cut)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="line", outputCol="line_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["line_ix"], outputCols=["line_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["delay", "delay_change", "hour", "vt", "line_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="future_delay", predictionCol="predicted_delay",
                         regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", "lastupdate", "lineid", "delay", "future_delay", "predicted_delay")


def learn_travel_times(hops: DataFrame, prior_hops: int = 2) -> DataFrame:
    """Expected travel times learned from ``hops`` (lineid, from_stop, to_stop, hour, travel_ms).

    One row per group of each level in ``TRAVEL_LEVELS``: ``level``, its keys (null where the
    level has none) and ``estimate_ms``.  Travel times are heavy-tailed (a vehicle that waits at
    a terminus), so the estimate is a median; the estimate of the wider group counts as
    ``prior_hops`` further hops, which steadies groups with few hops and fades with many.
    The hops of each travel time are counted first, so a busy group is never gathered whole.
    """
    counted = hops.groupBy(*TRAVEL_LEVELS[-1], "travel_ms").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("travel_ms", F.col("travel_ms").cast("double"))
    median = F.percentile("travel_ms", 0.5, F.col("n")).alias("estimate_ms")
    wider, tables = counted.agg(median), []
    for level, keys in enumerate(TRAVEL_LEVELS):
        if level:
            above = TRAVEL_LEVELS[level - 1]
            groups = counted.select(*keys).distinct()
            prior = groups.join(wider, above) if above else groups.withColumn("estimate_ms", wider.scalar())
            prior = prior.select(*keys, F.col("estimate_ms").alias("travel_ms"), F.lit(prior_hops).cast("bigint").alias("n"))
            wider = counted.select(*keys, "travel_ms", "n").unionByName(prior).groupBy(*keys).agg(median)
        tables.append(wider.select(F.lit(level).alias("level"), *[
            (F.col(k) if k in keys else F.lit(None)).cast("int").alias(k) for k in TRAVEL_LEVELS[-1]], "estimate_ms"))
    return reduce(DataFrame.unionByName, tables)


def predict_travel_times(model: DataFrame, hops: DataFrame) -> DataFrame:
    """``hops`` with ``predicted_ms``: the estimate of the narrowest learned group each belongs to.

    Always positive; ``DEFAULT_HOP_MS`` where the model has learned nothing.
    """
    found = []
    for level, keys in enumerate(TRAVEL_LEVELS):
        table = model.where(F.col("level") == level)
        if keys:
            hops = hops.join(table.select(*keys, F.col("estimate_ms").alias(f"_m{level}")), keys, "left")
            found.insert(0, F.col(f"_m{level}"))
        else:
            found.append(table.agg(F.max("estimate_ms")).scalar())
    predicted = F.greatest(F.coalesce(*found, F.lit(DEFAULT_HOP_MS)), F.lit(1.0))
    return hops.withColumn("predicted_ms", predicted).drop(*[f"_m{i}" for i in range(len(TRAVEL_LEVELS))])


def travel_time_model(hops: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Held-out estimates: learn from the first ``train_share`` of the hops by ``arrived_at``, predict the rest."""
    data = hops.withColumn("hour", utc_hour_of_day("arrived_at"))
    cut = _split_time(data, "arrived_at", train_share)
    return predict_travel_times(learn_travel_times(data.where(F.col("arrived_at") <= cut)),
                                data.where(F.col("arrived_at") > cut))

"""Next-hour price forecasts from the hourly Gold history (Spark ML).

For each asset, a linear model predicts an hour's mean from the means 1, 2 and 3 hours
before it and the hour of day. Lags are found by hour arithmetic (a join on
``trend_hour - k hours``), so a gap in the history gives no training row instead of a
wrong neighbour. The last ``holdout`` fraction of hours is kept out of training and used
to report the error next to that of the naive forecast (the previous hour's mean).
"""

from __future__ import annotations

import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.money import is_finite
from quotelake.functions.timefn import ntz_plus_hours, ntz_to_epoch
from quotelake.operators.joins import materialize
from quotelake.operators.serving import price_series
from quotelake.spec import ASSETS

LAGS = (1, 2, 3)
FEATURES = [f"lag{k}" for k in LAGS] + ["hour_sin", "hour_cos"]

OUTPUT = (
    "asset string, train_hours long, test_hours long, rmse double, naive_rmse double, "
    "forecast_hour timestamp_ntz, forecast double"
)


def lagged(series: DataFrame) -> DataFrame:
    """Per asset and hour: the mean (``label``), its lags and hour-of-day features.

    Rows are the hours whose mean and all lags are finite. The next hour after each
    series' end is included with a null label, for forecasting.
    """
    base = series.where(is_finite(F.col("avg_price"))).select(
        "asset", "trend_hour", F.col("avg_price").alias("label")
    )
    frame = base
    for k in LAGS:
        shifted = base.select(
            "asset",
            ntz_plus_hours(F.col("trend_hour"), k).alias("trend_hour"),
            F.col("label").alias(f"lag{k}"),
        )
        frame = frame.join(shifted, ["asset", "trend_hour"], "inner" if k > 1 else "full_outer")
    hour = F.hour(F.col("trend_hour")).cast("double")
    return frame.where(F.col("lag1").isNotNull()).select(
        "asset",
        "trend_hour",
        "label",
        *[f"lag{k}" for k in LAGS],
        F.sin(hour * (2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * (2 * math.pi / 24)).alias("hour_cos"),
    )


def _features(gold: DataFrame) -> DataFrame:
    return materialize(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lagged(price_series(gold))))


def _fitted(train: DataFrame, test: DataFrame) -> tuple[LinearRegressionModel, float, float]:
    """A model of ``train``, its error on ``test``, and that of repeating the last hour's mean."""
    model = LinearRegression(featuresCol="features", labelCol="label").fit(train)
    ev = RegressionEvaluator(labelCol="label", metricName="rmse")
    rmse = ev.evaluate(model.transform(test), {ev.predictionCol: "prediction"})
    return model, float(rmse), float(ev.evaluate(test, {ev.predictionCol: "lag1"}))


def backtest(gold: DataFrame, periods: int = 5) -> DataFrame:
    """How the forecast would have done so far, next to repeating the last hour's mean.

    Each asset's usable hours are cut into ``periods`` of about equal numbers. For each one but the first, a
    model of all hours before it predicts its hours. Periods that hold no hour give no row.
    """
    frame, rows = _features(gold).where(F.col("label").isNotNull()), []
    seconds = ntz_to_epoch(F.col("trend_hour"))
    shares = [i / periods for i in range(1, periods + 1)]
    ends = frame.groupBy("asset").agg(F.percentile_approx(seconds, shares).alias("ends"))
    for asset, cuts in sorted(ends.collect()):  # one row per asset
        known = frame.where(F.col("asset") == asset)
        for start, end in zip(cuts, cuts[1:]):
            train, test = known.where(seconds <= start), known.where((seconds > start) & (seconds <= end))
            span = test.agg(F.min("trend_hour"), F.max("trend_hour"), F.count(F.lit(1))).first()
            if span[2]:
                rows.append((asset, *span, *_fitted(train, test)[1:]))
    schema = "asset string, first_hour timestamp_ntz, last_hour timestamp_ntz, hours long, rmse double, naive_rmse double"
    return gold.sparkSession.createDataFrame(rows, schema).withColumn("beats_naive", F.expr("rmse < naive_rmse"))


def forecast(gold: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Train one model per asset and forecast the hour after the asset's last hour with a mean.

    Every asset gives a row. Errors and forecast are null where too few hours follow each other
    to train and test a model; the forecast alone is null where a gap lies just before its hour.
    """
    spark = gold.sparkSession
    series = price_series(gold).where(is_finite(F.col("avg_price")))
    frame = _features(gold)
    rows = []
    for asset in ASSETS:
        data = frame.where(F.col("asset") == asset)
        known = data.where(F.col("label").isNotNull())
        seconds = ntz_to_epoch(F.col("trend_hour"))
        bounds = known.agg(
            F.percentile_approx(seconds, 1 - holdout).alias("cut"), F.count(F.lit(1)).alias("n")
        ).first()
        cut = seconds > F.lit(bounds["cut"])
        train, test = known.where(~cut), known.where(cut)
        following = series.where(F.col("asset") == asset).agg(F.max("trend_hour").alias("h"))
        following = following.select(ntz_plus_hours(F.col("h"), 1).alias("h")).first()["h"]
        if not bounds["n"] or test.isEmpty():
            rows.append((asset, bounds["n"], 0, None, None, following, None))
            continue
        model, rmse, naive = _fitted(train, test)
        ahead = model.transform(data.where(F.col("label").isNull()))
        nxt = ahead.where(F.col("trend_hour") == F.lit(following)).first()
        rows.append(
            (asset, train.count(), test.count(), rmse, naive,
             following, float(nxt["prediction"]) if nxt else None)
        )
    return spark.createDataFrame(rows, OUTPUT)

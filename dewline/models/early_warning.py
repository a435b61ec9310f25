"""Predict the probability that a sensor within the temperature limit will exceed it in the next few minutes."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, log1p, pmod, unix_seconds

from dewline.functions.times import MINUTE, add_seconds, period_start
from dewline.models.training import feature_vector, build_training_data
from dewline.operators.readings import (
    TEMPERATURE_LIMIT,
    has_sensor_and_event_time,
    is_in_valid_range,
)
from dewline.schemas import SENSOR_KEYS

HORIZON_MINUTES = 5
FEATURES = ("headroom", "log_headroom", "rise", "above_recent")

_RECENT_MINUTES = 10


def build_warning_examples(
    readings: DataFrame, limit: float = TEMPERATURE_LIMIT
) -> DataFrame:
    """Build one example per sensor and minute within the limit, with point-in-time correct features.

    The ``breached`` label marks a breach within the horizon; it is null if the sensor has no readings there yet.
    """
    second_of_minute = pmod(unix_seconds("event_time"), MINUTE)
    minute_stats = (
        readings.filter(has_sensor_and_event_time() & is_in_valid_range("temperature"))
        .groupBy(*SENSOR_KEYS, period_start("event_time", MINUTE).alias("minute_start"))
        .agg(
            F.max("temperature").alias("peak"),
            avg("temperature").alias("mean"),
            covar_pop("temperature", second_of_minute / MINUTE).alias("rise"),
        )
    )
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy(
        unix_seconds("minute_start")
    )
    lookahead_window = sensor_window.rangeBetween(1, HORIZON_MINUTES * MINUTE)
    lookback_window = sensor_window.rangeBetween(-_RECENT_MINUTES * MINUTE, 0)
    headroom = limit - col("peak")
    return minute_stats.withColumns(
        {
            "breached": F.max("peak").over(lookahead_window) > limit,
            "headroom": headroom,
            "log_headroom": log1p(headroom),
            "above_recent": col("mean") - avg("mean").over(lookback_window),
        }
    ).filter(col("peak") <= limit)


def train_warning_model(examples: DataFrame, model_path: str, before: datetime) -> None:
    """Fit a logistic regression on labelled examples whose horizon ends by ``before``, and save it to a new path."""
    horizon_end = add_seconds("minute_start", (HORIZON_MINUTES + 1) * MINUTE)
    labelled_examples = examples.filter(
        col("breached").isNotNull() & (horizon_end <= before)
    )
    training_df = build_training_data(
        labelled_examples, FEATURES, col("breached"), priors=[0, 1]
    )
    LogisticRegression(regParam=0.005, maxIter=25).fit(training_df).save(model_path)


def score_warnings(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict the breach ``probability`` for each example with the saved model."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        examples.withColumn("features", feature_vector(FEATURES))
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return predictions.select(*SENSOR_KEYS, "minute_start", "breached", probability)

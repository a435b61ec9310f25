"""Forecast each site's mean temperature one minute ahead, using a single ridge regression for all sites.

The model predicts the change from the previous minute. Most of the signal is at the end of that minute, so the
features include its final seconds and its trend, along with lagged means for the two minutes before it.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, covar_pop, lag, when

from dewline.functions.numbers import clamp
from dewline.functions.times import MINUTE, period_start, seconds_between
from dewline.models.training import feature_vector, build_training_data
from dewline.operators.readings import is_in_valid_range

FEATURES = ("two_back", "three_back", "last_half", "last_quarter", "trend")

# Clamp differences to this many degrees: larger ones come from sensors joining or failing and would skew the fit.
_TYPICAL_CHANGE = 5.0


def build_forecast_examples(readings: DataFrame) -> DataFrame:
    """Build ``t_avg``, ``t_previous`` and the features per site and minute, requiring all three preceding minutes."""
    minute_fraction = seconds_between("minute_start", "event_time") / MINUTE
    mean = avg("temperature")

    def compute_tail_deviation(start_fraction: float) -> Column:
        return (
            coalesce(
                avg(when(minute_fraction >= start_fraction, col("temperature"))), mean
            )
            - mean
        )

    minute_stats = (
        readings.filter(
            col("event_time").isNotNull() & is_in_valid_range("temperature")
        )
        .withColumn("minute_start", period_start("event_time", MINUTE))
        .groupBy("site", "minute_start")
        .agg(
            mean.alias("t_avg"),
            compute_tail_deviation(0.5).alias("last_half"),
            compute_tail_deviation(0.75).alias("last_quarter"),
            # A uniformly distributed minute fraction has variance 1/12, so this is the slope per minute.
            (12 * covar_pop("temperature", minute_fraction)).alias("trend"),
        )
    )

    def lag_by_site(name: str, offset: int = 1) -> Column:
        return lag(name, offset).over(
            Window.partitionBy("site").orderBy("minute_start")
        )

    features = {
        "two_back": lag_by_site("t_avg", 2) - lag_by_site("t_avg"),
        "three_back": lag_by_site("t_avg", 3) - lag_by_site("t_avg"),
        **{name: lag_by_site(name) for name in ("last_half", "last_quarter", "trend")},
    }
    return minute_stats.select(
        "site",
        "minute_start",
        "t_avg",
        lag_by_site("t_avg").alias("t_previous"),
        *(
            clamp(value, -_TYPICAL_CHANGE, _TYPICAL_CHANGE).alias(name)
            for name, value in features.items()
        ),
        (
            seconds_between(lag_by_site("minute_start", 3), "minute_start")
            == 3 * MINUTE
        ).alias("unbroken"),
    ).filter("unbroken")


def train_forecast_model(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it to a new path. With no training examples, the model predicts zero change."""
    label = clamp(col("t_avg") - col("t_previous"), -_TYPICAL_CHANGE, _TYPICAL_CHANGE)
    regression = LinearRegression(solver="normal", regParam=0.05, fitIntercept=False)
    regression.fit(build_training_data(examples, FEATURES, label, priors=[0])).save(
        model_path
    )


def forecast(examples: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``predicted`` mean temperature for each example."""
    model = LinearRegressionModel.load(model_path)
    predictions = model.transform(
        examples.withColumn("features", feature_vector(FEATURES))
    )
    predicted_mean = (col("t_previous") + col("prediction")).alias("predicted")
    return predictions.select(
        "site", "minute_start", "t_avg", "t_previous", predicted_mean
    )

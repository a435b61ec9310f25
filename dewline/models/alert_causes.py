"""Classify the root cause of each alert as a real climate problem, a faulty probe or a bad rule edit.

Alerts have no manual labels, but one can often be derived from later data: a bad edit is reverted, a faulty probe
keeps deviating from its peers, and a real problem affects the peers too. These hindsight labels depend only on
later readings and rule versions. A classifier learns to predict them from features available at alert time, so it
can also assign a cause when the later data is inconclusive or has not arrived yet.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    first,
    greatest,
    lit,
    log1p,
    nvl,
    struct,
    unix_seconds,
    when,
)

from dewline.functions.numbers import clamp
from dewline.functions.times import HOUR, MINUTE, period_start, seconds_between
from dewline.models.training import feature_vector, build_training_data
from dewline.operators.readings import (
    VALID_RANGES,
    unpivot_finite_metrics,
    has_sensor_and_event_time,
)
from dewline.operators.rules import unpivot_bands, is_full_band
from dewline.scaling.joins import join_as_of
from dewline.scaling.ranks import with_median
from dewline.scaling.runs import with_adjacent
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import materialize

CAUSES = ("climate", "faulty_probe", "bad_rule")
FEATURES = (
    "impossible",
    "swing",
    "peer_gap",
    "recent_gap",
    "overshoot",
    "band_width",
    "new_limit",
    "rule_age",
)

# Allowed deviation between healthy sensors at a site, in °C and % humidity. Gaps are normalised by these values.
PEER_TOLERANCES = {"temperature": 5.0, "humidity": 15.0}

_MIN_SENSORS = 3
_EVIDENCE_WINDOW_S = 15 * MINUTE
_MAX_TOLERANCES = 4.0
# A normalised deviation from the site median between this threshold and 1 is inconclusive.
_AGREEMENT_THRESHOLD = 0.5


def build_alert_features(readings: DataFrame, rule_history: DataFrame) -> DataFrame:
    """Build features for each sensor, metric and minute that violates the bands in effect at the minute's start.

    ``hindsight_cause`` holds the label where later readings or rule versions determine one, and is null otherwise.
    """
    minute_stats = materialize(_aggregate_sensor_minutes(readings))
    bands = _compute_version_bands(rule_history).withColumnRenamed(
        "metric", "rule_metric"
    )
    alerts = join_as_of(minute_stats, bands, "site", "minute_start", "saved_at").filter(
        (col("metric") == col("rule_metric")) & _is_outside_band(col("band"))
    )
    low = col("band.low")
    high = col("band.high")
    tolerance = _select_by_metric(PEER_TOLERANCES)
    valid_ranges = {
        metric: _band(*map(lit, bounds)) for metric, bounds in VALID_RANGES.items()
    }
    distances = {
        "swing": (col("highest") - col("lowest")) / tolerance,
        "peer_gap": F.abs("gap"),
        "recent_gap": F.abs("gap_before"),
        "overshoot": greatest(low - col("lowest"), col("highest") - high) / tolerance,
        "band_width": (high - low) / tolerance,
    }
    features_df = alerts.withColumns(
        {
            **{
                name: clamp(nvl(value, lit(0.0)), -1.0, _MAX_TOLERANCES)
                for name, value in distances.items()
            },
            "impossible": _is_outside_band(_select_by_metric(valid_ranges)),
            "new_limit": col("band_before").isNotNull()
            & ~_is_outside_band(col("band_before")),
            "rule_age": log1p(seconds_between("saved_at", "minute_start") / HOUR),
        }
    )
    return features_df.select(
        *SENSOR_KEYS,
        "metric",
        "minute_start",
        *FEATURES,
        _hindsight_cause().alias("hindsight_cause"),
    )


def train_diagnosis_model(alerts: DataFrame, model_path: str) -> None:
    """Fit a multinomial logistic regression on the labelled alerts and save it to a new path."""
    label = array_position(lit(list(CAUSES)), col("hindsight_cause")) - 1
    training_df = build_training_data(
        alerts.dropna(subset="hindsight_cause"),
        FEATURES,
        label,
        priors=range(len(CAUSES)),
    )
    LogisticRegression(family="multinomial", regParam=0.001, maxIter=30).fit(
        training_df
    ).save(model_path)


def predict_alert_causes(alerts: DataFrame, model_path: str) -> DataFrame:
    """Predict each alert's ``cause`` and ``confidence`` with the saved model, alongside a heuristic baseline."""
    model = LogisticRegressionModel.load(model_path)
    return model.transform(
        alerts.withColumn("features", feature_vector(FEATURES))
    ).select(
        *SENSOR_KEYS,
        "metric",
        "minute_start",
        lit(list(CAUSES))[col("prediction").cast("int")].alias("cause"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
        _heuristic_cause().alias("rule_of_thumb"),
        "hindsight_cause",
    )


def _hindsight_cause() -> Column:
    """Derive an alert's label from the next rule version and the readings in the following minutes."""
    distance = greatest(
        col("highest") - col("next_mean"), col("next_mean") - col("lowest")
    )
    is_transient_spike = distance >= _MAX_TOLERANCES * _select_by_metric(
        PEER_TOLERANCES
    )
    is_within_next_band = col("band_after").isNotNull() & ~_is_outside_band(
        col("band_after")
    )
    return (
        when(is_transient_spike | (F.abs("gap_after") > 1), "faulty_probe")
        .when(is_within_next_band, "bad_rule")
        .when(F.abs("gap_after") <= _AGREEMENT_THRESHOLD, "climate")
    )


def _heuristic_cause() -> Column:
    """Assign a cause using fixed rules over the same features. This is the baseline a model must beat."""
    is_likely_faulty = (
        col("impossible") | (col("peer_gap") > 1) | (col("swing") >= _MAX_TOLERANCES)
    )
    is_likely_bad_rule = col("new_limit") | (col("band_width") < 0)
    return (
        when(is_likely_faulty, "faulty_probe")
        .when(is_likely_bad_rule, "bad_rule")
        .otherwise("climate")
    )


def _aggregate_sensor_minutes(readings: DataFrame) -> DataFrame:
    """Aggregate by sensor, metric and minute, adding current, trailing and leading deviations from the site median."""
    minute_start = period_start("event_time", MINUTE).alias("minute_start")
    minute_stats = (
        unpivot_finite_metrics(
            readings.filter(has_sensor_and_event_time()), [*SENSOR_KEYS, minute_start]
        )
        .groupBy(*SENSOR_KEYS, "metric", "minute_start")
        .agg(
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            avg("value").alias("mean"),
        )
    )
    deviation = clamp(
        (col("mean") - col("median")) / _select_by_metric(PEER_TOLERANCES),
        -_MAX_TOLERANCES,
        _MAX_TOLERANCES,
    )
    sensor_window = Window.partitionBy(*SENSOR_KEYS, "metric").orderBy(
        unix_seconds("minute_start")
    )
    lookahead_window = sensor_window.rangeBetween(1, _EVIDENCE_WINDOW_S)
    return (
        with_median(
            minute_stats,
            ["site", "metric", "minute_start"],
            "mean",
            "median",
            "sensors",
        )
        .withColumn("gap", when(col("sensors") >= _MIN_SENSORS, deviation))
        .withColumn(
            "gap_before",
            avg("gap").over(sensor_window.rangeBetween(-_EVIDENCE_WINDOW_S, 0)),
        )
        .withColumn("gap_after", avg("gap").over(lookahead_window))
        .withColumn("next_mean", first("mean").over(lookahead_window))
    )


def _compute_version_bands(rule_history: DataFrame) -> DataFrame:
    """Intersect the rules of each version and metric into one ``band``, and add the previous and next bands."""
    intersection = _band(
        F.max(when(is_full_band(), col("low"))),
        F.min(when(is_full_band(), col("high"))),
    )
    bands = (
        unpivot_bands(rule_history)
        .groupBy("site", "saved_at", "metric")
        .agg(intersection.alias("band"))
    )
    adjacent_bands = with_adjacent(bands, ["site", "metric"], "saved_at", "band")
    return adjacent_bands.withColumnsRenamed(
        {"previous_value": "band_before", "next_value": "band_after"}
    )


def _band(low: Column, high: Column) -> Column:
    return struct(low.alias("low"), high.alias("high"))


def _is_outside_band(band: Column) -> Column:
    return coalesce(
        (col("lowest") < band["low"]) | (col("highest") > band["high"]), lit(False)
    )


def _select_by_metric(values: Mapping[str, Column | float]) -> Column:
    return when(col("metric") == "temperature", values["temperature"]).otherwise(
        values["humidity"]
    )

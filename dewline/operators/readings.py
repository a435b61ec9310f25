"""Filters and transformations of the readings table that most analyses build on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stack

from dewline.functions.numbers import is_finite
from dewline.functions.times import MINUTE, period_start
from dewline.schemas import METRICS, SENSOR_KEYS

# Fixed monitoring thresholds: the maximum acceptable temperature (Celsius) and the acceptable humidity range (%).
TEMPERATURE_LIMIT = 40.0
HUMIDITY_LIMITS = (20.0, 80.0)

# Measurement ranges of a working probe. Any other value is an error code or a fault.
VALID_RANGES = {"temperature": (-50.0, 100.0), "humidity": (0.0, 100.0)}


def is_in_valid_range(metric: str) -> Column:
    """Return whether the metric is within its valid range, or null if the value is null."""
    return col(metric).between(*VALID_RANGES[metric])


def has_sensor_and_event_time() -> Column:
    """Return whether ``sensor_id`` and ``event_time`` are both non-null."""
    return col("sensor_id").isNotNull() & col("event_time").isNotNull()


def unpivot_metrics(
    readings: DataFrame, id_columns: Sequence[Column | str]
) -> DataFrame:
    """Unpivot each reading into one row per metric, with ``id_columns``, ``metric`` and ``value``."""
    # Use ``stack`` because with ``unpivot``, Spark would not reuse one scan for both sides of a downstream self-join.
    stack_args = (column for metric in METRICS for column in (lit(metric), col(metric)))
    stacked = stack(lit(len(METRICS)), *stack_args).alias("metric", "value")
    return readings.select(*id_columns, *METRICS).select("*", stacked).drop(*METRICS)


def unpivot_finite_metrics(
    readings: DataFrame, id_columns: Sequence[Column | str]
) -> DataFrame:
    """Return the rows of :func:`unpivot_metrics` whose value is finite."""
    return unpivot_metrics(readings, id_columns).filter(is_finite("value"))


def build_temperature_series(readings: DataFrame) -> DataFrame:
    """Build each sensor's time series, keeping the maximum finite temperature per event time.

    Partial aggregation removes duplicates before the shuffle, and the timestamp resolution bounds the number
    of points in any time range.
    """
    valid_readings = readings.filter(
        has_sensor_and_event_time() & is_finite("temperature")
    )
    return valid_readings.groupBy(*SENSOR_KEYS, "event_time").agg(
        F.max("temperature").alias("temperature")
    )


def compute_minute_means(readings: DataFrame) -> DataFrame:
    """Compute ``t_avg``, the mean of the in-range temperatures, per sensor and UTC minute."""
    valid_readings = readings.filter(
        has_sensor_and_event_time() & is_in_valid_range("temperature")
    )
    minute = period_start("event_time", MINUTE).alias("minute_start")
    return valid_readings.groupBy(*SENSOR_KEYS, minute).agg(
        avg("temperature").alias("t_avg")
    )

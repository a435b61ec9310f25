"""Per-sensor data quality metrics and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from dewline.functions.numbers import TOLERANCE, is_measured, is_outside, sum_if
from dewline.functions.times import seconds_between, utc_date
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.readings import VALID_RANGES, compute_minute_means
from dewline.scaling.ranks import with_median
from dewline.schemas import METRICS, SENSOR_KEYS


def compute_daily_quality(
    readings: DataFrame, late_threshold_s: float = WATERMARK_DELAY_S
) -> DataFrame:
    """Count incomplete, out-of-range, late and duplicate readings per sensor and arrival day."""
    day_keys = [*SENSOR_KEYS, "arrival_day"]
    deduplicated = (
        readings.withColumn("arrival_day", utc_date("arrived_at"))
        .groupBy(*day_keys, "event_time", *METRICS)
        .agg(
            count("*").alias("copies"),
            count_if(
                seconds_between("event_time", "arrived_at") > late_threshold_s
            ).alias("late"),
        )
    )
    invalid_temperature, invalid_humidity = (
        is_outside(col(metric), *VALID_RANGES[metric]) for metric in METRICS
    )
    return deduplicated.groupBy(day_keys).agg(
        F.sum("copies").alias("readings"),
        sum_if(col("event_time").isNull(), "copies").alias("no_time"),
        sum_if(~is_measured("temperature"), "copies").alias("no_temperature"),
        sum_if(~is_measured("humidity"), "copies").alias("no_humidity"),
        sum_if(invalid_temperature | invalid_humidity, "copies").alias("impossible"),
        F.sum("late").alias("late"),
        F.sum(col("copies") - 1).alias("repeats"),
    )


def find_peer_outliers(
    readings: DataFrame, max_deviation: float = 5.0, min_sensors: int = 3
) -> DataFrame:
    """Find minutes in which a sensor's mean is more than ``max_deviation`` degrees from the site median."""
    minute_stats = with_median(
        compute_minute_means(readings),
        ["site", "minute_start"],
        "t_avg",
        "site_median",
        "sensors",
    )
    is_outlier = F.abs(col("t_avg") - col("site_median")) > max_deviation + TOLERANCE
    return minute_stats.filter((col("sensors") >= min_sensors) & is_outlier).select(
        *SENSOR_KEYS, "minute_start", "t_avg", "site_median", "sensors"
    )

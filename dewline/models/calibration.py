"""Estimate each sensor's temperature bias and drift relative to the other sensors at its site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regr_slope,
    try_divide,
    unix_seconds,
)

from dewline.functions.times import DAY
from dewline.operators.readings import compute_minute_means
from dewline.scaling.groups import SMALL_GROUP_ROWS, apply_by_group_size
from dewline.scaling.joins import join_lookup
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import cached, materialize

_SITE_MINUTE = ("site", "minute_start")


def estimate_sensor_biases(
    readings: DataFrame, iterations: int = 10, small_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Estimate each sensor's constant ``bias`` by alternately fitting the biases and a baseline per site and minute.

    Fitting both keeps a sensor that only reports during hot periods from appearing biased. Small sites are
    shuffled once for all iterations. Large sites are shuffled once by minute, and each iteration joins the small
    bias table to the minute means without reshuffling them.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    baseline = avg(col("t_avg") - col("bias")).over(Window.partitionBy(*_SITE_MINUTE))
    bias = avg(col("t_avg") - col("level"))

    def aggregate_biases(df: DataFrame) -> DataFrame:
        return df.groupBy(*SENSOR_KEYS).agg(
            count("*").alias("minutes"), bias.alias("bias")
        )

    def fit_small_sites(minute_means: DataFrame) -> DataFrame:
        fitted = (
            _filter_shared_minutes(minute_means)
            .withColumn("bias", lit(0.0))
            .withColumn("level", baseline)
        )
        for _ in range(iterations - 1):
            fitted = fitted.withColumn(
                "bias", bias.over(Window.partitionBy(*SENSOR_KEYS))
            ).withColumn("level", baseline)
        return aggregate_biases(fitted)

    def fit_large_sites(minute_means: DataFrame) -> DataFrame:
        with cached(_filter_shared_minutes(minute_means)) as shared_minutes:
            fitted = shared_minutes.withColumn("bias", lit(0.0))
            for _ in range(iterations - 1):
                fitted = join_lookup(
                    shared_minutes,
                    aggregate_biases(fitted.withColumn("level", baseline)),
                    SENSOR_KEYS,
                )
            return materialize(aggregate_biases(fitted.withColumn("level", baseline)))

    return apply_by_group_size(
        compute_minute_means(readings),
        ["site"],
        fit_small_sites,
        fit_large_sites,
        small_rows,
    )


def estimate_sensor_drift(
    readings: DataFrame, min_minutes: int = 10, min_span_s: int = DAY
) -> DataFrame:
    """Fit a linear trend to each sensor's deviation from its site peers' mean; return the slope and final value."""
    site_minute_window = Window.partitionBy(*_SITE_MINUTE)
    peer_mean = try_divide(
        F.sum("t_avg").over(site_minute_window) - col("t_avg"), col("sensors") - 1
    )
    slope = regr_slope("gap", "second")
    return (
        _filter_shared_minutes(compute_minute_means(readings))
        .withColumns(
            {"gap": col("t_avg") - peer_mean, "second": unix_seconds("minute_start")}
        )
        .groupBy(*SENSOR_KEYS)
        .agg(
            count("*").alias("minutes"),
            (slope * DAY).alias("drift_per_day"),
            (avg("gap") + slope * (F.max("second") - avg("second"))).alias(
                "gap_at_end"
            ),
            (F.max("second") - F.min("second")).alias("span_s"),
        )
        .filter((col("minutes") >= min_minutes) & (col("span_s") >= min_span_s))
        .drop("span_s")
    )


def _filter_shared_minutes(minute_means: DataFrame) -> DataFrame:
    """Keep the minute means where at least two sensors reported for the same site and minute."""
    sensor_count = count("*").over(Window.partitionBy(*_SITE_MINUTE))
    return minute_means.withColumn("sensors", sensor_count).filter(col("sensors") >= 2)

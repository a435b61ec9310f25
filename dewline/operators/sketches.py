"""Approximate aggregations using fixed-size mergeable sketches, and deterministic sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    to_json,
    xxhash64,
)

from dewline.functions.times import DAY, HOUR, period_start, utc_date
from dewline.operators.readings import unpivot_finite_metrics, has_sensor_and_event_time
from dewline.scaling.ranks import get_top_n_per_group
from dewline.schemas import METRICS, SENSOR_KEYS

# 2 ** 15 registers take 16 kB and give a standard error of 0.6%.
_HLL_REGISTER_BITS = 15


def build_hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the exact reading count and a HyperLogLog ``sketch`` of distinct sensors per UTC hour."""
    return (
        readings.filter(has_sensor_and_event_time())
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg(xxhash64(*SENSOR_KEYS), _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_active_sensors(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per hour, per day and overall by merging the hourly sketches."""

    def aggregate_at_grain(grain: str, *group_cols: Column) -> DataFrame:
        return hourly_sketches.groupBy(*group_cols).agg(
            lit(grain).alias("grain"),
            coalesce(F.sum("readings"), lit(0)).alias("readings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("sensors"),
        )

    hourly = aggregate_at_grain("hour", col("hour_start").alias("period_start"))
    daily = aggregate_at_grain(
        "day", period_start("hour_start", DAY).alias("period_start")
    )
    estimates = hourly.unionByName(daily).unionByName(
        aggregate_at_grain("all"), allowMissingColumns=True
    )
    return estimates.select("grain", "period_start", "readings", "sensors")


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of finite values per site, UTC day and metric."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    timestamped_readings = readings.filter(col("event_time").isNotNull())
    quantiles = percentile_approx(
        "value", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return (
        unpivot_finite_metrics(
            timestamped_readings, ["site", utc_date("event_time").alias("event_day")]
        )
        .groupBy("site", "event_day", "metric")
        .agg(count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(probabilities)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    reading_alerts: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every sensor with at least ``min_share`` of the decoded alerts, and none with less than half of that.

    A single pass builds one frequent-items sketch per task, whose size depends only on ``min_share``. The error in
    a sensor's share is under a quarter of ``min_share``, so a threshold of three quarters meets both guarantees.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    top_k = call_function(
        "approx_top_k", to_json(struct(*SENSOR_KEYS)), lit(k), lit(max_tracked)
    )
    return (
        reading_alerts.filter(col("sensor_id").isNotNull())
        .agg(top_k.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders"), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .withColumn(
            "sensor", from_json("item", reading_alerts.select(*SENSOR_KEYS).schema)
        )
        .select("sensor.*", col("count").alias("alerts"), "total")
    )


def sample_per_sensor(
    readings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct readings per sensor, with the sensor's ``population`` size.

    The readings with the smallest hashes are selected, so the sample depends only on the data and the seed.
    """
    reading_cols = [col(name) for name in ("event_time", *METRICS)]
    distinct_readings = (
        readings.filter(has_sensor_and_event_time())
        .select(*SENSOR_KEYS, *reading_cols)
        .distinct()
    )
    # xxhash64 skips nulls, so without the null flag the metric values (x, null) and (null, x) would collide.
    row_hash = xxhash64(lit(seed), *SENSOR_KEYS, *reading_cols, isnull("temperature"))
    sampled = get_top_n_per_group(
        distinct_readings, SENSOR_KEYS, [row_hash, *reading_cols], sample_size
    )
    ranked = get_top_n_per_group(
        sampled, SENSOR_KEYS, reading_cols, sample_size
    ).withColumnRenamed("place", "sample_no")
    populations = distinct_readings.groupBy(*SENSOR_KEYS).agg(
        count("*").alias("population")
    )
    return ranked.join(populations, list(SENSOR_KEYS)).select(
        *SENSOR_KEYS, "sample_no", "population", *reading_cols
    )

"""Late-data analysis: measure the readings dropped by a watermark, using archived arrival times.

The streaming job processes each trigger interval's arrivals as one micro-batch. It drops a reading from any window
that ends at or before the watermark: the maximum event time in the site's previous batches, minus the delay.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    stack,
    struct,
    try_divide,
    unix_micros,
    when,
)

from dewline.functions.numbers import finite_or_null, sum_if
from dewline.functions.times import (
    add_seconds,
    period_number,
    period_start,
    seconds_between,
)
from dewline.operators.readings import has_sensor_and_event_time
from dewline.operators.windows import SLIDING_MINUTES, Windows
from dewline.scaling.joins import join_lookup
from dewline.scaling.ranks import percentile_rank, get_values_at_ranks
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import materialize

# Watermark delay and trigger interval of the streaming window alert job, in seconds.
WATERMARK_DELAY_S = 10
TRIGGER_INTERVAL_S = 30

CANDIDATE_DELAYS_S = (0, 10, 30, 60, 300, 3600)


def compute_clock_skew(
    readings: DataFrame, tolerance_s: float = WATERMARK_DELAY_S
) -> DataFrame:
    """Compute each sensor's clock skew relative to the broker, and flag medians beyond ``tolerance_s``."""
    skews = readings.filter(has_sensor_and_event_time()).withColumn(
        "value", seconds_between("arrived_at", "event_time")
    )
    percentiles = {"median_skew_s": 50, "min_skew_s": 0, "max_skew_s": 100}
    ranks = {
        name: percentile_rank(percentile) for name, percentile in percentiles.items()
    }
    median = col("median_skew_s")
    clock_status = (
        when(median > tolerance_s, "fast")
        .when(median < -tolerance_s, "slow")
        .otherwise("ok")
    )
    skew_stats = get_values_at_ranks(skews, SENSOR_KEYS, ranks, range_width=1.0)
    return skew_stats.withColumnRenamed("total", "readings").withColumn(
        "clock", clock_status
    )


def replay_late_data(
    readings: DataFrame,
    delay_s: int = WATERMARK_DELAY_S,
    windows: Windows = SLIDING_MINUTES,
    trigger_s: int = TRIGGER_INTERVAL_S,
) -> DataFrame:
    """Return ``kept`` and ``dropped`` counts per site and window, and mean temperature with and without late data."""
    is_dropped = _is_window_closed(col("window.end"), lit(delay_s))
    return (
        _aggregate_by_batch_and_pane(
            readings, math.gcd(windows.length_s, windows.slide_s), trigger_s
        )
        .withColumn("window", windows.of("pane_start"))
        .groupBy("site", col("window.start").alias("window_start"))
        .agg(
            sum_if(~is_dropped, "readings").alias("kept"),
            sum_if(is_dropped, "readings").alias("dropped"),
            try_divide(
                sum_if(~is_dropped, "t_sum"), sum_if(~is_dropped, "t_count")
            ).alias("t_avg_live"),
            try_divide(F.sum("t_sum"), F.sum("t_count")).alias("t_avg_full"),
        )
    )


def compute_watermark_delay_costs(
    readings: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    trigger_s: int = TRIGGER_INTERVAL_S,
) -> DataFrame:
    """Count the readings that would miss one or both of their sliding-minute windows, per site and watermark delay."""
    misses_earlier, misses_later = (
        _is_window_closed(add_seconds("pane_start", end_s), col("delay_s"))
        for end_s in (SLIDING_MINUTES.slide_s, SLIDING_MINUTES.length_s)
    )
    return (
        _aggregate_by_batch_and_pane(readings, SLIDING_MINUTES.slide_s, trigger_s)
        .withColumn("delay_s", explode(lit(list(delays_s))))
        .groupBy("site", "delay_s")
        .agg(
            F.sum("readings").alias("readings"),
            sum_if(misses_earlier & ~misses_later, "readings").alias("missed_one"),
            sum_if(misses_later, "readings").alias("missed_both"),
        )
    )


def find_sensors_advancing_watermark(
    readings: DataFrame,
    delay_s: int = WATERMARK_DELAY_S,
    trigger_s: int = TRIGGER_INTERVAL_S,
) -> DataFrame:
    """Find sensors whose fast clocks advance the watermark, and count other sensors' readings dropped as a result.

    ``scope`` is ``site`` for a per-site watermark or ``fleet`` for a global one. A reading is counted if the
    watermark closes one of its windows that would still be open with event times capped at arrival time.
    """
    batch = period_number("arrived_at", trigger_s)
    pane = period_start("event_time", SLIDING_MINUTES.slide_s)
    latest_first_key = struct(
        (-unix_micros("event_time")).alias("age"),
        "arrived_at",
        *SENSOR_KEYS,
        "event_time"
    )
    pane_stats = materialize(
        readings.filter(col("event_time").isNotNull())
        .groupBy(*SENSOR_KEYS, batch.alias("batch"), pane.alias("pane_start"))
        .agg(
            count("*").alias("readings"),
            F.min(latest_first_key).alias("newest"),
            F.max(least("event_time", "arrived_at")).alias("credible"),
        )
    )
    scopes = stack(lit(2), lit("site"), col("site"), lit("fleet"), lit("")).alias(
        "scope", "sharers"
    )
    scoped_stats = pane_stats.select("*", scopes)
    batch_keys = ["scope", "sharers", "batch"]

    prior_batches = (
        Window.partitionBy("scope", "sharers")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skew_s = seconds_between("setter.arrived_at", "setter.event_time")
    watermarks = (
        scoped_stats.groupBy(batch_keys)
        .agg(F.min("newest").alias("newest"), F.max("credible").alias("credible"))
        .withColumns(
            {
                "setter": F.min("newest").over(prior_batches),
                "fair": F.max("credible").over(prior_batches),
            }
        )
        .filter(skew_s > delay_s)
        .drop("newest", "credible")
    )

    def is_closed_early(end_s: int) -> Column:
        closes_at = add_seconds("pane_start", end_s + delay_s)
        return (closes_at > col("fair")) & (closes_at <= col("setter.event_time"))

    is_same_sensor = (col("site") == col("setter.site")) & col("sensor_id").eqNullSafe(
        col("setter.sensor_id")
    )
    is_affected = ~is_same_sensor & (
        is_closed_early(SLIDING_MINUTES.slide_s)
        | is_closed_early(SLIDING_MINUTES.length_s)
    )
    return (
        join_lookup(scoped_stats, watermarks, batch_keys)
        .groupBy("scope", "setter.site", "setter.sensor_id")
        .agg(
            count_distinct("batch").alias("batches"),
            sum_if(is_affected, "readings").alias("readings_cost"),
            F.max(skew_s).alias("max_lead_s"),
        )
    )


def _is_window_closed(window_end: Column, delay_s: Column) -> Column:
    return col("newest_before").isNotNull() & (
        seconds_between(window_end, "newest_before") >= delay_s
    )


def _aggregate_by_batch_and_pane(
    readings: DataFrame, pane_s: int, trigger_s: int
) -> DataFrame:
    """Aggregate by site, batch and event-time pane. Readings in each group are kept or dropped together.

    ``newest_before`` is a running maximum over one row per batch, regardless of how many readings a site has.
    """
    batch = period_number("arrived_at", trigger_s)
    pane = period_start("event_time", pane_s)
    pane_stats = materialize(
        readings.filter(col("event_time").isNotNull())
        .groupBy("site", batch.alias("batch"), pane.alias("pane_start"))
        .agg(
            count("*").alias("readings"),
            count(finite_or_null("temperature")).alias("t_count"),
            F.sum(finite_or_null("temperature")).alias("t_sum"),
            F.max("event_time").alias("newest"),
        )
    )
    prior_batches = (
        Window.partitionBy("site")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batches = pane_stats.groupBy("site", "batch").agg(F.max("newest").alias("newest"))
    max_event_times = batches.select(
        "site", "batch", F.max("newest").over(prior_batches).alias("newest_before")
    )
    return pane_stats.join(max_event_times, ["site", "batch"])

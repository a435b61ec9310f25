"""Per-sensor state machines, advanced one micro-batch at a time.

Each step takes a batch and the state from previous batches, one row per key. It returns rows flagged
``emit`` for the output and ``carry`` for the next state. A batch is processed in time buckets rather than
sequentially per key, so a backlog from a single hot sensor is still distributed across the cluster.

Order within a batch does not matter, but events that :func:`with_lateness_flags` marks late must be removed first.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from dewline.functions.times import (
    MINUTE,
    add_seconds,
    period_number,
    period_start,
    seconds_between,
)
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.readings import (
    TEMPERATURE_LIMIT,
    has_sensor_and_event_time,
    build_temperature_series,
)
from dewline.scaling.joins import join_lookup
from dewline.scaling.runs import BUCKET_COLUMN, BUCKET_SECONDS
from dewline.scaling.stretches import build_greedy_segments
from dewline.schemas import SENSOR_KEYS

ALARM_CLEAR_BELOW = 38.0
COOLDOWN_S = 60
HALF_LIFE_S = 60.0
SILENCE_TIMEOUT_S = 120


def with_lateness_flags(
    events: DataFrame, state: DataFrame, keys: Sequence[str], delay_s: int
) -> DataFrame:
    """Flag events as ``late`` if at or before their key's ``last_seen``, and ``recent`` if earlier ones may still arrive.

    An event is recent until its key has an event at least ``delay_s`` newer. Key comparison is null-safe.
    """
    join_key = struct(*keys).alias("_key")
    times = events.select(join_key, "event_time").unionByName(
        state.select(join_key, "last_seen"), allowMissingColumns=True
    )
    max_times = times.groupBy("_key").agg(
        F.max("last_seen").alias("last_seen"), F.max("event_time").alias("newest")
    )
    is_late = coalesce(col("event_time") <= col("last_seen"), lit(False))
    is_recent = seconds_between("event_time", "newest") < delay_s
    joined = join_lookup(events.select("*", join_key), max_times, ["_key"])
    return joined.select(
        *events.columns, is_late.alias("late"), is_recent.alias("recent")
    )


def step_alarms(
    readings: DataFrame,
    state: DataFrame,
    raise_above: float = TEMPERATURE_LIMIT,
    clear_below: float = ALARM_CLEAR_BELOW,
) -> DataFrame:
    """Update each sensor's alarm with hysteresis: raise it above ``raise_above`` and clear it below ``clear_below``.

    A point outside the deadband sets the state regardless of history, so a transition is any such point whose state
    differs from the previous one. Only each bucket's first point outside the deadband and its last point need
    comparing across buckets, which happens in the sensor's window partition where ``lane`` is null.
    """

    def get_previous_state(partition_col: str) -> Column:
        preceding = (
            Window.partitionBy(*SENSOR_KEYS, partition_col)
            .orderBy("event_time")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("raised", ignorenulls=True).over(preceding)

    def is_last(partition_col: str) -> Column:
        return (
            lead("event_time")
            .over(Window.partitionBy(*SENSOR_KEYS, partition_col).orderBy("event_time"))
            .isNull()
        )

    target_state = when(col("temperature") > raise_above, True).when(
        col("temperature") < clear_below, False
    )
    is_transition = target_state.isNotNull() & ~target_state.eqNullSafe(col("before"))
    return (
        build_temperature_series(readings)
        .withColumns(
            {
                "raised": target_state,
                BUCKET_COLUMN: period_number("event_time", BUCKET_SECONDS),
            }
        )
        .withColumns(
            {
                "before": get_previous_state(BUCKET_COLUMN),
                "ends_slice": is_last(BUCKET_COLUMN),
            }
        )
        .where(is_transition | col("ends_slice"))
        .withColumn("raised", coalesce("raised", "before"))
        .withColumn(
            "lane",
            when(col("before").isNotNull() & ~col("ends_slice"), col(BUCKET_COLUMN)),
        )
        .unionByName(
            state.withColumnRenamed("last_seen", "event_time"), allowMissingColumns=True
        )
        .withColumn(
            "before", coalesce("before", get_previous_state("lane"), lit(False))
        )
        .withColumns(
            {
                "emit": is_transition,
                "transition": when(target_state, "raised").otherwise("cleared"),
                "carry": col("lane").isNull() & is_last("lane"),
                "raised": coalesce("raised", "before"),
                "last_seen": col("event_time"),
            }
        )
    )


def step_cooldowns(
    reading_alerts: DataFrame, state: DataFrame, cooldown_s: int = COOLDOWN_S
) -> DataFrame:
    """Throttle notifications to one per ``cooldown_s`` for each sensor and code, counting suppressed alert times.

    A notification and the alert times it suppresses form a greedy segment shorter than the cooldown.
    """
    keys = [*SENSOR_KEYS, "code"]
    alerts = (
        reading_alerts.where(has_sensor_and_event_time())
        .select(*keys, "event_time")
        .distinct()
    )
    times = alerts.unionByName(
        state.select(*keys, col("notified_at").alias("event_time"))
    )
    segments = build_greedy_segments(
        times, keys, "event_time", unix_millis("event_time"), 1000 * cooldown_s - 1
    )
    key_window = Window.partitionBy(keys).orderBy("notified_at")
    return (
        segments.select(
            *keys,
            col("first_time").alias("notified_at"),
            col("last_time").alias("last_seen"),
            (col("points") - 1).alias("suppressed"),
            lit(True).alias("emit"),
        )
        .unionByName(state.withColumn("emit", lit(False)))
        .repartition(*keys)
        .groupBy(*keys, "notified_at")
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("suppressed").alias("suppressed"),
            bool_and("emit").alias("emit"),
        )
        .withColumn("suppressed_before", lag("suppressed", default=0).over(key_window))
        .withColumn("carry", lead("notified_at").over(key_window).isNull())
    )


def step_silences(
    readings: DataFrame,
    state: DataFrame,
    silence_s: int = SILENCE_TIMEOUT_S,
    delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """Report each gap of more than ``silence_s`` between a sensor's readings, or after its last one.

    The watermark is the latest event time across all sensors, minus ``delay_s`` to allow for in-flight readings.
    A gap reported while still open is reported again, with ``resumed_at``, when it ends.
    No such gap fits inside a ``silence_s`` bucket, so only each bucket's first and last event times are sorted.
    """
    heartbeats = readings.where(has_sensor_and_event_time()).select(
        *SENSOR_KEYS, "event_time"
    )
    times = heartbeats.select("event_time").union(state.select("last_seen"))
    max_event_micros = times.agg(F.max(unix_micros("event_time"))).first()[0]
    watermark = add_seconds(
        timestamp_micros(lit(max_event_micros).cast("long")), -delay_s
    )
    is_silent = (
        seconds_between("last_seen", coalesce("resumed_at", watermark)) > silence_s
    )
    is_last = col("resumed_at").isNull()
    return (
        heartbeats.groupBy(
            *SENSOR_KEYS, period_number("event_time", silence_s).alias("period")
        )
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .unionByName(state, allowMissingColumns=True)
        .withColumn(
            "resumed_at",
            lead("first_seen").over(
                Window.partitionBy(*SENSOR_KEYS).orderBy("last_seen")
            ),
        )
        .withColumn("emit", is_silent & ~(is_last & col("reported").eqNullSafe(True)))
        .withColumns({"carry": is_last, "reported": is_silent})
    )


def step_smoothing(
    readings: DataFrame, state: DataFrame, half_life_s: float = HALF_LIFE_S
) -> DataFrame:
    """Apply time-based exponential smoothing to each sensor's temperature, emitting a minute once a later one begins.

    Smoothing is linear, so each minute aggregates independently to ``decay_factor * previous value + contribution``.
    The recurrence then runs sequentially over just one row per minute.
    """

    def compute_decay(start: Column | str, end: Column | str) -> Column:
        return F.pow(0.5, seconds_between(start, end) / half_life_s)

    minute_window = Window.partitionBy(*SENSOR_KEYS, "minute_start").orderBy(
        "event_time"
    )
    last_seen = F.max("event_time").over(
        minute_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weight = (
        1 - compute_decay(lag("event_time").over(minute_window), "event_time")
    ) * compute_decay("event_time", last_seen)
    minute_aggregates = (
        build_temperature_series(readings)
        .withColumn("minute_start", period_start("event_time", MINUTE))
        .withColumn("share", weight * col("temperature"))
        .groupBy(*SENSOR_KEYS, "minute_start")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            min_by("temperature", "event_time").alias("first_value"),
            F.sum("share").alias("later_shares"),
        )
    )
    initial_state = state.withColumn("first_seen", col("last_seen")).withColumnRenamed(
        "smoothed", "first_value"
    )
    sensor_window = Window.partitionBy(*SENSOR_KEYS).orderBy("last_seen")
    prev_time = lag("last_seen").over(sensor_window)
    next_minute = lead("minute_start").over(sensor_window)
    first_weight = (
        1 - coalesce(compute_decay(prev_time, "first_seen"), lit(0.0))
    ) * compute_decay("first_seen", "last_seen")
    recurrence_terms = minute_aggregates.unionByName(
        initial_state, allowMissingColumns=True
    ).select(
        *SENSOR_KEYS,
        unix_micros("last_seen").alias("last_seen"),
        coalesce(compute_decay(prev_time, "last_seen"), lit(0.0)).alias("kept"),
        (first_weight * col("first_value") + coalesce("later_shares", lit(0.0))).alias(
            "smoothed"
        ),
        coalesce(next_minute > col("minute_start"), lit(False)).alias("emit"),
        next_minute.isNull().alias("carry"),
    )
    return (
        recurrence_terms.sortWithinPartitions(*SENSOR_KEYS, "last_seen")
        .mapInPandas(_apply_smoothing_recurrence, recurrence_terms.schema)
        .withColumn("last_seen", timestamp_micros("last_seen"))
        .withColumn("minute_start", period_start("last_seen", MINUTE))
    )


def _apply_smoothing_recurrence(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Add the decayed previous value to each row. ``kept`` is 0 on a sensor's first row, which resets the recurrence."""
    value = 0.0
    for batch in batches:
        values = []
        for decay_factor, contribution in zip(
            batch["kept"].tolist(), batch["smoothed"].tolist()
        ):
            value = decay_factor * value + contribution
            values.append(value)
        yield batch.assign(smoothed=values)

"""Time series analysis of per-sensor temperatures.

Every operator reduces its input readings to one point per sensor and event time, then partitions the work by
time bucket. This avoids skew even when a single sensor sends a third of all readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from dewline.functions.numbers import TOLERANCE, sum_if
from dewline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    seconds_between,
    utc_date,
)
from dewline.operators.readings import TEMPERATURE_LIMIT, build_temperature_series
from dewline.scaling.runs import collapse_runs, with_neighbours
from dewline.scaling.stretches import build_greedy_segments
from dewline.schemas import SENSOR_KEYS

# Points more than this many seconds apart are not contiguous; nothing is inferred about the gap.
MAX_GAP_S = 60

_Z_SCORE_TOLERANCE = 1e-6


def find_excursions(
    readings: DataFrame, limit: float = TEMPERATURE_LIMIT, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return each contiguous run above the limit, with its ``peak`` and recovery time, if observed."""
    is_start, is_end = (
        coalesce(col(name) <= limit, lit(True))
        for name in ("previous_value", "next_value")
    )
    above_limit = (
        _get_points_with_neighbours(readings, max_gap_s)
        .filter(col("temperature") > limit)
        .withColumns(
            {
                "ended_at": col("event_time"),
                "points": lit(1),
                "peak": col("temperature"),
                "recovered_at": when(is_end, col("next_time")),
            }
        )
    )
    aggregations = {
        "ended_at": F.max,
        "points": F.sum,
        "peak": F.max,
        "recovered_at": F.max,
    }
    runs = collapse_runs(
        above_limit, SENSOR_KEYS, "event_time", is_start, is_end, aggregations
    )
    return runs.withColumnRenamed("event_time", "started_at")


def find_stuck_runs(
    readings: DataFrame, min_points: int = 10, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return each contiguous run of at least ``min_points`` points with exactly the same temperature."""
    if min_points < 2:
        raise ValueError("a run needs at least two points")
    is_start, is_end = (
        ~col(name).eqNullSafe(col("temperature"))
        for name in ("previous_value", "next_value")
    )
    repeated_points = (
        _get_points_with_neighbours(readings, max_gap_s)
        .filter(~(is_start & is_end))
        .withColumns({"ended_at": col("event_time"), "points": lit(1)})
    )
    aggregations = {"ended_at": F.max, "points": F.sum, "temperature": F.max}
    runs = collapse_runs(
        repeated_points, SENSOR_KEYS, "event_time", is_start, is_end, aggregations
    )
    return runs.filter(col("points") >= min_points).withColumnRenamed(
        "event_time", "started_at"
    )


def find_sudden_jumps(
    readings: DataFrame, threshold: float = 5.0, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return points more than ``threshold`` degrees from the previous one; ``spike`` flags an immediate reversal."""
    delta = col("temperature") - col("previous_value")
    next_delta = col("next_value") - col("temperature")
    is_spike = signum(delta) * next_delta < -(threshold + TOLERANCE)
    return (
        _get_points_with_neighbours(readings, max_gap_s)
        .filter(F.abs(delta) > threshold + TOLERANCE)
        .select(
            *SENSOR_KEYS,
            "event_time",
            "temperature",
            col("previous_value").alias("previous"),
            (delta / seconds_between("previous_time", "event_time")).alias(
                "per_second"
            ),
            coalesce(is_spike, lit(False)).alias("spike"),
        )
    )


def compute_time_in_range(
    readings: DataFrame, limit: float = TEMPERATURE_LIMIT, hold_s: int = MAX_GAP_S
) -> DataFrame:
    """Compute seconds covered, seconds at or below the limit, and the time-weighted mean per sensor and UTC day.

    Each temperature is forward-filled until the next point, for at most ``hold_s`` seconds.
    """
    day_micros = DAY * MICROS_PER_SECOND
    start = unix_micros("event_time")
    end = coalesce(unix_micros("next_time"), start + hold_s * MICROS_PER_SECOND)
    days = sequence(
        period_number("event_time", DAY), period_number(timestamp_micros(end - 1), DAY)
    )
    overlap_micros = least(end, (col("day") + 1) * day_micros) - greatest(
        start, col("day") * day_micros
    )
    return (
        _get_points_with_neighbours(readings, hold_s)
        .withColumn("day", explode(days))
        .withColumn("held", overlap_micros)
        .groupBy(
            *SENSOR_KEYS, date_from_unix_date(col("day").cast("int")).alias("event_day")
        )
        .agg(
            (F.sum("held") / MICROS_PER_SECOND).alias("covered_s"),
            (sum_if(col("temperature") <= limit, "held") / MICROS_PER_SECOND).alias(
                "in_range_s"
            ),
            (F.sum(col("held") * col("temperature")) / F.sum("held")).alias(
                "t_weighted"
            ),
        )
    )


def resample(readings: DataFrame, step_s: int = 30, max_gap_s: int = 120) -> DataFrame:
    """Resample each series at multiples of ``step_s``, linearly interpolating gaps of at most ``max_gap_s``."""
    step = step_s * MICROS_PER_SECOND
    event_micros = unix_micros("event_time")
    start = event_micros + pmod(-event_micros, step)
    end = coalesce(unix_micros("next_time") - 1, event_micros)
    is_interpolated = col("grid") != event_micros
    fraction = (col("grid") - event_micros) / micros_between("event_time", "next_time")
    interpolated_value = (
        col("temperature") + (col("next_value") - col("temperature")) * fraction
    )
    return (
        _get_points_with_neighbours(readings, max_gap_s)
        .withColumn(
            "grid",
            explode(when(start <= end, sequence(start, end, lit(step).cast("long")))),
        )
        .select(
            *SENSOR_KEYS,
            timestamp_micros("grid").alias("grid_time"),
            when(is_interpolated, interpolated_value)
            .otherwise(col("temperature"))
            .alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )


def find_rolling_anomalies(
    readings: DataFrame,
    lookback_s: int = 600,
    z_limit: float = 4.0,
    min_points: int = 10,
    min_stddev: float = 0.01,
) -> DataFrame:
    """Return points more than ``z_limit`` standard deviations from the sensor's mean over the prior ``lookback_s``."""
    return (
        _with_rolling_stats(build_temperature_series(readings), lookback_s)
        .filter(
            (col("history") >= min_points) & (col("spread") > min_stddev + TOLERANCE)
        )
        .withColumn(
            "z_score", try_divide(col("temperature") - col("baseline"), "spread")
        )
        .filter(F.abs("z_score") > z_limit + _Z_SCORE_TOLERANCE)
    )


def compress(readings: DataFrame, max_error: float = 1.0) -> DataFrame:
    """Downsample each series so that linear interpolation reconstructs it to within ``max_error``.

    Each UTC day is split into the fewest segments with a temperature range of at most ``max_error``, and only
    the segment endpoints are kept.
    """
    points = build_temperature_series(readings).withColumn(
        "day", utc_date("event_time")
    )
    max_range = max_error + TOLERANCE / 2
    segments = build_greedy_segments(
        points, [*SENSOR_KEYS, "day"], "event_time", col("temperature"), max_range
    )
    endpoints = (
        struct(
            col(f"{prefix}_time").alias("event_time"),
            col(f"{prefix}_value").alias("temperature"),
        )
        for prefix in ("first", "last")
    )
    return segments.select(*SENSOR_KEYS, inline(array_distinct(array(*endpoints))))


def _get_points_with_neighbours(readings: DataFrame, max_gap_s: int) -> DataFrame:
    return with_neighbours(
        build_temperature_series(readings),
        SENSOR_KEYS,
        "event_time",
        "temperature",
        max_gap_s,
    )


def _with_rolling_stats(points: DataFrame, lookback_s: int) -> DataFrame:
    """Add the count (``history``), mean (``baseline``) and sample standard deviation (``spread``) of prior points.

    A sliding frame would re-aggregate the lookback window for every point. With time split into blocks of
    ``lookback_s``, each window is the tail of one block plus the head of the next, and both are running aggregates.
    """
    block_id = period_number("event_time", lookback_s)
    replicated = points.select(
        "*",
        pmod(unix_micros("event_time"), lookback_s * MICROS_PER_SECOND).alias("phase"),
        posexplode(array(block_id, block_id + 1)).alias("lent", "block"),
    )
    block_window = Window.partitionBy(*SENSOR_KEYS, "block")
    head_frame = block_window.orderBy("phase").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tail_frame = block_window.orderBy(desc("phase"), desc("lent")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_original = col("lent") == 0
    partial_stats = {}
    for part, in_part, frame in (
        ("head", is_original, head_frame),
        ("tail", ~is_original, tail_frame),
    ):
        value = when(in_part, col("temperature"))
        partial_stats[f"{part}_n"] = count(value).over(frame)
        partial_stats[f"{part}_mean"] = coalesce(avg(value).over(frame), lit(0.0))
        partial_stats[f"{part}_variance"] = coalesce(
            var_pop(value).over(frame), lit(0.0)
        )

    head_n, head_mean, head_variance, tail_n, tail_mean, tail_variance = map(
        col, partial_stats
    )
    n = head_n + tail_n
    between_sum_squares = try_divide((head_mean - tail_mean) ** 2 * head_n * tail_n, n)
    total_sum_squares = (
        head_n * head_variance + tail_n * tail_variance + between_sum_squares
    )
    return (
        replicated.withColumns(partial_stats)
        .filter(is_original)
        .select(
            *points.columns,
            n.alias("history"),
            try_divide(head_n * head_mean + tail_n * tail_mean, n).alias("baseline"),
            sqrt(try_divide(total_sum_squares, n - 1)).alias("spread"),
        )
    )

"""Lag/lead, run detection and interval merging for long ordered series, parallelised by time bucket.

Rows are sorted only within a key's bucket. Cross-bucket results are resolved on at most two rows per bucket, so
that work scales with a key's time range rather than its row count. To avoid a second branch in the query plan,
``_lane`` serves as a secondary partition key: it is the bucket for resolved rows and null for boundary rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    sequence,
    when,
)

from dewline.functions.times import MINUTE, add_seconds, period_number, seconds_between

BUCKET_COLUMN = "_slice"

# At one point per millisecond, a bucket of one series holds at most 600,000 rows.
BUCKET_SECONDS = 10 * MINUTE

# An aggregate that can be applied to its own partial results, such as ``sum`` or ``max``.
Aggregator = Callable[[str], Column]


def with_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap_s: int,
) -> DataFrame:
    """Add ``previous_time``, ``previous_value``, ``next_time``, ``next_value`` and the point's time bucket.

    A neighbour more than ``max_gap_s`` away is null. Timestamps must be unique within a key. Points near a
    bucket boundary are replicated to the adjacent bucket, so no second pass is needed.
    """
    bucket_s = max(BUCKET_SECONDS, max_gap_s)
    first_bucket, last_bucket = (
        period_number(add_seconds(time_col, shift), bucket_s)
        for shift in (-max_gap_s, max_gap_s)
    )
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(time_col)
    neighbours, masked_neighbours = {}, {}
    for prefix, offset_fn in (("previous", lag), ("next", lead)):
        is_within_gap = F.abs(seconds_between(time_col, f"{prefix}_time")) <= max_gap_s
        for name, column in (
            (f"{prefix}_time", time_col),
            (f"{prefix}_value", value_col),
        ):
            neighbours[name] = offset_fn(column).over(bucket_window)
            masked_neighbours[name] = when(is_within_gap, col(name))
    return (
        points.withColumn(BUCKET_COLUMN, explode(sequence(first_bucket, last_bucket)))
        .withColumns(neighbours)
        .filter(col(BUCKET_COLUMN) == period_number(time_col, bucket_s))
        .withColumns(masked_neighbours)
    )


def with_adjacent(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``previous_value`` and ``next_value`` from the key's adjacent rows, regardless of the time gap.

    Timestamps must be unique within a key, and values must not be null.
    """
    bucket_window, boundary_window = (
        Window.partitionBy(*keys, column).orderBy(time_col)
        for column in (BUCKET_COLUMN, "_lane")
    )
    offset_exprs = {"previous_value": lag(value_col), "next_value": lead(value_col)}
    is_resolved = col("previous_value").isNotNull() & col("next_value").isNotNull()
    return (
        df.withColumn(BUCKET_COLUMN, period_number(time_col, BUCKET_SECONDS))
        .withColumns(
            {name: expr.over(bucket_window) for name, expr in offset_exprs.items()}
        )
        .withColumn("_lane", when(is_resolved, col(BUCKET_COLUMN)))
        .withColumns(
            {
                name: coalesce(name, expr.over(boundary_window))
                for name, expr in offset_exprs.items()
            }
        )
        .drop(BUCKET_COLUMN, "_lane")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    is_start: Column,
    is_end: Column,
    measures: Mapping[str, Aggregator],
) -> DataFrame:
    """Aggregate each run into one row with the keys, its first ``order_col`` value and the measures.

    A run extends from an ``is_start`` row up to the next one; rows before the first run are dropped.
    ``is_end`` may be true only on a run's last row, and lets a run within one bucket skip the cross-bucket merge.
    The input needs a bucket column that increases with ``order_col``.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    bucket_window = (
        Window.partitionBy(*keys, BUCKET_COLUMN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_runs = (
        df.withColumns(
            {
                "_run": F.max(when(is_start, col(order_col))).over(bucket_window),
                "_ends": is_end,
            }
        )
        .groupBy(*keys, BUCKET_COLUMN, "_run")
        .agg(bool_or("_ends").alias("_ends"), *agg_exprs)
    )
    # Complete runs stay partitioned by bucket. Only partial runs at bucket boundaries share the key's null partition.
    merge_partition = when(col("_run").isNotNull() & col("_ends"), col(BUCKET_COLUMN))
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(
        BUCKET_COLUMN, col("_run").asc_nulls_first()
    )
    return (
        partial_runs.withColumn("_lane", merge_partition)
        .withColumn(order_col, F.max("_run").over(boundary_window))
        .filter(col(order_col).isNotNull())
        .groupBy(*keys, "_lane", order_col)
        .agg(*agg_exprs)
        .drop("_lane")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    measures: Mapping[str, Aggregator],
    bucket_s: int,
) -> DataFrame:
    """Merge each key's overlapping or adjacent time intervals, first within buckets and then across them."""

    def merge(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col)
        previous_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_start = when(
            previous_max_end.isNull() | (col(start_col) > previous_max_end),
            col(start_col),
        )
        return (
            df.withColumn("_opening", merged_start)
            .withColumn(start_col, F.max("_opening").over(window))
            .groupBy(*partition_cols, start_col)
            .agg(
                F.max(end_col).alias(end_col),
                *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
            )
        )

    return merge(
        merge(
            intervals.withColumn(BUCKET_COLUMN, period_number(start_col, bucket_s)),
            [*keys, BUCKET_COLUMN],
        ),
        keys,
    )

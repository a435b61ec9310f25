"""Greedy left-to-right segmentation of ordered series, with a limit on each segment's value range.

Each boundary depends on all earlier segments, but the exact result can still be computed in parallel:

1. Each time bucket finds the few candidate splits at which an incoming segment could end and, for each one,
   the segment that would then be open at the end of the bucket.
2. A sequential scan over these transitions, one row per bucket, selects the one that applies.
3. Each bucket is segmented independently from its selected split.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructType

from dewline.functions.times import period_number
from dewline.scaling.runs import BUCKET_COLUMN, BUCKET_SECONDS

# A candidate split index, the bucket's min and max up to it, and the segment then left open at the bucket's end.
_TRANSITION_TYPE = pa.struct(
    {
        "cut": pa.int32(),
        "low": pa.float64(),
        "high": pa.float64(),
        "open_since": pa.int64(),
        "open_low": pa.float64(),
        "open_high": pa.float64(),
    }
)
_NO_SPLIT = -1


def build_greedy_segments(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    max_range: float,
    bucket_s: int = BUCKET_SECONDS,
) -> DataFrame:
    """Return one row per segment: the keys, ``first_time, first_value, last_time, last_value`` and ``points``.

    Timestamps must be unique within a key, and values must be finite. Keys may be null.
    """
    point = struct(
        unix_micros(time_col).alias("time"), value.cast("double").alias("value")
    )
    buckets = points.groupBy(
        struct(*keys).alias("_series"),
        coalesce(period_number(time_col, bucket_s), lit(0)).alias(BUCKET_COLUMN),
    ).agg(sort_array(collect_list(point)).alias("_points"))
    partial_segments = _split_buckets(
        buckets.join(
            _find_first_splits(buckets, max_range), ["_series", BUCKET_COLUMN]
        ),
        max_range,
    )
    segments = partial_segments.groupBy("_series", "_since").agg(
        min_by("_first.value", "_first.time").alias("first_value"),
        timestamp_micros(F.max("_last.time")).alias("last_time"),
        max_by("_last.value", "_last.time").alias("last_value"),
        F.sum("_size").alias("points"),
    )
    first_time = timestamp_micros("_since").alias("first_time")
    return segments.select(
        "_series.*", first_time, "first_value", "last_time", "last_value", "points"
    )


def _find_first_splits(buckets: DataFrame, max_range: float) -> DataFrame:
    """Find each bucket's first split index and the start time of its incoming segment."""

    @arrow_udf(from_arrow_type(pa.list_(_TRANSITION_TYPE)))
    def transitions_udf(times: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_transitions(*points, max_range)
                for points in zip(_iter_lists(times), _iter_lists(values))
            ],
            pa.list_(_TRANSITION_TYPE),
        )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_start, low, high = 0, -math.inf, math.inf
        for batch in batches:
            splits, incoming_starts = [], []
            for is_first_bucket, transitions in zip(
                batch["opens_series"].to_pylist(), batch["cases"].to_pylist()
            ):
                incoming_starts.append(segment_start)
                for transition in transitions:
                    low = min(low, transition["low"])
                    high = max(high, transition["high"])
                    if is_first_bucket or high - low > max_range:
                        splits.append(transition["cut"])
                        segment_start = transition["open_since"]
                        low = transition["open_low"]
                        high = transition["open_high"]
                        break
                else:
                    splits.append(_NO_SPLIT)
            yield pa.record_batch(
                [batch["_series"], batch[BUCKET_COLUMN], splits, incoming_starts],
                names=output_schema.names,
            )

    output_schema = StructType(
        [buckets.schema["_series"], buckets.schema[BUCKET_COLUMN]]
    )
    output_schema.add("_first_cut", LongType()).add("_incoming_since", LongType())
    is_first_bucket = (
        row_number().over(Window.partitionBy("_series").orderBy(BUCKET_COLUMN)) == 1
    )
    return (
        buckets.select(
            "_series",
            BUCKET_COLUMN,
            transitions_udf("_points.time", "_points.value").alias("cases"),
        )
        .withColumn("opens_series", is_first_bucket)
        .sortWithinPartitions("_series", BUCKET_COLUMN)
        .mapInArrow(select_splits, output_schema)
    )


def _split_buckets(buckets: DataFrame, max_range: float) -> DataFrame:
    """Split buckets into partial segments, returning one row per segment and bucket."""

    @arrow_udf("array<int>")
    def boundaries_udf(values: pa.Array, first_splits: pa.Array) -> pa.Array:
        indices = [
            _find_segment_boundaries(bucket, split, max_range)
            for bucket, split in zip(_iter_lists(values), first_splits.to_pylist())
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    points = col("_points")
    boundaries = col("_edges")

    def build_partial_segment(start: Column, index: Column) -> Column:
        end = boundaries[index + 1]
        is_incoming = (start == 0) & (col("_first_cut") != 0)
        return struct(
            when(is_incoming, col("_incoming_since"))
            .otherwise(points[start]["time"])
            .alias("_since"),
            points[start].alias("_first"),
            points[end - 1].alias("_last"),
            (end - start).alias("_size"),
        )

    partial_segments = transform(
        F.slice(boundaries, 1, size(boundaries) - 1), build_partial_segment
    )
    return buckets.withColumn(
        "_edges", boundaries_udf("_points.value", "_first_cut")
    ).select("_series", inline(partial_segments))


def _iter_lists(column: pa.Array) -> Iterator[list]:
    return (numbers.tolist() for numbers in column.to_numpy(zero_copy_only=False))


def _build_transitions(
    times: list[int], values: list[float], max_range: float
) -> list[tuple]:
    """Build a transition for each candidate split in a bucket.

    An incoming segment can end only at a new running min or max, and no later than a segment starting at index 0.
    """
    ends = _find_segment_ends(values, max_range)
    open_segments: list[tuple] = [()] * len(values)
    low, high = math.inf, -math.inf
    for start in reversed(range(len(values))):
        if ends[start] < len(values):
            open_segments[start] = open_segments[ends[start]]
        else:
            low = min(low, values[start])
            high = max(high, values[start])
            open_segments[start] = times[start], low, high

    transitions = []
    low, high = math.inf, -math.inf
    for split, value in enumerate(values[: ends[0] + 1]):
        if not low <= value <= high:
            low, high = min(low, value), max(high, value)
            transitions.append((split, low, high, *open_segments[split]))
    return transitions


def _find_segment_ends(values: list[float], max_range: float) -> list[int]:
    """Return the exclusive end index of the segment starting at each index."""
    ends: list[int] = []
    min_queue: deque[int] = deque()
    max_queue: deque[int] = deque()
    for index, value in enumerate(values):
        while min_queue and values[min_queue[-1]] >= value:
            min_queue.pop()
        while max_queue and values[max_queue[-1]] <= value:
            max_queue.pop()
        min_queue.append(index)
        max_queue.append(index)
        while values[max_queue[0]] - values[min_queue[0]] > max_range:
            oldest_queue = min_queue if min_queue[0] < max_queue[0] else max_queue
            ends += [index] * (oldest_queue.popleft() + 1 - len(ends))
    return ends + [len(values)] * (len(values) - len(ends))


def _find_segment_boundaries(
    values: list[float], first_split: int, max_range: float
) -> list[int]:
    """Return the start indices of a bucket's partial segments, followed by the bucket's length."""
    if first_split == _NO_SPLIT:
        return [0, len(values)]
    starts = sorted({0, first_split})
    low = high = values[first_split]
    for index, value in enumerate(values[first_split:], first_split):
        low, high = min(low, value), max(high, value)
        if high - low > max_range:
            starts.append(index)
            low = high = value
    return [*starts, len(values)]

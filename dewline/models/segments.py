"""Piecewise-constant temperature segmentation using optimal partitioning (Jackson et al., 2005)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    zip_with,
)

from dewline.functions.times import DAY, period_number
from dewline.operators.readings import compute_minute_means
from dewline.schemas import SENSOR_KEYS


def detect_level_segments(readings: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Segment the minute means per sensor and UTC day, minimising squared error plus ``penalty`` per segment.

    A sensor has at most 1,440 means per day at any reporting rate, so each day fits in one row and is solved exactly.
    """

    @pandas_udf("starts array<int>, lengths array<int>")
    def find_segments(daily_series: pd.Series) -> pd.DataFrame:
        bounds = {}
        for _, group in daily_series.groupby(daily_series.map(len)):
            bounds.update(
                zip(
                    group.index,
                    map(
                        _backtrack_boundaries,
                        _compute_backpointers(np.stack(group), penalty),
                    ),
                )
            )
        rows = [
            (bounds[index][:-1], np.diff(bounds[index]).tolist())
            for index in daily_series.index
        ]
        return pd.DataFrame(rows, columns=["starts", "lengths"])

    segments = zip_with(
        "cuts.starts",
        "cuts.lengths",
        lambda start, length: F.slice("means", start + 1, length),
    )
    segment = col("segment")
    return (
        compute_minute_means(readings)
        .groupBy(*SENSOR_KEYS, period_number("minute_start", DAY).alias("day"))
        .agg(sort_array(collect_list(struct("minute_start", "t_avg"))).alias("means"))
        .withColumn("cuts", find_segments("means.t_avg"))
        .withColumn("segment", explode(segments))
        .select(
            *SENSOR_KEYS,
            element_at(segment, 1)["minute_start"].alias("first_minute"),
            element_at(segment, -1)["minute_start"].alias("last_minute"),
            size(segment).cast("long").alias("minutes"),
            (
                aggregate(segment["t_avg"], lit(0.0), lambda acc, x: acc + x)
                / size(segment)
            ).alias("t_level"),
        )
    )


def _compute_backpointers(daily_series: np.ndarray, penalty: float) -> np.ndarray:
    """Return the start index of the optimal last segment for every prefix of each equal-length daily series."""
    centred = np.pad(
        daily_series - daily_series.mean(axis=1, keepdims=True), ((0, 0), (1, 0))
    )
    prefix_sums = centred.cumsum(axis=1)
    min_costs = np.zeros(prefix_sums.shape)
    last_starts = np.zeros(prefix_sums.shape, dtype=int)
    for end in range(1, prefix_sums.shape[1]):
        # The sum of squared minute means is the same for every segmentation, so it is omitted from the cost.
        costs = min_costs[:, :end] - (
            prefix_sums[:, [end]] - prefix_sums[:, :end]
        ) ** 2 / np.arange(end, 0, -1)
        last_starts[:, end] = costs.argmin(axis=1)
        min_costs[:, end] = costs.min(axis=1) + penalty
    return last_starts


def _backtrack_boundaries(last_starts: np.ndarray) -> list[int]:
    """Return the start index of each segment in a daily series, followed by the series length."""
    bounds = [len(last_starts) - 1]
    while bounds[-1] > 0:
        bounds.append(int(last_starts[bounds[-1]]))
    return bounds[::-1]

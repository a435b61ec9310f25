"""Exact ranks and percentiles without sorting a whole group in one task.

Rows are first aggregated into value counts. A group's distinct values are then split into fixed-width ranges, and
each range into 65,536 bins, which also spreads tightly clustered full-precision values. Cumulative sums run at
three levels: over the range totals, over the bins of each range, and over the values in each bin.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from dewline.sources.workspace import materialize

# Maps a group size to a 1-based position in ascending order.
Rank = Callable[[Column], Column]

_BIN_BITS = 16


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for a nearest-rank percentile: ``max(ceil(percent * n / 100), 1)``."""
    return lambda size: greatest(
        call_function("div", size * percent + 99, lit(100)), lit(1)
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], range_width: float
) -> DataFrame:
    """Add the group's ``total`` and the count of ``smaller`` values to distinct ``(keys, value, count)`` rows."""
    binned = _assign_bins(materialize(counts), keys, range_width)
    return _accumulate_within_bins(binned, _compute_bin_totals(binned))


def get_values_at_ranks(
    values: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Rank],
    range_width: float,
) -> DataFrame:
    """Return the ``total`` count and the value at each named rank for each group of ``(keys, value)`` rows.

    Only bins that contain a requested rank are sorted. Values must not be null.
    """

    def contains_rank(rank: Rank, offset_col: str, count_col: str) -> Column:
        return rank(col("total")).between(
            col(offset_col) + 1, col(offset_col) + col(count_col)
        )

    binned = _assign_bins(values.groupBy(*keys, "value").count(), keys, range_width)
    is_target_bin = reduce(
        or_, (contains_rank(rank, "_before_bin", "_in_bin") for rank in ranks.values())
    )
    cumulative_counts = _accumulate_within_bins(
        binned, _compute_bin_totals(binned).filter(is_target_bin)
    )
    agg_exprs = (
        F.max(when(contains_rank(rank, "smaller", "count"), col("value"))).alias(name)
        for name, rank in ranks.items()
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("total").alias("total"), *agg_exprs
    )


def compute_medians(
    values: DataFrame, keys: Sequence[str], range_width: float
) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values when the count is even."""
    middle_ranks = {
        "_lower": percentile_rank(50),
        "_upper": lambda size: shiftright(size, 1) + 1,
    }
    middle_values = get_values_at_ranks(values, keys, middle_ranks, range_width)
    return middle_values.select(
        *keys, (col("_lower") / 2 + col("_upper") / 2).alias("median")
    )


def with_median(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str, count_col: str
) -> DataFrame:
    """Add the exact median and row count of each row's group. Intended for groups already bounded by time.

    Unlike the ``median`` aggregate, which holds a group in memory, this sorts and can spill to disk.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "_place": F.row_number().over(ordered_window),
            count_col: count("*").over(full_window),
        }
    )
    is_middle = F.abs(col("_place") - (col(count_col) + 1) / 2) < 1
    return ranked.withColumn(
        median_col, avg(when(is_middle, col(value_col))).over(full_window)
    ).drop("_place")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Spark pushes a limit of up to 1,000 down to each task before the shuffle, so a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _assign_bins(
    counts: DataFrame, keys: Sequence[str], range_width: float
) -> DataFrame:
    # Non-nullable join keys avoid inferred null filters, so both sides of the join share one scan.
    bin_index = coalesce(floor(col("value") / range_width * 2**_BIN_BITS), lit(0))
    return counts.select(
        struct(*keys).alias("_group"), bin_index.alias("_bin"), "value", "count"
    )


def _compute_bin_totals(binned: DataFrame) -> DataFrame:
    bins = binned.groupBy("_group", "_bin").agg(F.sum("count").alias("_in_bin"))
    bins = bins.withColumn("_range", shiftright("_bin", _BIN_BITS))
    ordered_window = Window.partitionBy("_group").orderBy("_range")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = (
        bins.groupBy("_group", "_range")
        .agg(F.sum("_in_bin").alias("_size"))
        .withColumns(
            {
                "_before_range": F.sum("_size").over(ordered_window) - col("_size"),
                "total": F.sum("_size").over(full_window),
            }
        )
    )
    running_total = F.sum("_in_bin").over(
        Window.partitionBy("_group", "_range").orderBy("_bin")
    )
    bin_offset = col("_before_range") + running_total - col("_in_bin")
    return bins.join(ranges, ["_group", "_range"]).withColumn("_before_bin", bin_offset)


def _accumulate_within_bins(binned: DataFrame, bin_totals: DataFrame) -> DataFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("_group", "_bin").orderBy("value")
    )
    smaller_count = (col("_before_bin") + running_total - col("count")).alias("smaller")
    return binned.join(bin_totals, ["_group", "_bin"]).select(
        "_group.*", "value", "count", "total", smaller_count
    )

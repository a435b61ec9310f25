"""Iterative processing of groups with skewed sizes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dewline.scaling.joins import join_lookup
from dewline.sources.workspace import materialize

SMALL_GROUP_ROWS = 50_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small_fn: Transform,
    large_fn: Transform,
    max_small_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Apply ``small_fn`` to groups of at most ``max_small_rows`` rows and ``large_fn`` to the rest.

    Small groups are repartitioned by key, so repeated passes over them need no further shuffle. Large groups
    are not, so they are never concentrated in a single task.
    """
    df = materialize(df)
    large_groups = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_small_rows)
    )
    if large_groups.isEmpty():
        return small_fn(_repartition_by_keys(df, keys))
    with_sizes = join_lookup(df, large_groups, keys, "left")
    is_small = col("_rows").isNull()
    small_result = small_fn(
        _repartition_by_keys(with_sizes.filter(is_small).drop("_rows"), keys)
    )
    return small_result.unionByName(
        large_fn(with_sizes.filter(~is_small).drop("_rows"))
    )


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key with an explicit partition count.

    Otherwise AQE would coalesce partitions by size, ignoring the cost of making many passes over them.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

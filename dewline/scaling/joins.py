"""Lookup and as-of joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from dewline.functions.times import period_number
from dewline.scaling.runs import BUCKET_COLUMN, BUCKET_SECONDS
from dewline.sources.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 2_000_000

# Only the most frequent keys are salted; any other key holds less than 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
_FIELD_BYTES = 16


class Lookup:
    """A lookup table that is eagerly materialized and sized for later joins.

    It must have few rows per key and no array or map columns. A small table is broadcast to avoid shuffling
    the facts. Otherwise hot keys are salted in proportion to their number of fact rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> None:
        self._rows = materialize(rows)
        self._keys = list(keys)
        self._is_small = _estimate_size_bytes(self._rows) <= broadcast_bytes

    def join(
        self, facts: DataFrame, how: str = "inner", rows_per_task: int = ROWS_PER_TASK
    ) -> DataFrame:
        """Join ``facts`` to this table with an inner or left join."""
        if self._is_small:
            return facts.join(broadcast(self._rows), self._keys, how)
        return _salted_join(facts, self._rows, self._keys, how, rows_per_task)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a single-use :class:`Lookup`."""
    return Lookup(lookup, keys).join(facts, how)


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    valid_from: str,
    version_filter: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each event with a non-null key and time to the rows of its key's latest version at or before that time.

    Unmatched events are dropped, or get nulls if ``how`` is ``"left"``. Versions are expanded to the time buckets
    in which they are valid and events occur, so an event is compared only with the versions in its own bucket, and
    a hot key is spread across buckets. Rows that fail ``version_filter`` are not joined, but their version still
    supersedes the previous one.
    """
    bucketed = events.filter(col(event_time).isNotNull()).withColumn(
        BUCKET_COLUMN, period_number(event_time, BUCKET_SECONDS)
    )
    intervals = _build_intervals_per_bucket(
        bucketed.select(key, BUCKET_COLUMN),
        versions.select(key, valid_from),
        key,
        valid_from,
    )
    lookup = intervals.join(
        versions if version_filter is None else versions.filter(version_filter),
        [key, valid_from],
        how,
    )
    time = col(event_time)
    start = col(valid_from)
    end = col("_until")
    in_interval = (start.isNull() | (time >= start)) & (end.isNull() | (time < end))
    return (
        join_lookup(bucketed, lookup, [key, BUCKET_COLUMN])
        .filter(in_interval)
        .drop(BUCKET_COLUMN, "_until")
    )


def _build_intervals_per_bucket(
    event_buckets: DataFrame, versions: DataFrame, key: str, valid_from: str
) -> DataFrame:
    """Build version validity intervals for each bucket that has events.

    A bucket gets the version in effect at its start and those that begin within it. ``_until`` is the start of
    the next version in the bucket.
    """
    bucketed_versions = versions.withColumn(
        BUCKET_COLUMN, period_number(valid_from, BUCKET_SECONDS)
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        bucketed_versions.unionByName(event_buckets, allowMissingColumns=True)
        .groupBy(key, BUCKET_COLUMN)
        .agg(
            F.max(valid_from).alias("_newest"),
            bool_or(col(valid_from).isNull()).alias("_used"),
        )
        .select(
            key,
            BUCKET_COLUMN,
            F.max("_newest").over(preceding_window).alias(valid_from),
            "_used",
        )
        .filter("_used")
    )
    bucket_window = Window.partitionBy(key, BUCKET_COLUMN).orderBy(
        col(valid_from).asc_nulls_first()
    )
    return (
        initial_versions.unionByName(
            bucketed_versions.distinct(), allowMissingColumns=True
        )
        .withColumns(
            {
                "_until": lead(valid_from).over(bucket_window),
                "_used": first("_used").over(bucket_window),
            }
        )
        .filter("_used")
        .drop("_used")
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    def estimate_bytes(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return sum(
                (
                    estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                lit(0),
            )
        if isinstance(data_type, StringType | BinaryType):
            return coalesce(octet_length(value), lit(0)) + _FIELD_BYTES
        return lit(_FIELD_BYTES)

    return rows.agg(F.sum(estimate_bytes(struct("*"), rows.schema))).first()[0] or 0


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, rows_per_task: int
) -> DataFrame:
    salt_counts = facts.groupBy(keys).agg(
        ceil(count("*") / rows_per_task).alias("_salts")
    )
    hot_keys = broadcast(
        materialize(
            salt_counts.filter("_salts > 1")
            .orderBy(desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Hashing the partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *facts.columns)
    salted = (
        facts.withColumn("_salt", row_hash)
        .join(hot_keys, keys, "left")
        .withColumn("_salt", pmod("_salt", num_salts))
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )

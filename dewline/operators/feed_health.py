"""Health checks on stored broker records: offset gaps, traffic bursts, schema drift and invalid messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lag,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType

from dewline.functions.payloads import payload_text, explode_json_keys
from dewline.functions.times import period_start
from dewline.operators.lateness import TRIGGER_INTERVAL_S
from dewline.schemas import READING_MESSAGE_SCHEMA

# Offsets are unique within a partition, so a block holds at most 2 ** BLOCK_BITS of them.
BLOCK_BITS = 16


def find_offset_gaps(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find the offset ranges missing between stored records, per ``feed``, topic and partition.

    Offsets are bucketed into blocks that are checked independently. To find gaps between blocks, each
    partition's task only processes the first and last offset of each block.
    """
    partition_keys = ["feed", "topic", "partition_no"]
    offsets = col("offsets")
    lower = col("lower")
    higher = col("higher")
    blocks = records.groupBy(
        *partition_keys, shiftright("offset_no", block_bits).alias("block")
    ).agg(sort_array(collect_list("offset_no")).alias("offsets"))
    adjacent_offsets = arrays_zip(
        offsets.alias("lower"), F.slice(offsets, 2, size(offsets)).alias("higher")
    )
    within_block_pairs = blocks.select(*partition_keys, inline(adjacent_offsets))
    bounds = blocks.select(
        *partition_keys,
        array_min(offsets).alias("higher"),
        array_max(offsets).alias("last"),
    )
    cross_block_pairs = bounds.withColumn(
        "lower", lag("last").over(Window.partitionBy(partition_keys).orderBy(higher))
    )
    return (
        within_block_pairs.unionByName(cross_block_pairs.drop("last"))
        .filter(higher - lower > 1)
        .select(
            *partition_keys,
            (lower + 1).alias("first_missing"),
            (higher - 1).alias("last_missing"),
            (higher - lower - 1).alias("missing"),
        )
    )


def compute_peak_rates(
    records: DataFrame, trigger_s: int = TRIGGER_INTERVAL_S
) -> DataFrame:
    """Return each topic's busiest trigger interval (earliest on ties) and its largest partition's share of records."""
    topic_keys = ["feed", "topic"]
    intervals = (
        records.groupBy(
            *topic_keys,
            period_start("arrived_at", trigger_s).alias("peak_at"),
            "partition_no",
        )
        .count()
        .groupBy(*topic_keys, "peak_at")
        .agg(
            F.sum("count").alias("peak_records"),
            (F.max("count") / F.sum("count")).alias("top_partition_share"),
        )
    )
    sort_key = struct("peak_records", -unix_seconds("peak_at"))
    peak = max_by(
        struct("peak_at", "peak_records", "top_partition_share"), sort_key
    ).alias("peak")
    topic_stats = intervals.groupBy(topic_keys).agg(
        F.sum("peak_records").alias("records"), peak
    )
    return topic_stats.select(*topic_keys, "records", "peak.*")


def profile_payload_fields(sensor_records: DataFrame) -> DataFrame:
    """Profile top-level payload keys by site and JSON type: count, first and last seen, and whether ``expected``."""
    expected_fields = [
        struct(
            lit(field.name).alias("field"),
            lit("string" if isinstance(field.dataType, StringType) else "number").alias(
                "json_type"
            ),
        )
        for field in READING_MESSAGE_SCHEMA
    ]
    return (
        explode_json_keys(sensor_records, payload_text(col("payload")))
        .groupBy("site", "field", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("expected", struct("field", "json_type").isin(expected_fields))
    )


def reading_status() -> Column:
    """Return the reason a decoded reading is invalid (``broken``, ``no_time``, ``no_values``), or ``ok``."""
    return (
        when(col("broken"), "broken")
        .when(col("event_time").isNull(), "no_time")
        .when(col("temperature").isNull() & col("humidity").isNull(), "no_values")
        .otherwise("ok")
    )

"""Synthetic sensor readings for testing rules or load-testing a deployment before real data is available."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from dewline.functions.times import MICROS_PER_SECOND
from dewline.schemas import SENSOR_KEYS

# Inclusive ranges for synthetic sensor IDs, temperatures (Celsius) and humidities (%).
SENSOR_ID_RANGE = (1000, 9999)
TEMPERATURE_RANGE = (25, 45)
HUMIDITY_RANGE = (15, 85)

READING_INTERVAL_S = 2.0

_TICKS_PER_CHUNK = 10_000


def generate_sensors(
    spark: SparkSession,
    sites: list[str],
    per_site: int,
    first_id: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate ``per_site`` sensors for each site, with consecutive IDs starting at ``first_id`` or a random ID."""
    min_id, max_id = SENSOR_ID_RANGE
    num_starts = max(max_id - min_id + 2 - per_site, 1)
    start_id = (
        min_id + pmod(xxhash64("site", lit(seed)), num_starts)
        if first_id is None
        else lit(first_id)
    )
    offsets_df = spark.range(per_site).withColumn("site", explode(lit(sites)))
    return offsets_df.select("site", (start_id + col("id")).alias("sensor_id"))


def generate_readings(
    sensors: DataFrame,
    start: datetime,
    count: int,
    interval_s: float = READING_INTERVAL_S,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` readings per sensor, with uniformly distributed values to two decimal places.

    Values are derived from a hash of the sensor key and tick, so they are deterministic across task retries.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    chunks = sensors.select(
        *SENSOR_KEYS,
        explode(
            sequence(lit(0).cast("long"), lit(count - 1), lit(_TICKS_PER_CHUNK))
        ).alias("first"),
    )
    last_tick = least(col("first") + _TICKS_PER_CHUNK, lit(count)) - 1
    num_partitions = sensors.sparkSession.sparkContext.defaultParallelism
    ticks = chunks.repartition(num_partitions, *SENSOR_KEYS, "first").withColumn(
        "tick", explode(sequence("first", last_tick))
    )
    event_time = unix_micros(lit(start)) + col("tick") * round(
        interval_s * MICROS_PER_SECOND
    )
    return ticks.select(
        *SENSOR_KEYS,
        timestamp_micros(event_time).alias("event_time"),
        _uniform_metric("temperature", TEMPERATURE_RANGE, seed),
        _uniform_metric("humidity", HUMIDITY_RANGE, seed),
    )


def _uniform_metric(metric: str, value_range: tuple[int, int], seed: int) -> Column:
    low, high = (100 * bound for bound in value_range)
    row_hash = xxhash64(*SENSOR_KEYS, "tick", lit(metric), lit(seed))
    return ((low + pmod(row_hash, high - low + 1)) / 100).alias(metric)

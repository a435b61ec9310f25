"""Hourly and daily statistics per sensor, updated incrementally with each load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from dewline.functions.times import DAY, HOUR, period_start, utc_date
from dewline.operators.readings import unpivot_finite_metrics, has_sensor_and_event_time
from dewline.schemas import SENSOR_KEYS
from dewline.sources.outputs import LoadId, VersionedTable

GRAINS = {"hour": HOUR, "day": DAY}

_ROLLUP_KEYS = (*SENSOR_KEYS, "metric", "grain", "period_start")
_SCHEMA = (
    "site STRING, sensor_id BIGINT, metric STRING, grain STRING, period_start TIMESTAMP, n BIGINT, "
    "min_value DOUBLE, max_value DOUBLE, total DOUBLE, event_day DATE"
)


class Rollups:
    """Stores count, min, max and sum, so late readings can be merged without rereading earlier ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA, partition_by=["event_day"])

    def add(self, readings: DataFrame, load_id: LoadId) -> None:
        """Merge in readings, rewriting only the affected day partitions. An already processed load is skipped."""
        self._table.merge(
            _compute_partial_aggregates(readings), _merge_aggregates, load_id
        )

    def read(self) -> DataFrame:
        """Return the count, minimum, maximum and mean per sensor, metric, grain and period."""
        mean = (col("total") / col("n")).alias("mean_value")
        return self._table.read().select(
            *_ROLLUP_KEYS, "n", "min_value", "max_value", mean
        )


def _compute_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Compute hourly aggregates and emit a copy for each grain, so the readings are aggregated only once."""

    def build_period(grain: str) -> Column:
        return struct(
            lit(grain).alias("grain"),
            period_start("hour", GRAINS[grain]).alias("period_start"),
        )

    return (
        unpivot_finite_metrics(
            readings.filter(has_sensor_and_event_time()),
            [*SENSOR_KEYS, period_start("event_time", HOUR).alias("hour")],
        )
        .groupBy(*SENSOR_KEYS, "metric", "hour")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("total"),
        )
        .select(
            "*",
            utc_date("hour").alias("event_day"),
            inline(array(*map(build_period, GRAINS))),
        )
        .drop("hour")
    )


def _merge_aggregates(stored: DataFrame, parts: DataFrame) -> DataFrame:
    agg_funcs = {"n": F.sum, "min_value": F.min, "max_value": F.max, "total": F.sum}
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return stored.unionByName(parts).groupBy(*_ROLLUP_KEYS, "event_day").agg(*agg_exprs)

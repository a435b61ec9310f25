"""Recompute stored window alerts from the archive, for example after a rule change."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.functions.times import utc_date
from dewline.operators.windows import (
    SLIDING_MINUTES,
    Windows,
    window_alerts,
    window_means,
)
from dewline.sources.outputs import VersionedTable


def window_alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the window alert table, partitioned by the UTC day of the window start."""
    schema = (
        "alert_day DATE, site STRING, window_start TIMESTAMP, window_end TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE, "
        "code STRING, message STRING"
    )
    return VersionedTable(spark, path, schema, partition_by=["alert_day"])


def backfill_window_alerts(
    readings: DataFrame,
    rules: DataFrame,
    table: str,
    date_range: tuple[date, date] | None = None,
    windows: Windows = SLIDING_MINUTES,
) -> DataFrame:
    """Overwrite the alerts for an inclusive date range (default: all dates) and return the full table.

    Partitions in the range that no longer have alerts are cleared. Only readings needed for the range are read.
    """
    output = window_alert_table(readings.sparkSession, table)
    if date_range is None:
        output.replace(_build_alerts_with_day(readings, rules, windows))
        return output.read()

    first_day, last_day = date_range
    start_time = datetime.combine(first_day, time(), UTC)
    end_time = datetime.combine(last_day, time(), UTC) + timedelta(
        days=1, seconds=windows.length_s
    )
    readings_in_range = readings.filter(
        (col("event_time") >= start_time) & (col("event_time") < end_time)
    )
    partitions = [
        (day,)
        for (day,) in output.partitions()
        if first_day.isoformat() <= day <= last_day.isoformat()
    ]
    output.replace(
        _build_alerts_with_day(readings_in_range, rules, windows).filter(
            col("alert_day").between(first_day, last_day)
        ),
        partitions,
    )
    return output.read()


def _build_alerts_with_day(
    readings: DataFrame, rules: DataFrame, windows: Windows
) -> DataFrame:
    return window_alerts(window_means(readings, windows), rules).withColumn(
        "alert_day", utc_date("window_start")
    )

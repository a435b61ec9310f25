"""Suppress alerts raised during planned maintenance, holding those that are still active when it ends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from dewline.functions.times import DAY, seconds_between
from dewline.operators.messages import decode_reading_alerts, decode_window_alerts
from dewline.scaling.joins import join_as_of, join_lookup
from dewline.scaling.runs import merge_intervals
from dewline.schemas import RECORD_KEYS

PASSED = "passed"
HELD = "held"
RELEASED = "released"
SUPPRESSED = "suppressed"

# An alert raised within this many seconds of a maintenance period's end is considered still active when it ends.
ALERT_ACTIVE_S = 60


def combine_alert_feeds(
    reading_alert_records: DataFrame, window_alert_records: DataFrame
) -> DataFrame:
    """Union both alert feeds, adding ``code``, ``sensor_id`` and ``alert_at`` where available."""
    common_cols = ["kind", *RECORD_KEYS, "site", "arrived_at", "payload", "code"]
    reading_alerts = decode_reading_alerts(reading_alert_records).select(
        *common_cols, "event_time", "sensor_id"
    )
    window_alerts = decode_window_alerts(window_alert_records).select(
        *common_cols, col("window_end").alias("event_time")
    )
    return reading_alerts.unionByName(
        window_alerts, allowMissingColumns=True
    ).withColumnRenamed("event_time", "alert_at")


def merge_maintenance_periods(periods: DataFrame) -> DataFrame:
    """Drop invalid maintenance periods and merge overlapping or adjacent ones per site."""
    valid_periods = periods.filter(
        col("site").isNotNull() & (col("starts_at") < col("ends_at"))
    )
    return merge_intervals(valid_periods, ["site"], "starts_at", "ends_at", {}, DAY)


def with_pause_end(alerts: DataFrame, maintenance_periods: DataFrame) -> DataFrame:
    """Add ``pause_end``, the end of the maintenance period containing each alert, or null if there is none.

    Only the most recently started period can contain an alert, so an as-of join is sufficient.
    """
    timestamped_alerts = alerts.withColumn(
        "placed_at", coalesce("alert_at", "arrived_at")
    )
    pause_end = when(col("alert_at") < col("ends_at"), col("ends_at")).alias(
        "pause_end"
    )
    joined = join_as_of(
        timestamped_alerts,
        maintenance_periods,
        "site",
        "placed_at",
        "starts_at",
        how="left",
    )
    return joined.select(*alerts.columns, pause_end)


def with_suppression_status(
    alerts: DataFrame, alert_active_s: int = ALERT_ACTIVE_S
) -> DataFrame:
    """Add each alert's suppression ``status`` based on its ``pause_end``.

    For each maintenance period, kind, code and sensor, the latest alert is held if it falls within
    ``alert_active_s`` seconds of the period's end. All other alerts in the period are suppressed immediately.
    """
    is_near_end = coalesce(
        seconds_between("alert_at", "pause_end") <= alert_active_s, lit(False)
    )
    default_status = when(col("pause_end").isNull(), PASSED).otherwise(SUPPRESSED)
    candidates = alerts.filter(is_near_end).withColumns(
        {
            "group": struct("site", "pause_end", "kind", "code", "sensor_id"),
            "rank": struct(
                (-unix_micros("alert_at")).alias("age"), "arrived_at", *RECORD_KEYS
            ),
        }
    )
    ranked = join_lookup(
        candidates,
        candidates.groupBy("group").agg(F.min("rank").alias("best")),
        ["group"],
    )
    status = when(col("rank") != col("best"), SUPPRESSED).otherwise(HELD)
    candidates_with_status = ranked.select(*alerts.columns, status.alias("status"))
    return (
        alerts.filter(~is_near_end)
        .withColumn("status", default_status)
        .unionByName(candidates_with_status)
    )

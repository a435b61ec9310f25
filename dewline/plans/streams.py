"""Additional streaming jobs, each processing a stored table as a single backlog."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.topics import READING_ALERTS, SENSORS, WINDOW_ALERTS
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.sources.feeds import FolderFeed
from dewline.sources.tables import read_table, stream_table
from dewline.sources.workspace import new_work_folder
from dewline.streaming import escalation, ingest, sensor_states, window_alerts
from dewline.streaming.lifecycle import AVAILABLE_NOW_TRIGGER, await_queries
from dewline.streaming.maintenance import MaintenanceAlertFilter


class _Paths(NamedTuple):
    table: str
    checkpoint: str


def _process_backlog(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    *sources: object,
    **options: object,
) -> _Paths:
    """Run a streaming job on all available input in a new working directory."""
    job_name = start.__name__.removeprefix("start_")
    work_dir = new_work_folder(spark, job_name)
    paths = _Paths(f"{work_dir}/table", f"{work_dir}/checkpoint")
    await_queries(
        **{
            job_name: start(
                *sources,
                table=paths.table,
                checkpoint=paths.checkpoint,
                trigger=AVAILABLE_NOW_TRIGGER,
                **options,
            )
        }
    )
    return paths


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw stream into readings and quarantine tables and return their union."""
    quarantine_path = new_work_folder(spark, "quarantine")
    paths = _process_backlog(
        spark,
        ingest.start_ingest,
        inputs.open_stored_feed(spark, data_dir, SENSORS),
        quarantine=quarantine_path,
    )
    valid_df = (
        ingest.ingested_table(spark, paths.table).read().drop("arrived_at", "event_day")
    )
    return valid_df.unionByName(
        ingest.quarantine_table(spark, quarantine_path).read().select(valid_df.columns)
    )


INGESTED_READINGS_SQL = f"""
    SELECT topic, partition_no, offset_no, site, sensor_id, ts, event_time, temperature, humidity,
           CASE WHEN doc IS NULL THEN 'broken' WHEN event_time IS NULL THEN 'no_time'
                WHEN coalesce(temperature, humidity) IS NULL THEN 'no_values' ELSE 'ok' END AS status
    FROM {sql.FEED_READINGS}"""


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream so that resent readings are not double-counted in means and alerts."""
    source = inputs.open_stored_feed(spark, data_dir, SENSORS)
    paths = _process_backlog(
        spark, ingest.start_reading_dedup, source, forget_after_s=None
    )
    return ingest.read_distinct_readings(spark, paths.table)


DISTINCT_READINGS_SQL = f"""
    SELECT DISTINCT site, sensor_id, event_time, temperature, humidity
    FROM {sql.FEED_READINGS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME}"""


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensor reporting gaps longer than two minutes, which threshold rules cannot catch."""
    paths = _process_backlog(
        spark,
        sensor_states.start_silence_watch,
        stream_table(spark, data_dir, "readings"),
        hold_s=0,
    )
    return sensor_states.read_silences(spark, paths.table)


SILENCES_SQL = f"""
    SELECT site, sensor_id, event_time AS last_seen, lead(event_time) OVER series AS resumed_at
    FROM (SELECT DISTINCT site, sensor_id, event_time FROM {sql.READINGS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME})
    {sql.SERIES_WINDOW}
    QUALIFY coalesce(resumed_at, max(event_time) OVER () - INTERVAL 10 SECOND) > event_time + INTERVAL 120 SECOND"""


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reading alerts by site and code and return one ticket per closed session."""
    paths = _process_backlog(
        spark,
        escalation.start_alert_tickets,
        inputs.open_stored_feed(spark, data_dir, READING_ALERTS),
    )
    return escalation.read_alert_tickets(spark, paths.table)


ALERT_TICKETS_SQL = f"""
    WITH gaps AS (
        SELECT *, event_time - lag(event_time) OVER (PARTITION BY site, code ORDER BY event_time) AS gap
        FROM {sql.READING_ALERTS} WHERE event_time IS NOT NULL),
    bursts AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND) OVER (PARTITION BY site, code ORDER BY event_time) AS n
        FROM gaps)
    SELECT site, code, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS alerts,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
    FROM bursts GROUP BY site, code, n HAVING last_at + INTERVAL 310 SECOND <= (SELECT max(event_time) FROM gaps)"""


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-limit alerts to one notification per minute for each sensor and code."""
    source = inputs.open_stored_feed(spark, data_dir, READING_ALERTS)
    paths = _process_backlog(
        spark, sensor_states.start_alert_cooldown, source, hold_s=0
    )
    return sensor_states.COOLDOWNS.output(spark, paths.table).read()


NOTIFICATIONS_SQL = f"""
    WITH RECURSIVE times AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY site, sensor_id, code) AS series, row_number() OVER in_order AS n,
               1 + count(*) OVER (in_order RANGE BETWEEN UNBOUNDED PRECEDING AND 59999999 FOLLOWING) AS next_n
        FROM (SELECT DISTINCT site, sensor_id, code, event_time FROM {sql.READING_ALERTS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME})
        WINDOW in_order AS (PARTITION BY site, sensor_id, code ORDER BY epoch_us(event_time))),
    notified AS (
        SELECT series, n, 0::BIGINT AS suppressed_before FROM times WHERE n = 1
        UNION ALL SELECT series, next_n, next_n - n - 1 FROM notified JOIN times USING (series, n))
    SELECT site, sensor_id, code, event_time AS notified_at, suppressed_before
    FROM notified JOIN times USING (series, n)"""


def stream_alarm_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each sensor's heat alarm is raised and cleared, using a deadband to prevent flapping."""
    paths = _process_backlog(
        spark,
        sensor_states.start_heat_alarms,
        stream_table(spark, data_dir, "readings"),
        hold_s=0,
    )
    return sensor_states.ALARMS.output(spark, paths.table).read()


ALARM_CHANGES_SQL = f"""
    SELECT site, sensor_id, event_time, if(temperature > 40, 'raised', 'cleared') AS transition, temperature
    FROM {sql.TEMPERATURE_SERIES} WHERE temperature NOT BETWEEN 38 AND 40 {sql.SERIES_WINDOW}
    QUALIFY (temperature > 40) <> lag(temperature > 40, 1, false) OVER series"""


def stream_double_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the temperature and humidity alert streams to find readings that breached a rule on both metrics."""
    source = inputs.open_stored_feed(spark, data_dir, READING_ALERTS)
    paths = _process_backlog(
        spark, escalation.start_double_breaches, source, forget_after_s=None
    )
    return escalation.read_double_breaches(spark, paths.table)


DOUBLE_BREACHES_SQL = f"""
    WITH complete AS (FROM {sql.READING_ALERTS} WHERE value IS NOT NULL AND code IS NOT NULL)
    SELECT DISTINCT site, sensor_id, event_time, t.code AS temperature_code, h.code AS humidity_code,
           t.value AS temperature, h.value AS humidity
    FROM complete t JOIN complete h USING (site, sensor_id, event_time)
    WHERE t.kind = 'temperature' AND h.kind = 'humidity'"""


def stream_window_alerts_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each finalized window against its site's rules as of the window end."""
    source = inputs.open_stored_feed(spark, data_dir, SENSORS)
    paths = _process_backlog(
        spark,
        window_alerts.start_live_rule_alerts,
        source,
        lambda: inputs.rule_history(spark, data_dir),
    )
    return window_alerts.versioned_alerts_table(spark, paths.table).read()


LIVE_RULE_ALERTS_SQL = f"""
    SELECT site, window_start, saved_at, rule_no, t_avg, h_avg, code, message
    FROM (SELECT m.*, saved_at FROM {sql.finalized_window_means(sql.FEED_READINGS)} m
          ASOF JOIN {sql.VERSIONS} v ON m.site = v.site AND window_end >= saved_at)
    JOIN {sql.SAVED_RULES} USING (site, saved_at) WHERE {sql.breaks_rule()}"""


def stream_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature per minute as a less noisy signal for alerting."""
    paths = _process_backlog(
        spark,
        sensor_states.start_smoothing,
        stream_table(spark, data_dir, "readings"),
        hold_s=0,
    )
    return sensor_states.read_smoothed(spark, paths.table, paths.checkpoint)


SMOOTHED_SQL = f"""
    WITH shares AS (
        SELECT *, 1 - coalesce(pow(0.5, (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 60e6), 0) AS w
        FROM {sql.TEMPERATURE_SERIES} {sql.SERIES_WINDOW}),
    minutes AS (
        SELECT site, sensor_id, {sql.floor_time("event_time", 60)} AS minute_start, max(event_time) AS last_time
        FROM shares GROUP BY ALL)
    SELECT site, sensor_id, minute_start,
           sum(w * temperature * pow(0.5, (epoch_us(last_time) - epoch_us(event_time)) / 60e6)) AS smoothed
    FROM minutes JOIN shares USING (site, sensor_id) WHERE event_time <= last_time GROUP BY ALL"""


def alerts_outside_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert as passed, suppressed during planned maintenance, or released when maintenance ends."""
    work_dir = new_work_folder(spark, "maintenance")
    channels = (READING_ALERTS, WINDOW_ALERTS)
    alert_filter = MaintenanceAlertFilter(
        [inputs.open_stored_feed(spark, data_dir, channel) for channel in channels],
        [
            FolderFeed(spark, channel, f"{work_dir}/{channel.name}")
            for channel in channels
        ],
        lambda: read_table(spark, data_dir, "maintenance_periods"),
        table=f"{work_dir}/decisions",
        checkpoint=f"{work_dir}/checkpoint",
    )
    await_queries(maintenance=alert_filter.start(trigger=AVAILABLE_NOW_TRIGGER))
    alert_filter.release()
    return alert_filter.decisions.read()


MAINTENANCE_DECISIONS_SQL = f"""
    WITH periods AS (
        SELECT site, {sql.to_utc("starts_at")} AS since, {sql.to_utc("ends_at")} AS until
        FROM maintenance_periods WHERE starts_at < ends_at),
    pause_ends AS (
        FROM periods p WHERE NOT EXISTS (FROM periods WHERE site = p.site AND since <= p.until AND until > p.until)),
    alerts AS (
        SELECT *, coalesce(event_time, window_end) AS alert_at
        FROM ({sql.READING_ALERTS} UNION ALL BY NAME {sql.WINDOW_ALERTS})),
    paused AS (
        SELECT *, CASE WHEN EXISTS (FROM periods WHERE site = a.site AND since <= alert_at AND alert_at < until)
                       THEN (SELECT min(until) FROM pause_ends WHERE site = a.site AND until > alert_at)
                  END AS pause_end
        FROM alerts a)
    SELECT kind, topic, partition_no, offset_no, site, alert_at, pause_end,
           CASE WHEN pause_end IS NULL THEN 'passed'
                WHEN row_number() OVER held = 1 AND alert_at >= pause_end - INTERVAL 60 SECOND THEN 'released'
                ELSE 'suppressed' END AS status
    FROM paused
    WINDOW held AS (PARTITION BY site, pause_end, kind, code, sensor_id
                    ORDER BY alert_at DESC, arrived_at, topic, partition_no, offset_no)"""

"""Monitoring and maintenance of the stored feeds and the alert job's logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.functions.payloads import payload_text
from dewline.functions.topics import SENSORS, WINDOW_ALERTS
from dewline.jobs import publishing
from dewline.jobs.archive import ReadingArchive
from dewline.jobs.repairs import write_recovered_readings
from dewline.jobs.retention import FeedStore
from dewline.operators import feed_health
from dewline.operators.job_logs import parse_log_entries
from dewline.operators.monitoring import get_latest_records
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.sources.feeds import FolderFeed
from dewline.sources.outputs import LoadId, replace_table
from dewline.sources.tables import read_all_records, read_records, read_table
from dewline.sources.workspace import new_work_folder


def latest_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 messages per topic by arrival time."""
    return get_latest_records(read_all_records(spark, data_dir)).drop("site")


LATEST_RECORDS_SQL = f"""
    SELECT kind, topic, (row_number() OVER newest_first)::INTEGER AS place, partition_no, offset_no, arrived_at,
           payload_text
    FROM {sql.ALL_RECORDS}
    WINDOW newest_first AS (PARTITION BY feed, topic ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC)
    QUALIFY place <= 15"""


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broker offset ranges that are missing from the stored feeds and need to be backfilled."""
    return feed_health.find_offset_gaps(read_all_records(spark, data_dir))


OFFSET_GAPS_SQL = f"""
    SELECT feed, topic, partition_no,
           lag(offset_no) OVER (PARTITION BY feed, topic, partition_no ORDER BY offset_no) + 1 AS first_missing,
           offset_no - 1 AS last_missing, offset_no - first_missing AS missing
    FROM {sql.ALL_RECORDS} QUALIFY missing > 0"""


def feed_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's peak 30-second throughput, to help size rate limits and partition counts."""
    return feed_health.compute_peak_rates(read_all_records(spark, data_dir))


PEAK_RATES_SQL = f"""
    SELECT feed, topic, (sum(count(*)) OVER per_topic)::BIGINT AS records, peak_at, count(*) AS peak_records,
           list_max(map_values(histogram(partition_no))) / count(*) AS top_partition_share
    FROM (SELECT *, {sql.floor_time("arrived_at", 30)} AS peak_at FROM {sql.ALL_RECORDS})
    GROUP BY feed, topic, peak_at WINDOW per_topic AS (PARTITION BY feed, topic)
    QUALIFY row_number() OVER (per_topic ORDER BY count(*) DESC, peak_at) = 1"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in each site's sensor payloads, with first and last seen times."""
    return feed_health.profile_payload_fields(read_records(spark, data_dir, SENSORS))


FIELD_PROFILE_SQL = f"""
    SELECT site, field, json_type, count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
           if(field = 'ts', json_type = 'string',
              field IN ('sensor_id', 'temperature', 'humidity') AND json_type = 'number') AS expected
    FROM (SELECT site, arrived_at, field,
                 CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                      ELSE lower(found) END AS json_type
          FROM (SELECT site, arrived_at, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS found
                FROM {sql.FEED_READINGS}))
    GROUP BY site, field, json_type"""


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by event day, upsert the raw feed into them, and return the archive."""
    work_dir = new_work_folder(spark, "archive")
    archive = ReadingArchive(spark, f"{work_dir}/readings", f"{work_dir}/quarantine")
    archive.merge_readings(inputs.readings(spark, data_dir), LoadId("readings"))
    archive.merge_records(read_records(spark, data_dir, SENSORS), LoadId("sensor_feed"))
    return archive.read()


MERGED_ARCHIVE_SQL = f"""
    SELECT site, sensor_id, event_time, temperature, humidity, arrived_at
    FROM (FROM {sql.READINGS} UNION ALL BY NAME FROM {sql.FEED_READINGS}) WHERE {sql.HAS_SENSOR_AND_EVENT_TIME}
    QUALIFY row_number() OVER (
        PARTITION BY site, sensor_id, event_time
        ORDER BY arrived_at DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST) = 1"""


def feed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feeds, expire records older than seven days, compact the rest, and return retention statistics."""
    store = FeedStore(spark, new_work_folder(spark, "feed-store"))
    store.add(read_all_records(spark, data_dir), LoadId("stored_feeds"))
    return store.apply_retention()


RETENTION_SQL = f"""
    SELECT feed, topic, partition_no, count(*) FILTER (NOT stays) AS expired, count(*) FILTER (stays) AS kept,
           min(offset_no) FILTER (stays) AS first_offset,
           coalesce(sum(octet_length(payload)) FILTER (stays), 0)::BIGINT AS kept_bytes
    FROM (SELECT *, arrived_at >= max(arrived_at) OVER () - INTERVAL 168 HOUR AS stays FROM {sql.ALL_RECORDS})
    GROUP BY ALL"""


def parse_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into entries with their stack traces, then write and return the table."""
    return replace_table(
        parse_log_entries(read_table(spark, data_dir, "job_logs")),
        new_work_folder(spark, "log-entries"),
    )


_LOG_LINES_SQL = r"""(
    SELECT *, try_strptime(head.clock, '%Y-%m-%d %H:%M:%S,%g') AS logged_at, head.severity, head.message
    FROM (SELECT *, regexp_extract(
              line_text,
              '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (?:\x1b\[\d+m)*'
                  || '(DEBUG|INFO|WARNING|ERROR|CRITICAL)(?:\x1b\[\d+m)* (.*)$',
              ['clock', 'severity', 'message']) AS head
          FROM job_logs))"""

LOG_ENTRIES_SQL = f"""
    WITH lines AS (
        SELECT *, max(line_no) FILTER (logged_at IS NOT NULL) OVER (PARTITION BY file_path ORDER BY line_no) AS entry
        FROM {_LOG_LINES_SQL}),
    extras AS (
        SELECT file_path, entry, count(*) AS n, string_agg(line_text, chr(10) ORDER BY line_no) AS detail
        FROM lines WHERE logged_at IS NULL GROUP BY ALL)
    SELECT file_path, line_no, site, logged_at, severity, message, coalesce(n, 0) AS extra_lines, detail
    FROM lines LEFT JOIN extras USING (file_path, entry) WHERE logged_at IS NOT NULL"""


def recover_lost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the window alerts that were logged but never reached their topic, and return them."""
    recovered_alerts = publishing.recover_lost_alerts(
        read_table(spark, data_dir, "job_logs"),
        read_records(spark, data_dir, WINDOW_ALERTS),
        FolderFeed(spark, WINDOW_ALERTS, new_work_folder(spark, "recovered-alerts")),
    )
    return recovered_alerts.select(
        "topic", payload_text(col("payload")).alias("payload_text"), "logged_at"
    )


LOST_ALERTS_SQL = f"""
    SELECT topic, payload_text, min(logged_at) AS logged_at
    FROM (SELECT site || '_alerts' AS topic, message[length('Spark alert: ') + 1:] AS payload_text, logged_at
          FROM {_LOG_LINES_SQL} WHERE logged_at IS NOT NULL AND starts_with(message, 'Spark alert: '))
    ANTI JOIN {sql.WINDOW_ALERT_RECORDS} USING (topic, payload_text)
    WHERE {sql.json_object("payload_text")} IS NOT NULL GROUP BY ALL"""


def salvage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings with legacy keys, quoted numbers or nonstandard timestamps; quarantine unrecoverable ones."""
    work_dir = new_work_folder(spark, "salvage")
    records = read_records(spark, data_dir, SENSORS)
    return write_recovered_readings(
        records, f"{work_dir}/readings", f"{work_dir}/quarantine"
    ).drop("site", "arrived_at")

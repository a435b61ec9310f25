"""Reports on the stored alert feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.functions.topics import READING_ALERTS, WINDOW_ALERTS
from dewline.jobs.publishing import write_deduplicated_alerts
from dewline.operators import alert_analysis, alert_delivery, companions, monitoring
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.schemas import RECORD_KEYS
from dewline.sources.outputs import replace_table
from dewline.sources.tables import read_records
from dewline.sources.workspace import new_work_folder


def decode_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode temperature and humidity alert messages into typed columns."""
    fields = ("sensor_id", "ts", "metric", "value", "threshold", "message")
    return inputs.load_reading_alert_fields(spark, data_dir).select(
        *RECORD_KEYS, "kind", *fields
    )


DECODED_READING_ALERTS_SQL = f"""
    SELECT topic, partition_no, offset_no, kind, sensor_id, ts, metric, value, threshold, message
    FROM {sql.READING_ALERTS}"""


def decode_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode window alert messages into typed columns, keeping timestamps as raw strings."""
    bounds = (
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    return inputs.load_window_alert_fields(spark, data_dir).select(
        *RECORD_KEYS,
        *bounds,
        "t_avg",
        "h_avg",
        "code",
        "message",
        col("timestamp").alias("emitted_at"),
    )


DECODED_WINDOW_ALERTS_SQL = f"""
    SELECT topic, partition_no, offset_no, start_text AS window_start, end_text AS window_end, t_avg, h_avg, code,
           message, emitted_at
    FROM {sql.WINDOW_ALERTS}"""


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a readable report of all alerts, with short time labels and means rounded to two decimals."""
    return monitoring.build_alert_report(
        *(
            read_records(spark, data_dir, channel)
            for channel in (READING_ALERTS, WINDOW_ALERTS)
        )
    )


def _mean_label_sql(mean_col: str) -> str:
    return f"CASE WHEN abs({mean_col}) < 1e12 THEN round({mean_col}::VARCHAR::DECIMAL(24, 6), 2)::VARCHAR END AS {mean_col}"


ALERT_REPORT_SQL = f"""
    SELECT kind, topic, partition_no, offset_no, sensor_id, replace(ts, 'T', ' ')[:19] AS ts, value, threshold,
           NULL AS window_label, NULL AS t_avg, NULL AS h_avg, NULL AS code, message
    FROM {sql.READING_ALERTS}
    UNION ALL
    SELECT kind, topic, partition_no, offset_no, NULL, NULL, NULL, NULL,
           CASE WHEN json_type(doc, '$.window') = 'OBJECT'
                THEN concat(replace(start_text, 'T', ' ')[:19], ' → ', replace(end_text, 'T', ' ')[:19]) END,
           {_mean_label_sql("t_avg")}, {_mean_label_sql("h_avg")}, code, message
    FROM {sql.WINDOW_ALERTS}"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping window alerts with the same site and code into incidents."""
    return alert_analysis.merge_alerts_into_incidents(
        inputs.window_alerts(spark, data_dir)
    )


INCIDENTS_SQL = f"""
    WITH reached AS (
        SELECT *, max(window_end) OVER (
            PARTITION BY site, code ORDER BY epoch_us(window_start) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach FROM {sql.WINDOW_ALERTS} WHERE window_start < window_end),
    opened AS (
        SELECT *, max(window_start) FILTER (reach IS NULL OR window_start > reach)
                  OVER (PARTITION BY site, code ORDER BY window_start) AS started_at FROM reached)
    SELECT site, code, started_at, max(window_end) AS ended_at, count(DISTINCT (window_start, window_end)) AS windows,
           count(*) AS alerts,
           min(t_avg) FILTER (isfinite(t_avg)) AS t_min, max(t_avg) FILTER (isfinite(t_avg)) AS t_max,
           min(h_avg) FILTER (isfinite(h_avg)) AS h_min, max(h_avg) FILTER (isfinite(h_avg)) AS h_max
    FROM opened GROUP BY ALL"""

_DISTINCT_ALERTS_SQL = f"(SELECT DISTINCT site, sensor_id, event_time, metric, code FROM {sql.READING_ALERTS})"


def noisiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sensors by alert count per site and day, to prioritize maintenance."""
    return alert_analysis.rank_noisiest_sensors(inputs.reading_alerts(spark, data_dir))


NOISIEST_SENSORS_SQL = f"""
    SELECT site, alert_day, (row_number() OVER (site_day ORDER BY alerts DESC, sensor_id))::INTEGER AS place,
           sensor_id, alerts, alerts / sum(alerts) OVER site_day AS share
    FROM (SELECT site, event_time::DATE AS alert_day, sensor_id, count(*) AS alerts
          FROM {_DISTINCT_ALERTS_SQL} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} GROUP BY ALL)
    WINDOW site_day AS (PARTITION BY site, alert_day) QUALIFY place <= 5"""


def alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a site raised more than ten new alarms in ten minutes, which can obscure important ones."""
    return alert_analysis.detect_alarm_floods(inputs.reading_alerts(spark, data_dir))


ALARM_FLOODS_SQL = f"""
    WITH raised AS (
        SELECT DISTINCT site, sensor_id, [code] AS code, {sql.floor_time("event_time", 60)} AS minute_start
        FROM {sql.READING_ALERTS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME}),
    continued AS (SELECT * REPLACE (minute_start + INTERVAL 1 MINUTE AS minute_start) FROM raised),
    alarms AS (SELECT site, minute_start, count(*) AS n FROM (FROM raised EXCEPT FROM continued) GROUP BY ALL),
    floods AS (
        SELECT site, min(minute_start) AS since, max(minute_start) AS until, sum(n)::BIGINT AS peak
        FROM (SELECT *, minute_start - to_minutes(unnest(range(10))) AS period FROM alarms)
        GROUP BY site, period HAVING peak > 10),
    flooded AS (
        SELECT site, minute_start, max(peak) AS peak
        FROM (SELECT *, unnest(generate_series(since, until, INTERVAL 1 MINUTE)) AS minute_start FROM floods)
        GROUP BY ALL)
    SELECT site, min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
           sum(n)::BIGINT AS alarms, max(peak) AS peak_alarms
    FROM (SELECT *, epoch(minute_start) - 60 * row_number() OVER (PARTITION BY site ORDER BY minute_start) AS spell
          FROM flooded LEFT JOIN alarms USING (site, minute_start))
    GROUP BY site, spell"""


def replayed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts replayed after restarts, write the result, and return each alert's earliest record."""
    alerts = inputs.load_reading_alert_fields(
        spark, data_dir
    ), inputs.load_window_alert_fields(spark, data_dir)
    return write_deduplicated_alerts(
        *alerts, new_work_folder(spark, "clean-alerts")
    ).drop("payload")


DEDUPLICATED_ALERTS_SQL = f"""
    SELECT kind, topic, partition_no, offset_no, arrived_at, count(*) OVER same AS copies,
           max(arrived_at) OVER same AS last_arrived_at
    FROM (SELECT *, [payload_text] AS alert FROM {sql.READING_ALERTS}
          UNION ALL BY NAME SELECT *, [start_text, end_text, code, message] AS alert FROM {sql.WINDOW_ALERTS})
    WHERE doc IS NOT NULL WINDOW same AS (PARTITION BY kind, topic, alert)
    QUALIFY row_number() OVER (same ORDER BY arrived_at, partition_no, offset_no) = 1"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of alert delivery latency to the broker, per site and kind."""
    alerts = inputs.reading_alerts(spark, data_dir), inputs.window_alerts(
        spark, data_dir
    )
    return alert_delivery.compute_delivery_latency(*alerts)


LATENCY_SQL = f"""
    SELECT site, kind, n AS alerts, waits[(50 * n + 99) // 100] AS p50_s, waits[(95 * n + 99) // 100] AS p95_s,
           waits[(99 * n + 99) // 100] AS p99_s, waits[n] AS max_s
    FROM (SELECT site, kind, count(*) AS n, list_sort(list((epoch_us(arrived_at) - epoch_us(due)) / 1e6)) AS waits
          FROM (SELECT site, kind, arrived_at, event_time AS due FROM {sql.READING_ALERTS}
                UNION ALL SELECT site, kind, arrived_at, window_end FROM {sql.WINDOW_ALERTS})
          WHERE due IS NOT NULL GROUP BY ALL)"""


def reading_alert_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed, misrouted or false-positive reading alerts and return the rejection reasons."""
    invalid_alerts = alert_delivery.find_invalid_reading_alerts(
        inputs.load_reading_alert_fields(spark, data_dir)
    )
    return replace_table(
        invalid_alerts, new_work_folder(spark, "invalid-alerts")
    ).select(*RECORD_KEYS, "reason")


INVALID_ALERTS_SQL = rf"""
    SELECT topic, partition_no, offset_no,
           CASE WHEN doc IS NULL THEN 'broken'
                WHEN metric IS NULL OR value IS NULL OR threshold IS NULL OR code IS NULL THEN 'missing_field'
                WHEN NOT ends_with(topic, '_' || metric || '_alerts') THEN 'wrong_topic'
                WHEN band.low = '' THEN 'bad_threshold'
                WHEN isnan(value) OR value BETWEEN band.low::DOUBLE AND band.high::DOUBLE THEN 'inside_band'
           END AS reason
    FROM (SELECT *, regexp_extract(threshold, '^(-?\d+(?:\.\d+)?)-(-?\d+(?:\.\d+)?)$', ['low', 'high']) AS band
          FROM {sql.READING_ALERTS})
    WHERE reason IS NOT NULL"""


def window_alert_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reading alerts that corroborate each window alert."""
    return alert_analysis.compute_window_support(
        inputs.window_alerts(spark, data_dir), inputs.reading_alerts(spark, data_dir)
    )


WINDOW_SUPPORT_SQL = f"""
    SELECT w.*, count(event_time) AS reading_alerts, count(DISTINCT sensor_id) AS sensors,
           min(event_time) AS first_alert_at
    FROM (SELECT DISTINCT site, window_start, window_end, code FROM {sql.WINDOW_ALERTS}
          WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND code IS NOT NULL) w
    LEFT JOIN {_DISTINCT_ALERTS_SQL} r
    ON w.site = r.site AND w.code = r.code AND event_time >= window_start AND event_time < window_end
    GROUP BY ALL"""


def alert_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alert codes that co-occur in a window, which can indicate redundant or contradictory rules."""
    return alert_analysis.compute_code_cooccurrence(
        inputs.window_alerts(spark, data_dir)
    )


CODE_PAIRS_SQL = f"""
    WITH fired AS (
        SELECT *, count(*) OVER (PARTITION BY code) AS windows
        FROM (SELECT DISTINCT topic, window_start, code FROM {sql.WINDOW_ALERTS} WHERE window_start IS NOT NULL))
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS together, a.windows AS windows_a, b.windows AS windows_b,
           count(*) / (a.windows + b.windows - count(*)) AS jaccard
    FROM fired a JOIN fired b USING (topic, window_start) WHERE a.code < b.code
    GROUP BY a.code, b.code, a.windows, b.windows"""


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up alert counts by day, site, kind and code, with subtotals and a grand total."""
    alerts = inputs.load_reading_alert_fields(
        spark, data_dir
    ), inputs.load_window_alert_fields(spark, data_dir)
    return alert_analysis.aggregate_alert_totals(*alerts)


ALERT_TOTALS_SQL = f"""
    SELECT (4 - bit_count(grouping(arrival_day, site, kind, code)))::INTEGER AS depth, arrival_day, site, kind, code,
           count(*) AS alerts, count(DISTINCT (site, sensor_id)) FILTER (sensor_id IS NOT NULL) AS sensors
    FROM (SELECT arrived_at::DATE AS arrival_day, site, kind, code, sensor_id FROM {sql.READING_ALERTS}
          UNION ALL SELECT arrived_at::DATE, site, kind, code, NULL FROM {sql.WINDOW_ALERTS})
    GROUP BY ROLLUP (arrival_day, site, kind, code) HAVING count(*) > 0"""


def co_alerting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sensors that repeatedly alert together and likely share a root cause."""
    return companions.find_co_alerting_groups(inputs.reading_alerts(spark, data_dir))


CO_ALERTING_GROUPS_SQL = f"""
    WITH RECURSIVE alerting AS (
        SELECT *, count(*) OVER (PARTITION BY site, sensor_id) AS minutes
        FROM (SELECT DISTINCT site, sensor_id, {sql.floor_time("event_time", 60)} AS minute_start
              FROM {sql.READING_ALERTS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME})),
    links AS (
        SELECT site, a.sensor_id AS reached, b.sensor_id AS peer
        FROM alerting a JOIN alerting b USING (site, minute_start)
        GROUP BY site, a.sensor_id, b.sensor_id, a.minutes, b.minutes
        HAVING count(*) >= 2 AND 10 * count(*) >= a.minutes + b.minutes - count(*)),
    reach AS (
        SELECT site, sensor_id, sensor_id AS reached FROM alerting
        UNION SELECT site, sensor_id, peer FROM reach JOIN links USING (site, reached))
    SELECT *, count(*) OVER (PARTITION BY site, group_id) AS group_size
    FROM (SELECT site, sensor_id, min(reached) AS group_id FROM reach GROUP BY ALL)"""

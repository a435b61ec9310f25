"""Windowed means and window alerts over the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.backfill import backfill_window_alerts
from dewline.operators import lateness, windows
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import new_work_folder


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's mean temperature and humidity over one-minute sliding windows."""
    return windows.window_means(inputs.readings(spark, data_dir))


WINDOW_MEANS_SQL = f"SELECT * FROM {sql.means(sql.READINGS)}"


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule breaches per site and one-minute sliding window without writing any output."""
    return windows.window_alerts(
        window_means(spark, data_dir), inputs.load_common_rules(spark, data_dir)
    ).drop("readings")


WINDOW_ALERTS_SQL = f"""
    SELECT site, window_start, window_end, t_avg, h_avg, code, message
    FROM {sql.means(sql.READINGS)} JOIN {sql.WINDOW_RULES} ON {sql.breaks_rule()}"""


def window_alerts_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose mean lies inside a band, for rule files whose bands define the alerting range."""
    alerts_df = windows.window_alerts(
        window_means(spark, data_dir),
        inputs.load_common_rules(spark, data_dir),
        windows.INSIDE,
    )
    return alerts_df.drop("window_end", "readings")


def _inside_sql(mean_col: str, metric: str) -> str:
    return f"""(coalesce({metric}_min, {metric}_max) IS NOT NULL AND NOT isnan({mean_col})
        AND {mean_col} BETWEEN coalesce({metric}_min - 1e-9, '-inf') AND coalesce({metric}_max + 1e-9, 'inf'))"""


INSIDE_BAND_ALERTS_SQL = f"""
    SELECT site, window_start, t_avg, h_avg, code, message
    FROM {sql.means(sql.READINGS)} JOIN {sql.WINDOW_RULES}
    ON {_inside_sql("t_avg", "temperature")} OR {_inside_sql("h_avg", "humidity")}"""


def window_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all window alerts into a table partitioned by day and return the table."""
    readings = inputs.readings(spark, data_dir)
    rules = inputs.load_common_rules(spark, data_dir)
    return backfill_window_alerts(readings, rules, new_work_folder(spark, "backfill"))


DATED_WINDOW_ALERTS_SQL = (
    f"SELECT window_start::DATE AS alert_day, * FROM ({WINDOW_ALERTS_SQL})"
)


def sensor_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the window rules to per-sensor means over one-minute tumbling windows."""
    means_df = windows.window_means(
        inputs.readings(spark, data_dir), windows.UTC_MINUTES, by=SENSOR_KEYS
    )
    valid_means_df = means_df.dropna(subset="sensor_id").drop("window_end", "readings")
    return windows.window_alerts(
        valid_means_df, inputs.load_common_rules(spark, data_dir)
    )


SENSOR_WINDOW_ALERTS_SQL = f"""
    SELECT site, sensor_id, window_start, t_avg, h_avg, code, message
    FROM (SELECT site, sensor_id, {sql.floor_time("event_time", 60)} AS window_start,
                 avg(temperature) AS t_avg, avg(humidity) AS h_avg
          FROM {sql.READINGS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} GROUP BY ALL)
    JOIN {sql.WINDOW_RULES} ON {sql.breaks_rule()}"""


def masked_sensor_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a sensor's mean breaches a rule but its site's mean does not."""
    return windows.find_masked_sensor_breaches(
        inputs.readings(spark, data_dir), inputs.load_common_rules(spark, data_dir)
    )


MASKED_BREACHES_SQL = f"""
    SELECT site, sensor_id, window_start, code, own.t_avg, own.h_avg,
           whole.t_avg AS site_t_avg, whole.h_avg AS site_h_avg
    FROM {sql.means(sql.READINGS, "site, sensor_id")} own
    JOIN {sql.means(sql.READINGS)} whole USING (site, window_start)
    JOIN {sql.WINDOW_RULES} ON {sql.breaks_rule("own.t_avg", "own.h_avg")}
    WHERE sensor_id IS NOT NULL AND NOT {sql.breaks_rule("whole.t_avg", "whole.h_avg")}"""


def window_alert_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three sensors by total excess temperature in each window whose mean exceeds the limit."""
    return windows.rank_hot_window_contributors(inputs.readings(spark, data_dir))


HOT_WINDOW_CONTRIBUTORS_SQL = f"""
    WITH used AS (FROM {sql.explode_windows(sql.READINGS)} WHERE isfinite(temperature)),
    hot AS (SELECT site, window_start, avg(temperature) AS t_avg FROM used GROUP BY ALL HAVING t_avg > 40 + 1e-9),
    sensors AS (
        SELECT site, window_start, sensor_id, count(*) AS readings, round(sum(temperature - 40), 6) AS excess
        FROM used WHERE sensor_id IS NOT NULL GROUP BY ALL HAVING excess > 0)
    SELECT site, window_start,
           (row_number() OVER (PARTITION BY site, window_start ORDER BY excess DESC, sensor_id))::INTEGER AS place,
           sensor_id, readings, excess, t_avg
    FROM sensors JOIN hot USING (site, window_start) QUALIFY place <= 3"""


def sensor_balanced_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's overall mean, plus the mean and median of its per-sensor means.

    The latter two limit the influence of a high-frequency or faulty sensor.
    """
    return windows.compute_sensor_balanced_means(inputs.readings(spark, data_dir))


BALANCED_MEANS_SQL = f"""
    SELECT site, window_start, count(*) AS sensors, sum(total) / sum(n) AS t_avg,
           avg(total / n) AS t_balanced, median(total / n) AS t_median
    FROM (SELECT site, window_start, sensor_id, sum(temperature) AS total, count(*) AS n
          FROM {sql.explode_windows(sql.READINGS)} WHERE sensor_id IS NOT NULL AND isfinite(temperature) GROUP BY ALL)
    GROUP BY ALL"""


def late_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late readings that the streaming watermark drops per window and report the effect on the mean."""
    return lateness.replay_late_data(inputs.readings(spark, data_dir))


_WATERMARKED_READINGS_SQL = f"""(
    SELECT *, max(event_time) OVER (
        PARTITION BY site ORDER BY epoch_us({sql.floor_time("arrived_at", 30)})
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM {sql.READINGS} WHERE event_time IS NOT NULL)"""

LATE_DATA_SQL = f"""
    SELECT site, window_start, count(*) FILTER (NOT late) AS kept, count(*) FILTER (late) AS dropped,
           avg(temperature) FILTER (isfinite(temperature) AND NOT late) AS t_avg_live,
           avg(temperature) FILTER (isfinite(temperature)) AS t_avg_full
    FROM (SELECT *, coalesce(window_end <= newest - INTERVAL 10 SECOND, false) AS late
          FROM {sql.explode_windows(_WATERMARKED_READINGS_SQL)})
    GROUP BY ALL"""


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped per site at each candidate watermark delay."""
    return lateness.compute_watermark_delay_costs(inputs.readings(spark, data_dir))


DELAY_COSTS_SQL = f"""
    SELECT site, delay_s, count(*) AS readings,
           count(*) FILTER (pane + INTERVAL 30 SECOND <= mark AND pane + INTERVAL 60 SECOND > mark) AS missed_one,
           count(*) FILTER (pane + INTERVAL 60 SECOND <= mark) AS missed_both
    FROM (SELECT *, {sql.floor_time("event_time", 30)} AS pane, newest - to_seconds(delay_s) AS mark
          FROM (SELECT *, unnest([0, 10, 30, 60, 300, 3600]) AS delay_s FROM {_WATERMARKED_READINGS_SQL}))
    GROUP BY ALL"""


def watermark_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose fast clocks advance a watermark and count other sensors' readings dropped as a result."""
    return lateness.find_sensors_advancing_watermark(inputs.readings(spark, data_dir))


WATERMARK_SETTERS_SQL = f"""
    WITH scoped AS (
        SELECT *, unnest(['site', 'fleet']) AS scope, unnest([site, '']) AS sharers,
               {sql.floor_time("arrived_at", 30)} AS batch, {sql.floor_time("event_time", 30)} AS pane
        FROM {sql.READINGS} WHERE event_time IS NOT NULL),
    newest AS (
        SELECT *, max(least(event_time, arrived_at)) OVER own AS credible
        FROM scoped WINDOW own AS (PARTITION BY scope, sharers, batch)
        QUALIFY row_number() OVER (own ORDER BY event_time DESC, arrived_at, site, sensor_id NULLS FIRST) = 1),
    setters AS (
        SELECT scope, sharers, b.batch, e.site, e.sensor_id, e.event_time - INTERVAL 10 SECOND AS mark,
               (epoch_us(e.event_time) - epoch_us(e.arrived_at)) / 1e6 AS lead_s,
               max(e.credible) OVER own - INTERVAL 10 SECOND AS fair
        FROM newest b JOIN newest e USING (scope, sharers) WHERE e.batch < b.batch
        WINDOW own AS (PARTITION BY scope, sharers, b.batch)
        QUALIFY row_number() OVER (own ORDER BY e.event_time DESC, e.arrived_at) = 1)
    SELECT scope, s.site, s.sensor_id, count(DISTINCT batch) AS batches,
           count(*) FILTER ((r.site <> s.site OR r.sensor_id IS DISTINCT FROM s.sensor_id) AND (
               (pane + INTERVAL 30 SECOND > fair AND pane + INTERVAL 30 SECOND <= mark)
               OR (pane + INTERVAL 60 SECOND > fair AND pane + INTERVAL 60 SECOND <= mark))) AS readings_cost,
           max(lead_s) AS max_lead_s
    FROM setters s JOIN scoped r USING (scope, sharers, batch) WHERE lead_s > 10 GROUP BY ALL"""

"""Per-sensor reports on archived readings."""

from pyspark.sql import DataFrame, SparkSession

from dewline.jobs.repairs import write_time_corrected_archive
from dewline.jobs.rollups import Rollups
from dewline.operators import companions, exposure, lateness, quality, series
from dewline.operators.reading_alerts import with_limit_flags
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.sources.outputs import LoadId
from dewline.sources.workspace import new_work_folder

_POINTS_WITH_NEIGHBOURS_SQL = f"""(
    SELECT *, lag(temperature) OVER series AS previous, lead(temperature) OVER series AS following,
           lead(event_time) OVER series AS next_time,
           (epoch_us(event_time) - epoch_us(lag(event_time) OVER series)) / 1e6 AS since_s,
           (epoch_us(next_time) - epoch_us(event_time)) / 1e6 AS until_s
    FROM {sql.TEMPERATURE_SERIES} {sql.SERIES_WINDOW})"""


def _runs_sql(same_run_condition: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (NOT coalesce(since_s <= 60 AND {same_run_condition}, false)) OVER series AS run
        FROM {_POINTS_WITH_NEIGHBOURS_SQL} {sql.SERIES_WINDOW})"""


def reading_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with flags for values outside the monitor's fixed limits."""
    return with_limit_flags(inputs.readings(spark, data_dir).drop("arrived_at"))


READING_FLAGS_SQL = f"""
    SELECT site, sensor_id, event_time, temperature, humidity,
           coalesce(NOT isnan(temperature) AND temperature > 40, false) AS temperature_flag,
           coalesce(NOT isnan(humidity) AND humidity NOT BETWEEN 20 AND 80, false) AS humidity_flag
    FROM {sql.READINGS}"""


def sensor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's clock skew and flag skew beyond the watermark delay, which causes silent data loss."""
    return lateness.compute_clock_skew(inputs.readings(spark, data_dir))


CLOCK_SKEW_SQL = f"""
    SELECT site, sensor_id, n AS readings, skews[(n + 1) // 2] AS median_skew_s, skews[1] AS min_skew_s,
           skews[n] AS max_skew_s,
           CASE WHEN median_skew_s > 10 THEN 'fast' WHEN median_skew_s < -10 THEN 'slow' ELSE 'ok' END AS clock
    FROM (SELECT site, sensor_id, count(*) AS n,
                 list_sort(list((epoch_us(event_time) - epoch_us(arrived_at)) / 1e6)) AS skews
          FROM readings WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} GROUP BY ALL)"""


def reading_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly and daily rollups incrementally from two batches in arrival order and return them."""
    rollups = Rollups(spark, new_work_folder(spark, "rollups"))
    for batch_id, batch_df in enumerate(
        inputs.split_at_time_midpoint(inputs.readings(spark, data_dir), "arrived_at")
    ):
        rollups.add(batch_df, LoadId("archive", batch_id))
    return rollups.read()


ROLLUPS_SQL = f"""
    SELECT site, sensor_id, metric, grain, date_trunc(grain, event_time) AS period_start, count(*) AS n,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {sql.unpivot_metrics(sql.READINGS)})
    WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} AND isfinite(value) GROUP BY ALL"""


def sensor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, implausible, late and duplicate readings per sensor and day."""
    return quality.compute_daily_quality(inputs.readings(spark, data_dir))


DATA_QUALITY_SQL = f"""
    SELECT site, sensor_id, arrived_at::DATE AS arrival_day, count(*) AS readings,
           count(*) FILTER (event_time IS NULL) AS no_time,
           count(*) FILTER (coalesce(isnan(temperature), true)) AS no_temperature,
           count(*) FILTER (coalesce(isnan(humidity), true)) AS no_humidity,
           count(*) FILTER (NOT isnan(temperature) AND temperature NOT BETWEEN -50 AND 100
                            OR NOT isnan(humidity) AND humidity NOT BETWEEN 0 AND 100) AS impossible,
           count(*) FILTER (arrived_at > event_time + INTERVAL 10 SECOND) AS late,
           count(*) - count(DISTINCT (event_time, temperature, humidity)) AS repeats
    FROM {sql.READINGS} GROUP BY ALL"""


def sensor_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor stayed above the temperature limit, with the peak and recovery time of each."""
    return series.find_excursions(inputs.readings(spark, data_dir))


EXCURSIONS_SQL = f"""
    SELECT site, sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points,
           max(temperature) AS peak, last(if(until_s <= 60, next_time, NULL) ORDER BY event_time) AS recovered_at
    FROM {_runs_sql("previous > 40")} WHERE temperature > 40 GROUP BY site, sensor_id, run"""


def time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily time within the limit, weighted by duration rather than reading count."""
    return series.compute_time_in_range(inputs.readings(spark, data_dir))


TIME_IN_RANGE_SQL = f"""
    WITH holds AS (SELECT *, least(next_time, event_time + INTERVAL 60 SECOND) AS until FROM {_POINTS_WITH_NEIGHBOURS_SQL}),
    pieces AS (
        SELECT *, epoch_us(least(until, event_day + INTERVAL 1 DAY))
                  - epoch_us(greatest(event_time, event_day::TIMESTAMP)) AS held
        FROM (SELECT *, event_time::DATE + unnest([0, 1]) AS event_day FROM holds))
    SELECT site, sensor_id, event_day, sum(held) / 1e6 AS covered_s,
           sum(if(temperature <= 40, held, 0)) / 1e6 AS in_range_s, sum(held * temperature) / sum(held) AS t_weighted
    FROM pieces WHERE held > 0 GROUP BY ALL"""


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to a common 30-second grid, interpolating only across short gaps."""
    return series.resample(inputs.readings(spark, data_dir))


RESAMPLED_SQL = f"""
    SELECT site, sensor_id, grid_time,
           if(grid_time = event_time, temperature,
              temperature + (following - temperature) * (epoch_us(grid_time) - epoch_us(event_time)) / 1e6 / until_s
           ) AS temperature,
           grid_time <> event_time AS interpolated
    FROM (SELECT *, {sql.floor_time("event_time", 30)} + to_seconds(unnest([0, 30, 60, 90, 120])) AS grid_time
          FROM {_POINTS_WITH_NEIGHBOURS_SQL})
    WHERE grid_time = event_time OR (until_s <= 120 AND grid_time > event_time AND grid_time < next_time)"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at a constant temperature, which can hide a real breach from every rule."""
    return series.find_stuck_runs(inputs.readings(spark, data_dir))


STUCK_RUNS_SQL = f"""
    SELECT site, sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS points, temperature
    FROM {_runs_sql("previous = temperature")} GROUP BY site, sensor_id, run, temperature HAVING count(*) >= 10"""


def sudden_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rapid temperature changes that fixed bands miss, distinguishing spikes from step changes."""
    return series.find_sudden_jumps(inputs.readings(spark, data_dir))


JUMPS_SQL = f"""
    SELECT site, sensor_id, event_time, temperature, previous, (temperature - previous) / since_s AS per_second,
           coalesce(until_s <= 60 AND abs(following - temperature) > 5 + 1e-9
                    AND (following > temperature) <> (temperature > previous), false) AS spike
    FROM {_POINTS_WITH_NEIGHBOURS_SQL} WHERE since_s <= 60 AND abs(temperature - previous) > 5 + 1e-9"""


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes when a sensor's mean temperature is an outlier relative to its site's median."""
    return quality.find_peer_outliers(inputs.readings(spark, data_dir))


PEER_OUTLIERS_SQL = f"""
    SELECT *, median(t_avg) OVER peers AS site_median, count(*) OVER peers AS sensors
    FROM {sql.MINUTE_MEANS} WINDOW peers AS (PARTITION BY site, minute_start)
    QUALIFY sensors >= 3 AND abs(t_avg - site_median) > 5 + 1e-9"""


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature anomalies using a rolling z-score over each sensor's preceding ten minutes."""
    return series.find_rolling_anomalies(inputs.readings(spark, data_dir))


ROLLING_ANOMALIES_SQL = f"""
    SELECT *, count(*) OVER recent AS history, avg(temperature) OVER recent AS baseline,
           stddev_samp(temperature) OVER recent AS spread, (temperature - baseline) / spread AS z_score
    FROM {sql.TEMPERATURE_SERIES}
    WINDOW recent AS (
        PARTITION BY site, sensor_id ORDER BY epoch_us(event_time) RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
    QUALIFY history >= 10 AND spread > 0.01 + 1e-9 AND abs(z_score) > 4 + 1e-6"""


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's three most correlated peers at its site, which can serve as fallbacks if it fails."""
    return companions.find_correlated_peers(inputs.readings(spark, data_dir))


SENSOR_CORRELATION_SQL = f"""
    WITH minutes AS (FROM {sql.MINUTE_MEANS}),
    pairs AS (
        SELECT site, a.sensor_id, b.sensor_id AS peer_id, count(*) AS minutes, corr(a.t_avg, b.t_avg) AS correlation
        FROM minutes a JOIN minutes b USING (site, minute_start) WHERE a.sensor_id <> b.sensor_id GROUP BY ALL
        HAVING count(*) >= 10 AND max(a.t_avg) - min(a.t_avg) > 1e-6 AND max(b.t_avg) - min(b.t_avg) > 1e-6)
    SELECT site, sensor_id, (row_number() OVER best_first)::INTEGER AS place, peer_id, minutes, correlation FROM pairs
    WINDOW best_first AS (PARTITION BY site, sensor_id ORDER BY round(correlation, 9) DESC, peer_id)
    QUALIFY place <= 3"""


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily mean kinetic temperature, used to release or write off stored goods."""
    return exposure.compute_mean_kinetic_temperature(inputs.readings(spark, data_dir))


KINETIC_TEMPERATURE_SQL = f"""
    SELECT site, sensor_id, minute_start::DATE AS event_day, count(*) AS minutes, avg(t_avg) AS t_mean,
           -10000 / ln(avg(exp(-10000 / (t_avg + 273.15)))) - 273.15 AS t_kinetic
    FROM {sql.MINUTE_MEANS} GROUP BY ALL"""


def condensation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor read less than three degrees above its site's dew point, which no band detects."""
    return exposure.find_condensation_periods(inputs.readings(spark, data_dir))


CONDENSATION_SQL = f"""
    WITH minutes AS (
        SELECT site, sensor_id, {sql.floor_time("event_time", 60)} AS since, avg(temperature) AS t_avg,
               avg(243.12 * gamma / (17.62 - gamma)) AS dew_point
        FROM (SELECT *, ln(if(humidity > 0 AND humidity <= 100, humidity / 100, NULL))
                        + 17.62 * temperature / (243.12 + temperature) AS gamma FROM {sql.READINGS})
        WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} AND temperature BETWEEN -50 AND 100 GROUP BY ALL),
    damp AS (
        SELECT *, t_avg - avg(dew_point) OVER (PARTITION BY site, since) AS margin FROM minutes QUALIFY margin < 3)
    SELECT site, sensor_id, min(since) AS started_at, max(since) + INTERVAL 1 MINUTE AS ended_at,
           min(margin) AS least_margin
    FROM (SELECT *, epoch(since) - 60 * row_number() OVER (PARTITION BY site, sensor_id ORDER BY since) AS spell
          FROM damp)
    GROUP BY site, sensor_id, spell"""


def compress_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each temperature series for long-term storage, with a reconstruction error of at most one degree."""
    return series.compress(inputs.readings(spark, data_dir))


def retime_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with timestamps corrected for fast, slow, reset or missing sensor clocks."""
    return write_time_corrected_archive(
        inputs.readings(spark, data_dir), new_work_folder(spark, "retimed")
    )


RETIMED_SQL = f"""
    WITH skews AS (
        SELECT *, epoch_us(event_time) - epoch_us(arrived_at) AS gap,
               if(abs(gap) <= 365 * 86400e6, gap, NULL) AS skew
        FROM {sql.READINGS}),
    offsets AS (
        SELECT site, sensor_id, list_sort(list(skew))[(count(*) + 1) // 2] AS shift
        FROM skews WHERE skew IS NOT NULL GROUP BY site, sensor_id HAVING abs(shift) > 10e6)
    SELECT site, sensor_id, event_time, temperature, humidity, arrived_at,
           if(skew IS NULL, arrived_at, event_time - to_microseconds(coalesce(shift, 0))) AS corrected_time,
           CASE WHEN skew IS NULL THEN 'arrival' WHEN shift IS NULL THEN 'none' ELSE 'shifted' END AS repair
    FROM skews LEFT JOIN offsets USING (site, sensor_id)"""

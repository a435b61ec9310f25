"""Aggregate analysis of published alerts. Inputs are decoded alert records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bit_count,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping_id,
    lag,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    unix_micros,
    unix_seconds,
)

from dewline.functions.numbers import finite_or_null
from dewline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    micros_between,
    period_start,
    seconds_between,
    utc_date,
)
from dewline.operators.readings import has_sensor_and_event_time
from dewline.scaling.joins import join_lookup
from dewline.scaling.ranks import get_top_n_per_group
from dewline.scaling.runs import merge_intervals
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import materialize


def deduplicate_reading_alerts(reading_alerts: DataFrame) -> DataFrame:
    """Return one row per distinct sensor, event time, metric and code."""
    return reading_alerts.select(
        *SENSOR_KEYS, "event_time", "metric", "code"
    ).distinct()


def merge_alerts_into_incidents(window_alerts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert windows with the same site and code into one row per incident."""
    windows = (
        window_alerts.filter(col("window_start") < col("window_end"))
        .groupBy(
            "site",
            "code",
            col("window_start").alias("started_at"),
            col("window_end").alias("ended_at"),
        )
        .agg(
            lit(1).alias("windows"),
            count("*").alias("alerts"),
            F.min(finite_or_null("t_avg")).alias("t_min"),
            F.max(finite_or_null("t_avg")).alias("t_max"),
            F.min(finite_or_null("h_avg")).alias("h_min"),
            F.max(finite_or_null("h_avg")).alias("h_max"),
        )
    )
    aggregations = {
        "windows": F.sum,
        "alerts": F.sum,
        "t_min": F.min,
        "t_max": F.max,
        "h_min": F.min,
        "h_max": F.max,
    }
    return merge_intervals(
        windows, ["site", "code"], "started_at", "ended_at", aggregations, HOUR
    )


def rank_noisiest_sensors(reading_alerts: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` sensors by alert count per site and UTC day, with their ``share`` of the site's alerts."""
    site_day = struct("site", utc_date("event_time").alias("alert_day")).alias(
        "site_day"
    )
    counts = (
        deduplicate_reading_alerts(reading_alerts.filter(has_sensor_and_event_time()))
        .groupBy(site_day, "sensor_id")
        .agg(count("*").alias("alerts"))
    )
    totals = counts.groupBy("site_day").agg(F.sum("alerts").alias("total"))
    top_sensors = get_top_n_per_group(
        counts, ["site_day"], [desc("alerts"), asc("sensor_id")], top
    )
    share = (col("alerts") / col("total")).alias("share")
    return top_sensors.join(totals, "site_day").select(
        "site_day.*", "place", "sensor_id", "alerts", share
    )


def detect_alarm_floods(
    reading_alerts: DataFrame, max_alarms: int = 10, period_s: int = 10 * MINUTE
) -> DataFrame:
    """Find intervals in which a site raises more than ``max_alarms`` new alarms within ``period_s`` seconds.

    An alarm is new if the sensor did not raise the same code in the previous minute. The defaults follow the usual
    alarm management definition of a flood: more than ten alarms in any ten consecutive minutes. Each interval
    spans the first to the last minute of those alarms, and ``peak_alarms`` is the maximum rolling count.
    """
    sensor_code_window = Window.partitionBy(*SENSOR_KEYS, "code").orderBy(
        "minute_start"
    )
    site_window = Window.partitionBy("site").orderBy(unix_seconds("minute_start"))
    rolling_window = site_window.rangeBetween(MINUTE - period_s, 0)
    floods = (
        reading_alerts.filter(has_sensor_and_event_time())
        .select(
            *SENSOR_KEYS,
            "code",
            period_start("event_time", MINUTE).alias("minute_start")
        )
        .distinct()
        .withColumn(
            "since_s",
            seconds_between(
                lag("minute_start").over(sensor_code_window), "minute_start"
            ),
        )
        .filter(~col("since_s").eqNullSafe(MINUTE))
        .groupBy("site", "minute_start")
        .count()
        .select(
            "site",
            F.min("minute_start").over(rolling_window).alias("started_at"),
            add_seconds("minute_start", MINUTE).alias("ended_at"),
            F.sum("count").over(rolling_window).alias("peak_alarms"),
            F.sum("count").over(site_window).alias("so_far"),
        )
        .filter(col("peak_alarms") > max_alarms)
        .withColumn("before", col("so_far") - col("peak_alarms"))
    )
    aggregations = {"before": F.min, "so_far": F.max, "peak_alarms": F.max}
    merged_floods = merge_intervals(
        floods, ["site"], "started_at", "ended_at", aggregations, DAY
    )
    alarm_count = (col("so_far") - col("before")).alias("alarms")
    return merged_floods.select(
        "site", "started_at", "ended_at", alarm_count, "peak_alarms"
    )


def compute_window_support(
    window_alerts: DataFrame, reading_alerts: DataFrame
) -> DataFrame:
    """For each window alert, count the reading alerts with the same site and code that fall within its window.

    The range join is rewritten as an equi-join on time buckets. Each window's bucket width is its duration
    rounded up to a power of two, so a window of any length spans at most two buckets.
    """

    def bucket_key(time_col: str) -> Column:
        bucket_index = call_function("shiftright", unix_micros(time_col), col("level"))
        return struct("site", "code", "level", bucket_index.alias("number"))

    window_keys = ["site", "window_start", "window_end", "code"]
    duration_us = greatest(micros_between("window_start", "window_end"), lit(1))
    windows = materialize(
        window_alerts.select(window_keys)
        .dropna()
        .distinct()
        .withColumn("level", ceil(log2(duration_us)).cast("int"))
    )
    levels = windows.agg(collect_set("level")).first()[0]
    window_buckets = array_distinct(
        array(bucket_key("window_start"), bucket_key("window_end"))
    )
    alerts = (
        deduplicate_reading_alerts(reading_alerts.dropna(subset=["code", "event_time"]))
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .select(bucket_key("event_time").alias("cell"), "sensor_id", "event_time")
    )
    in_window = (col("event_time") >= col("window_start")) & (
        col("event_time") < col("window_end")
    )
    return (
        join_lookup(
            alerts, windows.withColumn("cell", explode(window_buckets)), ["cell"]
        )
        .filter(in_window)
        .unionByName(windows, allowMissingColumns=True)
        .groupBy(window_keys)
        .agg(
            count("event_time").alias("reading_alerts"),
            count_distinct("sensor_id").alias("sensors"),
            F.min("event_time").alias("first_alert_at"),
        )
    )


def compute_code_cooccurrence(window_alerts: DataFrame) -> DataFrame:
    """Count the windows in which each pair of codes co-occurs, and compute the Jaccard index of their windows.

    Windows are pre-aggregated into a count per distinct set of codes, so pairs are generated once per
    combination of rules rather than once per window.
    """
    code_sets = materialize(
        window_alerts.dropna(subset=["code", "window_start"])
        .groupBy("topic", "window_start")
        .agg(sort_array(collect_set("code")).alias("codes"))
        .groupBy("codes")
        .agg(count("*").alias("windows"))
    )
    exploded_codes = code_sets.select(
        "*", posexplode("codes").alias("position", "code_a")
    )
    pairs = (
        exploded_codes.withColumn(
            "code_b", explode(F.slice("codes", col("position") + 2, size("codes")))
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("windows").alias("together"))
    )
    totals = exploded_codes.groupBy("code_a").agg(F.sum("windows").alias("windows_a"))
    jaccard = col("together") / (col("windows_a") + col("windows_b") - col("together"))
    return (
        pairs.join(totals, "code_a")
        .join(totals.toDF("code_b", "windows_b"), "code_b")
        .select(
            "code_a",
            "code_b",
            "together",
            "windows_a",
            "windows_b",
            jaccard.alias("jaccard"),
        )
    )


def aggregate_alert_totals(
    reading_alerts: DataFrame, window_alerts: DataFrame
) -> DataFrame:
    """Roll up record and distinct sensor counts by arrival day, site, kind and code.

    ``depth`` is the number of those columns that a row is grouped by.
    """
    rollup_cols = ["arrival_day", "site", "kind", "code"]
    common_cols = [utc_date("arrived_at").alias("arrival_day"), *rollup_cols[1:]]
    records = reading_alerts.select(*common_cols, "sensor_id").unionByName(
        window_alerts.select(common_cols), allowMissingColumns=True
    )
    # Pre-aggregate per sensor so the rollup replicates only these counts, not every record, for each depth.
    sensor_counts = (
        records.groupBy(*rollup_cols, "sensor_id")
        .count()
        .withColumn("sensor_site", col("site"))
    )
    return (
        sensor_counts.rollup(rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("count").alias("alerts"),
            count_distinct("sensor_site", "sensor_id").alias("sensors"),
        )
        .select("depth", *rollup_cols, "alerts", "sensors")
    )

"""Sliding event-time window means, window alerts, and per-sensor breakdowns of site-wide means."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    try_divide,
    window,
)

from dewline.functions.numbers import TOLERANCE, is_finite, is_measured
from dewline.operators.readings import TEMPERATURE_LIMIT, has_sensor_and_event_time
from dewline.operators.rules import RuleSet, normalize_rules
from dewline.scaling.ranks import with_median
from dewline.schemas import BOUNDS, METRICS, SENSOR_KEYS

OUTSIDE = "outside"
INSIDE = "inside"

MEANS = ("t_avg", "h_avg")


@dataclass(frozen=True)
class Windows:
    """Half-open, epoch-aligned windows of ``length_s`` seconds that slide every ``slide_s`` seconds."""

    length_s: int = 60
    slide_s: int = 30

    def of(self, time_col: str) -> Column:
        """Return the ``window`` grouping column, which assigns a row to every window containing its timestamp."""
        return window(time_col, f"{self.length_s} seconds", f"{self.slide_s} seconds")


SLIDING_MINUTES = Windows()
UTC_MINUTES = Windows(slide_s=60)


def window_means(
    readings: DataFrame,
    windows: Windows = SLIDING_MINUTES,
    by: Sequence[str] = ("site",),
) -> DataFrame:
    """Compute the ``readings`` count and the means ``t_avg`` and ``h_avg`` per group and window.

    Each mean ignores nulls in its own column and is NaN if any value is NaN. Partial aggregation before the
    single shuffle prevents skew from high-volume sites. For streaming input, set a watermark first.
    """
    means = (avg(metric).alias(mean_col) for metric, mean_col in zip(METRICS, MEANS))
    grouped = readings.groupBy(*by, windows.of("event_time")).agg(
        F.count("*").alias("readings"), *means
    )
    bounds = (
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    return grouped.select(*by, *bounds, "readings", *MEANS)


def breaks_rule(means: Sequence[str] = MEANS, rule_prefix: str = "") -> Column:
    """Check whether either mean violates any bound of a normalized rule. NaN exceeds every maximum."""
    temperature_breach, humidity_breach = (
        (col(mean_col) < col(f"{rule_prefix}{metric}_min") - TOLERANCE)
        | (col(mean_col) > col(f"{rule_prefix}{metric}_max") + TOLERANCE)
        for metric, mean_col in zip(METRICS, means)
    )
    return coalesce(temperature_breach | humidity_breach, lit(False))


def lies_inside_rule() -> Column:
    """Check whether either mean is within its range in a normalized rule.

    A null bound is treated as unbounded, but a range with both bounds null never matches.
    """

    def is_in_range(metric: str, mean_col: str) -> Column:
        lower = col(f"{metric}_min")
        upper = col(f"{metric}_max")
        return (
            is_measured(mean_col)
            & (lower.isNotNull() | upper.isNotNull())
            & (lower.isNull() | (col(mean_col) >= lower - TOLERANCE))
            & (upper.isNull() | (col(mean_col) <= upper + TOLERANCE))
        )

    temperature_in_range, humidity_in_range = map(is_in_range, METRICS, MEANS)
    return temperature_in_range | humidity_in_range


def window_alerts(
    means: DataFrame, rules: DataFrame, match: str = OUTSIDE
) -> DataFrame:
    """Return one row per window and matching rule, with the window's columns and the rule's ``code`` and ``message``.

    With ``match="outside"`` a rule defines the acceptable range; with ``"inside"`` it defines the range to alert on.
    """
    alert_condition = build_alert_condition(match)
    return build_window_rule_set(rules).match(means, alert_condition).drop(*BOUNDS)


def build_alert_condition(match: str) -> Column:
    """Build the predicate that alerts on window means ``outside`` or ``inside`` a rule's ranges."""
    conditions = {OUTSIDE: breaks_rule, INSIDE: lies_inside_rule}
    if match not in conditions:
        raise ValueError(f"match must be one of {', '.join(conditions)}, not {match!r}")
    return conditions[match]()


def build_window_rule_set(rules: DataFrame) -> RuleSet:
    """Snapshot typed rules in the normalized form that :func:`breaks_rule` expects."""
    return RuleSet(
        normalize_rules(rules, from_file=True).select(*BOUNDS, "code", "message")
    )


def find_masked_sensor_breaches(
    readings: DataFrame, rules: DataFrame, windows: Windows = SLIDING_MINUTES
) -> DataFrame:
    """Find rules violated by a sensor's means but not by the site-wide means for the same window."""
    site_window = Window.partitionBy("site", "window_start")
    means = {}
    for metric, mean_col in zip(METRICS, MEANS):
        total = col(f"{metric}_sum")
        count = col(f"{metric}_count")
        means[mean_col] = try_divide(total, count)
        means[f"site_{mean_col}"] = try_divide(
            F.sum(total).over(site_window), F.sum(count).over(site_window)
        )
    sensor_stats = (
        _sum_by_sensor_and_window(readings, windows)
        .withColumns(means)
        .filter(col("sensor_id").isNotNull())
    )
    site_mean_cols = [f"site_{mean_col}" for mean_col in MEANS]
    masked_breaches = build_window_rule_set(rules).match(
        sensor_stats, breaks_rule() & ~breaks_rule(site_mean_cols)
    )
    return masked_breaches.select(
        *SENSOR_KEYS, "window_start", "code", *MEANS, *site_mean_cols
    )


def rank_hot_window_contributors(
    readings: DataFrame,
    limit: float = TEMPERATURE_LIMIT,
    top: int = 3,
    windows: Windows = SLIDING_MINUTES,
) -> DataFrame:
    """Return the ``top`` sensors by total ``excess`` over the limit for each site window whose mean exceeds it."""
    sensor_stats = (
        readings.filter(is_finite("temperature"))
        .groupBy(*SENSOR_KEYS, windows.of("event_time"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.round(F.sum(col("temperature") - limit), 6).alias("excess"),
        )
        .withColumn("window_start", col("window.start"))
    )
    site_window = Window.partitionBy("site", "window_start")
    return (
        sensor_stats.withColumn(
            "t_avg",
            F.sum("total").over(site_window) / F.sum("readings").over(site_window),
        )
        .filter(
            (col("t_avg") > limit + TOLERANCE)
            & (col("excess") > 0)
            & col("sensor_id").isNotNull()
        )
        .withColumn(
            "place", row_number().over(site_window.orderBy(desc("excess"), "sensor_id"))
        )
        .filter(col("place") <= top)
        .select(
            "site", "window_start", "place", "sensor_id", "readings", "excess", "t_avg"
        )
    )


def compute_sensor_balanced_means(
    readings: DataFrame, windows: Windows = SLIDING_MINUTES
) -> DataFrame:
    """Compute the overall mean temperature and the mean and median of per-sensor means for each site and window."""
    sensor_sums = _sum_by_sensor_and_window(
        readings.filter(has_sensor_and_event_time() & is_finite("temperature")), windows
    )
    sensor_means = sensor_sums.withColumn(
        "own_mean", col("temperature_sum") / col("temperature_count")
    )
    return (
        with_median(
            sensor_means, ["site", "window_start"], "own_mean", "t_median", "sensors"
        )
        .groupBy("site", "window_start")
        .agg(
            F.max("sensors").alias("sensors"),
            (F.sum("temperature_sum") / F.sum("temperature_count")).alias("t_avg"),
            avg("own_mean").alias("t_balanced"),
            F.max("t_median").alias("t_median"),
        )
    )


def _sum_by_sensor_and_window(readings: DataFrame, windows: Windows) -> DataFrame:
    sums = (F.sum(metric).alias(f"{metric}_sum") for metric in METRICS)
    counts = (F.count(metric).alias(f"{metric}_count") for metric in METRICS)
    grouped = readings.groupBy(*SENSOR_KEYS, windows.of("event_time")).agg(
        *sums, *counts
    )
    return grouped.withColumn("window_start", col("window.start")).drop("window")

"""Analyses of saved rule versions. A version is the set of a site's rows with the same ``saved_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    when,
)

from dewline.functions.numbers import is_measured
from dewline.functions.times import DAY
from dewline.operators.readings import unpivot_metrics
from dewline.operators.rules import unpivot_bands, is_full_band, normalize_rules
from dewline.operators.windows import breaks_rule, window_means
from dewline.scaling.joins import join_lookup
from dewline.scaling.ranks import with_cumulative_counts, get_top_n_per_group
from dewline.scaling.runs import merge_intervals, with_adjacent
from dewline.schemas import BOUNDS

# Columns compared to detect whether a rule has changed between versions.
RULE_DEFINITION_COLUMNS = (*BOUNDS, "code", "message")

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def get_latest_versions(rule_history: DataFrame, num_versions: int = 1) -> DataFrame:
    """Return the rows of each site's latest ``num_versions`` versions, ranked by ``place`` (1 is the newest)."""
    save_times = rule_history.select("site", "saved_at").distinct()
    return rule_history.join(
        get_top_n_per_group(save_times, ["site"], [desc("saved_at")], num_versions),
        ["site", "saved_at"],
    )


def classify_bands(rule_history: DataFrame) -> DataFrame:
    """Classify each band as unused, half, inverted or full, and flag whether its version alerts on every value."""
    low, high = col("low"), col("high")
    band_type = (
        when(low.isNull() & high.isNull(), "unused")
        .when(~is_full_band(), "half")
        .when(low > high, "inverted")
        .otherwise("full")
    )
    group_keys = ["site", "saved_at", "metric"]
    all_bands = unpivot_bands(rule_history)
    always_alerting = (
        all_bands.filter(is_full_band())
        .groupBy(group_keys)
        .agg((F.max(low) > F.min(high)).alias("always_alerts"))
        .filter("always_alerts")
    )
    flagged = join_lookup(all_bands, always_alerting, group_keys, "left").fillna(
        {"always_alerts": False}
    )
    return flagged.select(
        "site",
        "saved_at",
        "rule_no",
        "metric",
        low,
        high,
        band_type.alias("band"),
        "always_alerts",
    )


def build_validity_intervals(
    versions: DataFrame, existing_intervals: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 validity intervals for each rule definition; ``valid_to`` is null for current definitions.

    ``existing_intervals`` holds the intervals of older versions. Any that are still open are extended or closed.
    """
    save_times = versions.select("site", "saved_at").distinct()
    periods = with_adjacent(
        save_times, ["site"], "saved_at", "saved_at"
    ).withColumnRenamed("next_value", "valid_to")
    intervals = (
        versions.filter(col("cond_id").isNotNull())
        .groupBy("site", "saved_at", "cond_id")
        .agg(max_by(struct(*RULE_DEFINITION_COLUMNS), "rule_no").alias("form"))
        .join(periods, ["site", "saved_at"])
        .select(
            "site", "cond_id", col("saved_at").alias("valid_from"), "valid_to", "form.*"
        )
    )
    if existing_intervals is not None:
        first_save_times = save_times.groupBy("site").agg(
            F.min("saved_at").alias("replaced_at")
        )
        superseded = join_lookup(existing_intervals, first_save_times, ["site"], "left")
        intervals = intervals.unionByName(
            superseded.withColumn(
                "valid_to", coalesce("valid_to", "replaced_at")
            ).select(intervals.columns)
        )
    max_timestamp = timestamp_micros(lit(_MAX_TIMESTAMP_MICROS))
    bounded = intervals.withColumn("valid_to", coalesce("valid_to", max_timestamp))
    merged = merge_intervals(
        bounded,
        ["site", "cond_id", *RULE_DEFINITION_COLUMNS],
        "valid_from",
        "valid_to",
        {},
        DAY,
    )
    valid_to = nullif("valid_to", max_timestamp).alias("valid_to")
    return merged.select(
        "site", "cond_id", "valid_from", valid_to, *RULE_DEFINITION_COLUMNS
    )


def backtest_latest_change(readings: DataFrame, rule_history: DataFrame) -> DataFrame:
    """Count, per site and code, the windows that alert under both of the latest two versions or under only one.

    Rules that share a code are first aggregated to their tightest bounds, so each window joins to each code once.
    """

    def get_tightest_bound(bound: str, rank: int) -> Column:
        agg_func = F.max if bound.endswith("_min") else F.min
        return agg_func(when(col("place") == rank, col(bound)))

    version_ranks = {"new_": 1, "old_": 2}
    limits = (
        get_tightest_bound(bound, rank).alias(prefix + bound)
        for prefix, rank in version_ranks.items()
        for bound in BOUNDS
    )
    latest_versions = normalize_rules(get_latest_versions(rule_history, 2))
    edited_sites = latest_versions.filter(col("place") == 2).select("site")
    code_limits = (
        latest_versions.groupBy("site", "code")
        .agg(*limits)
        .join(edited_sites, "site", "semi")
    )
    # Add a placeholder row per site so that sites without readings keep their codes. Its null means violate no rule.
    windows = window_means(readings).unionByName(
        rule_history.select("site").distinct(), allowMissingColumns=True
    )
    violates_old = breaks_rule(rule_prefix="old_")
    violates_new = breaks_rule(rule_prefix="new_")
    return (
        join_lookup(windows, code_limits, ["site"])
        .groupBy("site", "code")
        .agg(
            count_if(violates_old & violates_new).alias("in_both"),
            count_if(violates_old & ~violates_new).alias("only_old"),
            count_if(violates_new & ~violates_old).alias("only_new"),
        )
    )


def compute_band_hit_rates(readings: DataFrame, rule_history: DataFrame) -> DataFrame:
    """Count the site's readings below and above each full band in the rule history, and compute the hit rate.

    To avoid joining every reading to every band, the bounds are ranked among the site's values as zero-count
    entries. The cost therefore scales with the sum of the two table sizes rather than their product.
    """
    group_keys = ["site", "metric"]
    band_bounds = (
        unpivot_bands(rule_history)
        .filter(is_full_band())
        .withColumn("inverted", col("low") > col("high"))
        .select(
            *group_keys,
            "saved_at",
            "rule_no",
            "inverted",
            posexplode(array("low", "high")).alias("side", "value")
        )
    )
    reading_values = unpivot_metrics(readings, ["site"]).withColumn("count", lit(1))
    bound_values = band_bounds.select(*group_keys, "value", lit(0).alias("count"))
    all_values = reading_values.unionByName(bound_values).filter(is_measured("value"))
    value_counts = all_values.groupBy(*group_keys, "value").agg(
        F.sum("count").alias("count")
    )
    greater_count = col("total") - col("smaller") - col("count")
    hits = when(col("inverted"), col("checked")).otherwise(col("below") + col("above"))
    return (
        band_bounds.join(
            with_cumulative_counts(value_counts, group_keys, range_width=0.25),
            [*group_keys, "value"],
        )
        .groupBy("site", "saved_at", "rule_no", "metric", "inverted")
        .agg(
            F.max("total").alias("checked"),
            min_by("smaller", "side").alias("below"),
            max_by(greater_count, "side").alias("above"),
        )
        .withColumns({"hits": hits, "hit_rate": try_divide(hits, "checked")})
        .drop("inverted")
    )

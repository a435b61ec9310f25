"""Alert delivery checks: duplicates, payload validity and latency. Inputs are decoded alert records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_extract, struct, when

from dewline.functions.numbers import is_outside
from dewline.functions.times import seconds_between
from dewline.scaling.ranks import percentile_rank, get_values_at_ranks
from dewline.schemas import ARRIVAL_ORDER, RECORD_KEYS

_BAND_LABEL_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]+)?)-(-?[0-9]+(?:\.[0-9]+)?)\z"


def deduplicate_alerts(
    reading_alerts: DataFrame, window_alerts: DataFrame
) -> DataFrame:
    """Return the earliest record of each distinct alert, with its number of ``copies`` and ``last_arrived_at``.

    Resent reading alerts are byte-identical, so they are keyed by payload. A re-emitted window alert may have
    different means and emit time, so it is keyed by its bounds, code and message. Malformed records are dropped.
    """

    def deduplicate(
        alerts: DataFrame, key_cols: list[str], value_cols: list[str]
    ) -> DataFrame:
        return (
            alerts.filter(~col("broken"))
            .groupBy("kind", "topic", *key_cols)
            .agg(
                F.min(struct(*ARRIVAL_ORDER, *value_cols)).alias("first"),
                count("*").alias("copies"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
            .select("*", "first.*")
            .select(
                "kind",
                *RECORD_KEYS,
                "arrived_at",
                "payload",
                "copies",
                "last_arrived_at"
            )
        )

    unique_window_alerts = deduplicate(
        window_alerts, ["window.start", "window.end", "code", "message"], ["payload"]
    )
    return deduplicate(reading_alerts, ["payload"], []).unionByName(
        unique_window_alerts
    )


def compute_delivery_latency(
    reading_alerts: DataFrame, window_alerts: DataFrame
) -> DataFrame:
    """Compute exact percentiles of the seconds from event time or window end to broker arrival, per site and kind."""
    reading_latencies, window_latencies = (
        alerts.filter(col(time_col).isNotNull()).select(
            "site", "kind", seconds_between(time_col, "arrived_at").alias("value")
        )
        for alerts, time_col in (
            (reading_alerts, "event_time"),
            (window_alerts, "window_end"),
        )
    )
    percentiles = {"p50_s": 50, "p95_s": 95, "p99_s": 99, "max_s": 100}
    ranks = {
        name: percentile_rank(percentile) for name, percentile in percentiles.items()
    }
    stats = get_values_at_ranks(
        reading_latencies.unionByName(window_latencies),
        ["site", "kind"],
        ranks,
        range_width=1.0,
    )
    return stats.withColumnRenamed("total", "alerts")


def find_invalid_reading_alerts(reading_alerts: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their raw payload and the first matching ``reason``."""
    metric, value, threshold, code = map(col, ("metric", "value", "threshold", "code"))
    low, high = (
        regexp_extract(threshold, _BAND_LABEL_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    reason = (
        when(col("broken"), "broken")
        .when(
            metric.isNull() | value.isNull() | threshold.isNull() | code.isNull(),
            "missing_field",
        )
        .when(
            ~col("topic").endswith(concat(lit("_"), metric, lit("_alerts"))),
            "wrong_topic",
        )
        .when(low.isNull(), "bad_threshold")
        .when(~is_outside(value, low, high), "inside_band")
    )
    validation_results = reading_alerts.select(
        *RECORD_KEYS, "arrived_at", "payload", reason.alias("reason")
    )
    return validation_results.filter(col("reason").isNotNull())

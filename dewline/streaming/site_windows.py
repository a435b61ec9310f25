"""Window alerts with per-site watermarks, so that clock skew at one site cannot close another site's windows.

Spark keeps one watermark per query. This module instead aggregates each batch by site and window, and stores the
partial aggregates of open windows in a state table in the checkpoint directory. A site's latest event always falls
in an open window, so its watermark can be derived from those rows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.times import seconds_between
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.messages import decode_readings, encode_window_alerts
from dewline.operators.rules import parse_rules_typed
from dewline.operators.windows import (
    MEANS,
    OUTSIDE,
    SLIDING_MINUTES,
    Windows,
    build_alert_condition,
    build_window_rule_set,
)
from dewline.scaling.joins import join_lookup
from dewline.schemas import METRICS
from dewline.sources.feeds import EARLIEST, Feed
from dewline.sources.outputs import KeyedTable, LoadId
from dewline.sources.rule_files import read_rule_cells
from dewline.sources.workspace import cached
from dewline.streaming.lifecycle import LIVE_TRIGGER, Trigger, start_foreach_batch
from dewline.streaming.window_alerts import make_audited_publisher

logger = logging.getLogger(__name__)

_WINDOW_KEYS = ["site", "window_start", "window_end"]
_TOTAL_COLUMNS = [
    f"{metric}_{agg_name}" for metric in METRICS for agg_name in ("sum", "count")
]
_OPEN_WINDOWS_SCHEMA = (
    "site STRING, window_start TIMESTAMP, window_end TIMESTAMP, newest TIMESTAMP, "
    "temperature_sum DOUBLE, temperature_count BIGINT, humidity_sum DOUBLE, humidity_count BIGINT"
)


def start_site_window_alerts(
    source: Feed,
    target: Feed,
    *,
    rule_file: str,
    audit_table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    start: str = EARLIEST,
    windows: Windows = SLIDING_MINUTES,
    delay_s: int = WATERMARK_DELAY_S,
    match: str = OUTSIDE,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Publish an alert for each rule violated by the means of a site's finalized window.

    A window is finalized, and emitted once, when its own site reports an event time ``delay_s`` past its end.
    Readings in later batches count only toward windows that are still open. The rule file is read once at startup.
    """
    rule_set = build_window_rule_set(
        parse_rules_typed(read_rule_cells(source.spark, rule_file))
    )
    alert_condition = build_alert_condition(match)
    state_table = KeyedTable(
        source.spark, f"{checkpoint}/open_windows", _OPEN_WINDOWS_SCHEMA, ["site"]
    )
    publish = make_audited_publisher(target, audit_table)
    mean_exprs = {
        mean_col: try_divide(f"{metric}_sum", f"{metric}_count")
        for metric, mean_col in zip(METRICS, MEANS)
    }

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        # The merge commits state only after alerts are published, so a failed batch is retried from the same state.
        def publish_and_evict_windows(
            state_df: DataFrame, new_totals: DataFrame
        ) -> DataFrame:
            totals = _merge_window_totals(state_df, new_totals, delay_s)
            if state_table.version() and (
                late_count := totals.filter("was_finished").count()
            ):
                logger.warning(
                    "job at %s dropped late data of %d windows", checkpoint, late_count
                )
            finalized_windows = totals.filter(
                "is_finished AND NOT was_finished"
            ).withColumns(mean_exprs)
            publish(
                encode_window_alerts(
                    rule_set.match(finalized_windows, alert_condition)
                ),
                load_id,
            )
            return totals.filter("NOT is_finished")

        with cached(_aggregate_windows(batch_df, windows)) as batch_totals:
            state_table.merge(batch_totals, publish_and_evict_windows, load_id)

    readings = decode_readings(source.stream(sites, start, checkpoint)).select(
        "site", "event_time", *METRICS
    )
    return start_foreach_batch(readings, process_batch, checkpoint, trigger)


def _aggregate_windows(readings: DataFrame, windows: Windows) -> DataFrame:
    agg_exprs = (agg_func(metric) for metric in METRICS for agg_func in (F.sum, count))
    totals = readings.groupBy("site", windows.of("event_time")).agg(
        F.max("event_time").alias("newest"),
        *(expr.alias(name) for expr, name in zip(agg_exprs, _TOTAL_COLUMNS)),
    )
    return totals.withColumns(
        {f"window_{bound}": col("window")[bound] for bound in ("start", "end")}
    ).drop("window")


def _merge_window_totals(
    state_df: DataFrame, batch_totals: DataFrame, delay_s: int
) -> DataFrame:
    """Merge window totals, flagging whether the site's watermark had passed each window before and after the batch."""
    combined_df = state_df.withColumn("newest_before", col("newest")).unionByName(
        batch_totals, allowMissingColumns=True
    )
    max_event_times = combined_df.groupBy("site").agg(
        F.max("newest_before").alias("before"), F.max("newest").alias("after")
    )
    totals = combined_df.groupBy(_WINDOW_KEYS).agg(
        F.max("newest").alias("newest"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    return join_lookup(totals, max_event_times, ["site"]).withColumns(
        {
            "was_finished": coalesce(
                seconds_between("window_end", "before") >= delay_s, lit(False)
            ),
            "is_finished": seconds_between("window_end", "after") >= delay_s,
        }
    )

"""Streaming alerts on windowed means: final alerts using static or versioned rules, and provisional alerts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.payloads import payload_text
from dewline.functions.times import add_seconds, utc_date
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.messages import decode_readings, encode_window_alerts
from dewline.operators.rules import normalize_rules, parse_rules_typed
from dewline.operators.windows import (
    OUTSIDE,
    SLIDING_MINUTES,
    Windows,
    breaks_rule,
    window_alerts,
    window_means,
    build_window_rule_set,
)
from dewline.scaling.joins import join_as_of
from dewline.sources.feeds import EARLIEST, Feed
from dewline.sources.outputs import AppendTable, LoadId, VersionedTable
from dewline.sources.rule_files import read_rule_cells
from dewline.streaming.lifecycle import (
    LIVE_TRIGGER,
    BatchHandler,
    Trigger,
    event_time_shift,
    start_foreach_batch,
    skip_empty_batches,
)


def emitted_alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the audit table in which :func:`start_window_alerts` records each alert before publishing it."""
    return AppendTable(spark, path, "topic STRING, payload_text STRING")


def versioned_alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of :func:`start_live_rule_alerts`."""
    schema = (
        "site STRING, window_start TIMESTAMP, saved_at TIMESTAMP, rule_no BIGINT, t_avg DOUBLE, h_avg DOUBLE, "
        "code STRING, message STRING"
    )
    return AppendTable(spark, path, schema)


def provisional_alerts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table of :func:`start_provisional_alerts`."""
    schema = "site STRING, window_start TIMESTAMP, code STRING, t_avg DOUBLE, h_avg DOUBLE, alert_day DATE"
    return VersionedTable(spark, path, schema, partition_by=["alert_day"])


def start_window_alerts(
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

    A window is finalized, and emitted once, when any site reports an event time ``delay_s`` past its end.
    The rule file is read once at startup. After a restart, open windows are evaluated against the reloaded rules.
    """
    rules = parse_rules_typed(read_rule_cells(source.spark, rule_file))
    means = _finalized_window_means(
        source.stream(sites, start, checkpoint), windows, delay_s, checkpoint
    )
    alerts = encode_window_alerts(window_alerts(means, rules, match))
    return start_foreach_batch(
        alerts, make_audited_publisher(target, audit_table), checkpoint, trigger
    )


def make_audited_publisher(target: Feed, audit_table: str) -> BatchHandler:
    """Return a handler that appends each non-empty batch of messages to the audit table and then publishes it."""
    audit_log = emitted_alerts_table(target.spark, audit_table)

    def audit_and_publish(messages: DataFrame, load_id: LoadId) -> None:
        audit_log.append(
            messages.withColumn("payload_text", payload_text(messages["payload"])),
            load_id,
        )
        target.publish(messages, load_id)

    return skip_empty_batches(audit_and_publish)


def start_live_rule_alerts(
    source: Feed,
    read_rule_history: Callable[[], DataFrame],
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    windows: Windows = SLIDING_MINUTES,
    delay_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Evaluate each finalized window against its site's rules as of the window's end.

    ``read_rule_history`` is called for every batch, so new rule versions take effect without a restart.
    """
    output_table = versioned_alerts_table(source.spark, table)

    def evaluate_rules(means: DataFrame, load_id: LoadId) -> None:
        rules = normalize_rules(read_rule_history())
        output_table.append(
            join_as_of(means, rules, "site", "window_end", "saved_at").filter(
                breaks_rule()
            ),
            load_id,
        )

    finalized_means = _finalized_window_means(
        source.stream(sites), windows, delay_s, checkpoint
    )
    return start_foreach_batch(
        finalized_means, skip_empty_batches(evaluate_rules), checkpoint, trigger
    )


def start_provisional_alerts(
    readings: DataFrame,
    rules: DataFrame,
    *,
    table: str,
    checkpoint: str,
    windows: Windows = SLIDING_MINUTES,
    final_after_s: int | None = None,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of alert codes triggered by each window's running means, retracting any that no longer apply.

    Windows can be updated indefinitely unless ``final_after_s`` sets a watermark, which also bounds the state.
    Only the date partitions affected by a batch are rewritten.
    """
    rule_set = build_window_rule_set(rules)
    output_table = provisional_alerts_table(readings.sparkSession, table)

    def replace_window_alerts(
        existing_alerts: DataFrame, means: DataFrame
    ) -> DataFrame:
        new_alerts = (
            rule_set.match(means, breaks_rule())
            .select(existing_alerts.columns)
            .distinct()
        )
        return existing_alerts.join(
            means, ["site", "window_start"], "anti"
        ).unionByName(new_alerts)

    def merge_batch(means: DataFrame, load_id: LoadId) -> None:
        output_table.merge(means, replace_window_alerts, load_id)

    if final_after_s is not None:
        readings = readings.withWatermark("event_time", f"{final_after_s} seconds")
    updated_means = window_means(readings, windows).withColumn(
        "alert_day", utc_date("window_start")
    )
    return start_foreach_batch(
        updated_means,
        skip_empty_batches(merge_batch),
        checkpoint,
        trigger,
        mode="update",
    )


def _finalized_window_means(
    records: DataFrame, windows: Windows, delay_s: int, checkpoint: str
) -> DataFrame:
    shift_s = event_time_shift(records.sparkSession, checkpoint, windows.slide_s)
    shifted_readings = decode_readings(records).withColumn(
        "event_time", add_seconds("event_time", shift_s)
    )
    means = window_means(
        shifted_readings.withWatermark("event_time", f"{delay_s} seconds"), windows
    )
    return means.withColumns(
        {
            bound: add_seconds(bound, -shift_s)
            for bound in ("window_start", "window_end")
        }
    )

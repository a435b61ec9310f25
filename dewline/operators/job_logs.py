"""Log parsing for the window alert job. Inputs have one row per log line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    first,
    flatten,
    floor,
    lead,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from dewline.functions.payloads import with_json_fields
from dewline.functions.projections import with_columns_once
from dewline.functions.topics import topic_name
from dewline.scaling.joins import join_lookup
from dewline.scaling.runs import BUCKET_COLUMN, collapse_runs
from dewline.schemas import WINDOW_ALERT_MESSAGE_SCHEMA

# Prefix that precedes an alert's payload in a log message.
ALERT_MARKER = "Spark alert: "

LINES_PER_BUCKET = 10_000

# An entry starts with a UTC timestamp and a log level, which is wrapped in ANSI colour codes in terminal output.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"
_ANSI_COLOUR_PATTERN = r"(?:\x1b\[[0-9]+m)*+"
_ENTRY_START_PATTERN = rf"\A{_TIMESTAMP_PATTERN} {_ANSI_COLOUR_PATTERN}(?:DEBUG|INFO|WARNING|ERROR|CRITICAL){_ANSI_COLOUR_PATTERN} "
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")


def parse_log_entries(
    lines: DataFrame, lines_per_slice: int = LINES_PER_BUCKET
) -> DataFrame:
    """Return one row per log entry, with continuation lines such as stack traces concatenated into ``detail``.

    Files are bucketed by line number, so one large log parallelises like many small ones. Lines preceding a
    file's first entry, including every line of a file in another format, are dropped before the shuffle.
    """
    starts_entry = col("logged_at").isNotNull()
    parsed_lines = _with_entry_fields(lines)
    first_entries = (
        parsed_lines.filter(starts_entry)
        .groupBy("file_path")
        .agg(F.min("line_no").alias("first_entry"))
    )
    bucketed_lines = (
        join_lookup(parsed_lines, first_entries, ["file_path"])
        .filter(col("line_no") >= col("first_entry"))
        .select(
            "file_path",
            "line_no",
            floor(col("line_no") / lines_per_slice).alias(BUCKET_COLUMN),
            when(
                starts_entry, struct("site", "logged_at", "severity", "message")
            ).alias("entry"),
            when(~starts_entry, array(struct("line_no", "line_text"))).alias("extra"),
        )
    )
    is_entry = col("entry").isNotNull()
    next_is_entry = lead(is_entry, default=False).over(
        Window.partitionBy("file_path", BUCKET_COLUMN).orderBy("line_no")
    )
    aggregations = {
        "entry": lambda entry: first(entry, ignorenulls=True),
        "extra": lambda extra: flatten(collect_list(extra)),
    }
    entries = collapse_runs(
        bucketed_lines, ["file_path"], "line_no", is_entry, next_is_entry, aggregations
    )
    detail = when(size("extra") > 0, array_join(sort_array("extra")["line_text"], "\n"))
    return entries.select(
        "file_path",
        "line_no",
        "entry.*",
        size("extra").cast("long").alias("extra_lines"),
        detail.alias("detail"),
    )


def extract_logged_alerts(lines: DataFrame) -> DataFrame:
    """Extract well-formed alerts from the logs as ``topic``, ``payload`` and ``logged_at``."""
    entries = _with_entry_fields(lines.filter(col("line_text").contains(ALERT_MARKER)))
    alerts = entries.filter(
        col("logged_at").isNotNull() & col("message").startswith(ALERT_MARKER)
    ).select(
        topic_name("site", "window").alias("topic"),
        substr("message", lit(len(ALERT_MARKER) + 1)).alias("text"),
        "logged_at",
    )
    return (
        with_json_fields(alerts, col("text"), WINDOW_ALERT_MESSAGE_SCHEMA)
        .filter(~col("broken"))
        .select("topic", col("text").cast("binary").alias("payload"), "logged_at")
    )


def find_undelivered_alerts(alerts: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct logged alerts with no byte-identical record in their topic, with their earliest ``logged_at``.

    Uses an aggregation instead of an anti-join, so duplicates of a frequently resent alert combine before the shuffle.
    """
    return (
        alerts.unionByName(records.select("topic", "payload"), allowMissingColumns=True)
        .groupBy("topic", "payload")
        .agg(
            F.min("logged_at").alias("logged_at"),
            bool_or(col("logged_at").isNull()).alias("delivered"),
        )
        .filter(~col("delivered"))
        .drop("delivered")
    )


def _with_entry_fields(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``severity`` and ``message``. ``logged_at`` is null unless the line starts an entry."""
    prefix = col("_start")
    timestamp_str = concat(
        replace(substring(prefix, 1, _TIMESTAMP_LENGTH), lit(","), lit(".")), lit("Z")
    )
    fields = {
        "logged_at": when(prefix != "", timestamp_str.try_cast("timestamp")),
        "severity": regexp_extract(prefix, "[A-Z]+", 0),
        "message": substr("line_text", length(prefix) + 1),
    }
    return with_columns_once(
        lines.withColumn(
            "_start", regexp_extract("line_text", _ENTRY_START_PATTERN, 0)
        ),
        fields,
    )

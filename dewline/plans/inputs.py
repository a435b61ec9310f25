"""Helpers that load and prepare plan inputs from the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from dewline.functions.topics import READING_ALERTS, WINDOW_ALERTS, Channel
from dewline.operators.messages import (
    decode_reading_alerts,
    decode_window_alerts,
    with_message_fields,
)
from dewline.operators.rules import parse_rules_typed
from dewline.schemas import READING_ALERT_MESSAGE_SCHEMA, WINDOW_ALERT_MESSAGE_SCHEMA
from dewline.sources.feeds import FolderFeed
from dewline.sources.locations import StoragePath
from dewline.sources.rule_files import write_rule_file
from dewline.sources.tables import read_records, read_table, table_path


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive of parsed readings."""
    return read_table(spark, data_dir, "readings")


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every saved version of the site-specific rules."""
    return read_table(spark, data_dir, "rule_history")


def load_common_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rules shared by all sites, parsed into the types that window alerts expect."""
    return parse_rules_typed(read_table(spark, data_dir, "alert_conditions"))


def export_common_rules(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Export the shared rules verbatim to the CSV file that the alert jobs read, and return its path."""
    path = f"{folder}/rules.csv"
    write_rule_file(read_table(spark, data_dir, "alert_conditions"), path)
    return path


def reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the stored temperature and humidity alerts."""
    return decode_reading_alerts(read_records(spark, data_dir, READING_ALERTS))


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the stored window alerts."""
    return decode_window_alerts(read_records(spark, data_dir, WINDOW_ALERTS))


def load_reading_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored temperature and humidity alerts, keeping timestamps as raw strings."""
    return with_message_fields(
        read_records(spark, data_dir, READING_ALERTS), READING_ALERT_MESSAGE_SCHEMA
    )


def load_window_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored window alerts, keeping timestamps as raw strings."""
    return with_message_fields(
        read_records(spark, data_dir, WINDOW_ALERTS), WINDOW_ALERT_MESSAGE_SCHEMA
    )


def open_stored_feed(
    spark: SparkSession,
    data_dir: str,
    channel: Channel,
    max_files_per_batch: int | None = None,
) -> FolderFeed:
    """Open a channel's stored records as a streaming source. Unlike a live feed, the table must already exist."""
    path = table_path(data_dir, channel.name)
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"table {path} is missing")
    return FolderFeed(spark, channel, path, max_files_per_batch)


def split_at_time_midpoint(df: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or before the midpoint of the time range and those after it.

    ``time_col`` must not contain nulls.
    """
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    midpoint = timestamp_micros(
        lit(0 if min_micros is None else (min_micros + max_micros) // 2)
    )
    return df.filter(col(time_col) <= midpoint), df.filter(col(time_col) > midpoint)

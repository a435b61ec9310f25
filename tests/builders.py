"""Builders for small test inputs. Times are given as seconds after ``START``."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dewline.functions.topics import Channel
from dewline.schemas import FEED_SCHEMA, RULE_FILE_COLUMNS, TABLE_SCHEMAS
from dewline.sources.feeds import FolderFeed
from dewline.sources.outputs import LoadId
from dewline.sources.tables import table_path

START = datetime(2026, 3, 8)
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_id_counter = count()


def at(seconds: float | None) -> datetime | None:
    """Return ``START`` plus ``seconds`` as a naive UTC datetime, for comparing results."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def utc_at(seconds: float) -> datetime:
    """Return ``START`` plus ``seconds`` as a timezone-aware UTC datetime, for passing as a parameter."""
    return at(seconds).replace(tzinfo=UTC)


def format_sensor_timestamp(seconds: float) -> str:
    """Format a time as the ISO 8601 string that sensors emit."""
    return utc_at(seconds).isoformat(timespec="milliseconds")


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def readings(
    spark: SparkSession, rows: Iterable[tuple], site: str = "mill"
) -> DataFrame:
    """Build readings with no arrival delay from ``(sensor_id, seconds, temperature[, humidity])`` tuples."""
    padded_rows = ((*row, 50.0)[:4] for row in rows)
    full_rows = (
        (site, sensor, at(seconds), t, h, at(seconds or 0))
        for sensor, seconds, t, h in padded_rows
    )
    return make_df(spark, full_rows, TABLE_SCHEMAS["readings"])


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write each DataFrame as a named Parquet table and return the directory for a plan to read."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), table_path(str(folder), name))
    return str(folder)


def make_rule_cells(spark: SparkSession, *lines: str) -> DataFrame:
    """Build a DataFrame of raw rule cells from unquoted CSV lines. Empty cells become null."""
    return make_df(
        spark,
        ([cell or None for cell in line.split(",")] for line in lines),
        TABLE_SCHEMAS["alert_conditions"],
    )


def rule_file(folder: Path, *lines: str) -> str:
    """Write or overwrite ``rules.csv`` in ``folder`` and return its path."""
    path = folder / "rules.csv"
    path.write_text("\n".join([",".join(RULE_FILE_COLUMNS), *lines]) + "\n")
    return str(path)


def make_reading_message(
    sensor_id: int | None,
    seconds: float,
    temperature: float | None,
    humidity: float = 50.0,
) -> bytes:
    """Build the raw JSON payload of a sensor message."""
    fields = {
        "sensor_id": sensor_id,
        "ts": format_sensor_timestamp(seconds),
        "temperature": temperature,
        "humidity": humidity,
    }
    return json.dumps(fields).encode()


def make_alert_message(
    sensor_id: int, seconds: float, code: str | None = "1", value: float = 45.0
) -> bytes:
    """Build a reading alert payload with the fields that the streaming jobs use."""
    return json.dumps(
        {
            "sensor_id": sensor_id,
            "ts": format_sensor_timestamp(seconds),
            "value": value,
            "code": code,
        }
    ).encode()


def records(
    spark: SparkSession, channel: Channel, topic: str, payloads: Iterable[bytes | None]
) -> DataFrame:
    """Build labelled broker records whose offsets and arrival times increase across calls."""
    rows = (
        (topic, 0, offset, at(offset), payload)
        for payload, offset in zip(payloads, _id_counter)
    )
    return channel.label(make_df(spark, rows, FEED_SCHEMA))


def append_to_feed(
    feed: FolderFeed, topic: str, payloads: Iterable[bytes | None]
) -> None:
    """Append one file of records to a feed."""
    feed.store(
        records(feed.spark, feed.channel, topic, payloads).coalesce(1),
        LoadId("test", next(_id_counter)),
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Delete a checkpoint's latest commit to simulate a crash between writing a batch's output and committing it."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

"""The alerting application: four independent streaming jobs that share only their feeds."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from dewline.functions.topics import CHANNELS
from dewline.operators.monitoring import LATEST_RECORDS_LIMIT
from dewline.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from dewline.operators.windows import OUTSIDE
from dewline.sources.feeds import EARLIEST, Feed, FolderFeed
from dewline.sources.kafka import Broker, KafkaFeed
from dewline.sources.locations import StoragePath
from dewline.sources.tables import table_path
from dewline.streaming.lifecycle import (
    AVAILABLE_NOW_TRIGGER,
    EVERY_SECOND_TRIGGER,
    LIVE_TRIGGER,
    QueryGroup,
    Trigger,
)
from dewline.streaming.monitoring import start_alert_audit, start_feed_monitor
from dewline.streaming.reading_alerts import start_reading_alerts
from dewline.streaming.site_windows import start_site_window_alerts
from dewline.streaming.window_alerts import start_window_alerts

# Subdirectories of the application directory.
AUDIT_TABLE = "audit"
EMITTED_TABLE = "emitted_window_alerts"
MONITOR_TABLES = "monitor"
CHECKPOINTS = "checkpoints"


class Feeds(NamedTuple):
    """The application's feeds, one per channel."""

    sensors: Feed
    reading_alerts: Feed
    window_alerts: Feed


def open_feeds(
    spark: SparkSession, source: Broker | str, rate_limit: int | None = None
) -> Feeds:
    """Open the feeds on a Kafka broker or in a directory. ``rate_limit`` caps records or files per batch."""
    if isinstance(source, Broker):
        return Feeds(
            *(KafkaFeed(spark, channel, source, rate_limit) for channel in CHANNELS)
        )
    return Feeds(
        *(
            FolderFeed(spark, channel, table_path(source, channel.name), rate_limit)
            for channel in CHANNELS
        )
    )


def start_alerting(
    feeds: Feeds,
    *,
    rule_file: str,
    folder: str,
    sites: Sequence[str] | None = None,
    reading_alerts: bool = True,
    window_alerts: bool = True,
    audit: bool = True,
    monitor: bool = True,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    match: str = OUTSIDE,
    start: str = EARLIEST,
    latest: int = LATEST_RECORDS_LIMIT,
    site_watermarks: bool = False,
    trigger: Trigger = LIVE_TRIGGER,
    reading_trigger: Trigger | None = None,
) -> QueryGroup:
    """Start the enabled jobs, each with its own checkpoint and tables under ``folder``.

    With the live trigger, reading alerts default to a faster one-second trigger. ``site_watermarks`` closes
    windows using a separate watermark per site and cannot be changed for an existing ``folder``. If a job fails
    to start, the jobs already started are stopped.
    """
    start_fns = {}
    triggers = {
        "reading_alerts": reading_trigger
        or (EVERY_SECOND_TRIGGER if trigger == LIVE_TRIGGER else trigger)
    }
    if reading_alerts:
        options = {"rule_file": rule_file, "start": start, "thresholds": thresholds}
        start_fns["reading_alerts"] = partial(
            start_reading_alerts, feeds.sensors, feeds.reading_alerts, **options
        )
    if window_alerts:
        saved_mode = (
            StoragePath(feeds.sensors.spark, folder) / "site_watermarks"
        ).remembered(lambda: str(site_watermarks))
        if saved_mode != str(site_watermarks):
            raise ValueError(f"{folder} was started with the other kind of watermark")
        options = {
            "rule_file": rule_file,
            "start": start,
            "match": match,
            "audit_table": f"{folder}/{EMITTED_TABLE}",
        }
        start_window_job = (
            start_site_window_alerts if site_watermarks else start_window_alerts
        )
        start_fns["window_alerts"] = partial(
            start_window_job, feeds.sensors, feeds.window_alerts, **options
        )
    if audit:
        alert_feeds = [feeds.reading_alerts, feeds.window_alerts]
        start_fns["audit"] = partial(
            start_alert_audit, alert_feeds, table=f"{folder}/{AUDIT_TABLE}"
        )
    if monitor:
        start_fns["monitor"] = partial(
            start_feed_monitor,
            feeds,
            folder=f"{folder}/{MONITOR_TABLES}",
            latest=latest,
        )

    with ExitStack() as cleanup_stack:
        jobs = cleanup_stack.enter_context(QueryGroup())
        for name, start_fn in start_fns.items():
            checkpoint = f"{folder}/{CHECKPOINTS}/{name}"
            jobs.queries[name] = start_fn(
                checkpoint=checkpoint, sites=sites, trigger=triggers.get(name, trigger)
            )
        cleanup_stack.pop_all()
    return jobs


def serve_sites(
    feeds: Feeds,
    *,
    rule_file: str,
    folder: str,
    sites: Sequence[str] | None = None,
    start: str = EARLIEST,
    until: Callable[[], bool] | None = None,
) -> None:
    """Run the reading and window alert jobs with per-site watermarks, resuming from checkpoints in ``folder``.

    If ``until`` is given, keep running, even while the feeds are idle, until it returns true. Otherwise, process
    the currently available data and return.
    """
    options = {"rule_file": rule_file, "folder": folder, "sites": sites, "start": start}
    trigger = AVAILABLE_NOW_TRIGGER if until is None else LIVE_TRIGGER
    with start_alerting(
        feeds,
        audit=False,
        monitor=False,
        site_watermarks=True,
        trigger=trigger,
        **options,
    ) as jobs:
        jobs.wait(until or (lambda: False))

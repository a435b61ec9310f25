"""Alert on temperature and humidity readings, and query their history.

Feeds are Parquet folders under --feeds. Without that option they are Kafka topics, configured through the
DEWLINE_KAFKA_SERVERS, _USERNAME, _PASSWORD, _SECURITY_PROTOCOL and _SASL_MECHANISM environment variables.
"""

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dewline.jobs.publishing import publish_readings
from dewline.operators.lateness import TRIGGER_INTERVAL_S
from dewline.operators.monitoring import LATEST_RECORDS_LIMIT, build_monitor_panels
from dewline.operators.rules import DEFAULT_THRESHOLDS, Thresholds
from dewline.operators.windows import INSIDE, OUTSIDE
from dewline.plans.catalogue import all_plans
from dewline.session import build_session
from dewline.sources.feeds import EARLIEST, START_POSITIONS
from dewline.sources.kafka import Broker
from dewline.sources.synthetic import (
    READING_INTERVAL_S,
    generate_readings,
    generate_sensors,
)
from dewline.streaming.application import (
    MONITOR_TABLES,
    Feeds,
    open_feeds,
    start_alerting,
)
from dewline.streaming.lifecycle import JobFailedError
from dewline.streaming.monitoring import MonitorTables

logger = logging.getLogger(__name__)

_JOBS = ("reading-alerts", "window-alerts", "audit", "monitor")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.error(str(error))
    except JobFailedError as error:
        logger.error("%s: %s", error, error.__cause__)
        return 1
    return 0


def _run_alert_jobs(options: argparse.Namespace) -> None:
    """Run the alert jobs, the audit and the monitor until interrupted."""
    jobs = start_alerting(
        _open_feeds(options, options.rate_limit),
        rule_file=options.rules,
        folder=options.state,
        sites=options.site,
        thresholds=Thresholds(
            options.temp_threshold, options.hum_low, options.hum_high
        ),
        match=options.match,
        start=options.starting_offsets,
        latest=options.max_rows,
        site_watermarks=options.watermark == "site",
        trigger={"processingTime": f"{options.trigger_seconds} seconds"},
        reading_trigger={
            "processingTime": f"{options.reading_trigger_seconds} seconds"
        },
        **{job.replace("-", "_"): job in options.jobs for job in _JOBS},
    )
    with jobs:
        if options.until_idle:
            jobs.drain()
            return
        stop_event = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        logger.info("running %s", ", ".join(jobs.queries))
        jobs.wait(until=stop_event.is_set)
    logger.info("stopped")


def _show_status(options: argparse.Namespace) -> None:
    """Show the monitor's counters and each feed's latest messages."""
    tables = MonitorTables(
        _create_session(options), f"{options.state}/{MONITOR_TABLES}"
    )
    site_filter = col("site").isin(options.site) if options.site else lit(True)
    panels = {
        "counters": tables.counters.read().orderBy("site"),
        **build_monitor_panels(tables.latest.read()),
    }
    for title, df in panels.items():
        print(title)
        filtered = df.filter(site_filter)
        filtered.show(options.rows or filtered.count(), truncate=False)


def _publish(options: argparse.Namespace) -> None:
    """Publish a table of readings, or synthetic readings, to the sensor topics."""
    if not (options.readings or options.site):
        raise ValueError("made-up readings need at least one --site")
    target = _open_feeds(options).sensors
    readings = (
        target.spark.read.parquet(options.readings)
        if options.readings
        else _generate_synthetic_readings(target.spark, options)
    )
    publish_readings(
        readings.filter(col("site").isin(options.site)) if options.site else readings,
        target,
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    result = all_plans()[options.name](_create_session(options), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, plan in all_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.local_cores)


def _open_feeds(options: argparse.Namespace, rate_limit: int | None = None) -> Feeds:
    broker = None if options.feeds else Broker.from_environment(os.environ)
    if not (options.feeds or broker):
        raise ValueError("give --feeds, or set DEWLINE_KAFKA_SERVERS")
    return open_feeds(_create_session(options), broker or options.feeds, rate_limit)


def _generate_synthetic_readings(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Generate readings ending at the current time, so they do not advance the watermark past real readings."""
    sensors = generate_sensors(
        spark, options.site, options.sensors, first_id=options.sensor_id
    )
    start = datetime.now(UTC) - timedelta(
        seconds=options.interval * (options.count - 1)
    )
    return generate_readings(sensors, start, options.count, options.interval)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dewline", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit says",
    )
    commands = parser.add_subparsers(required=True)
    handlers = {
        "alert": _run_alert_jobs,
        "status": _show_status,
        "publish": _publish,
        "query": _run_query,
        "list": _list_queries,
    }
    for name, handler in handlers.items():
        commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        ).set_defaults(command=handler)
    alert, status, publish, query = (
        commands.choices[name] for name in ("alert", "status", "publish", "query")
    )

    for command in (alert, status, publish):
        command.add_argument(
            "--site",
            action="append",
            help="a site's topic prefix; repeatable; default: all",
        )
    for command in (alert, publish):
        command.add_argument("--feeds", help="folder of the feeds; default: Kafka")
    for command in (alert, status):
        command.add_argument(
            "--state", required=True, help="shared folder for checkpoints and tables"
        )

    alert.add_argument("--rules", required=True, help="rule file (header CSV)")
    alert.add_argument(
        "--jobs", nargs="+", choices=_JOBS, default=_JOBS, help="default: all"
    )
    alert.add_argument(
        "--starting-offsets",
        choices=START_POSITIONS,
        default=EARLIEST,
        help="of a first start",
    )
    alert.add_argument(
        "--match",
        choices=(OUTSIDE, INSIDE),
        default=OUTSIDE,
        help="where a window's mean alerts",
    )
    for name, default in vars(DEFAULT_THRESHOLDS).items():
        alert.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help="used if no rule loads",
        )
    alert.add_argument(
        "--max-rows",
        type=int,
        default=LATEST_RECORDS_LIMIT,
        help="latest messages kept per topic",
    )
    alert.add_argument(
        "--rate-limit", type=int, help="Kafka records, or files, per batch"
    )
    alert.add_argument(
        "--trigger-seconds",
        type=int,
        default=TRIGGER_INTERVAL_S,
        help="time between batches",
    )
    alert.add_argument(
        "--reading-trigger-seconds",
        type=int,
        default=1,
        help="the same for reading alerts",
    )
    alert.add_argument(
        "--watermark",
        choices=("fleet", "site"),
        default="fleet",
        help="whose clocks close a window",
    )
    alert.add_argument(
        "--until-idle", action="store_true", help="stop once every job has caught up"
    )

    status.add_argument("--rows", type=int, help="rows to show per panel; default: all")

    source = publish.add_mutually_exclusive_group(required=True)
    source.add_argument("--readings", help="Parquet table of readings")
    source.add_argument(
        "--count", type=int, help="make up this many readings per sensor"
    )
    publish.add_argument(
        "--sensors", type=int, default=1, help="made-up sensors per site"
    )
    publish.add_argument("--sensor-id", type=int, help="id of the first made-up sensor")
    publish.add_argument(
        "--interval",
        type=float,
        default=READING_INTERVAL_S,
        help="seconds between made-up readings",
    )

    query.add_argument(
        "name", choices=all_plans(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    query.add_argument(
        "--output",
        help="write the whole result here as Parquet instead of showing its start",
    )
    return parser

"""Test the streaming alert jobs across micro-batches, restarts, rule changes and failures."""

import json
import os

import pytest
from pyspark.sql.functions import col, expr

from dewline.functions.topics import CHANNELS
from dewline.operators.messages import decode_reading_alerts, decode_window_alerts
from dewline.operators.monitoring import count_records
from dewline.operators.rules import parse_rules_typed
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.feeds import LATEST, FolderFeed
from dewline.sources.outputs import LoadId
from dewline.streaming import window_alerts
from dewline.streaming.application import Feeds, serve_sites, start_alerting
from dewline.streaming.lifecycle import (
    AVAILABLE_NOW_TRIGGER,
    EVERY_SECOND_TRIGGER,
    JobFailedError,
    QueryGroup,
    await_queries,
)
from dewline.streaming.monitoring import (
    MonitorTables,
    read_alert_audit,
    start_alert_audit,
    start_feed_monitor,
)
from tests.builders import (
    at,
    append_to_feed,
    delete_last_commit,
    make_df,
    utc_at,
    make_reading_message,
    readings,
    make_rule_cells,
    rule_file,
)
from tests.comparing import assert_same_rows, collect_rows

ANY_TEMPERATURE_RULE = "1,,,-2,-1,{code},"


class FailingFeed(FolderFeed):
    """A feed whose writes fail inside Spark tasks with a long Java stack trace."""

    def publish(self, messages, load):
        super().publish(
            messages.withColumn(
                "payload", expr("binary(reflect('java.net.URI', 'create', ' '))")
            ),
            load,
        )


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(
        *(
            FolderFeed(spark, channel, f"{tmp_path}/{channel.name}")
            for channel in CHANNELS
        )
    )


def send_readings(feeds, *points, site="mill"):
    append_to_feed(
        feeds.sensors,
        f"{site}_building_sensors",
        [make_reading_message(1, *point) for point in points],
    )


def start_windows(feeds, tmp_path, code="a", **options):
    paths = {"audit_table": f"{tmp_path}/audit", "checkpoint": f"{tmp_path}/checkpoint"}
    rules_path = rule_file(tmp_path, ANY_TEMPERATURE_RULE.format(code=code))
    options = {
        "rule_file": rules_path,
        "trigger": AVAILABLE_NOW_TRIGGER,
        **paths,
        **options,
    }
    return window_alerts.start_window_alerts(
        feeds.sensors, feeds.window_alerts, **options
    )


def read_published_windows(feeds):
    return decode_window_alerts(feeds.window_alerts.read()).select(
        "window_start", "t_avg", "code"
    )


def test_restart_restores_open_windows_and_applies_new_rules(
    spark, feeds, tmp_path, caplog
):
    send_readings(feeds, (5, 10), (35, 20), (70, 30))
    await_queries(windows=start_windows(feeds, tmp_path, "old"))
    delete_last_commit(tmp_path / "checkpoint")
    send_readings(feeds, (20, 1000), (40, 40), (600, 0))
    jobs = await_queries(windows=start_windows(feeds, tmp_path, "new"))

    expected = [
        (at(-30), 10, "old"),
        (at(0), 15, "old"),
        (at(30), 30, "new"),
        (at(60), 30, "new"),
    ]
    assert_same_rows(read_published_windows(feeds), expected)
    assert jobs.late_groups == 2 and "dropped late data" in caplog.text
    audit = window_alerts.emitted_alerts_table(spark, f"{tmp_path}/audit").read()
    assert_same_rows(
        audit,
        collect_rows(
            feeds.window_alerts.read().select("topic", col("payload").cast("string"))
        ),
    )


def test_late_reading_counts_only_in_open_window_when_rate_limited(
    spark, feeds, tmp_path
):
    for points in (
        [(5, 10), (35, 20)],
        [(75, 30)],
        [(80, 40)],
        [(20, 1000), (40, 50), (600, 0)],
    ):
        send_readings(feeds, *points)
    rate_limited_feed = FolderFeed(
        spark, feeds.sensors.channel, f"{tmp_path}/sensor_feed", max_files_per_batch=1
    )
    await_queries(
        windows=start_windows(feeds._replace(sensors=rate_limited_feed), tmp_path)
    )
    assert_same_rows(
        read_published_windows(feeds).drop("code"),
        [(at(-30), 10), (at(0), 15), (at(30), 35), (at(60), 35)],
    )


def test_running_job_ignores_rule_file_changes_and_other_sites(feeds, tmp_path):
    with QueryGroup(
        windows=start_windows(
            feeds, tmp_path, "old", sites=["mill"], trigger=EVERY_SECOND_TRIGGER
        )
    ) as jobs:
        rule_file(tmp_path, ANY_TEMPERATURE_RULE.format(code="new"))
        send_readings(feeds, (5, 99), (9000, 99), site="depot")
        send_readings(feeds, (5, 10), (40, 10))
        jobs.drain()
    assert not jobs.queries["windows"].isActive
    assert_same_rows(read_published_windows(feeds), [(at(-30), 10, "old")])


def test_latest_skips_backlog_only_on_first_start(feeds, tmp_path):
    with pytest.raises(ValueError, match="earliest, latest"):
        start_windows(feeds, tmp_path, start="newest")
    for points in ([(5, 99), (9000, 99)], [(5, 10), (40, 10)]):
        send_readings(feeds, *points)
        await_queries(windows=start_windows(feeds, tmp_path, start=LATEST))
    assert_same_rows(read_published_windows(feeds), [(at(-30), 10, "a")])


@pytest.mark.parametrize("pruned_files", [0, 10])
def test_latest_reads_new_files_regardless_of_mtime(
    feeds, tmp_path, monkeypatch, pruned_files
):
    monkeypatch.setattr("dewline.sources.feeds._PRUNED_FILES", pruned_files)
    for points in ([(5, 99)], [(5, 10), (40, 10)]):
        send_readings(feeds, *points)
        for path in (tmp_path / "sensor_feed").rglob("*.parquet"):
            os.utime(path, (1e9, 1e9))
        await_queries(windows=start_windows(feeds, tmp_path, start=LATEST))
    assert_same_rows(read_published_windows(feeds), [(at(-30), 10, "a")])


def test_pre_epoch_timestamps_still_trigger_alerts(feeds, tmp_path):
    reset_s = -utc_at(0).timestamp() - 7_200
    send_readings(feeds, (reset_s + 5, 10), (0, 20))
    await_queries(windows=start_windows(feeds, tmp_path))
    assert_same_rows(
        read_published_windows(feeds),
        [(at(reset_s - 30), 10, "a"), (at(reset_s), 10, "a")],
    )


def test_watermarks_are_independent_per_site(feeds, tmp_path):
    options = {
        "rule_file": rule_file(tmp_path, ANY_TEMPERATURE_RULE.format(code="a")),
        "folder": str(tmp_path),
    }
    send_readings(feeds, (5, 10), (40, 20))
    send_readings(feeds, (9000, 99), site="depot")
    serve_sites(feeds, **options)
    delete_last_commit(tmp_path / "checkpoints" / "window_alerts")
    send_readings(feeds, (10, 60), (70, 0))
    for _ in range(2):
        serve_sites(feeds, **options)
    assert_same_rows(
        read_published_windows(feeds), [(at(-30), 10, "a"), (at(0), 30, "a")]
    )
    assert feeds.reading_alerts.read().count() == 5
    with pytest.raises(ValueError, match="watermark"):
        start_alerting(feeds, **options)


def test_live_reading_alerts_do_not_wait_for_window_trigger(spark, feeds, tmp_path):
    def send_once_and_check_for_alert():
        if not sent and all(query.lastProgress for query in spark.streams.active):
            send_readings(feeds, (0, 10))
            sent.append(True)
        return not feeds.reading_alerts.read().isEmpty()

    sent = []
    rules_path = rule_file(tmp_path, ANY_TEMPERATURE_RULE.format(code="a"))
    with start_alerting(
        feeds,
        rule_file=rules_path,
        folder=f"{tmp_path}/all",
        audit=False,
        monitor=False,
    ) as jobs:
        intervals = {
            name: query._jsq.streamingQuery().trigger().intervalMs()
            for name, query in jobs.queries.items()
        }
    assert intervals == {"reading_alerts": 1_000, "window_alerts": 30_000}
    serve_sites(
        feeds,
        rule_file=rules_path,
        folder=f"{tmp_path}/service",
        until=send_once_and_check_for_alert,
    )
    assert sent and not spark.streams.active


def test_failed_job_is_reported_by_name_and_stops_other_jobs(spark, feeds, tmp_path):
    send_readings(feeds, (0, 10))
    failing_feeds = feeds._replace(
        reading_alerts=FailingFeed(
            spark, feeds.reading_alerts.channel, f"{tmp_path}/failing"
        )
    )
    options = {
        "rule_file": f"{tmp_path}/none.csv",
        "folder": str(tmp_path),
        "monitor": False,
    }
    jobs = start_alerting(failing_feeds, window_alerts=False, **options)
    assert list(jobs.queries) == ["reading_alerts", "audit"]
    with pytest.raises(JobFailedError, match="reading_alerts"), jobs:
        jobs.wait()
    with pytest.raises(FileNotFoundError):
        start_alerting(feeds, **options)
    assert not spark.streams.active


def test_audit_and_monitor_resume_without_duplicates(spark, feeds, tmp_path):
    def run():
        options = {"sites": ["mill"], "trigger": AVAILABLE_NOW_TRIGGER}
        await_queries(
            audit=start_alert_audit(
                feeds[1:],
                table=f"{tmp_path}/audit",
                checkpoint=f"{tmp_path}/a",
                **options,
            ),
            monitor=start_feed_monitor(
                feeds,
                folder=str(tmp_path),
                checkpoint=f"{tmp_path}/m",
                latest=2,
                **options,
            ),
        )

    send_readings(feeds, (0, 10), (1, 11))
    append_to_feed(feeds.window_alerts, "mill_alerts", [b"first"])
    run()
    for checkpoint in "am":
        delete_last_commit(tmp_path / checkpoint)
    send_readings(feeds, (2, 12))
    append_to_feed(feeds.reading_alerts, "mill_humidity_alerts", [b'{"sensor_id": 9}'])
    append_to_feed(feeds.window_alerts, "depot_alerts", [b"other site"])
    run()

    audit = read_alert_audit(spark, f"{tmp_path}/audit")
    tables = MonitorTables(spark, str(tmp_path))
    assert_same_rows(
        audit.select("kind", "payload_text"),
        [("window", "first"), ("humidity", '{"sensor_id": 9}')],
    )
    assert collect_rows(tables.counters.read()) == [("mill", 3, 0, 1, 1, 1)]
    latest = tables.latest.read().filter("kind = 'raw'").orderBy("place").collect()
    assert [json.loads(row.payload_text)["temperature"] for row in latest] == [12, 11]


@pytest.mark.parametrize("failing", ["counters", "latest", "sensors"])
def test_monitor_write_failure_propagates_and_retry_recovers(
    spark, feeds, tmp_path, monkeypatch, failing
):
    def fail_write(*_):
        raise OSError("disk full")

    send_readings(feeds, (0, 10), (1, 11))
    tables = MonitorTables(spark, str(tmp_path))
    load_id = LoadId("test")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(getattr(tables, failing), "replace", fail_write)
        tables.update(feeds.sensors.read(), load_id)
    tables.update(feeds.sensors.read(), load_id)
    assert collect_rows(tables.counters.read()) == [("mill", 2, 0, 0, 0, 1)]
    assert (tables.latest.read().count(), tables.sensors.read().count()) == (2, 1)


def test_counts_malformed_records_but_extracts_sensor_id_only_from_parseable_raw_messages(
    spark,
):
    # These payloads are synthetic, and most are intentionally malformed.
    with_sensor_id = [
        make_reading_message(1, 0, 20.0),
        make_reading_message(1, 0, 20.0),
        b'{"sensor_id": 1, "temperature": "warm", "ts": 1.50}',
        b'{"sensor_id": 1, "humidity": NaN, "ts": {"sensor_id": 2}}',
        b'{"sensor_id": 2, "sensor_id": 1}',
    ]
    without_valid_sensor_id = [
        None,
        b"",
        b"\xff",
        b'{"sensor_id": "3"}',
        b'{"sensor_id": 3000000000}',
        b'{"sensor_id": 3, "temperature": 2',
        b'{"sensor_id": 3, "temperature": 02}',
        b'{"sensor_id": 3, "temperature": +INF}',
        b'{"sensor_id": 3, "ts": "\\q"}',
        b'{"sensor_id": 3, "ts": "\t"}',
        b'{"sensor_id": 3}}',
    ]
    rows = [
        ("mill", "raw", payload) for payload in with_sensor_id + without_valid_sensor_id
    ]
    rows += [
        (site, kind, b'{"sensor_id": 4}')
        for site, kind in [("mill", "humidity"), (None, "raw"), ("mill", None)]
    ]
    batch = make_df(spark, rows, "site STRING, kind STRING, payload BINARY")
    expected = [
        ("mill", 1, "raw", 5),
        ("mill", None, "raw", 11),
        ("mill", None, "humidity", 1),
        (None, 4, "raw", 1),
    ]
    assert_same_rows(count_records(batch), expected)
    assert count_records(batch.limit(0)).isEmpty()


def test_running_stream_applies_new_rule_version(spark, feeds, tmp_path):
    history = [("mill", at(-100), 1, 1, None, None, None, 0.0, "old", None)]
    query = window_alerts.start_live_rule_alerts(
        feeds.sensors,
        lambda: make_df(spark, history, TABLE_SCHEMAS["rule_history"]),
        table=f"{tmp_path}/table",
        checkpoint=f"{tmp_path}/checkpoint",
        trigger=EVERY_SECOND_TRIGGER,
    )
    with QueryGroup(windows=query) as jobs:
        send_readings(feeds, (5, 10), (40, 10))
        jobs.drain()
        history.append(("mill", at(90), 1, 1, None, None, None, 0.0, "new", None))
        send_readings(feeds, (100, 10))
        jobs.drain()
    alerts = window_alerts.versioned_alerts_table(spark, f"{tmp_path}/table").read()
    assert_same_rows(
        alerts.select("window_start", "code"),
        [(at(-30), "old"), (at(0), "old"), (at(30), "new")],
    )


def test_provisional_alerts_are_updated_and_retracted(spark, tmp_path):
    def run(*points):
        readings(spark, points).write.parquet(f"{tmp_path}/readings", mode="append")
        stream = spark.readStream.schema(TABLE_SCHEMAS["readings"]).parquet(
            f"{tmp_path}/readings"
        )
        rules = parse_rules_typed(
            make_rule_cells(spark, "1,,,,40,hot,", "2,,,,41,hot,")
        )
        options = {
            "table": f"{tmp_path}/table",
            "checkpoint": f"{tmp_path}/checkpoint",
            "trigger": AVAILABLE_NOW_TRIGGER,
        }
        await_queries(
            provisional=window_alerts.start_provisional_alerts(stream, rules, **options)
        )
        return (
            window_alerts.provisional_alerts_table(spark, options["table"])
            .read()
            .select("window_start", "t_avg")
        )

    assert_same_rows(run((1, 5, 50.0)), [(at(-30), 50), (at(0), 50)])
    delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(run((1, -5, 10.0), (1, 35, 44.0)), [(at(0), 47), (at(30), 44)])

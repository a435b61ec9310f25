"""Tests for table storage and batch job idempotency."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from dewline.functions.topics import SENSORS, WINDOW_ALERTS
from dewline.jobs.archive import ReadingArchive
from dewline.jobs.backfill import backfill_window_alerts
from dewline.jobs.publishing import publish_readings, recover_lost_alerts
from dewline.jobs.retention import FeedStore
from dewline.jobs.rollups import Rollups
from dewline.jobs.rule_tables import RuleValidityTable
from dewline.operators.rules import parse_rules_typed
from dewline.schemas import FEED_SCHEMA, RECORD_KEYS, TABLE_SCHEMAS
from dewline.sources import workspace
from dewline.sources.feeds import FolderFeed
from dewline.sources.outputs import AppendTable, LoadId, VersionedTable
from dewline.sources.synthetic import generate_readings, generate_sensors
from tests.builders import (
    NAN,
    at,
    make_df,
    utc_at,
    make_reading_message,
    readings,
    records,
    make_rule_cells,
)
from tests.comparing import assert_same_rows, collect_rows

DAY = 86_400
PAIRS_SCHEMA = "part STRING, n INT"


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["part"])
    table.replace(make_df(spark, [("a", 1), ("b", 2)], PAIRS_SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("n", raise_error("disk full").cast("int")),
            load=LoadId("next"),
        )
    assert not table.has(LoadId("next"))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_table_deletes_only_files_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA).replace(
        make_df(spark, [("earlier run", 1)], PAIRS_SCHEMA).coalesce(1)
    )
    [previous_run_file] = list_parquet_files(tmp_path)
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for value in (2, 3):
        table.replace(make_df(spark, [("this run", value)], PAIRS_SCHEMA).coalesce(1))
    assert len(list_parquet_files(tmp_path)) == 3
    table.free_replaced()
    assert len(list_parquet_files(tmp_path)) == 2
    assert table.unused_folders() == [str(previous_run_file.parent)]
    assert collect_rows(table.read()) == [("this run", 3)]


def test_local_temp_folder_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace._get_local_temp_folder("yarn")


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    readings_df = readings(
        spark,
        [(1, -100, 50.0), (1, 10, 45.0), (1, DAY + 10, 60.0), (1, 2 * DAY + 100, 45.0)],
    )
    old_rules, new_rules = (
        parse_rules_typed(make_rule_cells(spark, line))
        for line in ("1,,,,40,old,", "1,,,,55,new,")
    )
    backfill_window_alerts(readings_df, old_rules, str(tmp_path))
    backfill_window_alerts(
        readings_df, new_rules, str(tmp_path), (date(2026, 3, 8), date(2026, 3, 8))
    )
    alerts = backfill_window_alerts(
        readings_df, new_rules, str(tmp_path), (date(2026, 3, 10), date(2026, 3, 10))
    )
    expected = [
        (at(-150), "old"),
        (at(-120), "old"),
        (at(-30), "old"),
        (at(DAY - 30), "new"),
        (at(DAY), "old"),
    ]
    assert_same_rows(alerts.select("window_start", "code"), expected)


def test_archive_upserts_corrections_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    archive = ReadingArchive(spark, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    archive.merge_readings(
        readings(spark, [(1, -DAY - 5, 20.0), (1, -5, 21.0), (None, -5, 22.0)]),
        LoadId("history"),
    )
    feed = records(
        spark,
        SENSORS,
        "mill_building_sensors",
        [make_reading_message(1, -5, None), b"ping"],
    )
    for _ in range(2):
        archive.merge_records(feed, LoadId("feed"))
    assert_same_rows(
        archive.read().select("event_time", "temperature"),
        [(at(-DAY - 5), 20.0), (at(-5), None)],
    )
    assert_same_rows(
        archive.quarantine.read().select("temperature", "payload"),
        [(22.0, None), (None, b"ping")],
    )
    assert len(list(tmp_path.glob("table/*/event_day=2026-03-06"))) == 1


def test_quarantine_and_archive_writes_share_one_cache_per_load(
    spark, tmp_path, monkeypatch
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def track_cache_counts(write):
        def write_and_count(*args, **kwargs):
            write(*args, **kwargs)
            cache_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))

        return write_and_count

    initial_rdd_ids = get_cached_rdd_ids()
    cache_counts = []
    monkeypatch.setattr(AppendTable, "append", track_cache_counts(AppendTable.append))
    monkeypatch.setattr(
        VersionedTable, "replace", track_cache_counts(VersionedTable.replace)
    )
    archive = ReadingArchive(spark, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    archive.merge_readings(readings(spark, [(1, 0, 20.0)]), LoadId("history"))
    assert cache_counts == [0, 0]
    archive.merge_records(
        records(
            spark, SENSORS, "mill_building_sensors", [make_reading_message(1, 5, 21.0)]
        ),
        LoadId("feed"),
    )
    assert cache_counts[2:] == [1, 1]
    archive.merge_readings(readings(spark, [(1, 10, 22.0)]), LoadId("late"))
    assert cache_counts[4:] == [1, 1]
    assert get_cached_rdd_ids() <= initial_rdd_ids


def test_edge_case_readings_are_archived_or_quarantined_and_invalid_rows_rewrite_no_partition(
    spark, tmp_path
):
    def merge_rows(load_name, rows):
        archive.merge_readings(
            make_df(spark, rows, TABLE_SCHEMAS["readings"]), LoadId(load_name)
        )

    retained_rows = [
        ("mill", 1, at(0), NAN, None, at(1)),
        (None, 1, at(0), 20.0, 50.0, None),
    ]
    superseded_rows = [
        ("mill", 1, at(0), 99.0, 50.0, at(1)),
        ("mill", 1, at(0), NAN, 50.0, None),
    ]
    invalid_rows = [
        ("mill", None, at(0), 20.0, 50.0, at(1)),
        ("mill", 1, None, None, None, at(1)),
    ] * 2
    archive = ReadingArchive(spark, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    merge_rows("nothing yet", [])
    merge_rows("history", retained_rows * 2 + superseded_rows)
    merge_rows("unusable", invalid_rows)
    merge_rows("nothing new", [])
    assert_same_rows(archive.quarantine.read().drop("payload"), invalid_rows)

    feed = records(
        spark,
        SENSORS,
        "mill_building_sensors",
        [make_reading_message(None, 0, 20.0), None, b""] * 2,
    )
    archive.merge_records(feed, LoadId("feed"))
    assert archive.quarantine.read().count() == len(invalid_rows) + 6
    assert_same_rows(archive.read(), retained_rows)
    assert len(list(tmp_path.glob("table/*/event_day=*"))) == 1


def test_late_readings_update_rollups_once(spark, tmp_path):
    rollups = Rollups(spark, str(tmp_path))
    rollups.add(
        readings(spark, [(1, 0, 10.0, None), (1, 3600, 40.0, None)]), LoadId("monday")
    )
    for _ in range(2):
        Rollups(spark, str(tmp_path)).add(
            readings(spark, [(1, 5, 4.0, None)]), LoadId("tuesday")
        )
    assert_same_rows(
        rollups.read().drop("site", "sensor_id", "metric"),
        [
            ("hour", at(0), 2, 4, 10, 7),
            ("hour", at(3600), 1, 40, 40, 40),
            ("day", at(0), 3, 4, 40, 18),
        ],
    )


def test_rule_version_merge_is_idempotent(spark, tmp_path):
    def make_rule_versions(*versions):
        rows = [
            ("mill", at(seconds), 1, cond_id, *[None] * 6)
            for seconds, cond_id in versions
        ]
        return make_df(spark, rows, TABLE_SCHEMAS["rule_history"])

    validity_table = RuleValidityTable(spark, str(tmp_path))
    first_batch = make_rule_versions((0, 1), (10, 1))
    second_batch = make_rule_versions((20, None), (30, 1), (40, 1))
    for batch_df in (first_batch, second_batch, first_batch.union(second_batch)):
        validity_table.merge(batch_df)
    assert_same_rows(
        validity_table.read().select("valid_from", "valid_to"),
        [(at(0), at(20)), (at(30), None)],
    )


def test_retention_removes_expired_files_and_compacts_small_files(spark, tmp_path):
    arrival_seconds = [-3 * DAY, 99.999, 100, *range(7 * DAY + 95, 7 * DAY + 101)]
    rows = [
        ("t", 0, offset, at(arrival), b"ab", "sensor_feed")
        for offset, arrival in enumerate(arrival_seconds)
    ]
    store = FeedStore(spark, str(tmp_path))
    for batch_id in range(2):
        store.add(
            make_df(spark, rows[batch_id::2], f"{FEED_SCHEMA}, feed STRING"),
            LoadId("broker", batch_id),
        )
    assert collect_rows(store.apply_retention()) == [
        ("sensor_feed", "t", 0, 2, 7, 2, 14)
    ]
    assert_same_rows(store.table.read().drop("arrival_day"), rows[2:])
    assert len(list_parquet_files(tmp_path)) == 2


def test_later_retention_run_expires_records_and_logs_folders_it_cannot_delete(
    spark, tmp_path, caplog
):
    rows = [
        ("t", 0, offset, at(arrival), b"ab", "sensor_feed")
        for offset, arrival in enumerate([0, 9 * DAY])
    ]
    FeedStore(spark, str(tmp_path)).add(
        make_df(spark, rows, f"{FEED_SCHEMA}, feed STRING"), LoadId("broker")
    )
    assert collect_rows(FeedStore(spark, str(tmp_path)).apply_retention()) == [
        ("sensor_feed", "t", 0, 1, 1, 1, 2)
    ]
    [expired_partition] = tmp_path.glob("*/*/arrival_day=2026-03-08")
    assert f"{expired_partition} is no longer part of the table" in caplog.text


def test_recovered_alert_is_not_published_twice(spark, tmp_path):
    log_rows = [
        (
            "log",
            n,
            "mill",
            f'2026-03-08 00:00:00,000 INFO Spark alert: {{"code":"{n}"}}',
        )
        for n in (1, 2)
    ]
    logs_df = make_df(spark, log_rows, TABLE_SCHEMAS["job_logs"])
    delivered_df = records(spark, WINDOW_ALERTS, "mill_alerts", [b'{"code":"1"}'])
    target = FolderFeed(spark, WINDOW_ALERTS, f"{tmp_path}/feed")
    assert [
        recover_lost_alerts(logs_df, delivered_df, target).count() for _ in range(2)
    ] == [1, 0]
    assert collect_rows(target.read().select("topic", "payload")) == [
        ("mill_alerts", b'{"code":"2"}')
    ]


def test_published_records_have_unique_keys_and_named_load_is_idempotent(
    spark, tmp_path
):
    feed = FolderFeed(spark, SENSORS, str(tmp_path))
    for load_id in (LoadId("replay"), LoadId("replay"), None):
        publish_readings(readings(spark, [(1, 0, 20.0)] * 20), feed, load_id)
    assert (
        feed.read().count() == feed.read().select(*RECORD_KEYS).distinct().count() == 40
    )


def test_synthetic_readings_are_evenly_spaced_in_range_and_deterministic(spark):
    sensors = generate_sensors(spark, ["a", "b"], per_site=2)
    rows = collect_rows(generate_readings(sensors, utc_at(0), count=300))
    _, sensor_ids, event_times, temperatures, humidities = zip(*rows)
    assert len({row[:3] for row in rows}) == 1200 and set(event_times) == {
        at(2 * tick) for tick in range(300)
    }
    assert 1000 <= min(sensor_ids) <= max(sensor_ids) <= 9999
    assert 25 <= min(temperatures) < 26 and 44 < max(temperatures) <= 45
    assert 15 <= min(humidities) < 17 and 83 < max(humidities) <= 85
    assert_same_rows(
        generate_readings(sensors.repartition(3), utc_at(0), count=300), rows
    )

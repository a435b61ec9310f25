"""Stateful streams must restore their state after a restart and reprocess batches idempotently."""

import pytest
from pyspark.sql.functions import col

from dewline.functions.topics import READING_ALERTS, SENSORS
from dewline.plans import inputs, streams
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.feeds import FolderFeed
from dewline.sources.outputs import LoadId
from dewline.streaming import escalation, ingest, sensor_states
from dewline.streaming.lifecycle import AVAILABLE_NOW_TRIGGER, await_queries
from tests.builders import (
    make_alert_message,
    at,
    append_to_feed,
    delete_last_commit,
    utc_at,
    make_reading_message,
    readings,
)
from tests.comparing import assert_matches_sql, assert_same_rows


class CrashRestartRunner:
    """Runs a job repeatedly from one checkpoint, simulating a crash just before the last commit between runs."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.table = f"{folder}/table"
        self.checkpoint = f"{folder}/checkpoint"

    def run(self, start, source, **options):
        if (self.folder / "checkpoint").exists():
            delete_last_commit(self.folder / "checkpoint")
        await_queries(
            job=start(
                source,
                table=self.table,
                checkpoint=self.checkpoint,
                trigger=AVAILABLE_NOW_TRIGGER,
                **options,
            )
        )

    def run_on_readings(self, start, *batches):
        for batch_df in batches:
            batch_df.write.parquet(f"{self.folder}/input", mode="append")
            self.run(
                start,
                self.spark.readStream.schema(TABLE_SCHEMAS["readings"]).parquet(
                    f"{self.folder}/input"
                ),
            )

    def flush(self, state_machine):
        state_machine.flush(self.spark, self.table, self.checkpoint)

    def run_on_messages(self, start, channel, *batches, **options):
        feed = FolderFeed(self.spark, channel, f"{self.folder}/input")
        for topic, payloads in batches:
            append_to_feed(feed, topic, payloads)
            self.run(start, feed, **options)


@pytest.fixture
def job(spark, tmp_path):
    return CrashRestartRunner(spark, tmp_path)


def split_by_time(df, seconds):
    is_before_cutoff = col("event_time") < utc_at(seconds)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def test_alarms_resume_after_restart_and_store_late_readings(spark, job, caplog):
    first_batch = readings(
        spark,
        [(1, 0, 41.0), (1, 700, 39.0), (1, 710, 39.0), (2, 0, 39.0), (3, 0, 41.0)],
    )
    second_batch = readings(
        spark,
        [
            (1, 650, 10.0),
            (1, 1300, 42.0),
            (1, 2000, 38.0),
            (1, 2600, 37.9),
            (2, 5, 30.0),
        ],
    )
    job.run_on_readings(
        sensor_states.start_heat_alarms,
        first_batch,
        second_batch,
        readings(spark, [(3, 9, 1.0)]),
    )
    job.flush(sensor_states.ALARMS)
    assert_same_rows(
        sensor_states.ALARMS.output(spark, job.table)
        .read()
        .select("sensor_id", "event_time", "transition"),
        [
            (1, at(0), "raised"),
            (1, at(2600), "cleared"),
            (3, at(0), "raised"),
            (3, at(9), "cleared"),
        ],
    )
    assert caplog.text.count("stored 1 late") == 1
    assert_same_rows(
        sensor_states.ALARMS.late(spark, job.checkpoint).read(),
        [("mill", 1, at(650), 10)],
    )


def test_out_of_order_reading_still_raises_alarm(spark, job):
    batches = (
        [(1, 0, 30.0), (1, 10, 39.0)],
        [(1, 9, 45.0), (1, 12, 39.0)],
        [(2, 22, 20.0)],
    )
    job.run_on_readings(
        sensor_states.start_heat_alarms, *(readings(spark, rows) for rows in batches)
    )
    assert_same_rows(
        sensor_states.ALARMS.output(spark, job.table).read(),
        [("mill", 1, at(9), "raised", 45)],
    )


def test_out_of_order_heartbeat_prevents_silence_report(spark, job):
    batches = [(1, 0, None), (1, 121, None)], [(1, 119, None)]
    job.run_on_readings(
        sensor_states.start_silence_watch, *(readings(spark, rows) for rows in batches)
    )
    job.flush(sensor_states.SILENCES)
    assert sensor_states.read_silences(spark, job.table).isEmpty()


def test_smoothing_resumes_mid_minute(spark, job, awkward_dir):
    job.run_on_readings(
        sensor_states.start_smoothing,
        *split_by_time(inputs.readings(spark, awkward_dir), -86_400 - 200),
    )
    job.flush(sensor_states.SMOOTHING)
    assert_matches_sql(
        sensor_states.read_smoothed(spark, job.table, job.checkpoint),
        streams.SMOOTHED_SQL,
        awkward_dir,
    )


def test_silence_is_reported_once_while_ongoing_and_once_on_recovery(spark, job):
    batches = (
        [(1, 0, None), (2, 0, None), (3, 131, None)],
        [(3, 140, None)],
        [(1, 150, None)],
    )
    job.run_on_readings(
        sensor_states.start_silence_watch, *(readings(spark, rows) for rows in batches)
    )
    job.flush(sensor_states.SILENCES)
    reports = sensor_states.SILENCES.output(spark, job.table).read()
    assert_same_rows(
        reports.select("sensor_id", "resumed_at"), [(1, None), (2, None), (1, at(150))]
    )
    silences = sensor_states.read_silences(spark, job.table)
    assert_same_rows(silences, [("mill", 1, at(0), at(150)), ("mill", 2, at(0), None)])


def test_cooldowns_restore_suppressed_counts_after_restart(spark, job, awkward_dir):
    feed = FolderFeed(spark, READING_ALERTS, f"{job.folder}/input")
    for batch_id, alerts in enumerate(
        split_by_time(inputs.reading_alerts(spark, awkward_dir), -7 * 86_400 - 200)
    ):
        feed.store(alerts, LoadId("test", batch_id))
        job.run(sensor_states.start_alert_cooldown, feed)
    job.flush(sensor_states.COOLDOWNS)
    assert_matches_sql(
        sensor_states.COOLDOWNS.output(spark, job.table).read(),
        streams.NOTIFICATIONS_SQL,
        awkward_dir,
    )


def test_ingest_quarantines_raw_payloads_once(spark, job):
    batches = ("mill", [make_reading_message(1, -1, 20), b"ping"]), (
        "mill",
        [make_reading_message(1, 1, 21)],
    )
    job.run_on_messages(
        ingest.start_ingest, SENSORS, *batches, quarantine=f"{job.folder}/quarantine"
    )
    valid_df = ingest.ingested_table(spark, job.table).read()
    assert_same_rows(
        valid_df.select("event_day", "temperature"),
        [(at(-1).date(), 20), (at(1).date(), 21)],
    )
    quarantined_df = ingest.quarantine_table(spark, f"{job.folder}/quarantine").read()
    assert_same_rows(quarantined_df.select("status", "payload"), [("broken", b"ping")])
    assert sorted(path.name for path in (job.folder / "table").iterdir()) == [
        f"event_day=2026-03-0{n}" for n in (7, 8)
    ]
    assert_same_rows(
        ingest.ingested_table(spark, job.table)
        .read_day(at(1).date())
        .select("temperature"),
        [(21,)],
    )


def test_dedup_treats_negative_zero_as_duplicate_of_zero(spark, job):
    messages = [make_reading_message(1, 0, 0.0), make_reading_message(1, 0, -0.0)]
    job.run_on_messages(ingest.start_reading_dedup, SENSORS, ("mill", messages))
    assert ingest.read_distinct_readings(spark, job.table).count() == 1


def test_single_sensor_batch_rewrites_only_one_state_file(spark, job):
    def run_and_list_state_files(sensor_ids, seconds):
        messages = [
            make_reading_message(sensor_id, seconds, 20) for sensor_id in sensor_ids
        ]
        job.run_on_messages(ingest.start_sensor_state, SENSORS, ("mill", messages))
        return set(ingest.sensor_state_table(spark, job.table).read().inputFiles())

    files_before = run_and_list_state_files(range(100), 0)
    files_after = run_and_list_state_files([7], 1)
    assert (
        len(files_before) == len(files_after) > 4
        and len(files_after - files_before) == 1
    )


def test_alert_burst_from_clock_reset_to_epoch_creates_ticket(spark, job):
    reset_s = -utc_at(0).timestamp() - 7_200
    alerts = [make_alert_message(1, reset_s), make_alert_message(1, 0)]
    job.run_on_messages(
        escalation.start_alert_tickets, READING_ALERTS, ("mill", alerts)
    )
    assert_same_rows(
        escalation.read_alert_tickets(spark, job.table).select("first_at"),
        [(at(reset_s),)],
    )


def test_dedup_drops_duplicates_and_late_readings_after_restart(spark, job):
    first_batch = [make_reading_message(1, 0, 20), make_reading_message(1, 500, 21)]
    second_batch = [
        *first_batch,
        make_reading_message(1, 500, 22),
        make_reading_message(1, 1, 23),
    ]
    job.run_on_messages(
        ingest.start_reading_dedup,
        SENSORS,
        ("mill", first_batch),
        ("mill", second_batch),
        forget_after_s=100,
    )
    assert_same_rows(
        ingest.read_distinct_readings(spark, job.table).select("temperature"),
        [(20,), (21,), (22,)],
    )


def test_older_reading_does_not_overwrite_latest_reading(spark, job):
    first_batch = [make_reading_message(1, 10, 20), make_reading_message(2, 10, 20)]
    second_batch = [
        make_reading_message(1, 5, 21),
        make_reading_message(2, 10, None),
        make_reading_message(None, 10, 22),
    ]
    job.run_on_messages(
        ingest.start_sensor_state,
        SENSORS,
        ("mill", first_batch),
        ("mill", second_batch),
    )
    states = ingest.sensor_state_table(spark, job.table).read()
    assert_same_rows(
        states.select("sensor_id", "temperature", "first_event_time", "records"),
        [(1, 20, at(5), 2), (2, None, at(10), 2)],
    )


def test_alert_session_spans_restart_and_closes_after_gap_plus_watermark_delay(
    spark, job
):
    first_batch = [make_alert_message(1, 0), make_alert_message(1, 100, "2")]
    second_batch = [make_alert_message(2, 300), make_alert_message(1, 610)]
    job.run_on_messages(
        escalation.start_alert_tickets,
        READING_ALERTS,
        ("mill", first_batch),
        ("mill", second_batch),
    )
    tickets = escalation.read_alert_tickets(spark, job.table).select(
        "code", "first_at", "last_at", "alerts"
    )
    assert_same_rows(tickets, [("1", at(0), at(300), 2), ("2", at(100), at(100), 1)])


def test_temperature_and_humidity_alerts_join_across_restart(spark, job):
    temperature_batch = "mill_temperature_alerts", [
        make_alert_message(1, 0, "hot")
    ] * 2 + [make_alert_message(2, 0, "hot")]
    humidity_batch = "mill_humidity_alerts", [make_alert_message(1, 0, "wet", 90)] * 2
    job.run_on_messages(
        escalation.start_double_breaches,
        READING_ALERTS,
        temperature_batch,
        humidity_batch,
    )
    assert_same_rows(
        escalation.read_double_breaches(spark, job.table),
        [("mill", 1, at(0), "hot", "wet", 45, 90)],
    )

"""Tests for message recovery and clock skew correction. The malformed payloads are synthetic."""

import json

from dewline.functions.topics import SENSORS
from dewline.jobs.repairs import write_recovered_readings
from dewline.operators.repairs import correct_event_times
from dewline.schemas import TABLE_SCHEMAS
from tests.builders import NAN, at, make_df, utc_at, records, format_sensor_timestamp
from tests.comparing import assert_same_rows, collect_rows

MILLIS = int(utc_at(5).timestamp() * 1000)


def make_message(*omitted_keys, **overrides):
    fields = {
        "sensor_id": 1,
        "ts": format_sensor_timestamp(5),
        "temperature": 20,
        "humidity": 50,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if key not in omitted_keys}
        | overrides
    ).encode()


def test_applies_exactly_the_documented_repairs(spark, tmp_path):
    cases = {
        make_message(): None,
        make_message(humidity=None): None,
        make_message(temperature=NAN, Temperature=3): None,
        make_message(temperature="-2.5e1", humidity=" 5"): (
            1,
            at(5),
            -25,
            None,
            1,
            True,
        ),
        make_message(temperature="NaN", humidity="05"): (
            1,
            at(5),
            None,
            None,
            0,
            False,
        ),
        make_message("temperature", TEMPERATURE=1, Temperature=NAN): (
            1,
            at(5),
            NAN,
            50,
            1,
            True,
        ),
        make_message("sensor_id", "ts", ID="7", Timestamp=MILLIS): (
            7,
            at(5),
            20,
            50,
            2,
            True,
        ),
        make_message(sensor_id=None, id=7): (None, at(5), 20, 50, 0, False),
        make_message(sensor_id="7.0"): (None, at(5), 20, 50, 0, False),
        make_message(sensor_id="2147483648"): (None, at(5), 20, 50, 0, False),
        make_message("sensor_id", **{"\N{LATIN SMALL LETTER LONG S}ensor_id": 7}): (
            None,
            at(5),
            20,
            50,
            0,
            False,
        ),
        make_message(ts=str(MILLIS)): (1, at(5), 20, 50, 1, True),
        make_message(ts="2026-03-08T00:00:05"): (1, at(5), 20, 50, 1, True),
        make_message(ts="2026-03-08T01:00:05.129999+01:00"): (
            1,
            at(5.129),
            20,
            50,
            1,
            True,
        ),
        **{
            make_message(ts=ts): (1, None, 20, 50, 0, False)
            for ts in (
                MILLIS // 1000,
                -MILLIS,
                MILLIS + 0.5,
                "2026-03-08 00:00:05",
                "2026-02-30T00:00:05",
            )
        },
        make_message(id=7)[:-1]: (None, None, None, None, 0, False),
    }
    feed_df = records(spark, SENSORS, "mill_building_sensors", cases)
    recovered_df = write_recovered_readings(
        feed_df, f"{tmp_path}/readings", f"{tmp_path}/quarantine"
    )
    columns = [
        "payload",
        "sensor_id",
        "event_time",
        "temperature",
        "humidity",
        "recovered",
        "usable",
    ]
    expected = [(payload, *row) for payload, row in cases.items() if row]
    assert_same_rows(
        recovered_df.join(feed_df.select("offset_no", "payload"), "offset_no").select(
            columns
        ),
        expected,
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select("payload")
    assert_same_rows(quarantined_df, [row[:1] for row in expected if not row[-1]])


def test_shifts_event_times_by_median_clock_skew_only_above_tolerance(spark):
    year_s = 365 * 86_400
    cases = [
        (1, 60, 0, 0, "shifted"),
        (1, 70, 10, 10, "shifted"),
        (1, 80, 900, 20, "shifted"),
        (1, None, 30, 30, "arrival"),
        (1, -year_s, 0.001, 0.001, "arrival"),
        (2, 10, 0, 10, "none"),
        (2, 99, 0, 99, "none"),
        (3, -year_s, 0, 0, "shifted"),
        (None, 500, 0, 500, "none"),
    ]
    rows = [
        ("mill", sensor_id, at(event_s), NAN, None, at(arrival_s))
        for sensor_id, event_s, arrival_s, _, _ in cases
    ]
    expected = [
        (*row, at(corrected_s), repair)
        for row, (*_, corrected_s, repair) in zip(rows, cases)
    ]
    assert_same_rows(
        collect_rows(
            correct_event_times(make_df(spark, rows, TABLE_SCHEMAS["readings"]))
        ),
        expected,
    )

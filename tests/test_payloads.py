"""Tests for payload decoding and encoding against Python's JSON parser. The malformed payloads are synthetic."""

import json
import random
from typing import NamedTuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from dewline.functions.times import parse_timestamp
from dewline.functions.topics import READING_ALERTS, SENSORS, WINDOW_ALERTS
from dewline.operators.feed_health import profile_payload_fields
from dewline.operators.messages import (
    decode_readings,
    encode_reading_alerts,
    encode_readings,
    encode_window_alerts,
    with_message_fields,
)
from dewline.schemas import READING_MESSAGE_SCHEMA, WINDOW_ALERT_MESSAGE_SCHEMA
from tests.builders import NAN, at, make_df, utc_at, readings, records
from tests.comparing import assert_same_rows, collect_rows

EDGE_CASE_PAYLOADS = [
    b'{"sensor_id": 1, "ts": "t", "temperature": 30.5, "humidity": 4}',
    b' {"sensor_id": -2147483648, "temperature": -1e-3} \n',
    b'{"sensor_id": 2147483648, "temperature": NaN, "humidity": -Infinity}',
    b'{"sensor_id": "7", "temperature": "NaN", "humidity": "Infinity"}',
    b'{"sensor_id": 1.0, "temperature": true, "humidity": [1]}',
    b'{"sensor_id": 1, "sensor_id": "x", "humidity": "x", "humidity": 2}',
    b'{"Temperature": 1, "x": {"temperature": 2}, "\\u0074s": "a\\"b}\\\\", "end": ""}',
    b'{"ts": {"a": ["_b", 1]}, "corrupt_text": "x", "_ts": "no"}',
    b'{"ts": 17, "temperature": {"a": tru}, "humidity": 1}',
    b'{"ts": NaN}',
    *(
        b'{"ts":%s}' % value
        for value in (
            b"1772000000.123",
            b"1.50",
            b"-0",
            b"1e999",
            b'[1.10,"#2",NaN]',
            b'"#1"',
        )
    ),
    *(
        b'{"humidity":%s}' % value
        for value in (b"+INF", b"-INF", b"+Infinity", b"+1", b"1.", b"1e+2", b"1,2:3")
    ),
    b'{"sensor_id": 1} trailing',
    b'{"sensor_id": 1}{"sensor_id": 2}',
    b'{"sensor_id": 1},{"end":""}]}',
    b'[{"sensor_id": 1}]',
    b"{'sensor_id': 1}",
    b'{"sensor_id": 01}',
    b'{"sensor_id": 1,}',
    b'{"sensor_id": 1, "ts": "\xff"}',
    b'{"humidity": "x", "ts": "' + b'\\"long\\n' * 10_000 + b'"}',
    b"{}",
    b"null",
    b"",
    None,
]


class RawJsonNumber(NamedTuple):
    """A JSON number with its original text preserved."""

    text: str


def json_text(value):
    if isinstance(value, RawJsonNumber):
        return value.text
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        f"[{','.join(map(json_text, value))}]"
        if isinstance(value, list)
        else json.dumps(value)
    )


def reference_decode(payload):
    try:
        message = json.loads(payload.decode())
    except (AttributeError, ValueError):
        message = None
    if not isinstance(message, dict):
        return None, None, None, None, True
    sensor_id = message.get("sensor_id")
    metric_values = (message.get("temperature"), message.get("humidity"))
    ts = json.loads(
        payload.decode(), parse_float=RawJsonNumber, parse_int=RawJsonNumber
    ).get("ts")
    return (
        sensor_id if type(sensor_id) is int and -(2**31) <= sensor_id < 2**31 else None,
        ts if ts is None or isinstance(ts, str) else json_text(ts),
        *(
            float(value) if type(value) in (int, float) else None
            for value in metric_values
        ),
        False,
    )


def generate_mutated_payloads(count):
    rng = random.Random(1)
    for _ in range(count):
        payload = bytearray(rng.choice(EDGE_CASE_PAYLOADS[:9]))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(payload))
            payload[index : index + rng.randint(0, 2)] = rng.choices(
                b'{}[]",: 1_\\', k=rng.randint(0, 1)
            )
        yield bytes(payload)


def test_decoding_matches_strict_json_parser(spark):
    truncated_payloads = [
        EDGE_CASE_PAYLOADS[6][:length] for length in range(len(EDGE_CASE_PAYLOADS[6]))
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *truncated_payloads,
        *generate_mutated_payloads(4000),
    ]
    decoded_df = decode_readings(records(spark, SENSORS, "t", payloads))
    expected = [(payload, *reference_decode(payload)) for payload in payloads]
    assert_same_rows(
        decoded_df.select("payload", *READING_MESSAGE_SCHEMA.names, "broken"), expected
    )


def test_window_type_mismatch_yields_null_and_preserves_other_fields(spark):
    windows = (
        '{"start": "a", "end": 5}',
        "{}",
        '"{}"',
        "[{}]",
        '{"start": "a"}, "window": 1',
        '{"end": "b"}, "x": {}',
    )
    payloads = [
        f'{{"window": {window}, "code": "{code}"}}'.encode()
        for code, window in enumerate(windows)
    ]
    decoded_df = with_message_fields(
        records(spark, WINDOW_ALERTS, "t", payloads), WINDOW_ALERT_MESSAGE_SCHEMA
    )
    actual = [
        row.window and tuple(row.window) for row in decoded_df.orderBy("code").collect()
    ]
    assert actual == [("a", "5"), (None, None), None, None, None, (None, "b")]


def test_duplicate_key_is_profiled_once_using_last_value(spark):
    payloads = [
        b'{"ts": 1, "": null, "ts": "x", "humidity": NaN, "on": {"a": 1}}',
        b'{"ts": "x"} {"b": 1}',
    ]
    profile_df = profile_payload_fields(records(spark, SENSORS, "t", payloads))
    expected = [
        ("ts", "string", 1),
        ("", "null", 1),
        ("humidity", "number", 1),
        ("on", "object", 1),
    ]
    assert_same_rows(profile_df.select("field", "json_type", "records"), expected)


def test_parses_only_valid_timestamps_with_fractional_seconds_and_timezone(spark):
    cases = {
        "2026-03-08T00:00:05.123+00:00": at(5.123),
        "2026-03-08T05:30:05.12+05:30": at(5.12),
        "2026-03-08T02:30:00.1Z": at(9000.1),
        **dict.fromkeys(
            [
                "2026-03-08T00:00:05Z",
                "2026-03-08T00:00:05.1234Z",
                "2026-03-08T00:00:05.123",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-02-29T00:00:05.1Z",
                "2026-03-08T24:00:00.0Z",
                "2026-03-08T00:00:60.0Z",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-03-08 00:00:05.1Z",
                "2026-03-08T00:00:05.1Z\n",
                "2026-03-08T00:00:05.1+0100",
                None,
            ]
        ),
    }
    input_df = make_df(spark, zip(cases), "ts STRING")
    assert_same_rows(input_df.select("ts", parse_timestamp(col("ts"))), cases.items())


measurements = st.none() | st.floats()
reading_rows = st.tuples(
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.integers(-(10**12), 10**12).map(lambda millis: millis / 1000),
    measurements,
    measurements,
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(reading_rows, min_size=30, max_size=60))
def test_readings_round_trip_losslessly(spark, rows):
    input_df = readings(spark, rows).drop("arrived_at")
    decoded_df = decode_readings(SENSORS.label(encode_readings(input_df))).select(
        input_df.columns
    )
    assert sorted(map(repr, collect_rows(decoded_df))) == sorted(
        map(repr, collect_rows(input_df))
    )


def test_encoded_reading_has_ordered_keys_and_explicit_nulls(spark):
    payload = b'{"sensor_id":null,"ts":"2026-03-08T00:00:05.120+00:00","temperature":NaN,"humidity":null}'
    messages_df = encode_readings(readings(spark, [(None, 5.1209, NAN, None)]))
    assert collect_rows(messages_df) == [("mill_building_sensors", payload)]


def test_reading_alert_is_routed_to_metric_topic_with_strings_preserved(spark):
    fields = {
        "sensor_id": 1,
        "ts": None,
        "metric": "humidity",
        "value": 5.0,
        "threshold": "NaN",
        "code": "",
    }
    fields["message"] = '"value":"NaN"'
    schema = "site STRING, sensor_id INT, ts STRING, metric STRING, value DOUBLE, threshold STRING, code STRING"
    alerts_df = make_df(
        spark, [("mill", *fields.values())], f"{schema}, message STRING"
    )
    [(topic, payload)] = collect_rows(encode_reading_alerts(alerts_df))
    assert (topic, list(json.loads(payload).items())) == (
        "mill_humidity_alerts",
        list(fields.items()),
    )


def test_window_alert_omits_nulls_and_formats_emit_time_in_local_timezone(spark):
    schema = "site STRING, window_start TIMESTAMP, window_end TIMESTAMP, t_avg DOUBLE, h_avg DOUBLE, code STRING"
    alerts_df = make_df(
        spark,
        [("mill", at(0), at(60), 41.5, None, "007", None)],
        f"{schema}, message STRING",
    )
    [(topic, payload)] = collect_rows(
        encode_window_alerts(alerts_df, lit(utc_at(90.25)))
    )
    assert topic == "mill_alerts"
    assert payload == (
        b'{"window":{"start":"2026-03-08T00:00:00.000Z","end":"2026-03-08T00:01:00.000Z"},'
        b'"t_avg":41.5,"code":"007","timestamp":"2026-03-07 20:31:30.250000"}'
    )


@pytest.mark.parametrize(
    ("channel", "topic", "kind", "site"),
    [
        (SENSORS, "a_building_sensors_building_sensors", "raw", "a_building_sensors"),
        (READING_ALERTS, "a_alerts_temperature_alerts", "temperature", "a_alerts"),
        (READING_ALERTS, "a_alerts", "humidity", "a_alerts"),
        (WINDOW_ALERTS, "a_temperature_alerts", "window", "a_temperature"),
    ],
)
def test_parses_kind_and_site_from_topic_per_channel(spark, channel, topic, kind, site):
    assert collect_rows(
        records(spark, channel, topic, [None]).select("kind", "site")
    ) == [(kind, site)]

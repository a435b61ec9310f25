"""Small edge-case versions of every table, with values and time gaps exactly on the query thresholds.

All data is synthetic, including the malformed payloads and log lines.
"""

import json
import random
from collections.abc import Iterator
from datetime import timedelta, timezone
from itertools import count

import pyarrow.parquet as pq

from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.tables import table_path
from tests.builders import INF, NAN, make_arrow_table, at, utc_at

SITES = ("mill", "mill_alerts", "Kühl haus/2%", "x_temperature")

_GAPS_S = (0, 0.001, 2, 2, 5, 10, 10, 15, 15, 15, 30, 30, 30, 29.999, 60, 60.001, 120)
_LONG_GAPS_S = (120.001, 130, 300, 300.001, 600)
_DELAYS_S = (0, 0, 0, 0.5, 10, 10.001, 40, 70, 4000, -10, -45)
_EDGE_CASE_TEMPERATURES = (
    None,
    NAN,
    38.0,
    40.0,
    40.01,
    45.0,
    35.0,
    -50.0,
    100.0,
    -999.0,
    185.0,
    0.0,
)
_EDGE_CASE_HUMIDITIES = (None, None, NAN, 20.0, 80.0, 0.0, 100.0, -1.0, 655.35)
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"null",
    b"[1]",
    b"ping",
    b'{"sensor_id": 1, "ts',
    b"\xff\xfe\x00",
    b'{"sensor_id": 1} x',
)
_INVALID_TIMESTAMPS = (
    None,
    "RTC",
    1772999152359,
    "2026-02-30T10:00:00.000Z",
    "2026-03-08T10:00:00Z",
    "2026-03-08T10:00:00.1",
)
_CODES = ("007", "7", "a", "A", "é", None)

_RULE_CELLS = [
    ("1", "20", "80", "-999", "-999", "007", 'Say "damp", then\nleave'),
    ("2", "-999", "-999", " 3.5e1 ", "40", "7", " padded "),
    ("2", "-999", "-999", " 3.5e1 ", "40", "7", " padded "),
    ("3", None, None, None, "38", "half", "back\\slash"),
    ("4.5", "0", "50", "0", "40", "both", "机械"),
    ("5", "NaN", "60", "-999.0", "45.", "bad", None),
    (None, "60", "40", None, None, None, None),
    ("", "", "", "-.5", "+100", "", ""),
]


def write_edge_case_tables(folder: str, seed: int = 0) -> None:
    """Generate every edge-case table and write it to ``folder`` as Parquet."""
    rng = random.Random(seed)
    window_alerts = list(_generate_window_alerts(rng))
    tables = {
        "readings": list(
            _generate_readings(rng, starts_s=(-2 * 86_400 - 900, -86_400 - 900))
        ),
        "sensor_feed": _generate_broker_records(rng, _generate_sensor_messages(rng)),
        "reading_alert_feed": _generate_broker_records(
            rng, _generate_reading_alerts(rng)
        ),
        "window_alert_feed": _generate_broker_records(
            rng, (alert for alert in window_alerts if rng.random() < 0.9)
        ),
        "job_logs": _generate_log_lines(rng, window_alerts),
        "alert_conditions": _RULE_CELLS,
        "rule_history": _generate_rule_history(rng),
        "rule_files": [
            ("missing.csv", None),
            ("empty.csv", ""),
            ("short.csv", "id,code\n1,a\nx,b"),
        ],
        "maintenance_periods": _generate_maintenance_periods(rng),
    }
    for name, rows in tables.items():
        shuffled = list(rows)
        rng.shuffle(shuffled)
        pq.write_table(
            make_arrow_table(shuffled, TABLE_SCHEMAS[name]), table_path(folder, name)
        )


def _generate_event_times(
    rng: random.Random, start_s: float, steps: int
) -> Iterator[float]:
    seconds = start_s
    for _ in range(steps):
        seconds = round(
            seconds + rng.choice(_LONG_GAPS_S if rng.random() < 0.03 else _GAPS_S), 3
        )
        if rng.random() < 0.1:
            seconds += -seconds % 30
        yield round(seconds, 3)


def _generate_readings(
    rng: random.Random, starts_s: tuple[int, ...]
) -> Iterator[tuple]:
    for site, sensors in zip(
        SITES, ((1, 2, 3, 4, None), (1, 2, 2**31 + 5), (1, -7), (0,))
    ):
        for sensor in sensors:
            yield site, sensor, None, 41.0, 10.0, at(starts_s[0])
            yield site, sensor, at(-820_000_000), INF, -INF, at(starts_s[0])
            for start_s in starts_s:
                temperature = rng.choice((33.0, 39.0, 41.0))
                for step, seconds in enumerate(_generate_event_times(rng, start_s, 70)):
                    is_stuck = 20 <= step < 40
                    temperature += (
                        0 if is_stuck else rng.choice((-1, -0.5, -0.25, 0.25, 0.5, 1))
                    )
                    is_edge_case = not is_stuck and rng.random() < 0.1
                    t = (
                        rng.choice(_EDGE_CASE_TEMPERATURES)
                        if is_edge_case
                        else temperature
                    )
                    h = (
                        rng.choice(_EDGE_CASE_HUMIDITIES)
                        if rng.random() < 0.08
                        else rng.randrange(180, 220) / 4
                    )
                    row = (
                        site,
                        sensor,
                        at(seconds),
                        t,
                        h,
                        at(seconds + rng.choice(_DELAYS_S)),
                    )
                    yield from [row] * rng.choice((1, 1, 1, 1, 2))


def _random_timestamp_text(rng: random.Random, seconds: float) -> str | int | None:
    if rng.random() < 0.03:
        return rng.choice(_INVALID_TIMESTAMPS)
    zone = timezone(timedelta(minutes=rng.choice((0, 0, 330, -300))))
    text = utc_at(seconds).astimezone(zone).isoformat(timespec="milliseconds")
    return text.replace("+00:00", rng.choice(("Z", "+00:00"))).replace(
        ".000", rng.choice((".0", ".000"))
    )


def _seconds_since_start(timestamp) -> float:
    return (timestamp - at(0)).total_seconds()


def _generate_sensor_messages(rng: random.Random) -> Iterator[tuple]:
    for site, sensor, event_time, t, h, arrived_at in _generate_readings(
        rng, starts_s=(-86_400 - 900, 129_600 - 900)
    ):
        ts = event_time and _random_timestamp_text(
            rng, _seconds_since_start(event_time)
        )
        fields = {"sensor_id": sensor, "ts": ts, "temperature": t, "humidity": h}
        if rng.random() < 0.05:
            fields |= rng.choice(
                (
                    {"temperature": "41"},
                    {"sensor_id": 1.0},
                    {"x": {"humidity": 1}, "on": True},
                )
            )
        yield (
            f"{site}_building_sensors" if sensor != -7 else "no suffix"
        ), arrived_at, fields


def _generate_reading_alerts(rng: random.Random) -> Iterator[tuple]:
    thresholds = ("20.0-40.0",) * 6 + (
        "-25.0--1.5",
        "50-10",
        ">40",
        "1e1-40",
        "20.0-40.0\n",
        None,
    )
    for site, sensor, event_time, t, h, arrived_at in _generate_readings(
        rng, starts_s=(-7 * 86_400 - 600, -475_500)
    ):
        for metric, value in (("temperature", t), ("humidity", h)):
            if event_time and rng.random() < 0.4:
                fields = {
                    "sensor_id": sensor,
                    "ts": _random_timestamp_text(rng, _seconds_since_start(event_time)),
                    "metric": metric,
                }
                fields |= {
                    "value": value,
                    "threshold": rng.choice(thresholds),
                    "code": rng.choice(_CODES[-3:]),
                }
                topic = f"{site}_{rng.choice((metric,) * 20 + ('humidity',))}_alerts"
                yield from [
                    (topic, arrived_at, fields | {"message": "Tür"})
                ] * rng.choice((1, 1, 1, 3))


def _generate_window_alerts(rng: random.Random) -> Iterator[tuple]:
    for site in (*SITES[1:], "only windows"):
        for seconds in _generate_event_times(rng, -7 * 86_400 - 600, 60):
            end = seconds + rng.choice((60,) * 40 + (0, -60, 1, 7200, 400 * 86_400))
            for code in rng.sample(_CODES, rng.randint(1, 3)):
                window = {
                    "start": _random_timestamp_text(rng, seconds),
                    "end": _random_timestamp_text(rng, end),
                }
                fields = {
                    "window": rng.choice((window,) * 30 + ({}, None, "today")),
                    "t_avg": rng.choice(
                        (2.675, -0.004, 1.0049995, 39.5, 1e12, NAN, None, 35, "35.0")
                    ),
                    "h_avg": rng.choice((50.125, INF, None)),
                    "code": code,
                    "message": "{hot}",
                    "timestamp": str(at(seconds)),
                }
                yield from [(f"{site}_alerts", at(seconds + 90), fields)] * rng.choice(
                    (1, 1, 2)
                )


def _generate_broker_records(
    rng: random.Random, messages: Iterator[tuple]
) -> Iterator[tuple]:
    offsets: dict[tuple, int] = {}
    for topic, arrived_at, fields in messages:
        topic_partition = topic, rng.randrange(2)
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**32 - 40
        ) + rng.choice((1,) * 30 + (2, 3, 2**16, 2**33))
        payload = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.03
            else json.dumps(fields).encode()
        )
        yield *topic_partition, offsets[topic_partition], arrived_at, payload


def _generate_log_lines(
    rng: random.Random, window_alerts: list[tuple]
) -> Iterator[tuple]:
    line_counters: dict[str, count] = {}
    invalid_lines = (
        "",
        "  at pump()",
        "2026-02-30 10:00:00,000 INFO no such day",
        "2026-03-01 10:00:00,000 TRACE x",
    )
    for topic, logged_at, fields in window_alerts:
        prefix = f"{logged_at:%F %T},{logged_at.microsecond // 1000:03d} " + rng.choice(
            ("INFO", "\x1b[31mERROR\x1b[0m")
        )
        entry = f"{prefix} Spark alert: {json.dumps(fields)}"
        lines = rng.choices(invalid_lines, k=rng.choice((0, 0, 1, 3)))
        lines.append(
            rng.choice(
                (entry,) * 8
                + (entry[:-5], f"{prefix} ", prefix, f"{prefix}  no Spark alert: {{}}")
            )
        )
        for line in lines:
            yield f"{topic}.log", next(
                line_counters.setdefault(topic, count(1))
            ), topic.removesuffix("_alerts"), line


def _generate_rule_history(rng: random.Random) -> Iterator[tuple]:
    bounds = (
        (35.0, 40.0),
        (35.0, 40.0),
        (45.0, 52.0),
        (-999.0, -999.0),
        (None, 39.0),
        (60.0, 30.0),
        (NAN, INF),
    )
    save_times_s = [
        base + offset
        for base in (-172_800, -86_400, 129_600)
        for offset in (-600, -570, -569.999, 0, 60, 615)
    ]
    for site, num_versions in (
        (SITES[0], 14),
        (SITES[1], 6),
        (SITES[2], 1),
        ("no readings", 2),
    ):
        rules = {}
        for seconds in sorted(rng.sample(save_times_s, num_versions)):
            rules[rng.randrange(4)] = (
                *rng.choice(bounds),
                *rng.choice(bounds),
                rng.choice(_CODES),
                "m",
            )
            snapshot = [
                (rng.choice((rule_id,) * 6 + (None, 0)), rule)
                for rule_id, rule in rules.items()
            ]
            for rule_no, (cond_id, rule) in enumerate(snapshot, 1):
                yield site, at(seconds), rule_no, cond_id, *rule


def _generate_maintenance_periods(rng: random.Random) -> Iterator[tuple]:
    for period_id in range(40):
        start_s = -7 * 86_400 + 60 * rng.randrange(-10, 25)
        end_s = rng.choice(
            (start_s + 60, start_s + 60, start_s + 180, start_s, start_s - 60, None)
        )
        yield period_id, rng.choice((*SITES, None, "no alerts")), at(start_s), at(
            end_s
        ), "filters"

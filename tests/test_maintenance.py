"""Tests for the maintenance alert filter across restarts, failures and idle input."""

import pytest

from dewline.functions.topics import READING_ALERTS, WINDOW_ALERTS
from dewline.scaling import joins
from dewline.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from dewline.sources.feeds import FolderFeed
from dewline.sources.outputs import LoadId
from dewline.sources.workspace import materialize
from dewline.streaming.lifecycle import (
    AVAILABLE_NOW_TRIGGER,
    EVERY_SECOND_TRIGGER,
    await_queries,
)
from dewline.streaming.maintenance import MaintenanceAlertFilter
from tests.builders import (
    make_alert_message,
    at,
    append_to_feed,
    delete_last_commit,
    make_df,
    utc_at,
)
from tests.comparing import assert_same_rows

TOPIC = "mill_temperature_alerts"
PERIODS = [
    (1, "mill", at(0), at(100), ""),
    (2, "mill", at(100), at(200), ""),
    (3, "mill", at(900), at(800), ""),
]


@pytest.fixture
def feeds(spark, tmp_path):
    return {
        direction: [
            FolderFeed(spark, channel, f"{tmp_path}/{direction}/{channel.name}")
            for channel in (READING_ALERTS, WINDOW_ALERTS)
        ]
        for direction in ("in", "out")
    }


@pytest.fixture
def new_gate(spark, feeds, tmp_path):
    paths = {"table": f"{tmp_path}/decisions", "checkpoint": f"{tmp_path}/checkpoint"}
    default_periods_df = make_df(spark, PERIODS, TABLE_SCHEMAS["maintenance_periods"])
    return lambda periods_df=default_periods_df: MaintenanceAlertFilter(
        feeds["in"], feeds["out"], lambda: periods_df, **paths
    )


def test_held_alert_survives_restarts_and_is_published_exactly_once(
    feeds, new_gate, tmp_path, monkeypatch
):
    append_to_feed(
        feeds["in"][0],
        TOPIC,
        [
            make_alert_message(1, -1),
            make_alert_message(1, 150),
            make_alert_message(2, 139.999),
            b"ping",
        ],
    )
    await_queries(gate=new_gate().start(trigger=AVAILABLE_NOW_TRIGGER))
    new_gate().release(utc_at(199))
    delete_last_commit(tmp_path / "checkpoint")
    append_to_feed(
        feeds["in"][0],
        TOPIC,
        [
            make_alert_message(1, 160),
            make_alert_message(3, 140),
            make_alert_message(1, 200),
        ],
    )
    await_queries(gate=new_gate().start(trigger=AVAILABLE_NOW_TRIGGER))

    failing_filter = new_gate()
    monkeypatch.setattr(failing_filter, "decisions", None)
    with pytest.raises(AttributeError):
        failing_filter.release(utc_at(200))
    new_gate().release(utc_at(0))

    expected_statuses = {
        -1: "passed",
        None: "passed",
        200: "passed",
        150: "suppressed",
        139.999: "suppressed",
    }
    expected_statuses |= {160: "released", 140: "released"}
    decisions_df = new_gate().decisions.read().select("alert_at", "status")
    assert_same_rows(
        decisions_df, zip(map(at, expected_statuses), expected_statuses.values())
    )
    expected_payloads = [
        b"ping",
        *(
            make_alert_message(*alert)
            for alert in [(1, -1), (1, 200), (1, 160), (3, 140)]
        ),
    ]
    assert_same_rows(feeds["out"][0].read().select("payload"), zip(expected_payloads))


def test_running_filter_releases_held_alerts_without_new_input(feeds, new_gate):
    append_to_feed(feeds["in"][0], TOPIC, [make_alert_message(1, 199)])
    new_gate().run(
        until=lambda: not feeds["out"][0].read().isEmpty(), trigger=EVERY_SECOND_TRIGGER
    )
    assert_same_rows(
        new_gate().decisions.read().select("pause_end", "status"),
        [(at(200), "released")],
    )


def test_each_lookup_scans_batch_once_without_rejoining_maintenance_periods(
    feeds, new_gate, monkeypatch
):
    def materialize_spy(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves_per_plan.append(
            [leaves.apply(i).nodeName() for i in range(leaves.size())]
        )
        return materialize(df)

    leaves_per_plan = []
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    append_to_feed(
        feeds["in"][0], TOPIC, [make_alert_message(1, -1), make_alert_message(1, 199)]
    )
    await_queries(gate=new_gate().start(trigger=AVAILABLE_NOW_TRIGGER))
    period_leaves, latest_alert_leaves = leaves_per_plan
    assert period_leaves.count("InMemoryRelation") == 1
    assert latest_alert_leaves == ["InMemoryRelation"]


@pytest.mark.parametrize("is_booked", [True, False])
def test_assigns_status_to_malformed_duplicate_and_pre_maintenance_alerts(
    spark, feeds, new_gate, is_booked
):
    periods = (
        [(1, "mill", at(100), at(200), ""), (2, "mill", at(100), at(200), "")]
        if is_booked
        else []
    )
    periods += [
        (3, None, at(0), at(900), ""),
        (4, "mill", None, at(900), ""),
        (5, "depot", at(0), None, ""),
    ]
    # Synthetic records, some of them intentionally malformed.
    cases = [
        (TOPIC, 0, at(0), make_alert_message(1, -5000), "passed"),
        (TOPIC, 1, at(0), make_alert_message(1, 99.999), "passed"),
        (TOPIC, 2, at(0), make_alert_message(1, 100), "suppressed"),
        (TOPIC, 3, at(0), make_alert_message(1, 190), "released"),
        (TOPIC, 3, at(0), make_alert_message(1, 190), "released"),
        (TOPIC, 4, at(0), make_alert_message(None, 190, code=None), "suppressed"),
        (TOPIC, 5, None, make_alert_message(None, 190, code=None), "released"),
        (TOPIC, 6, at(150), None, "passed"),
        ("depot_temperature_alerts", 7, at(0), make_alert_message(1, 150), "passed"),
    ]
    rows = [
        (topic, 0, offset, arrived_at, payload)
        for topic, offset, arrived_at, payload, _ in cases
    ]
    rows_missing_site_or_time = [
        (None, 0, 8, at(0), make_alert_message(1, 150)),
        (TOPIC, 0, 9, None, b""),
    ]
    feeds["in"][0].store(
        make_df(spark, rows + rows_missing_site_or_time, FEED_SCHEMA), LoadId("test")
    )

    alert_filter = new_gate(
        make_df(spark, periods, TABLE_SCHEMAS["maintenance_periods"])
    )
    await_queries(gate=alert_filter.start(trigger=AVAILABLE_NOW_TRIGGER))
    alert_filter.release()
    expected = [
        (offset, status if is_booked else "passed") for _, offset, _, _, status in cases
    ]
    assert_same_rows(
        alert_filter.decisions.read().select("offset_no", "status"), expected
    )
    assert feeds["out"][0].read().count() == sum(
        status != "suppressed" for _, status in expected
    )

"""End-to-end plan tests on small stored tables with hand-computed results. Malformed payloads are synthetic."""

import json

import pytest

from dewline.plans import alerts, feeds, rules, sensors, windows
from dewline.schemas import FEED_SCHEMA, TABLE_SCHEMAS
from tests.builders import (
    make_alert_message,
    at,
    write_tables,
    make_df,
    readings,
    make_rule_cells,
    format_sensor_timestamp,
)
from tests.comparing import assert_same_rows

TEMPERATURE_TOPIC = "mill_temperature_alerts"


@pytest.fixture
def alert_feeds(spark, tmp_path):
    """Return a function that writes one site's alert feeds. In each feed, offset n arrives at second n."""

    def make_feed(topic, payloads):
        return make_df(
            spark,
            (
                (topic, 0, offset, at(offset), payload)
                for offset, payload in enumerate(payloads)
            ),
            FEED_SCHEMA,
        )

    def write_feeds(reading_alerts=(), window_alerts=()):
        reading_alerts = make_feed(TEMPERATURE_TOPIC, reading_alerts)
        window_alerts = make_feed("mill_alerts", window_alerts)
        return write_tables(
            tmp_path, reading_alert_feed=reading_alerts, window_alert_feed=window_alerts
        )

    return write_feeds


def make_window_message(seconds, code, t_avg=45.0):
    window = {
        "start": format_sensor_timestamp(seconds),
        "end": format_sensor_timestamp(seconds + 60),
    }
    return json.dumps({"window": window, "t_avg": t_avg, "code": code}).encode()


def make_rule_history(spark, *versions):
    """Build a rule history from ``(saved seconds, cond_id, min temperature, max temperature, code)`` tuples."""
    rows = (
        ("mill", at(seconds), n, cond_id, None, None, *fields, "")
        for n, (seconds, cond_id, *fields) in enumerate(versions)
    )
    return make_df(spark, rows, TABLE_SCHEMAS["rule_history"])


def test_breach_is_masked_only_while_site_mean_is_within_bounds(spark, tmp_path):
    points = [
        (1, 0, 50.0),
        (2, 0, 20.0),
        (1, 600, 70.0),
        (2, 600, 20.0),
        (1, 1200, 40.0),
        (2, 1200, 20.0),
    ]
    folder = write_tables(
        tmp_path,
        readings=readings(spark, points),
        alert_conditions=make_rule_cells(spark, "1,,,,40,hot,"),
    )
    expected = [("mill", 1, at(start), "hot", 50, 50, 35, 50) for start in (-30, 0)]
    assert_same_rows(windows.masked_sensor_breaches(spark, folder), expected)


def test_contributors_are_ranked_by_net_excess_and_then_by_id(spark, tmp_path):
    breach_window_rows = [
        (1, 0, 50.0),
        (1, 1, 38.0),
        (2, 0, 48.0),
        (3, 0, 49.0),
        (4, 0, 41.0),
        (None, 0, 44.0),
    ]
    folder = write_tables(
        tmp_path,
        readings=readings(spark, [*breach_window_rows, (1, 600, 41.0), (2, 600, 39.0)]),
    )
    ranked_contributors = [(1, 3, 1, 9.0), (2, 1, 2, 8.0), (3, 2, 1, 8.0)]
    expected = [
        ("mill", at(start), *contributor, 45.0)
        for start in (-30, 0)
        for contributor in ranked_contributors
    ]
    assert_same_rows(windows.window_alert_contributors(spark, folder), expected)


def test_validity_interval_stays_open_until_rule_is_updated_or_deleted(spark, tmp_path):
    versions = [
        (0, 1, 40.0),
        (10, 1, 40.0),
        (20, 1, 41.0),
        (20, 1, 42.0),
        (30, None, 42.0),
        (40, 1, 42.0),
    ]
    history = make_rule_history(
        spark,
        *(
            (seconds, cond_id, None, t_max, "hot")
            for seconds, cond_id, t_max in versions
        ),
    )
    intervals = rules.rule_validity_merge(
        spark, write_tables(tmp_path, rule_history=history)
    )
    expected = [(at(0), at(20), 40), (at(20), at(30), 42), (at(40), None, 42)]
    assert_same_rows(
        intervals.select("valid_from", "valid_to", "temperature_max"), expected
    )


def test_backtest_compares_only_latest_two_versions(spark, tmp_path):
    previous_rules = [(10, 1, None, 40.0, "hot"), (10, 2, 10.0, None, "cold")]
    history = make_rule_history(
        spark, (0, 1, None, 0.0, "ancient"), *previous_rules, (20, 1, None, 30.0, "hot")
    )
    readings_df = readings(
        spark, [(1, 0, 45.0), (1, 600, 35.0), (1, 1200, 5.0), (1, 1800, 30.0)]
    )
    changes = rules.rule_change_backtest(
        spark, write_tables(tmp_path, readings=readings_df, rule_history=history)
    )
    assert_same_rows(changes, [("mill", "hot", 2, 0, 2), ("mill", "cold", 0, 2, 0)])


def test_clock_skew_is_flagged_when_lower_median_is_beyond_ten_seconds(spark, tmp_path):
    skews_by_sensor = {1: (10, 500), 2: (-900, 10.5, 11), 3: (-10,), 4: (-10.5, 0)}
    rows = (
        ("mill", sensor_id, at(skew), None, None, at(0))
        for sensor_id, skews in skews_by_sensor.items()
        for skew in skews
    )
    clock_skew_df = sensors.sensor_clock_skew(
        spark,
        write_tables(
            tmp_path, readings=make_df(spark, rows, TABLE_SCHEMAS["readings"])
        ),
    )
    expected = [
        (1, 10.0, "ok"),
        (2, 10.5, "fast"),
        (3, -10.0, "ok"),
        (4, -10.5, "slow"),
    ]
    assert_same_rows(
        clock_skew_df.select("sensor_id", "median_skew_s", "clock"), expected
    )


def test_offset_gaps_are_per_partition_and_can_exceed_32_bits(
    spark, tmp_path, alert_feeds
):
    alert_feeds()
    rows = (
        ("t", partition, offset, at(0), None)
        for partition, offset in [(0, 5), (0, 6), (0, 8), (0, 2**33), (1, 7)]
    )
    gaps = feeds.feed_offset_gaps(
        spark, write_tables(tmp_path, sensor_feed=make_df(spark, rows, FEED_SCHEMA))
    )
    assert_same_rows(
        gaps.drop("feed", "topic"), [(0, 7, 7, 1), (0, 9, 2**33 - 1, 2**33 - 9)]
    )


def test_noisiest_sensor_share_uses_daily_total_including_unlisted_sensors(
    spark, alert_feeds
):
    alert_rows = [
        *((sensor_id, 0) for sensor_id in range(1, 7)),
        (6, 0),
        (6, 1),
        (6, 86_399.999),
        (6, 86_400),
    ]
    noisiest_df = alerts.noisiest_sensors(
        spark, alert_feeds(make_alert_message(*alert) for alert in alert_rows)
    )
    first_day_rows = [
        (1, 6, 3, 3 / 8),
        *((sensor_id + 1, sensor_id, 1, 1 / 8) for sensor_id in range(1, 5)),
    ]
    expected = [
        *((at(0).date(), *row) for row in first_day_rows),
        (at(86_400).date(), 1, 6, 1, 1.0),
    ]
    assert_same_rows(noisiest_df.drop("site"), expected)


def test_replay_detection_ignores_window_alert_mean_and_compares_reading_alert_bytes(
    spark, alert_feeds
):
    reading_alerts = [
        make_alert_message(1, 0),
        make_alert_message(1, 0, value=46.0),
        make_alert_message(1, 0),
        b"{",
    ]
    window_alerts = [
        make_window_message(0, None),
        make_window_message(0, None, t_avg=46.0),
        make_window_message(0, "1"),
    ]
    deduplicated_df = alerts.replayed_alerts(
        spark, alert_feeds(reading_alerts, window_alerts)
    )
    expected = [("temperature", 0, 2, at(2)), ("temperature", 1, 1, at(1))]
    expected += [("window", 0, 2, at(1)), ("window", 2, 1, at(2))]
    assert_same_rows(
        deduplicated_df.select("kind", "offset_no", "copies", "last_arrived_at"),
        expected,
    )


def test_alert_code_counts_once_per_window_and_preserves_leading_zeros(
    spark, alert_feeds
):
    alert_rows = [
        (0, "7"),
        (0, "7"),
        (0, "007"),
        (0, None),
        (30, "7"),
        (60, "7"),
        (90, "007"),
    ]
    pairs = alerts.alert_code_pairs(
        spark,
        alert_feeds(
            window_alerts=(make_window_message(*alert) for alert in alert_rows)
        ),
    )
    assert_same_rows(pairs, [("007", "7", 1, 2, 3, 0.25)])


def test_window_alert_support_includes_window_start_and_excludes_end(
    spark, alert_feeds
):
    alert_rows = [
        (1, -0.001),
        (1, 0),
        (1, 0),
        (None, 5),
        (1, 59.999),
        (2, 60),
        (3, 5, "other"),
    ]
    folder = alert_feeds(
        (make_alert_message(*alert) for alert in alert_rows),
        [make_window_message(0, "1"), make_window_message(600, "1")],
    )
    expected = [(at(0), at(60), 3, 1, at(0)), (at(600), at(660), 0, 0, None)]
    assert_same_rows(
        alerts.window_alert_support(spark, folder).drop("site", "code"), expected
    )


def test_latency_percentiles_are_observed_values_and_may_be_negative(
    spark, alert_feeds
):
    folder = alert_feeds(
        [make_alert_message(1, -1)] * 20, [make_window_message(0, "1")]
    )
    expected = [("temperature", 20, 10, 19, 20, 20), ("window", 1, -60, -60, -60, -60)]
    assert_same_rows(alerts.alert_latency(spark, folder).drop("site"), expected)


def test_alert_validation_reports_first_failing_check(spark, alert_feeds):
    valid_alert = {
        "metric": "temperature",
        "value": -1.0,
        "threshold": "-9.0--1.5",
        "code": "1",
    }
    overrides_by_reason = {
        "missing_field": {"value": "-1.0", "metric": "humidity"},
        "wrong_topic": {"metric": "humidity", "threshold": "cold"},
        "bad_threshold": {"threshold": "-9.0 - -1.5"},
        "inside_band": {"value": -1.5},
    }
    payloads = [
        b"{",
        *(
            json.dumps(valid_alert | overrides).encode()
            for overrides in (*overrides_by_reason.values(), {})
        ),
    ]
    invalid_df = alerts.reading_alert_validation(spark, alert_feeds(payloads))
    assert_same_rows(
        invalid_df.select("offset_no", "reason"),
        enumerate(["broken", *overrides_by_reason]),
    )

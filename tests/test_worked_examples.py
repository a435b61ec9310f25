"""Tests for reports on small inputs with hand-computed results, covering both sides of each threshold."""

import json
import math

import pytest

from dewline.functions.topics import READING_ALERTS, WINDOW_ALERTS
from dewline.operators import (
    alert_analysis,
    exposure,
    feed_health,
    lateness,
    quality,
    series,
    windows,
)
from dewline.operators.companions import find_co_alerting_groups
from dewline.operators.messages import decode_reading_alerts, decode_window_alerts
from dewline.operators.redundancy import find_redundant_rules
from dewline.operators.rule_history import compute_band_hit_rates, classify_bands
from dewline.schemas import TABLE_SCHEMAS
from tests.builders import (
    NAN,
    make_alert_message,
    at,
    make_df,
    readings,
    records,
    format_sensor_timestamp,
)
from tests.comparing import assert_same_rows


def make_single_sensor_readings(spark, *points):
    return readings(spark, [(1, *point) for point in points])


def make_readings_with_arrivals(spark, *rows):
    """Build readings from ``(site, sensor_id, seconds, arrival seconds, temperature)`` tuples."""
    full_rows = (
        (site, sensor_id, at(seconds), temperature, None, at(arrival))
        for site, sensor_id, seconds, arrival, temperature in rows
    )
    return make_df(spark, full_rows, TABLE_SCHEMAS["readings"])


def make_rule_history(spark, *rules):
    """Build a rule history from ``(saved seconds, temperature band[, humidity band])`` tuples, numbered from 1."""
    padded_rules = ((*rule, (None, None))[:3] for rule in rules)
    rows = (
        ("mill", at(seconds), n, n, *h_band, *t_band, str(n), "")
        for n, (seconds, t_band, h_band) in enumerate(padded_rules, 1)
    )
    return make_df(spark, rows, TABLE_SCHEMAS["rule_history"])


def reading_alerts(spark, alerts):
    return decode_reading_alerts(
        records(
            spark,
            READING_ALERTS,
            "mill",
            [make_alert_message(*alert) for alert in alerts],
        )
    )


def drop_sensor_keys(df):
    return df.drop("site", "sensor_id")


@pytest.mark.parametrize(
    ("seconds", "floods"),
    [
        (range(300, 320), [(at(300), at(360), 20, 20)]),
        (range(590, 610), [(at(540), at(660), 20, 20)]),
        ([0] * 10 + [599], [(at(0), at(600), 11, 11)]),
        ([0] * 10 + [600], []),
        ([0] * 6 + [500] * 6 + [1000] * 7, [(at(0), at(1020), 19, 13)]),
    ],
)
def test_alarm_flood_is_detected_regardless_of_window_alignment(spark, seconds, floods):
    assert_same_rows(
        alert_analysis.detect_alarm_floods(
            reading_alerts(spark, enumerate(seconds))
        ).drop("site"),
        floods,
    )


def test_peak_rates_break_ties_by_earliest_interval(spark):
    rows = [
        ("f", "t", partition, at(seconds))
        for partition, seconds in [
            (0, 0),
            (0, 1),
            (1, 29.999),
            (0, 30),
            (0, 31),
            (0, 32),
        ]
    ]
    feed = make_df(
        spark, rows, "feed STRING, topic STRING, partition_no INT, arrived_at TIMESTAMP"
    )
    assert_same_rows(
        feed_health.compute_peak_rates(feed), [("f", "t", 6, at(0), 3, 2 / 3)]
    )


def test_mean_kinetic_temperature_weights_minutes_equally_and_high_temperatures_more(
    spark,
):
    readings_df = make_single_sensor_readings(
        spark, (0, 19.0), (1, 21.0), (60, 30.0), (120, 185.0)
    )
    expected_mkt = (
        10_000
        / -math.log((math.exp(-10_000 / 293.15) + math.exp(-10_000 / 303.15)) / 2)
        - 273.15
    )
    assert round(expected_mkt, 2) == 26.26
    assert_same_rows(
        drop_sensor_keys(exposure.compute_mean_kinetic_temperature(readings_df)),
        [(at(0).date(), 2, 25, expected_mkt)],
    )


def test_condensation_risk_uses_site_dew_point(spark):
    saturated_rows = [(1, seconds, 20.0, 100.0) for seconds in (0, 60, 120, 180)]
    cold_spot_rows = [
        (2, 0, 22.9, None),
        (2, 60, 19.0, None),
        (2, 120, 23.1, None),
        (2, 180, 22.0, None),
    ]
    periods = exposure.find_condensation_periods(
        readings(spark, saturated_rows + cold_spot_rows)
    ).filter("sensor_id = 2")
    assert_same_rows(
        drop_sensor_keys(periods), [(at(0), at(120), -1), (at(180), at(240), 2)]
    )


def test_excursion_ends_at_recovery_or_gap(spark):
    readings_df = make_single_sensor_readings(
        spark, (530, 40.0), (560, 41.0), (620, 43.0), (680.001, 42.0), (690, 40.0)
    )
    expected = [
        (at(560), at(620), 2, 43, None),
        (at(680.001), at(680.001), 1, 42, at(690)),
    ]
    assert_same_rows(drop_sensor_keys(series.find_excursions(readings_df)), expected)


def test_time_in_range_splits_at_midnight_and_forward_fills_up_to_one_minute(spark):
    readings_df = make_single_sensor_readings(
        spark, (-10, 40.0), (20, 50.0), (500, 30.0)
    )
    expected = [(at(-1).date(), 10, 10, 40), (at(0).date(), 140, 80, 40)]
    assert_same_rows(
        drop_sensor_keys(series.compute_time_in_range(readings_df)), expected
    )


def test_resampling_interpolates_only_gaps_up_to_two_minutes(spark):
    resampled_df = series.resample(
        make_single_sensor_readings(spark, (0, 0.0), (120, 12.0), (240.001, 99.0))
    )
    expected = [
        (at(seconds), seconds / 10, 0 < seconds < 120) for seconds in range(0, 121, 30)
    ]
    assert_same_rows(drop_sensor_keys(resampled_df), expected)


def test_rolling_anomaly_requires_ten_points_in_last_ten_minutes(spark):
    history = [(seconds, 19.0 + 2 * (seconds % 2)) for seconds in range(10)]
    stddev = math.sqrt(10 / 9)
    anomalies = series.find_rolling_anomalies(
        make_single_sensor_readings(spark, *history, (600, 30.0))
    )
    assert_same_rows(
        drop_sensor_keys(anomalies), [(at(600), 30, 10, 20, stddev, 10 / stddev)]
    )
    assert series.find_rolling_anomalies(
        make_single_sensor_readings(spark, *history, (600.001, 30.0))
    ).isEmpty()


def test_sudden_jumps_distinguish_spikes_from_step_changes(spark):
    jumps = series.find_sudden_jumps(
        make_single_sensor_readings(
            spark, (0, 20.0), (10, 25.0), (20, 35.0), (30, 25.0), (91, 90.0)
        )
    )
    assert_same_rows(
        drop_sensor_keys(jumps),
        [(at(20), 35, 25, 1, True), (at(30), 25, 35, -1, False)],
    )


def test_stuck_run_requires_ten_equal_readings(spark):
    readings_df = make_single_sensor_readings(
        spark,
        *((595 + seconds, 20.0 if seconds < 10 else 21.0) for seconds in range(19)),
    )
    assert_same_rows(
        drop_sensor_keys(series.find_stuck_runs(readings_df)),
        [(at(595), at(604), 10, 20)],
    )


def test_peer_outlier_requires_three_sensors_and_over_five_degrees_from_median(spark):
    readings_df = readings(
        spark, [(1, 0, 15.0), (2, 0, 20.0), (3, 0, 25.5), (1, 60, 0.0), (2, 60, 50.0)]
    )
    assert_same_rows(
        quality.find_peer_outliers(readings_df), [("mill", 3, at(0), 25.5, 20, 3)]
    )


def test_high_frequency_sensor_biases_plain_mean_but_not_balanced_mean(spark):
    readings_df = readings(spark, [(1, 0, 50.0)] * 8 + [(2, 0, 20.0), (3, 0, 20.0)])
    assert_same_rows(
        windows.compute_sensor_balanced_means(readings_df),
        [("mill", at(start), 3, 44, 30, 20) for start in (-30, 0)],
    )


def test_late_reading_is_dropped_only_from_closed_window(spark):
    readings_df = make_readings_with_arrivals(
        spark,
        ("mill", 1, 40, 40, 10.0),
        ("mill", 1, 5, 59, 20.0),
        ("mill", 1, 5, 60, 60.0),
    )
    expected = [(at(-30), 1, 1, 20, 40), (at(0), 3, 0, 30, 30), (at(30), 1, 0, 10, 10)]
    assert_same_rows(lateness.replay_late_data(readings_df).drop("site"), expected)
    assert_same_rows(
        lateness.compute_watermark_delay_costs(readings_df, [10, 11]).drop("site"),
        [(10, 3, 1, 0), (11, 3, 0, 0)],
    )


def test_fast_clock_affects_other_sites_only_with_shared_watermark(spark):
    fast_clock_rows = [
        ("mill", None, 300, 0, 0.0),
        ("mill", None, 31, 31, 0.0),
        ("depot", 2, 10, 0, 0.0),
    ]
    other_rows = [
        ("mill", 1, 30, 30, 0.0),
        ("mill", 1, -100, 30, 0.0),
        ("depot", 1, 60, 60, 0.0),
    ]
    advancing_sensors = lateness.find_sensors_advancing_watermark(
        make_readings_with_arrivals(spark, *fast_clock_rows, *other_rows)
    )
    assert_same_rows(
        advancing_sensors,
        [("site", "mill", None, 1, 1, 300), ("fleet", "mill", None, 2, 2, 300)],
    )


def test_hit_rates_count_each_value_once_and_use_inclusive_bounds(spark):
    history = make_rule_history(spark, (0, (10.0, 20.0)), (0, (20.0, 10.0)))
    rates = compute_band_hit_rates(
        make_single_sensor_readings(
            spark, *((0, t) for t in (5.0, 10.0, 15.0, 20.0, 25.0, NAN, None))
        ),
        history,
    )
    assert_same_rows(
        rates.drop("site", "saved_at", "metric"),
        [(1, 5, 1, 1, 2, 0.4), (2, 5, 3, 3, 5, 1)],
    )


def test_disjoint_bands_always_alert_but_bands_sharing_a_bound_do_not(spark):
    history = make_rule_history(
        spark, (0, (0.0, 10.0)), (0, (10.0, 20.0)), (1, (0.0, 10.0)), (1, (10.5, 20.0))
    )
    assert_same_rows(
        classify_bands(history).filter("always_alerts").select("rule_no"), [(3,), (4,)]
    )


@pytest.mark.parametrize("block_rules", [1, 1000])
def test_rule_is_redundant_when_covered_by_one_rule_or_union_of_rules(
    spark, block_rules
):
    overlapping_rules = [(0, (0.0, 50.0)), (0, (5.0, None)), (0, (-999.0, 45.0))]
    rules_with_duplicates = [(1, (1.0, 2.0), (3.0, 4.0))] * 3 + [
        (1, (9.0, 8.0)),
        (1, (-70.0, 70.0)),
    ]
    redundant_rules = find_redundant_rules(
        make_rule_history(spark, *overlapping_rules, *rules_with_duplicates),
        block_rules,
    ).drop("site", "saved_at")
    covered_rows = [
        (rule_no, job, False, covered_by)
        for rule_no, covered_by in {4: 5, 5: 4, 6: 4, 8: 4}.items()
        for job in ("window", "reading")
    ]
    never_firing_rows = [(rule_no, "reading", True, None) for rule_no in (2, 3)]
    assert_same_rows(
        redundant_rules, [(1, "window", False, None), *never_firing_rows, *covered_rows]
    )


def test_adjacent_windows_merge_into_one_incident(spark):
    def make_window_message(start, t_avg):
        window = {
            "start": format_sensor_timestamp(start),
            "end": format_sensor_timestamp(start + 60),
        }
        return json.dumps({"window": window, "t_avg": t_avg, "code": "hot"}).encode()

    payloads = [
        make_window_message(3570, 41),
        make_window_message(3570, 42),
        make_window_message(3630, NAN),
        make_window_message(3690.001, 50),
    ]
    incidents = alert_analysis.merge_alerts_into_incidents(
        decode_window_alerts(records(spark, WINDOW_ALERTS, "mill_alerts", payloads))
    )
    assert_same_rows(
        incidents.select(
            "started_at", "ended_at", "windows", "alerts", "t_min", "t_max"
        ),
        [
            (at(3570), at(3690), 2, 3, 41, 42),
            (at(3690.001), at(3750.001), 1, 1, 50, 50),
        ],
    )


def test_co_alerting_requires_two_shared_minutes_and_ten_percent_overlap(spark):
    minutes_by_sensor = {
        1: range(20),
        2: [0, 1],
        3: [0, 1],
        4: range(100, 121),
        5: [100, 101],
        6: [500],
        7: [500],
    }
    alerts = reading_alerts(
        spark,
        [
            (sensor_id, 60 * minute)
            for sensor_id, minutes in minutes_by_sensor.items()
            for minute in minutes
        ],
    )
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((sensor_id, sensor_id, 1) for sensor_id in range(4, 8)),
    ]
    assert_same_rows(find_co_alerting_groups(alerts).drop("site"), expected)

"""Tests that splitting skewed keys does not change results. Low thresholds force splitting on small inputs."""

import random
import re
from itertools import pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sin, timestamp_seconds

from dewline.models import calibration
from dewline.models.calibration import estimate_sensor_biases
from dewline.operators.companions import find_correlated_peers, find_co_alerting_groups
from dewline.operators.feed_health import find_offset_gaps
from dewline.operators.job_logs import parse_log_entries
from dewline.plans import alerts, feeds, inputs, sensors
from dewline.scaling.components import find_connected_components
from dewline.scaling.joins import Lookup
from dewline.scaling.stretches import build_greedy_segments
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.tables import read_all_records, read_table
from dewline.sources.workspace import materialize
from tests.builders import at, make_df, readings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_shuffle_row_counts,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    facts_df = make_df(
        spark,
        [("hot", n % 7) for n in range(60)] + [("a", 1), ("b", 2), (None, 3)],
        "key STRING, n INT",
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("c", 4), (None, 5)],
        "key STRING, m INT",
    )
    salted_df = Lookup(lookup_df, ["key"], broadcast_bytes=0).join(
        facts_df, how, rows_per_task=10
    )
    assert_same_rows(salted_df, collect_rows(facts_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("slice_s", [7, 90])
def test_time_sliced_segmentation_matches_single_pass(spark, slice_s):
    rng = random.Random(slice_s)
    points, expected = [], []
    for key, steps in {
        None: (-2, -1, 1, 2),
        "flat": (0,),
        "ramp": (1,),
        "calm": (0,) * 20 + (-1, 1, 9),
    }.items():
        segments, value, seconds = [[]], 0, 0
        for _ in range(400):
            value = value + rng.choice(steps)
            seconds = seconds + rng.choice((1, 1, 2, 40))
            values = [value, *(prior_value for _, prior_value in segments[-1])]
            if max(values) - min(values) > 5:
                segments.append([])
            segments[-1].append((at(seconds), value))
            points.append((key, at(seconds), value))
        expected += [
            (key, *segment[0], *segment[-1], len(segment)) for segment in segments
        ]
    points_df = make_df(spark, points, "key STRING, time TIMESTAMP, level DOUBLE")
    assert_same_rows(
        build_greedy_segments(points_df, ["key"], "time", col("level"), 5, slice_s),
        expected,
    )


def test_randomly_ordered_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(20), 20)
    edges = [("a", max(pair), min(pair)) for pair in pairwise(nodes)] + [("b", 9, 5)]
    roots_df = find_connected_components(
        make_df(spark, edges, "site STRING, node INT, parent INT"), "site"
    )
    assert_same_rows(
        roots_df, [("a", node, 0) for node in range(1, 20)] + [("b", 9, 5)]
    )


def test_correlated_peers_match_sql_when_site_spans_many_tiles(spark, sample_dir):
    peers_df = find_correlated_peers(
        inputs.readings(spark, sample_dir), block_sensors=3, slab_days=1
    )
    assert_matches_sql(peers_df, sensors.SENSOR_CORRELATION_SQL, sample_dir)


def test_co_alerting_groups_match_sql_when_site_spans_many_tiles(spark, sample_dir):
    groups_df = find_co_alerting_groups(
        inputs.reading_alerts(spark, sample_dir), block_sensors=3, slab_days=1
    )
    assert_matches_sql(groups_df, alerts.CO_ALERTING_GROUPS_SQL, sample_dir)


def test_zero_variance_check_uses_only_overlapping_minutes(spark):
    periodic_rows = [(1, 60 * minute, 20.0 + minute % 3) for minute in range(12)]
    constant_in_overlap = [
        (2, 60 * minute, 30.0 if minute < 12 else 90.0) for minute in range(20)
    ]
    low_variance_in_overlap = [
        (3, 60 * minute, 30 + 1e-5 * (minute % 3) if minute < 12 else 90.0)
        for minute in range(20)
    ]
    peers_df = find_correlated_peers(
        readings(spark, periodic_rows + constant_in_overlap + low_variance_in_overlap)
    ).filter("sensor_id = 1")
    assert_same_rows(
        peers_df.select("peer_id", "minutes", "correlation"), [(3, 12, 1.0)]
    )


def test_parses_log_entries_across_slice_boundaries(spark, awkward_dir):
    entries_df = parse_log_entries(
        read_table(spark, awkward_dir, "job_logs"), lines_per_slice=2
    )
    assert_matches_sql(entries_df, feeds.LOG_ENTRIES_SQL, awkward_dir)


def test_finds_offset_gaps_across_block_boundaries(spark, awkward_dir):
    gaps_df = find_offset_gaps(read_all_records(spark, awkward_dir), block_bits=2)
    assert_matches_sql(gaps_df, feeds.OFFSET_GAPS_SQL, awkward_dir)


def test_large_and_small_site_calibration_paths_match(spark, awkward_dir):
    readings_df = inputs.readings(spark, awkward_dir)
    assert_same_rows(
        estimate_sensor_biases(readings_df, 3, small_rows=150),
        collect_rows(estimate_sensor_biases(readings_df, 3)),
    )


def reference_sigma_clip(values):
    inliers = np.array(values)
    for _ in range(10):
        inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9]
    return (
        len(inliers),
        len(values) - len(inliers),
        inliers.mean() - 3 * inliers.std(),
        inliers.mean() + 3 * inliers.std(),
    )


def test_correlations_merge_across_days_with_zero_daily_variance(spark):
    def get_temperature(sensor_id, day, minute):
        return (20 + day, 30 - day**2, 25 + (minute * day) % 7, 40)[sensor_id]

    points = [(day, minute) for day in range(4) for minute in range(5)]
    rows = [
        (sensor_id, 86_400 * day + 60 * minute, get_temperature(sensor_id, day, minute))
        for sensor_id in range(4)
        for day, minute in points
    ]
    expected = np.corrcoef(
        [
            [get_temperature(sensor_id, *point) for point in points]
            for sensor_id in range(3)
        ]
    )
    peers_df = find_correlated_peers(
        readings(spark, rows), block_sensors=2, slab_days=1
    )
    assert_same_rows(
        peers_df.select("sensor_id", "peer_id", "minutes", "correlation"),
        [
            (sensor_id, peer_id, 20, expected[sensor_id, peer_id])
            for sensor_id, peer_id in permutations(range(3), 2)
        ],
    )


def test_correlation_shuffle_size_scales_linearly_with_days(spark):
    def get_max_shuffle_rows(days):
        event_time = timestamp_seconds(floor(col("id") / 12) * 86_400)
        columns = {
            "site": lit("a"),
            "sensor_id": col("id") % 12,
            "event_time": event_time,
            "temperature": sin("id"),
        }
        return max(
            get_shuffle_row_counts(
                find_correlated_peers(spark.range(12 * days).withColumns(columns))
            )
        )

    assert get_max_shuffle_rows(800) == 2 * get_max_shuffle_rows(400)


def test_log_file_in_unrecognized_format_is_not_shuffled(spark):
    lines = [("other.log", line_no, "mill", "no entry") for line_no in range(1, 500)]
    lines += [
        ("job.log", 1, "mill", "cut off"),
        ("job.log", 2, "mill", "2026-03-08 00:00:00,000 INFO up"),
    ]
    assert (
        max(
            get_shuffle_row_counts(
                parse_log_entries(make_df(spark, lines, TABLE_SCHEMAS["job_logs"]))
            )
        )
        == 1
    )


def test_large_site_calibration_does_not_sort_by_sensor(
    spark, awkward_dir, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("InMemoryRelation")[0]
        )
        return materialize(df)

    monkeypatch.setattr(calibration, "materialize", materialize_spy)
    estimate_sensor_biases(inputs.readings(spark, awkward_dir), 2, small_rows=0)
    assert re.findall(r"Exchange hashpartitioning.*\n.*?(\w+)\(", plans[0]) == [
        "HashAggregate"
    ]

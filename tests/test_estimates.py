"""Test that approximate, sampled and compressed results stay within their documented bounds of exact results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from dewline.operators import sketches
from dewline.plans import estimates, inputs, sensors
from dewline.plans import sql_parts as sql
from tests.builders import INF, NAN, write_tables, readings
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_active_sensor_count_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""
        SELECT grain, period_start, count(*), count(DISTINCT (site, sensor_id))
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain,
                     unnest([date_trunc('hour', event_time), date_trunc('day', event_time), NULL]) AS period_start
              FROM {sql.READINGS} WHERE {sql.HAS_SENSOR_AND_EVENT_TIME})
        GROUP BY ALL"""
    assert_same_rows(
        estimates.approx_active_sensors(spark, awkward_dir),
        collect_rows(run_sql(exact_sql, awkward_dir)),
    )


def test_active_sensor_count_is_within_five_percent_at_high_cardinality(spark):
    df = spark.range(400_000).selectExpr(
        "string(id % 2) AS site",
        "id % 300000 DIV 2 AS sensor_id",
        "timestamp_seconds(id DIV 200000 * 3600) event_time",
    )
    for row in sketches.estimate_active_sensors(
        sketches.build_hourly_sensor_sketches(df)
    ).collect():
        assert (
            abs(row.sensors / (200_000 if row.grain == "hour" else 300_000) - 1) < 0.05
        )


def test_quantiles_are_observed_values_within_rank_error(spark, tmp_path):
    rng = random.Random(4)
    values = [rng.expovariate(0.1) for _ in range(20_000)]
    invalid_rows = [(None, 0, NAN, None), (1, 0, INF, None), (1, None, -5.0, None)]
    readings_df = readings(
        spark, [(None, 0, value, None) for value in values] + invalid_rows
    )
    estimated = estimates.approx_reading_quantiles(
        spark, write_tables(tmp_path, readings=readings_df)
    )
    [(_, _, metric, n, *quantiles)] = collect_rows(estimated)
    assert (metric, n) == ("temperature", len(values))
    for probability, quantile in zip((0.01, 0.5, 0.99), quantiles):
        assert abs(sorted(values).index(quantile) / n - probability) <= 0.002


def test_heavy_hitter_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = f"""
        SELECT site, sensor_id, count(*), (sum(count(*)) OVER ())::BIGINT
        FROM {sql.READING_ALERTS} WHERE sensor_id IS NOT NULL GROUP BY site, sensor_id"""
    assert_same_rows(
        estimates.approx_heavy_alerters(spark, awkward_dir),
        collect_rows(run_sql(exact_sql, awkward_dir)),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sensor_expr = expr(
        "CASE WHEN id % 10 = 1 THEN NULL WHEN id % 5 = 0 THEN floor(sqrt(id / 25)) ELSE id + 1000 END"
    )
    alerts = spark.range(200_000, numPartitions=3).select(
        lit('a "site"').alias("site"), sensor_expr.alias("sensor_id")
    )
    exact_counts = Counter(
        sensor_id for _, sensor_id in collect_rows(alerts) if sensor_id is not None
    )
    heavy_hitters = {
        row.sensor_id: row for row in sketches.find_heavy_hitters(alerts).collect()
    }
    total = exact_counts.total()
    assert (
        heavy_hitters.keys()
        >= {
            sensor_id
            for sensor_id, count in exact_counts.items()
            if count >= 0.002 * total
        }
        != set()
    )
    for sensor_id, row in heavy_hitters.items():
        assert (row.site, row.total) == ('a "site"', total)
        assert (
            abs(row.alerts - exact_counts[sensor_id])
            <= 0.001 * total
            <= exact_counts[sensor_id]
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_sample_is_uniform_deterministic_and_drawn_from_distinct_readings(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    population_sql = f"""
        SELECT DISTINCT site, sensor_id, event_time, temperature, humidity FROM {sql.READINGS}
        WHERE {sql.HAS_SENSOR_AND_EVENT_TIME} ORDER BY event_time"""
    populations = defaultdict(list)
    for site, sensor_id, *reading in collect_rows(run_sql(population_sql, data_dir)):
        populations[site, sensor_id].append(repr(reading))
    sample = collect_rows(estimates.sample_readings_per_sensor(spark, data_dir))
    relative_ranks = defaultdict(list)
    for site, sensor_id, _, population_size, *reading in sorted(sample):
        assert population_size == len(populations[site, sensor_id])
        relative_ranks[site, sensor_id].append(
            populations[site, sensor_id].index(repr(reading)) / population_size
        )
    assert all(
        len(set(relative_ranks[sensor])) == min(20, len(rows))
        for sensor, rows in populations.items()
    )
    assert (
        abs(
            np.mean([rank < 0.5 for ranks in relative_ranks.values() for rank in ranks])
            - 0.5
        )
        < 2 / len(sample) ** 0.5
    )
    assert_same_rows(
        sketches.sample_per_sensor(inputs.readings(spark, data_dir).repartition(5)),
        sample,
    )


def test_compressed_series_is_within_one_degree_with_at_most_two_points_per_segment(
    spark, awkward_dir
):
    def group_by_sensor_day(rows):
        groups = defaultdict(list)
        for site, sensor_id, time, temperature in sorted(rows):
            groups[site, sensor_id, time.date()].append(
                ((time - time.min).total_seconds() % 86_400, temperature)
            )
        return groups

    compressed = group_by_sensor_day(
        collect_rows(sensors.compress_series(spark, awkward_dir))
    )
    for key, points in group_by_sensor_day(
        collect_rows(run_sql(f"FROM {sql.TEMPERATURE_SERIES}", awkward_dir))
    ).items():
        assert {points[0], points[-1]} <= set(compressed[key]) <= set(points)
        times, temperatures = zip(*points)
        assert (
            np.abs(np.interp(times, *zip(*compressed[key])) - temperatures).max()
            <= 1 + 1e-9
        )
        segments = [[]]
        for temperature in temperatures:
            if np.ptp([*segments[-1], temperature]) > 1:
                segments.append([])
            segments[-1].append(temperature)
        assert len(compressed[key]) <= 2 * len(segments)

"""Tests for the physical plan properties that keep queries efficient on large inputs."""

import re

import pytest

from dewline.models.clustering import build_sensor_profiles
from dewline.operators.monitoring import count_records
from dewline.plans import alerts, estimates, feeds, inputs, rules, sensors, windows
from dewline.sources.tables import read_all_records
from dewline.sources.workspace import cached


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_nodes(plan, node_pattern):
    return len(re.findall(rf"[-:)] {node_pattern}", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (sensors.reading_flags, 0),
        (alerts.alert_report, 0),
        (windows.window_alerts, 1),
        (feeds.latest_per_feed, 1),
    ],
)
def test_core_queries_have_no_joins_python_udfs_or_extra_shuffles(
    spark, awkward_dir, query, shuffles
):
    plan = executed_plan(query(spark, awkward_dir))
    assert count_nodes(plan, "Exchange") == shuffles
    assert not re.search("Join|Cartesian|Python|Pandas|Arrow", plan)


def test_window_alerts_use_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, awkward_dir
):
    plan = executed_plan(windows.window_alerts(spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan and "partial_avg" in plan
    assert (
        "sensor_id" not in plan and "arrived_at" not in plan and "from_json" not in plan
    )


def test_latest_per_feed_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(feeds.latest_per_feed(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("query", "column", "scans", "parses"),
    [
        (alerts.noisiest_sensors, "payload", 1, 2),
        (alerts.alert_latency, "payload", 2, 5),
        (sensors.sensor_clock_skew, "arrived_at", 1, 0),
        (estimates.sample_readings_per_sensor, "humidity", 1, 0),
        (feeds.feed_offset_gaps, "offset_no", 3, 0),
        (sensors.compress_series, "temperature", 1, 0),
    ],
)
def test_reused_table_is_scanned_and_parsed_once(
    spark, awkward_dir, query, column, scans, parses
):
    """Expect one from_json per feed for all messages, one for irregular messages, and one for any nested window."""
    plan = executed_plan(query(spark, awkward_dir))
    assert count_nodes(plan, rf"FileScan parquet \[[^]]*\b{column}#") == scans
    assert plan.count("from_json(") == parses


def test_exact_medians_scan_readings_once(spark, awkward_dir):
    assert (
        count_nodes(
            executed_plan(build_sensor_profiles(inputs.readings(spark, awkward_dir))),
            "FileScan",
        )
        == 1
    )


def test_hit_rates_use_materialized_counts_without_rescanning_readings(
    spark, awkward_dir
):
    assert not re.search(
        r"\bhumidity#", executed_plan(rules.rule_hit_rates(spark, awkward_dir))
    )


def test_count_records_scans_batch_once_and_decodes_only_sensor_id(spark, awkward_dir):
    with cached(read_all_records(spark, awkward_dir)) as batch_df:
        plan = executed_plan(count_records(batch_df))
    assert count_nodes(plan, "InMemoryTableScan") == 1
    assert "StructField(sensor_id" in plan and "StructField(temperature" not in plan

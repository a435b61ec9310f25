"""Tests for the models against brute-force references, synthetic ground truth and held-out data."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from dewline.models import clustering, early_warning, forecast
from dewline.models.alert_causes import build_alert_features
from dewline.plans import inputs
from dewline.plans import sql_parts as sql
from dewline.schemas import TABLE_SCHEMAS
from tests.builders import NAN, at, write_tables, make_df, utc_at, readings
from tests.comparing import assert_same_rows, collect_rows

PLAUSIBLE_READINGS_SQL = f"""(
    SELECT *, {sql.floor_time("event_time", 60)} AS minute_start FROM {sql.READINGS}
    WHERE event_time IS NOT NULL AND temperature BETWEEN -50 AND 100)"""


@pytest.fixture(scope="module")
def swinging_dir(spark, tmp_path_factory):
    """Write readings that oscillate slowly across the threshold for two hours before and after the training cutoff."""
    rng = random.Random(8)
    rows = [
        (
            sensor_id,
            seconds - 86_400,
            rng.gauss(36 + 6 * np.sin(seconds / 500 + sensor_id / 3), 0.3),
        )
        for sensor_id, seconds in product(range(3), range(-7200, 7200, 15))
        if not 3000 <= seconds < 3120
    ]
    invalid_rows = [
        (1, None, 41.0),
        (None, -86_000, 41.0),
        (1, -86_000, 185.0),
        (1, -86_000, NAN),
        (1, -86_000, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("swinging"),
        readings=readings(spark, rows + rows[::50] + invalid_rows),
    )


@pytest.fixture(params=["swinging_dir", "sample_dir"])
def history_dir(request):
    return request.getfixturevalue(request.param)


def test_features_do_not_leak_future_data(spark, awkward_dir):
    readings_df = inputs.readings(spark, awkward_dir)
    cutoff = utc_at(-86_400 - 300)
    perturbed_df = readings_df.withColumn(
        "temperature", col("temperature") - (col("event_time") >= cutoff).cast("int")
    )

    def collect_features_at_cutoff(df):
        next_minute_df = forecast.build_forecast_examples(df).filter(
            col("minute_start") == cutoff
        )
        past_minutes_df = early_warning.build_warning_examples(df).filter(
            col("minute_start") < cutoff
        )
        return collect_rows(next_minute_df.select(*forecast.FEATURES)), collect_rows(
            past_minutes_df.select(*early_warning.FEATURES)
        )

    for before, after in zip(
        collect_features_at_cutoff(readings_df),
        collect_features_at_cutoff(perturbed_df),
    ):
        assert before
        assert_same_rows(after, before)


def test_models_fall_back_to_baseline_without_training_data(spark, tmp_path):
    readings_df = readings(
        spark, [(1, 60 * minute, 30.0 + minute) for minute in range(4)]
    )
    forecast_examples_df = forecast.build_forecast_examples(readings_df)
    warning_examples_df = early_warning.build_warning_examples(readings_df)
    forecast.train_forecast_model(forecast_examples_df.limit(0), f"{tmp_path}/forecast")
    early_warning.train_warning_model(
        warning_examples_df, f"{tmp_path}/warning", before=utc_at(359)
    )
    assert_same_rows(
        forecast.forecast(forecast_examples_df, f"{tmp_path}/forecast"),
        [("mill", at(180), 33, 32, 32)],
    )
    assert_same_rows(
        early_warning.score_warnings(warning_examples_df, f"{tmp_path}/warning").select(
            "probability"
        ),
        [(0.5,)] * 4,
    )


def test_hindsight_cause_is_null_without_later_evidence(spark):
    rule_history_df = make_df(
        spark,
        [("mill", at(0), 1, 1, None, None, 50.0, 10.0, "inverted", "")],
        TABLE_SCHEMAS["rule_history"],
    )
    readings_df = readings(
        spark,
        [
            (0, 0, 185.0, None),
            (0, 1, 20.0, None),
            (1, 0, 20.0, None),
            (2, 0, 20.0, None),
        ],
    )
    assert (
        collect_rows(
            build_alert_features(readings_df, rule_history_df).select("hindsight_cause")
        )
        == [(None,)] * 3
    )


@pytest.mark.parametrize("temperatures", [[], [20, 20], [20, 20, 20.001, 90]])
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, temperatures):
    profiles_df = make_df(
        spark,
        [(value, 50) for value in temperatures],
        "t_median DOUBLE, h_median DOUBLE",
    )
    rows = set(collect_rows(clustering.cluster_sensor_profiles(profiles_df)))
    assert sorted(row[2] for row in rows) == list(range(len(set(temperatures))))


def test_profile_near_max_double_gets_its_own_cluster(spark):
    profiles_df = make_df(
        spark,
        [(1.7e308, 50), (20, 10), (20, 50), (20, 90)],
        "t_median DOUBLE, h_median DOUBLE",
    )
    assert sorted(
        row[2] for row in collect_rows(clustering.cluster_sensor_profiles(profiles_df))
    ) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "temperatures", [[20, 21, 1e150, 3e150], [20, 21, 22, 23, 1e300]]
)
def test_extreme_profiles_stay_distinct_and_leave_no_empty_clusters(
    spark, temperatures
):
    profiles_df = make_df(
        spark,
        [(value, 50) for value in temperatures * 2],
        "t_median DOUBLE, h_median DOUBLE",
    )
    rows = set(collect_rows(clustering.cluster_sensor_profiles(profiles_df)))
    assert len(rows) == len(temperatures) and {row[2] for row in rows} == {0, 1, 2, 3}

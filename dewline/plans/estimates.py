"""Approximate queries with known error bounds, for results too expensive to compute exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import sketches
from dewline.plans import inputs
from dewline.sources.outputs import replace_table
from dewline.sources.workspace import new_work_folder


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sensor sketches and use them to estimate distinct sensors per hour, per day and overall."""
    hourly_sketches = sketches.build_hourly_sensor_sketches(
        inputs.readings(spark, data_dir)
    )
    return sketches.estimate_active_sensors(
        replace_table(hourly_sketches, new_work_folder(spark, "sensor-sketches"))
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature and humidity percentiles per site, to help set alert thresholds."""
    return sketches.estimate_daily_quantiles(inputs.readings(spark, data_dir))


def approx_heavy_alerters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors in the alert feeds, with memory use independent of the number of sensors."""
    return sketches.find_heavy_hitters(inputs.reading_alerts(spark, data_dir))


def sample_readings_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 readings per sensor, to test rules without bias toward high-volume sensors."""
    return sketches.sample_per_sensor(inputs.readings(spark, data_dir))

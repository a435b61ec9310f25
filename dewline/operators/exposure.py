"""Exposure metrics for goods and buildings: mean kinetic temperature and condensation risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, when

from dewline.functions.times import HOUR, MINUTE, add_seconds, period_start, utc_date
from dewline.operators.readings import (
    has_sensor_and_event_time,
    is_in_valid_range,
    compute_minute_means,
)
from dewline.scaling.runs import merge_intervals
from dewline.schemas import SENSOR_KEYS

ZERO_CELSIUS_K = 273.15

# The customary activation energy for stored medicines (83.144 kJ/mol) divided by the gas constant, in kelvin.
ACTIVATION_TEMPERATURE_K = 10_000.0

# Magnus formula coefficients over water (Sonntag, 1990); MAGNUS_C is in degrees Celsius.
MAGNUS_B = 17.62
MAGNUS_C = 243.12


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Return the dew point from the Magnus formula, or null when humidity is zero."""
    gamma = log(humidity / 100) + MAGNUS_B * temperature / (MAGNUS_C + temperature)
    return MAGNUS_C * gamma / (MAGNUS_B - gamma)


def compute_mean_kinetic_temperature(
    readings: DataFrame, activation_k: float = ACTIVATION_TEMPERATURE_K
) -> DataFrame:
    """Compute the mean kinetic temperature per sensor and UTC day, weighting every minute equally.

    This is the constant temperature that would degrade goods as much as the observed temperatures did.
    Degradation accelerates exponentially with heat, so it is at least the arithmetic mean.
    """
    reaction_rate = exp(-activation_k / (col("t_avg") + ZERO_CELSIUS_K))
    return (
        compute_minute_means(readings)
        .groupBy(*SENSOR_KEYS, utc_date("minute_start").alias("event_day"))
        .agg(
            count("*").alias("minutes"),
            avg("t_avg").alias("t_mean"),
            (-activation_k / log(avg(reaction_rate)) - ZERO_CELSIUS_K).alias(
                "t_kinetic"
            ),
        )
    )


def find_condensation_periods(
    readings: DataFrame, safe_margin: float = 3.0
) -> DataFrame:
    """Find intervals in which a sensor's minute mean is less than ``safe_margin`` degrees above the site's dew point.

    Moisture spreads through a building while cold spots stay local, so the dew point is averaged across the
    site's sensors. This also covers sensors that do not measure humidity.
    """
    sensor_dew_point = when(
        is_in_valid_range("humidity"), dew_point(col("temperature"), col("humidity"))
    )
    site_dew_point = avg("dew_point").over(Window.partitionBy("site", "started_at"))
    at_risk_minutes = (
        readings.filter(has_sensor_and_event_time() & is_in_valid_range("temperature"))
        .groupBy(*SENSOR_KEYS, period_start("event_time", MINUTE).alias("started_at"))
        .agg(
            avg("temperature").alias("t_avg"), avg(sensor_dew_point).alias("dew_point")
        )
        .withColumn("least_margin", col("t_avg") - site_dew_point)
        .filter(col("least_margin") < safe_margin)
        .withColumn("ended_at", add_seconds("started_at", MINUTE))
    )
    return merge_intervals(
        at_risk_minutes,
        SENSOR_KEYS,
        "started_at",
        "ended_at",
        {"least_margin": F.min},
        HOUR,
    )

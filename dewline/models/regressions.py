"""Per-site and per-sensor models, each solved in closed form from moments that Spark aggregates in one pass."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    cos,
    count,
    covar_pop,
    covar_samp,
    greatest,
    least,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sin,
    sqrt,
    try_divide,
    unix_micros,
    var_samp,
    when,
)

from dewline.functions.numbers import clamp, is_measured
from dewline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_number,
    utc_date,
)
from dewline.operators.readings import (
    VALID_RANGES,
    has_sensor_and_event_time,
    is_in_valid_range,
)
from dewline.scaling.joins import join_lookup
from dewline.schemas import METRICS, SENSOR_KEYS

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
JOINT_SCORE_LIMIT = 13.8155

# A covariance matrix beyond either limit is too close to singular to invert.
_MIN_VARIANCE = 1e-6
_MAX_SQUARED_CORRELATION = 0.9999


def detect_joint_anomalies(
    readings: DataFrame, threshold: float = JOINT_SCORE_LIMIT, min_rows: int = 30
) -> DataFrame:
    """Return distinct readings whose squared Mahalanobis distance from their sensor's mean exceeds ``threshold``."""
    valid_readings = readings.filter(
        has_sensor_and_event_time()
        & is_in_valid_range("temperature")
        & is_in_valid_range("humidity")
    )
    observations = valid_readings.select(*SENSOR_KEYS, "event_time", *METRICS)
    t_var = col("t_var")
    h_var = col("h_var")
    covariance = col("covariance")
    is_invertible = (least(t_var, h_var) >= _MIN_VARIANCE) & (
        covariance**2 <= _MAX_SQUARED_CORRELATION * t_var * h_var
    )
    sensor_stats = (
        observations.distinct()
        .groupBy(*SENSOR_KEYS)
        .agg(
            count("*").alias("rows"),
            avg("temperature").alias("t_mean"),
            avg("humidity").alias("h_mean"),
            var_samp("temperature").alias("t_var"),
            var_samp("humidity").alias("h_var"),
            covar_samp(*METRICS).alias("covariance"),
        )
        .filter((col("rows") >= min_rows) & is_invertible)
    )
    dt = col("temperature") - col("t_mean")
    dh = col("humidity") - col("h_mean")
    score = try_divide(
        h_var * dt * dt - 2 * covariance * dt * dh + t_var * dh * dh,
        t_var * h_var - covariance**2,
    )
    scored = join_lookup(observations, sensor_stats, SENSOR_KEYS).select(
        *observations.columns, score.alias("score")
    )
    return scored.filter(col("score") > threshold).distinct()


def impute_humidity(readings: DataFrame, min_rows: int = 10) -> DataFrame:
    """Impute missing humidity using a linear regression on temperature, fitted per site and UTC day."""
    valid_readings = readings.filter(
        col("event_time").isNotNull() & is_in_valid_range("temperature")
    )
    dated_readings = valid_readings.withColumn("day", utc_date("event_time"))
    coefficients = (
        dated_readings.filter(is_in_valid_range("humidity"))
        .groupBy("site", "day")
        .agg(
            count("*").alias("trained_on"),
            (F.min("temperature") < F.max("temperature")).alias("varies"),
            regr_slope("humidity", "temperature").alias("slope"),
            regr_intercept("humidity", "temperature").alias("intercept"),
        )
    )
    estimate = clamp(
        col("intercept") + col("slope") * col("temperature"), *VALID_RANGES["humidity"]
    )
    return join_lookup(
        dated_readings.filter(~is_measured("humidity")),
        coefficients,
        ["site", "day"],
        "left",
    ).select(
        *SENSOR_KEYS,
        "event_time",
        "temperature",
        coalesce("trained_on", lit(0)).alias("trained_on"),
        when((col("trained_on") >= min_rows) & col("varies"), estimate).alias(
            "humidity_estimate"
        ),
    )


def fit_daily_cycles(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Fit ``base + cos_term * cos(x) + sin_term * sin(x)`` per site by least squares over the UTC time of day."""
    micros_per_day = DAY * MICROS_PER_SECOND
    angle = pmod(unix_micros("event_time"), micros_per_day) * (
        2 * math.pi / micros_per_day
    )
    hour_bit = call_function(
        "shiftleft", lit(1), pmod(period_number("event_time", HOUR), 24).cast("int")
    )
    moments = (
        readings.filter(
            col("event_time").isNotNull() & is_in_valid_range("temperature")
        )
        .withColumns({"c": cos(angle), "s": sin(angle), "t": col("temperature")})
        .groupBy("site")
        .agg(
            count("*").alias("readings"),
            bit_count(bit_or(hour_bit)).alias("hours"),
            *(avg(name).alias(name) for name in "cst"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "ct", "st", "tt")
            ),
        )
        .filter(col("hours") >= min_hours)
    )
    cos_term, sin_term = _solve_symmetric(*map(col, ("cc", "cs", "ss", "ct", "st")))
    residual_variance = col("tt") - cos_term * col("ct") - sin_term * col("st")
    return moments.select(
        "site",
        "readings",
        (col("t") - cos_term * col("c") - sin_term * col("s")).alias("base"),
        cos_term.alias("cos_term"),
        sin_term.alias("sin_term"),
        sqrt(greatest(residual_variance, lit(0.0))).alias("rmse"),
    )


def _solve_symmetric(
    a: Column, b: Column, d: Column, u: Column, v: Column
) -> tuple[Column, Column]:
    """Solve the linear system ``a*x + b*y = u``, ``b*x + d*y = v`` for ``x`` and ``y``."""
    determinant = a * d - b * b
    return try_divide(d * u - b * v, determinant), try_divide(
        a * v - b * u, determinant
    )

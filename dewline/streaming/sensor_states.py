"""Stateful per-sensor streaming queries: alarms, cooldowns, silence detection and smoothing.

Each query buffers recent events for ``hold_s`` to handle out-of-order arrival, and writes events that arrive too
late to a separate table; see :class:`dewline.streaming.state_machine.StateMachine`. A backlog processed as a single
batch needs no buffering.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dewline.operators import sensor_states as steps
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.messages import decode_reading_alerts
from dewline.operators.readings import TEMPERATURE_LIMIT
from dewline.schemas import SENSOR_KEYS
from dewline.sources.feeds import Feed
from dewline.streaming.lifecycle import LIVE_TRIGGER, Trigger
from dewline.streaming.state_machine import StateMachine

_SENSOR_SCHEMA = "site STRING, sensor_id BIGINT"
_SENSOR_CODE_SCHEMA = "site STRING, sensor_id INT, code STRING"
_TEMPERATURE_EVENT_SCHEMA = (
    f"{_SENSOR_SCHEMA}, event_time TIMESTAMP, temperature DOUBLE"
)

ALARMS = StateMachine(
    steps.step_alarms,
    event_schema=_TEMPERATURE_EVENT_SCHEMA,
    output_schema=f"{_SENSOR_SCHEMA}, event_time TIMESTAMP, transition STRING, temperature DOUBLE",
    state_schema=f"{_SENSOR_SCHEMA}, last_seen TIMESTAMP, raised BOOLEAN",
)
COOLDOWNS = StateMachine(
    steps.step_cooldowns,
    event_schema=f"{_SENSOR_CODE_SCHEMA}, event_time TIMESTAMP",
    output_schema=f"{_SENSOR_CODE_SCHEMA}, notified_at TIMESTAMP, suppressed_before BIGINT",
    state_schema=f"{_SENSOR_CODE_SCHEMA}, notified_at TIMESTAMP, last_seen TIMESTAMP, suppressed BIGINT",
    keys=(*SENSOR_KEYS, "code"),
)
SILENCES = StateMachine(
    steps.step_silences,
    event_schema=f"{_SENSOR_SCHEMA}, event_time TIMESTAMP",
    output_schema=f"{_SENSOR_SCHEMA}, last_seen TIMESTAMP, resumed_at TIMESTAMP",
    state_schema=f"{_SENSOR_SCHEMA}, last_seen TIMESTAMP, reported BOOLEAN",
    acts_on_quiet_keys=True,
)
SMOOTHING = StateMachine(
    steps.step_smoothing,
    event_schema=_TEMPERATURE_EVENT_SCHEMA,
    output_schema=f"{_SENSOR_SCHEMA}, minute_start TIMESTAMP, smoothed DOUBLE",
    state_schema=f"{_SENSOR_SCHEMA}, minute_start TIMESTAMP, smoothed DOUBLE, last_seen TIMESTAMP",
)


def start_heat_alarms(
    readings: DataFrame,
    *,
    table: str,
    checkpoint: str,
    raise_above: float = TEMPERATURE_LIMIT,
    clear_below: float = steps.ALARM_CLEAR_BELOW,
    hold_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append a row whenever a sensor's heat alarm is raised or cleared, with hysteresis between the thresholds."""
    if clear_below > raise_above:
        raise ValueError(
            "an alarm cannot clear at a higher temperature than it is raised at"
        )
    return ALARMS.start(
        readings,
        table,
        checkpoint,
        trigger,
        hold_s,
        raise_above=raise_above,
        clear_below=clear_below,
    )


def start_alert_cooldown(
    source: Feed,
    *,
    table: str,
    checkpoint: str,
    sites: Sequence[str] | None = None,
    cooldown_s: int = steps.COOLDOWN_S,
    hold_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append at most one notification per sensor and alert code every ``cooldown_s`` of event time."""
    alerts = decode_reading_alerts(source.stream(sites))
    return COOLDOWNS.start(
        alerts, table, checkpoint, trigger, hold_s, cooldown_s=cooldown_s
    )


def start_silence_watch(
    readings: DataFrame,
    *,
    table: str,
    checkpoint: str,
    silence_s: int = steps.SILENCE_TIMEOUT_S,
    delay_s: int = WATERMARK_DELAY_S,
    hold_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Report sensors that send no readings for more than ``silence_s``, even if they never resume."""
    return SILENCES.start(
        readings,
        table,
        checkpoint,
        trigger,
        hold_s,
        silence_s=silence_s,
        delay_s=delay_s,
    )


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per reported silence period. ``resumed_at`` is null until the sensor resumes."""
    reports = SILENCES.output(spark, table).read()
    return reports.groupBy(*SENSOR_KEYS, "last_seen").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def start_smoothing(
    readings: DataFrame,
    *,
    table: str,
    checkpoint: str,
    half_life_s: float = steps.HALF_LIFE_S,
    hold_s: int = WATERMARK_DELAY_S,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append each sensor's exponentially smoothed temperature at the end of each minute with a reading."""
    return SMOOTHING.start(
        readings, table, checkpoint, trigger, hold_s, half_life_s=half_life_s
    )


def read_smoothed(spark: SparkSession, table: str, checkpoint: str) -> DataFrame:
    """Return smoothed temperatures for finalized minutes and each sensor's latest minute, which may still change."""
    finalized_df = SMOOTHING.output(spark, table).read()
    provisional_df = (
        SMOOTHING.state(spark, checkpoint).read().filter(col("held").isNull())
    )
    return finalized_df.unionByName(provisional_df.select(finalized_df.columns))

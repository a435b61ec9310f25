"""Recovery of readings affected by legacy firmware or clock skew. Only the documented repair rules are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    rpad,
    timestamp_micros,
    timestamp_millis,
    try_element_at,
    unix_micros,
    when,
)

from dewline.functions.payloads import JSON_NUMBER, payload_text, with_json_members
from dewline.functions.projections import with_columns_once
from dewline.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    parse_timestamp,
)
from dewline.operators.lateness import WATERMARK_DELAY_S
from dewline.operators.messages import decode_readings
from dewline.operators.readings import has_sensor_and_event_time
from dewline.scaling.joins import join_lookup
from dewline.scaling.ranks import percentile_rank, get_values_at_ranks
from dewline.schemas import METRICS, RECORD_KEYS, SENSOR_KEYS

# JSON keys that firmware has used for each field, in order of preference. Matching is case-insensitive.
FIELD_KEYS = {
    "sensor_id": ("sensor_id", "id"),
    "event_time": ("ts", "timestamp"),
    "temperature": ("temperature",),
    "humidity": ("humidity",),
}

# A clock with more skew than this is treated as never set, so its timestamps are unusable.
UNSET_CLOCK_SKEW_S = 365 * DAY

_LENIENT_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d++))?(Z|[+-]\d\d:\d\d)?\z"
)
_EPOCH_MILLIS_PATTERN = r"\A[1-9]\d{12}\z"


def recover_malformed_readings(sensor_records: DataFrame) -> DataFrame:
    """Return the records that lenient decoding improves or that remain unusable, with ``recovered`` and ``usable``.

    Fields left null by strict decoding are parsed again using the aliases in ``FIELD_KEYS``. Numbers may be quoted,
    timestamps may omit fractional seconds or the time zone (default UTC), and 13-digit times are epoch milliseconds.
    """
    incomplete = decode_readings(sensor_records).filter(
        " OR ".join(f"{field} IS NULL" for field in FIELD_KEYS)
    )
    parsed = with_json_members(incomplete, payload_text(col("payload")))
    extracted = with_columns_once(
        parsed,
        {f"sent_{field}": _get_json_field(keys) for field, keys in FIELD_KEYS.items()},
    )
    lenient_values = {
        "sensor_id": _extract_numeric_text(col("sent_sensor_id")).try_cast("int"),
        "event_time": _parse_lenient_timestamp(col("sent_event_time")),
        **{
            metric: _extract_numeric_text(col(f"sent_{metric}")).try_cast("double")
            for metric in METRICS
        },
    }
    reparsed = with_columns_once(
        extracted, {f"new_{field}": value for field, value in lenient_values.items()}
    )
    recovered_flags = (
        (col(field).isNull() & col(f"new_{field}").isNotNull()).cast("int")
        for field in FIELD_KEYS
    )
    fields = (coalesce(field, f"new_{field}").alias(field) for field in FIELD_KEYS)
    return (
        reparsed.select(
            *RECORD_KEYS,
            *fields,
            sum(recovered_flags).alias("recovered"),
            "site",
            "arrived_at",
            "payload",
        )
        .withColumn(
            "usable", has_sensor_and_event_time() & coalesce(*METRICS).isNotNull()
        )
        .filter("recovered > 0 OR NOT usable")
    )


def correct_event_times(
    readings: DataFrame, max_skew_s: float = WATERMARK_DELAY_S
) -> DataFrame:
    """Add ``corrected_time`` to every reading, along with the ``repair`` method applied.

    Readings with an unset clock use their arrival time (``arrival``). If a sensor's median clock skew exceeds
    ``max_skew_s``, its readings are offset by that skew (``shifted``), which preserves their order and spacing
    regardless of arrival delay. All other readings are unchanged (``none``).
    """
    skew = micros_between("arrived_at", "event_time")
    is_clock_set = coalesce(
        F.abs(skew) <= UNSET_CLOCK_SKEW_S * MICROS_PER_SECOND, lit(False)
    )
    skews = readings.filter(has_sensor_and_event_time() & is_clock_set).withColumn(
        "value", skew
    )
    medians = get_values_at_ranks(
        skews,
        SENSOR_KEYS,
        {"offset": percentile_rank(50)},
        range_width=MICROS_PER_SECOND,
    )
    offsets = medians.filter(F.abs("offset") > max_skew_s * MICROS_PER_SECOND).drop(
        "total"
    )
    shifted_time = timestamp_micros(
        unix_micros("event_time") - coalesce("offset", lit(0))
    )
    return join_lookup(readings, offsets, SENSOR_KEYS, "left").select(
        *readings.columns,
        when(is_clock_set, shifted_time)
        .otherwise(col("arrived_at"))
        .alias("corrected_time"),
        when(~is_clock_set, "arrival")
        .when(col("offset").isNotNull(), "shifted")
        .otherwise("none")
        .alias("repair"),
    )


def _get_json_field(keys: tuple[str, ...]) -> Column:
    def get_last_match(key: str) -> Column:
        return try_element_at(
            F.filter("members", lambda member: member["key"].rlike(rf"(?i)\A{key}\z")),
            lit(-1),
        )

    return coalesce(*map(get_last_match, keys))


def _extract_numeric_text(member: Column) -> Column:
    """Return the text of a JSON number, whether quoted or unquoted."""
    return coalesce(
        member["number"],
        when(member["string"].rlike(rf"\A{JSON_NUMBER}\z"), member["string"]),
    )


def _parse_lenient_timestamp(member: Column) -> Column:
    date_time, fraction, zone = (
        regexp_extract(member["string"], _LENIENT_TIMESTAMP_PATTERN, group)
        for group in (1, 2, 3)
    )
    normalized = concat(
        date_time,
        lit("."),
        rpad(fraction, 3, "0"),
        when(zone == "", "Z").otherwise(zone),
    )
    millis = when(
        _extract_numeric_text(member).rlike(_EPOCH_MILLIS_PATTERN),
        _extract_numeric_text(member).cast("long"),
    )
    return coalesce(timestamp_millis(millis), parse_timestamp(normalized))

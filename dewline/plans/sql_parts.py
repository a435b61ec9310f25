"""DuckDB SQL fragments shared by the plan queries. All timestamps are timezone-naive UTC."""

from dewline.schemas import BOUNDS


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_time(timestamp: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its bucket of width ``seconds``."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def json_object(text: str) -> str:
    """Return SQL that evaluates to the text if it is a valid JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def parse_integer_cell(cell: str) -> str:
    """Return SQL that parses a rule file cell as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({cell}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({cell}) AS INTEGER) END"


def parse_decimal_cell(cell: str) -> str:
    """Return SQL that parses a rule file cell as a double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN TRY_CAST(trim({cell}) AS DOUBLE) END"


def explode_windows(relation: str) -> str:
    """Return SQL that explodes each row with a non-null event time into its two one-minute sliding windows."""
    return f"""(
        SELECT *, window_start + INTERVAL 60 SECOND AS window_end
        FROM (SELECT *, {floor_time("event_time", 30)} - to_seconds(unnest([0, 30])) AS window_start
              FROM {relation} WHERE event_time IS NOT NULL))"""


def means(relation: str, group_by: str = "site") -> str:
    """Return SQL for the row count, mean temperature and mean humidity per group and one-minute sliding window."""
    return f"""(
        SELECT {group_by}, window_start, window_end, count(*) AS readings, avg(temperature) AS t_avg, avg(humidity) AS h_avg
        FROM {explode_windows(relation)} GROUP BY ALL)"""


def finalized_window_means(relation: str) -> str:
    """Return SQL for the means of windows that end at least ten seconds before the latest event time."""
    return f"""(
        FROM {means(relation)} WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM {relation}))"""


def unpivot_metrics(relation: str) -> str:
    """Return SQL that unpivots temperature and humidity into ``metric`` and ``value`` columns."""
    return f"""(
        SELECT *, unnest(['temperature', 'humidity']) AS metric, unnest([temperature, humidity]) AS value
        FROM {relation})"""


def unpivot_bands(rules: str) -> str:
    """Return SQL that unpivots each rule's two bands into ``metric``, ``low`` and ``high`` columns."""
    return f"""(
        SELECT *, unnest(['temperature', 'humidity']) AS metric,
               unnest([temperature_min, humidity_min]) AS low, unnest([temperature_max, humidity_max]) AS high
        FROM {rules})"""


def _select_records(table: str, kind_expr: str, topic_suffix: str) -> str:
    return f"""(
        SELECT '{table}' AS feed, {kind_expr} AS kind, regexp_replace(topic, '{topic_suffix}$', '') AS site, topic, partition_no,
               offset_no, {to_utc("arrived_at")} AS arrived_at, payload, TRY(decode(payload)) AS payload_text
        FROM {table})"""


def _extract_text(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _extract_number(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {_extract_text(key)}::DOUBLE END"


def _extract_timestamp(path: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,3}(Z|[+-]\d\d:\d\d)"
    )
    return to_utc(
        f"CASE WHEN regexp_full_match({_extract_text(path)}, '{pattern}') THEN TRY({_extract_text(path)}::TIMESTAMPTZ) END"
    )


def _decode_records(records: str, **fields: str) -> str:
    columns = ", ".join(f'{expr} AS "{name}"' for name, expr in fields.items())
    return f"(SELECT *, {columns} FROM (SELECT *, {json_object('payload_text')} AS doc FROM {records}))"


_SENSOR_ID = f"CASE WHEN json_type(doc, '$.sensor_id') IN ('BIGINT', 'UBIGINT') THEN TRY({_extract_text('sensor_id')}::INTEGER) END"

SENSOR_RECORDS = _select_records("sensor_feed", "'raw'", "_building_sensors")
READING_ALERT_RECORDS = _select_records(
    "reading_alert_feed",
    "if(ends_with(topic, '_temperature_alerts'), 'temperature', 'humidity')",
    "_(temperature|humidity)_alerts",
)
WINDOW_ALERT_RECORDS = _select_records("window_alert_feed", "'window'", "_alerts")
ALERT_RECORDS = f"({READING_ALERT_RECORDS} UNION ALL {WINDOW_ALERT_RECORDS})"
ALL_RECORDS = f"({SENSOR_RECORDS} UNION ALL {ALERT_RECORDS})"

FEED_READINGS = _decode_records(
    SENSOR_RECORDS,
    sensor_id=_SENSOR_ID,
    ts=_extract_text("ts"),
    event_time=_extract_timestamp("ts"),
    temperature=_extract_number("temperature"),
    humidity=_extract_number("humidity"),
)
READING_ALERTS = _decode_records(
    READING_ALERT_RECORDS,
    sensor_id=_SENSOR_ID,
    event_time=_extract_timestamp("ts"),
    value=_extract_number("value"),
    **{
        key: _extract_text(key)
        for key in ("ts", "metric", "threshold", "code", "message")
    },
)
WINDOW_ALERTS = _decode_records(
    WINDOW_ALERT_RECORDS,
    start_text=_extract_text("window.start"),
    end_text=_extract_text("window.end"),
    window_start=_extract_timestamp("window.start"),
    window_end=_extract_timestamp("window.end"),
    t_avg=_extract_number("t_avg"),
    h_avg=_extract_number("h_avg"),
    code=_extract_text("code"),
    message=_extract_text("message"),
    emitted_at=_extract_text("timestamp"),
)

READINGS = f"(SELECT * REPLACE ({to_utc('event_time')} AS event_time, {to_utc('arrived_at')} AS arrived_at) FROM readings)"
HAS_SENSOR_AND_EVENT_TIME = "sensor_id IS NOT NULL AND event_time IS NOT NULL"
TEMPERATURE_SERIES = f"""(
    SELECT site, sensor_id, event_time, max(temperature) AS temperature
    FROM {READINGS} WHERE {HAS_SENSOR_AND_EVENT_TIME} AND isfinite(temperature) GROUP BY ALL)"""
MINUTE_MEANS = f"""(
    SELECT site, sensor_id, {floor_time("event_time", 60)} AS minute_start, avg(temperature) AS t_avg
    FROM {READINGS} WHERE {HAS_SENSOR_AND_EVENT_TIME} AND temperature BETWEEN -50 AND 100 GROUP BY ALL)"""
SERIES_WINDOW = "WINDOW series AS (PARTITION BY site, sensor_id ORDER BY event_time)"

IS_WELL_FORMED = " AND ".join(
    f"(coalesce({cell}, '') = '' OR {parsed} IS NOT NULL)"
    for cell, parsed in [
        ("id", parse_integer_cell("id")),
        *((bound, parse_decimal_cell(bound)) for bound in BOUNDS),
    ]
)
_NORMALIZED_CELLS = ", ".join(
    f"nullif({parse_decimal_cell(bound)}, -999) AS {bound}" for bound in BOUNDS
)
_NORMALIZED_BOUNDS = ", ".join(
    f"if(isfinite({bound}), nullif({bound}, -999), NULL) AS {bound}" for bound in BOUNDS
)

WINDOW_RULES = f"(SELECT {_NORMALIZED_CELLS}, code, message FROM alert_conditions)"
FALLBACK_RULE = """(
    SELECT 20e0 AS humidity_min, 80e0 AS humidity_max, 40e0 AS temperature_min, 9999e0 AS temperature_max,
           'manual' AS code, 'Manual threshold alert' AS message)"""
READING_RULES = f"""(
    SELECT {_NORMALIZED_CELLS}, coalesce(code, '') AS code, coalesce(message, '') AS message
    FROM alert_conditions WHERE {IS_WELL_FORMED}
    UNION ALL FROM {FALLBACK_RULE} WHERE NOT EXISTS (FROM alert_conditions WHERE {IS_WELL_FORMED}))"""
SAVED_RULES = f"(SELECT * REPLACE ({to_utc('saved_at')} AS saved_at, {_NORMALIZED_BOUNDS}) FROM rule_history)"
VERSIONS = f"(SELECT DISTINCT site, saved_at FROM {SAVED_RULES})"

IS_OUTSIDE_BAND = "(low IS NOT NULL AND high IS NOT NULL AND NOT isnan(value) AND (value < low OR value > high))"


def breaks_rule(t_avg: str = "t_avg", h_avg: str = "h_avg") -> str:
    """Return a SQL predicate that is true when either mean breaches any non-null bound."""
    return f"""coalesce({t_avg} < temperature_min - 1e-9 OR {t_avg} > temperature_max + 1e-9
                     OR {h_avg} < humidity_min - 1e-9 OR {h_avg} > humidity_max + 1e-9, false)"""

"""Parse and serialize JSON payloads more strictly than plain ``from_json`` and ``to_json``.

``from_json`` ignores trailing text, parses the string ``"NaN"`` as a number, keeps an earlier value when a
duplicate key's last value has the wrong type, and reports a type mismatch the same way as a truncated message.
It also accepts ``+INF`` and reformats numbers found in string fields.
Messages that cannot be affected take a fast path and are parsed once. The rest are parsed again with every
JSON string prefixed with a type tag, and every number quoted with a different tag. This distinguishes ``"7"``
from ``7`` and preserves literals such as ``1.50``, even when all values are read as strings.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from dewline.functions.projections import with_fields_once

_CORRUPT_RECORD_COLUMN = "corrupt_text"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_NON_FINITE_WORDS = ("NaN", "Infinity", "INF")

_STRING_TAG = "_"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
# Every key in a tagged message starts with the tag, so no payload key can collide with this sentinel.
_END_KEY = "end"

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NUMBER_TAG = "#"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Each match resumes where the last ended, so none starts inside a string. A number used as a key remains an error.
_NEXT_NUMBER = (
    rf'\G((?:[^"0-9NI-]++|{_STRING})*+)({JSON_NUMBER}|NaN|-?Infinity)(?!\s*+:)'
)
_NEXT_TAGGED_NUMBER = (
    rf'\G((?:[^"]++|(?="{_STRING_TAG}){_STRING})*+)"{_NUMBER_TAG}([^"]*+)"'
)
_HAS_UNTAGGED_NUMBER = rf'\A(?:[^"I+]++|{_STRING})*+[I+]'
# Matches values that the typed parse may have reserialized.
_RESERIALIZED_VALUE = (
    r"\A(?:[\[{]|0\z|-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?\z|\"-?Infinity)"
)


def payload_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(payload.cast("string"))


def with_json_fields(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Add the fields of the JSON object in ``text``, plus a ``broken`` flag for text that is not a complete object.

    Missing or mistyped numbers become null without affecting other fields. Duplicate keys use the last value,
    and a string field that holds another type keeps its JSON text. The schema may have one level of nesting.
    """
    temp_columns, fields = _build_decode_columns(schema)
    parsed = df.withColumn("_text", text)
    for name, column in temp_columns.items():
        parsed = parsed.withColumn(name, column)
    return with_fields_once(parsed, fields).drop("_text", *temp_columns)


def with_json_members(df: DataFrame, text: Column) -> DataFrame:
    """Add the top-level ``members`` of each complete JSON object, preserving order and duplicate keys.

    Each member has a ``key``, plus its ``string`` value or original ``number`` literal if it has one of those types.
    """

    def build_member(entry: Column) -> Column:
        value = entry["value"]
        tags = {"string": _STRING_TAG, "number": _NUMBER_TAG}
        value_fields = (
            when(value.startswith(tag), _drop_tag(value)).alias(name)
            for name, tag in tags.items()
        )
        return struct(_drop_tag(entry["key"]).alias("key"), *value_fields)

    parsed = df.withColumn(
        "_parsed", _parse_tagged(text, MapType(StringType(), StringType()))
    )
    entries = map_entries(_extract_single_object(col("_parsed")))
    return parsed.withColumn("members", transform(entries, build_member)).drop(
        "_parsed"
    )


def explode_json_keys(df: DataFrame, text: Column) -> DataFrame:
    """Explode each complete JSON object into one row per top-level key, adding ``field`` and ``json_type``."""
    members = col("_members")
    keys = map_keys(members)
    entries = map_entries(members)
    last_entries = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    distinct_entries = when(
        size(array_distinct(keys)) == size(keys), entries
    ).otherwise(last_entries)
    first_char = substring("_value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        df.withColumn(
            "_parsed", _parse_tagged(text, MapType(StringType(), StringType()))
        )
        .withColumn("_members", _extract_single_object(col("_parsed")))
        .select(*df.columns, inline(distinct_entries).alias("_key", "_value"))
        .select(
            *df.columns,
            _drop_tag(col("_key")).alias("field"),
            json_type.alias("json_type"),
        )
    )


def to_json_payload(
    message: Column, double_fields: Sequence[str], options: Mapping[str, str]
) -> Column:
    """Serialize a struct as UTF-8 JSON with UTC timestamps. NaN and infinity in ``double_fields`` are unquoted."""
    text = to_json(message, {"timeZone": "UTC", **options})
    quoted_number = f'("(?:{"|".join(double_fields)})":)"(NaN|-?Infinity)"'
    needs_unquoting = text.contains('"NaN"') | text.contains('Infinity"')
    return (
        when(needs_unquoting, regexp_replace(text, quoted_number, "$1$2"))
        .otherwise(text)
        .cast("binary")
    )


@cache
def _build_decode_columns(schema: StructType) -> tuple[dict[str, Column], Column]:
    """Build the expressions that decode ``_text`` into a struct. Cached because every micro-batch needs them."""
    text, typed, is_reliable, tagged = map(
        col, ("_text", "_typed", "_regular", "_tagged")
    )
    temp_columns = {
        "_typed": from_json(text, _with_corrupt_record_field(schema), _JSON_OPTIONS),
        "_regular": _is_typed_parse_reliable(text, typed, schema),
        "_parsed": when(~is_reliable, _parse_tagged(text, _to_tagged_schema(schema))),
        "_tagged": _extract_single_object(col("_parsed")),
    }
    for field in schema:
        if isinstance(field.dataType, StructType):
            member = tagged[_STRING_TAG + field.name]
            nested = from_json(member, _to_tagged_schema(field.dataType), _JSON_OPTIONS)
            temp_columns[f"_tagged_{field.name}"] = when(member.startswith("{"), nested)
    fast_path = typed.dropFields(_CORRUPT_RECORD_COLUMN).withField("broken", lit(False))
    slow_path = _untag_object(tagged, schema).withField("broken", tagged.isNull())
    return temp_columns, when(is_reliable, fast_path).otherwise(slow_path)


def _with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )


def _is_typed_parse_reliable(text: Column, typed: Column, schema: StructType) -> Column:
    """Check whether the typed parse is guaranteed correct. Counting closing braces rules out trailing text."""
    nested = [field.name for field in schema if isinstance(field.dataType, StructType)]
    brace_count = octet_length(text) - octet_length(replace(text, lit("}")))
    is_reliable = (
        typed.isNotNull()
        & typed[_CORRUPT_RECORD_COLUMN].isNull()
        & text.endswith("}")
        & (brace_count == 1 + len(nested))
    )
    for name in nested:
        is_reliable &= typed[name].isNotNull()
    for word in _NON_FINITE_WORDS:
        is_reliable &= ~text.contains(word)
    for value in _string_fields(typed, schema):
        is_reliable &= value.isNull() | ~value.rlike(_RESERIALIZED_VALUE)
    return is_reliable


def _string_fields(typed: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _string_fields(typed[field.name], field.dataType)
        elif isinstance(field.dataType, StringType):
            yield typed[field.name]


def _to_tagged_schema(schema: StructType) -> StructType:
    names = [*(_STRING_TAG + name for name in schema.names), _END_KEY]
    return StructType([StructField(name, StringType()) for name in names])


def _parse_tagged(text: Column, item_type: DataType) -> Column:
    """Tag the text and parse it as the first of two array items. The second is an end-of-input sentinel."""
    tagged = regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_TAG}$1')
    tagged = regexp_replace(tagged, _NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    # Any number still untagged, such as +INF, is invalid JSON that the parser would accept, so force a parse error.
    tagged = regexp_replace(tagged, _HAS_UNTAGGED_NUMBER, "?")
    wrapped = concat(lit('{"items":['), tagged, lit(f',{{"{_END_KEY}":""}}]}}'))
    return from_json(
        wrapped,
        _with_corrupt_record_field(StructType().add("items", ArrayType(item_type))),
        _JSON_OPTIONS,
    )


def _extract_single_object(parsed: Column) -> Column:
    items = parsed["items"]
    return when(
        parsed[_CORRUPT_RECORD_COLUMN].isNull() & get(items, 1)[_END_KEY].isNotNull(),
        get(items, 0),
    )


def _drop_tag(text: Column) -> Column:
    return substr(text, lit(len(_STRING_TAG) + 1))


def _untag_object(tagged: Column, schema: StructType) -> Column:
    return struct(*(_untag(tagged, field).alias(field.name) for field in schema))


def _untag(tagged: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StructType):
        nested = col(f"_tagged_{field.name}")
        return when(nested.isNotNull(), _untag_object(nested, field.dataType))
    value = tagged[_STRING_TAG + field.name]
    is_number = value.startswith(_NUMBER_TAG)
    if not isinstance(field.dataType, StringType):
        return when(is_number, _drop_tag(value).try_cast(field.dataType.simpleString()))
    with_unquoted_numbers = regexp_replace(value, _NEXT_TAGGED_NUMBER, "$1$2")
    json_text = regexp_replace(
        with_unquoted_numbers, f'"{_STRING_TAG}{_REST_OF_STRING}', '"$1'
    )
    return when(value.startswith(_STRING_TAG) | is_number, _drop_tag(value)).otherwise(
        json_text
    )

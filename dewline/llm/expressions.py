"""Array and regex column expressions that run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum or max) of an array of longs, doubling the stride per pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def build_exponents(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(
        values.cast("array<long>"),
        lambda array: aggregate(build_exponents(array), array, scan_step),
    )


def regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``start`` and ``end`` offsets in code points, the matched ``value``, and up to
    ``context_chars`` characters ``before`` and ``after`` it, truncated at adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(
            split(text, pattern, -1), lambda gaps: build_match_structs(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)

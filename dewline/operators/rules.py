"""Threshold rules: typing a rule file's cells, and pairing rows with the rules that they break.

The two alert jobs read the same file differently, and rule authors depend on both readings. Window alerts
keep a row with a bad cell and test each bound alone. Reading alerts skip such a row and need both bounds.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from dewline.functions.numbers import (
    is_finite,
    is_measured,
    parse_decimal,
    parse_integer,
)
from dewline.schemas import BOUNDS, METRICS

# The bound that switches a limit off.
UNSET_BOUND_SENTINEL = -999.0

# The fixed parts of the rule that stands in when no other is loaded.
FALLBACK_TEMPERATURE_MAX = 9999.0
FALLBACK_CODE = "manual"
FALLBACK_MESSAGE = "Manual threshold alert"

RULE_COLUMNS = ("cond_id", *BOUNDS, "code", "message")

MAX_INLINE_RULES = 5_000
# A common rule file this long is refused, since every reading would meet each of its rules.
MAX_RULES = 250_000


@dataclass(frozen=True)
class Thresholds:
    """Limits for reading alerts while no rule is loaded. ``temp_threshold`` is the *lowest* good temperature."""

    temp_threshold: float = 40.0
    hum_low: float = 20.0
    hum_high: float = 80.0

    def as_rule(self) -> dict[str, Column]:
        """The limits as the columns of one rule."""
        bounds = (
            self.hum_low,
            self.hum_high,
            self.temp_threshold,
            FALLBACK_TEMPERATURE_MAX,
        )
        values = (0, *map(float, bounds), FALLBACK_CODE, FALLBACK_MESSAGE)
        return {name: lit(value) for name, value in zip(RULE_COLUMNS, values)}


DEFAULT_THRESHOLDS = Thresholds()


class RuleSet:
    """Rules that apply to every row, frozen when the set is made so that a later edit cannot reach a job.

    The rules of a rule file become constants in the plan, ``inline_rules`` at a time, so the rows are matched
    where they lie and nothing is joined or shuffled. Each such chunk makes its own pass over the rows.
    """

    def __init__(self, rules: DataFrame, inline_rules: int = MAX_INLINE_RULES) -> None:
        texts = [
            row[0] for row in rules.select(to_json(struct("*"))).take(MAX_RULES + 1)
        ]
        if len(texts) > MAX_RULES:
            raise ValueError(
                f"more than {MAX_RULES} rules apply to every row; save them per site instead"
            )
        chunks = (
            texts[first : first + inline_rules]
            for first in range(0, len(texts) or 1, inline_rules)
        )
        self._chunks = [
            from_json(lit(f"[{','.join(chunk)}]"), ArrayType(rules.schema))
            for chunk in chunks
        ]

    def match(self, rows: DataFrame, condition: Column) -> DataFrame:
        """One row for each row and rule that meet the condition, with the columns of both."""
        # A stream takes a single pass, since each further one would keep a copy of the stream's state.
        chunks = [concat(*self._chunks)] if rows.isStreaming else self._chunks
        return reduce(
            DataFrame.union,
            (rows.select("*", inline(chunk)).filter(condition) for chunk in chunks),
        )


def parse_rules_typed(cells: DataFrame) -> DataFrame:
    """Rules as window alerts read them: a bad cell becomes null and its row stays."""
    typed = {
        "id": parse_integer(col("id")),
        **{bound: parse_decimal(col(bound)) for bound in BOUNDS},
    }
    return cells.withColumns(typed).withColumnRenamed("id", "cond_id")


def parse_rules_lenient(cells: DataFrame) -> DataFrame:
    """Rules as reading alerts read them: an empty cell gets a default and a malformed row is skipped."""
    defaults = {
        "cond_id": 0,
        **dict.fromkeys(BOUNDS, UNSET_BOUND_SENTINEL),
        "code": "",
        "message": "",
    }
    return parse_rules_typed(cells.filter(size(_malformed_cells()) == 0)).fillna(
        defaults
    )


def find_malformed_rules(cells: DataFrame) -> DataFrame:
    """The rows that :func:`lenient_rules` skips, with the names of their ``malformed_cells``."""
    return cells.withColumn("malformed_cells", _malformed_cells()).filter(
        size("malformed_cells") > 0
    )


def with_fallback(
    rules: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The rules, or the thresholds as a single rule if there are none. This looks at the rules now."""
    if not rules.isEmpty():
        return rules
    return (
        rules.sparkSession.range(1, numPartitions=1)
        .withColumns(thresholds.as_rule())
        .drop("id")
    )


def parse_rules_lenient_per_file(
    files: DataFrame, cells: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Each file's lenient rules; a file that yields none gets the thresholds as its rule number 0."""
    rules = parse_rules_lenient(cells).select("file_path", "rule_no", *RULE_COLUMNS)
    fallback = {"rule_no": lit(0), **thresholds.as_rule()}
    filled = {name: coalesce(name, value) for name, value in fallback.items()}
    return (
        files.select("file_path").join(rules, "file_path", "left").withColumns(filled)
    )


def normalize_rules(rules: DataFrame, from_file: bool = False) -> DataFrame:
    """Null every bound that is not set, so that no comparison has to know about the sentinel.

    A saved bound must be finite. In a rule file, a number beyond the range of a double is still a bound.
    """
    is_number = is_measured if from_file else is_finite
    return rules.withColumns(
        {
            bound: when(
                is_number(bound) & (col(bound) != UNSET_BOUND_SENTINEL), col(bound)
            )
            for bound in BOUNDS
        }
    )


def unpivot_bands(rules: DataFrame, from_file: bool = False) -> DataFrame:
    """Two rows per rule, with ``metric``, ``low`` and ``high`` in place of the four bounds."""

    def band(metric: str) -> Column:
        low = col(f"{metric}_min")
        high = col(f"{metric}_max")
        return struct(lit(metric).alias("metric"), low.alias("low"), high.alias("high"))

    return (
        normalize_rules(rules, from_file)
        .select("*", inline(array(*map(band, METRICS))))
        .drop(*BOUNDS)
    )


def is_full_band() -> Column:
    """Whether a band has both bounds. Single readings are checked against no other."""
    return col("low").isNotNull() & col("high").isNotNull()


def _malformed_cells() -> Column:
    parsers = {"id": parse_integer, **dict.fromkeys(BOUNDS, parse_decimal)}
    names = (
        when((col(name) != "") & parse(col(name)).isNull(), name)
        for name, parse in parsers.items()
    )
    return array_compact(array(*names))

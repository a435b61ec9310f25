"""Quality rules with adaptive bounds per language and source, implemented with Spark SQL functions only.

Each metric's distribution is stored as a DDSketch (Masson, Rim and Lee, 2019): counts in logarithmic buckets.
Sketches merge by adding counts, so they are built with a partial aggregation, roll up from source to language
to corpus, and give the same quantiles regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from dewline.llm.expressions import WORD_PATTERN, let
from dewline.llm.frames import filter_by_ids, stored
from dewline.scaling.joins import join_lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# This bucket ratio keeps the relative error of quantiles within one percent. Values below the minimum count as zero.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-4


class Rule(NamedTuple):
    """A ratio of two signals and its tolerance outside the group's interquartile range (IQR).

    The tolerance is a multiple of the IQR, with a floor of ``least_allowance`` because the IQR can be zero: most
    documents have no symbols or repeats at all, and a large group of duplicates also collapses the range.
    """

    name: str
    numerator: str
    denominator: str
    least_allowance: float
    two_sided: bool = False

    def measure(self) -> Column:
        """Return the ratio, or 0 for an empty text."""
        return col(self.numerator) / greatest(col(self.denominator), lit(1))


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, two_sided=True),
    Rule("symbols", "n_symbols", "word_chars", 0.02),
    Rule("capitals", "n_capitals", "word_chars", 0.2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.3),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with counts computed over its full text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any 8-gram that repeats in the text, including its first occurrence.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return array(
            struct(*(value.cast("long").alias(name) for name, value in counts.items()))
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    signals = let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_signals(words, lines)),
    )
    return docs.select(
        "doc_id",
        col("lang").cast("string"),
        col("source").cast("string"),
        inline(signals),
    )


def build_quantile_sketches(
    signals: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Build sketches as a ``count`` per ``lang``, ``source``, ``rule`` and ``bucket``. Union results to merge them."""
    metric_structs = [
        struct(lit(rule.name).alias("rule"), rule.measure().alias("value"))
        for rule in rules
    ]
    bucket = when(
        col("value") >= _MIN_SKETCH_VALUE, ceil(log("value") / math.log(_BUCKET_RATIO))
    )
    metrics = signals.select("lang", "source", inline(array(*metric_structs)))
    return metrics.groupBy("lang", "source", "rule", bucket.alias("bucket")).count()


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the output of :func:`compute_text_signals` with ``base_failed``, ``broken_rules`` and ``kept`` added.

    A text fails the base check if it has fewer than 20 words or more than 30 percent of them are repeated. The
    remaining texts determine their group's bounds, which lie ``iqr_multiplier`` IQRs outside the quartiles.
    A source with fewer than ``min_documents`` such texts in a language falls back to that language's bounds, and
    a language with too few falls back to the corpus-wide bounds. ``broken_rules`` names the violated rules.

    Null text has no words, and texts are never truncated. A null ``lang`` or ``source`` forms its own group.
    Every row is evaluated and counted, even if its id is null or duplicated. Other columns are ignored, and
    empty input returns an empty result.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    flagged = compute_text_signals(docs).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    signals = stored(flagged, "text-signals")
    sketches = stored(
        build_quantile_sketches(signals.filter(~col("base_failed")), rules),
        "quantile-sketches",
    )
    group_bounds = _compute_rule_bounds(
        _estimate_quartiles(sketches, min_documents), rules, iqr_multiplier
    )
    with_bounds = join_lookup(
        signals.withColumn("group", _group_key("lang", "source")),
        group_bounds,
        ["group"],
        "left",
    )

    def is_violated(rule: Rule) -> Column:
        bounds = col("limits")[rule.name]
        return coalesce(
            ~rule.measure().between(bounds["low"], bounds["high"]), lit(False)
        )

    violated_rules = array_compact(
        array(*(when(is_violated(rule), rule.name) for rule in rules))
    )
    passes_all = reduce(
        and_, (~is_violated(rule) for rule in rules), ~col("base_failed")
    )
    return with_bounds.select(
        *signals.columns, violated_rules.alias("broken_rules"), passes_all.alias("kept")
    )


def filter_documents(docs: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Semi-join ``docs`` to the ids that :func:`evaluate_quality_rules` marked as kept. Null ids are dropped."""
    return filter_by_ids(docs, rule_results.filter("kept"), "semi")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. Most texts skip the sort because their n-gram hashes are all distinct.
    """
    num_ngrams = size(words) - REPEAT_WINDOW + 1

    def extend_hashes(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda arr: zip_with(arr, F.slice(arr, width + 1, size(arr)), _hash_pair),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        def sum_coverage(starts: Column) -> Column:
            lengths = transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
            return aggregate(lengths, lit(0), lambda acc, length: acc + length)

        return let(sort_array(F.filter(ngrams, is_duplicate)["start"]), sum_coverage)

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    widths = (2**power for power in range(REPEAT_WINDOW.bit_length() - 1))
    hashes = F.slice(
        reduce(extend_hashes, widths, transform(words, lambda word: xxhash64(word))),
        1,
        num_ngrams,
    )
    sorted_ngrams = sort_array(transform(sequence(lit(0), num_ngrams - 1), build_ngram))
    all_distinct = size(array_distinct(hashes)) == num_ngrams
    return (
        when(num_ngrams < 2, 0)
        .when(all_distinct, 0)
        .otherwise(let(sorted_ngrams, count_covered_words))
    )


def _hash_pair(left: Column, right: Column) -> Column:
    return xxhash64(left, right)


def _group_key(*key_cols: str) -> Column:
    """Encode the columns as a null-safe composite key."""
    return to_json(array(*key_cols)) if key_cols else lit("[]")


def _estimate_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Estimate quartiles per group and rule from the most specific rollup level that has enough documents."""
    levels = posexplode(
        array(_group_key(), _group_key("lang"), _group_key("lang", "source"))
    ).alias("depth", "pool")
    exploded = sketches.select("*", _group_key("lang", "source").alias("group"), levels)
    merged = exploded.groupBy("pool", "rule", "bucket").agg(
        F.sum("count").alias("count")
    )
    sketch_window = Window.partitionBy("pool", "rule")
    rank = F.sum("count").over(
        sketch_window.orderBy(asc_nulls_first("bucket"))
    ) / F.sum("count").over(sketch_window)
    bucket_value = coalesce(
        2 * F.pow(lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1), lit(0.0)
    )
    quartiles = (
        merged.withColumn("rank", rank)
        .groupBy("pool", "rule")
        .agg(
            F.sum("count").alias("documents"),
            F.min(when(col("rank") >= 0.25, bucket_value)).alias("lower"),
            F.min(when(col("rank") >= 0.75, bucket_value)).alias("upper"),
        )
    )
    candidates = join_lookup(
        exploded.select("group", "depth", "pool").distinct(), quartiles, ["pool"]
    )
    eligible = candidates.filter(
        (col("documents") >= min_documents) | (col("depth") == 0)
    )
    return eligible.groupBy("group", "rule").agg(
        *(max_by(name, "depth").alias(name) for name in ("lower", "upper"))
    )


def _compute_rule_bounds(
    quartiles: DataFrame, rules: Sequence[Rule], iqr_multiplier: float
) -> DataFrame:
    def build_bounds(rule: Rule) -> Column:
        tolerance = greatest(
            iqr_multiplier * (col("upper") - col("lower")), lit(rule.least_allowance)
        )
        lower_bound = col("lower") - tolerance if rule.two_sided else lit(0.0)
        bounds = {"low": lower_bound, "high": col("upper") + tolerance}
        is_rule = col("rule") == rule.name
        return struct(
            *(F.max(when(is_rule, bound)).alias(name) for name, bound in bounds.items())
        ).alias(rule.name)

    return quartiles.groupBy("group").agg(
        struct(*map(build_bounds, rules)).alias("limits")
    )

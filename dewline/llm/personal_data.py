"""Detect and mask personally identifiable information (PII) using only Spark SQL functions.

Regular expressions with validators detect email addresses, IP addresses, card numbers and phone numbers. These
*seeds* are used to bootstrap the contexts in which PII appears, following Snowball (Agichtein and Gravano, 2000).
Each identifier-like token is an *instance*, and its context words and token shape form *patterns*. Scoring
alternates between patterns, scored by the instances they match, and instances, scored by their best trusted
pattern. Anything a trusted pattern matches is also treated as PII, such as a local phone number or a mistyped
card number.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    forall,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from dewline.llm.expressions import let, regex_matches, prefix_scan
from dewline.llm.frames import stored
from dewline.scaling.joins import join_lookup

LEARNED_KIND = "identifier"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_CONTEXT_CHARS = 60
_TOKEN_CHAR = r"[\p{L}\p{N}]"
_IDENTIFIER_PATTERN = rf"""(?x)
    (?<!{_TOKEN_CHAR}) (?<!{_TOKEN_CHAR}[-_./@])                # at the start of a token,
    (?:\+[0-9]{{1,3}}\x20?)? (?:\([0-9]{{1,4}}\)\x20?)?          # after any dialling codes,
    (?=(?:\p{{L}}[-_./@]?+)*+[0-9]) {_TOKEN_CHAR}++             # letters and at least one digit,
    (?: [-_./@]{_TOKEN_CHAR}++                                  # in parts with single joiners
      | (?<=[0-9]) (?<![0-9]{{9}}) \x20[0-9]{{1,8}}+ (?!{_TOKEN_CHAR}|\.[0-9])   # or in short groups of digits
    )*+"""
_MIN_IDENTIFIER_CHARS = 6
# Pseudocount of zero-confidence instances added to each pattern, so a few chance matches cannot make it trusted.
_SCORE_SMOOTHING = 2.0


class PiiKind(NamedTuple):
    """A PII type, defined by a regular expression and a validator that each match must pass."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+([0-9]{0,2}|1..|2[0-4].|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(12, 19), passes_luhn).otherwise(
        False
    )


# Quantifiers are possessive and matches are anchored to the start of a run. This does not affect the results, but
# it avoids quadratic time on long runs of letters and stack overflows on long runs of digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    PiiKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
_CANDIDATE_KIND = PiiKind(
    LEARNED_KIND,
    _IDENTIFIER_PATTERN,
    lambda value: length(value) >= _MIN_IDENTIFIER_CHARS,
)


def find_personal_data(
    docs: DataFrame, trust: float = 0.8, passes: int = 3, output: str = "spans"
) -> DataFrame:
    """Add an ``output`` column of PII spans, each with a ``kind`` and ``start`` and ``end`` offsets in code points.

    Spans are sorted by start offset, then by ``PII_KINDS`` order. Seeds of different kinds may overlap; learned
    spans, of kind ``identifier``, never overlap a seed. A pattern is trusted once its score reaches ``trust``.
    Scoring stops after ``passes`` iterations, or as soon as one adds no trusted patterns. All documents contribute
    to the scores.

    Null texts have no spans, and texts are never truncated. Each input row produces one output row, even if its id
    is null or duplicated, and duplicate texts do not increase a pattern's score. Other columns are preserved, but
    an existing ``output`` column is replaced. Empty input returns an empty DataFrame.
    """
    text = col("text").cast("string")
    row_key = concat_ws(":", col("doc_id"), xxhash64(text))
    extracted = docs.filter(text.rlike("[0-9@]")).select(
        row_key.alias("row"), inline(_extract_mentions(text))
    )
    mentions = stored(extracted, "mentions")
    seeds = mentions.filter(col("rank") < len(PII_KINDS))
    occurrences = mentions.withColumn("pattern", explode("patterns")).drop("patterns")
    trusted = learn_trusted_patterns(
        occurrences.select("pattern", "instance"),
        seeds.select("instance"),
        trust,
        passes,
    )
    learned_mentions = join_lookup(
        occurrences.filter(col("rank") == len(PII_KINDS)), trusted, ["pattern"]
    )

    kind_names = array(*(lit(kind.name) for kind in (*PII_KINDS, _CANDIDATE_KIND)))
    span = struct("start", "rank", "end", kind_names[col("rank")].alias("kind")).alias(
        "span"
    )
    spans = seeds.select("row", span).unionByName(learned_mentions.select("row", span))
    spans_by_row = spans.groupBy("row").agg(
        to_json(sort_array(collect_set("span"))).alias("found")
    )
    joined = join_lookup(
        docs.select(struct("*").alias("own"), row_key.alias("row")),
        spans_by_row,
        ["row"],
        "left",
    )
    parsed_spans = from_json(coalesce("found", lit("[]")), SPANS_TYPE)
    passthrough_cols = (
        col("own")[name].alias(name)
        for name in docs.columns
        if name.lower() != output.lower()
    )
    return joined.select(*passthrough_cols, parsed_spans.alias(output))


def learn_trusted_patterns(
    occurrences: DataFrame, seeds: DataFrame, trust: float = 0.8, passes: int = 3
) -> DataFrame:
    """Return each trusted ``pattern`` and its ``score``, learned from ``(pattern, instance)`` pairs and seeds.

    A pattern's score is the smoothed mean confidence of its distinct instances. Seeds have confidence 1, and other
    instances take the score of their best trusted pattern, so confidence decays with distance from the seeds.
    """
    graph = stored(occurrences.distinct(), "pattern-graph")
    seed_scores = seeds.select("instance", lit(1.0).alias("score"))
    instance_scores, num_trusted = seed_scores, 0
    for remaining_passes in reversed(range(max(passes, 1))):
        confidences = instance_scores.groupBy("instance").agg(
            F.max("score").alias("confidence")
        )
        by_pattern = join_lookup(graph, confidences, ["instance"], "left").groupBy(
            "pattern"
        )
        pattern_scores = by_pattern.agg(
            (F.sum("confidence") / (count("*") + _SCORE_SMOOTHING)).alias("score")
        )
        trusted = stored(
            pattern_scores.filter(F.round("score", 9) >= trust), "trusted-patterns"
        )
        prev_num_trusted = num_trusted
        num_trusted = trusted.count()
        if num_trusted == prev_num_trusted or not remaining_passes:
            break
        instance_scores = seed_scores.unionByName(
            join_lookup(graph, trusted, ["pattern"]).drop("pattern")
        )
    return trusted


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge into one mask, labelled with the first span's kind."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_unmasked(i: Column, end: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            segment = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return when(
                end >= start, decode(concat(lit(b"\0\0\xfe\xff"), segment), "UTF-32")
            )

        def build_segment(span: Column, i: Column) -> Column:
            return concat(
                slice_unmasked(i, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_unmasked(size(spans), length(utf32) / 4),
        )

    # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
    running_max_ends = prefix_scan(spans["end"], greatest)
    masked = let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def _extract_mentions(text: Column) -> Column:
    """Extract a text's seed matches and the identifier-like tokens that do not overlap them."""

    def extract_kind(rank: int, kind: PiiKind) -> Column:
        matches = F.filter(
            regex_matches(text, kind.pattern, _CONTEXT_CHARS),
            lambda match: kind.is_valid(match["value"]),
        )
        return transform(
            matches,
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                xxhash64(lower(match["value"])).alias("instance"),
                _extract_patterns(match).alias("patterns"),
            ),
        )

    def drop_overlapping_candidates(mentions: Column) -> Column:
        def should_keep(mention: Column, i: Column, max_ends: Column) -> Column:
            overlaps = (get(max_ends, i - 1) > mention["start"]) | (
                get(mentions, i + 1)["start"] < mention["end"]
            )
            return (mention["rank"] < len(PII_KINDS)) | ~coalesce(overlaps, lit(False))

        running_max_ends = prefix_scan(mentions["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                mentions, lambda mention, i: should_keep(mention, i, max_ends)
            ),
        )

    all_mentions = concat(
        *(
            extract_kind(rank, kind)
            for rank, kind in enumerate((*PII_KINDS, _CANDIDATE_KIND))
        )
    )
    return let(sort_array(all_mentions), drop_overlapping_candidates)


def _extract_patterns(match: Column) -> Column:
    """Extract a match's token shape and its two-word contexts (before, around and after) within the same line."""
    shape = regexp_replace(regexp_replace(match["value"], r"\p{L}+", "a"), "[0-9]", "9")

    def extract_words(side: str, other_lines_regex: str) -> Column:
        return regexp_extract_all(
            lower(regexp_replace(match[side], other_lines_regex, "")), lit(r"\p{L}+"), 0
        )

    def build_patterns(before: Column, after: Column) -> Column:
        second_last, last = (try_element_at(before, lit(index)) for index in (-2, -1))
        first, second = get(after, 0), get(after, 1)
        return array_compact(
            array(
                concat(lit("shape: "), shape),
                concat(second_last, lit(" "), last, lit(" _")),
                concat(last, lit(" _ "), first),
                concat(lit("_ "), first, lit(" "), second),
            )
        )

    words_after = extract_words("after", r"(?s)\n.*")
    return let(
        extract_words("before", r"(?s)^.*\n"),
        lambda before: let(words_after, lambda after: build_patterns(before, after)),
    )

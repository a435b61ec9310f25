"""Test text counts against brute-force results, and adaptive per-group quality thresholds."""

import random
import re

from dewline.llm.quality_rules import (
    filter_documents,
    evaluate_quality_rules,
    build_quantile_sketches,
    compute_text_signals,
)
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents,
    junk,
    prose,
    with_extra_columns,
    random_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_brute_force_on_edge_cases_and_long_text(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\t",
        "\n",
        " \n",
        "#𝄞\r\n",
        "\x0b",
        "\N{NO-BREAK SPACE}<",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    phrase = " ".join(random_words(rng, 9))
    long_text = prose(rng, 9_000)
    boundary_texts = [
        " ".join([phrase, *map(str, range(filler_count)), phrase])
        for filler_count in (41, 42)
    ]
    rows = [
        *enumerate([*texts, *boundary_texts, None, f"{long_text} {long_text[:300]}"]),
        (None, phrase),
        (0, texts[0]),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows, None, None), "n_words", "kept", "group", "limits"
    )
    expected = [(doc_id, *brute_force.text_counts(text)) for doc_id, text in rows]
    assert [row[-1] for row in expected[300:302]] == [True, False]
    assert_same_rows(evaluate_quality_rules(docs).select(COUNT_COLUMNS), expected)
    assert evaluate_quality_rules(docs.limit(0)).collect() == []


def test_outlier_thresholds_adapt_to_each_source(spark):
    rng = random.Random(2)

    def make_code(rng):
        return prose(rng).replace(" the ", " && ").replace(".", " <>")

    groups = [
        ("en", "news", prose, 200),
        ("en", "code", make_code, 60),
        ("en", "news", make_code, 1),
        ("en", "tiny", make_code, 1),
    ]
    groups += [(None, None, prose, 1), ("xx", None, make_code, 1)]
    texts = [
        (lang, source, make_text(rng))
        for lang, source, make_text, count in groups
        for _ in range(count)
    ]
    docs = make_df(
        spark,
        ((n, text, lang, source, 0) for n, (lang, source, text) in enumerate(texts)),
        DOCUMENTS_SCHEMA,
    )
    results = evaluate_quality_rules(docs)
    rejected = collect_by_id(results.where("NOT kept").select("doc_id", "broken_rules"))
    assert rejected == dict.fromkeys((260, 261, 263), (["symbols"],))
    filtered = filter_documents(docs, results)
    assert filtered.columns == docs.columns and filtered.count() == len(texts) - 3


def test_many_duplicates_do_not_make_clean_documents_outliers(spark):
    rng = random.Random(3)
    texts = (
        [prose(rng)] * 400
        + [prose(rng) for _ in range(80)]
        + [junk(rng) for _ in range(20)]
    )
    results = evaluate_quality_rules(make_documents(spark, enumerate(texts)))
    assert results.where("kept != (doc_id < 480)").count() == 0


def test_sketches_merge_by_summing_counts_and_use_no_python_udfs(spark):
    rng = random.Random(4)
    signals = compute_text_signals(
        make_documents(spark, {n: prose(rng) for n in range(60)})
    )
    partial_sketches = build_quantile_sketches(signals.where("doc_id < 25")).union(
        build_quantile_sketches(signals.where("doc_id >= 25"))
    )
    full_sketches = build_quantile_sketches(signals)
    assert_same_rows(
        partial_sketches.groupBy("lang", "source", "rule", "bucket").sum("count"),
        collect_rows(full_sketches),
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        full_sketches._jdf.queryExecution().executedPlan().toString(),
    )

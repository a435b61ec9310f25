"""Test phrase and byte deduplication against a single-pass reference that tracks all windows in a set."""

import random

import numpy as np
import pytest

from dewline.llm.anchors import PIECE_SCHEMA, AnchorScan
from dewline.llm.repeated_phrases import _WordWindows, remove_repeated_phrases
from dewline.llm.suffix_sorting import multikey_quicksort, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    prose,
    with_extra_columns,
    random_words,
)


def phrases(docs, window=20, **options):
    return collect_by_id(
        remove_repeated_phrases(docs, window, **options).drop("removed")
    )


def byte_strings(docs, window=100, **options):
    cleaned = remove_repeated_bytes(docs, window, **options)
    return collect_by_id(
        cleaned.selectExpr("doc_id", "n_bytes", "n_removed", "size(removed)", "kept")
    )


def generate_corpus_with_repeats(seed):
    """Generate texts from a few shared passages, with duplicates, periodic runs, and edge-case IDs and texts."""
    rng = random.Random(seed)
    passages = [random_words(rng, 60) for _ in range(4)] + [
        ["ab"] * 60,
        ["x", "\0"] * 30,
    ]

    def make_text():
        parts = (
            rng.choice([*passages, random_words(rng, 60)])[rng.randrange(30) :]
            for _ in range(3)
        )
        words = (word for part in parts for word in part[: rng.randrange(60)])
        return "".join(word + rng.choice(" " * 60 + "\n\t") for word in words)

    texts = {doc_id: make_text() for doc_id in rng.sample(range(-200, 200), 150)}
    duplicates = {1000 + i: rng.choice(list(texts.values())) for i in range(20)}
    edge_cases = {
        300: None,
        301: "",
        302: " \n",
        303: "short",
        304: "short",
        2**63 - 1: make_text(),
        -(2**63): make_text(),
    }
    return texts | duplicates | edge_cases


@pytest.mark.parametrize(
    ("window", "options"),
    [(20, {}), (20, {"shard_pieces": 7, "crowd_size": 6}), (1, {})],
)
def test_phrases_match_brute_force(spark, window, options):
    texts = generate_corpus_with_repeats(window)
    actual = phrases(make_documents(spark, texts).repartition(5), window, **options)
    assert actual == brute_force.phrases_removed(texts, window)


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (100, {}),
        (100, {"bucket_suffixes": 40, "crowd_size": 6}),
        (13, {"bucket_suffixes": 60, "crowd_size": 0}),
    ],
)
def test_bytes_match_brute_force(spark, window, options, unmerged_partitions):
    texts = generate_corpus_with_repeats(window)
    actual = byte_strings(
        make_documents(spark, texts).repartition(5), window, **options
    )
    assert actual == brute_force.bytes_removed(texts, window)


def test_detects_duplicate_windows_across_bucket_boundaries(spark, unmerged_partitions):
    texts = {doc_id: f"{chr(65 + doc_id)}12345678" for doc_id in range(30)}
    actual = byte_strings(
        make_documents(spark, texts), 8, bucket_suffixes=1, crowd_size=0
    )
    assert [
        doc_id for doc_id, (_, n_removed, _, _) in actual.items() if not n_removed
    ] == [0]


def test_repeat_must_span_full_window_within_one_document(spark):
    texts = {1: "a b c d", 2: "x a b", 3: "c d y", 4: "z b\tc  d z", 5: "A b c"}
    assert {
        doc_id: row[2]
        for doc_id, row in phrases(make_documents(spark, texts), 3).items()
    } == texts | {4: "z z"}


def test_passage_shared_by_all_documents_does_not_skew_shuffle_keys(spark):
    rng = random.Random(1)
    passage = " ".join(random_words(rng, 200))
    scan = AnchorScan(
        make_documents(spark, {n: f"{n} {passage} {n}" for n in range(300)}),
        _WordWindows(20),
        50,
    )
    pieces = (
        scan.suspects().mapInArrow(scan.cut, PIECE_SCHEMA).filter("piece IS NOT NULL")
    )
    keys = pieces.selectExpr("coalesce(anchor, xxhash64(piece)) AS key")
    assert keys.groupBy("key").count().filter("count > 50").isEmpty()


@pytest.mark.parametrize(
    ("operator", "expected", "window"),
    [
        (phrases, brute_force.phrases_removed, 20),
        (byte_strings, brute_force.bytes_removed, 100),
    ],
)
def test_handles_edge_cases_long_text_and_empty_input(
    spark, operator, expected, window
):
    rng = random.Random(2)
    long_text = prose(rng, 9_000)
    text_a = "A " + prose(rng)
    text_b = "B " + prose(rng)
    rows = [
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (2, text_a),
        (None, long_text),
        (3, f"{long_text} {text_b} {long_text[:500]}"),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows),
        "start",
        "end",
        "anchor",
        "spans",
        "digest",
        "kept",
        "_row",
    )
    assert operator(docs) == expected({1: text_b, 2: text_a, 3: rows[-1][1]}, window)
    assert operator(docs.limit(0)) == {}


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_multikey_quicksort_orders_rows_with_long_common_prefixes(rows):
    keys = np.random.default_rng(rows).choice(
        np.array([0, 1, 2**64 - 1], np.uint64), (rows, 5)
    )
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())

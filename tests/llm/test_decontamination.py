"""Tests for the Wu-Manber search against a brute-force lookup of every n-gram."""

import random

import pyarrow as pa
import pytest

from dewline.llm.blocks import Words
from dewline.llm.decontamination import WuManber, find_benchmark_overlap
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    prose,
    with_extra_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("shard_strings", [40, 1_000_000])
def test_hits_match_brute_force(spark, shard_strings):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "a", "b", "b", "É"]) + rng.choice(" ,_\n")
            for _ in range(num_words)
        )

    items = [
        (n, make_text(num_words))
        for n, num_words in enumerate([0, 4, 5, 7, 9, 10, 10, 11, 25, 25, 40, 12])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "lone"),
        (22, "x1 é"),
        (23, items[8][1]),
        items[9],
    ]
    texts = {n: make_text(rng.randrange(600)) for n in range(60)}
    texts |= {
        60: None,
        61: "",
        62: "a LONE word",
        63: "X1-é",
        64: "x1 É",
        65: "x1",
        66: "é",
        67: items[10][1],
    }
    result = find_benchmark_overlap(
        make_documents(spark, texts),
        make_df(spark, items, ITEMS_SCHEMA),
        shard_strings=shard_strings,
    )
    assert collect_by_id(
        result.select("doc_id", "overlap.*")
    ) == brute_force.benchmark_hits(texts, items)


def test_handles_edge_case_rows_long_text_and_empty_inputs(spark):
    rng = random.Random(2)
    item = " ".join(random_words(rng, 10))
    long_text = prose(rng, 9_000)
    cases = [
        (None, item, 10),
        (1, item, 10),
        (1, item, 10),
        (2, f"{long_text} {item}", 10),
        (3, item.partition(" ")[2], 0),
    ]
    docs = with_extra_columns(
        make_documents(spark, (case[:2] for case in cases)),
        "overlap",
        "n_words",
        "item_id",
    )
    benchmark = with_extra_columns(
        make_df(spark, [(1, item)], ITEMS_SCHEMA), "words", "start", "string"
    )
    result = find_benchmark_overlap(docs, benchmark)
    assert_same_rows(
        result.selectExpr("doc_id", "text", "size(overlap.hit_words)").filter(
            "n_words = 'extra'"
        ),
        cases,
    )
    assert (
        find_benchmark_overlap(docs, benchmark.limit(0))
        .filter("size(overlap.hit_words) = 0")
        .count()
        == 5
    )
    assert find_benchmark_overlap(docs.limit(0), benchmark).collect() == []


def test_skips_hashing_most_words_in_uncontaminated_text(monkeypatch):
    rng = random.Random(3)
    searcher = WuManber(
        pa.array([" ".join(random_words(rng, 10)).encode() for _ in range(500)]), 10
    )
    words = Words([" ".join(random_words(rng, 20_000)).encode()])
    hashed_indices = []

    def spy_hashes(indices):
        hashed_indices.extend(indices)
        return Words.hashes(words, indices)

    monkeypatch.setattr(words, "hashes", spy_hashes)
    assert list(searcher.occurrences(words)) == [] and len(hashed_indices) < 9_000

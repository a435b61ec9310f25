"""Tests for near-duplicate grouping against exact pairwise Jaccard similarity."""

import random

import numpy as np
import pytest

from dewline.llm import frames, near_duplicates
from dewline.llm.near_duplicates import find_near_duplicate_groups
from dewline.llm.odd_sketches import SketchScheme
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    prose,
    with_extra_columns,
    random_words,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def generate_near_duplicates(rng, num_texts):
    """Generate texts by randomly editing earlier ones, so that many pairs fall on either side of any threshold."""
    texts = [" ".join(random_words(rng, 150))]
    while len(texts) < num_texts:
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice((0, 1, 1, 2, 3, 4)))
        )
    return texts


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(85, 512), (80, 512), (85, 3)]
)
def test_groups_match_brute_force(spark, percent, block_documents):
    rng = random.Random(percent)
    corpus = [
        text
        for size in (90, 20, 2, 1, 1)
        for text in generate_near_duplicates(rng, size)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))
    result = find_near_duplicate_groups(
        make_documents(spark, texts), percent, block_documents=block_documents
    )
    assert collect_by_id(result) == brute_force.near_duplicate_components(
        texts, percent
    )


def test_chain_forms_one_component_without_broadcast_or_single_task(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 4)
    monkeypatch.setattr(frames, "BROADCAST_IDS", -1)
    rng = random.Random(4)
    words = random_words(rng, 200)
    texts = {
        doc_id: " ".join(words[8 * n : 8 * n + 104])
        for n, doc_id in enumerate(rng.sample(range(12), 12))
    }
    assert {
        row[1]
        for row in collect_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), 85)
        ).values()
    } == {0}


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = {
        1: make_text("a", 24),
        2: make_text("A", 21),
        3: make_text("b", 104),
        4: make_text("b", 88),
        5: "é x",
        6: "É x",
    }
    texts |= {7: "one two", 8: " ONE\ttwo\n", 9: "two one", 10: "one two one"}
    groups = {
        doc_id: row[1]
        for doc_id, row in collect_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), 85)
        ).items()
    }
    assert groups == {doc_id: doc_id for doc_id in texts} | {2: 1, 8: 7}


def test_handles_edge_case_rows_long_text_and_empty_input(spark):
    rng = random.Random(5)
    long_text = prose(rng, 9_000)
    other_text = prose(rng, 9_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " ",
        5: long_text,
        6: f"{long_text} more",
        7: long_text[: len(long_text) // 2] + other_text,
        8: "b",
    }
    rows = [*texts.items(), (8, "b"), (8, "a"), (None, "b")]
    docs = with_extra_columns(
        make_documents(spark, rows), "bucket", "component", "kept", "n_shingles", "tile"
    )
    assert collect_by_id(
        find_near_duplicate_groups(docs)
    ) == brute_force.near_duplicate_components(texts, 80)
    assert find_near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to comparison tiles in each pass."""
    counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(tiles, *args):
        counts.append(tiles.count())
        return original_confirmed_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    return counts


def test_second_pass_skips_comparisons_within_large_group(spark, tile_rows):
    page = " ".join(random_words(random.Random(6), 100))
    groups = find_near_duplicate_groups(
        make_documents(spark, {n: f"{page} {n}" for n in range(600)}),
        85,
        block_documents=40,
    )
    assert groups.filter("kept").count() == 1
    assert tile_rows[0] <= 600 * 48 and tile_rows[1] == 0


def test_templated_pages_just_below_threshold_are_not_compared(spark, tile_rows):
    template = " ".join(random_words(random.Random(6), 104))
    texts = {
        n: template + "".join(f" {n}.{index}" for index in range(9)) for n in range(600)
    }
    assert (
        find_near_duplicate_groups(make_documents(spark, texts), 85, block_documents=40)
        .filter("kept")
        .count()
        == 600
    )
    assert sum(tile_rows) == 0


def test_odd_sketches_estimate_high_similarities_accurately():
    rng = random.Random(7)
    scheme = SketchScheme(85, 5)
    errors = []
    for num_edits in [*range(1, 9)] * 10:
        text = " ".join(random_words(rng, 500))
        pair = text.encode(), apply_random_edits(rng, text, num_edits).encode()
        left_sketch, right_sketch = (
            int.from_bytes(sketch.as_py()) for sketch in scheme._sign(pair)["sketch"]
        )
        left, right = map(scheme.shingles, pair)
        errors.append(
            scheme.estimate((left_sketch ^ right_sketch).bit_count())
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.025

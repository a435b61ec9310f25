"""Test the built-in corpus queries on the sample tables against brute-force results and held-out labels."""

import hashlib
import html
import os
import re

import pytest
from tokenizers import Tokenizer

from dewline.llm import plans
from dewline.llm.bpe import tokenizer_path
from dewline.llm.warc_format import sha1_base32
from tests.comparing import collect_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(collect_rows(run_sql("SELECT doc_id, text FROM documents", sample_dir)))


@pytest.fixture(scope="module")
def pages(sample_dir):
    return collect_rows(run_sql("SELECT page_id, url, html FROM pages", sample_dir))


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def test_page_main_text(spark, sample_dir, pages):
    def extract_article(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: (url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    }
    assert collect_by_id(plans.page_main_text(spark, sample_dir)) == expected


def test_near_duplicates(spark, sample_dir, texts):
    assert collect_by_id(
        plans.near_duplicates(spark, sample_dir)
    ) == brute_force.near_duplicate_components(texts, 85)


def test_repeated_phrases(spark, sample_dir, texts):
    expected = {
        n: (*counts, sha256(cleaned))
        for n, (*counts, cleaned) in brute_force.phrases_removed(texts, 20).items()
    }
    assert collect_by_id(plans.repeated_phrases(spark, sample_dir)) == expected


def test_repeated_bytes(spark, sample_dir, texts):
    expected = {
        n: (*counts, sha256(cleaned))
        for n, (*counts, cleaned) in brute_force.bytes_removed(texts, 100).items()
    }
    assert collect_by_id(plans.repeated_bytes(spark, sample_dir)) == expected


def test_quality_scores_agree_with_held_out_labels(spark, sample_dir):
    labels = plans.read_corpus_table(spark, sample_dir, "labels")
    scored = plans.quality_scores(spark, sample_dir).join(labels, "doc_id")
    keep_rate = dict(
        scored.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05


def test_quality_verdicts(spark, sample_dir, texts):
    results = collect_by_id(plans.quality_verdicts(spark, sample_dir))
    assert {n: row[:6] for n, row in results.items()} == {
        n: brute_force.text_counts(t) for n, t in texts.items()
    }
    labels = collect_rows(run_sql("SELECT doc_id, quality FROM labels", sample_dir))
    label_matches = [
        results[doc_id][6] == quality
        for doc_id, quality in labels
        if not results[doc_id][5]
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)


def test_warc_round_trip(spark, sample_dir, pages):
    expected = {
        n: (len(page.encode()), sha1_base32(page.encode()), "response", None)
        for n, _, page in pages
    }
    assert collect_by_id(plans.warc_round_trip(spark, sample_dir)) == expected


def test_benchmark_overlap(spark, sample_dir, texts):
    hits_by_id = brute_force.benchmark_hits(
        texts, collect_rows(run_sql("FROM benchmark", sample_dir))
    )
    assert collect_by_id(plans.benchmark_overlap(spark, sample_dir)) == {
        doc_id: (count, len(hits), len(items), sha256(",".join(items)), bool(hits))
        for doc_id, (count, hits, items) in hits_by_id.items()
    }


def test_personal_data(spark, sample_dir, texts):
    actual = collect_by_id(plans.personal_data(spark, sample_dir))
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, span_labels) in actual.items():
        spans = brute_force.find_pii_spans(texts[doc_id])
        seeds, kinds = [":".join(map(str, span)) for span in spans], [
            span[0] for span in spans
        ]
        assert counts == [
            kinds.count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(seeds))
        assert [
            label
            for label in span_labels.split(",")
            if label and not label.startswith("identifier:")
        ] == seeds
        assert not span_labels or re.search("[0-9]", texts[doc_id])


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
def test_bpe_round_trip(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(plans.VOCABULARY))
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = {
        n: (len(ids[n]), sha256(",".join(map(str, ids[n]))), sha256(text))
        for n, text in texts.items()
    }
    assert collect_by_id(plans.bpe_round_trip(spark, sample_dir)) == expected

"""Test the pipeline on a corpus with an injected case for each stage. The email address is synthetic."""

import os
import random

import pytest

import corpus_pipeline
from dewline.llm.bpe import ByteBpe, tokenizer_path
from dewline.llm.plans import VOCABULARY
from tests.builders import write_tables, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    junk,
    prose,
    with_extra_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

QUESTION = "Which of these four gases makes up the largest share of dry air?"


@pytest.fixture
def benchmark(spark):
    return make_df(spark, [(1, QUESTION)], "item_id BIGINT, text STRING")


def test_pipeline_applies_every_stage(spark, tmp_path, benchmark):
    rng = random.Random(1)
    clean = {n: prose(rng, 12) for n in range(100)}
    injected = {n: junk(rng) for n in range(100, 125)} | {
        200: clean[1],
        201: f"{clean[2]} Again.",
        202: None,
    }
    letter = prose(rng)
    injected |= {
        203: f"{prose(rng)} {QUESTION}",
        204: f"{letter} Write to someone@example.org",
    }
    data_dir = write_tables(
        tmp_path, documents=make_documents(spark, clean | injected), benchmark=benchmark
    )
    decoded = ByteBpe(spark, tokenizer_path(VOCABULARY)).decode(
        corpus_pipeline.run(spark, data_dir)
    )
    assert_same_rows(
        decoded.drop("token_ids"), (clean | {204: f"{letter} Write to [EMAIL]"}).items()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [3, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4]),
        *((name, [1, 2, 3, 3, 4, None]) for name in ("decontamination", "pii", "bpe")),
    ],
)
def test_stage_handles_edge_cases_long_text_and_empty_input(
    spark, tmp_path, benchmark, name, kept
):
    rng = random.Random(2)
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        (1, None),
        (2, ""),
        *[(3, prose(rng))] * 2,
        (4, prose(rng, 3_000)),
        (None, prose(rng)),
    ]
    docs = make_df(spark, ((*row, None, None, None) for row in texts), DOCUMENTS_SCHEMA)
    docs_with_extras = with_extra_columns(
        docs, "kept", "score", "spans", "overlap", "token_ids"
    )
    data_dir = write_tables(tmp_path, benchmark=benchmark)
    result = stage(spark, docs_with_extras, data_dir)
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert_same_rows([row[:1] for row in result.collect()], zip(kept))
    assert stage(spark, docs_with_extras.limit(0), data_dir).collect() == []

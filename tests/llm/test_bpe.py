"""Tests that BPE encoding by tree concatenation of chunks matches tokenizing each text in one pass."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dewline.llm.bpe import ByteBpe, tokenizer_path
from dewline.llm.plans import VOCABULARY
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents, prose, with_extra_columns

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, tokenizer_path(VOCABULARY))


def encode_rows(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("leaf_chars", [3, 101, 700])
def test_chunked_encoding_matches_full_text_encoding(spark, bpe, leaf_chars):
    rng = random.Random(leaf_chars)
    fragments = ["<|endoftext|>", "'ll", "the", "  ", *"'s \n\N{NO-BREAK SPACE}1!漢𝄞\0"]
    length = 8 * leaf_chars
    texts = ["".join(rng.choices(fragments, k=length // 2)) for _ in range(25)]
    texts += [
        f"x{unit * (length + 1)}y"
        for unit in ("a", " ", "0", "=", "ab", "'s", "\n", "漢", "<|endoftext|>")
    ]
    texts += ["".join(rng.choices("ACGT", k=length)), prose(rng, leaf_chars // 3)]
    encoded = bpe.encode(make_documents(spark, enumerate(texts)), leaf_chars)
    assert_same_rows(bpe.decode(encoded), encode_rows(enumerate(texts)))


def test_handles_edge_case_rows_long_texts_and_empty_input(spark, bpe):
    rng = random.Random(1)
    long_text = prose(rng, 3_000)
    other_text = prose(rng, 600)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, long_text),
        (4, other_text),
        (4, other_text),
        (None, other_text),
        (None, " b"),
    ]
    docs = with_extra_columns(
        make_documents(spark, rows), "token_ids", "leaf", "digest", "rows"
    )
    assert_same_rows(bpe.encode(docs, decoded=True), encode_rows(rows))
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_encodes_very_long_whitespace_run(spark, bpe):
    rows = [(1, "\n" * 1_100_001 + "x")]
    assert_same_rows(
        bpe.decode(bpe.encode(make_documents(spark, rows), leaf_chars=400_000)),
        encode_rows(rows),
    )


def test_decode_matches_tokenizer_for_arbitrary_ids(spark, bpe):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    rows = [
        (n, rng.choices([*range(90, 260), 50_256, 60_000], k=n)) for n in range(40)
    ] + [(40, None)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, ids, tokenizer.decode(ids or [], skip_special_tokens=False))
            for doc_id, ids in rows
        ],
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(spark, tokenizer_path("word_bpe_49k.json"))

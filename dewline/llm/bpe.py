"""Byte-level BPE encoding and decoding, with long texts distributed across tasks and combined by a tree merge.

A long text is split recursively at its midpoint, regardless of word boundaries, into short leaves that are encoded
in parallel. Adjacent leaves are then merged bottom-up: a window around each split point is re-encoded, and doubled
in size until its outer tokens match the existing tokens on both sides.

The result is identical to encoding the whole text. The pre-tokenizer determines each boundary from a few characters
of context, and within a word a token sequence is the BPE encoding if each adjacent pair is. Once the tokens match
over a margin longer than that context, every adjacent pair has appeared in an encoding of its actual context.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from dewline.llm.blocks import to_list_array, iter_text_blocks
from dewline.llm.frames import limit_arrow_batch_size

MAX_LEAF_CHARS = 500_000

# Four characters of context on either side of a boundary, at up to four one-byte tokens each.
_CONTEXT_TOKENS = 32
# Pre-tokenization pattern that byte-level vocabularies use to split text into words.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """A byte-level BPE tokenizer, loaded on the driver from a ``tokenizers`` JSON file and broadcast to executors.

    Leaves and windows are encoded with ``tiktoken``, which is several times faster. Its regex engine fails on very
    long whitespace runs, so a task falls back to ``tokenizers`` if a window exceeds ``MAX_LEAF_CHARS``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if not (
            _is_plain_byte_level(config) and _ids_are_ranks(tokenizer, config["model"])
        ):
            raise ValueError(
                "only byte-level BPE with ids in merge order, and no normalisation, is supported"
            )
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = _build_unicode_to_byte_map()
        vocab = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in config["model"]["vocab"].items()
        }
        ranks, special_tokens = (
            {token: i for i, token in mapping.items()}
            for mapping in (vocab, added_tokens)
        )
        vocab |= {token_id: text.encode() for token_id, text in added_tokens.items()}
        token_bytes = pa.array(
            [vocab.get(token_id) for token_id in range(max(vocab) + 1)],
            pa.large_binary(),
        )
        encoding = tiktoken.Encoding(
            path,
            pat_str=_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        broadcasts = map(
            spark.sparkContext.broadcast, (encoding, tokenizer, token_bytes)
        )
        self._encoding, self._tokenizer, self._token_bytes = broadcasts
        self._margin = _CONTEXT_TOKENS + 2 * max(
            (len(text.encode()) for text in special_tokens), default=0
        )

    def encode(
        self, docs: DataFrame, leaf_chars: int = 32_768, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each row without adding special tokens, and return ``doc_id`` and ``token_ids``.

        ``decoded`` adds the ``text`` that :meth:`decode` would return, without a second round trip to Python.

        A special token that appears literally in a text is encoded as its own id. A null text yields no tokens.
        Texts are never truncated, and ``leaf_chars`` does not affect the result. Each input row yields one output
        row, even with a null or duplicate id. Other columns are ignored; empty input gives an empty result.
        """
        if not 1 <= leaf_chars <= MAX_LEAF_CHARS:
            raise ValueError(f"a leaf must have 1 to {MAX_LEAF_CHARS} characters")
        limit_arrow_batch_size(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).fillna({"text": ""})
        is_long = octet_length("text") > leaf_chars
        encoded_short = self._encoded(texts.filter(~is_long), decoded)
        return encoded_short.unionByName(
            self._tree_encoded(texts.filter(is_long), leaf_chars, decoded)
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

        Null or empty ``token_ids`` decode to an empty string. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
        """
        limit_arrow_batch_size(encoded.sparkSession)
        typed = encoded.select(
            col("doc_id").cast("long"), col("token_ids").cast("array<int>")
        )
        return self._mapped(typed, iter, "doc_id long", decoded=True)

    def _mapped(
        self, df: DataFrame, step: Callable, other_columns_ddl: str, decoded: bool
    ) -> DataFrame:
        """Apply ``step``, whose last output column must be ``token_ids``, and optionally decode in the same task."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in step(batches):
                yield (
                    batch.append_column("text", self._spelled(batch["token_ids"]))
                    if decoded
                    else batch
                )

        return df.mapInArrow(
            process_batches,
            f"{other_columns_ddl}, token_ids array<int>{', text string' if decoded else ''}",
        )

    def _encoded(self, df: DataFrame, decoded: bool = False) -> DataFrame:
        """Replace the ``text`` column with its ``token_ids``."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_blocks(batch["text"]):
                    sequences = [self._tokens(text) for text in texts]
                    token_ids = to_list_array(
                        np.concatenate(sequences), [len(ids) for ids in sequences]
                    )
                    yield batch[rows].drop_columns("text").append_column(
                        "token_ids", token_ids
                    )

        return self._mapped(df, encode_batches, df.drop("text").schema.toDDL(), decoded)

    def _tree_encoded(
        self, texts: DataFrame, leaf_chars: int, decoded: bool
    ) -> DataFrame:
        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in enumerate(batch["text"].cast(pa.large_binary())):
                    leaves = _split_into_leaves(
                        text.as_py().decode(errors="replace"), leaf_chars
                    )
                    key_columns = {
                        name: batch[name].take([row] * len(leaves))
                        for name in ("doc_id", "digest")
                    }
                    yield pa.record_batch(
                        {**key_columns, "leaf": np.arange(len(leaves)), "text": leaves}
                    )

        def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = [
                    self._joined([ids.values.to_numpy() for ids in leaves])
                    for leaves in batch["leaves"]
                ]
                yield batch.drop_columns("leaves").append_column(
                    "token_ids", pa.array(tokens, pa.list_(pa.int32()))
                )

        keyed_texts = texts.select("doc_id", sha2("text", 256).alias("digest"), "text")
        leaves = keyed_texts.mapInArrow(
            split_texts, "doc_id long, digest string, leaf long, text string"
        )
        # This shuffle deduplicates the leaves of identical rows and distributes each text's leaves across tasks.
        unique_leaves = leaves.groupBy(leaves.columns).agg(
            count("*").cast("int").alias("rows")
        )
        sorted_leaves = sort_array(collect_list(struct("leaf", "token_ids")))[
            "token_ids"
        ]
        grouped = (
            self._encoded(unique_leaves)
            .groupBy("doc_id", "digest", "rows")
            .agg(sorted_leaves.alias("leaves"))
        )
        merged = self._mapped(
            grouped.drop("digest"), merge_leaves, "doc_id long, rows int", decoded
        )
        return merged.withColumn(
            "doc_id", explode(array_repeat("doc_id", "rows"))
        ).drop("rows")

    def _joined(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge encoded leaves into the token ids of their concatenated text."""
        if len(leaves) == 1:
            return leaves[0]
        left = self._joined(leaves[: len(leaves) // 2])
        right = self._joined(leaves[len(leaves) // 2 :])
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = self._character_start(left, max(len(left) - radius, 0), step=-1)
            end = self._character_start(right, min(radius, len(right)), step=1)
            original = np.concatenate([left[start:], right[:end]])
            reencoded = self._tokens(
                b"".join(self._token_bytes.value.take(original).to_pylist())
            )
            left_matches = start == 0 or np.array_equal(
                reencoded[:margin], original[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                reencoded[-margin:], original[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], reencoded, right[end:]])
            radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index on a UTF-8 character boundary, searching in the direction of ``step``."""
        while (
            index < len(ids)
            and self._token_bytes.value[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    def _tokens(self, data: bytes) -> np.ndarray:
        text = data.decode(errors="replace")
        if len(text) > MAX_LEAF_CHARS:
            return np.array(
                self._tokenizer.value.encode(text, add_special_tokens=False).ids,
                np.int32,
            )
        return self._encoding.value.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def _spelled(self, token_ids: pa.ListArray) -> pa.Array:
        token_bytes = self._token_bytes.value
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        parts = token_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
        ).fill_null(b"")
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(parts, counts), pa.scalar(b"", pa.large_binary())
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    return _split_into_leaves(text[: len(text) // 2], leaf_chars) + _split_into_leaves(
        text[len(text) // 2 :], leaf_chars
    )


def _build_unicode_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        value for value in range(256) if chr(value).isprintable() and value != 0x20
    ]
    remapped = [value for value in range(256) if value not in visible]
    return {chr(value): value for value in visible} | {
        chr(256 + index): value for index, value in enumerate(remapped)
    }


def _is_plain_byte_level(config: dict) -> bool:
    """Check that tokenization is lossless and boundaries depend only on local context, as exact merging requires."""
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        model["type"] == "BPE"
        and config["normalizer"] is None
        and not any(map(model.get, unsupported_options))
    )
    needs_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    return is_byte_level and is_plain and not needs_context


def _ids_are_ranks(tokenizer: Tokenizer, model: dict) -> bool:
    """Check that token ids can serve as merge ranks, so ``tiktoken`` and ``tokenizers`` give the same output."""
    merged = [left + right for left, right in model["merges"]]
    is_sorted = all(
        model["vocab"][earlier] < model["vocab"][later]
        for earlier, later in pairwise(merged)
    )
    return is_sorted and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in merged
    )

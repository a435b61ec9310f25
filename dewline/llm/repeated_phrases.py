"""Word-level passage deduplication with sharded Aho-Corasick automata.

One automaton cannot hold a large corpus's recurring passages, and sending every document to every shard would
be quadratic in corpus size. Instead, each document is split at its anchors (see :mod:`dewline.llm.anchors`), and
each piece is routed to the only shard that could match it.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64

from dewline.llm.anchors import (
    PIECE_SCHEMA,
    SPAN_SCHEMA,
    AnchorScan,
    TextUnits,
    Windowing,
)
from dewline.llm.blocks import (
    Words,
    mix64,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
    window_hashes,
)

# Separates adjacent texts so that no match crosses a text boundary.
_END_SENTINEL = b"\xff"


def remove_repeated_phrases(
    docs: DataFrame, window: int = 20, shard_pieces: int = 1_000, crowd_size: int = 500
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace
    and compared without normalization, and all windows are matched against the original input. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans of word indices, and the remaining words as ``text``, joined
    by single spaces. An automaton is compiled for about ``shard_pieces`` pieces at a time; neither that nor
    ``crowd_size`` affects the result.

    Null text has no words, and texts are never truncated. Rows with a null id cannot be ordered and are dropped.
    Rows that share an id are deduplicated, keeping the lexicographically greatest text. Other columns are
    ignored, and empty input returns an empty result.
    """
    anchor_scan = AnchorScan(docs, _WordWindows(window), crowd_size)
    pieces = anchor_scan.suspects().mapInArrow(anchor_scan.cut, PIECE_SCHEMA)
    shard_key = when(col("piece").isNull(), col("doc_id")).otherwise(
        coalesce("anchor", xxhash64("piece"))
    )
    keyed_pieces = pieces.select(
        shard_key.alias("key"), "doc_id", "start", "end", "piece"
    )

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "key", shard_pieces):
            yield shard.filter(shard["piece"].is_null()).select(
                ["doc_id", "start", "end"]
            )
            yield _find_duplicate_spans(shard.filter(shard["piece"].is_valid()), window)

    spans = (
        keyed_pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_partition_spans, SPAN_SCHEMA)
    )
    return anchor_scan.remove(spans).withColumnsRenamed(
        {"n_units": "n_words", "kept": "text"}
    )


class _WordWindows(Windowing):
    kept_type = "string"

    def __init__(self, window: int) -> None:
        super().__init__(window, gram=(2 * window + 4) // 5)

    def units(self, texts: Sequence[bytes]) -> TextUnits:
        words = Words([b" ".join([*text.split(), _END_SENTINEL]) for text in texts])
        ngram_hashes = window_hashes(words.hashes(), self.gram)
        return TextUnits(
            words.block.data, words.starts, words.firsts, words.counts - 1, ngram_hashes
        )

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, parts: list[list[bytes]]) -> str:
        return b" ".join(chain.from_iterable(parts)).decode(errors="replace")


def _find_duplicate_spans(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the spans of the shard's recurring passages, excluding the first occurrence of each."""
    words = Words([piece + _END_SENTINEL for piece in shard["piece"].to_pylist()])
    word_ids = _encode_word_ids(words)
    sequence = tuple(word_ids.tolist())
    passages = list(
        {
            sequence[start:end]
            for start, end in _find_recurring_passages(words, word_ids, window)
        }
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    matches = chain.from_iterable(automaton.iter(sequence) if passages else ())
    last_word_indices, passage_ids = np.fromiter(matches, np.int64).reshape(-1, 2).T

    rows = words.owners()[last_word_indices]
    doc_ids = shard["doc_id"].to_numpy()[rows]
    ends = shard["start"].to_numpy()[rows] + last_word_indices + 1 - words.firsts[rows]
    starts = (
        ends - np.array([len(passage) for passage in passages], np.int64)[passage_ids]
    )
    order = np.lexsort((starts, doc_ids, passage_ids))
    duplicates = order[~run_start_mask(passage_ids[order])]
    return pa.record_batch(
        {
            "doc_id": doc_ids[duplicates],
            "start": starts[duplicates],
            "end": ends[duplicates],
        }
    )


def _encode_word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode the words as collision-free integer ids. Each word is read with its single trailing space."""
    offsets = np.append(words.starts, words.ends[-1:] + 1 if len(words.ends) else 0)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.block.data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_recurring_passages(
    words: Words, word_ids: np.ndarray, window: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` for each maximal run of recurring windows that always occur together.

    Such a run occurs exactly where each of its windows does, so a single pattern covers all of them.
    """
    hashes = mix64(word_ids.astype(np.uint64) + np.uint64(1))

    def count_occurrences(width: int) -> np.ndarray:
        starts = concat_ranges(words.firsts, words.counts - width)
        _, inverse, totals = np.unique(
            window_hashes(hashes, width)[starts],
            return_inverse=True,
            return_counts=True,
        )
        counts = np.zeros(len(word_ids), np.int64)
        counts[starts] = totals[inverse]
        return counts

    window_counts = count_occurrences(window)
    extended_counts = count_occurrences(window + 1)
    merges_with_next = (extended_counts == window_counts) & (
        extended_counts == np.roll(window_counts, -1)
    )
    starts = np.flatnonzero((window_counts > 1) & ~np.roll(merges_with_next, 1))
    ends = np.flatnonzero((window_counts > 1) & ~merges_with_next) + window
    return zip(starts.tolist(), ends.tolist())

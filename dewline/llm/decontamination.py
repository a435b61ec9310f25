"""Detect benchmark contamination in documents using Wu-Manber (1994) multi-pattern matching.

Matching operates on words. A shift table keyed by word blocks gives the distance the search can skip, a block that
is a pattern suffix selects a bucket of candidate patterns, and a direct comparison verifies each match. Documents
are not shuffled: only the benchmark is sent to the executors, in shards of bounded size.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    try_element_at,
    xxhash64,
)

from dewline.llm.blocks import Words, concat_ranges, iter_text_blocks, window_hashes
from dewline.llm.frames import limit_arrow_batch_size, stored

SHARD_STRINGS = 500_000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = bytes(
    value >= 128 or value in b"0123456789abcdefghijklmnopqrstuvwxyz"
    for value in range(256)
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORDS_PER_LANE = 128
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "hit_words": pa.list_(pa.int32()),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_strings: int = SHARD_STRINGS,
    output_col: str = "overlap",
) -> DataFrame:
    """Add ``output_col``, a benchmark overlap struct of ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The patterns are all
    n-grams of ``window`` words in the benchmark's ``text``; a shorter item is a single pattern. ``hit_words`` holds
    the indices of matched words, and ``item_ids`` the matched items, sorted as strings. A benchmark with more than
    ``shard_strings`` patterns is searched in several passes, with the same result.

    A null text in either table has no words, and texts are never truncated. An item with a null id contributes to
    ``hit_words`` only; a duplicate item is listed once. Each input row yields one output row, regardless of its id.
    Other columns are preserved, but an existing ``output_col`` is overwritten. Either table may be empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ngrams = stored(_build_benchmark_ngrams(benchmark, window), "test-strings")
    n_shards = 1 + ngrams.count() // shard_strings

    def search_shard(shard: int) -> Column:
        return _search_ngrams(
            col("text").cast("string"),
            ngrams.filter(pmod(xxhash64("*"), n_shards) == shard),
        )

    def merge_overlaps(acc: Column, overlap: Column) -> Column:
        arrays = (
            sort_array(array_union(acc[name], overlap[name])).alias(name)
            for name in _OVERLAP_TYPE.names[1:]
        )
        return struct(acc["n_words"].alias("n_words"), *arrays)

    result = docs.withColumn(output_col, search_shard(0))
    for shard in range(1, n_shards):
        paired = stored(result, "partly-searched").withColumn(
            output_col, array(col(output_col), search_shard(shard))
        )
        result = paired.withColumn(
            output_col, merge_overlaps(col(output_col)[0], col(output_col)[1])
        )
    return result


class WuManber:
    """Wu-Manber matcher for patterns of equal word count, each given as words joined by single spaces.

    The lookup tables are plain arrays, built once and cheap to serialize to every task.
    """

    def __init__(self, patterns: pa.Array, length: int) -> None:
        self.length, self._strings = length, patterns
        self._block = min(3, (length + 1) // 2)
        self._slots = np.uint64(1 << (64 * len(patterns)).bit_length())
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(self._slots, max_shift, np.uint8)
        suffixes = np.zeros(len(patterns), np.uint64)
        for rows, texts in iter_text_blocks(patterns):
            words = Words(texts)
            block_hashes = window_hashes(words.hashes(), self._block)
            suffix_starts = words.firsts + length - self._block
            for shift in range(max_shift):
                np.minimum.at(
                    self._shifts,
                    block_hashes[suffix_starts - shift] % self._slots,
                    shift,
                )
            suffixes[rows] = block_hashes[suffix_starts]
        self._by_suffix = np.argsort(suffixes)
        self._suffixes = suffixes[self._by_suffix]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield (start word index, pattern index) for every match."""
        for ends, suffixes in self._unskipped(words):
            lows, highs = (
                np.searchsorted(self._suffixes, suffixes, side)
                for side in ("left", "right")
            )
            for end, low, high in np.column_stack([ends, lows, highs])[
                lows < highs
            ].tolist():
                start, bucket = end - self.length, self._by_suffix[low:high]
                bounds = zip(
                    words.starts[start:end].tolist(), words.ends[start:end].tolist()
                )
                candidate = b" ".join(
                    words.block.data[word_start:word_end]
                    for word_start, word_end in bounds
                )
                yield from (
                    (start, index)
                    for index in bucket
                    if self._strings[index].as_py() == candidate
                )

    def _unskipped(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield end positions and hashes of zero-shift blocks. The scan is vectorized over text segments (lanes)."""
        n_lanes = -(-np.maximum(words.counts - self.length + 1, 0) // _WORDS_PER_LANE)
        ends = np.repeat(
            words.firsts + self.length, n_lanes
        ) + _WORDS_PER_LANE * concat_ranges(np.zeros_like(n_lanes), n_lanes)
        stops = np.minimum(
            ends + _WORDS_PER_LANE, np.repeat(words.firsts + words.counts + 1, n_lanes)
        )
        while len(ends):
            word_indices = (ends[:, None] + np.arange(-self._block, 0)).ravel()
            suffixes = window_hashes(words.hashes(word_indices), self._block)[
                :: self._block
            ]
            shifts = self._shifts[suffixes % self._slots]
            yield ends[shifts == 0], suffixes[shifts == 0]
            ends = ends + np.maximum(shifts, 1)
            ends, stops = ends[ends < stops], stops[ends < stops]


class _ShardMatcher:
    """Uses one matcher per pattern length, so a short item does not limit the maximum shift for all patterns."""

    def __init__(self, ngrams: pa.Table) -> None:
        lengths = pc.count_substring(ngrams["string"], " ").to_numpy() + 1
        self._searchers = []
        for length in np.unique(lengths).tolist():
            patterns, item_ids = (
                column.combine_chunks() for column in ngrams.filter(lengths == length)
            )
            self._searchers.append((WuManber(patterns, length), item_ids))

    def overlaps(self, texts: Sequence[bytes]) -> pa.Array:
        words = Words([text.lower() for text in texts], _WORD_BYTES)
        hit_words = defaultdict(set)
        hit_items = defaultdict(set)
        for matcher, item_ids in self._searchers:
            for start, pattern_index in matcher.occurrences(words):
                row = int(np.searchsorted(words.firsts, start, "right")) - 1
                offset = start - int(words.firsts[row])
                hit_words[row].update(range(offset, offset + matcher.length))
                hit_items[row].update(item_ids[pattern_index].as_py())
        counts = enumerate(words.counts.tolist())
        return pa.array(
            [(n, sorted(hit_words[row]), sorted(hit_items[row])) for row, n in counts],
            _OVERLAP_TYPE,
        )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    lowercased = translate(col("text").cast("string"), _CAPITALS, _CAPITALS.lower())
    words = regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - window + 1, lit(1))
    exploded = items.withColumn("start", explode(sequence(lit(1), last_start)))
    ngram = concat_ws(
        " ",
        *(try_element_at("words", col("start") + offset) for offset in range(window)),
    )
    return exploded.select(ngram.cast("binary").alias("string"), "item_id").distinct()


def _search_ngrams(text: Column, ngrams: DataFrame) -> Column:
    matcher = _ShardMatcher(
        ngrams.groupBy("string")
        .agg(collect_list("item_id").alias("item_ids"))
        .toArrow()
    )

    def find_overlaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, block in iter_text_blocks(texts):
                yield matcher.overlaps(block)

    search_udf = arrow_udf(
        find_overlaps, "n_words long, hit_words array<int>, item_ids array<string>"
    )
    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return search_udf.asNondeterministic()(text)

"""NumPy utilities for processing text within a task: size-bounded blocks, word offsets and 64-bit hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 * 1024

# Lookup table by byte value: every byte except ASCII whitespace is part of a word.
NOT_WHITE_SPACE = bytes(value not in b" \t\n\v\f\r" for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBlock:
    """Texts packed into one UTF-8 buffer, with a space before each and trailing padding for eight-byte loads."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes


class Words:
    """Words indexed consecutively across texts. Text ``i`` has ``counts[i]`` words starting at ``firsts[i]``."""

    def __init__(
        self, texts: Sequence[bytes], word_bytes: bytes = NOT_WHITE_SPACE
    ) -> None:
        self.block = TextBlock(texts)
        is_word_byte = np.frombuffer(self.block.data.translate(word_bytes), bool)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.block.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash the full content of each selected word in eight-byte chunks."""
        chunks = sliding_uint64_view(self.block.data)
        starts = self.starts[indices]
        sizes = self.ends[indices] - starts
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        n_tails = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tails)
        offsets = 8 * concat_ranges(np.ones_like(n_tails), n_tails)
        tails = (
            chunks[starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tails + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return mix64(hashes + sizes.astype(np.uint64))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, whole UTF-8 texts) in blocks of about ``block_bytes``. Nulls become empty texts."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    block_ids = np.cumsum([len(text) + 64 for text in encoded]) // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(block_ids)).tolist(), len(encoded)]
    ):
        yield slice(start, end), encoded[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``batch_size`` rows without splitting a key across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            last_group_start = int(
                np.flatnonzero(run_start_mask(chunk[key].to_numpy()))[-1]
            )
            if last_group_start or (pending and pending[-1][key][-1] != chunk[key][0]):
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset of a buffer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """For each start position, combine ``width`` hashes spaced ``step`` apart into an order-sensitive hash."""
    n_windows = max(len(hashes) - (width - 1) * step, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(step, width * step, step):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + n_windows]
    return windows


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_list_array(
    values: np.ndarray | pa.Array, counts: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )

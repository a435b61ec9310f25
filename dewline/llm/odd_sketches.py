"""Compute MinHash LSH bands and odd sketches from documents' word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Samples shared
by two documents cancel out in the XOR of their bitmaps, so its population count (the Hamming distance) measures
only their difference. The estimate is most precise at high similarity.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.blocks import (
    Words,
    to_list_array,
    mix64,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
    window_hashes,
)

NUM_PERMUTATIONS = 384
FALSE_NEGATIVE_RATE = 1e-6

_MAX_STD_DEVIATIONS = 7


@dataclass(frozen=True)
class SketchScheme:
    """LSH banding and odd sketch scheme for a shingle Jaccard similarity threshold of ``percent`` percent."""

    percent: int
    shingle_words: int

    def __post_init__(self) -> None:
        if not 5 <= self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "the similarity must be 5 to 100 percent, and a shingle at least one word"
            )

    @property
    def band_rows(self) -> int:
        """Maximum rows per band that keeps the miss probability at the threshold within ``FALSE_NEGATIVE_RATE``."""
        threshold = self.percent / 100
        return max(
            rows
            for rows in range(1, 33)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= FALSE_NEGATIVE_RATE
        )

    @property
    def sketch_bits(self) -> int:
        """Sketch size in bits: about four per differing sample for a pair at the threshold."""
        return 64 * (1 + 8 * NUM_PERMUTATIONS * (100 - self.percent) // 6400)

    @property
    def least_estimate(self) -> float:
        """Estimate cutoff that a pair at the threshold fails with probability below ``FALSE_NEGATIVE_RATE``."""
        threshold = self.percent / 100
        num_bits = self.sketch_bits
        load = 8 * NUM_PERMUTATIONS * (1 - threshold) / num_bits
        sketch_variance = (
            num_bits * (math.exp(load) - 1 - load) / (4 * NUM_PERMUTATIONS) ** 2
        )
        return threshold - _MAX_STD_DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS + sketch_variance
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between pairs of sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return a text's exact, unhashed shingle set."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def signatures(self, texts: DataFrame) -> DataFrame:
        """Compute each text's ``n_shingles``, ``set_key`` (equal for identical sets), ``bands`` and ``sketch``."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, block in iter_text_blocks(batch["text"]):
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][rows], **self._sign(block)}
                    )

        return texts.mapInArrow(
            compute_signatures,
            "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary",
        )

    def private_shingles(self, texts: DataFrame) -> DataFrame:
        """Count the shingles unique to each text as ``n_private``, omitting texts that have none.

        Document frequencies are pre-aggregated within each block before the shuffle.
        """

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, block in iter_text_blocks(batch["text"]):
                    shingle_sets = self._hashed_sets(block)
                    ids = np.repeat(
                        batch["doc_id"][rows].to_numpy(),
                        [len(shingle_set) for shingle_set in shingle_sets],
                    )
                    hashes, first_indices, doc_freqs = np.unique(
                        np.concatenate(shingle_sets),
                        return_index=True,
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "shingle": hashes.view(np.int64),
                            "doc_id": ids[first_indices],
                            "holders": doc_freqs,
                        }
                    )

        by_shingle = texts.mapInArrow(
            count_shingles, "shingle long, doc_id long, holders long"
        ).groupBy("shingle")
        totals = by_shingle.agg(
            F.sum("holders").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        return (
            totals.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_private"))
        )

    def _sign(self, texts: Sequence[bytes]) -> dict[str, pa.Array]:
        shingle_sets = self._hashed_sets(texts)
        minhashes = _compute_minhash_signatures(shingle_sets)
        num_bands = NUM_PERMUTATIONS // self.band_rows
        num_bits = self.sketch_bits
        band_keys = (
            minhashes[:, : num_bands * self.band_rows]
            .reshape(len(shingle_sets), num_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_indices = (minhashes % np.uint64(num_bits)).astype(
            np.int64
        ) + num_bits * np.arange(len(shingle_sets))[:, None]
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=num_bits * len(shingle_sets)
            ).reshape(-1, num_bits)
            % 2
        )
        return {
            "n_shingles": pa.array(
                [len(hashes) for hashes in shingle_sets], pa.int64()
            ),
            "set_key": pa.array(
                [
                    hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                    for hashes in shingle_sets
                ]
            ),
            "bands": to_list_array(band_keys.ravel(), [num_bands] * len(shingle_sets)),
            "sketch": pa.array([row.tobytes() for row in np.packbits(parity, axis=1)]),
        }

    def _hashed_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Texts are padded so a short one yields one shingle."""
        words = Words([text.lower() for text in texts])
        padding = self.shingle_words - 1
        offsets = words.firsts + padding * np.arange(len(texts))
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded_hashes[concat_ranges(offsets, words.counts)] = words.hashes()
        hashes = window_hashes(padded_hashes, self.shingle_words)
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[start : start + count])
            for start, count in zip(offsets.tolist(), counts.tolist())
        )
        return [doc_hashes[run_start_mask(doc_hashes)] for doc_hashes in sorted_hashes]


def _compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum value under every permutation, hashed together with the permutation id."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    non_empty = np.flatnonzero(sizes)
    offsets = (np.cumsum(sizes) - sizes)[non_empty]
    values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)
    permutation_ids = np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)
    permuted = np.empty_like(values)
    minhashes = np.zeros((NUM_PERMUTATIONS, len(shingle_sets)), np.uint64)
    for row, multiplier in zip(
        minhashes, mix64(permutation_ids).astype(np.uint32) | np.uint32(1)
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets
        )
    return mix64(np.ascontiguousarray(minhashes.T) | (permutation_ids << np.uint64(32)))

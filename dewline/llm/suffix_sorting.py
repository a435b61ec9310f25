"""Byte-level substring deduplication with a distributed sparse suffix array.

Only suffixes that start at a recurring anchor are sorted (see :mod:`dewline.llm.anchors`), each with a few bytes
of left context. Sampled splitters range-partition them by their leading bytes, and each bucket is sorted by
multikey quicksort. A window is a duplicate where the common prefix of two suffixes and their matching left
context together cover it.

For a high-frequency anchor, each window is treated as a separate suffix, ordered by content and then by position,
so even a run of identical windows can span buckets. Each bucket is therefore also compared with the last suffix
of the previous bucket.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64

from dewline.llm.anchors import (
    PIECE_SCHEMA,
    SPAN_SCHEMA,
    AnchorScan,
    TextUnits,
    Windowing,
)
from dewline.llm.blocks import (
    TextBlock,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    window_hashes,
)
from dewline.llm.frames import stored

MAX_SPLITTERS = 500_000

_SAMPLES_PER_BUCKET = 16
_POSITION_BYTES = 16
_SIGN_BIT = np.int64(-(2**63))


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    bucket_suffixes: int = 20_000,
    crowd_size: int = 10_000,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``window`` bytes (8 or more) that also starts earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document. They may overlap but never cross
    documents, and all are matched against the original input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    the maximal ``removed`` spans, and the remaining bytes as ``kept``. That column is binary because a span may
    begin or end inside a multibyte character. Neither ``bucket_suffixes`` nor ``crowd_size`` affects the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null id cannot be ordered and are
    dropped. Rows that share an id are deduplicated, keeping the lexicographically greatest text. Other columns
    are ignored, and empty input returns an empty result.
    """
    windowing = _ByteWindows(window)
    anchor_scan = AnchorScan(docs, windowing, crowd_size)
    split_at_anchors = anchor_scan.cut
    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(anchor_scan, windowing, bucket_suffixes)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in split_at_anchors(batches):
            is_suffix = pieces["piece"].is_valid().to_numpy(zero_copy_only=False)
            buckets = (
                mix64(pieces["doc_id"].to_numpy().view(np.uint64))
                % (len(splitters.value) + 1)
            ).astype(np.int32)
            buckets[is_suffix] = np.searchsorted(
                splitters.value, _range_keys(pieces.filter(is_suffix), windowing)
            )
            yield pieces.append_column("bucket", pa.array(buckets))

    def find_bucket_spans(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket_id = key[0].as_py()
        known_spans = bucket.filter(bucket["piece"].is_null()).select(
            ["doc_id", "start", "end"]
        )
        boundary = _window_suffixes(splitters.value[:bucket_id][-1:], window)
        suffixes = (
            bucket.filter(bucket["piece"].is_valid())
            .select(boundary.column_names)
            .cast(boundary.schema)
        )
        return pa.concat_tables(
            [
                known_spans,
                _find_duplicate_windows(pa.concat_tables([boundary, suffixes]), window),
            ]
        )

    bucketed = (
        anchor_scan.suspects()
        .mapInArrow(assign_buckets, f"{PIECE_SCHEMA}, bucket int")
        .drop("anchor")
    )
    # Buckets are evenly sized, so assign them to partitions round-robin. Hash partitioning would introduce skew.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = (
        bucketed.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_spans, SPAN_SCHEMA)
    )
    return anchor_scan.remove(spans).withColumnRenamed("n_units", "n_bytes")


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using the algorithm of Bentley and Sedgewick (1997).

    Each partition is split three ways on one column, and only rows equal to the pivot advance to the next column.
    All active partitions are split together, so each recursion level is a single vectorized pass.
    """
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        columns = columns[is_active]
        rows = order[concat_ranges(starts, sizes)]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[rows, columns[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], columns][partition_ids]
        sides = (values >= pivots).astype(np.int64) + (values > pivots)
        sizes = np.bincount(
            3 * partition_ids + sides, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        columns = columns[:, None] + np.array([0, 1, 0])
        for side in range(3):
            order[concat_ranges(starts[:, side], sizes[:, side])] = rows[sides == side]
    return order


class _ByteWindows(Windowing):
    kept_type = "binary"

    def __init__(self, window: int) -> None:
        super().__init__(window, gram=8 * max(window // 24, 1))

    def units(self, texts: Sequence[bytes]) -> TextUnits:
        block = TextBlock(texts)
        ngram_hashes = window_hashes(
            mix64(sliding_uint64_view(block.data).copy()), self.gram // 8, step=8
        )
        return TextUnits(
            block.data,
            np.arange(len(block.data), dtype=np.uint32),
            block.starts,
            block.sizes,
            ngram_hashes,
        )

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, parts: list[bytes]) -> bytes:
        return b"".join(parts)


class _SortedStrings:
    """The sort ranks and longest common prefix (LCP) array for rows of bytes."""

    def __init__(self, strings: np.ndarray) -> None:
        order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
        mismatches = strings[order] != strings[np.roll(order, 1)]
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
        self._ranks = np.argsort(order)

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids. Rows share an id exactly when their first ``prefix_length`` bytes match."""
        return np.cumsum(self._shared < prefix_length)[self._ranks[rows]]


def _extract_anchor_context(
    suffixes: pa.Table | pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` bytes starting at each anchor, and the ``width`` bytes before it in reverse order.

    Bytes outside a piece's bounds are arbitrary padding.
    """
    block = TextBlock([bytes(width), *suffixes["piece"].to_pylist(), bytes(width)])
    anchors = block.starts[1:-1] + suffixes["anchor_offset"].to_numpy()
    windows = sliding_window_view(np.frombuffer(block.data, np.uint8), width)
    return windows[anchors], np.ascontiguousarray(windows[anchors - width, ::-1])


def _range_keys(suffixes: pa.RecordBatch, windowing: Windowing) -> np.ndarray:
    """Build range-partitioning keys from either an anchor's bytes alone or a single window's bytes and position."""
    prefixes, _ = _extract_anchor_context(suffixes, windowing.window)
    positions = np.column_stack(
        [suffixes["doc_id"].to_numpy() ^ _SIGN_BIT, suffixes["end"].to_numpy()]
    )
    keys = np.hstack([prefixes, positions.astype(">i8").view(np.uint8)])
    keys[
        suffixes["anchor"].is_valid().to_numpy(zero_copy_only=False), windowing.gram :
    ] = 0
    return keys.view(f"S{keys.shape[1]}").ravel()


def _window_suffixes(keys: np.ndarray, window: int) -> pa.Table:
    """Decode single-window range keys back into suffix rows.

    Anchor-only keys are skipped because suffixes that share such a key are never split across buckets.
    """
    fields = keys.view([("piece", np.uint8, window), ("doc_id", ">i8"), ("end", ">i8")])
    fields = fields[fields["end"] > 0]
    ends = fields["end"].astype(np.int64)
    return pa.table(
        {
            "doc_id": fields["doc_id"].astype(np.int64) ^ _SIGN_BIT,
            "start": ends - window,
            "end": ends,
            "piece": pa.array(
                [piece.tobytes() for piece in fields["piece"]], pa.large_binary()
            ),
            "anchor_offset": np.zeros_like(ends),
        }
    )


def _sample_splitters(
    anchor_scan: AnchorScan, windowing: Windowing, bucket_suffixes: int
) -> np.ndarray:
    """Select evenly spaced range keys from a two-stage sample: first of documents, then of their suffixes."""
    sample_interval = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)
    doc_interval = round(sample_interval**0.5)
    split_at_anchors = anchor_scan.cut
    key_length = windowing.window + _POSITION_BYTES

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in split_at_anchors(batches):
            suffixes = pieces.filter(pieces["piece"].is_valid())
            padded_keys = [
                key.ljust(key_length, b"\0")
                for key in _range_keys(suffixes, windowing).tolist()
            ]
            yield suffixes.select(["doc_id", "start"]).append_column(
                "key", pa.array(padded_keys, pa.binary())
            )

    keys = anchor_scan.suspects(doc_interval).mapInArrow(
        extract_keys, "doc_id long, start long, key binary"
    )
    sample = stored(
        keys.filter(
            pmod(xxhash64("start", "doc_id"), sample_interval // doc_interval) == 0
        ),
        "suffix-sample",
    )
    step = max(
        min(_SAMPLES_PER_BUCKET, bucket_suffixes), -(-sample.count() // MAX_SPLITTERS)
    )
    index_in_partition = monotonically_increasing_id() % 2**33
    splitters = (
        sample.select("key")
        .orderBy("key")
        .filter(index_in_partition % step == step - 1)
    )
    return np.unique(np.array(splitters.toArrow()["key"].to_pylist(), f"S{key_length}"))


def _find_duplicate_windows(suffixes: pa.Table, window: int) -> pa.Table:
    """For each suffix, return the span of the windows around its anchor that also occur in an earlier suffix."""
    anchors = suffixes["start"].to_numpy() + suffixes["anchor_offset"].to_numpy()
    corpus_order = np.lexsort((anchors, suffixes["doc_id"].to_numpy()))
    suffixes = suffixes.take(corpus_order)
    anchors = anchors[corpus_order]
    bytes_before = suffixes["anchor_offset"].to_numpy()
    bytes_after = suffixes["end"].to_numpy() - anchors
    right_ctx, left_ctx = map(
        _SortedStrings, _extract_anchor_context(suffixes, 8 * -(-window // 8))
    )

    starts, ends = anchors.copy(), anchors.copy()
    for offset in range(bytes_before.max(initial=0) + 1):
        rows = np.flatnonzero(
            (bytes_before >= offset) & (bytes_after >= window - offset)
        )
        content_ids = right_ctx.classes(rows, window - offset) * (
            len(anchors) + 1
        ) + left_ctx.classes(rows, offset)
        duplicates = np.delete(rows, np.unique(content_ids, return_index=True)[1])
        starts[duplicates] = anchors[duplicates] - offset
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    return pa.table(
        {"doc_id": suffixes["doc_id"], "start": starts, "end": ends}
    ).filter(ends > starts)

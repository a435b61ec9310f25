"""Find candidate duplicate windows in a corpus by winnowing, and remove duplicate spans from its texts.

A window is a fixed number of units (words or bytes). Its *anchor* is the n-gram inside it with the minimum hash
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor
occurs once in the corpus is unique and can be skipped without missing a duplicate. Consecutive windows with the
same anchor form a *stretch*. Hashes are only used to select and partition candidates; window equality is always
checked on content.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from dewline.llm.blocks import (
    merge_spans,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
)
from dewline.llm.frames import (
    limit_arrow_batch_size,
    filter_by_ids,
    select_texts_by_unique_id,
    stored,
)
from dewline.scaling.joins import join_lookup

SPAN_SCHEMA = "doc_id long, start long, end long"
# A null piece marks a known duplicate span. A piece with a null anchor is a single window from a hot anchor.
PIECE_SCHEMA = f"{SPAN_SCHEMA}, piece binary, anchor long, anchor_offset long"

# Any anchor ranked below this limit by frequency accounts for less than a millionth of all stretches.
MAX_HOT_ANCHORS = 1_000_000

_MAX_CACHED_PIECES = 200_000
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WHOLE_TEXT = 2**31


class TextUnits(NamedTuple):
    """The units of a block of texts, indexed consecutively with one unused index between adjacent texts."""

    data: bytes
    edges: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    grams: np.ndarray


class Stretches(NamedTuple):
    """Parallel arrays of each stretch's text index, half-open unit range, anchor position and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_units: np.ndarray
    anchors: np.ndarray

    def take(self, indexer: np.ndarray) -> "Stretches":
        """Select stretches by boolean mask or index array."""
        return self._make(column[indexer] for column in self)


class Windowing(ABC):
    """Strategy for splitting texts into units, with the window and anchor n-gram sizes in those units."""

    kept_type: str

    def __init__(self, window: int, gram: int) -> None:
        if not 1 <= gram <= window:
            raise ValueError(f"a window of {window} is too short")
        self.window, self.gram = window, gram

    @abstractmethod
    def units(self, texts: Sequence[bytes]) -> TextUnits:
        """Return each unit's offset in a canonical buffer and the hash of the n-gram starting at that unit."""

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into a sequence of units."""

    @abstractmethod
    def join(self, parts: list[Sequence]) -> bytes | str:
        """Join slices of a unit sequence into a single value of ``kept_type``."""

    def stretches(self, units: TextUnits) -> Stretches:
        """Group each text's consecutive windows by anchor."""
        rows = np.flatnonzero(units.counts >= self.window)
        if not len(rows):
            return Stretches(rows, rows, rows, rows, rows)
        gram_keys = (units.grams & ~_POSITION_MASK) | np.arange(
            len(units.grams), dtype=np.uint64
        )
        min_keys = _sliding_minimum(gram_keys, self.window - self.gram + 1)
        first_windows = units.firsts[rows]
        window_stops = first_windows + units.counts[rows] - self.window + 1
        is_boundary = np.append(run_start_mask(min_keys), True)
        is_boundary[first_windows] = is_boundary[window_stops] = True
        bounds = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(first_windows, bounds[:-1], "right") - 1
        valid = np.flatnonzero(
            (row_indices >= 0) & (bounds[:-1] < window_stops[row_indices])
        )
        starts = bounds[valid]
        ends = bounds[valid + 1] + self.window - 1
        anchor_units = (min_keys[starts] & _POSITION_MASK).astype(np.int64)
        return Stretches(
            rows[row_indices[valid]],
            starts,
            ends,
            anchor_units,
            units.grams[anchor_units].view(np.int64),
        )


class AnchorScan:
    """Scans a corpus for recurring anchors. The scan runs eagerly on construction.

    Exact duplicates of an earlier text are excluded first, since all their windows are duplicates. An anchor in more
    than ``crowd_size`` documents is *hot*: its windows are shuffled individually to avoid partition skew.
    """

    def __init__(self, docs: DataFrame, windowing: Windowing, crowd_size: int) -> None:
        limit_arrow_batch_size(docs.sparkSession)
        self._windowing = windowing
        self._texts = select_texts_by_unique_id(docs)
        self._copies = _find_exact_duplicate_ids(self._texts)
        self._recurring = _find_recurring_anchors(
            filter_by_ids(self._texts, self._copies, "anti"), windowing
        )
        hot_anchors = (
            self._recurring.filter(col("total") > crowd_size)
            .select("anchor", "total")
            .distinct()
        )
        anchors = (
            hot_anchors.orderBy(desc("total"), "anchor")
            .limit(MAX_HOT_ANCHORS)
            .toArrow()["anchor"]
        )
        self.cut = PieceSplitter(
            windowing, docs.sparkSession.sparkContext.broadcast(anchors.to_numpy())
        )

    def suspects(self, one_in: int = 1) -> DataFrame:
        """Return candidate texts and their recurring anchors for ``cut``, optionally as a deterministic sample."""
        texts, recurring = self._texts, self._recurring
        if one_in > 1:
            texts, recurring = (
                df.filter(pmod(xxhash64("doc_id"), one_in) == 0)
                for df in (texts, recurring)
            )
        anchors = recurring.groupBy("doc_id").agg(
            collect_list("anchor").alias("anchors")
        )
        return texts.join(anchors.hint("merge"), "doc_id").sortWithinPartitions(
            "doc_id"
        )

    def remove(self, spans: DataFrame) -> DataFrame:
        """Remove spans, returning each text's ``n_units``, ``n_removed``, merged ``removed`` spans and ``kept``."""
        windowing = self._windowing
        full_spans = self._copies.select(
            "doc_id", lit(0).alias("start"), lit(_WHOLE_TEXT).alias("end")
        )
        doc_spans = (
            spans.unionByName(full_spans)
            .groupBy("doc_id")
            .agg(collect_list(struct("start", "end")).alias("spans"))
        )
        return self._texts.join(doc_spans.hint("merge"), "doc_id", "left").mapInArrow(
            lambda batches: (_remove_spans(batch, windowing) for batch in batches),
            "doc_id long, n_units long, n_removed long, removed array<struct<start: long, end: long>>, "
            f"kept {windowing.kept_type}",
        )


class PieceSplitter:
    """Splits candidate texts, sorted by ``doc_id``, into rows of ``PIECE_SCHEMA``.

    A piece the task has already emitted is a duplicate, so only its span is emitted. With this map-side
    deduplication, even a passage found in a third of all documents is shuffled about once per task.
    """

    def __init__(self, windowing: Windowing, hot_anchors: Broadcast) -> None:
        self._windowing = windowing
        self._crowded = hot_anchors

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use separate caches, or a single-window stretch with a hot anchor would be flagged as its own duplicate.
        seen_stretches, seen_windows = set(), set()
        for batch in batches:
            for rows, texts in iter_text_blocks(batch["text"]):
                doc_ids = batch["doc_id"][rows].to_numpy()
                units = self._windowing.units(texts)
                stretches = self._windowing.stretches(units)
                stretches = stretches.take(
                    np.isin(
                        stretches.anchors, batch["anchors"][rows].flatten().to_numpy()
                    )
                )
                pieces, is_new = _read_pieces(units, stretches, seen_stretches)
                is_hot = np.isin(stretches.anchors, self._crowded.value)
                windows = self._single_windows(stretches.take(is_new & is_hot))
                window_pieces, is_new_window = _read_pieces(
                    units, windows, seen_windows
                )
                yield pa.concat_batches(
                    [
                        _build_piece_batch(
                            doc_ids, units, stretches, pieces, anchored=True
                        ).filter(is_new & ~is_hot),
                        _build_piece_batch(
                            doc_ids, units, windows, window_pieces, anchored=False
                        ).filter(is_new_window),
                        _build_span_batch(doc_ids, units, stretches.take(~is_new)),
                        _build_span_batch(doc_ids, units, windows.take(~is_new_window)),
                    ]
                )

    def _single_windows(self, stretches: Stretches) -> Stretches:
        counts = stretches.ends - stretches.starts - self._windowing.window + 1
        starts = concat_ranges(stretches.starts, counts)
        exploded = stretches.take(np.repeat(np.arange(len(counts)), counts))
        return exploded._replace(
            starts=starts, ends=starts + self._windowing.window, anchor_units=starts
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_exact_duplicate_ids(texts: DataFrame) -> DataFrame:
    digests = stored(
        texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")), "text-digests"
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    duplicates = join_lookup(
        digests, digest_counts.filter("copies > 1").drop("copies"), ["digest"]
    )
    return stored(
        duplicates.filter("doc_id > original").select("doc_id"), "later-copies"
    )


def _find_recurring_anchors(texts: DataFrame, windowing: Windowing) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus.

    In each batch, one representative row per anchor holds the anchor's weight. Its other rows are already known to
    recur, so they get zero weight and are also partitioned by ``doc_id``. The texts are sorted first so that a
    retried task picks the same representatives.
    """
    anchors = texts.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: (
            _compute_anchor_weights(batch, windowing) for batch in batches if len(batch)
        ),
        "anchor long, doc_id long, weight long",
    )
    window_spec = Window.partitionBy("anchor", when(col("weight") == 0, col("doc_id")))
    totals = anchors.select(
        "doc_id", "anchor", F.sum("weight").over(window_spec).alias("total")
    )
    return stored(totals.filter("total != 1"), "recurring-anchors")


def _compute_anchor_weights(
    batch: pa.RecordBatch, windowing: Windowing
) -> pa.RecordBatch:
    blocks = [
        (rows, windowing.stretches(windowing.units(texts)))
        for rows, texts in iter_text_blocks(batch["text"])
    ]
    anchors = np.concatenate([stretches.anchors for _, stretches in blocks])
    doc_ids = np.concatenate(
        [batch["doc_id"][rows].to_numpy()[stretches.rows] for rows, stretches in blocks]
    )
    order = np.argsort(anchors, kind="stable")
    is_new_anchor = run_start_mask(anchors[order])
    is_new_doc = is_new_anchor | run_start_mask(doc_ids[order])
    groups = np.cumsum(is_new_anchor) - 1
    weights = np.zeros(len(anchors), np.int64)
    weights[order[is_new_anchor]] = np.maximum(
        np.bincount(groups[is_new_doc]), np.minimum(np.bincount(groups), 2)
    )
    distinct = np.sort(order[is_new_doc])
    return pa.record_batch(
        {
            "anchor": anchors[distinct],
            "doc_id": doc_ids[distinct],
            "weight": weights[distinct],
        }
    )


def _read_pieces(
    units: TextUnits, stretches: Stretches, seen: set[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return each stretch's bytes and whether they are new to ``seen``. Cache eviction only adds shuffle volume."""
    if len(seen) > _MAX_CACHED_PIECES:
        seen.clear()
    bounds = zip(
        units.edges[stretches.starts].tolist(), units.edges[stretches.ends].tolist()
    )
    pieces = [units.data[start:end] for start, end in bounds]
    is_new = []
    for piece in pieces:
        is_new.append(piece not in seen)
        seen.add(piece)
    return pa.array(pieces, pa.binary()), np.array(is_new, bool)


def _build_piece_batch(
    doc_ids: np.ndarray,
    units: TextUnits,
    stretches: Stretches,
    pieces: pa.Array,
    anchored: bool,
) -> pa.RecordBatch:
    text_offsets = units.firsts[stretches.rows]
    return pa.record_batch(
        {
            "doc_id": doc_ids[stretches.rows],
            "start": stretches.starts - text_offsets,
            "end": stretches.ends - text_offsets,
            "piece": pieces,
            "anchor": (
                stretches.anchors if anchored else pa.nulls(len(pieces), pa.int64())
            ),
            "anchor_offset": stretches.anchor_units - stretches.starts,
        }
    )


def _build_span_batch(
    doc_ids: np.ndarray, units: TextUnits, duplicates: Stretches
) -> pa.RecordBatch:
    starts, ends = merge_spans(duplicates.starts, duplicates.ends)
    merged = Stretches(
        np.searchsorted(units.firsts, starts, "right") - 1, starts, ends, starts, starts
    )
    return _build_piece_batch(
        doc_ids, units, merged, pa.nulls(len(starts), pa.binary()), anchored=False
    )


def _remove_spans(batch: pa.RecordBatch, windowing: Windowing) -> pa.RecordBatch:
    all_starts, all_ends = (
        column.to_numpy() for column in batch["spans"].flatten().flatten()
    )
    offsets = np.append(
        0, np.cumsum(batch["spans"].value_lengths().fill_null(0).to_numpy())
    ).tolist()
    unit_counts = []
    removed_spans = []
    kept_texts = []
    for text, low, high in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(), offsets, offsets[1:]
    ):
        units, spans = windowing.split(text or b""), []
        if high > low and len(units) >= windowing.window:
            starts, ends = merge_spans(
                all_starts[low:high], np.minimum(all_ends[low:high], len(units))
            )
            spans = list(zip(starts.tolist(), ends.tolist()))
        bounds = [0, *(bound for span in spans for bound in span), len(units)]
        unit_counts.append(len(units))
        removed_spans.append(spans)
        kept_texts.append(
            windowing.join(
                [units[start:end] for start, end in zip(bounds[0::2], bounds[1::2])]
            )
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": pa.array(unit_counts, pa.int64()),
            "n_removed": pa.array(
                [sum(end - start for start, end in spans) for spans in removed_spans],
                pa.int64(),
            ),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "kept": pa.array(kept_texts, pa.type_for_alias(windowing.kept_type)),
        }
    )

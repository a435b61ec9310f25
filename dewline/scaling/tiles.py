"""Pairwise comparison of a site's sensors without materializing a row per pair.

Sensors are hashed into fixed-size blocks, and time is split into chunks. A *tile* is a pair of blocks in a chunk
where both have values, and is summarised by matrix products. Each block pair's summaries are then merged over
time. A longer history only adds tiles, so shuffle volume grows linearly while task size stays constant.
"""

import io
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    greatest,
    least,
    pmod,
    struct,
    xxhash64,
)

from dewline.functions.times import DAY, MINUTE, period_number
from dewline.scaling.joins import join_lookup
from dewline.schemas import SENSOR_KEYS
from dewline.sources.workspace import materialize

SENSORS_PER_BLOCK = 512
DAYS_PER_CHUNK = 5


class TileSummary(NamedTuple):
    """The sorted sensor ids of two blocks and their pairwise statistics, one matrix per layer.

    Pairs with no common minutes are all zeros.
    """

    left_ids: np.ndarray
    right_ids: np.ndarray
    layers: np.ndarray

    def over(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Reindex the layers to supersets of the sensor ids, filling new entries with zeros."""
        layers = np.zeros(
            (len(self.layers), len(left_ids), len(right_ids)), self.layers.dtype
        )
        rows, columns = np.ix_(
            np.searchsorted(left_ids, self.left_ids),
            np.searchsorted(right_ids, self.right_ids),
        )
        layers[:, rows, columns] = self.layers
        return layers


def compare_sensor_pairs(
    minute_values: DataFrame,
    summarise_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    merge_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finalize_fn: Callable[[TileSummary], pd.DataFrame],
    schema: str,
    sensors_per_block: int = SENSORS_PER_BLOCK,
    days_per_chunk: int = DAYS_PER_CHUNK,
) -> DataFrame:
    """Apply ``finalize_fn`` to the merged summary of each block pair, including each block paired with itself.

    The input has one row per ``site, sensor_id, minute_start`` with a finite ``value``. ``summarise_fn`` receives
    a tile as two matrices of sensors by common minutes, with NaN for missing values, and ``merge_fn`` combines two
    of its results. The output has ``site`` and the columns of ``schema``.
    """
    sample = struct(period_number("minute_start", MINUTE).alias("minute"), "value")
    chunks = materialize(
        minute_values.groupBy(
            *SENSOR_KEYS,
            period_number("minute_start", days_per_chunk * DAY).alias("slab"),
        )
        .agg(collect_list(sample).alias("samples"))
        .select(*SENSOR_KEYS, "slab", "samples.minute", "samples.value")
    )
    block_counts = chunks.groupBy("site").agg(
        ceil(count_distinct("sensor_id") / sensors_per_block).alias("blocks")
    )
    with_blocks = join_lookup(chunks, block_counts, ["site"]).withColumn(
        "block", pmod(xxhash64("sensor_id"), col("blocks"))
    )
    active_blocks = with_blocks.select(
        "site", "slab", col("block").alias("other")
    ).distinct()
    tiles = join_lookup(with_blocks, active_blocks, ["site", "slab"]).withColumns(
        {"first": least("block", "other"), "second": greatest("block", "other")}
    )

    def summarise_tile(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["block"] == block] for block in key[1:3]]
        minutes = np.intersect1d(
            *(np.concatenate(side["minute"].to_list()) for side in sides)
        )
        (left_ids, left), (right_ids, right) = (
            _as_matrix(side, minutes) for side in sides
        )
        records = (
            [
                (
                    *key[:3],
                    _serialize_summary(
                        TileSummary(left_ids, right_ids, summarise_fn(left, right))
                    ),
                )
            ]
            if len(minutes)
            else []
        )
        return pd.DataFrame(records, columns=["site", "first", "second", "summary"])

    def merge_summaries(acc: TileSummary, summary: TileSummary) -> TileSummary:
        ids = np.union1d(acc.left_ids, summary.left_ids), np.union1d(
            acc.right_ids, summary.right_ids
        )
        return TileSummary(*ids, merge_fn(acc.over(*ids), summary.over(*ids)))

    def finalize_block_pair(
        key: tuple[object, ...], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        summaries = (
            _deserialize_summary(summary)
            for batch in batches
            for summary in batch["summary"]
        )
        yield finalize_fn(reduce(merge_summaries, summaries)).assign(site=key[0])

    return (
        tiles.groupBy("site", "first", "second", "slab")
        .applyInPandas(
            summarise_tile, "site STRING, first BIGINT, second BIGINT, summary BINARY"
        )
        .groupBy("site", "first", "second")
        .applyInPandas(finalize_block_pair, f"site STRING, {schema}")
    )


def _as_matrix(pdf: pd.DataFrame, minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted sensor ids and their sensor-by-minute matrix, omitting sensors with no values in ``minutes``."""
    pdf = pdf.sort_values("sensor_id")
    matrix = np.full((len(pdf), len(minutes)), np.nan)
    for row, sensor_minutes, values in zip(matrix, pdf["minute"], pdf["value"]):
        mask = np.isin(sensor_minutes, minutes)
        row[np.searchsorted(minutes, sensor_minutes[mask])] = values[mask]
    has_values = np.isfinite(matrix).any(axis=1)
    return pdf["sensor_id"].to_numpy()[has_values], matrix[has_values]


def _serialize_summary(summary: TileSummary) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **summary._asdict())
    return buffer.getvalue()


def _deserialize_summary(data: bytes) -> TileSummary:
    return TileSummary(**np.load(io.BytesIO(data)))

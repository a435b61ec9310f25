"""Skew-resistant deduplication for streams in which a row may have an unbounded number of duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def deduplicate_stream(
    df: DataFrame, event_time_col: str, watermark_delay_s: int | None
) -> DataFrame:
    """Drop duplicate rows. If ``watermark_delay_s`` is set, state older than the watermark is evicted.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a sensor stuck in a resend loop
    would send all its duplicates to one task. Each task therefore deduplicates its own Arrow batches first.
    """
    # The state store compares bytes, so add zero to normalise -0.0 to 0.0.
    df = df.withColumns(
        {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    pre_deduplicated = df.mapInArrow(_deduplicate_per_batch, df.schema)
    if watermark_delay_s is not None:
        pre_deduplicated = pre_deduplicated.withWatermark(
            event_time_col, f"{watermark_delay_s} seconds"
        )
    return pre_deduplicated.dropDuplicates()


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()

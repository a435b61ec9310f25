"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from dewline.sources.workspace import new_work_folder

BROADCAST_IDS = 2_000_000

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint the rows as Parquet in shared storage and read them back, so they survive executor loss."""
    path = new_work_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the maximum row per key, comparing columns in order.

    The duplicate check reads only the key column, so full rows are not shuffled if the keys are already unique.
    """
    non_null_rows = rows.filter(col(key).isNotNull())
    if non_null_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_rows
    return (
        non_null_rows.groupBy(key)
        .agg(F.max(struct(*rows.columns)).alias("_row"))
        .select("_row.*")
    )


def select_texts_by_unique_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, for operators that order or link documents."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string")), "doc_id"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a ``semi`` or ``anti`` join on ``doc_id``. Counts ``ids`` eagerly and broadcasts it only if small."""
    ids = ids.select("doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how
    ).select(docs["*"])

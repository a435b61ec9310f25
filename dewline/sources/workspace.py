"""Keeping intermediate results: in the shared folder that ``spark.checkpoint.dir`` names, or in the cache."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir or _get_local_temp_folder(sc.master))
    return checkpoint_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. In local mode, default to one per core instead of Spark's 200."""
    sc = spark.sparkContext
    use_local_default = (
        sc.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    )
    return (
        sc.defaultParallelism
        if use_local_default
        else int(spark.conf.get(PARTITIONS_SETTING))
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block. Lineage is preserved for recovery from executor loss."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="dewline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

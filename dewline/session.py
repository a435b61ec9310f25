"""A Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams truncate lineage in every micro-batch; this lets Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Four concurrent streams overflow the default codegen cache, which would force recompilation in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Outputs have few partitions (by day or kind), so a task can keep a writer open for each instead of sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

_LOCAL_SETTINGS = {
    # Opening a local file is cheap, so even small inputs can be split across cores.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # The default manager spawns a subprocess for each rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the ``spark-submit`` master.

    A stateful stream keeps the ``spark.sql.shuffle.partitions`` of its first run for the life of its
    checkpoint, so on a cluster set that value before starting a job.
    """
    builder = SparkSession.builder.appName("dewline").config(map=_SETTINGS)
    if local_cores is not None:
        local_settings = {
            **_LOCAL_SETTINGS,
            "spark.sql.shuffle.partitions": local_cores,
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()

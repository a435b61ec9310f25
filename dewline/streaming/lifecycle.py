"""Utilities for starting, monitoring and stopping streaming queries."""

import logging
import time
import traceback
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext, suppress
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.functions.times import DAY
from dewline.operators.lateness import TRIGGER_INTERVAL_S
from dewline.sources.locations import StoragePath
from dewline.sources.outputs import LoadId
from dewline.sources.workspace import PARTITIONS_SETTING, cached, get_shuffle_partitions

logger = logging.getLogger(__name__)

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]

LIVE_TRIGGER: Trigger = {"processingTime": f"{TRIGGER_INTERVAL_S} seconds"}
EVERY_SECOND_TRIGGER: Trigger = {"processingTime": "1 second"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

BatchHandler = Callable[[DataFrame, LoadId], None]

STOP_GRACE_S = 10.0

# Exceeds the span between year 0 (the earliest timestamp a sensor can report) and the Unix epoch.
_TIME_SHIFT_S = 2_000 * 366 * DAY
_POLL_INTERVAL_S = 0.5
_STOP_POLL_INTERVAL_S = 0.02
_MAX_ERROR_CHARS = 500


class JobFailedError(RuntimeError):
    """Raised when a streaming job fails. The failed batch is replayed from the checkpoint on restart."""


def start_foreach_batch(
    rows: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch with a load ID that is stable across retries."""
    # Batch IDs restart with every new checkpoint, so each checkpoint gets its own writer ID.
    writer_id = (StoragePath(rows.sparkSession, checkpoint) / "writer").remembered(
        lambda: uuid.uuid4().hex
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, LoadId(writer_id, batch_id))
        except Exception as error:
            # Spark matches handler errors against a recursive regex. A full Java stack trace causes a stack
            # overflow and the query terminates silently, so log the trace and raise a truncated message.
            logger.warning(
                "batch %d of %s was not completed", batch_id, checkpoint, exc_info=True
            )
            raise RuntimeError(
                "".join(traceback.format_exception_only(error))[:_MAX_ERROR_CHARS]
            ) from None

    with _stream_writer(rows, checkpoint, trigger) as writer:
        return writer.outputMode(mode).foreachBatch(handle_batch).start()


def start_parquet_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
    with _stream_writer(rows, checkpoint, trigger) as writer:
        return writer.partitionBy(list(partition_by)).start(path, format="parquet")


def skip_empty_batches(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so that each batch is cached and fully materialized, and empty batches are skipped.

    A stateful query commits its state only when the whole batch is read, even if the output already exists.
    """

    def wrapper(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, load_id)

    return wrapper


@contextmanager
def meanwhile(spark: SparkSession, write: Callable[[], None]) -> Iterator[None]:
    """Run an independent write concurrently with the ``with`` block. Wait for both, and raise if either fails.

    The write's Spark jobs inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(write))
        yield
        future.result()


def event_time_shift(
    spark: SparkSession, checkpoint: str, multiple_of_s: int = 1
) -> int:
    """Return the seconds to add to event times before watermarking and to subtract from the results.

    Spark's watermark starts at the Unix epoch, so readings from a clock reset to 1970 would be late even in the
    first batch. The shift is persisted in the checkpoint, and is zero if the existing state was built without one.
    """
    checkpoint_dir = StoragePath(spark, checkpoint)
    shift_s = (
        0
        if (checkpoint_dir / "offsets").names()
        else _TIME_SHIFT_S - _TIME_SHIFT_S % multiple_of_s
    )
    return int((checkpoint_dir / "time_shift").remembered(lambda: str(shift_s)))


@contextmanager
def stream_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Queries started inside the block keep their own copy of it."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


class QueryGroup:
    """Named streaming queries with a shared lifecycle. Exiting the ``with`` block stops any active queries.

    ``late_groups`` counts rows dropped by watermarks. Spark's metric counts partial aggregates, not readings.
    """

    def __init__(self, **queries: StreamingQuery) -> None:
        self.queries = queries
        self.late_groups = 0
        self._reported_batch: dict[str, int] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Block until all queries terminate or ``until`` returns true. Raise as soon as any query fails."""
        while not until():
            active = [query for query in self.queries.values() if query.isActive]
            self._check()
            if not active:
                return
            with suppress(StreamingQueryException):
                active[0].awaitTermination(_POLL_INTERVAL_S)
        self._check()

    def are_idle(self) -> bool:
        """Return whether every query's last trigger found no new input."""
        progresses = [query.lastProgress for query in self.queries.values()]
        return all(
            progress is not None and progress.numInputRows == 0
            for progress in progresses
        )

    def drain(self) -> None:
        """Wait for each query, in insertion order, to process all available input."""
        for query in self.queries.values():
            with suppress(StreamingQueryException):
                query.processAllAvailable()
            self._check()

    def stop(self, grace_s: float = STOP_GRACE_S) -> None:
        """Stop all queries between batches. A batch still running after ``grace_s`` is replayed on restart."""
        deadline = time.monotonic() + grace_s
        while active := [query for query in self.queries.values() if query.isActive]:
            for query in active:
                if not query.status["isTriggerActive"] or time.monotonic() >= deadline:
                    query.stop()
            time.sleep(_STOP_POLL_INTERVAL_S)

    def _check(self) -> None:
        """Log dropped late data, and raise :class:`JobFailedError` with the query's name if one has failed."""
        for name, query in self.queries.items():
            self._report_late_data(name, query)
            if (error := query.exception()) is not None:
                raise JobFailedError(f"job {name} failed") from error

    def _report_late_data(self, name: str, query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        reported_batch_id = self._reported_batch.get(name, -1)
        if last_progress is None:
            return
        for progress in (
            query.recentProgress
            if last_progress.batchId > reported_batch_id + 1
            else [last_progress]
        ):
            # An idle query reports progress with the ID of the next batch, which has not run yet.
            if (
                progress.batchId <= reported_batch_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._reported_batch[name] = progress.batchId
            if dropped := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                self.late_groups += dropped
                logger.warning(
                    "job %s dropped late data of %d groups in batch %d",
                    name,
                    dropped,
                    progress.batchId,
                )


def await_queries(**queries: StreamingQuery) -> QueryGroup:
    """Wait for queries to finish processing a backlog, reporting late data and failures by query name."""
    with QueryGroup(**queries) as query_group:
        query_group.wait()
    return query_group


@contextmanager
def _stream_writer(
    rows: DataFrame, checkpoint: str, trigger: Trigger
) -> Iterator[DataStreamWriter]:
    """Yield a configured writer. In local mode, default to one state partition per core instead of Spark's 200."""
    spark = rows.sparkSession
    num_partitions = str(get_shuffle_partitions(rows.sparkSession))
    needs_override = num_partitions != spark.conf.get(PARTITIONS_SETTING)
    with (
        stream_setting(spark, PARTITIONS_SETTING, num_partitions)
        if needs_override
        else nullcontext()
    ):
        yield rows.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

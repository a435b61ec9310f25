"""Per-key state machines for streams with out-of-order events.

Spark's per-key stateful operators send all of a key's rows in a batch to one task, which a backlog from a single
hot key would overwhelm. Instead, state is stored as one row per key in a table in the checkpoint directory, and is
updated by step functions that operate on time slices.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.readings import has_sensor_and_event_time
from dewline.operators.sensor_states import with_lateness_flags
from dewline.schemas import SENSOR_KEYS, as_struct
from dewline.sources.outputs import AppendTable, KeyedTable, LoadId
from dewline.sources.tables import empty_dataframe
from dewline.sources.workspace import cached
from dewline.streaming.lifecycle import Trigger, start_foreach_batch

logger = logging.getLogger(__name__)

# Buffered events share the state table so that both are committed atomically. No key maps to this reserved bucket.
_BUFFER_BUCKET = -1


@dataclass(frozen=True)
class StateMachine:
    """A stateful job, defined by its step function and its event, output and state schemas.

    An event is buffered until its key has an event ``hold_s`` newer, or the stream's event time has advanced by
    ``hold_s``, so that out-of-order events can be applied in order. An event that arrives after its key's state has
    advanced past it is written to the late events table.
    """

    step: Callable[..., DataFrame]
    event_schema: str
    output_schema: str
    state_schema: str
    keys: Sequence[str] = SENSOR_KEYS
    acts_on_quiet_keys: bool = False

    def output(self, spark: SparkSession, table: str) -> AppendTable:
        """Return the job's output table."""
        return AppendTable(spark, table, self.output_schema)

    def late(self, spark: SparkSession, checkpoint: str) -> AppendTable:
        """Return the table of events that arrived too late to be applied, including redelivered events."""
        return AppendTable(spark, f"{checkpoint}/late", self.event_schema)

    def state(self, spark: SparkSession, checkpoint: str) -> KeyedTable:
        """Return the state table as of the last completed batch. Rows with ``held`` set are buffered events."""
        schema = (
            f"{self.state_schema}, held STRUCT<{self.event_schema}, held_at_s BIGINT>"
        )
        return KeyedTable(spark, f"{checkpoint}/carried", schema, self.keys)

    def start(
        self,
        events: DataFrame,
        table: str,
        checkpoint: str,
        trigger: Trigger,
        hold_s: int,
        **step_kwargs: float,
    ) -> StreamingQuery:
        """Run the step function with ``step_kwargs`` on every batch, reading only the event schema's columns."""
        columns = (
            col(field.name).cast(field.dataType)
            for field in as_struct(self.event_schema)
        )
        runner = _StateMachineRunner(
            self, events.sparkSession, table, checkpoint, hold_s, step_kwargs
        )
        return start_foreach_batch(
            events.filter(has_sensor_and_event_time()).select(*columns),
            runner.advance,
            checkpoint,
            trigger,
        )

    def flush(
        self, spark: SparkSession, table: str, checkpoint: str, **step_kwargs: float
    ) -> None:
        """Apply all remaining buffered events. The job must have been stopped between batches."""
        load_id = LoadId("flush", self.state(spark, checkpoint).version())
        _StateMachineRunner(self, spark, table, checkpoint, 0, step_kwargs).advance(
            empty_dataframe(spark, self.event_schema), load_id
        )


class _StateMachineRunner:
    def __init__(
        self,
        machine: StateMachine,
        spark: SparkSession,
        table: str,
        checkpoint: str,
        hold_s: int,
        step_kwargs: dict,
    ) -> None:
        self._machine = machine
        self._hold_s = hold_s
        self._step = partial(machine.step, **step_kwargs)
        self._output = machine.output(spark, table)
        self._late = machine.late(spark, checkpoint)
        self._state = machine.state(spark, checkpoint)
        self._checkpoint = checkpoint

    def advance(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Process one batch. State is committed last, so a retry sees the same state and skips existing output."""
        if self._state.has(load_id):
            return
        if not self._state.version() and not self._hold_s:
            self._apply(batch_df, self._state.read().select("held"), None, load_id)
            return
        pending_events = self._state.read([_BUFFER_BUCKET]).select("held.*")
        with cached(
            batch_df.unionByName(pending_events, allowMissingColumns=True)
        ) as events:
            event_stats = events.agg(
                F.max(unix_seconds("event_time")), collect_set(self._state.bucket())
            )
            max_event_time_s, buckets = event_stats.first()
            stream_time_s = lit(max_event_time_s).cast("long")
            timestamped_events = events.withColumn(
                "held_at_s", coalesce("held_at_s", stream_time_s)
            )
            flagged_events = with_lateness_flags(
                timestamped_events,
                self._state.read(buckets),
                self._machine.keys,
                self._hold_s,
            )
            if late_count := flagged_events.filter("late").count():
                self._late.append(flagged_events.filter("late"), load_id)
                logger.warning(
                    "job at %s stored %d late or resent events",
                    self._checkpoint,
                    late_count,
                )
            on_time_events = flagged_events.filter(~col("late"))
            should_buffer = col("recent") & (
                stream_time_s - col("held_at_s") < self._hold_s
            )
            buffered_events = on_time_events.filter(should_buffer).select(
                struct(*events.columns).alias("held")
            )
            self._apply(
                on_time_events.filter(~should_buffer).select(batch_df.columns),
                buffered_events,
                set(buckets),
                load_id,
            )

    def _apply(
        self,
        events: DataFrame,
        buffered_events: DataFrame,
        buckets: set[int] | None,
        load_id: LoadId,
    ) -> None:
        current_state = self._state.read(
            None if self._machine.acts_on_quiet_keys else buckets
        )
        step_result = self._step(
            events, current_state.filter(col("held").isNull()).drop("held")
        )
        with cached(step_result.filter(col("emit") | col("carry"))) as updates:
            self._output.append(updates.filter("emit"), load_id)
            next_state = updates.filter("carry").withColumn(
                "bucket", self._state.bucket()
            )
            if buckets is not None:
                if self._machine.acts_on_quiet_keys:
                    buckets = buckets | self._state.buckets_of(updates.filter("emit"))
                next_state, buckets = next_state.filter(col("bucket").isin(buckets)), {
                    *buckets,
                    _BUFFER_BUCKET,
                }
            combined_df = next_state.unionByName(
                buffered_events.withColumn("bucket", lit(_BUFFER_BUCKET)),
                allowMissingColumns=True,
            )
            self._state.replace(combined_df, buckets, load_id)

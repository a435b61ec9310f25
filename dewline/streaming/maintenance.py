"""Suppression of on-call alerts during planned maintenance."""

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery

from dewline.operators.lateness import TRIGGER_INTERVAL_S
from dewline.operators.maintenance import (
    HELD,
    PASSED,
    RELEASED,
    merge_maintenance_periods,
    combine_alert_feeds,
    with_pause_end,
    with_suppression_status,
)
from dewline.sources.feeds import Feed
from dewline.sources.locations import StoragePath
from dewline.sources.outputs import AppendTable, LoadId, VersionedTable
from dewline.sources.workspace import cached
from dewline.streaming.lifecycle import (
    LIVE_TRIGGER,
    QueryGroup,
    Trigger,
    start_foreach_batch,
)

_DECISION_SCHEMA = (
    "kind STRING, topic STRING, partition_no INT, offset_no BIGINT, site STRING, alert_at TIMESTAMP, "
    "pause_end TIMESTAMP"
)
_BUFFERED_ALERT_SCHEMA = f"{_DECISION_SCHEMA}, arrived_at TIMESTAMP, payload BINARY, code STRING, sensor_id INT"
_MAX_TIMESTAMP_S = 10**12


class MaintenanceAlertFilter:
    """Forwards reading and window alerts unchanged, except those raised during their site's maintenance.

    ``source_feeds`` and ``target_feeds`` each contain the reading alert feed and the window alert feed.
    ``read_periods`` is called for every batch, so schedule changes need no restart. Each record's final status is
    written to ``decisions``. One alert per maintenance period, kind, code and sensor is buffered in the checkpoint
    directory until :meth:`release` finds that the period has ended.
    """

    def __init__(
        self,
        source_feeds: Sequence[Feed],
        target_feeds: Sequence[Feed],
        read_periods: Callable[[], DataFrame],
        *,
        table: str,
        checkpoint: str,
    ) -> None:
        spark = source_feeds[0].spark
        self._incoming = source_feeds
        self._outgoing = target_feeds
        self._read_periods = read_periods
        self._checkpoint = StoragePath(spark, checkpoint)
        self._held = VersionedTable(spark, f"{checkpoint}/held", _BUFFERED_ALERT_SCHEMA)
        self._one_writer = threading.Lock()
        self.decisions = AppendTable(spark, table, f"{_DECISION_SCHEMA}, status STRING")

    def run(
        self,
        until: Callable[[], bool],
        sites: Sequence[str] | None = None,
        trigger: Trigger = LIVE_TRIGGER,
    ) -> None:
        """Run until asked to stop, releasing buffered alerts on processing time even if a site sends no more data.

        A maintenance period is released if it ended before the last completed trigger started. Process a
        rate-limited backlog with :meth:`start` first, or a past period would be released before all its alerts
        were read.
        """
        with QueryGroup(maintenance=self.start(sites, trigger)) as query_group:
            while not until():
                if progress := query_group.queries["maintenance"].lastProgress:
                    self.release(datetime.fromisoformat(progress.timestamp))
                deadline = time.monotonic() + (
                    TRIGGER_INTERVAL_S if trigger == LIVE_TRIGGER else 1
                )
                query_group.wait(
                    until=lambda deadline=deadline: until()
                    or time.monotonic() >= deadline
                )

    def start(
        self, sites: Sequence[str] | None = None, trigger: Trigger = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start the query that forwards, suppresses and buffers alerts. The caller must call :meth:`release`."""
        alerts = combine_alert_feeds(*(feed.stream(sites) for feed in self._incoming))
        return start_foreach_batch(alerts, self._sort, self._checkpoint.path, trigger)

    def release(self, ended_by: datetime | None = None) -> None:
        """Publish buffered alerts for maintenance periods that ended by ``ended_by``, or for all if it is ``None``.

        Must not be called while a failed batch is awaiting retry.
        """
        cutoff_s = (
            _MAX_TIMESTAMP_S
            if ended_by is None
            else int(ended_by.astimezone(UTC).timestamp())
        )
        with self._one_writer:
            self._finish_release()
            if not self._held.read().filter(_pause_has_ended(cutoff_s)).isEmpty():
                self._release_note().create_text(f"{uuid.uuid4().hex} {cutoff_s}")
                self._finish_release()

    def _sort(self, batch_df: DataFrame, load_id: LoadId) -> None:
        with self._one_writer, cached(batch_df):
            self._finish_release()
            if self._held.has(load_id):
                return
            alerts = with_pause_end(
                batch_df, merge_maintenance_periods(self._read_periods())
            ).unionByName(self._held.read())
            with cached(alerts):
                self._commit(with_suppression_status(alerts), load_id)

    def _release_note(self) -> StoragePath:
        """Return the path of the write-ahead marker that lets an interrupted release resume with the same load ID."""
        return self._checkpoint / "releases" / str(self._held.version())

    def _finish_release(self) -> None:
        if (marker := self._release_note()).exists():
            release_id, cutoff_s = marker.read_text().split()
            status = when(_pause_has_ended(int(cutoff_s)), RELEASED).otherwise(HELD)
            self._commit(
                self._held.read().withColumn("status", status),
                LoadId(release_id),
                is_batch=False,
            )

    def _commit(
        self, alerts: DataFrame, load_id: LoadId, is_batch: bool = True
    ) -> None:
        status = col("status")
        # Equality checks, unlike ``isin``, let the optimizer see that no ranked alert is published and skip ranking.
        should_publish = (status == PASSED) | (status == RELEASED)
        for feed in self._outgoing:
            feed.publish(
                alerts.filter(should_publish & col("kind").isin(*feed.channel.kinds)),
                load_id,
            )
        self.decisions.append(alerts.filter(status != HELD), load_id)
        self._held.replace(
            alerts.filter(status == HELD), load=load_id if is_batch else None
        )


def _pause_has_ended(cutoff_s: int) -> Column:
    return col("pause_end") <= timestamp_seconds(lit(cutoff_s))

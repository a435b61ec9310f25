"""Publishing jobs that replay readings, deduplicate alerts and republish undelivered alerts."""

import uuid

from pyspark.sql import DataFrame

from dewline.operators.alert_delivery import deduplicate_alerts
from dewline.operators.job_logs import extract_logged_alerts, find_undelivered_alerts
from dewline.operators.messages import encode_readings
from dewline.sources.feeds import Feed
from dewline.sources.outputs import LoadId, replace_table
from dewline.sources.workspace import materialize


def publish_readings(
    readings: DataFrame, target: Feed, load_id: LoadId | None = None
) -> None:
    """Publish every reading as one message on its site's sensor topic.

    Pass ``load_id`` to make the call idempotent on a folder feed. Without it, every call publishes again.
    """
    target.publish(encode_readings(readings), load_id or _new_load())


def write_deduplicated_alerts(
    reading_alerts: DataFrame, window_alerts: DataFrame, table: str
) -> DataFrame:
    """Write and return the first record of each distinct alert, with its payload and copy count."""
    return replace_table(deduplicate_alerts(reading_alerts, window_alerts), table)


def recover_lost_alerts(
    log_lines: DataFrame, delivered_records: DataFrame, target: Feed
) -> DataFrame:
    """Publish and return the logged alerts that are in neither the delivered records nor ``target``.

    Alerts published by one run count as delivered in the next.
    """
    delivered = delivered_records.select("topic", "payload").unionByName(
        target.read().select("topic", "payload")
    )
    undelivered = materialize(
        find_undelivered_alerts(extract_logged_alerts(log_lines), delivered)
    )
    target.publish(undelivered, _new_load())
    return undelivered


def _new_load() -> LoadId:
    return LoadId(uuid.uuid4().hex)

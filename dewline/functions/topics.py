"""Topic names. Each site has four topics, one per kind of message, grouped into three channels."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, length, lit, when

# Suffix appended to the site name to form the topic for each kind of message.
TOPIC_SUFFIXES = {
    "raw": "_building_sensors",
    "temperature": "_temperature_alerts",
    "humidity": "_humidity_alerts",
    "window": "_alerts",
}


def topic_name(site: Column | str, kind: str) -> Column:
    """Return the topic name for a site and message kind."""
    return concat(site, lit(TOPIC_SUFFIXES[kind]))


def _extract_site_name(topic: Column, kind: str) -> Column:
    suffix = TOPIC_SUFFIXES[kind]
    return when(
        topic.endswith(suffix), left(topic, length(topic) - len(suffix))
    ).otherwise(topic)


@dataclass(frozen=True)
class Channel:
    """A group of topics, across all sites, whose messages share a schema.

    A site name may itself contain a topic suffix, so parsing a topic name requires knowing its channel.
    """

    name: str
    kinds: tuple[str, ...]

    def topics(self, sites: Iterable[str]) -> list[str]:
        """Return the channel's topic names for the given sites."""
        return [site + TOPIC_SUFFIXES[kind] for site in sites for kind in self.kinds]

    def label(self, records: DataFrame) -> DataFrame:
        """Add ``kind`` and ``site`` columns parsed from the topic. Unknown suffixes default to the last kind."""
        topic = col("topic")
        *other_kinds, default_kind = self.kinds
        kind = lit(default_kind)
        site = _extract_site_name(topic, default_kind)
        for other_kind in other_kinds:
            matches = topic.endswith(TOPIC_SUFFIXES[other_kind])
            kind = when(matches, other_kind).otherwise(kind)
            site = when(matches, _extract_site_name(topic, other_kind)).otherwise(site)
        return records.withColumns({"kind": kind, "site": site})


SENSORS = Channel("sensor_feed", ("raw",))
READING_ALERTS = Channel("reading_alert_feed", ("temperature", "humidity"))
WINDOW_ALERTS = Channel("window_alert_feed", ("window",))
CHANNELS = (SENSORS, READING_ALERTS, WINDOW_ALERTS)

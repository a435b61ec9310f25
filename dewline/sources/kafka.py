"""Kafka-backed feeds. The Spark session requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.functions.topics import TOPIC_SUFFIXES, Channel
from dewline.sources.feeds import Feed
from dewline.sources.outputs import LoadId

CONNECTOR = "kafka"

# JAAS login module for each SASL mechanism that uses username/password authentication.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Authenticated connections use TLS unless another protocol is specified.

    ``client_settings`` holds additional Kafka client properties, such as ``ssl.truststore.location``.
    """

    servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str | None = None
    sasl_mechanism: str = "PLAIN"
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.username is None) != (self.password is None):
            raise ValueError("give both a user name and a password, or neither")
        if self.sasl_mechanism not in _LOGIN_MODULES:
            raise ValueError(
                f"sasl_mechanism must be one of {', '.join(_LOGIN_MODULES)}"
            )

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Broker | None:
        """Load settings from the ``DEWLINE_KAFKA_*`` variables, or return ``None`` if no servers are set."""
        names = (
            "servers",
            "username",
            "password",
            "security_protocol",
            "sasl_mechanism",
        )
        settings = {
            name: environment.get(f"DEWLINE_KAFKA_{name.upper()}") for name in names
        }
        if not settings["servers"]:
            return None
        return cls(**{name: value for name, value in settings.items() if value})

    def options(self) -> dict[str, str]:
        """Return the settings as options for Spark's Kafka source and sink."""
        settings = {"bootstrap.servers": self.servers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            settings["security.protocol"] = "SASL_SSL"
            settings["sasl.mechanism"] = self.sasl_mechanism
            settings["sasl.jaas.config"] = (
                f"{_LOGIN_MODULES[self.sasl_mechanism]} required {credentials};"
            )
        if self.security_protocol is not None:
            settings["security.protocol"] = self.security_protocol
        return {
            f"kafka.{name}": value
            for name, value in {**settings, **self.client_settings}.items()
        }


class KafkaFeed(Feed):
    """A feed backed by a channel's Kafka topics. Delivery is at-least-once: an interrupted batch is resent."""

    def __init__(
        self,
        spark: SparkSession,
        channel: Channel,
        broker: Broker,
        max_records_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, channel)
        self._broker = broker
        self._max_records_per_batch = max_records_per_batch

    def publish(self, messages: DataFrame, load: LoadId) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        records_df = messages.select("topic", col("payload").alias("value"))
        records_df.write.save(format=CONNECTOR, mode="append", **self._broker.options())

    def _read(self, sites: Sequence[str] | None) -> DataFrame:
        return _to_feed_records(
            self.spark.read.load(format=CONNECTOR, **self._source_options(sites))
        )

    def _stream(
        self, sites: Sequence[str] | None, start: str, checkpoint: str | None
    ) -> DataFrame:
        options = {**self._source_options(sites), "startingOffsets": start}
        if self._max_records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self._max_records_per_batch)
        return _to_feed_records(self.spark.readStream.load(format=CONNECTOR, **options))

    def _source_options(self, sites: Sequence[str] | None) -> dict[str, str]:
        # When minPartitions exceeds the topic partition count, Spark splits large partitions by offset range.
        options = {
            **self._broker.options(),
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if sites is None:
            return {
                **options,
                "subscribePattern": "|".join(map(_topic_pattern, self.channel.kinds)),
            }
        return {**options, "subscribe": ",".join(self.channel.topics(sites))}


def _topic_pattern(kind: str) -> str:
    """Build a regex for the topics of ``kind``, excluding kinds whose longer suffix has the same ending."""
    suffix = TOPIC_SUFFIXES[kind]
    longer_suffixes = [
        other
        for other in TOPIC_SUFFIXES.values()
        if other != suffix and other.endswith(suffix)
    ]
    return (
        ".+"
        + re.escape(suffix)
        + "".join(f"(?<!{re.escape(other)})" for other in longer_suffixes)
    )


def _to_feed_records(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def _quote_jaas_value(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'

"""Tests for KafkaFeed's use of the Spark Kafka connector, run against a fake data source without a broker.

The server names and credentials are dummy values.
"""

import json
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from dewline.functions.topics import READING_ALERTS, SENSORS, WINDOW_ALERTS
from dewline.sources.kafka import Broker, KafkaFeed
from dewline.streaming.lifecycle import (
    EVERY_SECOND_TRIGGER,
    QueryGroup,
    start_parquet_sink,
)
from tests.builders import utc_at, make_reading_message


def make_fake_connector(folder, payloads):
    """Return a data source class that serves the payloads and saves its options and written messages to `folder`."""

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(rows[start["offset"] :]), {"offset": len(rows)}

    class FakeBatchReader(DataSourceReader):
        def read(self, partition):
            for offset, path in enumerate(Path(folder).glob("sent *")):
                yield None, path.read_bytes(), path.name.split()[1], 0, offset, now

    class FakeWriter(DataSourceWriter):
        def write(self, messages):
            for message in messages:
                Path(folder, f"sent {message.topic} {uuid.uuid4()}").write_bytes(
                    message.value
                )
            return WriterCommitMessage()

    class FakeConnector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            Path(folder, "source.json").write_text(json.dumps(dict(self.options)))
            return FakeStreamReader()

        def reader(self, schema):
            return FakeBatchReader()

        def writer(self, schema, overwrite):
            Path(folder, "sink.json").write_text(json.dumps(dict(self.options)))
            return FakeWriter()

    now = utc_at(0)
    rows = [
        (None, payload, "mill_building_sensors", 0, offset, now)
        for offset, payload in enumerate(payloads)
    ]
    return FakeConnector


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dewline.sources.kafka.CONNECTOR", "stand_in")
    spark.dataSource.register(
        make_fake_connector(
            tmp_path, [make_reading_message(1, 5, 50), make_reading_message(1, 40, 20)]
        )
    )
    return Broker("broker.invalid:9093", "someone", "made-up")


def stop_after_idle_polls(spark, min_idle_polls):
    """Return a stop condition that is true once the active query has been idle on `min_idle_polls` polls."""
    idle_flags = []

    def should_stop():
        [query] = spark.streams.active
        idle_flags.append(
            query.lastProgress is not None and query.lastProgress.numInputRows == 0
        )
        return sum(idle_flags) >= min_idle_polls

    return should_stop


def test_passes_site_topics_and_starting_offsets_to_connector(spark, tmp_path, broker):
    checkpoint = f"{tmp_path}/checkpoint"
    stream_df = KafkaFeed(spark, SENSORS, broker).stream(
        ["mill", "depot"], "latest", checkpoint
    )
    with QueryGroup(
        copy=start_parquet_sink(
            stream_df, f"{tmp_path}/table", checkpoint, EVERY_SECOND_TRIGGER
        )
    ) as queries:
        queries.drain()
    source_options = json.loads((tmp_path / "source.json").read_text())
    assert source_options["subscribe"] == "mill_building_sensors,depot_building_sensors"
    assert source_options["startingoffsets"] == "latest"


def test_credentials_are_escaped_sent_over_tls_and_hidden_from_repr():
    broker = Broker("broker.invalid:9093", "someone", 'made"up\\')
    assert broker.options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            'username="someone" password="made\\"up\\\\";'
        ),
    }
    assert "made" not in repr(broker)


def test_loads_broker_config_from_environment():
    assert Broker.from_environment({}) is None
    environment = {
        "DEWLINE_KAFKA_SERVERS": "broker.invalid:9092",
        "DEWLINE_KAFKA_SECURITY_PROTOCOL": "SSL",
    }
    assert Broker.from_environment(environment) == Broker(
        "broker.invalid:9092", security_protocol="SSL"
    )
    with pytest.raises(ValueError, match="both"):
        Broker.from_environment({**environment, "DEWLINE_KAFKA_USERNAME": "someone"})


@pytest.mark.parametrize("channel", [SENSORS, READING_ALERTS, WINDOW_ALERTS])
def test_subscribe_pattern_without_sites_matches_only_channel_topics(spark, channel):
    pattern = KafkaFeed(spark, channel, Broker("broker.invalid:9092"))._source_options(
        None
    )["subscribePattern"]
    topics = [
        topic
        for candidate in (SENSORS, READING_ALERTS, WINDOW_ALERTS)
        for topic in candidate.topics(["a_alerts"])
    ]
    assert [
        topic for topic in topics if re.fullmatch(pattern, topic)
    ] == channel.topics(["a_alerts"])

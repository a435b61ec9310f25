"""Fixtures for the corpus tests."""

import pytest

from dewline.streaming.lifecycle import stream_setting


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span several tasks, as large ones do."""
    with stream_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield

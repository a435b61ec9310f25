"""Skew tests: a duplicate group that dominates the corpus stays distributed across tasks, even without broadcast joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from dewline.llm import anchors
from dewline.llm.near_duplicates import find_near_duplicate_groups
from dewline.llm.warc import read_warc, resolve_revisits, write_warc
from dewline.scaling.joins import Lookup
from dewline.streaming.lifecycle import stream_setting
from tests.llm.corpora import collect_by_id, make_documents

NUM_COPIES = 1_500


@pytest.fixture(autouse=True)
def shuffled_joins(spark, monkeypatch, unmerged_partitions):
    """Force a shuffle join for every lookup, with a target of 20 rows per task."""
    monkeypatch.setattr(Lookup.__init__, "__defaults__", (-1,))
    monkeypatch.setattr(Lookup.join, "__defaults__", ("inner", 20))
    with stream_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def docs(spark):
    return make_documents(
        spark,
        {
            n: "page not found" if n < NUM_COPIES else f"page {n}"
            for n in range(NUM_COPIES + 50)
        },
    )


def max_group_size(df, group_col):
    return (
        df.select(group_col.alias("place"))
        .groupBy("place")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_group_assignment_avoids_skew(docs):
    groups = find_near_duplicate_groups(docs)
    assert collect_by_id(groups.select("doc_id", "component_id")) == {
        n: (0 if n < NUM_COPIES else n,) for n in range(NUM_COPIES + 50)
    }
    assert max_group_size(groups, spark_partition_id()) < NUM_COPIES / 3


def test_exact_duplicate_detection_avoids_skew(docs):
    duplicate_ids = anchors._find_exact_duplicate_ids(docs)
    assert set(collect_by_id(duplicate_ids)) == set(range(1, NUM_COPIES))
    assert max_group_size(duplicate_ids, input_file_name()) < NUM_COPIES / 3


def test_revisit_resolution_avoids_skew(spark, docs, tmp_path):
    write_warc(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        str(tmp_path),
    )
    revisits = resolve_revisits(read_warc(spark, str(tmp_path))).filter(
        "record_type = 'revisit'"
    )
    assert collect_by_id(revisits.select("page_id", "refers_to")) == dict.fromkeys(
        range(NUM_COPIES - 1), (NUM_COPIES - 1,)
    )
    assert max_group_size(revisits, spark_partition_id()) < NUM_COPIES / 3

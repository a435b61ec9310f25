"""Test WARC round trips across split sizes. The corrupt archives are synthetic test data."""

import gzip
import random

import pyarrow as pa
import pytest

from dewline.llm.warc import read_warc, resolve_revisits, write_warc
from dewline.llm.warc_format import MemberScanner, gzip_member, sha1_base32
from tests.builders import make_df, utc_at
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import collect_by_id, with_extra_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_gzip_member(block, level=6):
    return gzip_member({"WARC-Type": "resource"}, block, level)


def read_blocks_by_split(archive, split_bytes):
    splits = (
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    )
    records = (
        record
        for split in splits
        for _, record in MemberScanner(pa.BufferReader(archive)).records(*split)
    )
    return [record and record.block for record in records]


@pytest.mark.parametrize("split_bytes", [1, 2, 61, 10_000])
def test_reads_each_record_once_regardless_of_split_boundaries(split_bytes):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        b"a\r\n\r\nWARC/1.1\r\n\r\n",
        gzip.compress(b"no record"),
        b"last",
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [997, 50_000])
def test_nested_archive_is_not_parsed_as_records(split_bytes):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3_000)) for _ in range(40))
    blocks = [
        b"first",
        nested_archive,
        make_gzip_member(b"small"),
        rng.randbytes(1_200_000 if split_bytes > 1000 else 9),
        b"last",
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [7_001, 1_000_000])
def test_reports_each_corrupt_record_once_and_continues(split_bytes):
    rng = random.Random(2)
    blocks = [rng.randbytes(10_000) for _ in range(20)]
    members = [make_gzip_member(block) for block in blocks]
    archive = b"".join(
        [*members[:9], members[9][:500], *members[10:19], members[19][:-3]]
    )
    assert read_blocks_by_split(archive, split_bytes) == [
        *blocks[:9],
        None,
        *blocks[10:19],
        None,
    ]


def test_round_trip_handles_edge_cases_and_long_page(spark, tmp_path):
    long_page = random.Random(3).randbytes(1_500_000).hex()
    rows = [
        (1, "u", "é"),
        (7, None, "é"),
        (-3, "u\r\nWARC-Type: x", "é"),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_page),
    ]
    pages = make_df(spark, [*rows, (1, "u", "é"), (None, "u", "lost")], PAGES_SCHEMA)
    output_dir = f"{tmp_path}/an archive 100%"
    files = write_warc(
        with_extra_columns(pages, "payload", "content", "response"),
        output_dir,
        file_bytes=1,
    )
    assert [row.records for row in files.collect()] == [1] * 6

    records = read_warc(spark, output_dir, split_bytes=400_000)
    responses = {7: "é".encode(), 5: b"", 6: long_page.encode()}
    assert_same_rows(
        records.filter("record_type = 'response'").select("payload"),
        zip(responses.values()),
    )
    resolved = resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    )
    assert collect_by_id(resolved) == {
        page_id: (
            len(responses[canonical_id]),
            sha1_base32(responses[canonical_id]),
            None if page_id == canonical_id else canonical_id,
        )
        for page_id, canonical_id in {1: 7, 7: 7, -3: 7, 4: 5, 5: 5, 6: 6}.items()
    }
    assert {row.url for row in records.select("url").collect()} == {
        "u",
        "about:blank",
        "u%0D%0AWARC-Type:%20x",
    }


def test_write_respects_min_revisit_size_and_is_deterministic(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    for name, df in (("one", pages), ("two", pages.repartition(3))):
        write_warc(
            df, f"{tmp_path}/{name}", least_revisit_bytes=3, captured_at=utc_at(0)
        )
    first_run, second_run = (
        {path.name: path.read_bytes() for path in (tmp_path / name).iterdir()}
        for name in ("one", "two")
    )
    assert first_run == second_run and all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in first_run.values()
    )
    revisits = resolve_revisits(read_warc(spark, f"{tmp_path}/one")).filter(
        "record_type = 'revisit'"
    )
    assert collect_rows(revisits.select("page_id", "refers_to")) == [(3, 4)]
    with pytest.raises(FileExistsError):
        write_warc(pages, f"{tmp_path}/one")


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).count() == 0
    assert resolve_revisits(read_warc(spark, str(tmp_path))).count() == 0


def test_duplicate_unidentified_and_missing_responses_give_one_row_per_record(
    spark, tmp_path
):
    response = gzip_member(
        {"WARC-Type": "response", "WARC-Record-ID": "<a>"}, b"one", 6
    )
    response_without_id = gzip_member({"WARC-Type": "response"}, b"other", 6)
    revisits = [
        gzip_member({"WARC-Type": "revisit", "WARC-Refers-To": record_id}, b"", 6)
        for record_id in ("<a>", "<b>")
    ]
    (tmp_path / "merged.warc.gz").write_bytes(
        b"".join([response, response, response_without_id, *revisits])
    )
    resolved = resolve_revisits(read_warc(spark, str(tmp_path)))
    responses = [
        ("response", size, index * len(response))
        for index, size in enumerate((3, 3, 5))
    ]
    expected = [*responses, ("revisit", 3, 0), ("revisit", None, None)]
    assert_same_rows(
        resolved.select("record_type", "payload_bytes", "response_offset"), expected
    )

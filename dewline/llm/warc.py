"""Write pages to deduplicated WARC archives, and read archives of any size in parallel byte-range splits.

Tasks open files directly through ``pyarrow.fs``, so the folder must be on a file system that Arrow supports
and every executor can access: a shared mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dewline.llm.frames import limit_arrow_batch_size, deduplicate_by_id, stored
from dewline.llm.warc_format import MemberScanner, Record, gzip_member, sha1_base32
from dewline.scaling.joins import join_lookup
from dewline.sources.locations import StoragePath

PAGE_ID_HEADER = "Dewline-Page-ID"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1_000_000_000,
    compression_level: int = 3,
) -> DataFrame:
    """Eagerly write one record per page, and return the ``path``, ``bytes`` and ``records`` of each file.

    The payload is the UTF-8 encoded ``html``. Identical payloads of at least ``least_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` becomes a response record and the rest become revisits of it.
    ``folder`` must be new or empty. Each file is committed atomically, and task retries are idempotent.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; spaces and control characters
    in URLs are percent-encoded. Pages are never split across records. Rows with a null id are dropped; rows that
    share an id are deduplicated, keeping the greatest URL and html. Other columns are ignored. Empty input
    produces no files.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    target = StoragePath(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    folder = target.qualified()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    url = coalesce(col("url").cast("string"), lit("about:blank")).alias("url")
    unique_pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), url, payload), "page_id"
    )
    hashed = unique_pages.withColumn("content", unhex(sha2("payload", 256)))
    by_content = hashed.where(length("payload") >= least_revisit_bytes).groupBy(
        "content"
    )
    responses = by_content.agg(
        F.max(struct("page_id", "url")).alias("response"), count("*").alias("pages")
    )
    joined = join_lookup(
        hashed, responses.where("pages > 1").drop("pages"), ["content"], "left"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(page, warc_date, compression_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            file_name = (
                f"part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            )
            yield _write_file(
                folder, file_name, chain([first_member], members), file_bytes
            )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_pages = joined.repartition(num_partitions, "page_id").sortWithinPartitions(
        "page_id"
    )
    return stored(
        sorted_pages.mapInArrow(
            write_partition, "path string, bytes long, records long"
        ),
        "warc-files",
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 64 * 1024 * 1024
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under a folder. Each record must be a separate gzip member.

    Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic number, validates
    each candidate by decoding it, and reads the records that start in the split. Returns ``path``, ``offset``,
    ``record_type``, ``record_id``, ``url``, ``refers_to``, all ``headers`` keyed by lowercase name, the stored
    ``payload`` and its ``payload_digest``. Each corrupt byte range produces one row of type ``damaged``.
    A folder without archives produces no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(folder)
    )
    start_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(split_bytes))
    ).alias("start")
    splits = listing.where("length > 0").select("path", start_offsets)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from _read_split(
                    split["path"], split["start"], split["start"] + split_bytes
                )

    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // max(split_bytes, _BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from :func:`read_warc`, with the size and digest of its full payload.

    ``response_path`` and ``response_offset`` locate the payload. For a revisit, ``refers_to`` is the ``page_id``
    of its response; both columns are null for third-party archives. A revisit with no matching response gets
    nulls, and one with several matches resolves to the first by path and offset.
    """
    is_revisit = col("record_type") == "revisit"
    page_id = col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    join_key = (
        when(is_revisit, col("refers_to")).otherwise(col("record_id")).alias("holder")
    )
    response = struct(
        col("path").alias("response_path"),
        col("offset").alias("response_offset"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        page_id.alias("refers_to"),
    ).alias("response")
    captures = records.where(col("record_type").isin("response", "revisit"))
    summaries = stored(
        captures.select(page_id, "url", "record_type", join_key, response),
        "warc-summaries",
    )
    revisits = summaries.where(is_revisit).drop("response")
    responses = summaries.where(~is_revisit)
    referenced_responses = responses.join(
        revisits.select("holder").distinct(), "holder"
    )
    response_lookup = referenced_responses.groupBy("holder").agg(
        F.min("response").alias("response")
    )
    resolved = responses.unionByName(
        join_lookup(revisits, response_lookup, ["holder"], "left")
    )
    flattened = resolved.select("page_id", "url", "record_type", "response.*")
    return flattened.withColumn("refers_to", when(is_revisit, col("refers_to")))


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    local_match = re.fullmatch("file:(?://)?(/.*)", path)
    return (
        (LocalFileSystem(), local_match[1])
        if local_match
        else FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(path, ":/@")))
    )


def _record_id(page_id: int, warc_date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {warc_date} {digest}').urn}>"


def _target_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _encode_page_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    response = page["response"] or page
    is_revisit = response["page_id"] != page["page_id"]
    digest = f"sha1:{sha1_base32(payload)}"
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], warc_date, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: str(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if not is_revisit:
        return gzip_member(warc_headers, http_headers + payload, compression_level)
    warc_headers |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(response["page_id"], warc_date, digest),
        "WARC-Refers-To-Target-URI": _target_uri(response["url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return gzip_member(warc_headers, http_headers, compression_level)


def _write_file(
    folder: str, file_name: str, members: Iterator[bytes], file_bytes: int
) -> pa.RecordBatch:
    """Write gzip members to a temporary file until it reaches ``file_bytes``, then commit it by renaming."""
    fs, root = _resolve_file_system(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    bytes_written = 0
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            bytes_written, record_count = bytes_written + len(member), record_count + 1
            if bytes_written >= file_bytes:
                break
    fs.move(temp_path, f"{root}/{file_name}")
    return pa.record_batch(
        {
            "path": [f"{folder}/{file_name}"],
            "bytes": [bytes_written],
            "records": [record_count],
        }
    )


def _read_split(path: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    fs, fs_path = _resolve_file_system(path)
    rows, batch_bytes = [], 0
    with fs.open_input_file(fs_path) as file:
        for offset, record in MemberScanner(file).records(start, min(end, file.size())):
            rows.append({"path": path, "offset": offset, **_record_fields(record)})
            batch_bytes += 1024 + (len(record.block) if record else 0)
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_fields(record: Record | None) -> dict:
    if record is None:
        return {"record_type": "damaged"}
    payload = record.payload
    return {
        "record_type": record.headers["warc-type"],
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "headers": record.headers,
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }

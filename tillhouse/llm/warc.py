"""Write pages to web archives (WARC 1.1, ISO 28500), and read archives in parallel byte ranges.

Tasks open files directly through Arrow's file systems: local or shared mounts, HDFS, S3 and GCS.
Each task keeps only one record and one bounded batch in memory, regardless of file size.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha1,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.warc_members import (
    Record,
    members_in_range,
    pack_record,
    split_headers,
    parse_long,
)
from tillhouse.operators.joins import BROADCAST_BYTES, materialize_for_join
from tillhouse.storage.files import Folder, open_storage

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "content_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_ID_PREFIX = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 3,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Write one WARC record per row and return a manifest of each ``file``'s ``records`` count.

    ``output_dir`` must be new or empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest id is stored as a response, and the others as revisits
    that refer to it. A null payload is written as empty, a null URL is omitted, and a null id is
    replaced with a random one. Duplicate rows produce duplicate records. Payloads are not
    truncated, other columns are ignored, and empty input produces no archive.

    Writes are idempotent under retried or speculative tasks: each task writes one hidden temporary
    file and renames it when complete. Payloads are shuffled only if the table of duplicate digests
    is too large to broadcast.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    if target.names("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    payload, page_id = col("payload"), col("id")
    captures = pages.select(
        col(id_column).alias("id"),
        make_valid_utf8(url_column).alias("url"),
        coalesce(col(payload_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumns({"digest": sha1(payload), "length": F.length(payload)})
    duplicate_digests = (
        captures.where(col("length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_id).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~page_id.eqNullSafe(col("original")), col("original"))
    records = captures.join(
        materialize_for_join(duplicate_digests, broadcast_bytes), "digest", "left"
    ).select(
        page_id.cast("string"),
        refers_to.cast("string").alias("refers_to"),
        "url",
        "digest",
        "length",
        when(refers_to.isNull(), payload).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            pack_record(*_build_record(row, date), compression_level) for row in rows
        )
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        if first := next(members, None):
            num_records = _write_archive(output_uri, filename, chain([first], members))
            yield pa.record_batch(
                {"file": [f"{output_uri}/{filename}"], "records": [num_records]}
            )

    manifest_path = f"{output_uri}/_manifest/files"
    schema = "file string, records long"
    records.mapInArrow(write_partition, schema).write.parquet(manifest_path)
    return spark.read.schema(schema).parquet(manifest_path)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 64 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at or under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Files are divided into splits of ``split_bytes``, and each record is read by the task for the
    split it starts in. ``payload`` is the raw body without HTTP headers. Its size and SHA-1 are
    computed, except for revisits, which have no payload and report the original's values. Each
    corrupt byte range becomes one row of type ``damaged``, and reading resumes at the next record.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup="true")
        .load(path)
        .where(col("length") > 0)
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select("path", "length", explode(split_offsets).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for row in _read_range(**split, end=split["start"] + split_bytes):
                rows.append(row)
                buffered_bytes += len(row.get("payload") or b"") + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    total_bytes = files.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // max(split_bytes, 1 << 20)
    )
    return splits.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _build_record(row: Mapping, date: str) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a response or revisit record."""
    headers = {
        "WARC-Type": "response" if row["refers_to"] is None else "revisit",
        "WARC-Record-ID": _record_uri(row["id"]),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if row["url"] is not None:
        headers["WARC-Target-URI"] = re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["url"]
        )
    if row["refers_to"] is not None:
        headers["WARC-Refers-To"] = _record_uri(row["refers_to"])
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Truncated"] = "length"
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['length']}\r\n\r\n"
    )
    return headers, http_headers.encode() + (row["payload"] or b"")


def _record_uri(page_id: str | None) -> str:
    return (
        f"<{uuid.uuid4().urn}>"
        if page_id is None
        else f"<{_ID_PREFIX}{quote(page_id)}>"
    )


def _parse_record_id(uri: str | None) -> str | None:
    """Return the page id encoded in ``uri``, or another writer's URI without angle brackets."""
    stripped = uri and uri.strip("<>")
    return (
        unquote(stripped[len(_ID_PREFIX) :])
        if stripped and stripped.startswith(_ID_PREFIX)
        else stripped
    )


def _write_archive(output_uri: str, filename: str, members: Iterator[bytes]) -> int:
    fs, output_dir = open_storage(output_uri)
    fs.create_dir(output_dir)
    temp_path = f"{output_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in members:
            file.write(member)
            num_records += 1
    fs.move(temp_path, f"{output_dir}/{filename}")
    return num_records


def _read_range(path: str, length: int, start: int, end: int) -> Iterator[dict]:
    fs, file_path = open_storage(path)
    with io.BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES) as file:
        for member in members_in_range(file, length, start, min(end, length)):
            size = member.end - member.start
            location = {"file": path, "offset": member.start, "stored_bytes": size}
            if not member.records:
                yield {**location, "record_type": "damaged"}
            for record in member.records:
                yield {**location, **_record_to_row(record)}


def _record_to_row(record: Record) -> dict:
    headers, payload = record.headers, record.block
    payload_headers = {"content-type": headers.get("content-type")}
    if headers.get("content-type", "").startswith("application/http"):
        payload_headers, body_offset = split_headers(payload) or ({}, 0)
        payload = payload[body_offset:]
    if headers["warc-type"] == "revisit":
        size = parse_long(payload_headers.get("content-length"))
        digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
        payload = None
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": headers["warc-type"],
        "record_id": _parse_record_id(headers.get("warc-record-id")),
        "refers_to": _parse_record_id(headers.get("warc-refers-to")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": payload_headers.get("content-type"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_sha1_digest(value: str) -> str | None:
    """Normalise a SHA-1 digest header to hex. Writers use either base32 or hex."""
    if re.fullmatch("(?ai)sha1:[a-z2-7]{32}", value):
        return base64.b32decode(value[5:].upper()).hex()
    return value[5:].lower() if re.fullmatch("(?ai)sha1:[0-9a-f]{40}", value) else None

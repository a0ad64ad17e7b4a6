"""Indexed WARC 1.1 archives that support random access without a full scan.

Each record is a separate gzip member, and the writer indexes its file, offset, length, URL and
digest. A reader selects rows from the index, sorts them by position, and fetches nearby records
with a single range read. Paths must be accessible to both Spark and PyArrow.
"""

import base64
import hashlib
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    isnull,
    length,
    lit,
    nvl,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.chunks import map_partitions
from tillwatch.llm.documents import digest, sanitize_utf8
from tillwatch.operators.skew import build_hot_key_predicate, salted_join
from tillwatch.sources import storage
from tillwatch.sources.tables import materialize

_IDENTITY_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_IDENTITY_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema(
    [*_IDENTITY_FIELDS, ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_POSITION_COLUMNS = ("file", "offset")
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORDS_PER_FILE = 100_000
_BYTES_PER_READER = 64 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    compression: int = 4,
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`), plus an index, to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets
    the response record and the others get revisit records. A null html becomes an empty payload,
    a null or empty URL becomes "about:blank", null ids sort last, and duplicate rows produce
    duplicate records of the same type. Other columns are ignored. Empty input gives an empty index.

    Each file is renamed to its content digest only once complete, and belongs to the archive only
    if the index references it. Task retries therefore do not duplicate records.
    """
    spark = pages.sparkSession
    if storage.exists(spark, f"{path}/index"):
        raise FileExistsError(f"There is an archive in {path} already.")
    payload = nvl("html", lit("")).cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        sanitize_utf8("url"),
        payload.alias("payload"),
        digest(payload).alias("content"),
    )
    digests_df = materialize(
        hashed_df.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    is_hot_key = build_hot_key_predicate(digests_df, ["content"])
    original_id = when(~equal_null("page_id", "refers_to"), col("refers_to"))
    records_df = salted_join(
        hashed_df, _find_original_pages(digests_df), ["content"], "left", is_hot_key
    ).select(
        "page_id", "url", "payload", original_id.alias("refers_to"), "refers_to_url"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    storage.make_dir(spark, f"{path}/records")
    folder = storage.qualify_path(spark, f"{path}/records")
    write_partition = partial(_write_files, folder, date, file_bytes, compression)
    map_partitions(
        write_partition, records_df, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive index (one row per record), used to filter records before fetching them."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    selected_df: DataFrame, path: str, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read the record at the `file`, `offset` and `length` of each selected index row.

    Records at most `max_gap` bytes apart share a range read of up to `max_read` bytes; a larger
    record is read on its own. All columns are parsed from the record, and a corrupt record fails
    the job. A revisit has a null `payload` but carries the original payload's size and digest.
    """
    spark = selected_df.sparkSession
    folder = storage.qualify_path(spark, f"{path}/records")
    ranges_df = materialize(selected_df.select(*_POSITION_COLUMNS, "length"))
    # By default Spark would size tasks by the small index rows, not the bytes they reference.
    total_bytes = ranges_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_READER
    )
    sorted_df = ranges_df.repartitionByRange(
        num_partitions, *_POSITION_COLUMNS
    ).sortWithinPartitions(*_POSITION_COLUMNS)
    read_partition = partial(_read_ranges, folder, max_gap, max_read)
    return map_partitions(read_partition, sorted_df, from_arrow_schema(RECORD_SCHEMA))


def resolve_responses(selected_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the index rows of the responses that store the selected records' payloads."""
    lookup_df = selected_df.select(
        "payload_digest", nvl("refers_to", "page_id").alias("page_id")
    )
    join_key = struct("payload_digest", "page_id").alias("key")
    responses_df = index_df.where(col("record_type") == "response").select(
        "*", join_key
    )
    return responses_df.join(
        lookup_df.select(join_key).distinct(), "key", "left_semi"
    ).drop("key")


def coalesce_ranges(
    byte_ranges: Iterable[dict], max_gap: int, max_read: int
) -> Iterator[list[dict]]:
    """Group byte ranges, already sorted by `file` and `offset`, so each group takes one read."""
    group = []
    for byte_range in byte_ranges:
        if group and (
            byte_range["file"] != group[0]["file"]
            or byte_range["offset"] - group[-1]["offset"] - group[-1]["length"]
            > max_gap
            or byte_range["offset"] + byte_range["length"] - group[0]["offset"]
            > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def _find_original_pages(digests_df: DataFrame) -> DataFrame:
    """Return the smallest page id (nulls last) and its URL for each duplicated payload."""
    first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
    duplicates_df = (
        digests_df.groupBy("content")
        .agg(first_page, count("*").alias("n"))
        .where("n > 1")
    )
    originals_df = duplicates_df.select("content", "first.page_id", "first.url")
    return materialize(originals_df.toDF("content", "refers_to", "refers_to_url"))


def _write_files(
    folder: str,
    date: str,
    file_bytes: int,
    compression: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    pages = _rows(chunks)
    for first_page in pages:
        temp_path, content_hash, entries = (
            posixpath.join(root, f".{uuid.uuid4().hex}"),
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for page in chain([first_page], pages):
                entry, record = _format_record(page, date)
                gzip_member = zlib.compress(record, compression, _GZIP_WBITS)
                entries.append(
                    entry | {"offset": stream.tell(), "length": len(gzip_member)}
                )
                stream.write(gzip_member)
                content_hash.update(gzip_member)
                if stream.tell() >= file_bytes or len(entries) >= _RECORDS_PER_FILE:
                    break
        filename = f"{content_hash.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, posixpath.join(root, filename))
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": filename} for entry in entries], INDEX_SCHEMA
        )


def _read_ranges(
    folder: str, max_gap: int, max_read: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for group in coalesce_ranges(_rows(chunks), max_gap, max_read):
        start = group[0]["offset"]
        end = group[-1]["offset"] + group[-1]["length"]
        with fs.open_input_file(posixpath.join(root, group[0]["file"])) as file:
            data = memoryview(file.read_at(end - start, start))
        records, batch_bytes = [], 0
        for byte_range in group:
            record = zlib.decompress(
                data[byte_range["offset"] - start :][: byte_range["length"]],
                _GZIP_WBITS,
            )
            records.append(_parse_record(record))
            batch_bytes += len(record)
            if batch_bytes >= max_read or byte_range is group[-1]:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, batch_bytes = [], 0


def _format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and its serialized WARC record."""
    payload = page["payload"]
    original_id = page["refers_to"]
    url = _encode_uri(page["url"])
    payload_digest = _sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original_id, payload_digest),
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    return (
        _parse_identity(fields),
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
    )


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    identity = _parse_identity(fields)
    if identity["record_type"] == "revisit":
        return identity | {"payload_bytes": int(http_headers["Content-Length"])}
    if _sha1(payload) != identity["payload_digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    return identity | {"payload_bytes": len(payload), "payload": payload}


def _parse_identity(fields: dict) -> dict:
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To", "")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict, bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:x-page:{payload_digest}:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    raw_id = record_id.removesuffix(">").rpartition(":")[2]
    return int(raw_id) if raw_id else None


def _encode_uri(url: str | None) -> str:
    """Percent-encode the URL where needed, so it cannot inject a line break into a header."""
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop URI. Only the S3 scheme differs."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))

"""Write pages to WARC 1.1 archives with payload deduplication, and read them back.

A collection is a directory of `.warc.gz` files with one gzip member per record, plus a `manifest`
table that lists them. Each task attempt streams to uniquely named files, and Spark commits the
manifest, so orphaned files from a lost executor are never listed or read.
Archives from other crawlers have no manifest and are read by path.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkready.llm.batches import SLICE_BYTES, Batches, map_batches, slice_batches
from linkready.llm.text import select_exact_columns, to_valid_utf8
from linkready.scaling.joins import size_aware_join
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize
from linkready.scaling.workers import resolve_file_system
from linkready.sources.folders import Folder
from linkready.sources.tables import store

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 128 * 1024 * 1024
UNKNOWN_URL = "about:blank"
RECORD_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, page_id long, "
    "url string, date string, refers_to_record string, declared_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\s]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;.*)?\r?\n")
_RECORD_END = b"\r\n\r\n"
_GZIP = 31
_COMPRESSION_LEVEL = 1
_READ_BYTES = 32 * 1024


def write_warc(
    pages: DataFrame,
    path: str,
    fetched_at: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of `pages` to a new collection, and return its manifest.

    `pages` has an integer `page_id`, `url` and `html`, and `fetched_at` may name a timestamp
    column; other columns are ignored. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the largest id becomes a response record and the others become
    revisit records. Duplicate rows each get a record, and rows that tie for the largest id or have
    a null id are responses. Null HTML is written as an empty payload, a null URL as `UNKNOWN_URL`
    and a null timestamp as the Unix epoch. Spaces and control characters in URLs are percent-encoded.
    Pages are never split or truncated, so memory use is proportional to page size.
    """
    collection_uri = Folder(pages.sparkSession, path).uri
    input_df = select_exact_columns(
        pages, "page_id", "url", "html", *filter(None, [fetched_at])
    )
    fetch_time = (
        input_df[-1].cast("timestamp") if fetched_at else F.lit(None).cast("timestamp")
    )
    epoch_seconds = F.coalesce(F.unix_seconds(fetch_time), F.lit(0))
    fetch_time_utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    captures = input_df.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(to_valid_utf8("url"), F.lit("")), F.lit(UNKNOWN_URL)),
        F.regexp_replace(fetch_time_utc.cast("string"), " (.*)", "T$1Z"),
        to_valid_utf8("html").cast("binary"),
    ).toDF("page_id", "url", "date", "payload")
    # Key rows that are ineligible for deduplication by id and URL to avoid join skew.
    dedup_condition = f"length(payload) >= {min_revisit_bytes} AND page_id IS NOT NULL"
    captures = captures.selectExpr(
        "*",
        f"IF({dedup_condition}, sha2(payload, 256), string(xxhash64(page_id, url))) AS content",
    )
    originals = (
        captures.where(dedup_condition)
        .groupBy("content")
        .agg(
            F.expr("max(struct(page_id, url, date)) AS original"),
            F.expr("count(*) AS n"),
        )
        .where("n > 1")
        .drop("n")
    )
    captures = size_aware_join(
        captures, materialize(originals, "warc-originals"), ["content"]
    )

    def write_archives(batches: Batches) -> Batches:
        fs, root = resolve_file_system(collection_uri)
        fs.create_dir(root)
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        members = (
            zlib.compress(format_record(**row), _COMPRESSION_LEVEL, _GZIP)
            for row in rows
        )
        for first_member in members:
            name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            with fs.open_output_stream(f"{root}/{name}", None, SLICE_BYTES) as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                dict(archive=[name], n_records=[n_records], n_bytes=[n_bytes])
            )

    manifest_schema = "archive string, n_records long, n_bytes long"
    manifest = map_batches(
        captures.drop("content"), write_archives, [], manifest_schema
    )
    return store(manifest, f"{collection_uri}/manifest")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of a collection using `RECORD_SCHEMA`. Revisit records have a null payload.

    `offset` and `length` locate a record's gzip member in its archive. A corrupt or truncated
    archive raises an error.
    """
    collection_uri = Folder(spark, path).uri
    return _read_archives(
        spark.read.parquet(f"{collection_uri}/manifest"), f"{collection_uri}/"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read any crawler's `.warc` and `.warc.gz` files from a directory or glob, like `read_warc`.

    `archive` is the file's full URI. Compressed files must follow the convention of one gzip member
    per record. Records of all types are returned, with nulls for missing fields.
    """
    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(str(path), "binaryFile")
    return _read_archives(files.selectExpr("path AS archive", "length AS n_bytes"), "")


def _read_archives(archives: DataFrame, base_uri: str) -> DataFrame:
    """Stream each `archive` under `base_uri` in one task, validating its size against `n_bytes`."""
    n_archives, n_bytes = archives.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_tasks = min(
        max(get_task_count(archives.sparkSession), n_bytes // ARCHIVE_BYTES),
        n_archives or 1,
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archives(batches: Batches) -> Batches:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            name = entry["archive"]
            records = []
            buffered_bytes = 0
            offset = 0
            fs, path = resolve_file_system(base_uri + name)
            iter_records = (
                _iter_gzip_members
                if name.endswith(".gz")
                else _iter_uncompressed_records
            )
            with fs.open_input_stream(path, None, SLICE_BYTES) as stream:
                for length, record in iter_records(stream):
                    location = {"archive": name, "offset": offset, "length": length}
                    records.append(location | parse_record(record))
                    offset, buffered_bytes = offset + length, buffered_bytes + len(
                        record
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            if offset != entry["n_bytes"]:
                raise OSError(f"{name} ends after {offset} of {entry['n_bytes']} bytes")
            yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(archives.repartition(n_tasks), read_archives, [], RECORD_SCHEMA)


def format_record(
    page_id: int | None, url: str, date: str, payload: bytes, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit record if `original` is another page's capture."""
    digest = hashlib.sha1(payload).digest()
    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(digest, page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _RECORD_END


def parse_record(record: bytes) -> dict:
    """Parse one record into a dict keyed by `RECORD_SCHEMA` field names.

    Only response and resource records have a payload. For HTTP messages, the payload is the body.
    """
    header, _, rest = record.partition(_RECORD_END)
    fields = _fields(header)
    block_length = _block_length(header, fields)
    if rest[block_length:] != _RECORD_END:
        raise ValueError(f"not a whole WARC record: {header[:200]!r}")
    payload = (
        rest[:block_length]
        if fields.get("warc-type") in ("response", "resource")
        else None
    )
    if payload and fields.get("content-type", "").lower().startswith(
        "application/http"
    ):
        payload = _extract_http_body(payload)
    url = fields.get("warc-target-uri")
    if url and header.startswith(b"WARC/1.0"):
        # The WARC 1.0 grammar wraps URIs in angle brackets, and some crawlers follow it.
        url = re.sub(r"\A<(.*)>\Z", r"\1", url)
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": (
            int(fields["warc-page-id"])
            if _is_integer(fields.get("warc-page-id"))
            else None
        ),
        "url": url,
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    matches = _HEADER_FIELD_PATTERN.findall(
        header.decode(errors="replace").replace("\r\n", "\n")
    )
    return {
        name.lower(): value.replace("\n", "").strip(" \t") for name, value in matches
    }


def _is_integer(value: str | None) -> bool:
    return bool(value) and value.removeprefix("-").isdecimal()


def _block_length(header: bytes, fields: dict[str, str]) -> int:
    if not (
        header.startswith(b"WARC/") and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the start of a WARC record: {header[:200]!r}")
    return int(fields["content-length"])


def _extract_http_body(message: bytes) -> bytes:
    """Return the HTTP body, decoding chunked transfer encoding.

    A body that is declared as chunked but has no chunk framing is returned unchanged.
    """
    header, body, *_ = *_HEADER_END_PATTERN.split(message, maxsplit=1), b""
    if "chunked" not in _fields(header).get("transfer-encoding", "").lower():
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = size_match.end() + min(int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if chunks else body


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{first_line}\r\n{''.join(lines)}\r\n".encode()


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _derive_record_id(digest: bytes, page_id: int | None, url: str, date: str) -> str:
    """Derive a deterministic id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {digest.hex()} {url}').urn}>"


def _iter_uncompressed_records(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the length and content of each record in an uncompressed archive."""
    reader = io.BufferedReader(stream)
    while header := reader.readline(_READ_BYTES):
        while (
            header.startswith(b"WARC/")
            and not header.endswith(_RECORD_END)
            and reader.peek(1)
        ):
            header += reader.readline()
        record = header + reader.read(
            _block_length(header, _fields(header)) + len(_RECORD_END)
        )
        yield len(record), record


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each complete gzip member."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    length = 0
    unused = b""
    while data := unused or stream.read(_READ_BYTES):
        parts.append(decompressor.decompress(data))
        unused = decompressor.unused_data
        length += len(data) - len(unused)
        if decompressor.eof:
            yield length, b"".join(parts)
            decompressor = zlib.decompressobj(_GZIP)
            parts = []
            length = 0

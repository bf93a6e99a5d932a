"""Write WARC 1.1 archives with one gzip member per record, and read large files in splits."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trialsync.llm.task_files import create_file, new_file_name, open_file
from trialsync.llm.texts import slice_by_bytes, sanitize_utf8
from trialsync.operators.joins import join_lookup
from trialsync.session import get_shuffle_partitions
from trialsync.storage.drafts import Draft
from trialsync.storage.folder import Folder
from trialsync.storage.workspace import stage

_MANIFEST_SCHEMA = "name string, length long"
_STAGED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "content": pa.binary(),
        "payload_bytes": pa.int64(),
        "digest": pa.string(),
        "draft": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a deflate stored (uncompressed) block; longer data is split by block headers.
_STORED_BLOCK_BYTES = 65_535
_SPLITS_PER_CORE = 4
_MIN_SPLIT_BYTES = 256 << 10
_MAX_SPLIT_BYTES = 128 << 20
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return its manifest.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the lowest id is a
    response record, and the others are revisit records that refer to it and omit the payload.

    Payloads are never shuffled. The pages are read once, and each task compresses its partition
    into a staging file. Duplicates are then identified by digest, and each staging file is copied
    with its duplicates replaced by revisit records.

    Every row becomes a record regardless of size, and rows tied for the lowest id are all
    responses. A null ``html`` is an empty payload, a null ``url`` is ``about:blank``, and null ids
    sort last. Spaces and control characters in a URL are percent-encoded. Other columns are
    ignored, and empty input produces no archives. See :func:`read_archive_manifest` for the result.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder).require_new()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Draft(spark, f"{output_dir}/manifest") as staging_dir:
        write_staging = partial(_write_staging_archive, staging_dir.uri(), date)
        staged = stage(
            pages.mapInArrow(write_staging, from_arrow_schema(_STAGED_SCHEMA))
        )
        records = _with_originals(staged, revisit_min_bytes)
        partitioned = records.repartition(get_shuffle_partitions(spark), "draft")
        write_final = partial(_write_archives, staging_dir.uri(), output_dir, date)
        manifest = partitioned.sortWithinPartitions("draft", "offset").mapInArrow(
            write_final, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{output_dir}/manifest")
    return read_archive_manifest(spark, output_dir)


def _with_originals(staged: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page a revisit refers to, or null for other records."""
    originals = (
        staged.where(F.col("payload_bytes") >= revisit_min_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("copies"),
            F.min(
                F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
            ).alias("first"),
        )
        .where("copies > 1")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    records = join_lookup(staged, originals, ["content"])
    return records.select(*staged.drop("content").columns, original.alias("original"))


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file :func:`write_warc` committed to a folder."""
    uri = Folder(spark, folder).uri()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
    return manifest.select(F.concat(F.lit(f"{uri}/"), "name").alias("path"), "length")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file matching a glob pattern, from any writer."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("path", "length")


def read_warc(archives: DataFrame, *, split_bytes: int | None = None) -> DataFrame:
    """Read every record of the files listed by ``path`` and ``length``, one split per task.

    A task scans its split for the gzip magic bytes, takes the first candidate that decodes as a
    record, and reads all records that start inside the split. Each record is therefore read exactly
    once, regardless of split boundaries. A corrupt record fails the job instead of being skipped.
    By default, splits are sized to give each core several, up to 128 MB each.

    Returns ``path``, ``offset``, ``record_type``, ``url``, ``headers`` (with lowercase names) and
    ``payload`` (without HTTP headers), with ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1), which for a revisit describe the omitted payload. ``page_id`` and ``refers_to`` are
    null for records written by other tools.
    """
    if split_bytes is None:
        n_tasks = (
            _SPLITS_PER_CORE * archives.sparkSession.sparkContext.defaultParallelism
        )
        bytes_per_task = (archives.agg(F.sum("length")).first()[0] or 0) // n_tasks
        split_bytes = min(max(bytes_per_task, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.where("length > 0").select(
        "path", F.explode(starts).alias("start")
    )
    read = partial(_read_splits, split_bytes)
    return splits.repartition(splits.count() or 1).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_staging_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each page as a response record and yield its metadata, without the payload."""
    name, offset = new_file_name(".warc.gz"), 0
    with create_file(f"{folder}/{name}") as file:
        for pages in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["payload"])
        ):
            staged_pages = pages.to_pylist()
            for page in staged_pages:
                payload = page.pop("payload")
                page |= {"payload_bytes": len(payload), "digest": _digest(payload)}
                length = file.write(_build_compressed_record(page, date, payload))
                page |= {"draft": name, "offset": offset, "length": length}
                offset += length
            yield pa.RecordBatch.from_pylist(staged_pages, _STAGED_SCHEMA)


def _write_archives(
    drafts: str, folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy the gzip members of each staging file, replacing duplicates with revisit records."""
    records = (record for batch in batches for record in batch.to_pylist())
    for staging_name, pages in groupby(records, itemgetter("draft")):
        name, length = new_file_name(".warc.gz"), 0
        source = io.BufferedReader(open_file(f"{drafts}/{staging_name}"), _READ_BYTES)
        with source, create_file(f"{folder}/{name}") as file:
            for page in pages:
                member = source.read(page["length"])
                length += file.write(
                    _build_compressed_record(page, date) if page["original"] else member
                )
        yield pa.record_batch({"name": [name], "length": [length]})


def _build_compressed_record(page: dict, date: str, payload: bytes = b"") -> bytes:
    page_id, url, digest, original = map(
        page.get, ("page_id", "url", "digest", "original")
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(**original, digest=digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    record = _format_headers("WARC/1.1", headers) + block + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP_FORMAT)


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class _GzipMember(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader:
    """A buffered reader for an open archive."""

    def __init__(self, path: str, file: pa.NativeFile):
        self._path = path
        self._file = file
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[_GzipMember]:
        """Yield the records that start in a byte range."""
        end = min(end, self._size)
        position = self._first_member(start, end) if start else 0
        while position < end and (member := self._decode(position)):
            yield member
            position = member.end
        # The next split must find its first record here, or records would be silently dropped.
        if not self._begins_run(position):
            raise ValueError(
                f"{self._path} is damaged at or soon after byte {position}"
            )

    def _first_member(self, start: int, end: int) -> int:
        for chunk_start in range(start, end, _READ_BYTES):
            data = self._read(
                chunk_start, min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, data):
                if self._begins_run(chunk_start + match.start()):
                    return chunk_start + match.start()
        return self._size

    def _begins_run(self, start: int) -> bool:
        """Return whether valid records continue far enough to rule out a match inside a payload."""
        position = start
        while position < self._size and position - start <= _STORED_BLOCK_BYTES:
            if (member := self._decode(position)) is None:
                return False
            position = member.end
        return True

    def _decode(self, start: int) -> _GzipMember | None:
        """Return the record at ``start``, or None if its checksum, version or length is invalid."""
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = start
        while not inflater.eof:
            data = self._read(position, _INFLATE_BYTES)
            position += len(data)
            try:
                content += inflater.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
        headers, body = _split_headers(bytes(content))
        if _parse_int(headers.get("content-length")) != len(body) - len(_BLANK_LINE):
            return None
        end = position - len(inflater.unused_data)
        return _GzipMember(start, end, headers, body[: -len(_BLANK_LINE)])

    def _read(self, start: int, size: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if start < self._buffer_start or min(start + size, self._size) > buffer_end:
            self._buffer = self._file.read_at(max(size, _READ_BYTES), start)
            self._buffer_start = start
        offset = start - self._buffer_start
        return self._buffer[offset : offset + size]


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, start = split["path"], split["start"]
        with open_file(path) as file:
            for member in _ArchiveReader(path, file).members(
                start, start + split_bytes
            ):
                rows.append(_record_row(path, member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_row(path: str, member: _GzipMember) -> dict:
    headers = member.headers
    http_headers = {}
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_headers(payload)
    if headers.get("warc-type") == "revisit":
        size = _parse_int(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), _digest(payload)
    return {
        "path": path,
        "offset": member.start,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("warc-page-id")),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "headers": headers,
        "payload": payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None

"""Write pages to WARC files, read WARC records, and assemble them into captures.

Each fetch produces several records: the request, the response (or a revisit, if the payload is
already archived) and metadata. They reference each other through ``WARC-Concurrent-To`` headers
and may be in different files, so captures are reassembled with joins.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floodgauge.llm.frames import (
    ceil_div,
    configure_text_session,
    stored,
    text_or_empty,
)
from floodgauge.llm.warc_records import (
    CAPTURE_TYPES,
    format_record,
    parse_records,
    payload_digest,
)
from floodgauge.operators.projection import explode_cases
from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import working_folder

_BLOCK_BYTES = 2**20
_MAX_CONCURRENT_RENAMES = 32
_RECORD_START = "\r\nWARC/"
# Matches file names that do not end in ".gz".
_NON_GZIP_GLOB = "{*[!z],*[!g]z,*[!.]gz,z,gz}"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, in addition to letters and digits.
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_PAYLOAD_COLUMNS = ("payload_bytes", "payload_digest", "payload")


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    file_mb: int = 128,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in the new directory ``path``.

    Each page becomes a request, a response and a metadata record containing its ``page-id``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id keeps
    the response and the others become revisits of it. File size is capped at about ``file_mb``.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. Null ids sort first, and ties are broken by a row hash.
    Duplicate rows are written again with the same record ids. Long pages are not truncated. Empty
    input produces a directory with no records. Other columns are ignored.
    """
    spark = configure_text_session(pages.sparkSession)
    fetches = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    fetches = fetches.withColumn(
        "fetch", md5(to_json(struct("page_id", "url", "content")))
    )
    originals = (
        fetches.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "fetch", "url")).alias("original"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
        .select("content", "original")
    )
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with working_folder(spark) as scratch_dir:
        # Spark's text writer preserves raw bytes and commits them safely on any file system.
        (
            fetches.join(stored(originals, scratch_dir), "content", "left")
            .drop("content")
            .mapInArrow(partial(_iter_archive_blocks, date), "block binary")
            .select(col("block").cast("string"))
            .write.option("maxRecordsPerFile", file_mb)
            .text(path, compression="none", lineSep="\0")
        )
    _rename_archive_files(Location(spark, path))


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped archives under ``path``, returning one row per record.

    The columns are ``archive``, ``record_no`` and the fields of ``warc_records.Record``. Payload
    size and digest are always computed, but the payload is null unless ``with_payloads`` is set.
    A missing record id is derived from the file path and record number. A corrupt archive raises
    an error.

    ``*.gz`` files are streamed record by record, so they can be any size. Other files are read
    whole, because Spark's input splits could fall inside a payload.
    """
    spark = configure_text_session(spark)
    # The text reader decompresses incrementally and preserves raw bytes on any file system.
    gzip_chunks = spark.read.text(
        path, lineSep=_RECORD_START, pathGlobFilter="*.gz", recursiveFileLookup=True
    ).select(col("_metadata.file_path").alias("path"), col("value").cast("binary"))
    whole_files = spark.read.load(
        path, "binaryFile", pathGlobFilter=_NON_GZIP_GLOB, recursiveFileLookup=True
    ).select("_metadata.file_path", "content")
    return gzip_chunks.union(whole_files).mapInArrow(
        partial(_parse_record_batches, with_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame, row_members: int = 1024) -> DataFrame:
    """Build one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Every response, revisit or resource record is the ``response`` of a capture. A request or
    metadata record is assigned to the capture it is linked to as concurrent, in either direction,
    or otherwise to the capture of a directly assigned record it is linked to. If several captures
    match, the smallest id is used. An unmatched record gets its own row with a null ``response``.
    Arrays are sorted by record id.

    ``part`` is 0 unless a capture has more than ``row_members`` request and metadata records. These
    are then hashed into parts of about that size, and only part 0 has the ``response``.

    Duplicate responses produce separate rows, but request and metadata records are deduplicated.
    Other record types are dropped, and empty input produces no rows. ``records`` is scanned several
    times, so materialize it first.
    """
    type_col = col("record_type")
    common_cols = ["record_id", "record_type", "target_uri", "date", "head"]
    responses = records.where(type_col.isin(*CAPTURE_TYPES)).select(
        col("record_id").alias("capture_id"),
        struct(*common_cols, "refers_to", "declared_digest", *_PAYLOAD_COLUMNS).alias(
            "response"
        ),
    )

    def collect_records(record_type: str) -> Column:
        member = when(type_col == record_type, struct(*common_cols, "payload"))
        return sort_array(collect_set(member))

    with working_folder(records.sparkSession) as scratch_dir:
        assignments = _salt_large_captures(
            _resolve_capture_ids(records, responses, scratch_dir),
            row_members,
            scratch_dir,
        )
        members = stored(
            records.where(type_col.isin("request", "metadata"))
            .join(assignments, "record_id", "left")
            .groupBy(coalesce("capture_id", "record_id").alias("capture_id"), "part")
            .agg(
                collect_records("request").alias("requests"),
                collect_records("metadata").alias("metadata"),
            )
        )
    has_response = col("part").eqNullSafe(0)
    defaults = {"part": lit(0), "requests": array(), "metadata": array()}
    return (
        responses.join(members.where(has_response), "capture_id", "left")
        .unionByName(members.where(~has_response), allowMissingColumns=True)
        .withColumns(
            {name: coalesce(name, default) for name, default in defaults.items()}
        )
    )


def flatten_captures(captures: DataFrame) -> DataFrame:
    """Flatten captures to pages, resolving each revisit to the payload of its original response.

    The columns are ``page_id`` (null if absent from the metadata), ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``payload`` and ``refers_to``, the original's page id.
    The last four are null for a revisit whose original is missing. ``captures`` is scanned several
    times, so materialize it first.
    """
    metadata_fields = array_join("metadata.head", "\n")
    page_id = regexp_extract(metadata_fields, r"(?m)^page-id: (-?\d+)", 1).try_cast(
        "long"
    )
    overflow_parts = captures.where(col("part") > 0).groupBy("capture_id")
    pages = (
        captures.where(col("response").isNotNull())
        .join(
            stored(overflow_parts.agg(F.min(page_id).alias("later_id"))),
            "capture_id",
            "left",
        )
        .select(coalesce(page_id, "later_id").alias("page_id"), "response.*")
    )
    is_revisit = col("record_type") == "revisit"
    page_cols = ["page_id", col("target_uri").alias("url"), "record_type"]
    revisits = pages.where(is_revisit).select(
        *page_cols, col("refers_to").alias("record_id")
    )
    # Popular pages skew the join. Spark splits their revisits only if the other side is a plain table.
    originals = stored(
        pages.where(~is_revisit)
        .join(revisits.select("record_id").distinct(), "record_id", "left_semi")
        .select("record_id", *_PAYLOAD_COLUMNS, col("page_id").alias("refers_to"))
        .dropDuplicates(["record_id"])
    )
    resolved = revisits.join(originals, "record_id", "left").drop("record_id")
    return resolved.unionByName(
        pages.where(~is_revisit).select(*page_cols, *_PAYLOAD_COLUMNS), True
    )


def _resolve_capture_ids(
    records: DataFrame, responses: DataFrame, scratch_dir: Location
) -> DataFrame:
    """Map records within two hops of a response to its capture id, preferring direct links."""

    def propagate_capture_ids(edges: DataFrame, assigned: DataFrame) -> DataFrame:
        candidates = edges.join(assigned.toDF("other", "capture_id"), "other").groupBy(
            "record_id"
        )
        return stored(
            candidates.agg(F.min("capture_id").alias("capture_id")), scratch_dir
        )

    src, dst = col("record_id"), col("other")
    edges = records.select(src, explode("concurrent_to").alias("other")).select(
        explode_cases(("record_id", "other"), [(src, dst), (dst, src)])
    )
    captures = responses.select(col("capture_id").alias("record_id"), "capture_id")
    captures = stored(captures.distinct(), scratch_dir)
    direct_matches = propagate_capture_ids(edges, captures)
    unmatched_edges = edges.join(
        direct_matches.union(captures), "record_id", "left_anti"
    )
    return direct_matches.union(propagate_capture_ids(unmatched_edges, direct_matches))


def _salt_large_captures(
    assignments: DataFrame, row_members: int, scratch_dir: Location
) -> DataFrame:
    large_captures = (
        assignments.groupBy("capture_id").count().where(col("count") > row_members)
    )
    salt = pmod(xxhash64("record_id"), ceil_div("count", row_members))
    return assignments.join(
        stored(large_captures, scratch_dir), "capture_id", "left"
    ).select("record_id", "capture_id", coalesce(salt, lit(0)).alias("part"))


def _rename_archive_files(output_dir: Location) -> None:
    """Replace the text writer's ``.txt`` extension with ``.warc.gz``."""

    def rename(name: str) -> None:
        (output_dir / name).publish_as(
            output_dir / f"{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, output_dir.names()))


def _iter_archive_blocks(
    date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = bytearray()
    for batch in batches:
        for row in batch.to_pylist():
            block += _format_capture_records(date, **row)
            if len(block) >= _BLOCK_BYTES:
                yield _to_writer_line(block)
                block = bytearray()
    if block:
        yield _to_writer_line(block)


def _to_writer_line(gzip_members: bytearray) -> pa.RecordBatch:
    """Strip the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends in a zero byte unless it decompresses to 16 MB or more, in which case an
    empty member is appended.
    """
    if gzip_members[-1]:
        gzip_members += gzip.compress(b"", mtime=0)
    return pa.record_batch({"block": [bytes(gzip_members[:-1])]})


def _format_capture_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    fetch: str,
    original: dict | None,
) -> bytes:
    uri = _target_uri(url)
    response_id = _record_id(fetch, "response")

    def serialize(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_headers: dict,
        block: bytes,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        headers |= {
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
        }
        return format_record(headers, block)

    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    http_request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_response = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    payload_headers = {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if original is None or original["fetch"] == fetch:
        record_type, http_response = "response", http_response + payload
    else:
        record_type = "revisit"
        payload_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["fetch"], "response"),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    link_headers = {"WARC-Concurrent-To": response_id}
    metadata_fields = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    request_id = _record_id(fetch, "request")
    metadata_id = _record_id(fetch, "metadata")
    return (
        serialize(
            "request",
            request_id,
            "application/http; msgtype=request",
            link_headers,
            http_request,
        )
        + serialize(
            record_type,
            response_id,
            "application/http; msgtype=response",
            payload_headers,
            http_response,
        )
        + serialize(
            "metadata",
            metadata_id,
            "application/warc-fields",
            link_headers,
            metadata_fields,
        )
    )


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def _record_id(fetch_hash: str, record_type: str) -> str:
    """Derive a deterministic id from the content, so that task retries write the same id."""
    digest = hashlib.md5(
        f"{fetch_hash} {record_type}".encode(), usedforsecurity=False
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=digest, version=3)}>"


def _parse_record_batches(
    with_payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    rows, buffered_bytes = [], 0
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for record_no, record in enumerate(
                parse_records(_restore_separators(map(itemgetter(1), file_chunks)))
            ):
                record_id = record.record_id or f"<{path}#{record_no}>"
                payload = record.payload if with_payloads else None
                rows.append((path, record_no, record_id, *record[1:-1], payload))
                buffered_bytes += record.payload_bytes + len(record_id)
                if buffered_bytes >= 4 * _BLOCK_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"damaged archive {path}: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _restore_separators(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield a file's chunks, restoring the separators that the text reader split on."""
    yield next(chunks)
    yield from (_RECORD_START.encode() + chunk for chunk in chunks)

"""Read and write web archives (WARC 1.1) as a table of chunks, so that no record has to fit in memory.

A record is one or more rows of `record_id, chunk_nr, is_last, data`. Each row also has the record's
`headers` and total payload size, `payload_bytes`; chunk 0 has the `http_head` that precedes the
payload. The writer streams these rows into gzip members, and the reader streams them back with a
running SHA-1 of the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import Any, BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substring_index,
    when,
)

from cohort_catalog.llm.frames import select_exact_columns
from cohort_catalog.llm.joins import lookup_join
from cohort_catalog.llm.tasks import (
    SLICE_BYTES,
    SLICE_ROWS,
    Batches,
    map_batches,
    new_file,
    open_file,
    slice_batches,
)
from cohort_catalog.llm.text import null_to_empty
from cohort_catalog.operators.frames import write_table
from cohort_catalog.session import n_compute_tasks
from cohort_catalog.storage import Location

CHUNK_BYTES = 64 * 2**10
MAX_HEAD_BYTES = 2**20
MANIFEST = "manifest"

# Custom header fields, which other WARC readers ignore.
PAGE_ID = "X-Page-ID"
REFERS_TO_PAGE_ID = "X-Refers-To-Page-ID"
FULL_PAYLOAD_LENGTH = "X-Payload-Length"
# The profile that the WARC standard requires for a revisit of an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_nr long, is_last boolean, headers string, http_head binary, "
    "payload_bytes long, data binary, bytes_so_far long, sha1_so_far string, digest_matches boolean"
)


class Chunk(NamedTuple):
    """A row from the reader. `digest_matches` is set on the last chunk of a record that declares a SHA-1."""

    archive: str
    record_id: str | None
    chunk_nr: int
    is_last: bool
    headers: str
    http_head: bytes | None
    payload_bytes: int
    data: bytes
    bytes_so_far: int
    sha1_so_far: str
    digest_matches: bool | None


def build_page_chunks(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked record per row of `pages` (`page_id, url, html`), dated `captured_at` (ISO 8601, UTC).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is the response, and
    the others are revisit records that refer to it and have no payload. Ties are broken by URL; null ids sort lowest.

    Null html becomes an empty payload, and a null URL becomes `about:blank`. Rows that match on all three
    columns are the same capture and are each written as an identical record. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    captures = select_exact_columns(pages, "page_id", "url", "html").select(
        struct(
            "page_id",
            _sanitize_header_url(coalesce("url", lit("about:blank"))).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        octet_length(payload).alias("n_bytes"),
        sha1(payload).alias("digest"),
    )
    by_digest = captures.groupBy("digest")
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("n_rows")
    ).filter("n_rows > 1")
    entry_bytes = F.length("digest") + octet_length("original.url")
    records = lookup_join(
        captures,
        originals,
        "digest",
        spread_by="page",
        how="left",
        payload_bytes=entry_bytes,
    )

    is_revisit = coalesce(col("original") != col("page"), lit(False)) & (
        col("n_bytes") >= min_revisit_bytes
    )
    records = records.withColumns(
        {
            "record_id": _record_id(col("page")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
            "http_head": concat(
                lit(_HTTP_HEAD), col("n_bytes").cast("string"), lit("\r\n\r\n")
            ).cast("binary"),
        }
    )
    last_chunk_nr = expr(f"greatest(octet_length(payload) - 1, 0) DIV {chunk_bytes}")
    records = records.select(
        "record_id",
        "http_head",
        "payload",
        _build_warc_headers(is_revisit, captured_at).alias("headers"),
    )
    return records.withColumn(
        "chunk_nr", explode(sequence(lit(0), last_chunk_nr))
    ).select(
        "record_id",
        "chunk_nr",
        (col("chunk_nr") == last_chunk_nr).alias("is_last"),
        "headers",
        when(col("chunk_nr") == 0, col("http_head")).alias("http_head"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        expr(
            f"substring(payload, int(chunk_nr * {chunk_bytes} + 1), {chunk_bytes})"
        ).alias("data"),
    )


def write_archives(
    chunks: DataFrame, folder: Location, archive_bytes: int = 2**30, gzip_level: int = 1
) -> DataFrame:
    """Stream chunks into `.warc.gz` files of about `archive_bytes` in a new folder; return their manifest.

    A record's chunks must be contiguous and in order, as returned by `build_page_chunks`, `read_archives` and
    `regroup_chunks_by_record`. No shuffle is performed. Empty input produces an empty manifest.
    """
    folder_uri = folder.uri

    def write_partition(batches: Batches) -> Iterator[list]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "data")
        )
        for file_nr, first_row in zip(count(), rows):
            with new_file(folder_uri, file_nr, ".warc.gz") as (file_name, stream):
                n_records = n_bytes = 0
                for first_chunk in chain([first_row], rows):
                    n_bytes += sum(
                        map(
                            stream.write,
                            _compress_record(chain([first_chunk], rows), gzip_level),
                        )
                    )
                    n_records += 1
                    if n_bytes >= archive_bytes:
                        break
            yield [[file_name], [n_records], [n_bytes]]

    projected = select_exact_columns(
        chunks,
        "record_id",
        "chunk_nr",
        "is_last",
        "headers",
        "http_head",
        "payload_bytes",
        "data",
    )
    return write_table(
        map_batches(
            projected, write_partition, "file string, n_records long, n_bytes long"
        ),
        folder / MANIFEST,
    )


def regroup_chunks_by_record(chunks: DataFrame) -> DataFrame:
    """Repartition by record, deduplicate and sort, so each record's chunks are contiguous again after a shuffle."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_nr"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_nr")


def read_archives(folder: Location, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records in a folder's archives as `Chunk` rows. A truncated or malformed archive raises an error.

    Reads the files listed in the manifest or, if there is none, all `.warc` and `.warc.gz` files recursively.
    """
    spark = folder.spark
    if (folder / MANIFEST).exists():
        paths = spark.read.parquet((folder / MANIFEST).pattern).select(
            concat(lit(f"{folder.uri}/"), "file")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        paths = reader.load(folder.pattern).select("_metadata.file_path")

    def read_partition(batches: Batches) -> Iterator[Iterable]:
        for path in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with open_file(path) as file:
                stream = io.BufferedReader(file, 2**20)
                stream = (
                    gzip.GzipFile(fileobj=stream, mode="rb")
                    if path.endswith(".gz")
                    else stream
                )
                yield from _batch_chunks(read_chunks(stream, path, chunk_bytes))

    return map_batches(
        paths.toDF("path").repartition(n_compute_tasks(spark)),
        read_partition,
        _CHUNK_SCHEMA,
    )


def header(name: str) -> Column:
    """Extract a field's value from the `headers` column, or null if it is missing or empty."""
    return nullif(
        regexp_extract("headers", rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def summarize_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per `build_page_chunks` record read from an archive, with its full payload's size and SHA-1.

    Both are computed from the bytes read for responses, and taken from the headers for revisits.
    """
    is_revisit = header("WARC-Type") == "revisit"
    declared_digest = substring_index(header("WARC-Payload-Digest"), ":", -1)
    return chunks.filter("is_last").select(
        header(PAGE_ID).cast("long").alias("page_id"),
        coalesce(header(FULL_PAYLOAD_LENGTH).cast("long"), "bytes_so_far").alias(
            "payload_bytes"
        ),
        when(is_revisit, declared_digest)
        .otherwise(col("sha1_so_far"))
        .alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        when(is_revisit, header(REFERS_TO_PAGE_ID).cast("long")).alias("refers_to"),
        "record_id",
        (col("chunk_nr") + 1).alias("n_chunks"),
        "digest_matches",
    )


def read_chunks(stream: BinaryIO, archive: str, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of an uncompressed archive, holding at most one in memory."""
    while version := stream.readline(MAX_HEAD_BYTES):
        if version.isspace():
            continue
        headers = (
            _read_head(stream, MAX_HEAD_BYTES).decode(errors="replace").rstrip("\r\n")
        )
        header_parts = (line.partition(":") for line in headers.split("\n"))
        fields = {name.lower(): value.strip() for name, _, value in header_parts}
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"{archive} has no whole record header at {version[:40]!r}"
            )
        length = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_head = _read_head(stream, min(length, MAX_HEAD_BYTES)) if is_http else b""
        record_id = fields.get("warc-record-id")
        size = length - len(http_head)
        bytes_read = 0
        digest = hashlib.sha1()
        for chunk_nr in range(max(1, -(-size // chunk_bytes))):
            data = stream.read(expected_bytes := min(chunk_bytes, size - bytes_read))
            if len(data) < expected_bytes:
                raise ValueError(f"{archive} ends inside record {record_id}")
            digest.update(data)
            bytes_read += expected_bytes
            is_last = bytes_read == size
            head = None if chunk_nr else http_head
            digest_matches = (
                _matches_declared_digest(fields, digest.digest()) if is_last else None
            )
            progress = bytes_read, digest.hexdigest(), digest_matches
            yield Chunk(
                archive,
                record_id,
                chunk_nr,
                is_last,
                headers,
                head,
                size,
                data,
                *progress,
            )


def _sanitize_header_url(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _record_id(page: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    name_hash = md5(
        concat_ws(
            " ", null_to_empty(page["page_id"].cast("string")), page["url"], "digest"
        )
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_warc_headers(is_revisit: Column, captured_at: str) -> Column:
    original = col("original")
    revisit_fields = {
        "WARC-Profile": lit(_IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": lit(captured_at),
        REFERS_TO_PAGE_ID: original["page_id"],
        FULL_PAYLOAD_LENGTH: col("n_bytes"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        PAGE_ID: col("page.page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("page.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("http_head").cast("long")
        + octet_length("payload"),
    }
    return concat_ws(
        "\r\n",
        *(
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ),
    )


def _compress_record(
    rows: Iterator[dict[str, Any]], gzip_level: int
) -> Iterator[bytes]:
    """Compress the next record in `rows` as one gzip member, without consuming rows past its last chunk."""
    compressor = zlib.compressobj(gzip_level, wbits=31)
    n_bytes = 0
    first_chunk = next(rows)
    yield compressor.compress(
        f"WARC/1.1\r\n{first_chunk['headers']}\r\n\r\n".encode()
        + (first_chunk["http_head"] or b"")
    )
    for chunk_nr, row in enumerate(chain([first_chunk], rows)):
        if (row["record_id"], row["chunk_nr"]) != (first_chunk["record_id"], chunk_nr):
            break
        n_bytes += len(row["data"])
        yield compressor.compress(row["data"])
        if row["is_last"] and n_bytes == first_chunk["payload_bytes"]:
            yield compressor.compress(b"\r\n\r\n") + compressor.flush()
            return
    raise ValueError(
        f"chunks of record {first_chunk['record_id']} are missing or out of order"
    )


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, or at most `max_bytes`."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _matches_declared_digest(fields: dict[str, str], digest: bytes) -> bool | None:
    algorithm, _, declared = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm != "sha1" or fields.get("warc-type") == "revisit":
        return None
    return (
        declared == digest.hex()
        or declared == base64.b32encode(digest).decode().lower()
    )


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[Iterable]:
    batch, n_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_bytes += len(chunk.data) + len(chunk.headers) + len(chunk.http_head or b"")
        if n_bytes >= SLICE_BYTES or len(batch) >= SLICE_ROWS:
            yield zip(*batch)
            batch, n_bytes = [], 0
    if batch:
        yield zip(*batch)

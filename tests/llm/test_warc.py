"""Test writing synthetic pages to WARC archives and reading them back in chunks."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from cohort_catalog.llm import warc
from tests.llm.corpus import PAGE_SCHEMA, table
from tests.support import assert_same_rows, local_path

DATE = "2024-05-06T07:08:09Z"
LARGE = "é😀\r\n\r\nWARC/1.1\r\n" * 20_000
EDGE = "é" * 500
SMALL = "x" * 999
ROWS = [
    *((page_id, f"https://example.com/{page_id}", LARGE) for page_id in (3, 12, 7)),
    *((page_id, f"https://example.com/{page_id}", EDGE) for page_id in range(100, 400)),
    (None, "https://example.com/no-id", EDGE),
    (20, "https://example.com/a b\r\nWARC-Type: revisit", SMALL),
    (21, None, SMALL),
    (22, "https://example.com/", None),
    (23, "https://example.com/", ""),
    (24, "https://example.com/twice", "twice"),
    (24, "https://example.com/twice", "twice"),
]
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_record(page_id, _, html):
    payload = (html or "").encode()
    response_page_id = (
        max(row[0] or -1 for row in ROWS if row[2] == html)
        if len(payload) >= 1000
        else page_id
    )
    type_and_reference = (
        ("response", None)
        if response_page_id == page_id
        else ("revisit", response_page_id)
    )
    return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_reference


def make_external_record(payload, digest_payload=None):
    digest = base64.b32encode(
        hashlib.sha1(payload if digest_payload is None else digest_payload).digest()
    ).decode()
    headers = f"warc-type: resource\r\nWARC-Record-ID: <urn:x:{digest}>\r\nWARC-Payload-Digest: sha1:{digest}"
    return (
        f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_pages_round_trip_with_large_payloads_deduplicated(
    spark, work, too_large_to_broadcast
):
    archive_dir = work / "an archive"
    input_df = warc.build_page_chunks(
        table(spark, ROWS, PAGE_SCHEMA), DATE, chunk_bytes=777
    )
    manifest = warc.write_archives(input_df, archive_dir, archive_bytes=5000).collect()
    assert len(manifest) > 8 and sum(row.n_records for row in manifest) == len(ROWS)
    for row in manifest:
        content = gzip.decompress((local_path(archive_dir) / row.file).read_bytes())
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.endswith(
            b"\r\n\r\n"
        )

    chunks_df = warc.read_archives(archive_dir, chunk_bytes=50_000)
    assert_same_rows(
        warc.summarize_page_records(chunks_df).select(RECORD_COLUMNS),
        [expected_record(*row) for row in ROWS],
    )
    reassembled = b""
    for chunk in (
        chunks_df.filter(warc.header(warc.PAGE_ID) == "12")
        .orderBy("chunk_nr")
        .collect()
    ):
        reassembled += chunk.data
        assert len(chunk.data) <= 50_000
        assert (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(reassembled),
            hashlib.sha1(reassembled).hexdigest(),
        )
    assert reassembled == LARGE.encode() and chunk.digest_matches
    revisit_df = chunks_df.filter(warc.header(warc.PAGE_ID) == "3").select(
        warc.header("WARC-Refers-To"), "data"
    )
    assert_same_rows(revisit_df, [(chunk.record_id, b"")])


def test_external_archives_are_read_validated_and_rewritten_in_chunks(
    spark, work, tmp_path
):
    (tmp_path / "in").mkdir()
    uncompressed = make_external_record(b"\xff\x00" * 40) + make_external_record(
        b"tampered", b"original"
    )
    (tmp_path / "in" / "a.warc").write_bytes(uncompressed)
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        gzip.compress(make_external_record(b""))
    )
    shuffled_df = warc.read_archives(work / "in", chunk_bytes=7).repartition(4)
    with pytest.raises(PySparkException, match="missing or out of order"):
        warc.write_archives(shuffled_df, work / "broken")
    warc.write_archives(warc.regroup_chunks_by_record(shuffled_df), work / "out")
    rewritten_df = warc.read_archives(work / "out").select("data", "digest_matches")
    assert_same_rows(
        rewritten_df, [(b"\xff\x00" * 40, True), (b"tampered", False), (b"", True)]
    )


def test_large_record_is_streamed_with_bounded_memory():
    archive = io.BytesIO(gzip.compress(make_external_record(bytes(50 * 2**20)), 1))
    tracemalloc.start()
    chunks = warc.read_chunks(gzip.GzipFile(fileobj=archive), "huge", warc.CHUNK_BYTES)
    digest_results = [
        matches for matches, _ in groupby(chunk.digest_matches for chunk in chunks)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert digest_results == [None, True] and peak_bytes < 2**21


@pytest.mark.parametrize(
    "content",
    [
        make_external_record(b"payload")[:-8],
        make_external_record(b"payload")[:30],
        b"no archive\n",
    ],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_chunks(io.BytesIO(content), "damaged", 100))


def test_empty_input_produces_no_archives(spark, work):
    assert (
        warc.write_archives(
            warc.build_page_chunks(table(spark, [], PAGE_SCHEMA), DATE), work / "none"
        ).collect()
        == []
    )
    assert (
        warc.summarize_page_records(warc.read_archives(work / "none")).collect() == []
    )

"""Bit-packed storage for token ids, using the minimum bit width for the vocabulary.

A corpus is a folder of `.tokens` files and a Parquet `manifest` that lists each file with its global
token offset. Files are little-endian and contain these sections, in order:

    blocks     `IDS_PER_BLOCK` ids each, least significant bit first; the last block may be shorter
    offsets    the byte offset of each block and of the end of the last one, as uint64
    documents  each document's id, a flag for whether the id is non-null, and its first token's offset
    footer     magic bytes, bits per id, ids per block, id count and document count
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from cohort_catalog.llm.frames import select_exact_columns, stored, with_running_total
from cohort_catalog.llm.tasks import (
    Batches,
    map_batches,
    new_file,
    open_file,
    slice_batches,
)
from cohort_catalog.llm.tokenizing import ID_TYPE, Vocabulary, ids_to_binary_array
from cohort_catalog.operators.frames import write_table
from cohort_catalog.session import n_compute_tasks
from cohort_catalog.storage import Location

IDS_PER_BLOCK = 4096
MANIFEST = "manifest"

_MAGIC_BYTES = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIIQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("start", "<i8")])
_MANIFEST_SCHEMA = "part int, number int, file string, n_documents long, n_ids long, first_doc_id long, last_doc_id long"
_IDS_PER_READ = 2**19
# A group of this many ids is aligned to 32-bit words at any bit width.
_LANES = 32


def write_token_files(
    documents: DataFrame,
    folder: Location,
    vocabulary: Vocabulary,
    ids_per_file: int = 2**26,
) -> DataFrame:
    """Tokenize `documents` (`doc_id, text`) into a new folder, sorted by id, and return the manifest.

    A single shuffle range-partitions the texts by id; each task then streams its partition into files of
    about `ids_per_file` tokens. A document is never split across files, regardless of its length.

    Null or empty text produces only the end-of-document token. Null ids sort last. Duplicate rows are kept,
    and ties on id are broken by a hash of the text. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    folder_uri, bits = folder.uri, vocabulary.id_bits

    def write_partition(batches: Batches) -> Iterator[list]:
        slices = slice_batches(batches, "text")
        for file_nr, first_batch in zip(count(), slices):
            with new_file(folder_uri, file_nr, ".tokens") as (file_name, stream):
                writer = TokenFileWriter(stream, bits)
                for batch in chain([first_batch], slices):
                    writer.add(batch["doc_id"], *vocabulary.encode(batch["text"]))
                    if writer.n_ids >= ids_per_file:
                        break
                n_documents = writer.finish()
            id_range = first_batch["doc_id"][0].as_py(), batch["doc_id"][-1].as_py()
            partition_id = TaskContext.get().partitionId()
            yield [
                [value]
                for value in (
                    partition_id,
                    file_nr,
                    file_name,
                    n_documents,
                    writer.n_ids,
                    *id_range,
                )
            ]

    sort_keys = asc_nulls_last("doc_id"), col("tie")
    texts = select_exact_columns(documents, "doc_id", "text").withColumn(
        "tie", xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(
        n_compute_tasks(folder.spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = stored(map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA))
    manifest = with_running_total(
        files, ["part", "number"], col("n_ids"), "start"
    ).drop("part", "number")
    return write_table(manifest, folder / MANIFEST)


def read_token_files(folder: Location) -> DataFrame:
    """Read one row per document: `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian uint32)."""
    folder_uri = folder.uri

    def read_partition(batches: Batches) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as stream:
                for doc_ids, offsets, ids in TokenFile(stream).scan():
                    yield [
                        doc_ids,
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids_to_binary_array(ids, offsets - offsets[0]),
                    ]

    files = folder.spark.read.parquet((folder / MANIFEST).pattern).select(
        "file", "start"
    )
    files = files.repartition(n_compute_tasks(folder.spark))
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Buffers token ids, then bit-packs and writes each block once it is full."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self.n_ids = 0
        self._stream, self._bits = stream, bits
        self._unwritten = np.empty(0, ID_TYPE)
        self._documents = [np.empty(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            self.n_ids + offsets[:-1],
        ]
        self._documents.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
        self.n_ids += len(ids)
        buffered = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(
            buffered, [len(buffered) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        self._stream.write(pack_bits(full_blocks, self._bits))

    def finish(self) -> int:
        """Write the last block, the indexes and the footer, and return the number of documents."""
        self._stream.write(pack_bits(self._unwritten, self._bits))
        block_offsets = np.append(
            np.arange(0, self.n_ids, IDS_PER_BLOCK) * self._bits // 8,
            self._stream.tell(),
        )
        documents = np.concatenate(self._documents)
        self._stream.write(block_offsets.astype("<u8").tobytes() + documents.tobytes())
        self._stream.write(
            _FOOTER.pack(
                _MAGIC_BYTES, self._bits, IDS_PER_BLOCK, self.n_ids, len(documents)
            )
        )
        return len(documents)


class TokenFile:
    """Random-access reader for a token file. Each read fetches and unpacks only the blocks it needs."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_start = stream.size() - _FOOTER.size
        if (
            footer_start < 0
            or stream.read_at(len(_MAGIC_BYTES), footer_start) != _MAGIC_BYTES
        ):
            raise ValueError("not a whole token file")
        _, self.bits, self._block_ids, self.n_ids, n_documents = _FOOTER.unpack(
            stream.read_at(_FOOTER.size, footer_start)
        )
        n_offsets = -(-self.n_ids // self._block_ids) + 1
        n_bytes = 8 * n_offsets + _DOCUMENT_DTYPE.itemsize * n_documents
        indexes = stream.read_at(n_bytes, footer_start - n_bytes)
        self._offsets = np.frombuffer(indexes, "<u8", n_offsets)
        self._documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_documents, 8 * n_offsets
        )
        self._doc_ids = self._documents["doc_id"][self._documents["has_id"]]
        self._bounds = np.append(self._documents["start"], self.n_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`) in this file."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"{start}:{end} is not within {self.n_ids} ids")
        first_block, offset = divmod(start, self._block_ids)
        start_byte = int(self._offsets[first_block])
        end_byte = int(self._offsets[-(-end // self._block_ids)])
        return unpack_bits(
            self._stream.read_at(end_byte - start_byte, start_byte), self.bits
        )[offset : offset + end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document matching `doc_id`."""
        index = np.searchsorted(self._doc_ids, doc_id)
        if index == len(self._doc_ids) or self._doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self._bounds[index], self._bounds[index + 1])

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of documents as (document ids, token offsets within the file, token ids)."""
        start = 0
        while start < len(self._documents):
            end = np.searchsorted(
                self._bounds[:-1], self._bounds[start] + _IDS_PER_READ
            )
            batch = self._documents[start:end]
            offsets = self._bounds[start : end + 1]
            yield pa.array(
                batch["doc_id"].copy(), mask=~batch["has_id"]
            ), offsets, self.ids(offsets[0], offsets[-1])
            start = end


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at 1 to 32 bits each, zero-padded to a multiple of `_LANES` ids."""
    lanes = (
        np.pad(ids.astype(ID_TYPE, copy=False), (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.copy()
    )
    packed = np.zeros((bits, lanes.shape[1]), ID_TYPE)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 32)
        packed[word] |= values << shift
        if shift + bits > 32:
            packed[word + 1] |= values >> (32 - shift)
    return packed.T.copy().tobytes()


def unpack_bits(data: bytes, bits: int) -> np.ndarray:
    """Unpack the output of `pack_bits`, including its padding."""
    packed = np.frombuffer(data, ID_TYPE).reshape(-1, bits).T.copy()
    lanes = np.empty((_LANES, packed.shape[1]), ID_TYPE)
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 32)
        lanes[lane] = packed[word] >> shift
        if shift + bits > 32:
            lanes[lane] |= packed[word + 1] << (32 - shift)
    return (lanes & (2**bits - 1)).T.ravel()

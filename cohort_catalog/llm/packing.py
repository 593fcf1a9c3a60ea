"""Bin packing of documents into training sequences, with repacking guided by lower bounds.

Document chunks ("pieces") are hashed into partitions of bounded size, each packed by best-fit decreasing.
A partition whose sequence count meets its lower bound is certified optimal and needs no further work. The
rest are paired, and each pair repacks the pieces of its underfilled sequences and redistributes the result.
Packing uses only lengths; token ids are not moved until the placements are known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohort_catalog.llm.bins import (
    best_fit_decreasing,
    lower_bound,
    compute_bin_offsets,
)
from cohort_catalog.llm.frames import (
    select_exact_columns,
    materialize_with_count,
    materialize_lookup,
    materialize_with_metric,
    unpack,
    with_running_total,
)
from cohort_catalog.llm.tasks import Batches, map_batches, map_groups, slice_batches
from cohort_catalog.llm.tokenizing import Vocabulary, ids_to_binary_array
from cohort_catalog.operators.frames import union_all

# A partition's optimality certificate is repeated on all its rows; `speaks` flags one representative row.
_PLACEMENT_SCHEMA = "item long, length long, part long, bin long, offset long, n_sequences long, lower_bound long, speaks boolean"
_HAS_OPTIMALITY_GAP = "n_sequences > lower_bound"


@dataclass(frozen=True)
class PackingResult:
    """Sequence assignments and per-partition optimality certificates.

    pieces: the input rows with their `sequence_id` and `offset`.
    certificates: each partition's `n_sequences` and `lower_bound`; `certified` is true if they are equal.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return each sequence's concatenated token `ids`, with the `doc_ids` and `offsets` of its pieces.

        Requires pieces produced by `tokenize_and_chunk`.
        """
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "ids"))
        ).alias("pieces")
        return (
            self.pieces.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), sorted_pieces)
            .select(
                "sequence_id",
                "length",
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.offset").alias("offsets"),
                aggregate(
                    "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
                ).alias("ids"),
            )
        )


def tokenize_and_chunk(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenize `documents` (`doc_id, text`), splitting only those longer than `capacity` tokens.

    Returns `doc_id, piece, start, length`, and `ids` as little-endian uint32. A null or empty text yields one
    piece containing only the end token. Duplicate rows and null ids are processed like any other row.
    Other columns are ignored.
    """

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            token_ids, doc_offsets = vocabulary.encode(batch["text"])
            doc_indices = np.repeat(
                np.arange(batch.num_rows), -(-np.diff(doc_offsets) // capacity)
            )
            piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
                doc_indices, doc_indices
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield [
                batch["doc_id"].take(doc_indices),
                piece_indices,
                piece_indices * capacity,
                np.diff(piece_offsets),
                ids_to_binary_array(token_ids, piece_offsets),
            ]

    texts = select_exact_columns(documents, "doc_id", "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 8192,
    exchanges: int = 2,
) -> PackingResult:
    """Pack the rows of `pieces` contiguously into sequences by `length`, without splitting any piece.

    Each task holds about `partition_pieces` lengths, or twice that when repacking. Up to `exchanges` repacking
    rounds run, and none increases the sequence count. Partitions that still have an optimality gap after the
    last round keep their packing and remain uncertified.

    A length above `capacity` raises an error, and a null length is treated as zero. Duplicate rows are placed
    separately, and ties on length follow stored order. Empty input yields no sequences. Other columns are
    preserved, except that `sequence_id` and `offset` are overwritten.
    """
    items = select_exact_columns(pieces, "length", whole_row="row").withColumn(
        "item", monotonically_increasing_id()
    )
    items, n_items = materialize_with_count(items)
    partition_id = pmod(
        xxhash64("item"), lit(max(1, math.ceil(n_items / partition_pieces)))
    )
    partitioned = items.select(
        "item",
        greatest("length", lit(0)).cast("long").alias("length"),
        partition_id.alias("part"),
    )
    placements, n_uncertified = _materialize_placements(
        map_groups(
            partitioned, ["part"], partial(_pack_partition, capacity), _PLACEMENT_SCHEMA
        )
    )

    certified_placements = []
    for round_index in range(exchanges):
        if n_uncertified < 2:
            break
        certified_placements.append(placements.filter(f"NOT {_HAS_OPTIMALITY_GAP}"))
        paired = placements.filter(_HAS_OPTIMALITY_GAP).join(
            _pair_partitions(placements, round_index), "part"
        )
        paired = paired.select("pair", "item", "length", "part", "bin")
        placements, n_uncertified = _materialize_placements(
            map_groups(
                paired,
                ["pair"],
                partial(_repack_partition_pair, capacity),
                _PLACEMENT_SCHEMA,
            )
        )

    placements = union_all([*certified_placements, placements])
    placement_lookup = materialize_lookup(
        placements.selectExpr(
            "item", "shiftleft(part, 32) + bin AS sequence_id", "offset"
        )
    )
    packed_pieces = unpack(
        items.join(placement_lookup, "item"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )
    certified_expr = f"NOT {_HAS_OPTIMALITY_GAP} AS certified"
    certificates = placements.filter("speaks").selectExpr(
        "part", "n_sequences", "lower_bound", certified_expr
    )
    return PackingResult(packed_pieces, certificates)


def _materialize_placements(placements: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metric(
        placements, expr(f"count_if(speaks AND {_HAS_OPTIMALITY_GAP})")
    )


def _pair_partitions(placements: DataFrame, round_index: int) -> DataFrame:
    """Pair the partitions that have an optimality gap, using a different hash order in each round."""
    uncertified = placements.filter(f"speaks AND {_HAS_OPTIMALITY_GAP}").select("part")
    ranked = with_running_total(
        uncertified, [xxhash64("part", lit(round_index)), "part"], lit(1), "rank"
    )
    return materialize_lookup(ranked.selectExpr("part", "rank DIV 2 AS pair"))


def _to_numpy_columns(group: pa.Table, *column_names: str) -> list[np.ndarray]:
    sorted_group = group.sort_by("item")
    return [sorted_group[name].to_numpy() for name in column_names]


def _pack_partition(capacity: int, group: pa.Table) -> list[np.ndarray]:
    items, lengths, partition_ids = _to_numpy_columns(group, "item", "length", "part")
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit a sequence of {capacity}"
        )
    return _build_certified_placements(
        capacity, items, lengths, partition_ids, best_fit_decreasing(lengths, capacity)
    )


def _repack_partition_pair(capacity: int, group: pa.Table) -> list[np.ndarray]:
    items, lengths, partition_ids, bins = _to_numpy_columns(
        group, "item", "length", "part", "bin"
    )
    _, bins = np.unique((partition_ids << 32) + bins, return_inverse=True)
    in_underfilled_bin = np.bincount(bins, lengths)[bins] < capacity
    repacked_bins = best_fit_decreasing(lengths[in_underfilled_bin], capacity)
    if len(np.unique(repacked_bins)) < len(np.unique(bins[in_underfilled_bin])):
        partition_pair = np.unique(partition_ids)
        partition_ids = partition_ids.copy()
        bins[in_underfilled_bin] = len(bins) + repacked_bins
        partition_ids[in_underfilled_bin] = partition_pair[
            repacked_bins % len(partition_pair)
        ]
    return _build_certified_placements(capacity, items, lengths, partition_ids, bins)


def _build_certified_placements(
    capacity: int,
    items: np.ndarray,
    lengths: np.ndarray,
    partition_ids: np.ndarray,
    bins: np.ndarray,
) -> list:
    n_sequences = np.zeros_like(bins)
    lower_bounds = np.zeros_like(bins)
    is_representative = np.zeros(len(bins), bool)
    for partition_id in np.unique(partition_ids):
        row_indices = np.flatnonzero(partition_ids == partition_id)
        n_sequences[row_indices] = len(np.unique(bins[row_indices]))
        lower_bounds[row_indices] = lower_bound(lengths[row_indices], capacity)
        is_representative[row_indices[0]] = True
    return [
        items,
        lengths,
        partition_ids,
        bins,
        compute_bin_offsets(lengths, bins),
        n_sequences,
        lower_bounds,
        is_representative,
    ]

"""Exact counts of the members that have any, or all, of many item sets.

Joining members to sets would produce one row per member and set. Instead, members are encoded as one
bitmap per item, so a set costs one OR per 64 members and only counts are shuffled afterwards.
Members with identical items are merged into one weighted profile and matched only to their group's sets.
Both sides are partitioned into tiles of bounded size: no task holds all members or all sets, and nothing
that scales with them is broadcast. Items are assumed to come from a code list of bigints.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    length,
    monotonically_increasing_id,
    sort_array,
)

from cohort_catalog.operators.frames import materialize, materialize_with_metrics
from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.operators.relational import count_per_key, lookup
from cohort_catalog.session import n_compute_tasks

# Pickle the small UDFs below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TILE = 4 * 2**20
SETS_PER_TILE = 5_000

_WORDS_PER_CHUNK = 256


def count_members_with_any(
    members: DataFrame,
    sets: DataFrame,
    bytes_per_tile: int = BYTES_PER_TILE,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """For each distinct `group, items` in `sets`, count the group's members with any of the items as `n_members`."""
    keyed_sets = (
        sets.select("group", "items")
        .distinct()
        .withColumn("key", monotonically_increasing_id())
    )
    keyed_sets, metrics = materialize_with_metrics(keyed_sets, n_sets=count("*"))
    unsplit_sets = keyed_sets.selectExpr("*", "0 AS piece", "1 AS n_pieces")
    counts = _count_tiles(
        members, unsplit_sets, metrics["n_sets"] // sets_per_tile + 1, bytes_per_tile
    )
    return keyed_sets.join(
        counts.groupBy("key").agg(F.sum("n_members").alias("n_members")), "key"
    ).drop("key")


def count_members_with_all(
    members: DataFrame,
    sets: DataFrame,
    bytes_per_tile: int = BYTES_PER_TILE,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """For each `key` in `key, items` rows, count the members with at least one item from each of its sets.

    `n_members` is 0 if no member matches. A set is skipped if it contains an item that its key already requires.
    A key with more sets than fit in a tile is split into pieces, whose bitmaps are then intersected.
    """
    sets = sets.select("key", "items").distinct()
    required_items = sets.groupBy("key").agg(
        expr("collect_set(IF(size(items) = 1, items[0], NULL)) AS demanded")
    )
    pruned = lookup(sets, required_items, "key").filter(
        "size(items) = 1 OR NOT arrays_overlap(items, demanded)"
    )
    sets, metrics = materialize_with_metrics(
        pruned.selectExpr("key", "0L AS group", "items"), n_sets=count("*")
    )
    piece_counts = count_per_key(sets, "key").selectExpr(
        "key", f"(n_rows - 1) DIV {sets_per_tile} + 1 AS n_pieces"
    )
    split_sets = lookup(sets, piece_counts, "key").withColumn(
        "piece", expr("pmod(xxhash64(items), n_pieces)")
    )
    all_members = members.selectExpr("0L AS group", "items")
    counts = materialize(
        _count_tiles(
            all_members,
            split_sets,
            metrics["n_sets"] // sets_per_tile + 1,
            bytes_per_tile,
        )
    )

    words = counts.selectExpr(
        "key", "band", "posexplode(arrays_zip(holders, weights)) AS (place, word)"
    )
    intersection_count = expr("bit_count(bit_and(word.holders)) * max(word.weights)")
    split_counts = (
        words.groupBy("key", "band", "place")
        .agg(intersection_count)
        .drop("band", "place")
    )
    partial_counts = counts.selectExpr(
        "key", "IF(holders IS NULL, n_members, 0) AS n_members"
    ).union(split_counts)
    return partial_counts.groupBy("key").agg(F.sum("n_members").alias("n_members"))


def count_pairwise_overlaps(members: DataFrame) -> DataFrame:
    """Return the co-occurrence matrix of the members' items as `low, high, n_low, n_high, n_both`, including zeros.

    Each task aggregates a partial matrix for its own members, so a member's items are never exploded
    into pairs and the shuffle size depends only on the length of the code list.
    """
    partials = members.select("items").mapInArrow(
        _sum_overlap_matrix, "low bigint, high bigint, n_both bigint"
    )
    overlaps = materialize(
        partials.groupBy("low", "high").agg(F.sum("n_both").alias("n_both"))
    )
    diagonal = number_rows(overlaps.filter("low = high"), ["low"], "place")
    high_items = diagonal.filter("place > 0").selectExpr(
        "high", "n_both AS n_high", "explode(sequence(0, place - 1)) AS place"
    )
    pairs = high_items.join(
        diagonal.selectExpr("place", "low", "n_both AS n_low"), "place"
    )
    return pairs.join(overlaps, ["low", "high"], "left").selectExpr(
        "low", "high", "n_low", "n_high", "coalesce(n_both, 0) AS n_both"
    )


def _count_tiles(
    members: DataFrame, sets: DataFrame, n_shards: int, bytes_per_tile: int
) -> DataFrame:
    """Count matches per group, member band and set shard, returning `key, band, n_members, holders, weights`."""
    profiles = count_per_key(
        members, "group", sort_array("items").alias("items"), name="weight"
    )
    blocks = profiles.mapInArrow(
        _pack_blocks, "group bigint, items array<bigint>, bits binary, weight bigint"
    )
    blocks, metrics = materialize_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        n_bytes=F.sum(length("bits")),
    )
    n_bands = (metrics["n_bytes"] or 0) // bytes_per_tile + 1

    bands = blocks.selectExpr(
        "*",
        f"pmod(hash(block), {n_bands}) AS band",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
    )
    shards = sets.selectExpr(
        "group",
        f"explode(sequence(0, {n_bands - 1})) AS band",
        f"pmod(hash(key, piece), {n_shards}) AS shard",
        "key",
        "items",
        "n_pieces > 1 AS in_pieces",
    )
    tile_keys = ["group", "band", "shard"]
    n_tasks = n_compute_tasks(members.sparkSession)
    bands, shards = (
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (bands, shards)
    )
    schema = f"key {dict(sets.dtypes)['key']}, band int, n_members bigint, holders array<bigint>, weights array<bigint>"
    return bands.cogroup(shards).applyInArrow(_count_tile, schema)


def _build_bitmaps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct items of each batch of members, along with one member bitmap per item."""
    for batch in batches:
        item_lists = batch.column("items")
        encoded_items = item_lists.flatten().dictionary_encode()
        if len(encoded_items):
            bits = np.zeros(
                (len(encoded_items.dictionary), (len(item_lists) + 63) // 64 * 64),
                dtype=bool,
            )
            bits[
                encoded_items.indices.to_numpy(),
                pc.list_parent_indices(item_lists).to_numpy(),
            ] = True
            items = encoded_items.dictionary.to_numpy()
            yield np.sort(items), np.packbits(bits, axis=1).view(np.uint64)[
                np.argsort(items)
            ]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack profiles into uniformly weighted bitmap blocks. A profile goes in one block per set bit of its weight."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        weights = batch["weight"].to_numpy()
        for group, power in product(
            np.unique(groups), range(int(weights.max(initial=0)).bit_length())
        ):
            for items, bits in _build_bitmaps(
                [batch.filter((groups == group) & (weights >> power & 1 == 1))]
            ):
                block = {
                    "group": [group],
                    "items": [items],
                    "bits": [bits.tobytes()],
                    "weight": [2**power],
                }
                yield pa.record_batch(block)


def _sum_overlap_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = np.zeros(0, dtype=np.int64)
    counts = np.zeros((0, 0), dtype=np.int64)
    for items, bits in _build_bitmaps(batches):
        new_idx = np.searchsorted(labels, np.setdiff1d(items, labels))
        labels = np.union1d(labels, items)
        counts = np.insert(np.insert(counts, new_idx, 0, axis=0), new_idx, 0, axis=1)
        indices = np.searchsorted(labels, items)
        for row, index in enumerate(indices):
            counts[index, indices[row:]] += np.bitwise_count(
                bits[row:] & bits[row]
            ).sum(axis=1, dtype=np.int64)
    low, high = np.nonzero(counts)
    yield pa.record_batch(
        {"low": labels[low], "high": labels[high], "n_members": counts[low, high]}
    )


def _count_tile(blocks: pa.Table, sets: pa.Table) -> pa.Table:
    """Return one row per key with the count of matching members and, if the key is split, their bitmap."""
    sets = sets.sort_by("key")
    item_lists = sets["items"].combine_chunks()
    items, row_indices = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
    _, key_starts = np.unique(
        sets["key"].combine_chunks().dictionary_encode().indices, return_index=True
    )
    is_split = np.asarray(sets["in_pieces"], bool)[key_starts]
    matrix, weights = _concat_blocks(blocks, items)

    counts = np.zeros(len(key_starts), np.int64)
    bitmaps = np.zeros((is_split.sum(), len(weights)), np.uint64)
    for start in range(0, len(weights) if len(sets) else 0, _WORDS_PER_CHUNK):
        chunk = slice(start, start + _WORDS_PER_CHUNK)
        set_bitmaps = _union_bitmaps(
            matrix[:, chunk], row_indices, item_lists.value_lengths().to_numpy()
        )
        key_bitmaps = np.bitwise_and.reduceat(set_bitmaps, key_starts)
        counts += np.bitwise_count(key_bitmaps) @ weights[chunk]
        bitmaps[:, chunk] = key_bitmaps[is_split]

    def to_list_array(values: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.cumsum(is_split)) * len(weights)
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_split))

    keys = sets.select(["key", "band"]).take(key_starts)
    results = [
        counts,
        to_list_array(bitmaps.view(np.int64).ravel()),
        to_list_array(np.tile(weights, len(bitmaps))),
    ]
    return pa.table(
        [*keys.columns, *results], ["key", "band", "n_members", "holders", "weights"]
    )


def _concat_blocks(
    blocks: pa.Table, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the blocks into one member bitmap per item, and return these with the weight of each word.

    Every shard reads the blocks in the same order, so the bitmaps of a split key stay aligned.
    """
    bitmaps = [np.zeros((len(items), 0), dtype=np.uint64)]
    weights = []
    for block in blocks.sort_by("block").to_pylist():
        bits = np.frombuffer(block["bits"], dtype=np.uint64).reshape(
            len(block["items"]), -1
        )
        _, target_rows, source_rows = np.intersect1d(
            items, block["items"], return_indices=True
        )
        bitmaps.append(np.zeros((len(items), bits.shape[1]), dtype=np.uint64))
        bitmaps[-1][target_rows] = bits[source_rows]
        weights += [block["weight"]] * bits.shape[1]
    return np.hstack(bitmaps), np.array(weights, np.int64)


def _union_bitmaps(
    matrix: np.ndarray, row_indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """OR together the `matrix` rows of each set, one item position at a time, vectorized across sets."""
    bitmaps = np.zeros((len(lengths), matrix.shape[1]), np.uint64)
    starts = np.cumsum(lengths) - lengths
    for offset in range(lengths.max()):
        active_sets = np.flatnonzero(lengths > offset)
        bitmaps[active_sets] |= matrix[row_indices[starts[active_sets] + offset]]
    return bitmaps

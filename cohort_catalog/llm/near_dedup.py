"""Near-duplicate document detection using HyperMinHash LSH, with each match verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated, so exact duplicates add no further work.
2. Sketches that match in a band share a bucket. Each bucket's highest-degree member is its leader. All
   buckets with the same leader form a neighbourhood, which therefore contains all their candidate pairs.
3. Each neighbourhood is partitioned into tiles of bounded size, with the leader replicated to each. A task
   estimates and verifies a tile's candidate pairs and returns a spanning forest rather than all pairs.
4. This connects a large duplicate cluster through its leader in linear time. Members still disconnected that
   share enough shingles to have a match are then compared with the other tiles. Candidates are never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cohort_catalog.llm import hyperminhash
from cohort_catalog.llm.classes import (
    merge_components,
    deduplicate_by_digest,
    with_duplicate_class,
    with_component,
)
from cohort_catalog.llm.frames import (
    materialize_with_cleanup,
    with_document_key,
    stored,
    materialize_with_count,
    materialize_lookup,
    materialize_with_metric,
    stored_sized,
)
from cohort_catalog.llm.joins import (
    prefiltered_lookup_join,
    lookup_join,
    prefiltered_join,
)
from cohort_catalog.llm.tasks import Batches, map_batches, map_groups, slice_batches
from cohort_catalog.operators.relational import count_per_key

# Minimum shingle count per document when sizing tiles. This bounds a tile's pair count as well as its bytes.
_MIN_LOAD = 1000
_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    shingle_words: number of words per shingle.
    percent: minimum Jaccard similarity of two shingle sets for a match, as a percentage.
    max_miss: allowed false negative rate at the threshold; the widest LSH bands that satisfy it are used.
    deviations: pairs estimated more than this many standard errors below the threshold are dropped unverified.
    tile_shingles: approximate number of shingles per tile.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-5
    deviations: float = 6.0
    tile_shingles: int = 400_000


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept, class_size` for each row of `documents` (`doc_id, text`).

    `component_id` is the minimum id in the row's connected component, and `kept` marks the rows with that id.
    Words are split on ASCII whitespace, with A-Z lowercased. Texts are shingled without truncation.

    Null texts and texts without words never match. Duplicate rows get the same result, and rows with the same
    id are distinguished by text. `component_id` is null only if the component has no non-null id. Empty input
    returns no rows. Other columns are ignored.
    """
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _cluster_documents(with_document_key(documents), likeness),
    ).selectExpr(
        "document.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "document.doc_id <=> first.doc_id AS kept",
        "class_size",
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` cluster, even if that row is duplicated in the input."""
    keyed_docs = with_document_key(documents)

    def find_duplicates() -> DataFrame:
        clustered = (
            _cluster_documents(keyed_docs, likeness)
            .filter("class_size > 1")
            .selectExpr("document", "document = first AS stays")
        )
        return count_per_key(clustered, "document", "stays").filter(
            "NOT stays OR n_rows > 1"
        )

    duplicates = materialize_with_cleanup(
        documents.sparkSession, find_duplicates, stored_sized
    )
    deduplicated = prefiltered_join(
        keyed_docs, duplicates, "document", "left_anti"
    ).select("row")
    repeated_representatives = duplicates._replace(
        table=duplicates.table.filter("stays")
    )
    if not repeated_representatives.table.isEmpty():
        grouped = prefiltered_join(
            keyed_docs, repeated_representatives, "document"
        ).groupBy("document")
        deduplicated = deduplicated.union(
            grouped.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _cluster_documents(keyed_docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    key_type = dict(keyed_docs.dtypes)["document"]
    schema = f"document {key_type}, n_shingles long, digest binary, registers binary, bands array<long>"
    sketches = map_batches(
        keyed_docs.select("document", "text"),
        partial(_sketch_batches, likeness),
        schema,
    )
    sketches = stored(sketches.withColumn("row_nr", monotonically_increasing_id()))
    sketches = sketches.withColumn(
        "digest", expr("IF(n_shingles > 0, digest, binary(string(row_nr)))")
    )

    distinct_sets = deduplicate_by_digest(sketches)
    nodes = sketches.withColumnRenamed("row_nr", "node")
    distinct_nodes = nodes.filter("n_shingles > 0").join(
        materialize_lookup(distinct_sets.select("node")), "node"
    )
    neighbours = stored(_build_neighbourhoods(distinct_nodes))
    members = _get_member_data(
        keyed_docs,
        prefiltered_join(
            nodes, stored_sized(neighbours.select("node").distinct()), "node"
        ),
    )

    tiled, max_tiles = materialize_with_metric(
        _assign_tiles(neighbours, likeness), F.max("n_tiles")
    )
    with_leaders = tiled.withColumn(
        "tile",
        expr("explode(IF(node = leader, sequence(0, n_tiles - 1), array(tile)))"),
    )
    components = merge_components(
        _links(
            with_leaders.withColumn("component", col("node")),
            ["tile"],
            members,
            likeness,
        )
    )
    if max_tiles > 1:
        multi_tile_nodes = with_component(tiled.filter("n_tiles > 1"), components)
        pair_assignments, n_assignments = materialize_with_count(
            _build_tile_pairs(
                _prune_candidates(multi_tile_nodes, members, likeness), likeness
            )
        )
        if n_assignments:
            components = merge_components(
                _links(pair_assignments, ["low", "high"], members, likeness),
                known=components,
            )
    return with_duplicate_class(
        sketches.drop("registers", "bands"), distinct_sets, components
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return the distinct `leader, node, n_shingles` rows for all LSH buckets with more than one node."""
    entries = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = count_per_key(entries, "bucket").filter("n_rows > 1")
    entries = stored(
        prefiltered_lookup_join(entries, shared_buckets, "bucket", spread_by="node")
    )
    degrees = entries.groupBy("node").agg(
        F.sum(col("n_rows") - 1).alias("n_connections")
    )
    leaders = (
        entries.join(degrees, "node")
        .groupBy("bucket")
        .agg(
            F.max(struct("n_connections", "node"))["node"].alias("leader"),
            count("*").alias("n_rows"),
        )
    )
    entries_with_leader = lookup_join(
        entries.drop("n_rows"), leaders, "bucket", spread_by="node"
    )
    return entries_with_leader.select("leader", "node", "n_shingles").distinct()


def _get_member_data(keyed_docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the sketch and text for each of `nodes`, without materializing the text of other documents."""
    texts = prefiltered_join(
        keyed_docs, stored_sized(nodes.select("document", "node")), "document"
    ).select("node", "text")
    return stored(
        texts.dropDuplicates(["node"]).join(
            nodes.select("node", "registers", "bands", "n_shingles"), "node"
        )
    )


def _links(
    assignments: DataFrame,
    tile_keys: list[str],
    members: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    tiles = members.join(
        materialize_lookup(
            assignments.select("leader", *tile_keys, "node", "component")
        ),
        "node",
    )
    return map_groups(
        tiles, ["leader", *tile_keys], partial(_find_tile_edges, likeness), _EDGE_SCHEMA
    )


def _n_tiles(likeness: SimilarityConfig, condition: Column) -> Column:
    total_load = F.sum(
        when(condition, greatest("n_shingles", lit(_MIN_LOAD))).otherwise(0)
    )
    return least(ceil(total_load / likeness.tile_shingles), count_if(condition))


def _with_neighbourhood_aggregates(
    neighbours: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute `aggregates` per neighbourhood and join them back to each row."""
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    summary = neighbours.groupBy("leader").agg(count("*").alias("n_rows"), *agg_columns)
    return lookup_join(neighbours, summary, "leader", spread_by="node").drop("n_rows")


def _assign_tiles(neighbours: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    with_tile_counts = _with_neighbourhood_aggregates(
        neighbours, n_tiles=_n_tiles(likeness, lit(True))
    )
    return with_tile_counts.withColumn("tile", pmod(xxhash64("node"), "n_tiles"))


def _prune_candidates(
    neighbours: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot have a match, and flag those outside their leader's component as `apart`.

    A shingle unique to one member cannot be in any intersection. The number of shared shingles therefore gives
    an upper bound (`reach`) on the size of a matching set, which must be at least the smallest candidate's size.
    """
    tiles = members.select("node", "text").join(
        materialize_lookup(neighbours.select("leader", "tile", "node")), "node"
    )
    schema = "leader long, shingle long, node long, n long"
    shingle_counts = map_groups(
        tiles, ["leader", "tile"], partial(_count_shingle_frequencies, likeness), schema
    )
    singletons = (
        shingle_counts.groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), F.sum("n").alias("n"))
        .filter("n = 1")
    )
    node_stats = neighbours.join(
        count_per_key(singletons, "leader", "node", name="n_private"),
        ["leader", "node"],
        "left",
    )
    n_shared = col("n_shingles") - coalesce("n_private", lit(0))
    max_match_size = floor(
        n_shared * (100 + likeness.percent) / likeness.percent
    ) - col("n_shingles")
    has_min_overlap = 100 * n_shared >= likeness.percent * col("n_shingles")
    node_stats = stored(
        node_stats.withColumn("reach", when(has_min_overlap, max_match_size))
    )
    with_aggregates = _with_neighbourhood_aggregates(
        node_stats,
        smallest=F.min(when(isnotnull("reach"), col("n_shingles"))),
        main=F.max(when(col("node") == col("leader"), col("component"))),
    )
    return with_aggregates.filter("reach >= smallest").withColumn(
        "apart", col("component") != col("main")
    )


def _build_tile_pairs(neighbours: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Tile disconnected (`apart`) and connected members separately, and pair each `apart` tile with every tile."""
    is_disconnected = col("apart")
    with_tile_counts = _with_neighbourhood_aggregates(
        neighbours,
        n_apart=_n_tiles(likeness, is_disconnected),
        n_main=_n_tiles(likeness, ~is_disconnected),
    )
    tile_expr = "IF(apart, pmod(xxhash64(node), n_apart), n_apart + pmod(xxhash64(node), n_main)) AS tile"
    partner_expr = "explode(sequence(0, n_apart + IF(apart, n_main, 0) - 1)) AS partner"
    paired = with_tile_counts.filter("n_apart > 0").selectExpr(
        "leader", "node", "component", tile_expr, partner_expr
    )
    return paired.withColumns(
        {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    )


def _sketch_batches(likeness: SimilarityConfig, batches: Batches) -> Iterator[list]:
    band_width = hyperminhash.choose_band_width(
        likeness.percent / 100, likeness.max_miss
    )
    for batch in slice_batches(batches, "text"):
        shingle_sets = hyperminhash.hash_shingles(batch["text"], likeness.shingle_words)
        registers = hyperminhash.sketch(shingle_sets)
        keys = hyperminhash.band_keys(registers, band_width)
        bands = pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * keys.shape[1], keys.ravel()
        )
        digests = [xxh3_128_digest(shingles) for shingles in shingle_sets]
        yield [
            batch["document"],
            [len(shingles) for shingles in shingle_sets],
            digests,
            [row.tobytes() for row in registers],
            bands,
        ]


def _count_shingle_frequencies(
    likeness: SimilarityConfig, tile: pa.Table
) -> list[np.ndarray]:
    """Return each distinct shingle in a tile, with one node that contains it and its document frequency."""
    shingle_sets = hyperminhash.hash_shingles(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    distinct_shingles, first_indices, counts = np.unique(
        np.concatenate(shingle_sets), return_index=True, return_counts=True
    )
    node_ids = np.repeat(
        tile["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
    )
    return [
        np.full(len(distinct_shingles), tile["leader"][0].as_py()),
        distinct_shingles.view(np.int64),
        node_ids[first_indices],
        counts,
    ]


def _find_tile_edges(likeness: SimilarityConfig, tile: pa.Table) -> list[list[int]]:
    """Return the edges that merge components within a tile, skipping pairs that are already connected."""
    tile = tile.take(
        np.argsort(tile["node"].to_numpy() != tile["leader"].to_numpy(), kind="stable")
    )
    labels = tile["component"].to_numpy().copy()
    sizes = tile["n_shingles"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), hyperminhash.REGISTER_DTYPE
    ).reshape(len(tile), -1)
    shingle_sets = _LazyShingleSets(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    threshold = likeness.percent / 100

    sources, targets = [], []
    for i in range(len(tile) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, n_used = hyperminhash.estimate_jaccard(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            estimates
            >= threshold
            - likeness.deviations * np.sqrt(threshold * (1 - threshold) / n_used)
        ]
        n_common = shingle_sets.n_common(i, candidates)
        matched_labels = np.unique(
            labels[
                candidates[
                    100 * n_common
                    >= likeness.percent * (sizes[i] + sizes[candidates] - n_common)
                ]
            ]
        )
        sources += [int(labels[i])] * len(matched_labels)
        targets += matched_labels.tolist()
        labels[np.isin(labels, matched_labels)] = labels[i]
    return [sources, targets]


class _LazyShingleSets:
    """Shingle sets for a tile's texts, computed only when a candidate pair needs exact verification."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._texts = texts
        self._shingle_words = shingle_words

    @cached_property
    def _numbered(self) -> tuple[list[np.ndarray], int]:
        shingle_sets = hyperminhash.hash_shingles(self._texts, self._shingle_words)
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        return np.split(
            shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])
        ), len(distinct_shingles)

    def n_common(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        shingle_sets, n_distinct = self._numbered
        in_query = np.zeros(n_distinct, bool)
        in_query[shingle_sets[query_index]] = True
        return np.array(
            [
                np.count_nonzero(in_query[shingle_sets[candidate]])
                for candidate in candidates.tolist()
            ]
        )

"""Document fingerprinting with spot signatures, using only DataFrame operations.

See Theobald et al., "SpotSigs" (2008). A signature is a stop word (the anchor) plus the chain of
content words after it. Anchors are frequent in prose and rare in menus and banners, so the set of
signatures captures a document's prose and ignores the surrounding boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    log,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohort_catalog.functions.text import lower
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
    materialize_lookup,
)
from cohort_catalog.llm.joins import lookup_join, salted_join, join_pair_values
from cohort_catalog.llm.text import let, null_to_empty
from cohort_catalog.operators.relational import count_per_key

# Articles, auxiliaries and the most common conjunctions and prepositions in English, German, French and Spanish.
ANCHORS = (
    "a",
    "an",
    "the",
    "is",
    "are",
    "was",
    "were",
    "be",
    "been",
    "have",
    "has",
    "had",
    "do",
    "does",
    "can",
    "will",
    "it",
    "this",
    "that",
    "there",
    "and",
    "of",
    "to",
    "in",
    "for",
    "with",
    "der",
    "die",
    "das",
    "den",
    "dem",
    "des",
    "ein",
    "eine",
    "ist",
    "sind",
    "hat",
    "und",
    "von",
    "zu",
    "mit",
    "le",
    "la",
    "les",
    "un",
    "une",
    "du",
    "est",
    "sont",
    "et",
    "de",
    "en",
    "que",
    "el",
    "los",
    "las",
    "una",
    "del",
    "es",
    "y",
)


def spot_signatures(
    text: Column | str,
    anchors: Sequence[str] = ANCHORS,
    chain: int = 3,
    distance: int = 1,
) -> Column:
    """Return the full text's sorted, distinct signatures: hashes of an anchor and every `distance`-th content word after it.

    Case and punctuation are ignored. If no anchor yields a signature, every word is used as an anchor. Text with
    no words, including null or empty text, gets its own hash as its only signature, so the result is never empty.
    """

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        return xxhash64(
            anchor,
            *(
                get(content_words, start + (step * distance - 1))
                for step in range(1, chain + 1)
            ),
        )

    def build_signatures(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, i: when(word.isin(*anchors), i))
        )

        def build_anchor_signatures(content_words: Column) -> Column:
            # The n-th anchor, at index `pos`, is preceded by `pos - n` content words.
            def signature_at(pos: Column, n: Column) -> Column:
                return when(
                    pos - n + distance <= size(content_words),
                    hash_chain(words[pos], content_words, pos - n),
                )

            return array_compact(transform(anchor_positions, signature_at))

        fallback_signatures = transform(
            words, lambda word, i: hash_chain(word, words, i + 1)
        )
        anchor_signatures = let(
            F.filter(words, lambda word: ~word.isin(*anchors)), build_anchor_signatures
        )
        return _fallback_if_empty(
            anchor_signatures,
            _fallback_if_empty(
                fallback_signatures, array(xxhash64(null_to_empty(text)))
            ),
        )

    all_words = array_remove(
        split(lower(null_to_empty(text)), r"[^\p{L}\p{M}\p{N}]"), ""
    )
    return sort_array(array_distinct(let(all_words, build_signatures)))


def fingerprint(signatures: Column) -> Column:
    """Return the SHA-256 hex digest of a signature set."""
    return sha2(array_join(signatures.cast("array<string>"), ","), 256)


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Partition by set size. Bounds grow by a factor of `1 / threshold`, so similar sets are at most one partition apart."""
    return floor(log(n_signatures) / (1e-9 - math.log(threshold)))


def pruned_jaccard(a: Column, b: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets, short-circuiting to 0 if their sizes rule out `threshold`."""
    min_size = least(size(a), size(b))
    max_size = greatest(size(a), size(b))
    is_adjacent = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )
    similarity = let(
        size(array_intersect(a, b)),
        lambda n_common: n_common / (min_size + max_size - n_common),
    )
    return when(is_adjacent & (min_size / max_size >= threshold), similarity).otherwise(
        0.0
    )


def cluster_by_signatures(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return `fingerprint`, `n_signatures`, `class_id` and `class_size` for each row of `documents` (`doc_id, text`).

    A class is a connected component of pairs with similarity of at least `threshold`, identified by its minimum id.
    There are no false negatives. Candidates are limited to sets that share one of their rarest signatures and
    are in the same or adjacent length partitions. Each bucket's members are first compared with one leader;
    only those that end up in a different class are compared with the rest.

    Null and empty texts are treated as equal. Duplicate rows get the same result, and rows with the same id are
    distinguished by text. `class_id` is null only if the class has no non-null id. Other columns are ignored.
    """
    return materialize_with_cleanup(
        documents.sparkSession,
        lambda: _cluster_documents(with_document_key(documents), threshold),
    )


def _cluster_documents(texts: DataFrame, threshold: float) -> DataFrame:
    rows = texts.select("document", spot_signatures("text").alias("signatures"))
    rows = rows.withColumns(
        {"digest": fingerprint(col("signatures")), "n": size("signatures")}
    )
    rows = stored(rows.withColumn("row_nr", monotonically_increasing_id()))
    distinct_sets = deduplicate_by_digest(rows)
    nodes = rows.selectExpr("row_nr AS node", "n", "signatures").join(
        materialize_lookup(distinct_sets.select("node")), "node"
    )
    prefix_index = stored(_build_prefix_index(nodes, threshold))
    node_signatures = stored(
        nodes.join(
            materialize_lookup(prefix_index.select("node").distinct()), "node"
        ).select("node", "signatures")
    )

    leader = F.max(struct(col("n_left") / col("n"), "node"))["node"]
    leaders = stored(
        prefix_index.groupBy("bucket").agg(
            leader.alias("node"), count("*").alias("n_rows")
        )
    )
    leader_pairs = salted_join(
        prefix_index, leaders.withColumnRenamed("node", "a"), "bucket", spread_by="node"
    )
    components = merge_components(
        _verify_candidate_pairs(
            leader_pairs.selectExpr("a", "node AS b").filter("a <> b"),
            node_signatures,
            threshold,
        )
    )

    prefix_index = stored(with_component(prefix_index, components))
    leader_components = with_component(leaders, components).selectExpr(
        "bucket", "component AS main"
    )
    unmatched = salted_join(
        prefix_index, leader_components, "bucket", spread_by="node", sizes=leaders
    ).filter("component <> main")
    unmatched = unmatched.select(
        "bucket", struct("node", "component", "n", "n_left").alias("other")
    )
    max_overlap = least("n_left", "other.n_left")
    can_meet_threshold = (
        max_overlap / (col("n") + col("other.n") - max_overlap) >= threshold
    )
    candidates = salted_join(
        prefix_index, unmatched, "bucket", spread_by="node", sizes=leaders
    ).filter("component <> other.component")
    pairs = candidates.filter(can_meet_threshold).selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    )
    components = merge_components(
        _verify_candidate_pairs(pairs, node_signatures, threshold), known=components
    )
    return with_duplicate_class(
        rows.drop("signatures"), distinct_sets, components
    ).selectExpr(
        "document.doc_id",
        "digest AS fingerprint",
        "bigint(n) AS n_signatures",
        "first.doc_id AS class_id",
        "class_size",
    )


def _fallback_if_empty(preferred: Column, fallback: Column) -> Column:
    return let(
        preferred, lambda values: when(size(values) > 0, values).otherwise(fallback)
    )


def _build_prefix_index(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return `bucket, node, n, n_left` for each signature that could be the rarest one shared by a similar pair.

    With a set's signatures ordered from rare to common, `n_left` counts the current one and those after it.
    Signatures that occur in only one set sort first and are never indexed.
    """
    postings = nodes.select("node", "n", explode("signatures").alias("signature"))
    shared_postings = lookup_join(
        postings,
        count_per_key(postings, "signature").filter("n_rows > 1"),
        "signature",
        spread_by="node",
    )
    by_frequency_desc = sort_array(
        collect_list(struct("n_rows", "signature")), asc=False
    )["signature"]
    sorted_sets = shared_postings.groupBy("node", "n").agg(
        by_frequency_desc.alias("ordered")
    )
    ranked = sorted_sets.select(
        "node", "n", posexplode("ordered").alias("place", "signature")
    )
    ranked = ranked.withColumn("n_left", col("place") + 1)
    partition = length_partition(col("n"), threshold)
    prefixes = ranked.filter(col("n_left") / col("n") >= threshold)
    probes = prefixes.withColumn("partition", explode(array(partition, partition + 1)))
    return probes.select(
        xxhash64("signature", "partition").alias("bucket"), "node", "n", "n_left"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_signatures: DataFrame, threshold: float
) -> DataFrame:
    similarity = pruned_jaccard(col("a_value"), col("b_value"), threshold)
    return (
        join_pair_values(pairs, node_signatures)
        .filter(similarity >= threshold)
        .select("a", "b")
    )

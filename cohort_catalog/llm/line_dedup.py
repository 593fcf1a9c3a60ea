"""Exact and near-duplicate line removal by edit distance, using only DataFrame operations.

Identical lines are deduplicated by hash. Each distinct line is then split into `max_edits + 1` segments,
and its substrings are matched against the segments of lines of similar length. Candidate generation
shuffles only hashes; text is fetched only for lines that share a bucket, to verify each candidate pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    expr,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cohort_catalog.llm.edit_distance import (
    alphabet_keys,
    parities,
    passes_parity_filter,
    segment_keys,
    within_edit_distance,
)
from cohort_catalog.llm.frames import (
    materialize_with_cleanup,
    with_document_key,
    stored,
    materialize_lookup,
    materialize_with_metric,
    stored_sized,
    unpack,
)
from cohort_catalog.llm.joins import (
    prefiltered_lookup_join,
    salted_join,
    prefiltered_join,
    join_pair_values,
)
from cohort_catalog.llm.text import has_word, let, split_lines
from cohort_catalog.operators.frames import union_all
from cohort_catalog.session import n_compute_tasks

MAX_BUCKET_SPLITS = 2

_INDEX_ENTRY_COLUMNS = ("bucket", "indexed", "line", "length", "first", "parities")


def dedup_lines(
    documents: DataFrame, max_edits: int = 2, min_chars: int = 20, crowd: int = 16
) -> DataFrame:
    """Remove each line that is within `max_edits` of an earlier line anywhere in `documents` (`doc_id, text`).

    Lines are ordered by `doc_id`, then line number. Lines shorter than `min_chars` require an exact match.
    Buckets with more than `crowd` lines are treated as skewed and split further; this affects performance only.
    Returns the input rows with `text` cleaned, plus the removal counts `n_exact_lines` and `n_near_lines`.

    Lines without words are kept, and null or empty texts are unchanged. Lines are never truncated for
    comparison. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text are treated as one document and get the same result. Other columns are preserved, except that
    existing columns named like the removal counts are overwritten.
    """
    keyed_docs = with_document_key(documents)
    removals = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_lines_to_remove(keyed_docs, max_edits, min_chars, crowd),
        lambda df: stored_sized(df, 4 * size("removed")),
    )
    return unpack(
        prefiltered_join(keyed_docs, removals, "document", "left"),
        text=when(isnull("removed"), col("text")).otherwise(
            let(split_lines("text"), _drop_removed_lines)
        ),
        n_exact_lines=expr("bigint(coalesce(array_size(removed) - n_near, 0))"),
        n_near_lines=expr("bigint(coalesce(n_near, 0))"),
    )


def _find_lines_to_remove(
    keyed_docs: DataFrame, max_edits: int, min_chars: int, crowd: int
) -> DataFrame:
    """Return the `removed` line numbers per affected `document`, with `n_near` counting the non-exact duplicates."""
    occurrences = stored(_explode_lines(keyed_docs, max_edits, min_chars))
    distinct_lines = occurrences.groupBy("line_hash").agg(
        F.min("place").alias("first"),
        count("*").alias("n_rows"),
        *(first(name).alias(name) for name in ("length", "keys")),
    )
    distinct_lines = stored(
        distinct_lines.withColumn("line", monotonically_increasing_id())
    )

    near_duplicates = materialize_lookup(
        _find_near_duplicate_lines(
            keyed_docs, distinct_lines, max_edits, crowd
        ).withColumn("near", lit(True))
    )
    duplicates = (
        distinct_lines.join(near_duplicates, "line", "left")
        .filter("n_rows > 1 OR near")
        .drop("line", "length", "keys")
    )
    removals = prefiltered_lookup_join(
        occurrences, duplicates, "line_hash", spread_by="place"
    ).filter("near OR place <> first")
    return removals.groupBy(col("place.document").alias("document")).agg(
        collect_set("place.line_nr").alias("removed"),
        size(collect_set(expr("IF(place = first, place.line_nr, NULL)"))).alias(
            "n_near"
        ),
    )


def _explode_lines(keyed_docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return the position (`place`), 128-bit hash, length and blocking `keys` of each line containing a word.

    The keys of the line's own segments come first in `keys`.
    """
    lines = keyed_docs.select(
        "document", posexplode(split_lines("text")).alias("line_nr", "text")
    )
    text, length = col("text"), col("length")
    keys = segment_keys(text, length, max_edits)
    return (
        lines.filter(has_word(text))
        .withColumn("length", F.length(text))
        .select(
            struct("document", "line_nr").alias("place"),
            struct(
                xxhash64(text).alias("high"), xxhash64(length, text).alias("low")
            ).alias("line_hash"),
            "length",
            when(length >= min_chars, keys).alias("keys"),
        )
    )


def _find_near_duplicate_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Return the distinct lines within `max_edits` of a different line whose `first` occurrence is earlier."""
    line_keys = distinct_lines.select(
        "line", "length", "first", posexplode("keys").alias("key_nr", "bucket")
    )
    null_parities = lit(None).cast("struct<singles: long, pairs: long>")
    line_keys = line_keys.withColumns(
        {"indexed": col("key_nr") <= max_edits, "parities": null_parities}
    )
    entries, has_skew = _filter_shared_buckets(line_keys, crowd)
    texts = stored(_texts(keyed_docs, entries))
    is_skewed = col("n_rows") > crowd

    small_buckets = [entries.filter(~is_skewed)]
    for seed in range(MAX_BUCKET_SPLITS):
        if has_skew:
            entries, has_skew = _filter_shared_buckets(
                _split_buckets(entries.filter(is_skewed), texts, max_edits, seed), crowd
            )
            small_buckets.append(entries.filter(~is_skewed))
    candidate_pairs = _build_join_side(union_all(small_buckets), "later").join(
        _build_join_side(union_all(small_buckets), "earlier"), "bucket"
    )
    if has_skew:
        return _find_matches_with_skewed_buckets(
            candidate_pairs, entries.filter(is_skewed), texts, max_edits
        ).distinct()
    return _verify_candidate_pairs(candidate_pairs, texts, max_edits).distinct()


def _filter_shared_buckets(entries: DataFrame, crowd: int) -> tuple[DataFrame, bool]:
    """Keep the buckets that have multiple entries and at least one indexed segment.

    Returns their entries with the bucket size as `n_rows`, and whether any bucket is larger than `crowd`.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("n_rows"), bool_or("indexed").alias("has_segment")
    )
    shared_buckets = bucket_stats.filter("n_rows > 1 AND has_segment").drop(
        "has_segment"
    )
    shared_entries = prefiltered_lookup_join(
        entries.select(*_INDEX_ENTRY_COLUMNS),
        shared_buckets,
        "bucket",
        spread_by="line",
    )
    shared_entries, max_bucket_size = materialize_with_metric(
        shared_entries, F.max("n_rows")
    )
    return shared_entries, max_bucket_size > crowd


def _texts(keyed_docs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `line, text` for each line in `entries`, read from the document where it first occurs."""
    lines_by_doc = entries.groupBy(col("first.document").alias("document"))
    lines_by_doc = lines_by_doc.agg(
        collect_set(struct("line", "first.line_nr")).alias("wanted")
    )
    source_docs = prefiltered_join(
        keyed_docs, stored_sized(lines_by_doc, 32 * size("wanted")), "document"
    )

    def select_lines(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda ref: struct(
                ref["line"].alias("line"), all_lines[ref["line_nr"]].alias("text")
            ),
        )

    return source_docs.select(
        inline(let(split_lines("text"), select_lines))
    ).dropDuplicates(["line"])


def _split_buckets(
    entries: DataFrame, texts: DataFrame, max_edits: int, seed: int
) -> DataFrame:
    """Split buckets by alphabet keys, since variants of a passage still share segments after re-segmenting."""
    entry_texts = texts.join(entries.select("line").distinct(), "line").repartition(
        n_compute_tasks(texts.sparkSession)
    )
    text = col("text")
    keys = alphabet_keys(text, max_edits, seed).alias("keys")
    keys = stored(entry_texts.select("line", keys, parities(text).alias("parities")))
    exploded = (
        entries.drop("parities")
        .join(keys, "line")
        .withColumn("key", explode_outer("keys"))
    )
    return exploded.withColumn("bucket", xxhash64("bucket", "key"))


def _find_matches_with_skewed_buckets(
    candidate_pairs: DataFrame,
    skewed_entries: DataFrame,
    texts: DataFrame,
    max_edits: int,
) -> DataFrame:
    """Find near-duplicate lines in `candidate_pairs` and in the buckets that remain skewed after splitting.

    Most lines in such a bucket match its earliest line, so that is checked first. Only the unmatched lines
    are then compared with the rest of the bucket.
    """
    earlier = _build_join_side(skewed_entries, "earlier")
    earliest = stored(
        earlier.groupBy("bucket").agg(
            F.min("earlier").alias("earlier"), count("*").alias("n_rows")
        )
    )
    earliest_pairs = salted_join(
        _build_join_side(skewed_entries, "later"), earliest, "bucket", spread_by="later"
    ).drop("n_rows")
    matched = stored(
        _verify_candidate_pairs(
            candidate_pairs.unionByName(earliest_pairs), texts, max_edits
        )
    )
    unmatched = _build_join_side(
        skewed_entries.join(matched, "line", "left_anti"), "later"
    )
    remaining_pairs = salted_join(
        earlier, unmatched, "bucket", spread_by="earlier", sizes=earliest
    )
    return matched.union(_verify_candidate_pairs(remaining_pairs, texts, max_edits))


def _build_join_side(entries: DataFrame, alias: str) -> DataFrame:
    return entries.select(
        "bucket", struct("first", "line", "length", "indexed", "parities").alias(alias)
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Return the later `line` of each pair whose edit distance is at most `max_edits`.

    The cheap predicates are pushed down into the candidate join, so pairs that fail them are never emitted.
    """
    later, earlier = col("later"), col("earlier")
    length_diff = later["length"] - earlier["length"]
    filtered_pairs = candidate_pairs.filter(
        (earlier["first"] < later["first"])
        & (F.abs(length_diff) <= max_edits)
        & (
            (earlier["indexed"] & (length_diff >= 0))
            | (later["indexed"] & (length_diff <= 0))
        )
        & coalesce(
            passes_parity_filter(later["parities"], earlier["parities"], max_edits),
            lit(True),
        )
    )
    text_pairs = join_pair_values(
        filtered_pairs.selectExpr("later.line AS a", "earlier.line AS b"), texts
    )
    return text_pairs.filter(
        within_edit_distance(col("a_value"), col("b_value"), max_edits)
    ).selectExpr("a AS line")


def _drop_removed_lines(all_lines: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(all_lines) - 1), "removed")
    return array_join(
        transform(retained_indices, lambda line_nr: all_lines[line_nr]), "\n"
    )

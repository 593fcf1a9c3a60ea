"""Substring search over lookup columns or within assessments, and ranked full-text search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from cohort_catalog.functions.id_lists import collect_sorted_ids
from cohort_catalog.functions.text import mentions, words
from cohort_catalog.model import ENTITIES, READ
from cohort_catalog.operators.frames import (
    union_with_labels,
    local_table,
    materialize_with_metrics,
    union_all,
)
from cohort_catalog.operators.relational import (
    count_per_key,
    distinct_keys,
    drop_null_keys,
    lookup,
)
from cohort_catalog.plans import variables
from cohort_catalog.plans.catalog import build_row_level_entities
from cohort_catalog.sources.release import Release

# Per-field term weights and the standard BM25 parameters (k1, b).
FIELD_WEIGHTS = {"variable_name": 6, "label": 4, "definition_en": 2, "definition_nl": 2}
OPTION_WEIGHT = 1
SATURATION = 1.2 * FIELD_WEIGHTS["definition_en"]
LENGTH_EFFECT = 0.75


def search_lookup_columns(release: Release, terms: Sequence[str]) -> DataFrame:
    """Return `term, entity, row_pos, label` for readable source rows with a term in a declared lookup column."""

    def match_terms(entity: str, df: DataFrame) -> DataFrame:
        lookup_columns = [
            attribute.name
            for attribute in ENTITIES[entity].attributes
            if attribute.lookup
        ]
        matched_terms = array(
            *(
                when(mentions(term, *lookup_columns), term)
                for term in dict.fromkeys(terms)
            )
        )
        label = col(ENTITIES[entity].label.name).cast("string")
        return df.select(
            explode(matched_terms).alias("term"), "row_pos", label.alias("label")
        )

    readable_entities = {
        entity: df
        for entity, df in build_row_level_entities(release).items()
        if ENTITIES[entity].access == READ
    }
    matches = union_with_labels(
        "entity",
        {entity: match_terms(entity, df) for entity, df in readable_entities.items()},
    )
    return matches.filter("term IS NOT NULL").select(
        "term", "entity", "row_pos", "label"
    )


def search_variables_in_assessments(
    release: Release, term: str, assessments: Sequence[str]
) -> DataFrame:
    """Find variables in the given assessments with `term` in their own or a subvariable's name or label.

    Returns `variable_id, name, matched_by, variant_ids`.
    """
    unique_variables = variables.deduplicate_variables(
        release, "variable_name", "label", "subvariable_of"
    )
    hits = unique_variables.filter(mentions(term, "variable_name", "label")).selectExpr(
        "stack(2, variable_id, true, subvariable_of, false) AS (variable_id, own)"
    )
    matches = hits.groupBy("variable_id").agg(
        expr("IF(bool_or(own), 'self', 'subvariable') AS matched_by")
    )
    selected_links = lookup(
        release.whatwhen,
        variables.variants_for_assessments(release, assessments),
        "variant_id",
        "left_semi",
    )
    variant_sets = selected_links.groupBy("variable_id").agg(
        collect_sorted_ids("variant_id").alias("variant_ids")
    )
    results = unique_variables.join(matches, "variable_id").join(
        variant_sets, "variable_id"
    )
    return results.selectExpr(
        "variable_id", "variable_name AS name", "matched_by", "variant_ids"
    )


def rank_variables(
    release: Release, queries: Sequence[str], top: int = 10
) -> DataFrame:
    """Return the top variables for each free-text query as `search, rank, variable_id, name, label, score`.

    Scores are BM25 with weighted fields (Robertson, Zaragoza and Taylor, 2004) over the full name,
    label, definitions and answer labels. Definitions are reduced to the query terms during the
    scan, so they are never shuffled, and each task emits only its local top rows.
    """
    query_terms = local_table(
        release.spark, zip(dict.fromkeys(queries)), "search string"
    )
    query_terms = query_terms.select(
        "search", explode(array_distinct(words("search"))).alias("term")
    )
    term_frequencies = _compute_term_frequencies(
        release, sorted({row.term for row in query_terms.collect()})
    )
    term_frequencies, corpus_stats = materialize_with_metrics(
        term_frequencies,
        n_variables=expr("count_if(term IS NULL)"),
        mean_words=expr("avg(IF(term IS NULL, n, NULL))"),
    )

    idf = count_per_key(drop_null_keys(term_frequencies, "term"), "term").selectExpr(
        "term",
        f"ln(1 + ({corpus_stats['n_variables']} - n_rows + 0.5D) / (n_rows + 0.5D)) AS rarity",
    )
    length_norm = (
        1
        - LENGTH_EFFECT
        + LENGTH_EFFECT * col("n_words") / (corpus_stats["mean_words"] or 1)
    )
    term_score = col("rarity") * col("n") / (col("n") + SATURATION * length_norm)
    scored = (
        lookup(term_frequencies, idf.join(query_terms, "term"), "term", "inner")
        .groupBy("search", "variable_id", "name", "label")
        .agg(F.round(F.sum(term_score), 6).alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("search").orderBy(desc("score"), "variable_id")
    )
    top_results = scored.withColumn("rank", rank).filter(col("rank") <= top)
    return top_results.select("search", "rank", "variable_id", "name", "label", "score")


def _compute_term_frequencies(release: Release, terms: Sequence[str]) -> DataFrame:
    """Return weighted term frequencies as `variable_id, name, label, n_words, term, n`. A null term counts all words."""
    release_with_hits = release.replace(
        variable=_with_term_hits(release.variable, FIELD_WEIGHTS, terms)
    )
    variable_hits = variables.deduplicate_variables(
        release_with_hits, "variable_name AS name", "label", "hits"
    )
    answers = release.enumeration.selectExpr(
        "variable_id", "explode(array(enumeration_en, enumeration_nl)) AS answer"
    )
    answer_hits = _with_term_hits(
        distinct_keys(answers, "variable_id", "answer"),
        {"answer": OPTION_WEIGHT},
        terms,
    )

    hits = union_all(
        df.selectExpr("variable_id", "inline_outer(hits)")
        for df in (variable_hits, answer_hits)
    )
    term_frequencies = hits.groupBy("variable_id", "term").agg(F.sum("n").alias("n"))
    with_doc_length = term_frequencies.withColumn(
        "n_words", F.max("n").over(Window.partitionBy("variable_id"))
    )
    return with_doc_length.join(variable_hits.drop("hits"), "variable_id")


def _with_term_hits(
    df: DataFrame, weights: dict[str, int], terms: Sequence[str]
) -> DataFrame:
    """Add `hits`: a weighted `term, n` struct per query term occurrence, plus a null-term word count per field."""
    tokenized = df.withColumns(
        {f"{field}_words": words(coalesce(field, lit(""))) for field in weights}
    )
    hit_exprs = [
        f"""array(struct(string(NULL) AS term, {weight} * size({field}_words) AS n)),
            transform(filter({field}_words, word -> array_contains(terms, word)),
                      word -> struct(word AS term, {weight} AS n))"""
        for field, weight in weights.items()
    ]
    with_terms = tokenized.withColumn("terms", lit(terms).cast("array<string>"))
    return with_terms.withColumn("hits", expr(f"concat({', '.join(hit_exprs)})"))

"""Report the transform's silent effects: dropped or merged rows, discarded links and near-duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sha2,
    sort_array,
)

from cohort_catalog.functions.text import normalize_name
from cohort_catalog.operators.frames import union_with_labels, materialize
from cohort_catalog.operators.relational import (
    count_per_key,
    drop_null_keys,
    first_per_key,
    lookup,
)
from cohort_catalog.plans.filing import SECTION_ROLES, SUBSECTION_ROLES
from cohort_catalog.plans.variables import variable_ids
from cohort_catalog.sources.release import Release


def link_row_outcomes(release: Release) -> DataFrame:
    """Count the rows of both link files by outcome, as `source, outcome, n_rows, n_ids`."""
    outcomes_df = union_with_labels(
        "source",
        {"whowhen": _fact_outcomes(release), "whatwhen": _link_outcomes(release)},
    )
    return outcomes_df.groupBy("source", "outcome").agg(
        F.sum("n_rows").alias("n_rows"), count_if("has_id").alias("n_ids")
    )


def hidden_links(release: Release) -> DataFrame:
    """Find subsections whose primary rows have links that differ from the first row's, the only one published."""
    variables_df = drop_null_keys(release.variable, "subsection_name")
    links_df = variables_df.groupBy("subsection_name", "wiki_hyperlink").agg(
        F.min("row_pos").alias("row_pos"), count("*").alias("n_rows")
    )
    published_df = first_per_key(
        links_df.selectExpr(
            "subsection_name", "row_pos", "wiki_hyperlink AS kept_link"
        ),
        ["subsection_name"],
        ["row_pos"],
    )
    joined_df = lookup(
        drop_null_keys(links_df, "wiki_hyperlink"), published_df, "subsection_name"
    )
    conflicts_df = joined_df.filter("wiki_hyperlink IS DISTINCT FROM kept_link")
    return conflicts_df.groupBy("subsection_name", "kept_link").agg(
        sort_array(collect_list("wiki_hyperlink")).alias("hidden_links"),
        F.sum("n_rows").alias("n_rows"),
    )


def find_spelling_conflicts(release: Release) -> DataFrame:
    """Find names that differ only in case, surrounding whitespace or Unicode normalization form."""
    stack_args = ", ".join(
        f"'{entity}', {primary}, '{entity}', nullif({alternative}, {primary})"
        for entity, (primary, alternative) in {
            "section": SECTION_ROLES,
            "sub_section": SUBSECTION_ROLES,
        }.items()
    )
    unpivoted_df = drop_null_keys(
        release.variable.selectExpr(f"stack(4, {stack_args}) AS (entity, name)"), "name"
    )
    names_df = materialize(
        count_per_key(unpivoted_df, "entity", "name").withColumn(
            "plain_name", normalize_name("name")
        )
    )
    conflicts_df = count_per_key(names_df, "entity", "plain_name").filter("n_rows > 1")
    return lookup(names_df, conflicts_df, ["entity", "plain_name"], "left_semi").select(
        "entity", "name", "plain_name", "n_rows"
    )


def find_shared_option_sets(release: Release) -> DataFrame:
    """Group variables by their set of (code, English label), as `variable_id, n_options, group_id, group_size`.

    Each set is fingerprinted by the sums of three 60-bit slices of its options' SHA-256 digests. Sums are
    order-independent and support partial aggregation, so option lists are never collected or compared.
    """
    options_df = drop_null_keys(release.enumeration, "variable_id").selectExpr(
        "variable_id",
        "concat(coalesce(string(enumeration_code), ''), ':', coalesce(enumeration_en, '')) AS option",
    )
    digest_sums_sql = ", ".join(
        f"sum(CAST(conv(substr(digest, {start}, 15), 16, 10) AS DECIMAL(28, 0)))"
        for start in (1, 16, 31)
    )
    fingerprints_df = (
        options_df.distinct()
        .withColumn("digest", sha2("option", 256))
        .groupBy("variable_id")
        .agg(
            count("*").alias("n_options"),
            expr(f"array({digest_sums_sql}) AS fingerprint"),
        )
    )
    fingerprints_df = materialize(
        fingerprints_df.join(variable_ids(release), "variable_id")
    )
    groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("variable_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(fingerprints_df, groups_df, "fingerprint").drop("fingerprint")


def _fact_outcomes(release: Release) -> DataFrame:
    participant_counts_df = count_per_key(
        release.who, "participant_id", name="n_owners"
    )
    return (
        count_per_key(release.whowhen, "participant_id")
        .join(participant_counts_df, "participant_id", "left")
        .selectExpr(
            "participant_id IS NOT NULL AS has_id",
            """CASE WHEN participant_id IS NULL THEN 'null_id'
                WHEN n_owners IS NULL THEN 'unknown_id'
                WHEN n_owners > 1 THEN 'multiplied'
                ELSE 'kept'
           END AS outcome""",
            "n_rows",
        )
    )


def _link_outcomes(release: Release) -> DataFrame:
    link_counts_df = (
        count_per_key(release.whatwhen, "variable_id", "variant_id")
        .groupBy("variable_id")
        .agg(
            F.sum("n_rows").alias("n_all"),
            expr("sum(IF(variant_id IS NULL, n_rows, 0)) AS n_without_variant"),
            count("variant_id").alias("n_distinct"),
        )
    )
    known_variables_df = variable_ids(release).withColumn("known", lit(True))
    outcomes_df = link_counts_df.join(
        known_variables_df, "variable_id", "left"
    ).selectExpr(
        "variable_id IS NOT NULL AS has_id",
        """stack(4, IF(variable_id IS NULL, 'null_id', 'unknown_id'), IF(known, 0, n_all),
                    'null_variant', IF(known, n_without_variant, 0),
                    'merged', IF(known, n_all - n_without_variant - n_distinct, 0),
                    'kept', IF(known, n_distinct, 0)) AS (outcome, n_rows)""",
    )
    return outcomes_df.filter("n_rows > 0")

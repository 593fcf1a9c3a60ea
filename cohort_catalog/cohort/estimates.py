"""Fast participant statistics from small, mergeable per-variant sketches and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from cohort_catalog.cohort.participation import facts, count_participants_per_id
from cohort_catalog.operators.frames import write_table
from cohort_catalog.operators.relational import (
    distinct_keys,
    drop_null_keys,
    unpivot_roles,
)
from cohort_catalog.operators.skew import salted_join
from cohort_catalog.plans import filing, variables
from cohort_catalog.session import n_compute_tasks
from cohort_catalog.sources.release import Release
from cohort_catalog.storage import Location

# Log2 of the number of sketch buckets. This value gives a standard error of 0.8%.
HLL_LOG_SIZE = 14


def write_variant_sketches(release: Release, output_dir: Location) -> DataFrame:
    """Write and return `variant_id, sketch`. Each HyperLogLog sketch is at most 16 KB and has no participant ids."""
    valid_facts = drop_null_keys(
        release.whowhen, "participant_id", "variant_id"
    ).withColumnRenamed("row_pos", "fact_pos")
    # HyperLogLog ignores duplicates, so the facts are not deduplicated first.
    attendance = salted_join(
        valid_facts,
        release.who.select("participant_id", "row_pos"),
        ["participant_id"],
        "fact_pos",
    )
    sketch = hll_sketch_agg("row_pos", HLL_LOG_SIZE).alias("sketch")
    return write_table(attendance.groupBy("variant_id").agg(sketch), output_dir)


def estimate_unions(
    sketches: DataFrame, groups: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Estimate `approx_participants` per group by merging the sketches of its `group_keys, variant_id` rows."""
    union_estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "approx_participants"
    )
    # Repartition by the group keys first, so sketches are joined and merged in the same task without a shuffle.
    group_variants = distinct_keys(groups, *group_keys, "variant_id").repartition(
        n_compute_tasks(groups.sparkSession), *group_keys
    )
    return (
        group_variants.join(sketches, "variant_id")
        .groupBy(*group_keys)
        .agg(union_estimate)
    )


def estimate_participants_per_subsection(
    release: Release, sketches: DataFrame
) -> DataFrame:
    """Estimate how many participants were asked any variable in each subsection, without scanning the fact table."""
    subsection_variants = filing.memberships(release).join(
        variables.links(release), "variable_id"
    )
    subsections = distinct_keys(
        unpivot_roles(release.variable, [], subsection_name=filing.SUBSECTION_ROLES),
        "subsection_name",
    )
    return subsections.join(
        estimate_unions(sketches, subsection_variants, ["subsection_name"]),
        "subsection_name",
        "left",
    ).fillna(0)


def compute_birth_year_quantiles(
    release: Release, probabilities: dict[str, float]
) -> DataFrame:
    """Return each variant's `n_years` and the named birth year quantiles of its distinct participants.

    Birth year has low cardinality, so a histogram is as small as a quantile sketch and is exact.
    """
    birth_years = drop_null_keys(
        count_participants_per_id(release, "date_of_birth"), "date_of_birth"
    )
    participation = facts(release).distinct().join(birth_years, "participant_id")
    histogram = participation.groupBy("variant_id", "date_of_birth").agg(
        F.sum("n_participants").alias("n_born")
    )
    window = Window.partitionBy("variant_id")
    cumulative_counts = histogram.withColumns(
        {
            "n_years": F.sum("n_born").over(window),
            "n_so_far": F.sum("n_born").over(window.orderBy("date_of_birth")),
        }
    )
    quantiles = [
        expr(
            f"min(date_of_birth) FILTER (WHERE n_so_far >= {probability} * n_years)"
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts.groupBy("variant_id", "n_years").agg(*quantiles)

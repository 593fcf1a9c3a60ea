"""Estimate each participant's probability of attending a follow-up assessment, to weight analyses for dropout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohort_catalog.cohort.participation import facts
from cohort_catalog.learning.logistic import fit_logistic
from cohort_catalog.operators.frames import union_with_labels
from cohort_catalog.operators.numbering import number_rows
from cohort_catalog.operators.relational import lookup
from cohort_catalog.plans.variables import variants_for_assessments
from cohort_catalog.sources.release import Release

FEATURES = {
    "n_baseline_variants": "coalesce(n_baseline, 0)",
    "decades_after_1960": "IF(date_of_birth BETWEEN 1901 AND 2030, (date_of_birth - 1960) / 10, 0)",
    "in_gwas": "IF(subcohortgwas, 1, 0)",
    "in_ugli": "IF(subcohortugli, 1, 0)",
    "in_deep": "IF(subcohortdeep, 1, 0)",
    "in_dag3": "IF(subcohortdag3, 1, 0)",
}


def predict_followup_probabilities(
    release: Release, baseline: str, followup: str, penalty: float = 0.005
) -> DataFrame:
    """Return each participant's observed and predicted `followup` attendance: `ll_nr, returned, probability`.

    The logistic regression minimises mean log loss plus `penalty` times the sum of squared weights.
    """
    participants = number_rows(
        _build_training_set(release, baseline, followup), ["row_pos"], "ll_nr"
    )
    probability = fit_logistic(participants, list(FEATURES), "returned", penalty)
    return participants.select("ll_nr", "returned", probability.alias("probability"))


def _build_training_set(release: Release, baseline: str, followup: str) -> DataFrame:
    waves = {
        "baseline": variants_for_assessments(release, [baseline]),
        "followup": variants_for_assessments(release, [followup]),
    }
    attendance = (
        lookup(facts(release), union_with_labels("wave", waves), "variant_id", "inner")
        .groupBy("participant_id")
        .agg(
            expr(
                "size(collect_set(IF(wave = 'baseline', variant_id, NULL))) AS n_baseline"
            ),
            expr("bool_or(wave = 'followup') AS returned"),
        )
    )
    feature_exprs = [
        f"double({expression}) AS {name}" for name, expression in FEATURES.items()
    ]
    participants = lookup(release.who, attendance, "participant_id")
    return participants.selectExpr(
        "row_pos", "coalesce(returned, false) AS returned", *feature_exprs
    )

"""Test the section classifier's held-out accuracy and the follow-up model's convergence to the optimum."""

import numpy as np
import pytest

from cohort_catalog.learning import queries, sections
from cohort_catalog.learning.followup import predict_followup_probabilities
from cohort_catalog.learning.sections import fit_section_model, suggest_sections
from cohort_catalog.operators.frames import local_table
from cohort_catalog.sources.release import parquet_release
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    connect_duckdb,
    settings,
)

VARIABLE_TEXT_SCHEMA = "row_pos bigint, variable_name string, label string, definition_en string, section_name string"

EXAMPLES_SQL = """
    WITH waves AS (
        SELECT DISTINCT participant_id, variant_id, a.name
        FROM raw_whowhen JOIN raw_variant USING (variant_id) JOIN raw_assessment a USING (assessment_id)
    )
    SELECT EXISTS (FROM waves w WHERE w.participant_id = p.participant_id AND name = '2A'), 1,
           (SELECT count(*) FROM waves w WHERE w.participant_id = p.participant_id AND name = '1A'),
           IF(date_of_birth BETWEEN 1901 AND 2030, (date_of_birth - 1960) / 10, 0),
           subcohortgwas IS TRUE, subcohortugli IS TRUE, subcohortdeep IS TRUE, subcohortdag3 IS TRUE
    FROM raw_who p ORDER BY row_pos
"""


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_suggestions_beat_majority_class_baseline_on_held_out_rows(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        labels = dict(
            connection.sql("SELECT row_pos, section_name FROM raw_variable").fetchall()
        )
    train_labels = [
        section
        for row_pos, section in labels.items()
        if section is not None and row_pos % 5
    ]
    majority_class = max(set(train_labels), key=train_labels.count)

    suggestions = queries.suggest_section(spark, data_dir).collect()
    assert len(suggestions) == len(labels) - len(train_labels)
    assert {row.suggested_section for row in suggestions} <= set(train_labels)
    held_out = [
        (labels[row.row_pos], row.suggested_section)
        for row in suggestions
        if row.role == "test"
    ]
    assert (
        np.mean(
            [
                (label == prediction) - (label == majority_class)
                for label, prediction in held_out
            ]
        )
        >= 0.35
    )


def test_suggestions_are_independent_of_partitioning_and_broadcast_word_limit(
    spark, awkward_dir, monkeypatch
):
    expected = queries.suggest_section(spark, awkward_dir).collect()
    monkeypatch.setattr(sections, "MAX_COMMON_WORDS", 3)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(queries.suggest_section(spark, awkward_dir), expected)


def test_out_of_vocabulary_rows_fall_back_to_majority_class_or_null(spark, work):
    labeled_df = local_table(
        spark,
        [
            (1, "meal", None, None, "Diet"),
            (2, None, None, None, "Diet"),
            (3, "nap_q1", "", "", "Sleep"),
        ],
        VARIABLE_TEXT_SCHEMA,
    )
    unlabeled_df = local_table(
        spark,
        [(4, None, "A NAP", None), (5, "new", None, None), (6, None, None, None)],
        VARIABLE_TEXT_SCHEMA,
    )
    for train_df, expected in [
        (labeled_df, ["Sleep", "Diet", "Diet"]),
        (labeled_df.limit(0), [None] * 3),
    ]:
        model = fit_section_model(train_df, work.fresh("model"))
        suggestions_df = suggest_sections(model, unlabeled_df, ["row_pos"]).orderBy(
            "row_pos"
        )
        assert [row.suggested_section for row in suggestions_df.collect()] == expected


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_followup_probabilities_minimize_regularized_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect_duckdb(data_dir) as connection:
        examples = np.array(connection.sql(EXAMPLES_SQL).fetchall(), dtype=float)
    labels, features = examples[:, 0], examples[:, 1:]
    l2_penalty = np.array([0] + [0.01] * 6)
    step_size = 1 / (np.linalg.norm(features, 2) ** 2 / (4 * len(features)) + 0.01)
    weights = np.zeros(7)
    for _ in range(50_000):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probabilities - labels) / len(features) + l2_penalty * weights
        )
        weights -= step_size * gradient
        if np.abs(gradient).max() < 1e-13:
            break

    predictions = sorted(queries.followup_propensity(spark, data_dir).collect())
    assert [row[:2] for row in predictions] == list(enumerate(labels.astype(bool)))
    np.testing.assert_allclose(
        [row.probability for row in predictions], probabilities, rtol=0, atol=1e-9
    )


def test_followup_probability_is_zero_without_positive_labels(spark, awkward_dir):
    predictions_df = predict_followup_probabilities(
        parquet_release(spark, awkward_dir), "1A", "no such assessment"
    )
    assert_same_rows(
        predictions_df.select("returned", "probability").distinct(), [(False, 0.0)]
    )

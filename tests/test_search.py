"""Test ranked search against a brute-force BM25 implementation in plain Python."""

import math
import re
from collections import Counter

import pytest

from cohort_catalog.browse import search
from cohort_catalog.sources.release import parquet_release
from tests import awkward
from tests.support import connect_duckdb


def split(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def weighted_words(data_dir):
    with connect_duckdb(data_dir) as connection:
        fields = ", ".join(search.FIELD_WEIGHTS)
        rows = connection.sql(
            f"SELECT variable_id, {fields} FROM raw_variable ORDER BY row_pos DESC"
        ).fetchall()
        options = connection.sql(
            "SELECT DISTINCT variable_id, unnest([enumeration_en, enumeration_nl]) FROM raw_enumeration"
        ).fetchall()
    weights = search.FIELD_WEIGHTS.values()
    term_freqs = {
        variable_id: Counter(
            term
            for text, weight in zip(texts, weights)
            for term in split(text) * weight
        )
        for variable_id, *texts in rows
        if variable_id is not None
    }
    for variable_id, option_label in options:
        term_freqs.get(variable_id, Counter()).update(
            split(option_label) * search.OPTION_WEIGHT
        )
    return term_freqs


def brute_force_top_k(term_freqs, query, k):
    avg_doc_length = sum(freqs.total() for freqs in term_freqs.values()) / len(
        term_freqs
    )
    scores = Counter()
    for term in set(split(query)):
        matching_docs = {
            variable_id: freqs
            for variable_id, freqs in term_freqs.items()
            if term in freqs
        }
        idf = math.log(
            1
            + (len(term_freqs) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for variable_id, freqs in matching_docs.items():
            length_norm = (
                1
                - search.LENGTH_EFFECT
                + search.LENGTH_EFFECT * freqs.total() / avg_doc_length
            )
            scores[variable_id] += (
                idf * freqs[term] / (freqs[term] + search.SATURATION * length_norm)
            )
    return sorted(scores.items(), key=lambda item: (-round(item[1], 6), item[0]))[:k]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ranking_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    queries = [
        "Sleep, sleep & snoring!",
        "CAFÉ yes",
        "it's 12",
        "nothingmatchesthis",
        "?",
    ]
    results = sorted(
        search.rank_variables(
            parquet_release(spark, data_dir), queries, top=7
        ).collect()
    )
    term_freqs = weighted_words(data_dir)
    assert len(results) >= 14
    for query in queries:
        expected = brute_force_top_k(term_freqs, query, 7)
        actual = [row for row in results if row.search == query]
        assert [row.rank for row in actual] == list(range(1, len(expected) + 1))
        assert [row.variable_id for row in actual] == [
            variable_id for variable_id, _ in expected
        ]
        assert [row.score for row in actual] == pytest.approx(
            [score for _, score in expected], abs=1e-6
        )


def test_name_match_outranks_definition_match_and_long_text_is_not_truncated(
    spark, tmp_path
):
    variables = [
        (1, 1, "other", None, "filler " * 5000 + "apnoea"),
        (2, 2, "other", None, "apnoea"),
        (3, 3, "apnoea_q1"),
        (4, 4, "other"),
        (5, 5, "other"),
    ]
    path = awkward.write_tables(
        tmp_path,
        {"raw_variable": variables, "raw_enumeration": [(1, 4, 1, None, "Apnoea")]},
    )
    results = sorted(
        search.rank_variables(parquet_release(spark, path), ["apnoea"]).collect()
    )
    assert [row.variable_id for row in results] == [3, 2, 4, 1]

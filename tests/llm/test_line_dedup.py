"""Tests for line deduplication and its edit-distance expressions against brute-force pairwise comparison."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, levenshtein

from cohort_catalog.llm.edit_distance import (
    alphabet_keys,
    parities,
    passes_parity_filter,
    segment_keys,
    within_edit_distance,
)
from cohort_catalog.llm.line_dedup import dedup_lines
from cohort_catalog.operators.frames import local_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    perturb_words,
    table,
    split_words,
)
from tests.support import assert_same_rows


def apply_random_edits(rng, text, n_edits, alphabet="abé😀 "):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def close(a, b, max_edits):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        close(*suffixes, max_edits - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_bit_parallel_check_matches_levenshtein_and_filters_have_no_false_negatives(
    spark, max_edits
):
    rng = Random(max_edits)
    lengths = rng.choices([0, 1, 3, 9, *range(20, 90)], k=2500)
    texts = [
        "".join(rng.choices(rng.choice(["ab", "abé😀 "]), k=length))
        for length in lengths
    ]
    edited_texts = [
        apply_random_edits(rng, text, rng.randint(0, max_edits + 3)) for text in texts
    ]
    pairs_df = local_table(spark, zip(texts, edited_texts), "a string, b string")
    a, b = col("a"), col("b")

    def passes_segment_filter(longer, shorter):
        index_keys = F.slice(
            segment_keys(shorter, F.length(shorter), max_edits), 1, max_edits + 1
        )
        has_shared_key = arrays_overlap(
            segment_keys(longer, F.length(longer), max_edits), index_keys
        )
        return (
            has_shared_key
            | (F.length(longer) < F.length(shorter))
            | (F.length(shorter) < 20)
        )

    passes_filters = passes_segment_filter(a, b) & passes_segment_filter(b, a)
    passes_filters &= arrays_overlap(
        alphabet_keys(a, max_edits, 1), alphabet_keys(b, max_edits, 1)
    )
    passes_filters &= passes_parity_filter(parities(a), parities(b), max_edits)
    outcomes = set(
        pairs_df.select(
            levenshtein(a, b) <= max_edits,
            within_edit_distance(a, b, max_edits),
            passes_filters,
        ).collect()
    )
    assert outcomes - {(False, False, True)} == {
        (True, True, True),
        (False, False, False),
    }


def corpus():
    rng = Random(9)
    passage = generate_prose(rng, 40)
    notice = generate_prose(rng, 8)
    long_line = generate_prose(rng, 1500)
    line_pool = [
        *(generate_prose(rng, rng.randint(1, 12)) for _ in range(60)),
        *(perturb_words(rng, passage, 1) for _ in range(60)),
        *(apply_random_edits(rng, notice, rng.randint(0, 3)) for _ in range(80)),
        *(
            f"This is page {number} of the long list"
            for number in rng.sample(range(3000), 60)
        ),
        "",
        " ",
        "Yes.",
        "Yet.",
    ]
    line_pool += [
        apply_random_edits(rng, line, rng.randint(1, 3)) for line in line_pool[:90]
    ]
    doc_ids = rng.sample(range(999), 120)
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 9))))
        for doc_id in doc_ids
    ]
    return [
        *rows,
        *EDGE_CASE_TEXTS,
        (1000, long_line),
        (1001, f"x{long_line[:-1]}"),
        (1002, f"xx{long_line[:-1]}"),
    ]


def expected_rows(rows):
    seen, results = {}, {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in (row[1] or "").split("\n"):
            if split_words(line) and line in seen:
                n_exact += 1
            elif any(
                min(len(line), len(seen_line)) >= 20 and close(line, seen_line, 2)
                for seen_line in seen
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen[line] = True
        results[row] = (row[0], row[1] and "\n".join(retained_lines), n_exact, n_near)
    return [results[row] for row in rows]


def assert_dedups_exactly(spark, **options):
    rows = corpus()
    expected = expected_rows(rows)
    assert sum(row[3] for row in expected) > 50
    deduplicated_df = dedup_lines(table(spark, rows), **options)
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_exact_lines",
        "n_near_lines",
    ]
    assert_same_rows(deduplicated_df.drop(*CONFLICTING_COLUMNS), expected)


def test_removes_only_exact_and_near_duplicates_of_earlier_lines(spark, without_python):
    assert_dedups_exactly(spark, crowd=1000)


def test_splitting_large_buckets_and_salting_preserve_results(
    spark, without_python, too_large_to_broadcast
):
    assert_dedups_exactly(spark, crowd=3)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []

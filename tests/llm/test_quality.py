"""Test line-level cleaning: quality metrics against a Python reference, and filtering of known low-quality lines."""

from collections import Counter
from random import Random

from cohort_catalog.llm.quality import clean_lines
from cohort_catalog.llm.queries import line_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table, split_words
from tests.support import assert_same_rows, final_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_python_reference(spark, without_python):
    rng = Random(2)
    random_docs = [
        (i, "".join(rng.choices(["a", "b", "é", "#", " ", " ", "\n", "\r"], k=i * 3)))
        for i in range(150)
    ]
    half_repeated = " ".join([*map(str, range(30)), *"abcdefghijklmno" * 2])
    rows = [
        *random_docs,
        *EDGE_CASE_TEXTS,
        (200, generate_prose(rng, 60_000)),
        (201, "go " * 60_000),
        (202, half_repeated),
    ]
    assert_same_rows(
        clean_lines(table(spark, rows)).select(METRIC_COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


def test_sample_metrics_are_computed_without_shuffle(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    assert_same_rows(
        line_quality(spark, sample_dir).select(METRIC_COLUMNS),
        [expected_metrics(*row) for row in documents_df.collect()],
    )
    assert "Exchange" not in final_plan(clean_lines(documents_df))


def test_removes_low_quality_lines_and_rejects_documents_over_loss_threshold(spark):
    body = f'{generate_prose(Random(3), 90)}\n\nShe said: "Read more."\n{generate_prose(Random(4), 60)} and no final stop'
    bad_lines = [
        "Home | News | About us",
        "» Read more",
        "All rights reserved.",
        "no stop here",
        "BUY!!! $$$ ***.",
    ]
    with_boilerplate = "\n".join([*bad_lines[:2], body, *bad_lines[2:]])
    rows = [
        (1, body),
        (2, with_boilerplate),
        (3, "\n".join([body, "tag | " * 20 + "x" * 600])),
    ]
    clean, with_boilerplate, high_loss, null_text = (
        clean_lines(table(spark, [*rows, (4, None)])).orderBy("doc_id").collect()
    )
    assert (clean.kept, clean.lost_share, clean.clean_text) == (True, 0, body)
    assert (with_boilerplate.kept, with_boilerplate.clean_text) == (True, body)
    assert (
        with_boilerplate.n_navigation_lines,
        with_boilerplate.n_boilerplate_lines,
        with_boilerplate.n_punctuation_lines,
    ) == (2, 1, 2)
    assert (high_loss.base_failed, high_loss.kept) == (False, False)
    assert (null_text.base_failed, null_text.kept, null_text.clean_text) == (
        True,
        False,
        "",
    )


def test_empty_input_returns_no_rows(spark):
    assert clean_lines(table(spark, [])).collect() == []

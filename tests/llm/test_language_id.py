"""Tests for language identification: accuracy on held-out documents and the weight of each signal."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, trim, xxhash64

from cohort_catalog.llm.language_id import (
    extract_document_signals,
    identify_languages,
    filter_identified_documents,
    extract_page_signals,
)
from cohort_catalog.llm.language_model import fit_language_model
from cohort_catalog.operators.frames import local_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    PAGE_SCHEMA,
    table,
    word,
)
from tests.support import assert_same_rows

# Two synthetic languages with disjoint alphabets and one shared word.
LETTERS = {"de": "abcdefäö", "fr": "mnopqréè"}
SHARED_WORD = "xyz"


def generate_text(language, seed, n_words=40):
    rng = Random(seed)
    return " ".join(
        [SHARED_WORD, *(word(rng, LETTERS[language]) for _ in range(n_words))]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in LETTERS
        for seed in range(60)
    ]
    return fit_language_model(
        table(
            spark,
            [*rows, (None, "nl"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_held_out = xxhash64("text") % 2 == 0
    model = fit_language_model(documents_df.filter(~is_held_out), rows_per_language=100)
    predictions = identify_languages(
        extract_document_signals(documents_df.filter(is_held_out), col("lang")), model
    ).collect()
    assert (
        sum(row.accepted and row.language == row.id for row in predictions)
        >= 0.99 * len(predictions)
        > 400
    )


def test_markup_tld_host_and_domain_signals_resolve_ambiguous_text(
    spark, model, too_large_to_broadcast
):
    hosts = {"de": "https://news.eins.co.uk/", "fr": "https://news.deux.co.uk/"}
    unambiguous_rows = [
        ("clear", generate_text(code, seed), url, code)
        for code, url in hosts.items()
        for seed in range(150)
    ]
    cases = {
        "host": (SHARED_WORD, "HTTP://user@News.Deux.co.uk:80/x", None, "fr"),
        "domain": (SHARED_WORD, "shop.eins.co.uk", None, "de"),
        "suffix": (SHARED_WORD, "https://example.fr", None, "fr"),
        "markup": (SHARED_WORD, None, "FR-ca", "fr"),
        "text over all else": (
            generate_text("de", 999, 50_000),
            hosts["fr"],
            "fr",
            "de",
        ),
        "foreign": (
            "これは知らない言語で書かれた文です。" * 3,
            hosts["de"],
            "de",
            None,
        ),
        "letterless": ("12 345 !!! 😀", hosts["de"], "de", None),
        "empty": ("", hosts["de"], "de", None),
        None: (None, None, None, None),
    }
    rows = [
        *unambiguous_rows,
        ("open", SHARED_WORD, "https://example.org", None),
        *((name, *case[:3]) for name, case in cases.items()),
    ]
    signals_df = local_table(
        spark, rows, "id string, text string, url string, declared string"
    ).withColumn("host", lit(1))
    predictions = identify_languages(signals_df, model).collect()
    by_id = {row.id: row for row in predictions}
    assert len(predictions) == len(rows) and model.languages == ("de", "fr")
    assert {name: (by_id[name].language, by_id[name].accepted) for name in cases} == {
        name: (case[3], case[3] is not None) for name, case in cases.items()
    }
    assert not by_id["open"].accepted and by_id["open"].confidence == pytest.approx(
        0.5, abs=0.05
    )


def test_extracts_visible_text_and_declared_language_from_pages(spark):
    html_pages = [
        '<HTML class=x xml:lang="de-AT"><script>if (a<b) c()</script><p>Text&nbsp;<!-- <b> --></p>',
        '<html data-slang=no><meta content="fr" http-equiv="Content-Language">Texte<style>p {}',
        None,
    ]
    signals_df = extract_page_signals(
        table(
            spark,
            [(page_id, None, html) for page_id, html in enumerate(html_pages)],
            PAGE_SCHEMA,
        ),
        col("page_id"),
    )
    assert_same_rows(
        signals_df.select(trim("text"), "declared"),
        [("Text", "de"), ("Texte", "fr"), (None, None)],
    )


def test_drops_rejected_documents_and_corrects_labels(spark, model):
    german = generate_text("de", 70)
    french = generate_text("fr", 71)
    rows = [(1, german, "de", "a", 1)] * 2
    rows += [
        (1, french, "de", None, 2),
        (None, german, None, "a", None),
        (3, None, "de", "a", 0),
    ]
    accepted_df = filter_identified_documents(
        table(spark, rows, DOCUMENT_SCHEMA), model
    )
    assert accepted_df.columns[5:] == list(CONFLICTING_COLUMNS)
    assert_same_rows(
        accepted_df.drop(*CONFLICTING_COLUMNS),
        [*rows[:2], (1, french, "fr", None, 2), (None, german, "de", "a", None)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words", None, None, None)]])
def test_model_fit_without_labels_accepts_any_text_with_letters(spark, rows):
    documents_df = local_table(spark, rows, DOCUMENT_SCHEMA)
    assert_same_rows(
        filter_identified_documents(documents_df, fit_language_model(documents_df)),
        rows,
    )

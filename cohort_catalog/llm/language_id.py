"""Language identification by Bayesian fusion of text, markup and URL signals.

    posterior  ~  P(text | language) x P(declared code | language) x P(language | host)

Each row first casts a soft vote based on its text alone. The other two factors are estimated by
aggregating these votes. The host prior is smoothed hierarchically, from host to domain to TLD to
the whole corpus, and weighted towards the language associated with a country TLD. All sums are
leave-one-out, so a row's own text is counted only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from cohort_catalog.functions.text import lower
from cohort_catalog.llm.frames import (
    materialize_with_cleanup,
    select_exact_columns,
    stored,
    stored_sized,
    unpack,
)
from cohort_catalog.llm.joins import lookup_join, prefiltered_join
from cohort_catalog.llm.language_model import LanguageModel
from cohort_catalog.llm.tasks import Batches, map_batches, slice_batches
from cohort_catalog.llm.text import document_key, let, null_to_empty

# Country-specific TLDs with one predominant language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN = r"(?<![^.])[^.]+\.(?:(?:ac|co|com|edu|gob|gov|net|org)\.(?=..$))?[^.]+$"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_NON_TEXT_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,10};"


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining text, markup and URL signals.

    `smoothing` is the pseudo-count, in rows, given to the parent level's prior. The reliabilities are
    prior assumptions that evidence from the corpus can outweigh.
    """

    min_confidence: float = 0.65
    smoothing: float = 5.0
    markup_reliability: float = 0.9
    suffix_reliability: float = 0.7


def identify_languages(
    signals: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the language of each `id, text, url, declared` row.

    Returns `id, language, confidence, accepted` and the text-only prediction `text_language`.

    `id` may be of any type, and `url` may be a bare hostname. The language is null if the text has no letters or is
    in a language unknown to the model. A row is accepted if it has a language with at least `min_confidence`.
    A model with no languages accepts any text that contains a letter.

    Null and empty texts are rejected. A null `declared` adds no evidence, and null URLs are grouped as one host.
    Texts are scored in full, but the scores are materialized without them. Duplicate rows and null ids are
    preserved. Ties go to the language that sorts first. Other columns are ignored.
    """
    n_classes = len(model.languages) + 1
    scored = stored(_score_texts(signals, model))
    aggregates = _sum_votes("vote", n_classes).alias("votes"), F.count("*").alias(
        "n_rows"
    )
    grouped_votes = stored(scored.groupBy("host", "declared").agg(*aggregates))
    corpus_votes = grouped_votes.agg(_sum_votes("votes", n_classes)).first()[0]
    corpus_votes = array(*(lit(votes or 0.0) for votes in corpus_votes))

    declared_votes = grouped_votes.groupBy("declared").agg(
        _sum_votes("votes", n_classes).alias("declared_votes"),
        F.sum("n_rows").alias("n_rows"),
    )
    enriched = lookup_join(
        scored,
        declared_votes,
        "declared",
        spread_by="draw",
        payload_bytes=8 * n_classes,
    ).drop("n_rows")
    hosts = _aggregate_host_votes(grouped_votes, n_classes)
    enriched = lookup_join(
        enriched,
        hosts,
        "host",
        spread_by="draw",
        payload_bytes=2 * length("host") + 24 * n_classes,
    )

    context_weights = _times(
        _host_prior(corpus_votes, model, config),
        _markup_likelihood(corpus_votes, model, config),
    )
    fused = enriched.withColumn(
        "posterior", _normalize_weights(_times(col("likelihood"), context_weights))
    )
    language = _most_likely_language("posterior", model)
    confidence = array_max("posterior")
    accepted = (
        language.isNotNull() & (confidence >= config.min_confidence)
        if model.languages
        else col("has_letter")
    )
    return fused.select(
        "id",
        language.alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
        _most_likely_language("likelihood", model).alias("text_language"),
    )


def extract_page_signals(pages: DataFrame, key: Column) -> DataFrame:
    """Build the `identify_languages` input from raw pages (`url, html`), using `key` as the id."""
    declared = coalesce(
        *(
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    visible_text = regexp_replace("html", _NON_TEXT_PATTERN, " ")
    return pages.select(
        key.alias("id"), visible_text.alias("text"), "url", declared.alias("declared")
    )


def extract_document_signals(documents: DataFrame, key: Column) -> DataFrame:
    """Build the `identify_languages` input from plain documents (`text, source`).

    These have no markup to declare a language, and `source` is used as the host.
    """
    return documents.select(
        key.alias("id"), "text", col("source").alias("url"), lit("").alias("declared")
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Return accepted `documents` (`doc_id, text, source, lang`) with all columns and `lang` set to the prediction."""
    key = struct(document_key().alias("document"), "source", "lang")
    rows = select_exact_columns(
        documents, "doc_id", "text", "source", "lang", whole_row="row"
    ).withColumn("id", key)

    def find_changes() -> DataFrame:
        predictions = identify_languages(
            extract_document_signals(rows, col("id")), model, config
        )
        changed = predictions.filter("NOT accepted OR NOT language <=> id.lang")
        return changed.select("id", "accepted", "language").distinct()

    payload_bytes = octet_length(concat_ws("", "id.source", "id.lang", "language"))
    changes = materialize_with_cleanup(
        documents.sparkSession, find_changes, lambda df: stored_sized(df, payload_bytes)
    )
    accepted = prefiltered_join(rows, changes, "id", "left").filter(
        "accepted IS NOT FALSE"
    )
    return unpack(
        accepted, lang=when(col("accepted"), col("language")).otherwise(col("lang"))
    )


def _score_texts(signals: DataFrame, model: LanguageModel) -> DataFrame:
    rows = select_exact_columns(signals, "id", "text", "url", "declared").select(
        "id",
        lower(regexp_extract(null_to_empty("url"), _HOST, 1)).alias("host"),
        regexp_extract(
            lower(null_to_empty("declared")), r"^\s*([a-z]{2,3})(?![a-z])", 1
        ).alias("declared"),
        "text",
    )

    def score_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            scores = model.log_likelihoods(batch["text"])
            probs = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            likelihoods = pa.ListArray.from_arrays(
                np.arange(len(probs) + 1) * probs.shape[1], probs.ravel()
            )
            has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(
                False
            )
            yield [
                batch["id"],
                batch["host"],
                batch["declared"],
                has_letter,
                likelihoods,
            ]

    score_fields = StructType.fromDDL("has_letter boolean, likelihood array<double>")
    schema = StructType([*rows.drop("text").schema, *score_fields])
    vote = transform(
        "likelihood", lambda prob: when(col("has_letter"), prob).otherwise(0.0)
    )
    return map_batches(rows, score_batches, schema).withColumns(
        {"vote": vote, "draw": monotonically_increasing_id()}
    )


def _aggregate_host_votes(grouped_votes: DataFrame, n_classes: int) -> DataFrame:
    """Return one row per host with its `n_rows`, `suffix`, and vote totals at host, domain and suffix level."""
    hosts = grouped_votes.groupBy("host").agg(
        _sum_votes("votes", n_classes).alias("host_votes"),
        F.sum("n_rows").alias("n_items"),
    )
    hosts = stored(
        hosts.withColumns(
            {
                "domain": regexp_extract("host", _DOMAIN, 0),
                "suffix": regexp_extract("host", r"\.([^.]+)$", 1),
            }
        )
    )
    enriched = hosts
    for level in ("domain", "suffix"):
        votes = _sum_votes("host_votes", n_classes).alias(f"{level}_votes")
        totals = hosts.groupBy(level).agg(votes, F.count("*").alias("n_rows"))
        payload_bytes = length(level) + 8 * n_classes
        enriched = lookup_join(
            enriched, totals, level, spread_by="host", payload_bytes=payload_bytes
        ).drop("n_rows")
    return enriched.drop("domain").withColumnRenamed("n_items", "n_rows")


def _host_prior(
    corpus_votes: Column, model: LanguageModel, config: FusionConfig
) -> Column:
    entries = (
        f"'{suffix}', '{language}'"
        for language, suffixes in TLDS_BY_LANGUAGE.items()
        for suffix in suffixes
    )
    language_by_tld = expr(f"map({', '.join(entries)})")
    tld_likelihood = _hint_likelihood(
        try_element_at(language_by_tld, "suffix"), config.suffix_reliability, model
    )
    prior = _normalize_weights(
        _times(
            transform(_leave_one_out_votes(corpus_votes), lambda votes: votes + 1),
            tld_likelihood,
        )
    )
    for level in ("suffix", "domain", "host"):
        prior = _normalize_weights(_smooth_votes(col(f"{level}_votes"), prior, config))
    return prior


def _markup_likelihood(
    corpus_votes: Column, model: LanguageModel, config: FusionConfig
) -> Column:
    """Estimate the fraction of each language's rows that declare this row's language code.

    A code declared regardless of language, such as a template default, carries less weight.
    """
    smoothed = _smooth_votes(
        col("declared_votes"),
        _hint_likelihood(col("declared"), config.markup_reliability, model),
        config,
    )
    likelihoods = zip_with(
        smoothed,
        _leave_one_out_votes(corpus_votes),
        lambda count, total: count / (total + config.smoothing),
    )
    return when(col("declared") != "", likelihoods).otherwise(
        array_repeat(lit(1.0), len(model.languages) + 1)
    )


def _hint_likelihood(code: Column, reliability: float, model: LanguageModel) -> Column:
    """Return the likelihood of the hint `code` under each class. Unknown codes match the last ("other") class."""
    matches = [
        *(code == language for language in model.languages),
        ~code.isin("", *model.languages),
    ]
    error_prob = (1 - reliability) / max(1, len(model.languages))
    return array(
        *(when(is_match, reliability).otherwise(error_prob) for is_match in matches)
    )


def _sum_votes(votes_col: str, n_classes: int) -> Column:
    return array(*(F.sum(col(votes_col)[i]) for i in range(n_classes)))


def _leave_one_out_votes(votes: Column) -> Column:
    return zip_with(
        votes, "vote", lambda total, row_vote: greatest(total - row_vote, lit(0.0))
    )


def _smooth_votes(votes: Column, prior: Column, config: FusionConfig) -> Column:
    return zip_with(
        _leave_one_out_votes(votes),
        prior,
        lambda count, prob: count + config.smoothing * prob,
    )


def _times(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, normalize)


def _most_likely_language(probs_col: str, model: LanguageModel) -> Column:
    languages = array(*map(lit, model.languages)).cast("array<string>")
    best_index = (array_position(probs_col, array_max(probs_col)) - 1).cast("int")
    return when(col("has_letter"), get(languages, best_index))

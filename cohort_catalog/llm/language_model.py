"""Naive Bayes language identification model over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cohort_catalog.llm.frames import select_exact_columns
from cohort_catalog.llm.tasks import Batches, map_batches, slice_batches, text_bytes
from cohort_catalog.llm.text import draw
from cohort_catalog.operators.frames import local_lookup

TRIGRAM_BITS = 16
N_TRIGRAMS = 2**TRIGRAM_BITS
# Smoothing: the fraction of each language's probability mass spread uniformly over all trigrams, seen or not.
UNSEEN_PROBABILITY_MASS = 0.01

_SPACE_BYTE = ord(" ")
_LETTERS = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities, with one row per language and a final uniform row for unknown languages."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of per-class log-likelihoods for each full text.

        Scores are divided by 3 because each byte appears in three overlapping trigrams.
        """
        trigrams, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(texts), len(self.log_probabilities)))
        has_trigrams = np.diff(offsets) > 0
        for i, weights in enumerate(self.log_probabilities):
            scores[has_trigrams, i] = np.add.reduceat(
                weights[trigrams], offsets[:-1][has_trigrams], dtype=np.float64
            )
        return scores / 3


def fit_language_model(
    training_df: DataFrame, rows_per_language: int = 5000, max_languages: int = 200
) -> LanguageModel:
    """Fit a trigram model for the `max_languages` most frequent labels in `lang`.

    Uses a hash-based sample of about `rows_per_language` texts per language. Rows with a null `lang` or `text`
    contribute no trigrams. If there are no labels, the model has no languages.
    """
    rows = select_exact_columns(training_df, "text", "lang").filter("lang IS NOT NULL")
    label_counts = sorted(
        rows.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    sample_rates = [
        (language, i, rows_per_language / n_rows)
        for i, (language, n_rows) in enumerate(label_counts)
    ]
    sampled = rows.join(
        local_lookup(
            rows.sparkSession, sample_rates, "lang string, place long, share double"
        ),
        "lang",
    )
    sampled = sampled.filter(draw("text") < col("share")).select("place", "text")
    n_cells = len(label_counts) * N_TRIGRAMS

    def count_trigrams(batches: Batches) -> Iterator[list]:
        totals = np.zeros(n_cells, np.int64)
        for batch in slice_batches(batches, "text"):
            trigrams, offsets = _hash_trigrams(batch["text"])
            np.add.at(
                totals,
                np.repeat(batch["place"].to_numpy(), np.diff(offsets)) * N_TRIGRAMS
                + trigrams,
                1,
            )
        yield [np.flatnonzero(totals), totals[totals > 0]]

    sparse_counts = (
        map_batches(sampled, count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(label_counts), N_TRIGRAMS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    has_trigrams = counts.any(axis=1)
    probs = (1 - UNSEEN_PROBABILITY_MASS) * counts[has_trigrams] / counts[
        has_trigrams
    ].sum(axis=1, keepdims=True) + UNSEEN_PROBABILITY_MASS / N_TRIGRAMS
    languages = tuple(
        language
        for (language, _), has_text in zip(label_counts, has_trigrams)
        if has_text
    )
    return LanguageModel(
        languages,
        np.log(np.vstack([probs, np.full(N_TRIGRAMS, 1 / N_TRIGRAMS)])).astype(
            np.float32
        ),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centered on each letter byte, and each text's start offset plus a final end offset."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = np.insert(_LETTERS[data], offsets, _SPACE_BYTE).astype(np.uint32)
    centers = np.flatnonzero(letters[1:-1] != _SPACE_BYTE)
    packed = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centers]
    hashed = packed * np.uint32(0x9E3779B1) >> (32 - TRIGRAM_BITS)
    return hashed.astype(np.intp), np.searchsorted(
        centers, offsets + np.arange(len(offsets))
    )

"""Line-level quality filtering, using only DataFrame operations and no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are removed.
A document is rejected if this removes too much of its text, or if it is too short or too repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohort_catalog.llm.frames import select_exact_columns
from cohort_catalog.llm.text import (
    has_word,
    let,
    split_lines,
    null_to_empty,
    total,
    word_count,
    words,
)

LINE_REJECTION_REASONS = ("boilerplate", "navigation", "punctuation")
REPEAT_WINDOW = 3

# Phrases from legal notices, consent banners and calls to action, in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "follow us on",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "mentions légales",
    "politique de confidentialité",
    "todos los derechos reservados",
    "política de privacidad",
    "aviso legal",
    "©",
)
# Menu and button labels in the same languages.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
    "share",
    "contact us",
    "startseite",
    "weiterlesen",
    "anmelden",
    "accueil",
    "lire la suite",
    "se connecter",
    "inicio",
    "leer más",
    "iniciar sesión",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r" [|>›•·/] "
_SENTENCE_TERMINATOR = r"[.!?…。！？।؟]"
_FINAL_TERMINATOR = _SENTENCE_TERMINATOR + r"[\p{Pf}\p{Pi}\p{Pe}\"'\s]*$"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Phrase matching only applies to lines of at most `short_line_chars` characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    short_line_chars: int = 160
    max_symbol_share: float = 0.1
    max_sentence_words: int = 150
    max_menu_entry_words: int = 4
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, cleaned text and a keep flag for each row of `documents` (`doc_id, text`).

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that
    duplicate an earlier line), `n_repeat_words` (words in a trigram that occurs more than once), and
    `base_failed` (too short or too repetitive). Cleaning results: the number of lines removed per rejection
    reason, `lost_share` (the fraction of characters removed), and `clean_text`. A document is `kept` unless
    it failed the base check or exceeds `max_lost_share`.

    Null text is treated as empty: all counts are 0 and it is not kept. Blank lines are preserved, and text is
    never truncated. Rows are evaluated independently, so duplicate rows and null ids pass through.
    A value equal to its threshold passes. Other columns are ignored.
    """
    texts = select_exact_columns(documents, "doc_id", "text").withColumn(
        "text", null_to_empty("text")
    )
    metrics = texts.select(
        "doc_id",
        let(words("text"), _compute_word_metrics).alias("by_word"),
        _count_matches(col("text"), _SYMBOL).alias("n_symbols"),
        let(
            F.filter(split_lines("text"), has_word),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ).alias("dups"),
        let(
            transform(split_lines("text"), lambda line: _classify_line(line, rules)),
            _summarize_cleaning,
        ).alias("cleaning"),
    )
    n_words = col("by_word.n_words")
    n_repeat_words = col("by_word.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return metrics.select(
        "doc_id",
        n_words,
        "by_word.word_chars",
        "n_symbols",
        col("dups").cast("long").alias("n_dup_lines"),
        n_repeat_words,
        base_failed.alias("base_failed"),
        (~base_failed & (col("cleaning.lost_share") <= rules.max_lost_share)).alias(
            "kept"
        ),
        "cleaning.*",
    )


def line_rejection_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of `LINE_REJECTION_REASONS` that applies to the line, or null if it passes."""
    is_short = length(line) <= rules.short_line_chars
    return (
        when(~has_word(line), lit(None))
        .when(
            is_short
            & line.rlike(f"(?iu){_build_phrase_pattern(rules.boilerplate_phrases)}"),
            "boilerplate",
        )
        .when(
            is_short
            & line.rlike(
                rf"(?iu)^\P{{L}}*{_build_phrase_pattern(rules.navigation_labels)}\P{{L}}*$"
            ),
            "navigation",
        )
        .when(_is_menu(line, rules), "navigation")
        .when(
            when(is_short, ~line.rlike(_FINAL_TERMINATOR)).otherwise(
                _is_run_on_line(line, rules)
            ),
            "punctuation",
        )
        .when(
            _count_matches(line, r"[#*$%&|<>!=~^_{}\\]")
            > rules.max_symbol_share * length(line) + 1,
            "punctuation",
        )
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _is_menu(line: Column, rules: QualityRules) -> Column:
    """Check for three or more short, delimited entries, as in a menu bar or breadcrumb trail."""
    return let(
        _count_matches(line, _MENU_SEPARATOR),
        lambda n: (n >= 2)
        & (word_count(line) - n <= rules.max_menu_entry_words * (n + 1)),
    )


def _is_run_on_line(line: Column, rules: QualityRules) -> Column:
    """Check whether a line has too few sentence terminators for its length. It need not end with one."""
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return n_spaces >= rules.max_sentence_words * _count_matches(
        line, _SENTENCE_TERMINATOR
    )


def _classify_line(line: Column, rules: QualityRules) -> Column:
    return struct(
        line.alias("line"),
        length(line).alias("n_chars"),
        line_rejection_reason(line, rules).alias("fault"),
    )


def _summarize_cleaning(judged: Column) -> Column:
    def count_rejected_lines(reason: str) -> Column:
        return (
            size(F.filter(judged, lambda line: line["fault"] == reason))
            .cast("long")
            .alias(f"n_{reason}_lines")
        )

    n_removed_chars = total(
        F.filter(judged, lambda line: line["fault"].isNotNull())["n_chars"]
    )
    return struct(
        *map(count_rejected_lines, LINE_REJECTION_REASONS),
        (n_removed_chars / greatest(total(judged["n_chars"]), lit(1))).alias(
            "lost_share"
        ),
        array_join(
            F.filter(judged, lambda line: line["fault"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def _compute_word_metrics(all_words: Column) -> Column:
    n_ngrams = greatest(size(all_words) - (REPEAT_WINDOW - 1), lit(0))
    ngram_hashes = transform(
        F.slice(all_words, 1, n_ngrams),
        lambda word, i: xxhash64(
            word, *(all_words[i + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )
    return struct(
        size(all_words).cast("long").alias("n_words"),
        length(array_join(all_words, "")).cast("long").alias("word_chars"),
        let(ngram_hashes, _count_words_in_repeated_ngrams).alias("n_repeat_words"),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near-linear in text length."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return total(new_word_counts)

    indexed_ngrams = transform(
        windows,
        lambda ngram_hash, i: struct(ngram_hash.alias("hash"), i.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words)
    )

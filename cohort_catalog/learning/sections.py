"""Naive Bayes classifier that suggests a variable's section from its text.

Each section's word distribution is smoothed by interpolating with the overall distribution. The model has
one row per word, with a weight for every section, so the vocabulary does not need to fit in memory.
Sections are the top level of the menu and are assumed to have low cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    log1p,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
    zip_with,
)

from cohort_catalog.functions.text import words
from cohort_catalog.operators.frames import (
    MAX_BROADCAST_BYTES,
    materialize,
    write_table,
)
from cohort_catalog.session import n_compute_tasks
from cohort_catalog.storage import Location

TEXT_COLUMNS = ("variable_name", "label", "definition_en")
OWN_SHARE = 0.5
MAX_COMMON_WORDS = 20_000

# Scores are fixed-point integers, so that predictions do not depend on summation order.
_SCALE = 1_000_000
_MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class SectionModel:
    """Log priors per section, and a table of per-section log weights for each word: `word, n_rows, weights`.

    `n_words` and `n_bytes` are the measured size of `words`.
    """

    priors: dict[str, int]
    words: DataFrame
    n_words: int
    n_bytes: int


def fit_section_model(examples: DataFrame, folder: Location) -> SectionModel:
    """Train on rows labelled with a `section_name`, and save the model to a new folder."""
    repartitioned = examples.select("section_name", *TEXT_COLUMNS).repartition(
        n_compute_tasks(examples.sparkSession)
    )
    # Append a null token to each row, so that the same aggregation also counts rows per section.
    tokens = repartitioned.select(
        "section_name", explode(array_append(_words(), None)).alias("word")
    )
    counts = materialize(tokens.groupBy("word", "section_name").count())
    total_exprs = (
        expr(f"sum(IF(word {predicate}, count, 0))")
        for predicate in ("IS NULL", "IS NOT NULL")
    )
    section_totals = sorted(counts.groupBy("section_name").agg(*total_exprs).collect())
    total_words = sum(n_words for _, _, n_words in section_totals)

    word_counts = (
        counts.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.sum("count").alias("n_rows"),
            map_from_entries(collect_list(struct("section_name", "count"))).alias(
                "counts"
            ),
        )
    )

    def compute_weight(section: Column, boost: Column) -> Column:
        section_fraction = coalesce(try_element_at("counts", section), lit(0)) / col(
            "n_rows"
        )
        return (_SCALE * log1p(boost * section_fraction)).cast("long")

    sections = lit([section for section, _, _ in section_totals]).cast("array<string>")
    odds = OWN_SHARE / (1 - OWN_SHARE)
    boosts = lit(
        [odds * total_words / (n_words or 1) for _, _, n_words in section_totals]
    ).cast("array<double>")
    weights = zip_with(sections, boosts, compute_weight).alias("weights")
    n_bytes = expr(
        "coalesce(sum(octet_length(word) + 8 * size(weights)), 0) AS n_bytes"
    )
    word_weights = word_counts.select("word", "n_rows", weights)
    table = write_table(
        word_weights.observe(
            metrics := Observation(), count("*").alias("n_words"), n_bytes
        ),
        folder,
    )
    priors = {
        section: int(_SCALE * math.log(n_rows)) for section, n_rows, _ in section_totals
    }
    (folder / "_priors.json").write_json(priors)
    return SectionModel(priors, table, **metrics.get)


def suggest_sections(
    model: SectionModel, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `key` columns, which must uniquely identify a row, and the `suggested_section` for each row.

    Rows with no in-vocabulary words get the most frequent section, or null if the model has no sections.
    """
    repartitioned = df.repartition(n_compute_tasks(df.sparkSession), *key)
    word_weights = _join_word_weights(
        model, repartitioned.select(*key, _words().alias("word"))
    )

    score_exprs = (
        f"coalesce(sum(weights[{index}]), 0) + {prior}"
        for index, prior in enumerate(model.priors.values())
    )
    scored = word_weights.groupBy(*key).agg(
        expr(f"CAST(array({', '.join(score_exprs)}) AS ARRAY<BIGINT>) AS scores")
    )
    argmax = expr("int(array_position(scores, array_max(scores))) - 1")
    return scored.select(
        *key,
        get(lit(list(model.priors)).cast("array<string>"), argmax).alias(
            "suggested_section"
        ),
    )


def _join_word_weights(model: SectionModel, tokenized: DataFrame) -> DataFrame:
    """Explode the `word` array and join the `weights` of in-vocabulary words.

    The most frequent words use a size-limited broadcast join. A shuffle is needed only if the model
    exceeds that limit, and it then covers only rare words, which avoids skew from hot keys.
    """
    if model.n_words <= MAX_COMMON_WORDS and model.n_bytes <= MAX_BROADCAST_BYTES:
        return tokenized.withColumn("word", explode_outer("word")).join(
            broadcast(model.words), "word", "left"
        )
    n_common = min(
        MAX_COMMON_WORDS,
        MAX_BROADCAST_BYTES // (8 * len(model.priors) + 2 * _MAX_COMMON_WORD_BYTES),
    )
    short_words = model.words.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    common_words = broadcast(
        short_words.orderBy(desc("n_rows"), "word").limit(n_common)
    )
    tokens = materialize(tokenized).withColumn("word", explode_outer("word"))
    return tokens.join(common_words, "word").union(
        tokens.join(common_words, "word", "left_anti").join(model.words, "word", "left")
    )


def _words() -> Column:
    return array_distinct(words(concat_ws(" ", *TEXT_COLUMNS)))

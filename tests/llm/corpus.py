"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohort_catalog.operators.frames import local_table

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_nr",
    "node",
    "document",
    "item",
    "n_rows",
    "_salt",
    "bucket",
    "id",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "one"),
    (9006, "Ünïcode\u00a0stays 😀 whole\u2028here ΟΔΟΣ\r\nnext\x00line"),
    (None, "a row without an id"),
    (9007, "a row that comes twice over"),
    (9007, "a row that comes twice over"),
    (9008, "two texts share this id"),
    (9008, "and this is the other one"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return local_table(spark, rows, schema).repartition(3).select("*", *extra_columns)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word(rng: Random, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(3, 8)))


def generate_prose(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate sentences of random words, about a third of which are English stop words."""
    stop_words = ["the", "of", "is"]
    words = [
        rng.choice(stop_words) if rng.random() < 0.3 else word(rng, alphabet)
        for _ in range(n_words)
    ]
    return (
        " ".join(
            token + "." * (index % 12 == 11) for index, token in enumerate(words)
        ).rstrip(".")
        + "."
    )


def perturb_words(rng: Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = word(rng)
    return " ".join(words)


def brute_force_components(
    n_rows: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each row's connected component, computed by checking every pair of rows."""
    components = [{row} for row in range(n_rows)]
    for a in range(n_rows):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    return components


def min_id(rows: Sequence[tuple], members: set[int]) -> int | None:
    return min(
        (rows[member][0] for member in members if rows[member][0] is not None),
        default=None,
    )

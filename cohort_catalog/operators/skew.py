"""Salted joins that handle skewed keys regardless of the session's adaptive query execution (AQE) settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from cohort_catalog.operators.relational import count_per_key, lookup

ROWS_PER_SALT = 50_000
MAX_SALTS = 100_000
SAMPLE_FRACTION = 0.002
# Any remaining key has less than 1/16 of the rows and is left to AQE.
MAX_SALTED_KEYS = 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys across tasks. The result is the same as a plain join.

    Hot keys in `df`, including null, are detected by sampling. Their rows are salted with the hash
    of `spread_by`, and only the matching rows in `lookup_df` are replicated. The salt is
    deterministic, so a retried task sends every row to the same partition as the failed attempt.
    """
    n_salts = _salts_per_key(df, keys)
    if n_salts is None:
        return df.join(lookup_df, list(keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    max_rows: int,
    how: str = "left",
) -> DataFrame:
    """Like `salted_join`, but skip sampling if `max_rows`, an upper bound on the size of `df`, rules out hot keys."""
    if can_have_hot_key(max_rows):
        return salted_join(df, lookup_df, [key], spread_by, how)
    return lookup(df, lookup_df, key, how)


def can_have_hot_key(n_rows: int) -> bool:
    """Return whether a single key with `n_rows` rows would need salting."""
    return n_rows > ROWS_PER_SALT


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts that a row's key needs, or None if there are no hot keys."""
    samples_per_salt = ROWS_PER_SALT * SAMPLE_FRACTION
    counts = count_per_key(df.select(*keys).sample(SAMPLE_FRACTION, seed=0), *keys)
    hot = (
        counts.filter(col("n_rows") > samples_per_salt)
        .orderBy(desc("n_rows"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    when_clauses = [
        when(
            reduce(and_, (col(key).eqNullSafe(row[key]) for key in keys)),
            min(math.ceil(row.n_rows / samples_per_salt), MAX_SALTS),
        )
        for row in hot
    ]
    return coalesce(*when_clauses, lit(1)) if when_clauses else None

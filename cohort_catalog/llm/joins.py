"""Join helpers that handle key skew and minimize the amount of text shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cohort_catalog.llm.frames import SizedTable, stored, stored_sized
from cohort_catalog.operators.relational import count_per_key
from cohort_catalog.session import n_compute_tasks

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1000
ROWS_PER_SALT = 100
# Maximum number of 64-bit words (one per row) in a bitmap filter, about 20 MB when broadcast.
SIEVE_WORDS = 2**19


def salted_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join on a non-null `key`, salting the hot keys in `df` with a hash of `spread_by` to reduce skew.

    `sizes` (default: `other`) must have one row per key with its count in `n_rows`. Only hashes of the hottest
    keys are broadcast. Their rows in `other` are replicated once per salt, so the result matches an unsalted join.
    """
    hot_keys = (other if sizes is None else sizes).filter(col("n_rows") > ROWS_PER_SALT)
    hot_keys = hot_keys.select(xxhash64(key).alias("_heavy"), "n_rows").orderBy(
        desc("n_rows"), "_heavy"
    )
    n_salts = least(
        ceil(F.max("n_rows") / ROWS_PER_SALT), lit(n_compute_tasks(df.sparkSession))
    )
    salt_counts = broadcast(
        hot_keys.limit(MAX_SALTED_KEYS).groupBy("_heavy").agg(n_salts.alias("_n_salts"))
    )

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        with_counts = frame.withColumn("_heavy", xxhash64(key)).join(
            salt_counts, "_heavy", "left"
        )
        return with_counts.withColumn("_salt", salt).drop("_heavy", "_n_salts")

    salt_factor = coalesce("_n_salts", lit(1))
    replicated = add_salt(other, explode(sequence(lit(0), salt_factor - 1)))
    return (
        add_salt(df, pmod(xxhash64(spread_by), salt_factor))
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join to per-key aggregates that include `n_rows`. Broadcast them if small, otherwise use a salted join."""
    table, is_small = stored_sized(lookup, payload_bytes)
    return (
        df.join(broadcast(table), key, how)
        if is_small
        else salted_join(df, table, key, spread_by, how)
    )


def prefiltered_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner-join like `lookup_join`, but prefilter `df` before any shuffle. Use when few rows match `lookup`."""
    table, is_small = stored_sized(lookup)
    if is_small:
        return df.join(broadcast(table), key)
    candidates, _ = _split_by_bitmap_filter(df, table, key)
    return salted_join(candidates, table, key, spread_by)


def prefiltered_join(
    df: DataFrame, other: SizedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a table that matches only some of them. Supports `inner`, `left` and `left_anti`.

    A small table is broadcast. Otherwise only the rows that may have a match are shuffled.
    """
    if other.is_small:
        return df.join(broadcast(other.table), key, how)
    candidates, unmatched = _split_by_bitmap_filter(df, other.table, key)
    joined = candidates.join(other.table, key, how)
    if how == "inner":
        return joined
    padded_columns = (
        name if name in df.columns else lit(None).alias(name) for name in joined.columns
    )
    return joined.union(unmatched.select(*padded_columns))


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Deduplicate the `a, b` pairs and look up their `a_value` and `b_value` in a key-value table."""
    pairs = joined = stored(pairs.distinct())
    for side, other in (("a", "b"), ("b", "a")):
        side_values = values.toDF(side, f"{side}_value")
        joined = salted_join(
            joined, side_values, side, spread_by=other, sizes=count_per_key(pairs, side)
        )
    return joined


def _split_by_bitmap_filter(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the materialized `table` and rows whose key definitely is not.

    Uses a broadcast bitmap of the table's hashed keys, so `key` must have the same type on both sides. With more
    keys than bits, the filter is not selective enough to be worthwhile and every row is treated as a candidate.
    """
    if table.count() > 64 * SIEVE_WORDS:
        return df, df.filter("false")
    bit_index = pmod(xxhash64(key), lit(64 * SIEVE_WORDS))
    word_index = shiftright(bit_index, 6).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = table.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    with_bitmap = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return with_bitmap.filter(is_set).select(*df.columns), with_bitmap.filter(
        ~is_set
    ).select(*df.columns)

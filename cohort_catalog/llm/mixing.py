"""Weighted source mixing by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of slots ("seats" in apportionment terms), each holding one fixed-size token block.
A source's k-th block has the quotient `target / (2k + 1)`, and seats are assigned in descending quotient
order. Consecutive seats form shards, so each shard, and each prefix of the shard sequence, matches the
target proportions at block granularity. Each source fills its seats with blocks from a seeded shuffle
of its documents, and starts a new epoch only after exhausting the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohort_catalog.llm.frames import (
    select_exact_columns,
    stored,
    materialize_lookup,
    with_running_total,
)
from cohort_catalog.llm.joins import lookup_join
from cohort_catalog.llm.text import null_to_empty
from cohort_catalog.session import n_compute_tasks

_BIDS_PER_ROW = 1024


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. `row_nr` identifies an input row, and `stream` wraps a possibly null source in a struct.

    rows: `row_nr`, and the input row as the struct `row`.
    documents: `row_nr, doc_id, stream, size, source_size, target`, and the `offset` in the shuffled source.
    seats: `seat, shard`, and the `stream` and `block` assigned to the seat.
    spans: the token ranges in each `seat` and `shard`, as `row_nr, doc_id, size, epoch, first_token, n_tokens`.
    """

    block_tokens: int
    rows: DataFrame
    documents: DataFrame
    seats: DataFrame
    spans: DataFrame

    def quotas(self) -> DataFrame:
        """Return the block count (`n_blocks`) per `shard` and `source`."""
        return self.seats.groupBy("shard", col("stream.source").alias("source")).agg(
            count("*").alias("n_blocks")
        )

    def usage(self) -> DataFrame:
        """Return each input row's tokens used across all epochs (`taken`) and the first shard it appears in."""
        token_usage = self.spans.groupBy("row_nr").agg(
            F.sum("n_tokens").alias("taken"), F.min("shard").alias("first_shard")
        )
        return self.documents.join(token_usage, "row_nr", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "stream.source",
            "first_shard",
        )

    def whole_documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is used.

        A source's last block may end mid-document. That copy is included if at least half of its tokens are used.
        """
        epoch_usage = self.spans.groupBy("row_nr", "size", "epoch").agg(
            F.sum("n_tokens").alias("taken")
        )
        copy_counts = materialize_lookup(
            epoch_usage.filter("2 * taken >= size")
            .groupBy("row_nr")
            .agg(count("*").alias("n"))
        )
        return (
            self.rows.join(copy_counts, "row_nr")
            .select("row", explode(sequence(lit(1), "n")))
            .select("row.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    shard_tokens: int = 2**24,
    blocks_per_shard: int = 2**14,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `documents` (`doc_id, source, size`) according to `weights` (`source, weight`).

    The token budget, `total_share` times the total token count, is divided among sources by weight. Each source
    is capped at `max_epochs` times its size, and any excess is redistributed to the other sources.
    Shards hold at most about `shard_tokens` tokens.

    Null is treated as a regular source. Sources without a positive weight and documents of null or zero size
    contribute no tokens. Duplicate rows and rows with null or duplicate ids count as separate documents.
    If a source has multiple weights, the maximum is used, with NaN treated as zero.
    Quotient ties are broken by source sort order. Other columns are preserved in `rows`, regardless of name.
    """
    rows = select_exact_columns(
        documents, "doc_id", "source", "size", whole_row="row"
    ).select(
        monotonically_increasing_id().alias("row_nr"),
        "doc_id",
        struct("source").alias("stream"),
        greatest("size", lit(0)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "size").alias("draw"),
        "row",
    )
    rows = stored(rows)
    sources, n_tokens = _with_token_targets(
        _summarize_sources(rows, weights), total_share, max_epochs
    )

    n_shards = max(1, math.ceil(n_tokens / shard_tokens))
    block_tokens = max(1, math.ceil(n_tokens / (n_shards * blocks_per_shard)))
    seats = _apportion_blocks(sources, round(n_tokens / block_tokens), block_tokens)
    seats = seats.withColumn("shard", expr(f"seat DIV {blocks_per_shard}"))

    shuffled = with_running_total(
        rows.drop("row"), ["stream", "draw", "row_nr"], col("size"), "position"
    )
    source_name_bytes = octet_length(null_to_empty("stream.source"))
    doc_offsets = lookup_join(
        shuffled, sources, "stream", spread_by="row_nr", payload_bytes=source_name_bytes
    ).selectExpr(
        "row_nr",
        "doc_id",
        "stream",
        "size",
        "source_size",
        "target",
        "supply",
        "position - source_start AS offset",
    )
    doc_offsets = stored(doc_offsets)
    spans = _compute_block_spans(doc_offsets, block_tokens, max_epochs).join(
        seats, ["stream", "block"]
    )
    return MixPlan(
        block_tokens,
        rows.select("row_nr", "row"),
        doc_offsets.drop("supply"),
        seats,
        spans,
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights from `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = select_exact_columns(documents, "source").distinct()
    ranked = with_running_total(sources, [asc_nulls_last("source")], lit(1), "rank")
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return ranked.select(
        "source",
        get(weights, (col("rank") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def _summarize_sources(rows: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = rows.groupBy("stream").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    sizes = with_running_total(sizes, ["stream"], col("source_size"), "source_start")
    max_weight = F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    weights = (
        select_exact_columns(weights, "source", "weight")
        .groupBy(struct("source").alias("stream"))
        .agg(max_weight)
    )
    return stored(
        sizes.join(weights, "stream", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )


def _with_token_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> tuple[DataFrame, int]:
    """Return `sources` with per-source token targets added, and the sum of those targets.

    Uses water-filling: tokens per unit of weight increase until the budget is allocated or all sources are capped.
    """
    token_cap = col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        target = least(col("weight") * tokens_per_weight, token_cap)
        is_capped = target >= token_cap
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, token_cap).otherwise(0.0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_tokens_per_weight, n_allocated = sources.agg(
            try_divide(remaining_budget, uncapped_weight),
            F.sum(F.round(target).cast("long")),
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight * (1 + 1e-12)
        ):
            return (
                sources.withColumns({"target": target, "supply": floor(token_cap)}),
                n_allocated or 0,
            )
        tokens_per_weight = next_tokens_per_weight


def _apportion_blocks(sources: DataFrame, n_seats: int, block_tokens: int) -> DataFrame:
    """Rank all available blocks by Sainte-Laguë quotient and keep the top `n_seats`.

    Block ranges are repartitioned before exploding so that a large source is spread across many tasks.
    """
    eligible_sources = sources.filter("target > 0 AND supply > 0").selectExpr(
        "stream", "target", f"(supply - 1) DIV {block_tokens} AS last"
    )
    block_ranges = eligible_sources.withColumn(
        "first", explode(sequence(lit(0), "last", lit(_BIDS_PER_ROW)))
    )
    block_ranges = block_ranges.repartition(
        n_compute_tasks(sources.sparkSession), "stream", "first"
    )
    block_ids = sequence("first", least("last", col("first") + _BIDS_PER_ROW - 1))
    candidates = block_ranges.withColumn("block", explode(block_ids))
    candidates = candidates.selectExpr(
        "stream", "block", "target / (2 * block + 1) AS quotient"
    )
    ranked = with_running_total(
        candidates, [desc("quotient"), "stream"], lit(1), "seat"
    )
    return ranked.filter(col("seat") < n_seats).drop("quotient")


def _compute_block_spans(
    doc_offsets: DataFrame, block_tokens: int, max_epochs: float
) -> DataFrame:
    """Concatenate each source's epochs and split the documents into spans at block boundaries."""

    def get_block_id(position_expr: str) -> Column:
        return expr(f"({position_expr}) DIV {block_tokens}")

    epoch_docs = doc_offsets.withColumn(
        "epoch", explode(sequence(lit(0), lit(max(1, math.ceil(max_epochs)) - 1)))
    )
    epoch_docs = epoch_docs.withColumn("low", expr("epoch * source_size + offset"))
    epoch_docs = epoch_docs.withColumn(
        "high", expr("least(low + size, supply)")
    ).filter("low < high")
    spans = epoch_docs.withColumn(
        "block", explode(sequence(get_block_id("low"), get_block_id("high - 1")))
    )
    start = greatest("low", col("block") * block_tokens)
    end = least("high", (col("block") + 1) * block_tokens)
    span_columns = (start - col("low")).alias("first_token"), (end - start).alias(
        "n_tokens"
    )
    return spans.select(
        "stream", "block", "row_nr", "doc_id", "size", "epoch", *span_columns
    )

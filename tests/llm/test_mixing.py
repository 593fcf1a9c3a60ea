"""Tests for source mixing against a sequential highest-averages (Sainte-Lague) apportionment."""

from collections import Counter
from random import Random

import pytest

from cohort_catalog.llm.mixing import assign_cyclic_weights, plan_mix
from cohort_catalog.operators.frames import local_table
from tests.llm.corpus import CONFLICTING_COLUMNS, table
from tests.support import assert_same_rows

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long"
BLOCKS_PER_SHARD = 128


def make_sized_rows():
    rng = Random(1)
    sources = ["hot"] * 8 + ["Zed", "a", "é", "", None]
    rows = [(doc_id, rng.choice(sources), rng.randint(1, 300)) for doc_id in range(400)]
    edge_cases = [
        (400, "a", 20_000),
        (401, "wordless", 0),
        (402, "a", None),
        (None, "a", 9),
        (403, "é", 50),
        (403, "é", 50),
    ]
    return rows + edge_cases


def expected_targets(rows, total_share=1.5):
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [3, 1, 2] * len(sizes),
        )
    )
    capped = {}
    while True:
        remaining_budget, remaining_weight = total_share * sizes.total() - sum(
            capped.values()
        ), sum(w for s, w in weights.items() if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return sizes, targets | capped
        capped |= newly_capped


def build_mix_plan(spark, rows, **options):
    documents_df = table(spark, rows, SIZED_DOCUMENT_SCHEMA)
    return plan_mix(
        documents_df,
        assign_cyclic_weights(documents_df, (3, 1, 2)),
        total_share=1.5,
        **options,
    )


def test_allocates_blocks_by_highest_quotient_and_fills_quotas(
    spark, without_python, too_large_to_broadcast
):
    rows = make_sized_rows()
    sizes, targets = expected_targets(rows)
    mix = build_mix_plan(
        spark, rows, shard_tokens=10_000, blocks_per_shard=BLOCKS_PER_SHARD
    )

    allocated_blocks, quotas = Counter(), Counter()
    for block_index in range(round(sum(targets.values()) / mix.block_tokens)):
        eligible_sources = [
            source
            for source in targets
            if allocated_blocks[source] * mix.block_tokens < 2 * sizes[source]
        ]
        selected_source = min(
            eligible_sources,
            key=lambda source: (
                -targets[source] / (2 * allocated_blocks[source] + 1),
                source is not None,
                source,
            ),
        )
        allocated_blocks[selected_source] += 1
        quotas[block_index // BLOCKS_PER_SHARD, selected_source] += 1
    assert_same_rows(
        mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )

    usage = mix.usage().collect()
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in usage],
        [(*row[:2], row[2] or 0) for row in rows],
    )
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=mix.block_tokens
        )
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1

    whole_documents_df = mix.whole_documents()
    assert whole_documents_df.columns == [
        "doc_id",
        "source",
        "size",
        *CONFLICTING_COLUMNS,
    ]
    expected_ids = [
        (row.doc_id,)
        for row in usage
        if row.size
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert_same_rows(whole_documents_df.select("doc_id"), expected_ids)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = local_table(spark, make_sized_rows(), SIZED_DOCUMENT_SCHEMA)
    weights_df = local_table(
        spark, [("hot", 1.0), ("a", 1.0), ("é", None)], "source string, weight double"
    )

    def collect_sample(df, seed):
        return Counter(
            plan_mix(df, weights_df, total_share=0.3, seed=seed)
            .usage()
            .filter("taken > 0")
            .collect()
        )

    baseline = collect_sample(documents_df, 0)
    assert {row.source for row in baseline} == {"hot", "a"}
    assert (
        baseline
        == collect_sample(documents_df.repartition(5), 0)
        != collect_sample(documents_df, 1)
    )


def test_duplicate_and_nan_weights_do_not_duplicate_documents(spark):
    documents_df = local_table(
        spark, [(1, "a", 100), (2, None, 100), (3, "c", 100)], SIZED_DOCUMENT_SCHEMA
    )
    weight_rows = [
        ("a", 2.0),
        ("a", 2.0),
        (None, 1.0),
        (None, 0.5),
        ("c", float("nan")),
    ]
    mix = plan_mix(
        documents_df,
        local_table(spark, weight_rows, "source string, weight double"),
        total_share=0.5,
    )
    assert_same_rows(mix.usage().select("doc_id", "taken"), [(1, 100), (2, 50), (3, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None, 0)]])
def test_empty_or_zero_size_input_samples_no_tokens(spark, rows):
    assert [row.taken for row in build_mix_plan(spark, rows).usage().collect()] == [
        0
    ] * len(rows)

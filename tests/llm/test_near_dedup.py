"""Tests for HyperMinHash estimates against exact Jaccard similarity, and duplicate clusters against brute force."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohort_catalog.llm import hyperminhash
from cohort_catalog.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cohort_catalog.llm.queries import near_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    brute_force_components,
    min_id,
    generate_prose,
    perturb_words,
    table,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, shingle_size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def expected_rows(rows, shingle_size, threshold_percent):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]

    def is_near_duplicate(a, b):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        return n_common and 100 * n_common >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        )

    clusters = brute_force_components(len(rows), is_near_duplicate)
    min_ids = [min_id(rows, cluster) for cluster in clusters]
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min_ids[i],
            row[0] == min_ids[i],
            len(clusters[i]),
        )
        for i, row in enumerate(rows)
    ]


def corpus():
    rng = Random(10)
    base_text = generate_prose(rng, 150)
    long_text = generate_prose(rng, 40_000)
    chain = [generate_prose(rng, 120)]
    for _ in range(25):
        chain.append(perturb_words(rng, chain[-1], 2))
    variants = [perturb_words(rng, base_text, rng.randint(0, 7)) for _ in range(120)]
    texts = [
        *variants,
        *(perturb_words(rng, variant, 1) for variant in variants[:50]),
        *[generate_prose(rng, 30)] * 150,
        *chain,
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(40)),
        long_text,
        perturb_words(rng, long_text, 300),
        long_text[:100_000] + generate_prose(rng, 20_000),
        " ".join(map(str, range(19))),
        " ".join(map(str, range(22))),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


def build_sketches(hash_sets):
    return hyperminhash.sketch([np.sort(hashes) for hashes in hash_sets])


@pytest.mark.parametrize("size", [20, 300, 50_000])
def test_jaccard_estimates_are_unbiased_and_pairs_at_threshold_share_lsh_band(size):
    rng, errors = np.random.default_rng(size), []
    for _ in range(100):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        registers = build_sketches([hashes[size // 10 :], hashes[: -size // 10]])
        estimate, _ = hyperminhash.estimate_jaccard(
            registers[0], size * 0.9, registers[1:], np.array([size * 0.9])
        )
        errors.append(estimate[0] - 0.8)
        assert np.equal(
            *hyperminhash.band_keys(
                registers, hyperminhash.choose_band_width(0.8, 1e-5)
            )
        ).any()
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).max() < 0.1


def test_expected_collisions_match_observed_collisions_for_unrelated_sets():
    registers = build_sketches(
        np.random.default_rng(0).integers(0, 2**64, (200, 5000), np.uint64)
    )
    collision_counts = [
        np.count_nonzero(registers[:i] == registers[i], axis=1) for i in range(1, 200)
    ]
    expected = hyperminhash.expected_collisions(5000, np.array([5000]))[0]
    assert np.concatenate(collision_counts).mean() == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize(
    "texts", [[None], ["", " "], [text for _, text in EDGE_CASE_TEXTS]]
)
def test_shingling_handles_short_empty_and_null_texts(texts):
    hash_sets = hyperminhash.hash_shingles(
        pa.array(["cut off", *texts], pa.string())[1:], 5
    )
    assert [len(hashes) for hashes in hash_sets] == [
        len(shingles(text, 5)) for text in texts
    ]
    assert len(hyperminhash.band_keys(hyperminhash.sketch(hash_sets), 6)) == len(texts)


def test_small_tiles_and_salting_preserve_clusters(spark, too_large_to_broadcast):
    rows = corpus()
    clusters_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(3, 85, tile_shingles=12_000)
    )
    assert_same_rows(clusters_df, expected_rows(rows, 3, 85))


def test_sample_clusters_match_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(near_dedup(spark, sample_dir), expected_rows(rows, 3, 85))


def test_keeps_one_row_per_cluster(spark):
    rows = corpus()
    deduplicated_df = drop_near_duplicates(table(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    representatives = {
        row for row, result in zip(rows, expected_rows(rows, 5, 80)) if result[3]
    }
    assert_same_rows(deduplicated_df.drop(*CONFLICTING_COLUMNS), list(representatives))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []

"""Test spot signatures against a Python reference, and clustering against brute-force pairwise comparison."""

from random import Random

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohort_catalog.llm.spotsigs import (
    ANCHORS,
    fingerprint,
    pruned_jaccard,
    cluster_by_signatures,
    spot_signatures,
)
from cohort_catalog.operators.frames import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    min_id,
    generate_prose,
    perturb_words,
    table,
)
from tests.support import assert_same_rows


def signatures(text, chain=3, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    lookaheads = [
        [word for word in words[i + 1 : i + 60] if word not in ANCHORS]
        for i in range(len(words))
    ]
    candidates = (
        (word, *lookahead[distance - 1 :: distance][:chain])
        for word, lookahead in zip(words, lookaheads)
    )
    anchored = {candidate for candidate in candidates if candidate[0] in ANCHORS}
    fallback_shingles = {
        tuple(words[i::distance][: chain + 1]) for i in range(min(len(words), 500))
    }
    return (
        {signature for signature in anchored if len(signature) > 1}
        or fallback_shingles
        or {text or ""}
    )


def jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("chain", "distance"), [(3, 1), (2, 2)])
def test_similarity_matches_signature_jaccard_unless_pruned_by_size(
    spark, without_python, chain, distance
):
    rng = Random(11)
    texts = [generate_prose(rng, rng.randint(5, 200)) for _ in range(60)]
    edge_cases = [
        *(text for _, text in EDGE_CASE_TEXTS),
        "the of the",
        "!!!",
        "no anchors anywhere here at all",
    ]
    pairs = [
        (text, perturb_words(rng, text, 3)[: rng.randint(1, 1500)]) for text in texts
    ]
    pairs += [(a, b) for a in edge_cases for b in edge_cases]
    left, right = (
        spot_signatures(name, chain=chain, distance=distance) for name in "ab"
    )
    pairs_df = local_table(spark, pairs, "a string, b string").withColumns(
        {"own": left, "other": right}
    )
    left, right = col("own"), col("other")
    for a, b, size, same_fingerprint, similarity in pairs_df.select(
        "a",
        "b",
        F.size(left),
        fingerprint(left) == fingerprint(right),
        pruned_jaccard(left, right, 0.5),
    ).collect():
        a, b = signatures(a, chain, distance), signatures(b, chain, distance)
        assert (size, same_fingerprint) == (len(a), a == b)
        assert similarity == (
            jaccard(a, b) if 2 * min(len(a), len(b)) >= max(len(a), len(b)) else 0
        )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = f"{generate_prose(Random(12), 80)} Three last words."
    with_boilerplate = f"Home | News | Sport\n{article.upper()}\nContact Imprint"
    texts_df = local_table(spark, [(article,), (with_boilerplate,)], "text string")
    assert texts_df.select(fingerprint(spot_signatures("text"))).distinct().count() == 1


def test_clusters_match_brute_force(spark, without_python):
    rng = Random(13)
    base_text = generate_prose(rng, 200)
    long_text = generate_prose(rng, 20_000)
    edit_chain = [generate_prose(rng, 150)]
    for _ in range(15):
        edit_chain.append(
            perturb_words(rng, edit_chain[-1], 3) + " " + generate_prose(rng, 6)
        )
    variants = [perturb_words(rng, base_text, rng.randint(0, 9)) for _ in range(130)]
    texts = [
        *variants,
        *(perturb_words(rng, text, 2) for text in variants[:30]),
        *edit_chain,
        long_text,
        long_text[5000:],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    signature_sets = [signatures(text) for _, text in rows]
    clusters = brute_force_components(
        len(rows), lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    )
    expected = [
        (row[0], len(sigs), min_id(rows, cluster), len(cluster))
        for row, sigs, cluster in zip(rows, signature_sets, clusters)
    ]
    assert_same_rows(
        cluster_by_signatures(table(spark, rows)).drop("fingerprint"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_signatures(table(spark, [])).collect() == []

"""Test tokenization, token files and sequence packing against the tokenizers library and exhaustive search."""

import json
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohort_catalog.llm import tokenizing
from cohort_catalog.llm.bins import best_fit_decreasing, lower_bound
from cohort_catalog.llm.packing import tokenize_and_chunk, pack
from cohort_catalog.llm.tasks import open_file
from cohort_catalog.llm.token_files import (
    TokenFile,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from cohort_catalog.llm.tokenizing import Vocabulary
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_prose, table
from tests.support import assert_same_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def reference_encode(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def unpack_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def corpus():
    rng = Random(5)
    typical_docs = [
        (i * 3 - 50, generate_prose(rng, rng.randint(1, 400))) for i in range(150)
    ]
    return [*typical_docs, *EDGE_CASE_TEXTS, (700, generate_prose(rng, 30_000))]


def generate_random_texts():
    rng = Random(6)
    fragments = [
        *"  \n\t\r.,!'\"é\u0301Σİ7×\u00a0\u0085\u2003\u3000\x1c😀",
        "'s",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    return [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)),
    ]


def assert_matches_reference_tokenizer(vocabulary):
    texts = generate_random_texts()
    for batch in (texts[:2], texts[:900], texts[700:], [""]):
        ids, offsets = vocabulary.encode(pa.array(batch, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_encode(vocabulary, batch)


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_reference_when_cache_overflows(
    monkeypatch, name, specials_as_text
):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 20_000)
    vocabulary = Vocabulary.load(name, specials_as_text=specials_as_text)
    assert tokenizing._encoder(vocabulary.definition, specials_as_text)._by_word
    assert_matches_reference_tokenizer(vocabulary)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load(BYTE_BPE).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(Vocabulary(json.dumps(definition)))


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(0, 2**bits, 95), 2**bits - 1)
    packed = pack_bits(ids, bits)
    expected_int = sum(
        token_id << (i * bits) for i, token_id in enumerate(ids.tolist())
    )
    assert packed == expected_int.to_bytes(12 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == ids.tolist()


def test_token_files_round_trip_in_order_and_support_random_access(spark, work):
    vocabulary = Vocabulary.load(BYTE_BPE)
    rows = corpus()
    output_dir = work / "a folder"
    expected = list(
        zip(
            (row[0] for row in rows),
            reference_encode(vocabulary, (row[1] for row in rows)),
        )
    )
    manifest = (
        write_token_files(table(spark, rows), output_dir, vocabulary)
        .orderBy("start")
        .collect()
    )

    actual = read_token_files(output_dir).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == list(
        accumulate([0, *(row.n_tokens for row in actual[:-1])])
    )

    all_token_ids = [
        token_id for row in actual for token_id in unpack_token_ids(row.ids)
    ]
    assert len(manifest) > 4
    for entry in manifest:
        with open_file(f"{output_dir.uri}/{entry.file}") as stream:
            token_file = TokenFile(stream)
            assert (
                token_file.bits == 16
                and stream.size()
                < 2.01 * token_file.n_ids + 17 * entry.n_documents + 128
            )
            start, end = token_file.n_ids // 3, token_file.n_ids - 5
            assert (
                token_file.ids(start, end).tolist()
                == all_token_ids[entry.start + start : entry.start + end]
            )
            assert (
                entry.first_doc_id,
                token_file.document(entry.first_doc_id).tolist(),
            ) in expected


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFile(pa.BufferReader(bytes(100)))


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [i for i, load in enumerate(loads) if load + first <= capacity]
    candidates = {
        (*loads[:i], loads[i] + first, *loads[i + 1 :]) for i in feasible_bins
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in {*candidates, (*loads, first)}
    )


def test_lower_bound_never_exceeds_optimum_and_is_often_tighter_than_total_length_bound():
    rng, n_tighter = Random(7), 0
    for _ in range(400):
        capacity = rng.randint(1, 40)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins = best_fit_decreasing(lengths, capacity)
        bound = lower_bound(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            -(-lengths.sum() // capacity)
            <= bound
            <= optimal_bin_count(lengths.tolist(), capacity)
            <= bins.max() + 1
        )
        n_tighter += bound > -(-lengths.sum() // capacity)
    assert n_tighter > 40


def assert_gapless(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length or 0)):
        assert chunk.offset == sum(
            previous.length or 0 for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + (chunk.length or 0) <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_splits_only_long_documents_and_packs_every_token(spark):
    vocabulary = Vocabulary.load(WORD_BPE)
    rows = corpus()
    packing = pack(tokenize_and_chunk(table(spark, rows), vocabulary, 512), 512)
    chunks = packing.pieces.collect()
    expected = [
        (doc_id, start // 512, start, ids[start : start + 512])
        for (doc_id, _), ids in zip(
            rows, reference_encode(vocabulary, (row[1] for row in rows))
        )
        for start in range(0, len(ids), 512)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.piece, row.start, unpack_token_ids(row.ids))
            for row in chunks
        ],
        expected,
    )
    sequences = assert_gapless(chunks, 512)
    assert len(sequences) <= 1.02 * sum(row.length for row in chunks) / 512
    concatenated = [
        (seq_id, b"".join(chunk.ids for chunk in seq_chunks))
        for seq_id, seq_chunks in sequences.items()
    ]
    assert_same_rows(packing.sequences().select("sequence_id", "ids"), concatenated)


def test_exchanges_between_underfilled_partitions_reduce_sequence_count(
    spark, too_large_to_broadcast
):
    rng = Random(8)
    lengths = [None, *(rng.randint(15, 60) for _ in range(3000))]
    chunks_df = table(
        spark, [(length, "old") for length in lengths], "length long, offset string"
    )
    n_sequences = []
    for exchanges in (0, 2):
        packing = pack(chunks_df, 100, partition_pieces=150, exchanges=exchanges)
        assert packing.pieces.columns == [
            "length",
            "offset",
            *CONFLICTING_COLUMNS,
            "sequence_id",
        ]
        packed_chunks, certificates = (
            packing.pieces.collect(),
            packing.certificates.collect(),
        )
        n_sequences.append(len(assert_gapless(packed_chunks, 100)))
        assert (
            len(packed_chunks) == 3001
            and sum(row.n_sequences for row in certificates) == n_sequences[-1]
        )
        assert all(row.n_sequences >= row.lower_bound for row in certificates)
    assert n_sequences[1] < n_sequences[0]


def test_empty_input_produces_no_files_or_sequences(spark, work):
    assert (
        write_token_files(
            table(spark, []), work / "tokens", Vocabulary.load(BYTE_BPE)
        ).collect()
        == []
    )
    assert read_token_files(work / "tokens").collect() == []
    assert (
        pack(
            tokenize_and_chunk(table(spark, []), Vocabulary.load(WORD_BPE))
        ).pieces.collect()
        == []
    )

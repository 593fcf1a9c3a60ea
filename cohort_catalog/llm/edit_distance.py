"""Column expressions for candidate generation and verification in edit-distance similarity joins."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_union,
    bit_count,
    bitwise_not,
    call_function,
    floor,
    get,
    getbit,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cohort_catalog.llm.text import let

# The diagonal band plus a carry bit must fit in a signed 64-bit integer.
MAX_EDITS = 30


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return distinct blocking keys for the text's `max_edits + 1` segments, then for its shifted substrings.

    Up to `max_edits` edits leave at least one segment intact, so the result includes a segment key of every text
    within `max_edits` of equal or shorter length. See Li et al., "Pass-Join" (2011). Here adjacent lengths
    share a segment width, which is part of the key, so a text probes at most two indexes instead of one per length.
    """
    width = _segment_width(length, max_edits)
    min_width = _segment_width(length - max_edits, max_edits)
    narrower_keys = when(
        min_width < width, _segment_keys_for_width(text, min_width, max_edits)
    ).otherwise(array())
    return array_union(_segment_keys_for_width(text, width, max_edits), narrower_keys)


def alphabet_keys(text: Column, max_edits: int, seed: int) -> Column:
    """Return blocking keys by hash-partitioning the alphabet into `2 * max_edits + 1` groups.

    Each key hashes the text's characters from one group, in order. An edit affects at most two groups,
    so texts within `max_edits` share at least one key, while texts with different words rarely share any.
    """
    n_groups = 2 * max_edits + 1

    def build_keys(char_hashes: Column) -> Column:
        def hash_group(group: int) -> Column:
            return xxhash64(
                lit(group), F.filter(char_hashes, lambda x: pmod(x, n_groups) == group)
            )

        return array(*map(hash_group, range(n_groups)))

    return let(
        transform(split(text, ""), lambda char: F.hash(char, lit(seed))), build_keys
    )


def parities(text: Column) -> Column:
    """Return two bitmasks with the count parity of each bucket of characters (`singles`) and bigrams (`pairs`)."""

    def parity_mask(bits: Column) -> Column:
        one = lit(1).cast("long")
        return aggregate(
            bits,
            one,
            lambda acc, bit: acc.bitwiseXOR(call_function("shiftleft", one, bit)),
        )

    def build_masks(codes: Column) -> Column:
        bigrams = transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
        return struct(
            parity_mask(codes).alias("singles"), parity_mask(bigrams).alias("pairs")
        )

    return let(transform(split(text, ""), lambda char: F.ascii(char)), build_masks)


def passes_parity_filter(a: Column, b: Column, max_edits: int) -> Column:
    """Return false if the `parities` of two texts prove that their distance exceeds `max_edits`.

    One edit flips at most two unigram bits and four bigram bits.
    """
    n_unigram_diffs, n_bigram_diffs = (
        bit_count(a[field].bitwiseXOR(b[field])) for field in ("singles", "pairs")
    )
    return (n_unigram_diffs <= 2 * max_edits) & (n_bigram_diffs <= 4 * max_edits)


def within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most `max_edits`.

    The common prefix and suffix are trimmed, and the remainders are compared with `_banded_distance`.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    pair = when(F.length(a) >= F.length(b), array(a, b)).otherwise(array(b, a))
    without_prefix = let(pair, lambda texts: _trim_common_affix(texts, F.left, F.right))
    trimmed = let(
        without_prefix, lambda texts: _trim_common_affix(texts, F.right, F.left)
    )
    char_arrays = transform(trimmed, lambda text: array_remove(split(text, ""), ""))
    distance = let(
        char_arrays, lambda arrays: _banded_distance(arrays[0], arrays[1], max_edits)
    )
    return (F.abs(F.length(a) - F.length(b)) <= max_edits) & (distance <= max_edits)


def _segment_width(length: Column, max_edits: int) -> Column:
    return (floor(length / (2 * (max_edits + 1))) * 2).cast("int")


def _segment_keys_for_width(text: Column, width: Column, max_edits: int) -> Column:
    """Return the segment and shifted-substring keys for one segment width.

    The last segment is anchored to the end of the text, so it never needs to be shifted.
    """

    def hash_segment(segment: int, shift: int = 0) -> Column:
        part = (
            F.right(text, width)
            if segment == max_edits
            else substr(text, width * segment + shift + 1, width)
        )
        return xxhash64(width, lit(segment), part)

    shifted_keys = (
        hash_segment(segment, shift)
        for segment in range(max_edits)
        for shift in range(-min(segment, max_edits - segment), segment + 1)
        if shift
    )
    return array(*map(hash_segment, range(max_edits + 1)), *shifted_keys)


def _trim_common_affix(
    texts: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Trim the common prefix or suffix from two texts (longer first), finding its length by binary search."""
    longer, shorter = texts[0], texts[1]

    def extend_affix(affix_length: Column, exponent: Column) -> Column:
        candidate = affix_length + call_function("shiftleft", lit(1), exponent)
        is_common = (candidate <= F.length(shorter)) & (
            take_affix(longer, candidate) == take_affix(shorter, candidate)
        )
        return when(is_common, candidate).otherwise(affix_length)

    def strip_affix(affix_length: Column) -> Column:
        return transform(
            texts, lambda text: take_remainder(text, F.length(text) - affix_length)
        )

    exponents = sequence(log2(F.length(shorter) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(exponents, lit(0), extend_affix, strip_affix)


def _banded_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays, or some value above `max_edits` if it exceeds that limit.

    Uses the banded bit-parallel method from Hyyrö, "A bit-vector algorithm for computing Levenshtein and
    Damerau edit distances" (2003). Each column of the distance matrix is encoded as two bit vectors that mark
    positive and negative vertical deltas: `vp` and `vn`, stored as `rises` and `falls`. As in the paper,
    `hp` and `hn` mark the horizontal deltas and `d0` marks zero diagonal deltas.
    """

    def make_state(vp: Column, vn: Column, distance: Column, column: Column) -> Column:
        return struct(
            vp.alias("rises"),
            vn.alias("falls"),
            distance.alias("distance"),
            column.alias("column"),
        )

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    length_diff = size(longer) - size(shorter)

    def advance(state: Column, char: Column) -> Column:
        vp = state["rises"]
        vn = state["falls"]
        column = state["column"]

        def compute_d0(match_mask: Column) -> Column:
            carry_mask = (
                match_mask.bitwiseAND(vp) + vp.bitwiseAND(band_mask)
            ).bitwiseXOR(vp)
            return bitwise_or(carry_mask, match_mask, vn).bitwiseAND(band_mask)

        def update_state(d0: Column) -> Column:
            hp = bitwise_or(vn, bitwise_not(bitwise_or(d0, vp)))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = shiftright(d0, 1)
            distance = state["distance"] + 1 - getbit(d0, max_edits + length_diff)
            next_vp = bitwise_or(hn, bitwise_not(bitwise_or(shifted_d0, hp)))
            return make_state(next_vp, shifted_d0.bitwiseAND(hp), distance, column + 1)

        match_mask = bitwise_or(
            *(
                when(
                    get(longer, column + (bit - max_edits)) == char,
                    lit(1 << bit).cast("long"),
                ).otherwise(0)
                for bit in range(2 * max_edits + 1)
            )
        )
        return when(state["distance"] > max_edits, state).otherwise(
            let(let(match_mask, compute_d0), update_state)
        )

    band_mask = (1 << (2 * max_edits + 1)) - 1
    initial_vn = (1 << max_edits) - 1
    initial_state = make_state(
        lit(~initial_vn).cast("long"), lit(initial_vn).cast("long"), length_diff, lit(0)
    )
    return aggregate(shorter, initial_state, advance, lambda state: state["distance"])

"""Tests that token ids match the tokenizer, packings are complete and compact, and reduction preserves optimality."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillcast.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    fix_dominant_bins,
    pack_histogram,
)
from tillcast.llm.packing import TOKEN_TYPE
from tillcast.llm.queries import packed_pieces
from tillcast.llm.tokens import make_text_encoder

CAPACITY = 30


@cache
def fewest_bins(items, loads=()):
    if not items:
        return len(loads)
    choices = [
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(choice)))
        for choice in choices
        if max(choice) <= CAPACITY
    )


def reference_pieces(tokenizer, doc_id, text, capacity):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for piece_index, start in enumerate(range(0, len(ids), capacity)):
        tokens = ids[start : start + capacity]
        yield doc_id, piece_index, start, len(tokens), np.array(
            tokens, TOKEN_TYPE
        ).tobytes()


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 15), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed, remaining_counts = fix_dominant_bins(Counter(items), CAPACITY)
    remaining_items = tuple(sorted(Counter(remaining_counts).elements()))
    assert sorted(
        [
            *remaining_items,
            *(item for lengths, bins in fixed for item in lengths * bins),
        ]
    ) == sorted(items)
    assert all(sum(pattern.lengths) <= CAPACITY for pattern in fixed)
    assert sum(pattern.bins for pattern in fixed) + fewest_bins(
        remaining_items
    ) == fewest_bins(tuple(sorted(items)))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        if feasible_loads := [load for load in loads if load + item <= CAPACITY]:
            loads[loads.index(max(feasible_loads))] += item
        else:
            loads.append(item)
    patterns = best_fit_decreasing(Counter(items), CAPACITY)
    assert sorted(
        sum(lengths) for lengths, bins in patterns for _ in range(bins)
    ) == sorted(loads)


def test_reduction_fixes_dominant_pairs_and_triples_at_any_count():
    large_count = 10**12
    assert pack_histogram({7: large_count, 3: large_count}, 10) == [
        BinPattern((7, 3), large_count)
    ]
    assert fix_dominant_bins({50: 2, 26: 2, 22: 2}, 100) == (
        [BinPattern((50, 50), 1)],
        {26: 2, 22: 2},
    )
    assert fix_dominant_bins({51: 2, 26: 2, 22: 2}, 100) == (
        [BinPattern((51, 26, 22), 2)],
        {},
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    encode = make_text_encoder(tokenizer)
    words = st.tuples(
        st.text(st.characters(max_codepoint=0x24F, categories=["L"])),
        st.text(punctuation),
    ).map("".join)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.text() | words).map(" ".join))
    def assert_matches_tokenizer(text):
        assert encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]

    assert_matches_tokenizer()

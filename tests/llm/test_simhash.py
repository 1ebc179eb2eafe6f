"""Tests for SimHash fingerprints, anchor covering and connected components against brute-force references."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from tillcast.llm.anchor_covering import choose_block_count, split_bits
from tillcast.llm.queries import simhash_near_duplicates

FINGERPRINTS_SCHEMA = "id long, fingerprint long"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def flip_random_bits(value, num_bits, rng):
    return (
        (value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) + 2**63
    ) % 2**64 - 2**63


def test_large_corpus_uses_wider_blocks_and_more_anchors():
    assert [
        choose_block_count(count, 4) for count in (0, 10**8, 10**9, 10**11)
    ] == [3, 3, 2, 2]
    assert [
        round(sum(block.replicas for block in split_bits(num_blocks, 4)))
        for num_blocks in (3, 2)
    ] == [32, 188]
    assert (
        sum(block.replicas / block.anchors for block in split_bits(2, 4)) < 1 / 700_000
    )

"""Encoding of text arrays to token ids with a ``tokenizers`` tokenizer, with caching to avoid repeated work."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.batches import sizes_to_offsets, value_sizes
from tillcast.llm.word_memo import TOKEN_IDS_TYPE, WordTokenCache

_SPACING_PROBE = " One tWo\tthree.\n4 , fünf\r\n\x0b\x0cÉté  's "
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_SUFFIX_CACHE_SIZE = 1_024


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts to token ids, without special tokens, truncation or padding.

    If the tokenizer splits on whitespace and discards it, each distinct word is encoded once and cached. Otherwise
    each text is encoded in full.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = WordTokenCache(_make_word_encoder(tokenizer))

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        return cache.encode_texts(words.flatten(), sizes_to_offsets(value_sizes(words)))

    def encode_by_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ),
            TOKEN_IDS_TYPE,
        )

    probe = pa.array([_SPACING_PROBE])
    return (
        encode_by_word
        if encode_by_word(probe) == encode_by_text(probe)
        else encode_by_text
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Build a word encoder that passes words of plain Latin letters directly to the tokenizer's model.

    This fast path skips normalization and pre-tokenization, which cost three times as much as the model itself.
    """
    char_map, suffix_chars = _find_fast_path_characters(tokenizer)
    is_fast_path = set(char_map).issuperset
    translation = str.maketrans(char_map)
    tokenize = tokenizer.model.tokenize

    def encode_full_pipeline(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    encode_suffix = lru_cache(_SUFFIX_CACHE_SIZE)(encode_full_pipeline)

    def encode(word: str) -> list[int]:
        stem = word.rstrip(suffix_chars)
        if stem and is_fast_path(stem):
            return [
                token.id for token in tokenize(stem.translate(translation))
            ] + encode_suffix(word[len(stem) :])
        return encode_full_pipeline(word)

    return lambda words: pa.array(list(map(encode, words)), TOKEN_IDS_TYPE)


def _find_fast_path_characters(tokenizer: Tokenizer) -> tuple[dict[str, str], str]:
    """Return normalized forms of Latin letters that never split a word, and the punctuation that always ends one."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(map(str.isalpha, added_tokens)):
        return {}, ""
    split = partial(_pre_tokenize, tokenizer)
    reserved = set("".join(added_tokens))
    normalized = {letter: "".join(split(letter)) for letter in _LATIN_LETTERS}
    probes = {letter: f"{letter}a{letter}Z{letter}{letter}" for letter in normalized}
    letters = [
        letter
        for letter, probe in probes.items()
        if split(probe) == ["".join(map(normalized.get, probe))]
    ]
    suffixes = [
        mark
        for mark in punctuation
        if mark not in reserved and split(f"a{mark}") == split("a") + split(mark)
    ]
    return {letter: normalized[letter] for letter in letters}, "".join(suffixes)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    normalized = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]

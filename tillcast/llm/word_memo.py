"""Word-level tokenization cache, so that a repeated word costs only a lookup."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_BATCH_SIZE = 4096


class WordTokenCache:
    """Caches each word's token ids from ``encode``. Above ``max_bytes``, evicts all but the latest call's words."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode_texts(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return the token ids of each text, given a flat array of UTF-8 ``words`` delimited by ``text_offsets``."""
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the input, not the reverse, so the hash table is built on the smaller side.
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            positions.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_words = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        all_ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        all_words = pa.concat_arrays([self._words, misses])
        ids = all_ids.take(cache_indices)
        within_limit = all_words.nbytes + all_ids.nbytes <= self._max_bytes
        self._words, self._ids = (all_words, all_ids) if within_limit else (words, ids)
        return ids

"""SentencePiece encoding and decoding with weighted finite-state transducers.

A model compiles to a cascade of three transducers:

* the normaliser, which is deterministic;
* the vocabulary: a trie whose final states emit an id and return to the root, with a fallback arc that encodes any
  other character as byte pieces or, if the model has none, emits the unknown piece;
* the weights, in the tropical semiring. In a unigram model a piece costs its negative score. In a BPE model a piece
  costs zero if merging would preserve its boundary with the previous piece, and infinity otherwise. Exactly one
  segmentation passes that test at every boundary, and it is the one that BPE merging produces.

The ids of a text are the output of the shortest path through the composition of the text with this cascade.
User-defined pieces bypass normalisation; a unigram model gives them a bonus, and BPE matches them before any merge.
"""

from __future__ import annotations

import math
import re
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer
from sentencepiece import sentencepiece_model_pb2 as proto

from tillcast.llm.batches import (
    split_bytes,
    flatten_bytes,
    map_slices,
    sizes_to_offsets,
    cache_per_worker,
    value_sizes,
    with_struct_fields,
)
from tillcast.llm.word_memo import TOKEN_IDS_TYPE, WordTokenCache

# The whitespace marker used in pieces, the unigram penalty for an unknown character (added to the highest piece cost),
# and the unigram bonus for each byte after the first in a user-defined piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_BONUS = 0.1

# Keeps arc weights non-negative after the bonus. All paths cover the same bytes, so their ranking is unaffected.
_PENALTY_PER_BYTE = 0.125

_PAIR_CACHE_SIZE = 300_000
_SLICE_BYTES = 4 << 20


def encode_texts(
    documents: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add each text's piece ``ids`` and a ``round_trip`` flag for whether decoding them restores the text.

    Normalisation can be lossy; for example, a literal U+2581 decodes to a space. Null texts give nulls, empty texts
    give no ids, and long texts are never truncated. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing ``ids`` and ``round_trip`` columns are replaced, and others are preserved.
    Ties between equal-cost paths go to the one with the longer last piece.
    """
    transducer = PieceTransducer(model_path)
    get_worker_state = cache_per_worker(
        documents.sparkSession,
        lambda: (transducer, WordTokenCache(transducer.encode_segments)),
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        worker_transducer, cache = get_worker_state()
        ids = worker_transducer.encode(texts, cache)
        round_trip = pc.equal(worker_transducer.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, round_trip], ["ids", "round_trip"], mask=texts.is_null()
        )

    texts = col(text_column).cast("string")
    return with_struct_fields(
        documents,
        map_slices(
            texts, encode_batch, "ids array<int>, round_trip boolean", _SLICE_BYTES
        ),
    )


def decode_ids(
    encoded: DataFrame, model_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column: the text for each list of ids, or null for a null list.

    Control pieces produce no output, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
    bytes become U+FFFD.
    """
    transducer = PieceTransducer(model_path)
    get_transducer = cache_per_worker(encoded.sparkSession, lambda: transducer)
    return encoded.withColumn(
        "decoded",
        map_slices(col(ids_column), lambda ids: get_transducer().decode(ids), "string"),
    )


class Normaliser:
    """Applies the model's normalisation rules, longest match first, and then normalises whitespace."""

    def __init__(self, model: proto.ModelProto) -> None:
        spec = model.normalizer_spec
        self.adds_space = spec.add_dummy_prefix
        self.squeezes_spaces = spec.remove_extra_whitespaces
        self._rules: dict[str, str] = {}
        if spec.precompiled_charsmap:
            self._rules = dict(
                SentencePieceNormalizer(
                    model_proto=model.SerializeToString()
                ).decompile()
            )
        self._longest = max(map(len, self._rules), default=0)
        multi_char_sources = [source for source in self._rules if len(source) > 1]
        single_char = _regex_char_class(
            {source for source in self._rules if len(source) == 1}
        )
        first, second = (
            _regex_char_class({source[index] for source in multi_char_sources})
            for index in (0, 1)
        )
        self._rule_start = re.compile(
            f"(?P<kept>{_longest_match_regex(_user_defined_pieces(model))})|{single_char}|{first}{second}"
        )

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._rules:
            text = self._rewrite(text)
        if self.squeezes_spaces:
            text = re.sub(" +", " ", text).lstrip(" ")
        text = " " * self.adds_space + text.replace(_SPACE_MARK, " ")
        return text.rstrip(" ") if self.squeezes_spaces else text

    def _rewrite(self, text: str) -> str:
        parts, cursor = [], 0
        while match := self._rule_start.search(text, cursor):
            start = match.start()
            prefixes = (
                text[start : start + size] for size in range(self._longest, 1, -1)
            )
            source = match["kept"] or next(
                (prefix for prefix in prefixes if prefix in self._rules), text[start]
            )
            parts += text[cursor:start], match["kept"] or self._rules.get(
                source, source
            )
            cursor = start + len(source)
        return "".join(parts) + text[cursor:]


class PieceTransducer:
    """A compiled unigram or BPE model. Models with unused pieces are not supported."""

    def __init__(self, model_path: str) -> None:
        model = proto.ModelProto.FromString(Path(model_path).read_bytes())
        _validate_model(model)
        self._normalise = Normaliser(model)
        self._unknown_id = model.trainer_spec.unk_id
        self._byte_ids: dict[int, int] = {}
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            if entry.type in (entry.NORMAL, entry.USER_DEFINED):
                piece = entry.piece.replace(_SPACE_MARK, " ")
                score = (
                    entry.score
                    if entry.type == entry.NORMAL
                    else _USER_DEFINED_BONUS * (_piece_byte_length(piece) - 1)
                )
                self._ids[piece], self._costs[piece] = piece_id, -score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                surfaces.append(
                    bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
                )
                self._byte_ids[ord(surfaces[-1])] = piece_id
            else:
                surfaces.append(
                    model.trainer_spec.unk_surface.encode()
                    if entry.type == entry.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._merges = model.trainer_spec.model_type == proto.TrainerSpec.BPE
        atomic_pieces = (
            [piece.replace(_SPACE_MARK, " ") for piece in _user_defined_pieces(model)]
            if self._merges
            else []
        )
        self._unmerged = (
            re.compile(f"({_longest_match_regex(atomic_pieces)})")
            if atomic_pieces
            else None
        )
        self._fallback_cost = max(self._costs.values()) + _UNKNOWN_PENALTY
        self._states = {
            piece[:size] for piece in self._ids for size in range(1, len(piece))
        }
        self._weights: dict[tuple[str, str], float] = {}
        self._inside_a_piece = np.zeros((256, 256), bool)
        self._inside_a_piece[:, 0x80:0xC0] = True
        for left_byte, right_byte in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._inside_a_piece[left_byte, right_byte] = True

    def encode(self, texts: pa.Array, cache: WordTokenCache) -> pa.Array:
        """Encode ``texts`` using a ``cache`` of :meth:`encode_segments`. Consecutive unknown pieces collapse to one."""
        ids = cache.encode_texts(*self.segments(texts))
        return ids if self._byte_ids else _collapse_repeats(ids, self._unknown_id)

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise ``texts``, split at boundaries no piece can cross, and return the segments and per-text offsets.

        Every path returns to the root at such a boundary, so a text's shortest path is the concatenation of its
        segments' shortest paths.
        """
        data, offsets = flatten_bytes(
            pa.array(
                [self._normalise(text or "") for text in texts.to_pylist()], pa.string()
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode_segments(self, segments: list[str]) -> pa.Array:
        encode_segment = (
            self._path_through_unmerged if self._unmerged else self.shortest_path
        )
        return pa.array(
            [encode_segment(segment) for segment in segments], TOKEN_IDS_TYPE
        )

    def shortest_path(self, text: str) -> list[int]:
        """Encode normalised ``text`` with Dijkstra's algorithm, composing it with the transducer lazily.

        The position is the only search state needed: unigram weights ignore the previous piece, and under BPE weights
        only one piece can lead to any position.
        """
        ids = self._ids
        states = self._states
        weights = self._weights
        size = len(text)
        predecessors: dict[int, int] = {}
        queue = [(0.0, size, 0)]
        while size not in predecessors:
            cost, remaining, origin = heappop(queue)
            start = size - remaining
            if start in predecessors:
                continue
            predecessors[start] = origin
            previous = text[origin:start] if self._merges else ""
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                if piece in ids or end == start + 1:
                    weight = weights.get((previous, piece))
                    if weight is None:
                        weight = self._weigh(previous, piece)
                    if weight < math.inf:
                        heappush(queue, (cost + weight, size - end, start))
                if piece not in states:
                    break
        return self._output(text, predecessors)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ``ids`` to text by running the inverse transducer, which is deterministic."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, piece_offsets = flatten_bytes(self._surfaces.take(flat_ids))
        dummy_prefix = " " * (
            self._normalise.adds_space or self._normalise.squeezes_spaces
        )
        texts = split_bytes(
            data, piece_offsets[sizes_to_offsets(value_sizes(ids))]
        ).to_pylist()
        decoded = pa.array(
            [
                text.decode(errors="replace").removeprefix(dummy_prefix)
                for text in texts
            ],
            pa.string(),
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def _path_through_unmerged(self, text: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._unmerged.split(text)):
            ids += [self._ids[part]] if index % 2 else self.shortest_path(part)
        return ids

    def _output(self, text: str, predecessors: dict[int, int]) -> list[int]:
        reversed_ids, end = [], len(text)
        while end:
            piece, end = text[predecessors[end] : end], predecessors[end]
            if piece in self._ids or not self._byte_ids:
                reversed_ids.append(self._ids.get(piece, self._unknown_id))
            else:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                ]
        return reversed_ids[::-1]

    def _weigh(self, previous: str, piece: str) -> float:
        if self._merges:
            weight = 0.0 if self._last_merged(previous + piece) == piece else math.inf
        else:
            weight = self._costs.get(
                piece, self._fallback_cost
            ) + _PENALTY_PER_BYTE * _piece_byte_length(piece)
        if len(self._weights) >= _PAIR_CACHE_SIZE:
            self._weights.clear()
        self._weights[previous, piece] = weight
        return weight

    def _last_merged(self, pair_text: str) -> str:
        """Apply BPE merges to two concatenated pieces, lowest cost then leftmost first, and return the last symbol."""
        symbols = list(pair_text)
        while len(symbols) > 1:
            costs = [
                self._costs.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            best = costs.index(min(costs))
            if costs[best] == math.inf:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols[-1]


def _validate_model(model: proto.ModelProto) -> None:
    spec = model.trainer_spec
    if spec.model_type not in (proto.TrainerSpec.UNIGRAM, proto.TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models can be compiled")
    if spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
        raise ValueError("The model must mark spaces at the start of its pieces")
    if any(entry.type == entry.UNUSED for entry in model.pieces):
        raise ValueError("Unused pieces are not supported")


def _user_defined_pieces(model: proto.ModelProto) -> list[str]:
    return [entry.piece for entry in model.pieces if entry.type == entry.USER_DEFINED]


def _piece_byte_length(piece: str) -> int:
    """Return a piece's UTF-8 length as stored in the model, with spaces written as U+2581."""
    return len(piece.replace(" ", _SPACE_MARK).encode())


def _collapse_repeats(ids: pa.Array, piece_id: int) -> pa.Array:
    """Collapse consecutive occurrences of ``piece_id`` within each list to one."""
    flat_ids = ids.flatten().to_numpy()
    offsets = sizes_to_offsets(value_sizes(ids))
    keep_mask = np.ones(len(flat_ids) + 1, bool)
    keep_mask[1:-1] = (flat_ids[1:] != piece_id) | (flat_ids[:-1] != piece_id)
    keep_mask[offsets] = True
    return pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], flat_ids[keep_mask[:-1]]
    )


def _longest_match_regex(pieces: list[str]) -> str:
    return "|".join(map(re.escape, sorted(pieces, key=len, reverse=True))) or "(?!)"


def _regex_char_class(characters: set[str]) -> str:
    return f"[{re.escape(''.join(sorted(characters)))}]" if characters else "(?!)"

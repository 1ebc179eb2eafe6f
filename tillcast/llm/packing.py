"""Pack tokenized documents into as few fixed-length training sequences as possible, without splitting short documents.

The packing plan for the whole corpus is computed from the histogram of piece lengths, which has at most ``capacity``
entries. Each piece is then assigned a slot in the plan from its rank by length, so the load is balanced across tasks
and no space is wasted at partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tillcast.llm.batches import (
    split_bytes,
    map_slices,
    sizes_to_offsets,
    cache_per_worker,
    value_sizes,
    strided_positions,
)
from tillcast.llm.bin_packing import BinPattern, pack_histogram
from tillcast.llm.tokens import make_text_encoder
from tillcast.operators.frames import create_small_dataframe
from tillcast.operators.ordering import add_position
from tillcast.sources.scratch import materialize

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 8 << 20
_SLOTS_SCHEMA = "length long, first long, stop long, per_sequence long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Each output row has the document id, a zero-based ``piece`` index, the piece's ``start`` and ``length`` within the
    document, and its ``tokens`` as little-endian uint32 values. A null or empty text produces only the EOS token.
    Duplicate rows and null ids pass through, empty input returns no rows, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession,
        lambda: make_text_encoder(Tokenizer.from_str(tokenizer_json)),
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        token_ids = get_encoder()(texts.fill_null(""))
        token_counts = value_sizes(token_ids)
        tokens = np.insert(
            token_ids.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
        ).astype(TOKEN_TYPE)
        text_indices, starts = strided_positions(
            sizes_to_offsets(token_counts + 1), capacity
        )
        pieces = split_bytes(
            tokens, np.append(starts, len(tokens)) * TOKEN_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices)), pieces
        )

    pieces_col = map_slices(
        col(text_column).cast("string"),
        tokenize_and_split,
        "array<binary>",
        _SLICE_BYTES,
    )
    tokenized_df = documents.select(id_column, pieces_col.alias("pieces"))
    return tokenized_df.select(
        id_column, posexplode("pieces").alias("piece", "tokens")
    ).select(
        id_column,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"octet_length(tokens) div {TOKEN_TYPE.itemsize} AS length"),
        "tokens",
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ordered by ``order_by``, and
    duplicate rows each get their own slot. Empty input returns no rows. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others are preserved. Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``.
    """
    sort_keys = {f"key_{i}": col("row")[name] for i, name in enumerate(order_by)}
    nested_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("long")
    )
    # Materialize first: the sort samples its input, which would otherwise tokenize everything twice.
    ranked_df = add_position(
        materialize(nested_df, "pieces").withColumns(sort_keys), ["length", *sort_keys]
    )
    histogram = dict(ranked_df.groupBy("length").count().collect())
    # Safe to broadcast: the plan comes from the histogram, so its size is bounded by capacity regardless of corpus size.
    slots_df = broadcast(
        create_small_dataframe(
            pieces_df.sparkSession,
            _allocate_slots(pack_histogram(histogram, capacity), histogram),
            _SLOTS_SCHEMA,
        )
    )
    assigned_df = ranked_df.join(slots_df, "length").filter(
        "position >= first AND position < stop"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (position - first) div per_sequence AS sequence_id",
        "first_offset + (position - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, concatenated ``tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences_df.select(
        "sequence_id", tokens.alias("tokens"), col("pieces.offset").alias("offsets")
    )


def _allocate_slots(
    patterns: Sequence[BinPattern], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Allocate a range of positions in the length-sorted pieces to each distinct length in each pattern."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(
            lengths,
            accumulate((histogram[length] for length in lengths), initial=0),
            strict=False,
        )
    )
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            start = next_position[length]
            next_position[length] += per_sequence * pattern.bins
            yield length, start, next_position[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += pattern.bins

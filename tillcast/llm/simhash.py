"""Near-duplicate detection with SimHash: texts that share most of their shingles get similar 64-bit fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillcast.llm.anchor_covering import choose_block_count, find_spanning_edges
from tillcast.llm.batches import map_slices, to_utf8_bytes
from tillcast.llm.components import with_components
from tillcast.operators.frames import join_lookup
from tillcast.sources.scratch import materialize

_HASH_SEED = 42
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text_column: str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of each full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, counting duplicates, so a tie leaves it unset. A text shorter than ``shingle_words`` is a single
    shingle. A text that is null or has no words gets fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_slices(to_utf8_bytes(text_column), fingerprint_batch, "long")


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's integer id, ``fingerprint`` and ``component_id``.

    Fingerprints within a Hamming distance of ``max_distance`` share an edge, and ``component_id`` is the smallest id in
    the connected component. Identical fingerprints are deduplicated before the search, so a group of exact duplicates
    costs no more than a single document.

    Null and empty texts count as duplicates of each other. Duplicate rows are preserved, rows with a null id are
    dropped, and empty input returns no rows. No other columns are read or returned.
    """
    valid_docs = documents.filter(col(id_column).isNotNull())
    hashed = valid_docs.select(
        col(id_column).cast("long"), simhash(text_column, shingle_words)
    )
    hashed = materialize(hashed.toDF("id", "fingerprint"), "fingerprints")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("id")),
        "distinct-fingerprints",
    )
    edges = find_spanning_edges(
        distinct,
        max_distance,
        blocks=choose_block_count(distinct.count(), max_distance),
    )
    clusters = with_components(distinct, edges).drop("id")
    return join_lookup(hashed, clusters, ["fingerprint"]).withColumnRenamed(
        "id", id_column
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_simhash` cluster, with all its columns.

    If several rows share that id, only the one whose text sorts first is kept.
    """
    clusters = cluster_by_simhash(
        documents, shingle_words, max_distance, id_column, text_column
    )
    min_ids = clusters.filter(col(id_column) == col("component_id")).select(
        col(id_column).alias("id")
    )
    rows = documents.select(col(id_column).alias("id"), struct("*").alias("row")).join(
        min_ids, "id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(col("row")[text_column])
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )

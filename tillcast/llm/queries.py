"""Predefined corpus queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are looked up in
``$TOKENIZER_DIR`` unless a directory is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    floor,
    format_string,
    isnull,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from tillcast.llm.chat import format_conversations
from tillcast.llm.embedding_dedup import cluster_by_embedding
from tillcast.llm.language import LanguageIdentifier
from tillcast.llm.packing import pack_pieces, tokenize_into_pieces
from tillcast.llm.quality import QualityClassifier
from tillcast.llm.secret_scan import (
    ACCESS,
    ASSIGN,
    HEX,
    NOVEL,
    SecretScanner,
    find_frequent_identifiers,
    format_spans,
)
from tillcast.llm.sentence_pieces import encode_texts
from tillcast.llm.simhash import cluster_by_simhash
from tillcast.llm.top_k import top_k
from tillcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_block_rules,
    build_rule_table,
)
from tillcast.llm.vectors import vector_norm
from tillcast.operators.frames import join_lookup

# Explicit allow/block rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them restores its text."""
    model_path = _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model_path)
    return encoded.select(
        "doc_id", "ids", array_size("ids").cast("long").alias("n_pieces"), "round_trip"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest explicit rule matching its URL, falling back to mined rules.

    Rules are mined from pages with a known verdict, taken from the matching explicit rule if there is one. Otherwise
    the last number in the path is joined to the labels as ``doc_id``, and low-quality or toxic pages count as blocked.
    """
    pages = read_table(spark, data_dir, "pages")
    explicit_rules = build_rule_table(spark, URL_RULES)
    doc_id = regexp_extract("path", r"(?<!\d)(\d++)\D*+$", 1).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    labelled = join_lookup(
        classify_urls(pages, explicit_rules).withColumn("doc_id", doc_id),
        labels,
        ["doc_id"],
    )
    blocked = when(isnull("rule"), col("unwanted")).otherwise(col("verdict") == BLOCK)
    return classify_urls(
        pages,
        explicit_rules,
        mine_block_rules(labelled.select("url", blocked.alias("blocked"))),
    ).drop("url")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    finite = read_table(spark, data_dir, "embeddings").filter(
        vector_norm("embedding").isNotNull()
    )
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    vectors = finite.select("vec_id", quantized.alias("embedding"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, and pick one per cluster to keep."""
    return cluster_by_embedding(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its tokens."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    scored = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(documents).identify(documents)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts per base kind, a digest of the base spans, and all spans."""
    documents = read_table(spark, data_dir, "documents")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = SecretScanner(find_frequent_identifiers(documents)).scan(documents)
    return scanned.select(
        "doc_id",
        *map(count_findings, (ASSIGN, ACCESS, HEX)),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != NOVEL)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def fit_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the documents outside the holdout set."""
    return LanguageIdentifier.fit(documents.filter(~_is_language_holdout()))


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a quality classifier on the labels outside the holdout set."""
    return QualityClassifier.fit(documents, labels.filter(~_is_quality_holdout()))


def build_sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into training sequences. Tokens are replaced by a checksum to avoid shuffling them."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(5) == 0


def _is_language_holdout() -> Column:
    return _assign_fold(4) == 2

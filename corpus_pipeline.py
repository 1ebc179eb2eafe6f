"""From raw documents to packed training sequences: filter by language and quality, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the input data directory. All but the last
preserve the input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tillcast.llm import queries
from tillcast.llm.cli import add_options
from tillcast.llm.language import UnknownLanguageDetector, has_letter
from tillcast.llm.secret_scan import SecretScanner, find_frequent_identifiers
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.session import build_session
from tillcast.sources import files
from tillcast.sources.layout import publish_table
from tillcast.sources.scratch import materialize

# Low enough to keep a document split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column.

    If no document has a language label, there is no training data, so all documents containing a letter are kept.
    """
    identifier = queries.fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(has_letter("text"))
    # The score is relative to the trained languages only, so text in an unseen language can still score high.
    return docs.filter(
        identifier.recognizes(UnknownLanguageDetector.fit(docs), MIN_LANGUAGE_SCORE)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``. Keep all if there are no labels."""
    classifier = queries.fit_quality_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return (
        classifier.score(_nest_row_with_text(docs))
        .filter(col("score") >= queries.MIN_QUALITY)
        .select("row.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group. Rows with a null id are dropped."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``. No documents are dropped."""
    return (
        SecretScanner(find_frequent_identifiers(docs))
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return queries.build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage to ``output_dir/<stage name>`` and return the results by stage.

    A checkpoint is published only once it is complete, and checkpointed stages are skipped. An interrupted run
    therefore resumes where it stopped, and each input dataset needs its own ``output_dir``.
    """
    docs = queries.read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not files.exists(spark, path):
            publish_table(stage(spark, docs, data_dir), path)
        docs = results[name] = spark.read.parquet(path)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_options(parser)
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        build_session(args.master), args.data, args.output
    ).items():
        print(f"{name}: {df.count()} rows")


def _nest_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so model output columns cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    main()

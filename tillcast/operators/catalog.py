"""Flatten nested catalog messages into product records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, max_by, posexplode, struct, when

from tillcast.operators.frames import nan_to_null

ATTRIBUTES = ("category", "name", "price", "margin", "seasonality")


def extract_catalog_entries(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per entry, dropping entries with a null ``product_id``.

    The ``sequence`` column orders entries by publish time, update ID and array position.
    """
    exploded_df = messages.select("*", posexplode("entries").alias("place", "entry"))
    sequence = struct("published_at", "update_id", "place").alias("sequence")
    flattened_df = exploded_df.select("entry.*", "category", "update_id", sequence)
    return nan_to_null(flattened_df.filter(col("product_id").isNotNull()))


def get_latest_entries(messages: DataFrame) -> DataFrame:
    """Return each product's latest entry, including any null attributes, and its entry count."""
    latest = max_by(struct(*ATTRIBUTES, "update_id"), "sequence").alias("latest")
    products = (
        extract_catalog_entries(messages)
        .groupBy("product_id")
        .agg(latest, count("*").alias("entry_count"))
    )
    return products.select("product_id", "latest.*", "entry_count")


def get_latest_attributes(messages: DataFrame) -> DataFrame:
    """Return each attribute's latest non-null value per product, if any, with its sequence in ``given_at``."""
    sequences = {
        name: when(col(name).isNotNull(), col("sequence")) for name in ATTRIBUTES
    }
    latest_values = (
        max_by(name, sequence).alias(name) for name, sequence in sequences.items()
    )
    max_sequences = struct(
        *(F.max(sequence).alias(name) for name, sequence in sequences.items())
    )
    return (
        extract_catalog_entries(messages)
        .groupBy("product_id")
        .agg(*latest_values, max_sequences.alias("given_at"))
    )


def patch_products(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Build upsert rows for the patches from :func:`get_latest_attributes`, with a ``status`` of inserted or updated.

    Each attribute keeps the value with the higher sequence, so late-arriving messages cannot overwrite newer data.
    """
    existing_df = products.select(
        "product_id", struct(*ATTRIBUTES, "status", "given_at").alias("old")
    )
    updates_df = patches.select(
        "product_id", struct(*ATTRIBUTES, "given_at").alias("new")
    )
    max_sequences = {
        name: greatest(f"old.given_at.{name}", f"new.given_at.{name}")
        for name in ATTRIBUTES
    }
    merged_attributes = (
        when(col(f"new.given_at.{name}") == seq, col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for name, seq in max_sequences.items()
    )
    return updates_df.join(existing_df, "product_id", "left").select(
        "product_id",
        *merged_attributes,
        when(col("old.status") != "inserted", "updated")
        .otherwise("inserted")
        .alias("status"),
        struct(*(seq.alias(name) for name, seq in max_sequences.items())).alias(
            "given_at"
        ),
    )

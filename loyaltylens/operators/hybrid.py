"""Hybrid blend of the content and collaborative lists into one top-k list per member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import COLLABORATIVE_LABEL, CONTENT_LABEL, RUN_TS, BlendSettings
from loyaltylens.functions.calendar import ts_ntz_lit
from loyaltylens.operators.joins import broadcast_if_small

MERGE_IDS = ["member_id", "product_id"]
PRODUCT_COLUMNS = ["product_name", "brand", "category", "subcategory", "unit_price", "avg_rating", "is_bestseller", "is_trending"]
MERGE_KEYS = MERGE_IDS + PRODUCT_COLUMNS
# What a list needs to be merged by ids alone.
LIST_COLUMNS = MERGE_IDS + ["recommendation_score"]
MERGED_COLUMNS = MERGE_KEYS + ["recommendation_score", "recommendation_types", "algorithm_count"]


def with_products(merged: DataFrame, product_feats: DataFrame, columns: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """Add the product columns, as far as they are in ``columns``, to lists merged by ids alone."""
    products = product_feats.select("product_id", *(c for c in PRODUCT_COLUMNS if c in columns))
    shipped = broadcast_if_small(products)
    # A catalog too large to broadcast is hashed part by part, so the much longer lists are not sorted by product.
    return merged.join(products.hint("shuffle_hash") if shipped is products else shipped, "product_id")


def merge_recommendations(content: DataFrame, collab: DataFrame, keys: list[str] = MERGE_KEYS) -> DataFrame:
    """One row per (member, product): the larger score, sorted labels joined by ' + ', label count.

    With ``MERGE_IDS`` as keys, lists are merged by ids alone; ``with_products`` adds the product columns to what is left.
    """
    score = F.col("recommendation_score").cast(DecimalType(12, 2)).alias("recommendation_score")
    # One bit per list: numbers are combined in place, where sets of labels would have to be sorted.
    labels = [COLLABORATIVE_LABEL, CONTENT_LABEL]
    stacked = collab.select(*keys, score, F.lit(1).alias("_lists")).unionByName(content.select(*keys, score, F.lit(2).alias("_lists")))
    names = F.element_at(F.array(*map(F.lit, [*labels, " + ".join(labels)])), F.col("_lists"))
    return (
        stacked.groupBy(*keys)
        .agg(
            F.max("recommendation_score").cast(DecimalType(12, 2)).alias("recommendation_score"),
            F.bit_or("_lists").alias("_lists"),
        )
        .select(
            *keys,
            "recommendation_score",
            names.alias("recommendation_types"),
            F.bit_count("_lists").cast("long").alias("algorithm_count"),
        )
    )


FINAL_COLUMNS = [
    "member_id", "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating",
    "is_bestseller", "is_trending", "recommendation_score", "final_score", "recommendation_types",
    "algorithm_count", "member_generation", "member_gender", "membership_tier", "member_skin_type",
    "price_sensitivity", "final_rank", "generated_at",
]


def rank_merged(merged: DataFrame, settings: BlendSettings = BlendSettings()) -> DataFrame:
    """Boost products both recommenders chose and keep the top-k per member (ties kept)."""
    boost = F.lit(settings.boost).cast(DecimalType(3, 1))
    final_score = (
        F.when(F.col("algorithm_count") > 1, F.col("recommendation_score") * boost)
        .otherwise(F.col("recommendation_score"))
        .cast(DecimalType(13, 3))
    )
    w = Window.partitionBy("member_id").orderBy(F.col("final_score").desc())
    return (
        merged.withColumn("final_score", final_score)
        .withColumn("final_rank", F.rank().over(w).cast("int"))
        .where(F.col("final_rank") <= settings.top_k)
    )


def with_attributes(
    ranked: DataFrame,
    member_feats: DataFrame,
    run_ts: dt.datetime = RUN_TS,
    product_feats: DataFrame | None = None,
    columns: list[str] = FINAL_COLUMNS,
) -> DataFrame:
    """Add member attributes to ranked lists, and product columns from ``product_feats`` to those merged by ids alone.

    Only ``columns`` are returned; the fewer they are, the less is joined.
    """
    members = member_feats.select(
        "member_id",
        F.col("generation").alias("member_generation"),
        F.col("gender").alias("member_gender"),
        "membership_tier",
        F.col("skin_type").alias("member_skin_type"),
        "price_sensitivity",
    )
    described = ranked.join(members, "member_id", "inner")
    if product_feats is not None:
        described = with_products(described.select(*(c for c in described.columns if c in {*columns, "product_id"})), product_feats, columns)
    return described.withColumn("generated_at", ts_ntz_lit(run_ts)).select(*columns)


def final_recommendations(
    merged: DataFrame,
    member_feats: DataFrame,
    run_ts: dt.datetime = RUN_TS,
    settings: BlendSettings = BlendSettings(),
    product_feats: DataFrame | None = None,
) -> DataFrame:
    """Boost products both recommenders chose, keep the top-k per member (ties kept), add member attributes.

    Lists that were merged by ids alone get their product columns from ``product_feats``, after ranking.
    """
    return with_attributes(rank_merged(merged, settings), member_feats, run_ts, product_feats)

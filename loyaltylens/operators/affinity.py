"""Engagement affinity between members and products.

Purchases, views and reviews are each reduced to one row per (member, product)
before they are stacked, so the scoring aggregation only ever sees three rows
per pair.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.config import AS_OF, EngagementWeights
from loyaltylens.functions import calendar as cal


def member_product_interactions(txns: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per (member, product, interaction type): event count and latest date.

    Only the view branch drops rows with a null member or product.
    """
    purchases = txns.groupBy("member_id", "product_id").agg(
        F.count(F.lit(1)).alias("interaction_count"), F.max("transaction_date").alias("last_interaction_date")
    )
    seen = (
        views.where(F.col("member_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("member_id", "product_id")
        .agg(F.count(F.lit(1)).alias("interaction_count"), F.max(F.to_date("view_timestamp")).alias("last_interaction_date"))
    )
    reviewed = reviews.groupBy("member_id", "product_id").agg(
        F.count(F.lit(1)).alias("interaction_count"), F.max("review_date").alias("last_interaction_date")
    )
    cols = ["member_id", "product_id", "interaction_type", "interaction_count", "last_interaction_date"]
    return (
        purchases.withColumn("interaction_type", F.lit("purchase")).select(*cols)
        .unionByName(seen.withColumn("interaction_type", F.lit("view")).select(*cols))
        .unionByName(reviewed.withColumn("interaction_type", F.lit("review")).select(*cols))
    )


def _weighted(kind: str, weight: int) -> F.Column:
    return F.when(F.col("interaction_type") == kind, F.col("interaction_count") * weight).otherwise(0)


# In the order in which they are listed.
INTERACTION_TYPES = ["purchase", "review", "view"]


def interaction_scores(interactions: DataFrame, weights: EngagementWeights = EngagementWeights()) -> DataFrame:
    """Per (member, product): weighted engagement score, latest interaction and the sorted set of types."""
    # One bit per type: numbers are combined in place, where sets of names would have to be sorted.
    bit = F.element_at(F.create_map(*(F.lit(v) for i, t in enumerate(INTERACTION_TYPES) for v in (t, 1 << i))), F.col("interaction_type"))
    sets = [",".join(t for i, t in enumerate(INTERACTION_TYPES) if bits >> i & 1) for bits in range(1, 1 << len(INTERACTION_TYPES))]
    score = _weighted("purchase", weights.purchase) + _weighted("view", weights.view) + _weighted("review", weights.review)
    return (
        interactions.groupBy("member_id", "product_id")
        .agg(
            F.sum(score).cast("long").alias("affinity_score"),
            F.max("last_interaction_date").alias("last_interaction"),
            F.bit_or(bit).alias("_types"),
        )
        .withColumn("interaction_types", F.element_at(F.array(*map(F.lit, sets)), F.col("_types")))
        .drop("_types")
    )


def member_category_affinity(
    interactions: DataFrame,
    products: DataFrame,
    members: DataFrame,
    weights: EngagementWeights = EngagementWeights(),
) -> DataFrame:
    """Per (active member, category): purchase and view counts weighted; reviews add 0 but keep the group."""
    score = _weighted("purchase", weights.purchase) + _weighted("view", weights.view)
    return (
        interactions.join(products.select("product_id", "category"), "product_id", "inner")
        .join(members.select("member_id"), "member_id", "inner")
        .groupBy("member_id", "category")
        .agg(F.sum(score).cast("long").alias("category_affinity"))
    )


AFFINITY_COLUMNS = [
    "member_id", "product_id", "affinity_score", "last_interaction", "interaction_types", "days_since_interaction",
    "affinity_segment", "generation", "gender", "skin_type", "price_sensitivity", "membership_tier", "category",
    "subcategory", "brand", "product_rating", "is_bestseller", "is_trending",
]


def member_product_affinity(
    scores: DataFrame,
    member_feats: DataFrame,
    product_feats: DataFrame,
    as_of: dt.date = AS_OF,
    weights: EngagementWeights = EngagementWeights(),
) -> DataFrame:
    """Positive engagement of active members with catalog products, with segment and attributes."""
    m = member_feats.select("member_id", "generation", "gender", "skin_type", "price_sensitivity", "membership_tier")
    p = product_feats.select(
        "product_id", "category", "subcategory", "brand",
        F.col("avg_rating").alias("product_rating"), "is_bestseller", "is_trending",
    )
    s = F.col("affinity_score")
    return (
        scores.where(s > 0)
        .join(m, "member_id", "inner")
        .join(p, "product_id", "inner")
        .withColumn("days_since_interaction", cal.days_between(F.col("last_interaction"), cal.date_lit(as_of)))
        .withColumn(
            "affinity_segment",
            F.when(s >= weights.high, "High").when(s >= weights.medium, "Medium").otherwise("Low"),
        )
        .select(*AFFINITY_COLUMNS)
    )

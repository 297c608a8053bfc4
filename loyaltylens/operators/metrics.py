"""Measures over the recommendation, member and product tables, and the saved reports.

Dimensions are plain column names (or their synonyms); any subset may be
grouped by, after an optional row filter.  Every report is a single grouped
aggregation, combined map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import DecimalType

from loyaltylens.functions.numeric import mean_double, percent

RECOMMENDATION_DIMENSIONS = {
    "member_id": "member_id", "product_id": "product_id", "product_name": "product_name", "item": "product_name",
    "product": "product_name", "brand": "brand", "category": "category", "department": "category",
    "subcategory": "subcategory", "recommendation_types": "recommendation_types", "algorithm": "recommendation_types",
    "method": "recommendation_types", "member_generation": "member_generation", "member_gender": "member_gender",
    "membership_tier": "membership_tier", "member_skin_type": "member_skin_type",
    "price_sensitivity": "price_sensitivity", "is_bestseller": "is_bestseller", "is_trending": "is_trending",
    "final_rank": "final_rank", "rank": "final_rank", "position": "final_rank",
}
MEMBER_DIMENSIONS = {
    "member_id": "member_id", "generation": "generation", "age group": "generation", "gender": "gender",
    "membership_tier": "membership_tier", "skin_type": "skin_type", "hair_type": "hair_type",
    "health_interests": "health_interests", "price_sensitivity": "price_sensitivity",
    "top_category_1": "top_category_1", "preferred category": "top_category_1", "top_brand_1": "top_brand_1",
    "preferred brand": "top_brand_1",
}
PRODUCT_DIMENSIONS = {
    "product_id": "product_id", "product_name": "product_name", "item": "product_name", "brand": "brand",
    "category": "category", "subcategory": "subcategory", "skin_concern": "skin_concern",
    "health_category": "health_category", "is_bestseller": "is_bestseller", "is_trending": "is_trending",
}


def _grouped(df: DataFrame, by: list[str], dims: dict[str, str], where: Column | str | None, *aggs: Column) -> DataFrame:
    cols = []
    for name in by:
        if name not in dims:
            raise ValueError(f"unknown dimension {name!r}; choose from {sorted(dims)}")
        cols.append(F.col(dims[name]))
    if where is not None:
        df = df.where(where)
    return df.groupBy(*cols).agg(*aggs)


def recommendation_metrics(final: DataFrame, by: list[str], where: Column | str | None = None) -> DataFrame:
    """Rows, mean final score, mean price and mean rating of final recommendations by any dimensions."""
    return _grouped(
        final, by, RECOMMENDATION_DIMENSIONS, where,
        F.count(F.lit(1)).alias("recommendation_count"),
        mean_double("final_score").alias("avg_score"),
        mean_double("unit_price").alias("avg_price"),
        mean_double("avg_rating").alias("avg_rating"),
    )


def member_metrics(member_feats: DataFrame, by: list[str], where: Column | str | None = None) -> DataFrame:
    """Distinct members, mean transaction spend (buyers only) and mean purchase count by any dimensions."""
    return _grouped(
        member_feats, by, MEMBER_DIMENSIONS, where,
        F.countDistinct("member_id").alias("member_count"),
        mean_double("total_spend").alias("avg_total_spend"),
        F.avg("total_purchases").cast("double").alias("avg_purchases"),
    )


def product_metrics(product_feats: DataFrame, by: list[str], where: Column | str | None = None) -> DataFrame:
    """Distinct products, revenue, purchase lines, mean rating and mean conversion by any dimensions."""
    return _grouped(
        product_feats, by, PRODUCT_DIMENSIONS, where,
        F.countDistinct("product_id").alias("product_count"),
        F.sum("total_revenue").cast(DecimalType(30, 2)).alias("total_revenue"),
        F.sum("total_purchases").cast("long").alias("total_purchases"),
        mean_double("avg_rating").alias("avg_rating"),
        mean_double("view_to_purchase_rate").alias("avg_conversion"),
    )


def top_recommended_categories(final: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the most final recommendation rows (ties at the cut broken by name)."""
    return (
        final.groupBy("category")
        .agg(F.count(F.lit(1)).alias("recommendation_count"))
        .orderBy(F.col("recommendation_count").desc(), F.col("category").asc_nulls_last())
        .limit(n)
    )


def recommendations_by_tier(final: DataFrame) -> DataFrame:
    """Final recommendation rows and distinct members per membership tier."""
    return final.groupBy("membership_tier").agg(
        F.count(F.lit(1)).alias("recommendations"), F.countDistinct("member_id").alias("members")
    )


def top_recommended_brands(final: DataFrame, n: int = 10) -> DataFrame:
    """The n brands with the most final recommendation rows, with their mean final score."""
    return (
        final.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("recommendation_count"), mean_double("final_score").alias("avg_score"))
        .orderBy(F.col("recommendation_count").desc(), F.col("brand").asc_nulls_last())
        .limit(n)
    )


def algorithm_performance(final: DataFrame) -> DataFrame:
    """Final rows and mean final score per recommendation source label."""
    return final.groupBy("recommendation_types").agg(
        F.count(F.lit(1)).alias("count"), mean_double("final_score").alias("avg_score")
    )


def segment_top_products(final: DataFrame, where: Column | str, n: int = 10) -> DataFrame:
    """The n products most recommended within a member segment, with their mean final score."""
    return (
        final.where(where)
        .groupBy("product_id")
        .agg(
            F.first("product_name", ignorenulls=True).alias("product_name"),
            F.count(F.lit(1)).alias("recommendation_count"),
            mean_double("final_score").alias("avg_score"),
        )
        .orderBy(F.col("recommendation_count").desc(), F.col("product_id").asc_nulls_last())
        .limit(n)
    )


def recommendation_coverage(final: DataFrame, member_feats: DataFrame, product_feats: DataFrame) -> DataFrame:
    """Share of active members with recommendations and share of the catalog ever recommended."""
    # One aggregation over the three inputs stacked, so all counts come from a single pass.
    def tagged(df: DataFrame, tag: str, member: Column, product: Column) -> DataFrame:
        return df.select(F.lit(tag).alias("_src"), member.alias("member_id"), product.alias("product_id"))

    none = F.lit(None).cast("string")
    stacked = (
        tagged(final, "final", F.col("member_id"), F.col("product_id"))
        .unionByName(tagged(member_feats, "member", F.col("member_id"), none))
        .unionByName(tagged(product_feats, "product", none, F.col("product_id")))
    )
    src = F.col("_src")
    row = stacked.agg(
        F.count_if(src == "member").cast("long").alias("active_members"),
        F.countDistinct(F.when(src == "final", F.col("member_id"))).alias("members_with_recommendations"),
        F.count_if(src == "product").cast("long").alias("catalog_products"),
        F.countDistinct(F.when(src == "final", F.col("product_id"))).alias("products_recommended"),
    )
    return row.select(
        "active_members",
        "members_with_recommendations",
        percent(F.col("members_with_recommendations"), F.col("active_members"), 5).alias("member_coverage_pct"),
        "catalog_products",
        "products_recommended",
        percent(F.col("products_recommended"), F.col("catalog_products"), 5).alias("catalog_coverage_pct"),
    )


def affinity_segment_summary(affinity: DataFrame) -> DataFrame:
    """Per engagement segment and category: member-product pairs, distinct members, mean score."""
    return affinity.groupBy("affinity_segment", "category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("member_id").alias("members"),
        F.avg("affinity_score").cast("double").alias("avg_affinity_score"),
    )

"""Member features: purchase history, category and brand affinity, statistics, top slots.

All aggregates are map-side combined before their shuffle, and the windows are
partitioned by member over at most one row per category or brand, so no window
partition grows with the number of purchase lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import AS_OF
from loyaltylens.functions.numeric import mean_double
from loyaltylens.functions import calendar as cal

SPEND = DecimalType(20, 2)


def purchase_history(txns: DataFrame, products: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per (member, product): lines, spend, mean line amount, first and last purchase and recency.

    Lines are added up before the join, so a product on many lines is one row per member there.
    Lines of unknown or null products drop (inner join to the catalog); a null
    member forms its own group.
    """
    catalog = products.select("product_id", "category", "subcategory", "brand")
    lines = txns.select("member_id", "product_id", "total_amount", "transaction_date")
    return (
        lines.groupBy("member_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("total_amount").cast(SPEND).alias("total_spend"),
            mean_double("total_amount").alias("avg_spend"),
            F.min("transaction_date").alias("first_purchase_date"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
        .join(catalog, "product_id")
        .select(
            "member_id", "product_id", "category", "subcategory", "brand", "purchase_count", "total_spend", "avg_spend",
            "first_purchase_date", "last_purchase_date",
            cal.days_between(F.col("last_purchase_date"), cal.date_lit(as_of)).alias("days_since_last_purchase"),
        )
    )


def _ranked_affinity(history: DataFrame, dim: str, prefix: str) -> DataFrame:
    w = Window.partitionBy("member_id").orderBy(F.col(f"{prefix}_spend").desc_nulls_last())
    return (
        history.groupBy("member_id", dim)
        .agg(
            F.sum("purchase_count").cast("long").alias(f"{prefix}_purchases"),
            F.sum("total_spend").cast(SPEND).alias(f"{prefix}_spend"),
        )
        .withColumn(f"{prefix}_rank", F.rank().over(w).cast("int"))
    )


def category_affinity(history: DataFrame) -> DataFrame:
    """Per (member, category): lines and spend, ranked by spend (ties share a rank, null spend last)."""
    return _ranked_affinity(history, "category", "category")


def brand_affinity(history: DataFrame) -> DataFrame:
    """Per (member, brand): lines and spend, ranked by spend (ties share a rank, null spend last)."""
    return _ranked_affinity(history, "brand", "brand")


def member_stats(history: DataFrame) -> DataFrame:
    """Per member: distinct products, categories, brands; lines; spend; mean per-product spend; dates."""
    return history.groupBy("member_id").agg(
        F.countDistinct("product_id").alias("unique_products_purchased"),
        F.countDistinct("category").alias("unique_categories"),
        F.countDistinct("brand").alias("unique_brands"),
        F.sum("purchase_count").cast("long").alias("total_purchases"),
        F.sum("total_spend").cast(SPEND).alias("total_spend"),
        F.avg("avg_spend").cast("double").alias("avg_basket_value"),
        F.min("first_purchase_date").alias("first_ever_purchase"),
        F.max("last_purchase_date").alias("last_ever_purchase"),
    )


PROFILE_COLUMNS = [
    "member_id", "generation", "gender", "state", "membership_tier", "skin_type", "hair_type",
    "health_interests", "price_sensitivity", "preferred_channel", "has_children", "pregnancy_stage",
]
STAT_COLUMNS = [
    "unique_products_purchased", "unique_categories", "unique_brands", "total_purchases", "total_spend",
    "avg_basket_value", "first_ever_purchase", "last_ever_purchase",
]
MEMBER_FEATURE_COLUMNS = PROFILE_COLUMNS + STAT_COLUMNS + [
    "recency_days", "top_category_1", "top_category_1_spend", "top_category_2", "top_category_3",
    "top_brand_1", "top_brand_1_spend", "top_brand_2", "top_brand_3",
]


def _top_slots_first(affinity: DataFrame, dim: str, prefix: str, out: str) -> DataFrame:
    """One row per member: the three best values by spend, ties broken by the value itself."""
    w = Window.partitionBy("member_id").orderBy(F.col(f"{prefix}_spend").desc_nulls_last(), F.col(dim).asc_nulls_last())
    ranked = affinity.withColumn("_slot", F.row_number().over(w)).where(F.col("_slot") <= 3)
    return ranked.groupBy("member_id").agg(
        F.max(F.when(F.col("_slot") == 1, F.col(dim))).alias(f"{out}_1"),
        F.max(F.when(F.col("_slot") == 1, F.col(f"{prefix}_spend"))).alias(f"{out}_1_spend"),
        F.max(F.when(F.col("_slot") == 2, F.col(dim))).alias(f"{out}_2"),
        F.max(F.when(F.col("_slot") == 3, F.col(dim))).alias(f"{out}_3"),
    )


def member_features(
    members: DataFrame,
    history: DataFrame,
    as_of: dt.date = AS_OF,
    ties: str = "first",
) -> DataFrame:
    """One row per active member: profile, purchase statistics, recency and top three categories and brands.

    ``ties='first'`` keeps one row per member, breaking equal spends by the
    category or brand name.  ``ties='fanout'`` fills slot i with every value of
    rank i, so a tie repeats the member row and empties the following slot.
    Members without purchases keep nulls, not zeros.
    """
    stats = member_stats(history)
    cats = category_affinity(history)
    brands = brand_affinity(history)
    base = members.select(*PROFILE_COLUMNS).join(stats, "member_id", "left")
    base = base.withColumn("recency_days", cal.days_between(F.col("last_ever_purchase"), cal.date_lit(as_of)))
    if ties == "first":
        out = base.join(_top_slots_first(cats, "category", "category", "top_category"), "member_id", "left").join(
            _top_slots_first(brands, "brand", "brand", "top_brand"), "member_id", "left"
        )
    elif ties == "fanout":
        out = base
        for dim, prefix, name in (("category", "category", "top_category"), ("brand", "brand", "top_brand")):
            aff = cats if dim == "category" else brands
            for i in (1, 2, 3):
                cols = [F.col("member_id"), F.col(dim).alias(f"{name}_{i}")]
                if i == 1:
                    cols.append(F.col(f"{prefix}_spend").alias(f"{name}_1_spend"))
                slot = aff.where(F.col(f"{prefix}_rank") == i).select(*cols)
                out = out.join(slot, "member_id", "left")
    else:
        raise ValueError(f"ties must be 'first' or 'fanout', not {ties!r}")
    return out.select(*MEMBER_FEATURE_COLUMNS)

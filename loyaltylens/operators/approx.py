"""Approximate variants for very large tables: distinct counts and percentiles from sketches.

Sketches merge map side, so a product or day holding a large share of all rows
costs one small register array per task instead of a distinct-set shuffle.
The estimates depend only on the set of values, not on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.operators.joins import broadcast_if_small

MONEY = DecimalType(20, 2)
# Relative standard deviation of the distinct-count sketches.
SKETCH_RSD = 0.01


def approx_view_stats(views: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """view_stats with the distinct-viewer count estimated; every other column exact."""
    return views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.approx_count_distinct("member_id", rsd).cast("long").alias("unique_viewers"),
        F.avg("time_on_page_seconds").cast("double").alias("avg_time_on_page"),
        F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).cast("long").alias("add_to_cart_count"),
        F.count_if(F.coalesce(F.col("added_to_wishlist"), F.lit(False))).cast("long").alias("wishlist_count"),
    )


def member_activity(views: DataFrame, txns: DataFrame, interactions: DataFrame) -> DataFrame:
    """(member_id, activity_date) rows from views, purchases and marketing or site events."""
    parts = [
        views.select("member_id", F.to_date("view_timestamp").alias("activity_date")),
        txns.select("member_id", F.col("transaction_date").alias("activity_date")),
        interactions.select("member_id", F.to_date("interaction_timestamp").alias("activity_date")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("member_id").isNotNull() & F.col("activity_date").isNotNull())


def approx_daily_active_members(
    views: DataFrame, txns: DataFrame, interactions: DataFrame, rsd: float = SKETCH_RSD
) -> DataFrame:
    """Estimated distinct active members per day across the three activity sources."""
    return (
        member_activity(views, txns, interactions)
        .groupBy("activity_date")
        .agg(F.approx_count_distinct("member_id", rsd).cast("long").alias("active_members"))
    )


# Registers of a stored distinct-count sketch, as a power of two: a standard error of about 1.2 %.
CUBE_REGISTERS = 13
CUBE = ["category", "store_id", "transaction_month"]


def sales_cube_days(stg_txns: DataFrame, stg_products: DataFrame, registers: int = CUBE_REGISTERS) -> DataFrame:
    """Sales per category, store and day, with a sketch of the members: the part of the cube that is stored.

    Sketches of any days, stores and categories merge, so later questions need no purchases.
    """
    catalog = broadcast_if_small(stg_products.select("product_id", "category"))
    return stg_txns.join(catalog, "product_id", "left").groupBy("category", "store_id", "transaction_date").agg(
        F.count("*").alias("lines"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.hll_sketch_agg("member_id", F.lit(registers)).alias("members"),
    )


def sales_cube(days: DataFrame) -> DataFrame:
    """Lines, revenue and estimated distinct members for every subset of category, store and month.

    Days are merged to months first, so that only those rows are repeated for the subtotals.
    """
    totals = [F.sum("lines").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue"), F.hll_union_agg("members").alias("members")]
    months = days.groupBy("category", "store_id", F.trunc("transaction_date", "month").alias("transaction_month")).agg(*totals)
    inside = F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE))
    cube = months.cube(*CUBE).agg(inside.alias("level"), *totals)
    return cube.select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *CUBE, "lines", "revenue",
        F.coalesce(F.hll_sketch_estimate("members"), F.lit(0)).cast("long").alias("members"),
    )


# Ranks of estimated percentiles are off by at most one part in so many.
PERCENTILE_ACCURACY = 1000


def basket_value_percentiles(txns: DataFrame, stg_members: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Quartiles and the 95th percentile of basket values per generation and tier, from summaries that merge map side."""
    baskets = (
        txns.where(F.col("member_id").isNotNull() & F.col("basket_id").isNotNull())
        .dropDuplicates(["transaction_id"])
        .groupBy("member_id", "basket_id")
        .agg(F.sum("total_amount").cast(MONEY).alias("value"))
        .where(F.col("value").isNotNull())
    )
    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    found = F.percentile_approx("value", list(shares.values()), accuracy).alias("found")
    groups = baskets.join(stg_members.select("member_id", "generation", "membership_tier"), "member_id").groupBy("generation", "membership_tier")
    return groups.agg(F.count("*").alias("baskets"), found).select(
        "generation", "membership_tier", "baskets", *(F.col("found")[i].cast(MONEY).alias(name) for i, name in enumerate(shares))
    )

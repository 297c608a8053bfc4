"""Product features: sales, views, reviews, co-purchase and rates.

Each statistic is aggregated per product before it meets the catalog, so the
joins are product-to-product and small; the grouped aggregations combine map
side, which keeps a promoted product that is on a large share of all lines or
views from landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.functions.numeric import exact_mean, mean_double, percent

SPEND = DecimalType(20, 2)


def purchase_stats(txns: DataFrame) -> DataFrame:
    """Per product over every line (unknown members, returns and repeated lines included)."""
    return txns.groupBy("product_id").agg(
        F.countDistinct("member_id").alias("unique_buyers"),
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("total_amount").cast(SPEND).alias("total_revenue"),
        mean_double("total_amount").alias("avg_transaction_value"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.avg("quantity").cast("double").alias("avg_units_per_transaction"),
        F.countDistinct("transaction_date").alias("purchase_days"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )


def view_stats(views: DataFrame) -> DataFrame:
    """Per product: views, distinct known viewers, mean time on page, cart and wishlist adds."""
    return views.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.countDistinct("member_id").alias("unique_viewers"),
        F.avg("time_on_page_seconds").cast("double").alias("avg_time_on_page"),
        F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).cast("long").alias("add_to_cart_count"),
        F.count_if(F.coalesce(F.col("added_to_wishlist"), F.lit(False))).cast("long").alias("wishlist_count"),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, exact mean rating (6 dp), positive (>= 4), negative (<= 2), would-recommend."""
    rating = F.col("rating")
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        exact_mean(rating, input_scale=1, scale=6, precision=7).alias("avg_rating"),
        F.count_if(F.coalesce(rating >= 4, F.lit(False))).cast("long").alias("positive_reviews"),
        F.count_if(F.coalesce(rating <= 2, F.lit(False))).cast("long").alias("negative_reviews"),
        F.count_if(F.coalesce(F.col("would_recommend"), F.lit(False))).cast("long").alias("would_recommend_count"),
    )


def basket_products(txns: DataFrame) -> DataFrame:
    """Distinct (basket, product) pairs of lines with both set."""
    return (
        txns.where(F.col("basket_id").isNotNull() & F.col("product_id").isNotNull())
        .select("basket_id", "product_id")
        .distinct()
    )


# Products of one basket that meet all others in one task; larger baskets are cut into parts of about this size.
BASKET_PART = 1000


def co_purchase_pairs(txns: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Ordered pairs of different products with the number of distinct baskets holding both.

    Baskets are first reduced to their distinct products, so quantities and
    repeated lines add nothing to the self-join.  The products of a large basket
    are dealt into parts, and each pair of parts is joined on its own.
    """
    bp = basket_products(txns)
    large = bp.groupBy("basket_id").agg(F.ceil(F.count(F.lit(1)) / basket_part).alias("_parts")).where("_parts > 1")
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = bp.join(large, "basket_id", "left").select(
        "basket_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_other"),
    )
    others = dealt.select(
        "basket_id", F.col("product_id").alias("other_product_id"), F.col("_own").alias("_other"), F.col("_other").alias("_own")
    )
    return (
        dealt.join(others, ["basket_id", "_own", "_other"])
        .where(F.col("product_id") != F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("shared_baskets"))
    )


def co_purchase(txns: DataFrame) -> DataFrame:
    """Per product: the number of distinct other products that shared a basket with it."""
    return (
        co_purchase_pairs(txns)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("frequently_bought_together_count"))
    )


PRODUCT_FEATURE_COLUMNS = [
    "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "margin_pct",
    "health_category", "skin_concern", "age_group_target", "gender_target", "is_vegan", "is_cruelty_free",
    "is_organic", "is_fragrance_free", "is_trending", "is_bestseller", "days_since_launch", "unique_buyers",
    "total_purchases", "total_revenue", "avg_transaction_value", "total_units_sold", "total_views",
    "unique_viewers", "avg_time_on_page", "add_to_cart_count", "cart_rate_pct", "view_to_purchase_rate",
    "review_count", "avg_rating", "positive_review_pct", "recommend_rate_pct", "co_purchase_product_count",
    "complementary_products",
]


def product_features(products: DataFrame, txns: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per catalog product with sales, view, review and co-purchase statistics and four rates.

    Missing statistics are 0.  ``view_to_purchase_rate`` stays null for a product
    that was viewed but never sold, and may exceed 100.
    """
    sales = purchase_stats(txns).select(
        "product_id", "unique_buyers", "total_purchases", "total_revenue", "avg_transaction_value", "total_units_sold"
    )
    seen = view_stats(views).select(
        "product_id", "total_views", "unique_viewers", "avg_time_on_page", "add_to_cart_count"
    )
    rated = review_stats(reviews).select(
        "product_id", "review_count", "avg_rating", "positive_reviews", "would_recommend_count"
    )
    together = co_purchase(txns)
    # The catalog's own rating and review count are ignored: review statistics replace them.
    attributes = products.select(
        "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "margin_pct",
        "health_category", "skin_concern", "age_group_target", "gender_target", "is_vegan", "is_cruelty_free",
        "is_organic", "is_fragrance_free", "is_trending", "is_bestseller", "days_since_launch", "complementary_products",
    )
    joined = (
        attributes.join(sales.withColumn("_sold", F.lit(True)), "product_id", "left")
        .join(seen, "product_id", "left")
        .join(rated, "product_id", "left")
        .join(together, "product_id", "left")
    )
    zero = F.lit(0).cast("long")
    viewers = F.coalesce(F.col("unique_viewers"), zero)
    conversion = (
        F.when(viewers == 0, F.lit(0).cast(DecimalType(10, 2)))
        .when(F.col("_sold").isNull(), F.lit(None).cast(DecimalType(10, 2)))
        .otherwise(percent(F.col("unique_buyers"), viewers, 10))
    )
    reviews_n = F.coalesce(F.col("review_count"), zero)
    return joined.select(
        "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "margin_pct",
        "health_category", "skin_concern", "age_group_target", "gender_target", "is_vegan", "is_cruelty_free",
        "is_organic", "is_fragrance_free", "is_trending", "is_bestseller", "days_since_launch",
        F.coalesce("unique_buyers", zero).alias("unique_buyers"),
        F.coalesce("total_purchases", zero).alias("total_purchases"),
        F.coalesce("total_revenue", F.lit(0).cast(SPEND)).alias("total_revenue"),
        F.coalesce("avg_transaction_value", F.lit(0.0)).alias("avg_transaction_value"),
        F.coalesce("total_units_sold", zero).alias("total_units_sold"),
        F.coalesce("total_views", zero).alias("total_views"),
        viewers.alias("unique_viewers"),
        F.coalesce("avg_time_on_page", F.lit(0.0)).alias("avg_time_on_page"),
        F.coalesce("add_to_cart_count", zero).alias("add_to_cart_count"),
        percent(F.coalesce("add_to_cart_count", zero), F.coalesce("total_views", zero), 10).alias("cart_rate_pct"),
        conversion.alias("view_to_purchase_rate"),
        reviews_n.alias("review_count"),
        F.coalesce("avg_rating", F.lit(0).cast(DecimalType(7, 6))).alias("avg_rating"),
        percent(F.coalesce("positive_reviews", zero), reviews_n, 5).alias("positive_review_pct"),
        percent(F.coalesce("would_recommend_count", zero), reviews_n, 5).alias("recommend_rate_pct"),
        F.coalesce("frequently_bought_together_count", zero).alias("co_purchase_product_count"),
        "complementary_products",
    )

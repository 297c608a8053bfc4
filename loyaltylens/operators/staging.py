"""Staging: cleaned projections of the raw tables.

Staging never deduplicates and never drops a row except inactive members; the
later layers decide how repeated rows count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import AS_OF
from loyaltylens.functions import calendar as cal
from loyaltylens.functions.numeric import div_round_half_up, unscaled

STG_MEMBER_COLUMNS = [
    "member_id", "first_name", "last_name", "email", "phone", "date_of_birth", "age", "generation",
    "gender", "suburb", "state", "postcode", "join_date", "days_as_member", "membership_tier",
    "total_points", "lifetime_spend", "preferred_store", "preferred_channel", "health_interests",
    "skin_type", "hair_type", "allergies", "script_customer", "pregnancy_stage", "has_children",
    "children_ages", "brand_affinity", "price_sensitivity", "account_status", "_ingested_at",
]


def stg_members(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Active members (status exactly 'Active') with trimmed names, normalised email, age and generation."""
    today = cal.date_lit(as_of)
    age = cal.year_boundaries(F.col("date_of_birth"), today)
    return (
        raw.where(F.col("account_status") == "Active")
        .withColumn("first_name", F.trim("first_name"))
        .withColumn("last_name", F.trim("last_name"))
        .withColumn("email", F.lower(F.trim("email")))
        .withColumn("age", age)
        .withColumn("generation", cal.generation(F.col("age")))
        .withColumn("days_as_member", cal.days_between(F.col("join_date"), today))
        .select(*STG_MEMBER_COLUMNS)
    )


STG_PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "cost_price",
    "gross_margin", "margin_pct", "is_prescription", "is_pharmacy_only", "is_loyalty_exclusive",
    "points_multiplier", "health_category", "skin_concern", "age_group_target", "gender_target",
    "ingredient_highlights", "is_vegan", "is_cruelty_free", "is_organic", "is_fragrance_free",
    "product_size", "units_per_pack", "avg_rating", "review_count", "launch_date", "days_since_launch",
    "is_trending", "is_bestseller", "complementary_products", "_ingested_at",
]


def stg_products(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Catalog with trimmed text, gross margin, margin percentage (2 dp, exact) and days since launch."""
    price, cost = F.col("unit_price"), F.col("cost_price")
    margin = (price - cost).cast(DecimalType(11, 2))
    # 100 x margin / price from the cents of both, rounded half up once.
    pct = div_round_half_up(unscaled(margin, 2) * 100, unscaled(price, 2), 2, 12)
    return (
        raw.withColumn("product_name", F.trim("product_name"))
        .withColumn("brand", F.trim("brand"))
        .withColumn("category", F.trim("category"))
        .withColumn("subcategory", F.trim("subcategory"))
        .withColumn("gross_margin", margin)
        .withColumn("margin_pct", pct.cast(DecimalType(12, 2)))
        .withColumn("days_since_launch", cal.days_between(F.col("launch_date"), cal.date_lit(as_of)))
        .select(*STG_PRODUCT_COLUMNS)
    )


STG_TRANSACTION_COLUMNS = [
    "transaction_id", "member_id", "product_id", "store_id", "store_name", "transaction_date",
    "transaction_time", "transaction_month", "transaction_week", "day_of_week", "day_type", "quantity",
    "unit_price", "discount_amount", "total_amount", "points_earned", "points_redeemed",
    "payment_method", "channel", "basket_id", "_ingested_at",
]


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Purchase lines with month, Monday-based week, day of week (Sunday 0) and day type."""
    d = F.col("transaction_date")
    dow = cal.day_of_week_sunday0(d)
    return (
        raw.withColumn("transaction_month", cal.month_start(d))
        .withColumn("transaction_week", cal.week_start_monday(d))
        .withColumn("day_of_week", dow)
        .withColumn("day_type", F.when(dow.isin(0, 6), "Weekend").otherwise("Weekday"))
        .select(*STG_TRANSACTION_COLUMNS)
    )

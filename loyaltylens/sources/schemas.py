"""Declared schemas of the six raw input tables.

Only the first column of each table is required; file reads make every column
nullable, so the loaders check the id themselves.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, D, B, I, L, TS = StringType(), DateType(), BooleanType(), IntegerType(), LongType(), TimestampNTZType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


RAW_MEMBERS = _schema(
    ("member_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("date_of_birth", D), ("gender", S), ("suburb", S), ("state", S), ("postcode", S),
    ("join_date", D), ("membership_tier", S), ("total_points", L), ("lifetime_spend", DecimalType(12, 2)),
    ("preferred_store", S), ("preferred_channel", S), ("health_interests", S), ("skin_type", S),
    ("hair_type", S), ("allergies", S), ("script_customer", B), ("pregnancy_stage", S),
    ("has_children", B), ("children_ages", S), ("brand_affinity", S), ("price_sensitivity", S),
    ("account_status", S), ("_ingested_at", TS),
)

RAW_PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("brand", S), ("category", S), ("subcategory", S),
    ("unit_price", DecimalType(10, 2)), ("cost_price", DecimalType(10, 2)), ("is_prescription", B),
    ("is_pharmacy_only", B), ("is_loyalty_exclusive", B), ("points_multiplier", DecimalType(3, 1)),
    ("health_category", S), ("skin_concern", S), ("age_group_target", S), ("gender_target", S),
    ("ingredient_highlights", S), ("is_vegan", B), ("is_cruelty_free", B), ("is_organic", B),
    ("is_fragrance_free", B), ("product_size", S), ("units_per_pack", I), ("avg_rating", DecimalType(3, 2)),
    ("review_count", I), ("launch_date", D), ("is_trending", B), ("is_bestseller", B),
    ("complementary_products", S), ("_ingested_at", TS),
)

RAW_TRANSACTIONS = _schema(
    ("transaction_id", S), ("member_id", S), ("product_id", S), ("store_id", S), ("store_name", S),
    ("transaction_date", D), ("transaction_time", S), ("quantity", I), ("unit_price", DecimalType(10, 2)),
    ("discount_amount", DecimalType(10, 2)), ("total_amount", DecimalType(10, 2)), ("points_earned", I),
    ("points_redeemed", I), ("payment_method", S), ("channel", S), ("basket_id", S), ("_ingested_at", TS),
)

RAW_PRODUCT_VIEWS = _schema(
    ("view_id", S), ("member_id", S), ("product_id", S), ("view_timestamp", TS), ("channel", S),
    ("device_type", S), ("session_id", S), ("referrer_type", S), ("time_on_page_seconds", I),
    ("added_to_cart", B), ("added_to_wishlist", B), ("_ingested_at", TS),
)

RAW_PRODUCT_REVIEWS = _schema(
    ("review_id", S), ("member_id", S), ("product_id", S), ("rating", DecimalType(2, 1)),
    ("review_title", S), ("review_text", S), ("review_date", D), ("verified_purchase", B),
    ("helpful_votes", I), ("skin_type_reviewer", S), ("age_range_reviewer", S), ("would_recommend", B),
    ("_ingested_at", TS),
)

RAW_MEMBER_INTERACTIONS = _schema(
    ("interaction_id", S), ("member_id", S), ("interaction_type", S), ("interaction_timestamp", TS),
    ("product_id", S), ("category", S), ("search_query", S), ("channel", S), ("campaign_id", S),
    ("email_id", S), ("clicked", B), ("converted", B), ("_ingested_at", TS),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "raw_members": RAW_MEMBERS,
    "raw_products": RAW_PRODUCTS,
    "raw_transactions": RAW_TRANSACTIONS,
    "raw_product_views": RAW_PRODUCT_VIEWS,
    "raw_product_reviews": RAW_PRODUCT_REVIEWS,
    "raw_member_interactions": RAW_MEMBER_INTERACTIONS,
}

# Audit label of each raw table in the load report.
AUDIT_LABELS: dict[str, str] = {
    "raw_products": "PRODUCTS",
    "raw_members": "MEMBERS",
    "raw_transactions": "TRANSACTIONS",
    "raw_product_views": "PRODUCT_VIEWS",
    "raw_product_reviews": "PRODUCT_REVIEWS",
    "raw_member_interactions": "MEMBER_INTERACTIONS",
}


def id_column(table: str) -> str:
    return RAW_SCHEMAS[table].fields[0].name

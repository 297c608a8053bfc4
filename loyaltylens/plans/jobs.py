"""Jobs over a folder of raw tables: one function per published result.

Each job takes a SparkSession and the folder holding the raw Parquet tables
(``raw_members.parquet`` and so on) and returns a DataFrame.  Jobs that publish
tables write them under the session's warehouse folder
(``spark.sql.warehouse.dir``).  The recommender graph for one folder is built
once and shared by the jobs that read it, until the files there change.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.operators import member_features as member_ops
from loyaltylens.operators import approx, campaigns, forecast, graph, metrics, models, offers, points, reports, reviews, sequences
from loyaltylens.operators import product_features as product_ops
from loyaltylens.plans import evaluation
from loyaltylens.plans.recommender import RawTables, Recommender
from loyaltylens.plans.upkeep import FeatureStore, split_load
from loyaltylens.sources import generate
from loyaltylens.sources.raw import file_listing, load_raw, publish_table, publish_view, read_raw, table_path
from loyaltylens.sources.raw import table_row_counts as row_counts
from loyaltylens.sources.schemas import RAW_SCHEMAS
from loyaltylens.streaming import aggregates as stream_aggregates
from loyaltylens.streaming import click_purchases as stream_clicks
from loyaltylens.streaming import load as stream_load
from loyaltylens.streaming import sessions as stream_sessions

# The load that ``feature_upkeep`` applies to features built from everything before it.
LOAD_START = dt.datetime(2024, 1, 25)

_BUILDS: dict[tuple[str, str], tuple[tuple, Recommender]] = {}


def recommender(spark: SparkSession, root: str) -> Recommender:
    """The recommender graph over the files that ``root`` holds now; a change of files starts a new one."""
    key = (spark.sparkContext.applicationId, root)
    files = tuple(file_listing(spark, table_path(root, table)) for table in RAW_SCHEMAS)
    if key in _BUILDS and _BUILDS[key][0] != files:
        release(spark, root)
    if key not in _BUILDS:
        _BUILDS[key] = files, Recommender(RawTables.read(spark, root))
    return _BUILDS[key][1]


def release(spark: SparkSession, root: str) -> None:
    """Drop the shared graph for ``root`` and free the intermediate results it keeps on executors."""
    build = _BUILDS.pop((spark.sparkContext.applicationId, root), None)
    if build is not None:
        build[1].release()


def warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


# staging
def stg_members(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(recommender(spark, root).stg_members, "stg_members")


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(recommender(spark, root).stg_products, "stg_products")


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(recommender(spark, root).stg_transactions, "stg_transactions")


# member features
def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).purchase_history


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return member_ops.category_affinity(recommender(spark, root).purchase_history)


def brand_affinity(spark: SparkSession, root: str) -> DataFrame:
    return member_ops.brand_affinity(recommender(spark, root).purchase_history)


def member_stats(spark: SparkSession, root: str) -> DataFrame:
    return member_ops.member_stats(recommender(spark, root).purchase_history)


def member_features(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(recommender(spark, root).member_features, "member_features", warehouse(spark))


def member_features_fanout(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).member_features_fanout


# product features
def purchase_stats(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.purchase_stats(recommender(spark, root).stg_transactions)


def view_stats(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.view_stats(recommender(spark, root).raw.views)


def review_stats(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.review_stats(recommender(spark, root).raw.reviews)


def co_purchase(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.co_purchase(recommender(spark, root).stg_transactions)


def co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    return product_ops.co_purchase_pairs(recommender(spark, root).raw.transactions)


def product_features(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(recommender(spark, root).product_features, "product_features", warehouse(spark))


# affinity
def member_product_interactions(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).member_product_interactions


def interaction_scores(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).interaction_scores


def member_category_affinity(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).member_category_affinity


def member_product_affinity(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(recommender(spark, root).member_product_affinity, "member_product_affinity", warehouse(spark))


# content
def member_purchased_products(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).member_purchased_products


def unpurchased_candidates(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).unpurchased_candidates


def content_match(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).content_match


def content_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(recommender(spark, root).content_recommendations, "content_recommendations", warehouse(spark))


# collaborative
def similar_members(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).similar_members


def similar_member_purchases(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).similar_member_purchases


def collaborative_scores(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).collaborative_scores


def collaborative_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(
        recommender(spark, root).collaborative_recommendations, "collaborative_recommendations", warehouse(spark)
    )


# blend
def merge_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommender(spark, root).merge_recommendations


def final_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(
        recommender(spark, root).final_recommendations,
        "final_recommendations",
        warehouse(spark),
        sort_by=["member_id", "final_rank"],
    )


def recommender_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return Recommender(RawTables.read(spark, root), persist=False).full_refresh(warehouse(spark))


def feature_upkeep(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.read(spark, root)
    store = FeatureStore(spark, f"{warehouse(spark)}/features/{uuid.uuid4().hex}")
    store.build(split_load(raw, LOAD_START)[0])
    return store.update(raw, LOAD_START)


# metrics and saved reports
def recommendation_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.recommendation_metrics(
        recommender(spark, root).final_columns("member_generation", "category", "final_score", "unit_price", "avg_rating"),
        ["member_generation", "category"],
    )


def member_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.member_metrics(recommender(spark, root).member_features, ["generation", "membership_tier"])


def product_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.product_metrics(recommender(spark, root).product_features, ["category"])


def top_recommended_categories(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_recommended_categories(recommender(spark, root).final_columns("category"))


def recommendations_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return metrics.recommendations_by_tier(recommender(spark, root).final_columns("member_id", "membership_tier"))


def top_recommended_brands(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_recommended_brands(recommender(spark, root).final_columns("brand", "final_score"))


def algorithm_performance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.algorithm_performance(recommender(spark, root).final_columns("recommendation_types", "final_score"))


def segment_top_products(spark: SparkSession, root: str) -> DataFrame:
    return metrics.segment_top_products(
        recommender(spark, root).final_columns("member_generation", "product_id", "product_name", "final_score"),
        F.col("member_generation") == "Gen Z",
    )


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return metrics.recommendation_coverage(r.final_columns("member_id", "product_id"), r.member_features, r.product_features)


def affinity_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.affinity_segment_summary(recommender(spark, root).member_product_affinity)


# operational reports
def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in RAW_SCHEMAS}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(raw_tables(spark, root))


def raw_referential_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.raw_referential_audit(raw_tables(spark, root))


def sales_calendar_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_calendar_summary(recommender(spark, root).stg_transactions)


def view_session_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.view_session_summary(read_raw(spark, root, "raw_product_views"))


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_funnel(read_raw(spark, root, "raw_member_interactions"))


def store_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_channel_summary(recommender(spark, root).stg_transactions)


def member_recency_segments(spark: SparkSession, root: str) -> DataFrame:
    bands = reports.member_recency_bands(recommender(spark, root).member_features)
    return reports.member_recency_segments(publish_table(bands, "member_recency_bands", warehouse(spark)))


def purchase_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_cohort_retention(recommender(spark, root).stg_transactions)


def complementary_product_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.complementary_product_audit(read_raw(spark, root, "raw_products"), co_purchase_pairs(spark, root))


def abandoned_cart_reminders(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return reports.abandoned_cart_reminders(r.raw.views, r.raw.transactions, r.stg_members, r.stg_products)


def replenishment_due_dates(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return reports.replenishment_due_dates(r.raw.transactions, r.stg_members, r.stg_products)


def campaign_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_revenue_attribution(
        recommender(spark, root).stg_transactions, read_raw(spark, root, "raw_member_interactions")
    )


def recommendation_suitability_audit(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return reports.recommendation_suitability_audit(r.final_columns("member_id", "product_id", "final_rank"), r.raw.members, r.raw.products)


def search_catalog_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.search_catalog_gaps(read_raw(spark, root, "raw_member_interactions"), read_raw(spark, root, "raw_products"))


def review_word_ratings(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_word_ratings(read_raw(spark, root, "raw_product_reviews"), recommender(spark, root).stg_products)


def offer_mailing(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return offers.offer_mailing(
        r.stg_members,
        r.stg_products,
        abandoned_cart_reminders(spark, root),
        replenishment_due_dates(spark, root),
        r.final_columns("member_id", "product_id", "final_rank"),
        recommendation_suitability_audit(spark, root),
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.demand_forecast(read_raw(spark, root, "raw_transactions"), read_raw(spark, root, "raw_products"))


def points_ledger(spark: SparkSession, root: str) -> DataFrame:
    return points.points_ledger(read_raw(spark, root, "raw_transactions"))


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_uplift(read_raw(spark, root, "raw_transactions"), read_raw(spark, root, "raw_member_interactions"))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return sequences.purchase_sequences(r.stg_transactions, r.stg_products)


# graph, approximate variants and evaluation
def co_purchase_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.co_purchase_components(read_raw(spark, root, "raw_transactions"))


def member_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.member_account_groups(read_raw(spark, root, "raw_members"))


def approx_view_stats(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_view_stats(read_raw(spark, root, "raw_product_views"))


def approx_daily_active_members(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_members(
        read_raw(spark, root, "raw_product_views"),
        read_raw(spark, root, "raw_transactions"),
        read_raw(spark, root, "raw_member_interactions"),
    )


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    days = publish_table(approx.sales_cube_days(r.stg_transactions, r.stg_products), "sales_cube_days", warehouse(spark))
    return approx.sales_cube(days)


def basket_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.basket_value_percentiles(read_raw(spark, root, "raw_transactions"), recommender(spark, root).stg_members)


def approx_similar_members(spark: SparkSession, root: str) -> DataFrame:
    # The profile search is exact and already linear in members, so the
    # approximate job returns the exact neighbour lists.
    return recommender(spark, root).similar_members


def recommendation_holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.recommendation_holdout_evaluation(RawTables.read(spark, root))


# loads and stand-in data
SEED = 42
STAND_IN_ROWS = {"raw_transactions": 100_000, "raw_product_views": 500_000, "raw_product_reviews": 25_000, "raw_member_interactions": 200_000}


def _load(spark: SparkSession, root: str, table: str) -> DataFrame:
    return load_raw(spark, root, table, warehouse(spark))


def load_raw_members(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_members")


def load_raw_products(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_products")


def load_raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_transactions")


def load_raw_product_views(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_product_views")


def load_raw_product_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_product_reviews")


def load_raw_member_interactions(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_member_interactions")


def generate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_transactions(
        spark, SEED, read_raw(spark, root, "raw_members"), read_raw(spark, root, "raw_products"),
        STAND_IN_ROWS["raw_transactions"],
    )


def generate_views(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_views(
        spark, SEED, read_raw(spark, root, "raw_members"), read_raw(spark, root, "raw_products"),
        STAND_IN_ROWS["raw_product_views"],
    )


def generate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_reviews(
        spark, SEED, read_raw(spark, root, "raw_members"), read_raw(spark, root, "raw_products"),
        STAND_IN_ROWS["raw_product_reviews"],
    )


def generate_interactions(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_interactions(
        spark, SEED, read_raw(spark, root, "raw_members"), read_raw(spark, root, "raw_products"),
        STAND_IN_ROWS["raw_member_interactions"],
    )


# streaming
def streaming_view_stats(spark: SparkSession, root: str) -> DataFrame:
    return stream_aggregates.streaming_view_stats(spark, root, warehouse(spark))


def streaming_member_product_views(spark: SparkSession, root: str) -> DataFrame:
    return stream_aggregates.streaming_member_product_views(spark, root, warehouse(spark))


def streaming_interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_aggregates.streaming_interaction_counts(spark, root, warehouse(spark))


def streaming_load_raw_transactions(spark: SparkSession, root: str) -> DataFrame:
    return stream_load.streaming_load_raw_transactions(spark, root, warehouse(spark))


def streaming_browsing_sessions(spark: SparkSession, root: str) -> DataFrame:
    return stream_sessions.streaming_browsing_sessions(spark, root, warehouse(spark))


def streaming_click_purchases(spark: SparkSession, root: str) -> DataFrame:
    return stream_clicks.streaming_click_purchases(spark, root, warehouse(spark))


# learned models
def implicit_factorization_recommendations(spark: SparkSession, root: str) -> DataFrame:
    r = recommender(spark, root)
    return models.implicit_factorization_recommendations(
        r.interaction_scores, r.member_features, r.product_features, r.member_purchased_products
    )


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.conversion_propensity(read_raw(spark, root, "raw_member_interactions"))

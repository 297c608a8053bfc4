"""The recommender build as one lazily planned graph of DataFrames.

``Recommender`` names every intermediate result once; nothing runs until an
action or a write.  ``full_refresh`` publishes the feature and recommendation
tables in dependency order and continues from the tables it has just written,
so each later step reads stored results instead of recomputing their lineage,
and a rerun after a failure republishes every table whole.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from loyaltylens.config import (
    AS_OF,
    RUN_TS,
    BlendSettings,
    CollaborativeWeights,
    ContentWeights,
    EngagementWeights,
    SimilarityWeights,
)
from loyaltylens.operators import affinity, collaborative, content, hybrid, member_features, product_features, staging
from loyaltylens.sources.raw import publish_table, publish_view, read_raw


@dataclass
class RawTables:
    members: DataFrame
    products: DataFrame
    transactions: DataFrame
    views: DataFrame
    reviews: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(
            members=read_raw(spark, root, "raw_members"),
            products=read_raw(spark, root, "raw_products"),
            transactions=read_raw(spark, root, "raw_transactions"),
            views=read_raw(spark, root, "raw_product_views"),
            reviews=read_raw(spark, root, "raw_product_reviews"),
        )


class Recommender:
    """Every step of the build over one set of raw tables, named once and planned lazily."""

    def __init__(
        self,
        raw: RawTables,
        as_of: dt.date = AS_OF,
        run_ts: dt.datetime = RUN_TS,
        content_weights: ContentWeights = ContentWeights(),
        similarity_weights: SimilarityWeights = SimilarityWeights(),
        collaborative_weights: CollaborativeWeights = CollaborativeWeights(),
        engagement_weights: EngagementWeights = EngagementWeights(),
        blend: BlendSettings = BlendSettings(),
        persist: bool = True,
    ):
        self.raw = raw
        self.as_of = as_of
        self.run_ts = run_ts
        self.content_weights = content_weights
        self.similarity_weights = similarity_weights
        self.collaborative_weights = collaborative_weights
        self.engagement_weights = engagement_weights
        self.blend = blend
        self._persist = persist
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        # Reused results are kept on executors (memory, spilling to disk); a lost
        # block is recomputed from its lineage.
        if not self._persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def release(self) -> None:
        """Unpersist every result this graph kept."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    # staging
    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.stg_members(self.raw.members, self.as_of)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products, self.as_of)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.transactions)

    # member features
    @cached_property
    def purchase_history(self) -> DataFrame:
        return member_features.purchase_history(self.stg_transactions, self.stg_products, self.as_of)

    @cached_property
    def member_features(self) -> DataFrame:
        return self._keep(member_features.member_features(self.stg_members, self.purchase_history, self.as_of))

    @cached_property
    def member_features_fanout(self) -> DataFrame:
        return member_features.member_features(self.stg_members, self.purchase_history, self.as_of, ties="fanout")

    # product features
    @cached_property
    def product_features(self) -> DataFrame:
        return self._keep(
            product_features.product_features(self.stg_products, self.stg_transactions, self.raw.views, self.raw.reviews)
        )

    # affinity
    @cached_property
    def member_product_interactions(self) -> DataFrame:
        return affinity.member_product_interactions(self.stg_transactions, self.raw.views, self.raw.reviews)

    @cached_property
    def interaction_scores(self) -> DataFrame:
        return affinity.interaction_scores(self.member_product_interactions, self.engagement_weights)

    @cached_property
    def member_category_affinity(self) -> DataFrame:
        return affinity.member_category_affinity(
            self.member_product_interactions, self.stg_products, self.stg_members, self.engagement_weights
        )

    @cached_property
    def member_product_affinity(self) -> DataFrame:
        return affinity.member_product_affinity(
            self.interaction_scores, self.member_features, self.product_features, self.as_of, self.engagement_weights
        )

    # content
    @cached_property
    def member_purchased_products(self) -> DataFrame:
        return content.member_purchased_products(self.stg_transactions)

    @cached_property
    def unpurchased_candidates(self) -> DataFrame:
        return content.unpurchased_candidates(self.member_features, self.product_features, self.member_purchased_products)

    @cached_property
    def content_match(self) -> DataFrame:
        # Operands of the rules are computed per member and per product, not per pair.
        members = content.with_member_keys(self.member_features)
        products = content.with_product_keys(self.product_features, self.content_weights)
        keys = (*content.MEMBER_KEYS, *content.PRODUCT_KEYS)
        candidates = content.unpurchased_candidates(members, products, self.member_purchased_products, keys)
        return content.content_match(candidates, self.content_weights)

    @cached_property
    def content_recommendations(self) -> DataFrame:
        return content.content_recommendations(
            self.member_features, self.product_features, self.member_purchased_products, self.content_weights
        )

    # collaborative
    @cached_property
    def neighbourhood(self) -> collaborative.Neighbourhood:
        return collaborative.neighbourhood(self.member_features, self.similarity_weights)

    @cached_property
    def similar_members(self) -> DataFrame:
        return collaborative.similar_members(self.neighbourhood, self.similarity_weights)

    @cached_property
    def similar_member_purchases(self) -> DataFrame:
        return collaborative.similar_member_purchases(
            self.neighbourhood, self.stg_transactions, self.collaborative_weights, self.similarity_weights.top_k
        )

    @cached_property
    def collaborative_scores(self) -> DataFrame:
        return collaborative.collaborative_scores(
            self.similar_member_purchases, self.product_features, self.collaborative_weights
        )

    @cached_property
    def profile_scores(self) -> DataFrame:
        return self.scores_by_profile(self.neighbourhood, self.product_features)

    def scores_by_profile(self, near: collaborative.Neighbourhood, products: DataFrame) -> DataFrame:
        purchases = collaborative.similar_member_purchases(
            near, self.stg_transactions, self.collaborative_weights, self.similarity_weights.top_k, per_profile=True
        )
        return collaborative.collaborative_scores(purchases, products, self.collaborative_weights)

    @cached_property
    def collaborative_recommendations(self) -> DataFrame:
        return collaborative.collaborative_recommendations(
            self.neighbourhood, self.profile_scores, self.member_purchased_products, self.collaborative_weights
        )

    # blend
    @cached_property
    def merged_by_ids(self) -> DataFrame:
        # Both lists come without product columns, which join what is left after merging.
        purchased, columns = self.member_purchased_products, hybrid.LIST_COLUMNS
        by_content = content.content_recommendations(
            self.member_features, self.product_features, purchased, self.content_weights, columns
        )
        by_members = collaborative.collaborative_recommendations(
            self.neighbourhood, self.profile_scores, purchased, self.collaborative_weights, columns
        )
        return hybrid.merge_recommendations(by_content, by_members, hybrid.MERGE_IDS)

    @cached_property
    def merge_recommendations(self) -> DataFrame:
        return hybrid.with_products(self.merged_by_ids, self.product_features).select(*hybrid.MERGED_COLUMNS)

    @cached_property
    def ranked_by_ids(self) -> DataFrame:
        # Kept without member and product columns, which take most of the room and join again where they are read.
        return self._keep(hybrid.rank_merged(self.merged_by_ids, self.blend))

    def final_columns(self, *columns: str) -> DataFrame:
        """The final recommendations with only ``columns``, so that readers of a few don't join them all."""
        return hybrid.with_attributes(self.ranked_by_ids, self.member_features, self.run_ts, self.product_features, [*columns])

    @cached_property
    def final_recommendations(self) -> DataFrame:
        return self.final_columns(*hybrid.FINAL_COLUMNS)

    def expose_staging(self) -> None:
        publish_view(self.stg_members, "stg_members")
        publish_view(self.stg_products, "stg_products")
        publish_view(self.stg_transactions, "stg_transactions")

    def full_refresh(self, out_root: str) -> DataFrame:
        """Publish every feature and recommendation table; return final_recommendations read back.

        Each step continues from the tables just written, so the stored tables
        double as the checkpoints that cut lineage between stages.
        """
        self.expose_staging()
        mf = publish_table(
            member_features.member_features(self.stg_members, self.purchase_history, self.as_of), "member_features", out_root
        )
        pf = publish_table(
            product_features.product_features(self.stg_products, self.stg_transactions, self.raw.views, self.raw.reviews),
            "product_features",
            out_root,
        )
        publish_table(
            affinity.member_product_affinity(self.interaction_scores, mf, pf, self.as_of, self.engagement_weights),
            "member_product_affinity",
            out_root,
        )
        purchased = self.member_purchased_products
        cr = publish_table(
            content.content_recommendations(mf, pf, purchased, self.content_weights), "content_recommendations", out_root
        )
        near = collaborative.neighbourhood(mf, self.similarity_weights)
        scores = self.scores_by_profile(near, pf)
        kr = publish_table(
            collaborative.collaborative_recommendations(near, scores, purchased, self.collaborative_weights),
            "collaborative_recommendations",
            out_root,
        )
        merged = hybrid.merge_recommendations(cr, kr, hybrid.MERGE_IDS)
        final = hybrid.final_recommendations(merged, mf, self.run_ts, self.blend, pf)
        return publish_table(final, "final_recommendations", out_root, sort_by=["member_id", "final_rank"])

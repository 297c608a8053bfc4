"""The list-pruned content recommender equals scoring every member against the whole catalog."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loyaltylens.operators import content, hybrid
from loyaltylens.plans.recommender import RawTables, Recommender
from tests.builders import raw
from tests.compare import rows_of_spark
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_lists_equal_all_pairs(spark, tables):
    r = Recommender(RawTables.read(spark, data_dir(tables)))
    pairs = r.content_match.where("content_score >= 40").withColumnRenamed("content_score", "recommendation_score")
    plain = content.rank_top_k(pairs, "recommendation_score", 20, "recommendation_rank")
    pruned = r.content_recommendations.select(*plain.columns)
    assert rows_of_spark(pruned) == rows_of_spark(plain)
    assert pruned.where(F.col("recommendation_rank") == 1).count() > 0


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables that are too large to broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def small_build(spark) -> Recommender:
    bought = {"member_id": "M1", "product_id": "P1", "transaction_id": "T1", "view_id": "V1", "review_id": "R1", "is_active": True}
    names = ["raw_members", "raw_products", "raw_transactions", "raw_product_views", "raw_product_reviews"]
    return Recommender(RawTables(*(raw(spark, name, [bought]) for name in names)))


def plan_above(df, node: str) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index(node)]


def test_pairs_are_not_shuffled_to_leave_out_purchases(spark, no_small_tables):
    above = plan_above(small_build(spark).unpurchased_candidates, "NestedLoopJoin")
    assert "Exchange" not in above and "MergeJoin" not in above


def test_rule_operands_are_computed_before_pairing(spark, no_small_tables):
    above = plan_above(small_build(spark).content_match, "NestedLoopJoin")
    assert "Exchange" not in above and "lower(" not in above


def test_product_attributes_join_after_ranking(spark):
    plan = small_build(spark).content_recommendations._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan[: plan.index("Window")]


def test_products_are_counted_before_scores_are_ordered(spark):
    lines = small_build(spark).content_recommendations._jdf.queryExecution().optimizedPlan().toString().splitlines()
    paired = next(i for i, line in enumerate(lines) if "Join Cross" in line)
    above = [line for line in lines[:paired] if "Window" in line or "Aggregate" in line]
    assert "Aggregate" in above[-1]


def test_lists_are_merged_without_product_columns(spark):
    plan = small_build(spark).merge_recommendations._jdf.queryExecution().optimizedPlan().toString()
    merging = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "product_id" in merging and "product_name" not in merging


def test_neighbours_purchases_are_ranked_without_sorting_members(spark):
    plan = small_build(spark).collaborative_recommendations._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan.split("InMemoryRelation")[0]


def test_ranked_lists_are_kept_without_attributes(spark):
    r = small_build(spark)
    assert "product_name" in r.final_recommendations.columns
    kept = [{*df.columns} for df in r._kept if "final_rank" in df.columns]
    assert kept and not any({"product_name", "member_generation"} & columns for columns in kept)


def test_lists_are_not_sorted_to_meet_a_large_catalog(spark, monkeypatch, no_small_tables):
    monkeypatch.setattr(hybrid, "broadcast_if_small", lambda df: df)
    r = small_build(spark)
    plan = hybrid.with_products(r.member_purchased_products, r.product_features)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan[: plan.index("Exchange")]


def test_interaction_types_are_combined_without_sorting(spark):
    plan = small_build(spark).interaction_scores._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan

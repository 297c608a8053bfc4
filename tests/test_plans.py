"""End-to-end plans: full refresh, hold-out evaluation and the learned models."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loyaltylens.operators import models
from loyaltylens.plans import jobs
from loyaltylens.plans.evaluation import recommendation_holdout_evaluation
from loyaltylens.plans.recommender import RawTables, Recommender
from loyaltylens.plans.upkeep import KEYS, FeatureStore, split_load
from loyaltylens.sources.raw import file_listing, publish_table, read_raw
from loyaltylens.sources.schemas import RAW_SCHEMAS
from tests.builders import raw
from tests.compare import  rows_of_spark
from tests.conftest import data_dir


def test_holdout_counts_hits_among_later_purchases(spark):
    raw = RawTables.read(spark, data_dir("odd"))
    result = recommendation_holdout_evaluation(raw)
    rows = result.collect()
    assert rows and all(0 <= r.hits <= r.recommended for r in rows)
    def pct(h: int, n: int) -> Decimal:
        return (Decimal(100 * h) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    assert all(r.precision_pct == pct(r.hits, r.recommended) for r in rows)
    later = raw.transactions.where(F.col("transaction_date") >= F.lit("2023-08-01").cast("date")).select(
        "member_id", "product_id").distinct()
    rebuilt = Recommender(
        RawTables(raw.members, raw.products,
                  raw.transactions.where(F.col("transaction_date") < F.lit("2023-08-01").cast("date")),
                  raw.views.where(F.col("view_timestamp") < F.lit("2023-08-01 00:00:00").cast("timestamp_ntz")),
                  raw.reviews.where(F.col("review_date") < F.lit("2023-08-01").cast("date"))),
        as_of=dt.date(2023, 8, 1), persist=False,
    ).final_recommendations.select("member_id", "product_id").distinct()
    assert sum(r.hits for r in rows) == rebuilt.join(later, ["member_id", "product_id"]).count()


def test_factorisation_recommends_only_unbought_products(spark):
    r = Recommender(RawTables.read(spark, data_dir("odd")), persist=False)
    recs = models.implicit_factorization_recommendations(
        r.interaction_scores, r.member_features, r.product_features, r.member_purchased_products, k=5
    )
    assert recs.join(r.member_purchased_products, ["member_id", "product_id"]).count() == 0
    per_member = recs.groupBy("member_id").count().agg(F.max("count")).first()[0]
    assert per_member == 5
    assert recs.join(r.member_features, "member_id", "left_anti").count() == 0


def test_propensity_ranks_and_is_calibrated(spark):
    events = read_raw(spark, data_dir("sf0.01"), "raw_member_interactions")
    probs = models.conversion_propensity(events)
    assert probs.groupBy("interaction_id").count().where("count > 1").count() == 0
    labels = events.where(F.col("converted").isNotNull()).select(
        "interaction_id", F.col("converted").cast("double").alias("label")).distinct()
    joined = probs.join(labels, "interaction_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    mean_p, rate = joined.agg(F.avg("probability"), F.avg("label")).first()
    assert auc >= 0.65 and abs(mean_p - rate) <= 0.02


def test_published_rows_come_back_in_order(spark, tmp_path):
    rows = spark.range(1000).selectExpr("1000 - id AS a").repartition(7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        back = publish_table(rows, "ordered_rows", str(tmp_path), sort_by=["a"])
        assert [r.a for r in back.collect()] == list(range(1, 1001))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_that_arrive_between_two_calls_are_read(spark, tmp_path):
    for table in RAW_SCHEMAS:
        raw(spark, table, []).write.parquet(f"{tmp_path}/{table}.parquet")
    line = {"transaction_id": "T1", "member_id": "M1", "product_id": "P1"}
    raw(spark, "raw_transactions", [line]).write.mode("append").parquet(f"{tmp_path}/raw_transactions.parquet")
    assert jobs.stg_transactions(spark, str(tmp_path)).count() == 1
    raw(spark, "raw_transactions", [line]).write.mode("append").parquet(f"{tmp_path}/raw_transactions.parquet")
    assert jobs.stg_transactions(spark, str(tmp_path)).count() == 2


def test_upkeep_equals_a_full_rebuild_and_keeps_untouched_parts(spark, tmp_path):
    raw_tables = RawTables.read(spark, data_dir("odd"))
    start = raw_tables.transactions.select(F.expr("percentile_approx(_ingested_at, 0.999, 10000)")).first()[0]
    before, load = split_load(raw_tables, start)
    # Few views and reviews, so that some parts have no new rows.
    raw_tables.views = before.views.union(load.views.limit(3))
    raw_tables.reviews = before.reviews
    store = FeatureStore(spark, str(tmp_path), parts=256)
    store.build(before)
    files = {name: set(file_listing(spark, f"{tmp_path}/{name}")) for name in KEYS}
    store.update(raw_tables, start)
    changed = store.update(raw_tables, start)  # as after a stop
    whole = Recommender(raw_tables, persist=False)
    for name in KEYS:
        assert rows_of_spark(spark.table(name)) == rows_of_spark(getattr(whole, name)), name
        kept = files[name] & set(file_listing(spark, f"{tmp_path}/{name}"))
        assert any("part=" in path for path, _, _ in kept), name
    new_buyers = {r.member_id for r in load.transactions.join(raw_tables.products, "product_id", "left_semi").collect()}
    active = {r.member_id for r in whole.stg_members.collect()}
    assert {r.member_id for r in changed.collect()} == new_buyers & active != set()
    assert store.update(before, start).count() == 0

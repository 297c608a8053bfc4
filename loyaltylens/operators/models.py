"""Learned models on Spark MLlib: implicit-feedback factorisation and conversion propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.functions.calendar import ts_ntz_lit
from loyaltylens.sources.ids import indexed_ids


def implicit_factorization_recommendations(
    scores: DataFrame,
    members: DataFrame,
    products: DataFrame,
    purchased: DataFrame,
    k: int = 10,
    rank: int = 16,
    max_iter: int = 10,
    reg: float = 0.05,
    alpha: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """Rank each member's unbought catalog products by a low-rank model of engagement scores.

    ``scores`` holds (member_id, product_id, affinity_score); confidence grows
    with log(1 + score).  Each member gets the top ``k`` products it never
    bought.  Candidates are drawn k + b deep, where b bounds the member's
    bought products, so a purchase exclusion never leaves a member short.
    """
    m_idx, _ = indexed_ids(members, "member_id")
    p_idx, _ = indexed_ids(products, "product_id")
    m_idx = m_idx.withColumnRenamed("_idx", "_user")
    p_idx = p_idx.withColumnRenamed("_idx", "_item")
    train = (
        scores.where(F.col("affinity_score") > 0)
        .join(m_idx, "member_id")
        .join(p_idx, "product_id")
        .select(F.col("_user").cast("int"), F.col("_item").cast("int"), F.log1p("affinity_score").cast("float").alias("_r"))
    )
    als = ALS(
        userCol="_user", itemCol="_item", ratingCol="_r", implicitPrefs=True, rank=rank, maxIter=max_iter,
        regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(train)
    bought = (
        purchased.join(m_idx, "member_id").join(p_idx, "product_id")
        .select(F.col("_user").cast("int"), F.col("_item").cast("int")).distinct()
    )
    depth = bought.groupBy("_user").agg(F.count(F.lit(1)).alias("_b"))
    users = m_idx.select(F.col("_user").cast("int")).join(depth, "_user", "left").fillna(0, ["_b"])
    # Buyers are served in bands of doubling numbers of bought products, each asking for as many as its band can exclude.
    users = users.withColumn("_band", F.ceil(F.log2(F.col("_b") + 1)).cast("int"))
    bands = sorted(r[0] for r in users.select("_band").distinct().collect())
    recs = None
    for band in bands or [0]:
        part = model.recommendForUserSubset(users.where(F.col("_band") == band).select("_user"), k + 2**band - 1)
        recs = part if recs is None else recs.unionByName(part)
    flat = recs.select("_user", F.explode("recommendations").alias("_rec")).select(
        "_user", F.col("_rec._item").alias("_item"), F.col("_rec.rating").cast("double").alias("predicted_affinity")
    )
    w = Window.partitionBy("_user").orderBy(F.col("predicted_affinity").desc(), F.col("_item").asc())
    return (
        flat.join(bought, ["_user", "_item"], "left_anti")
        .withColumn("recommendation_rank", F.row_number().over(w).cast("int"))
        .where(F.col("recommendation_rank") <= k)
        .join(m_idx, "_user")
        .join(p_idx, "_item")
        .select("member_id", "product_id", "predicted_affinity", "recommendation_rank")
    )


PROPENSITY_CUTOFF = dt.datetime(2023, 11, 1)


def interaction_features(interactions: DataFrame) -> DataFrame:
    """Distinct events with their own attributes and the same member's strictly earlier history."""
    events = interactions.distinct().drop("_ingested_at")
    ts = F.col("interaction_timestamp")
    micros = F.unix_micros(ts.cast("timestamp"))
    known = events.where(F.col("member_id").isNotNull() & ts.isNotNull()).withColumn("_t", micros)
    earlier = Window.partitionBy("member_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    conv = F.coalesce(F.col("converted").cast("int"), F.lit(0))
    clicks = F.coalesce(F.col("clicked").cast("int"), F.lit(0))
    history = known.select(
        "interaction_id", "member_id", "interaction_timestamp", "interaction_type", "channel", "clicked", "converted",
        "product_id", "campaign_id", "search_query",
        F.count(F.lit(1)).over(earlier).alias("prior_events"),
        F.coalesce(F.sum(conv).over(earlier), F.lit(0)).alias("prior_conversions"),
        F.coalesce(F.sum(clicks).over(earlier), F.lit(0)).alias("prior_clicks"),
    )
    anonymous = events.where(F.col("member_id").isNull() | ts.isNull()).select(
        "interaction_id", "member_id", "interaction_timestamp", "interaction_type", "channel", "clicked", "converted",
        "product_id", "campaign_id", "search_query",
        F.lit(0).cast("long").alias("prior_events"), F.lit(0).cast("long").alias("prior_conversions"),
        F.lit(0).cast("long").alias("prior_clicks"),
    )
    out = history.unionByName(anonymous)
    return out.select(
        "*",
        F.coalesce(F.col("interaction_type"), F.lit("unknown")).alias("_type"),
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("_channel"),
        F.when(F.col("clicked").isNull(), "unknown").when(F.col("clicked"), "yes").otherwise("no").alias("_clicked"),
        F.col("product_id").isNotNull().cast("double").alias("_has_product"),
        F.col("campaign_id").isNotNull().cast("double").alias("_has_campaign"),
        F.col("search_query").isNotNull().cast("double").alias("_has_search"),
        F.log1p("prior_events").alias("_log_prior_events"),
        ((F.col("prior_conversions") + F.lit(0.1)) / (F.col("prior_events") + F.lit(1.0))).alias("_prior_rate"),
        ((F.col("prior_clicks") + F.lit(0.5)) / (F.col("prior_events") + F.lit(1.0))).alias("_prior_click_rate"),
    )


def conversion_propensity(interactions: DataFrame, cutoff: dt.datetime = PROPENSITY_CUTOFF, seed: int = 42) -> DataFrame:
    """Conversion probability for every event on or after ``cutoff``, learned from labelled earlier events."""
    feats = interaction_features(interactions)
    cut = ts_ntz_lit(cutoff)
    train = feats.where((F.col("interaction_timestamp") < cut) & F.col("converted").isNotNull()).withColumn(
        "label", F.col("converted").cast("double")
    )
    score = feats.where(F.col("interaction_timestamp") >= cut)
    cats = ["_type", "_channel", "_clicked"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    numeric = ["_has_product", "_has_campaign", "_has_search", "_log_prior_events", "_prior_rate", "_prior_click_rate"]
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + numeric, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    scored = model.transform(score).select("interaction_id", vector_to_array("probability")[1].alias("_p"))
    return scored.groupBy("interaction_id").agg(F.avg("_p").cast("double").alias("probability"))

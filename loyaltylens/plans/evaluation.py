"""Offline evaluation: rebuild the recommendations as of a past date and score them on later purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.calendar import date_lit
from loyaltylens.functions.numeric import percent
from loyaltylens.plans.recommender import RawTables, Recommender

HOLDOUT_CUTOFF = dt.date(2023, 8, 1)


def history_before(raw: RawTables, cutoff: dt.date) -> RawTables:
    """Event tables restricted to rows dated before ``cutoff`` (rows without a date drop)."""
    cut = date_lit(cutoff)
    return RawTables(
        members=raw.members,
        products=raw.products,
        transactions=raw.transactions.where(F.col("transaction_date") < cut),
        views=raw.views.where(F.col("view_timestamp") < cut.cast("timestamp_ntz")),
        reviews=raw.reviews.where(F.col("review_date") < cut),
    )


def recommendation_holdout_evaluation(raw: RawTables, cutoff: dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """Per member with rebuilt recommendations: recommended products, hits among later purchases, precision."""
    rebuilt = Recommender(history_before(raw, cutoff), as_of=cutoff, persist=False)
    recommended = rebuilt.final_columns("member_id", "product_id").distinct()
    later = (
        raw.transactions.where(F.col("transaction_date") >= date_lit(cutoff))
        .select("member_id", "product_id", F.lit(True).alias("_bought"))
        .distinct()
    )
    return (
        recommended.join(later, ["member_id", "product_id"], "left")
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("recommended"),
            F.count_if(F.coalesce(F.col("_bought"), F.lit(False))).cast("long").alias("hits"),
        )
        .withColumn("precision_pct", percent(F.col("hits"), F.col("recommended"), 5))
    )

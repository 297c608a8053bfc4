"""Loyalty points that members have earned and not yet used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.config import AS_OF
from loyaltylens.functions.calendar import date_lit, days_between


def _positive(column: str, sign: int = 1) -> Column:
    return F.greatest(F.coalesce(F.col(column), F.lit(0)).cast("long") * sign, F.lit(0))


def points_ledger(txns: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Open points per member and date earned; used points take the oldest first.

    Lines are reduced to one row per member and date.  With the points earned up to a date and all points the member
    used, what is left of that date follows directly: used points never reach further than their own sum.  Returns give
    back what a purchase earned or redeemed.  Points without a date count as the oldest.
    """
    lines = txns.where(F.col("member_id").isNotNull()).dropDuplicates(["transaction_id"])
    days = lines.groupBy("member_id", F.col("transaction_date").alias("earned_date")).agg(
        F.sum(_positive("points_earned") + _positive("points_redeemed", -1)).alias("points_earned"),
        F.sum(_positive("points_redeemed") + _positive("points_earned", -1)).alias("_used"),
    )
    member = Window.partitionBy("member_id")
    so_far = member.orderBy(F.asc_nulls_first("earned_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond_used = F.sum("points_earned").over(so_far) - F.sum("_used").over(member)
    return (
        days.withColumn("points_open", F.least(F.col("points_earned"), beyond_used))
        .where("points_open > 0")
        .select(
            "member_id", "earned_date", "points_earned", "points_open",
            days_between(F.col("earned_date"), date_lit(as_of)).alias("age_days"),
        )
    )

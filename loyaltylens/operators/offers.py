"""The next personal offer to each member."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loyaltylens.config import AS_OF
from loyaltylens.functions.calendar import date_lit


def offer_mailing(
    stg_members: DataFrame,
    stg_products: DataFrame,
    carts: DataFrame,
    due: DataFrame,
    final: DataFrame,
    unsuitable: DataFrame,
    as_of: dt.date = AS_OF,
    days: int = 7,
) -> DataFrame:
    """One offer to every member with an e-mail address for whom there is one.

    A product put in the cart within the last ``days`` comes first, the latest before others; then the one due first among
    those due within ``days`` of ``as_of``; then the best recommendation that suits the member.  Ties go to the smaller
    product id.  Each member's best offer is found while offers are combined, so long lists don't meet in one place.
    """

    def ranked(offers: DataFrame, kind: int, order: Column) -> DataFrame:
        return offers.select("member_id", F.struct(F.lit(kind).alias("kind"), order.cast("long").alias("order"), "product_id").alias("offer"))

    recent = carts.where(F.col("days_since_cart") <= days)
    soon = due.where(F.abs(F.date_diff("due_date", date_lit(as_of))) <= days)
    suitable = final.join(unsuitable.select("member_id", "product_id"), ["member_id", "product_id"], "left_anti")
    offers = (
        ranked(recent, 1, -F.unix_micros(F.col("last_cart_at").cast("timestamp")))
        .unionByName(ranked(soon, 2, F.unix_date("due_date")))
        .unionByName(ranked(suitable, 3, F.col("final_rank")))
    )
    best = offers.groupBy("member_id").agg(F.min("offer").alias("offer")).select("member_id", "offer.kind", "offer.product_id")
    offer_type = F.element_at(F.array(*map(F.lit, ("cart", "replenish", "recommendation"))), F.col("kind"))
    return (
        best.join(stg_members.where(F.col("email") != "").select("member_id", "email", "first_name"), "member_id")
        .join(stg_products.select("product_id", "product_name"), "product_id")
        .select("member_id", "email", "first_name", offer_type.alias("offer_type"), "product_id", "product_name")
    )

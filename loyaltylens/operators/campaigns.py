"""What members buy around the contacts of a marketing campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import AS_OF
from loyaltylens.functions.calendar import date_lit

REVENUE = DecimalType(20, 2)


def merged_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods (keys, first, last: dates) joined where they overlap or touch, so that those of one key are disjoint."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.col("first") > F.date_add(before, 1))
    numbered = periods.withColumn("_opens", opens.cast("int")).withColumn("_period", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_period").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_period")


def in_periods(events: DataFrame, periods: DataFrame, key: str, day: str, width: int) -> DataFrame:
    """Every event with every period of the same ``key`` that holds its ``day``.

    Time is cut into bins of ``width`` days.  A period stands in each bin that it touches and an event in one, so that
    they meet once, and a key with many events meets only the periods of the same time.
    """

    def bin_of(date: Column) -> Column:
        return F.floor(F.unix_date(date) / width)

    binned = periods.withColumn("_bin", F.explode(F.sequence(bin_of(F.col("first")), bin_of(F.col("last")))))
    return (
        events.withColumn("_bin", bin_of(F.col(day)))
        .join(binned, [key, "_bin"])
        .where(F.col(day).between(F.col("first"), F.col("last")))
        .drop("_bin")
    )


def campaign_uplift(txns: DataFrame, interactions: DataFrame, as_of: dt.date = AS_OF, days: int = 14) -> DataFrame:
    """Per campaign: contacted members, and their purchase lines and revenue in the ``days`` before and from each contact on.

    Only contacts whose period is over by ``as_of`` count.  Periods of one member and campaign are merged first, so a line
    counts once on each side however many contacts reach it.  Purchases are added up per member and day before they meet
    the periods.
    """
    contacts = (
        interactions.where(F.col("member_id").isNotNull() & F.col("campaign_id").isNotNull())
        .select("campaign_id", "member_id", F.to_date("interaction_timestamp").alias("_day"))
        .where(F.col("_day") <= F.date_sub(date_lit(as_of), days))
        .distinct()
    )
    sides = F.inline(
        F.array(
            F.struct(F.lit("before").alias("side"), F.date_sub("_day", days).alias("first"), F.date_sub("_day", 1).alias("last")),
            F.struct(F.lit("after").alias("side"), F.col("_day").alias("first"), F.date_add("_day", days - 1).alias("last")),
        )
    )
    periods = merged_periods(contacts.select("campaign_id", "member_id", sides), "campaign_id", "member_id", "side")
    bought = (
        txns.where(F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull())
        .dropDuplicates(["transaction_id"])
        .groupBy("member_id", "transaction_date")
        .agg(F.count("*").alias("lines"), F.sum("total_amount").alias("revenue"))
    )
    met = in_periods(bought, periods, "member_id", "transaction_date", days)

    def total(column: str, side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    sums = met.groupBy("campaign_id").agg(
        *(c for s in ("before", "after") for c in (total("lines", s).alias(f"lines_{s}"), total("revenue", s).cast(REVENUE).alias(f"revenue_{s}")))
    )
    reached = contacts.groupBy("campaign_id").agg(F.countDistinct("member_id").alias("members"))
    filled = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for s in ("before", "after") for c, t in ((f"lines_{s}", "long"), (f"revenue_{s}", REVENUE))]
    return reached.join(sums, "campaign_id", "left").select("campaign_id", "members", *filled)

"""Operational reports over the raw and staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import AS_OF
from loyaltylens.functions.calendar import date_lit, days_between
from loyaltylens.functions.numeric import div_round_half_up, percent
from loyaltylens.functions.text import words
from loyaltylens.operators.joins import spread_by_size
from loyaltylens.sources.schemas import AUDIT_LABELS, id_column


def sales_calendar_summary(stg_txns: DataFrame) -> DataFrame:
    """Sales per calendar month and day type: lines, baskets, units, revenue, distinct members."""
    return stg_txns.groupBy("transaction_month", "day_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("basket_id").alias("baskets"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").cast(DecimalType(20, 2)).alias("revenue"),
        F.countDistinct("member_id").alias("members"),
    )


def first_delivery(views: DataFrame) -> DataFrame:
    """One row per view_id: the copy with the earliest ``_ingested_at`` (null counts as latest)."""
    w = Window.partitionBy("view_id").orderBy(F.col("_ingested_at").asc_nulls_last())
    return views.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def view_session_summary(views: DataFrame) -> DataFrame:
    """Browsing sessions after removing re-delivered views: size, products, carts, members and time span.

    The first view of each product and member in a session is marked, so that both are counted where the session's views are.
    """
    first, last = F.min("view_timestamp"), F.max("view_timestamp")

    def is_first(column: str) -> Column:
        same = Window.partitionBy("session_id", column).orderBy(column)
        return F.col(column).isNotNull() & (F.row_number().over(same) == 1)

    delivered = first_delivery(spread_by_size(views, "view_id")).where(F.col("session_id").isNotNull())
    return (
        spread_by_size(delivered, "session_id", like=views)
        .withColumns({"_new_product": is_first("product_id"), "_new_member": is_first("member_id")})
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if("_new_product").cast("long").alias("products"),
            F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).cast("long").alias("carts"),
            F.count_if("_new_member").cast("long").alias("members"),
            first.alias("first_view"),
            last.alias("last_view"),
        )
        .withColumn("duration_seconds", F.timestamp_diff("SECOND", F.col("first_view"), F.col("last_view")).cast("long"))
    )


def campaign_funnel(interactions: DataFrame) -> DataFrame:
    """Per campaign and event type over distinct rows: events, reached members, clicks, conversions, rate."""
    rows = interactions.where(F.col("campaign_id").isNotNull()).distinct()
    return (
        rows.groupBy("campaign_id", "interaction_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("member_id").alias("members"),
            F.count_if(F.coalesce(F.col("clicked"), F.lit(False))).cast("long").alias("clicks"),
            F.count_if(F.coalesce(F.col("converted"), F.lit(False))).cast("long").alias("conversions"),
        )
        .withColumn("conversion_pct", percent(F.col("conversions"), F.col("events"), 5))
    )


EVENT_TABLES = ["raw_transactions", "raw_product_views", "raw_product_reviews", "raw_member_interactions"]


def _checks(counts: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row (check_name, row_count) per total over ``counts``; a total without rows is 0."""
    totals = counts.agg(*[F.coalesce(total, F.lit(0)).cast("long").alias(name) for name, total in checks.items()])
    return totals.unpivot([], list(checks), "check_name", "row_count")


def raw_referential_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, repeated rows and ids, and null or unknown member and product references per raw table.

    References are counted per id before they meet the known ids, so an id on a large share of rows is one row there.
    """
    known = {
        "member": tables["raw_members"].select(F.col("member_id").alias("_ref")).distinct(),
        "product": tables["raw_products"].select(F.col("product_id").alias("_ref")).distinct(),
    }
    rows, repeats = F.sum("_n"), F.sum("_n") - F.count("*")
    out = None
    for table in AUDIT_LABELS:
        df = tables[table]

        def per(*columns: str) -> DataFrame:
            return df.groupBy(*columns).agg(F.count("*").alias("_n"))

        found = [_checks(per(id_column(table)), {"rows": rows, "repeated_ids": repeats}), _checks(per(*df.columns), {"repeated_rows": repeats})]
        for name, ids in known.items() if table in EVENT_TABLES else ():
            ref = F.col(f"{name}_id")
            unknown = ref.isNotNull() & F.col("_ref").isNull()
            found.append(
                _checks(
                    per(f"{name}_id").join(ids, ref == F.col("_ref"), "left"),
                    {f"null_{name}": F.sum(F.when(ref.isNull(), F.col("_n"))), f"unknown_{name}": F.sum(F.when(unknown, F.col("_n")))},
                )
            )
        for part in found:
            part = part.select(F.lit(table).alias("table_name"), "check_name", "row_count")
            out = part if out is None else out.unionByName(part)
    return out


def store_channel_summary(stg_txns: DataFrame) -> DataFrame:
    """Sales per store, channel and month: lines, baskets, revenue and distinct members."""
    return stg_txns.groupBy("store_id", "channel", "transaction_month").agg(
        F.count("*").alias("lines"),
        F.countDistinct("basket_id").alias("baskets"),
        F.sum("total_amount").cast(DecimalType(20, 2)).alias("revenue"),
        F.countDistinct("member_id").alias("members"),
    )


def member_recency_bands(member_feats: DataFrame) -> DataFrame:
    """Every member's time since the last purchase as a band, with tier and spend."""
    band = F.lit("366+")
    for last, name in ((365, "181-365"), (180, "91-180"), (90, "31-90"), (30, "0-30")):
        band = F.when(F.col("recency_days") <= last, name).otherwise(band)
    band = F.when(F.col("recency_days").isNull(), "None").otherwise(band)
    return member_feats.select("member_id", band.alias("recency_band"), "membership_tier", "total_spend")


def member_recency_segments(bands: DataFrame) -> DataFrame:
    """Members and their spend per recency band and tier, to find lapsed buyers worth an offer."""
    return bands.groupBy("recency_band", "membership_tier").agg(
        F.count("*").alias("members"), F.sum("total_spend").cast(DecimalType(20, 2)).alias("total_spend")
    )


def purchase_cohort_retention(stg_txns: DataFrame) -> DataFrame:
    """Buyers by month of first purchase: how many buy in each later month, and for how much."""
    months = (
        stg_txns.where(F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("member_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("member_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    cells = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("members"), F.sum("revenue").cast(DecimalType(20, 2)).alias("revenue")
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("members"))).over(Window.partitionBy("cohort_month"))
    share = div_round_half_up(F.col("members") * 100, everyone, 2, 5)
    return cells.select("cohort_month", "months_since", "members", "revenue", share.alias("retention_pct"))


def complementary_product_audit(products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per product: complementary products it lists, those in the catalog, and those bought together with it.

    ``pairs`` holds the products of shared baskets in both orders, in its first two columns.
    """
    entries = F.array_distinct(F.transform(F.split("complementary_products", ","), lambda e: F.trim(e)))
    listed = products.select("product_id", F.explode(entries).alias("entry")).where("entry <> ''")
    catalog = products.select(F.col("product_id").alias("entry"), F.lit(1).alias("known"))
    together = pairs.select(F.col(pairs.columns[0]).alias("product_id"), F.col(pairs.columns[1]).alias("entry"), F.lit(1).alias("met"))
    counts = (
        listed.join(catalog, "entry", "left")
        .join(together, ["product_id", "entry"], "left")
        .groupBy("product_id")
        .agg(F.count("*").alias("listed"), F.count("known").alias("in_catalog"), F.count("met").alias("bought_together"))
    )
    return products.select("product_id").join(counts, "product_id", "left").na.fill(0)


def abandoned_cart_reminders(
    views: DataFrame, txns: DataFrame, members: DataFrame, products: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Products that members put in the cart and have not bought on that day or since, with the current price."""
    pair = ["member_id", "product_id"]
    carts = (
        views.where(F.col("added_to_cart") & F.col("view_timestamp").isNotNull())
        .groupBy(*pair)
        .agg(F.countDistinct("view_id").alias("cart_adds"), F.max("view_timestamp").alias("last_cart_at"))
    )
    bought = txns.groupBy(*pair).agg(F.max("transaction_date").alias("last_bought"))
    day = F.to_date("last_cart_at")
    return (
        carts.join(members.select("member_id"), "member_id")
        .join(products.select("product_id", "product_name", "unit_price"), "product_id")
        .join(bought, pair, "left")
        .where(F.col("last_bought").isNull() | (F.col("last_bought") < day))
        .select(
            *pair, "product_name", "unit_price", "cart_adds", "last_cart_at", days_between(day, date_lit(as_of)).alias("days_since_cart")
        )
    )


def replenishment_due_dates(txns: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """When members are due to rebuy products they have bought on several days, by their usual gap."""
    days = txns.where(F.col("transaction_date").isNotNull() & (F.coalesce("quantity", F.lit(0)) >= 0))
    repeated = (
        days.groupBy("member_id", "product_id")
        .agg(
            F.countDistinct("transaction_date").alias("purchase_days"),
            F.min("transaction_date").alias("first"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
        .where("purchase_days > 1")
    )
    gap = F.round(F.date_diff("last_purchase_date", "first") / (F.col("purchase_days") - 1)).cast("int")
    return (
        repeated.join(members.select("member_id"), "member_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("member_id", "product_id", "product_name", "purchase_days", "last_purchase_date", gap.alias("gap_days"))
        .withColumn("due_date", F.date_add("last_purchase_date", F.col("gap_days")))
    )


def campaign_revenue_attribution(stg_txns: DataFrame, interactions: DataFrame, lookback: int = 30) -> DataFrame:
    """Sales per campaign, each purchase line credited to its member's last click up to ``lookback`` days before it.

    Lines without such a click are summed under a null campaign.  Clicks and purchases meet at one row per member and
    day, so neither a busy member nor a busy campaign makes a large group.
    """
    day, key = F.to_date("interaction_timestamp"), ["member_id", "transaction_date"]
    clicks = (
        interactions.where("clicked AND member_id IS NOT NULL AND campaign_id IS NOT NULL AND interaction_timestamp IS NOT NULL")
        .groupBy("member_id", "interaction_timestamp")
        .agg(F.min("campaign_id").alias("campaign_id"))
        .groupBy("member_id", day.alias("transaction_date"))
        .agg(F.max_by("campaign_id", "interaction_timestamp").alias("campaign_id"))
    )
    lines = stg_txns.select(*key, "basket_id", "total_amount")
    datable = F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull()
    bought = lines.where(datable).select(*key).distinct().withColumn("campaign_id", F.lit(None).cast("string"))
    recent = Window.partitionBy("member_id").orderBy(F.unix_date("transaction_date")).rangeBetween(-lookback, 0)
    credits = (
        bought.withColumn("bought", F.lit(True))
        .unionByName(clicks.withColumn("bought", F.lit(False)))
        .withColumn("campaign_id", F.last("campaign_id", ignorenulls=True).over(recent))
        .where("bought AND campaign_id IS NOT NULL")
        .drop("bought")
    )
    credited = lines.where(datable).join(credits, key, "left").unionByName(lines.where(~datable), allowMissingColumns=True)
    return credited.groupBy("campaign_id").agg(
        F.count("*").alias("lines"),
        F.countDistinct("basket_id").alias("baskets"),
        F.countDistinct("member_id").alias("members"),
        F.sum("total_amount").cast(DecimalType(20, 2)).alias("revenue"),
    )


def recommendation_suitability_audit(final: DataFrame, members: DataFrame, products: DataFrame) -> DataFrame:
    """Recommendations that don't suit their member, one row per reason.

    Reasons are a prescription product without a script, fragrance despite a fragrance allergy, and an ingredient that
    the member's allergies name.
    """
    entries = F.filter(F.transform(F.split(F.lower("allergies"), ","), lambda e: F.trim(e)), lambda e: e != "")
    about = members.select("member_id", "script_customer", entries.alias("entries"))
    goods = products.select("product_id", "is_prescription", "is_fragrance_free", F.lower("ingredient_highlights").alias("ingredients"))

    def missing(flag: str) -> Column:
        return ~F.coalesce(F.col(flag), F.lit(False))

    reasons = F.array(
        F.when(F.col("is_prescription") & missing("script_customer"), "prescription"),
        F.when(F.array_contains("entries", "fragrance") & missing("is_fragrance_free"), "fragrance"),
        F.when(F.exists("entries", lambda e: F.contains(F.col("ingredients"), e)), "ingredient"),
    )
    return (
        final.select("member_id", "product_id", "final_rank")
        .join(about, "member_id")
        .join(goods, "product_id")
        .select("member_id", "product_id", F.explode(F.array_compact(reasons)).alias("reason"), "final_rank")
    )


SEARCHED_COLUMNS = ["product_name", "brand", "category", "subcategory", "health_category", "skin_concern", "ingredient_highlights"]


def search_catalog_gaps(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """What members search for, how often that leads on, and how many catalog products hold all of its words.

    Each set of searched words meets the catalog by its rarest word only; the other words are then checked in place.
    """
    asked = interactions.distinct().withColumn("words", words(F.col("search_query"))).where(F.size("words") > 0)
    searches = asked.groupBy("words").agg(
        F.count("*").alias("searches"),
        F.countDistinct("member_id").alias("members"),
        F.count_if(F.coalesce("clicked", F.lit(False))).alias("clicks"),
        F.count_if(F.coalesce("converted", F.lit(False))).alias("conversions"),
    ).withColumn("word_set", F.array_sort(F.array_distinct("words")))
    catalog = products.select(F.array_distinct(words(F.concat_ws(" ", *SEARCHED_COLUMNS))).alias("product_words"))
    listed = catalog.select("product_words", F.explode("product_words").alias("word"))
    sets = searches.select("word_set").distinct()
    rarest = (
        sets.select("word_set", F.explode("word_set").alias("word"))
        .join(listed.groupBy("word").agg(F.count("*").alias("n")), "word", "left")
        .groupBy("word_set")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
        .select("word_set", "rarest.word")
    )
    matches = (
        rarest.join(listed, "word")
        .where(F.size(F.array_except("word_set", "product_words")) == 0)
        .groupBy("word_set")
        .agg(F.count("*").alias("matching_products"))
    )
    return searches.join(matches, "word_set", "left").select(
        F.array_join("words", " ").alias("search_text"), "searches", "members", "clicks", "conversions",
        F.coalesce("matching_products", F.lit(0)).alias("matching_products"),
    )

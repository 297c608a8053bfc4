"""Feature tables kept up to date by replacing only the parts that a new load touches.

Each table is stored in parts by a hash of its key.  After a load, the keys that it can change
are found from its rows, and the parts that hold them are computed again from the raw tables.
All other parts keep their files.  An update depends only on the raw tables and on when the
load began, so an interrupted one is simply run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.functions.calendar import ts_ntz_lit
from loyaltylens.operators import affinity, member_features, product_features
from loyaltylens.plans.recommender import RawTables, Recommender
from loyaltylens.sources.raw import collect_table

PARTS = 64
# The key whose hash decides on a row's part.  Engagement rows also change with their product's rating.
KEYS = {"member_features": "member_id", "product_features": "product_id", "member_product_affinity": "product_id"}


def arrived_since(rows: DataFrame, load_start: dt.datetime) -> Column:
    """Whether a row belongs to the load; rows without an ingest time came earlier."""
    return F.coalesce(rows["_ingested_at"] >= ts_ntz_lit(load_start), F.lit(False))


def split_load(raw: RawTables, load_start: dt.datetime) -> tuple[RawTables, RawTables]:
    """The events that came before a load, and those of the load, each with all members and products."""
    events = {name: getattr(raw, name) for name in ("transactions", "views", "reviews")}
    new = {name: rows.where(arrived_since(rows, load_start)) for name, rows in events.items()}
    old = {name: rows.where(~arrived_since(rows, load_start)) for name, rows in events.items()}
    return replace(raw, **old), replace(raw, **new)


class FeatureStore:
    """The three feature tables below ``folder``, under their names in the catalog."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = PARTS):
        self.spark, self.folder, self.parts = spark, folder.rstrip("/"), parts

    def part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def touched(self, keys: DataFrame) -> list[int]:
        """Parts of the ids in the only column of ``keys``; never more than there are parts."""
        key = keys.columns[0]
        return sorted(r.part for r in keys.where(F.col(key).isNotNull()).select(self.part(key).alias("part")).distinct().collect())

    def replace_parts(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which make up whole parts, in place of what those parts held."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        dealt = rows.withColumn("part", self.part(KEYS[name])).repartition("part")
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part")
        writer.parquet(f"{self.folder}/{name}")
        return collect_table(self.spark, name, f"{self.folder}/{name}", columns)

    def build(self, raw: RawTables) -> None:
        """Store all parts."""
        r = Recommender(raw, persist=False)
        members = self.replace_parts("member_features", r.member_features)
        products = self.replace_parts("product_features", r.product_features)
        self.replace_parts("member_product_affinity", affinity.member_product_affinity(r.interaction_scores, members, products, r.as_of))

    def update(self, raw: RawTables, load_start: dt.datetime) -> DataFrame:
        """Bring the tables up to date with the load; return the rows of members with new purchases of known products."""
        r = Recommender(raw, persist=False)
        load = split_load(raw, load_start)[1]
        lines, sold = load.transactions, raw.transactions

        buyers = self.touched(lines.select("member_id"))
        of_buyers = self.part("member_id").isin(buyers)
        history = member_features.purchase_history(r.stg_transactions.where(of_buyers), r.stg_products, r.as_of)
        members = self.replace_parts("member_features", member_features.member_features(r.stg_members.where(of_buyers), history, r.as_of))

        # A new line also changes what the other products of its basket were bought with.
        events = lines.select("product_id").union(load.views.select("product_id")).union(load.reviews.select("product_id"))
        beside = sold.join(lines.select("basket_id").distinct(), "basket_id", "left_semi").select("product_id")
        listed = self.part("product_id").isin(self.touched(events.union(beside)))
        baskets = sold.where(listed).select("basket_id").distinct().withColumn("_shared", F.lit(True))
        needed = r.stg_transactions.join(baskets, "basket_id", "left").where(listed | F.col("_shared")).drop("_shared")
        products = self.replace_parts(
            "product_features",
            product_features.product_features(r.stg_products.where(listed), needed, raw.views.where(listed), raw.reviews.where(listed)),
        )

        engaged = self.part("product_id").isin(self.touched(events))
        interactions = affinity.member_product_interactions(
            r.stg_transactions.where(engaged), raw.views.where(engaged), raw.reviews.where(engaged)
        )
        scores = affinity.interaction_scores(interactions, r.engagement_weights)
        self.replace_parts("member_product_affinity", affinity.member_product_affinity(scores, members, products, r.as_of))

        bought = lines.join(raw.products.select("product_id"), "product_id", "left_semi").select("member_id").distinct()
        return members.join(bought, "member_id", "left_semi")

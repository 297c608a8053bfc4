"""Product clicks matched with the same member's later purchases of the product, as both arrive.

Both streams are joined within a time interval, so Spark drops a click from the join's state
once no purchase in time can match it any more, and a purchase likewise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.sources.raw import collect_table, raw_columns
from loyaltylens.streaming.sources import batch_folder, finish, read_raw_stream, start, stream_folder

DAYS = 30
MATCHES = (
    "interaction_id string, transaction_id string, clicked_at timestamp_ntz, member_id string, product_id string, "
    "transaction_date date, days_to_purchase int, total_amount decimal(10,2)"
)


def _day_time(day: Column) -> Column:
    """Start of a calendar day as a point in time, which watermarks need."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def _late(happened: Column, days: int) -> Column:
    return F.coalesce(F.col("_ingested_at") > happened + F.make_dt_interval(F.lit(days)), F.lit(False))


def match(clicks: DataFrame, purchases: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per click and purchase of the same member and product, up to ``days`` days later.  Repeated rows add nothing."""
    # A day may be nearly over when its event happens, and is as late as the event may be.
    patience = f"{days + 1} days"
    c = clicks.select(
        "interaction_id", F.col("interaction_timestamp").alias("clicked_at"), "member_id", "product_id",
        _day_time(F.to_date("interaction_timestamp")).alias("clicked_on"),
    ).withWatermark("clicked_on", patience)
    p = purchases.select(
        "transaction_id", F.col("member_id").alias("buyer"), F.col("product_id").alias("bought"), "transaction_date", "total_amount",
        _day_time(F.col("transaction_date")).alias("bought_on"),
    ).withWatermark("bought_on", patience)
    within = F.col("bought_on").between(F.col("clicked_on"), F.col("clicked_on") + F.make_dt_interval(F.lit(days)))
    same = (F.col("member_id") == F.col("buyer")) & (F.col("product_id") == F.col("bought"))
    return c.dropDuplicates().join(p.dropDuplicates(["transaction_id", "bought_on"]), same & within).select(
        "interaction_id", "transaction_id", "clicked_at", "member_id", "product_id", "transaction_date",
        F.datediff("transaction_date", F.to_date("clicked_at")).alias("days_to_purchase"), "total_amount",
    )


def streaming_click_purchases(spark: SparkSession, folder: str, out_root: str, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None, days: int = DAYS) -> DataFrame:
    """Table ``click_purchases`` over the interaction and purchase files, which must arrive in order of their ingest times.

    Clicks and purchases ingested more than ``days`` days after they happened match nothing; they go to tables
    ``late_clicks`` and ``late_purchases``.
    """
    own = stream_folder(out_root, "click_purchases", folder)

    def read(table: str) -> DataFrame:
        rows = read_raw_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger)
        return rows.where(F.col("member_id").isNotNull() & F.col("product_id").isNotNull())

    def keep(name: str) -> Callable[[DataFrame, int], None]:
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(batch_folder(f"{own}/{name}", batch_id))

    clicks = read("raw_member_interactions").where(F.col("clicked") & F.col("interaction_timestamp").isNotNull())
    purchases = read("raw_transactions").where(F.col("transaction_date").isNotNull() & (F.coalesce("quantity", F.lit(0)) >= 0))
    late_click = _late(F.col("interaction_timestamp"), days)
    late_purchase = _late(F.col("transaction_date").cast("timestamp_ntz"), days)
    streams = {
        "click_purchases": match(clicks.where(~late_click), purchases.where(~late_purchase), days),
        "late_clicks": clicks.where(late_click),
        "late_purchases": purchases.where(late_purchase),
    }
    finish(*(start(stream, f"{checkpoint or own}/progress-{name}", keep(name)) for name, stream in streams.items()))
    collect_table(spark, "late_clicks", f"{own}/late_clicks", raw_columns("raw_member_interactions"))
    collect_table(spark, "late_purchases", f"{own}/late_purchases", raw_columns("raw_transactions"))
    return collect_table(spark, "click_purchases", f"{own}/click_purchases", MATCHES)

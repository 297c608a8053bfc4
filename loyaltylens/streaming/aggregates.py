"""Continuously maintained statistics over raw tables read as streams.

Exact distinct counts are not streaming aggregates, so the state is kept one
level finer, per (key, member); each micro-batch reduces the complete state to
the published result.  No watermark is set: late and out-of-order rows are all
counted, and a restart, in the same process or another, resumes from the
checkpointed state and offsets.  Each batch writes the whole result to a folder of
its own, so a replayed batch writes the same folder again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.sources.raw import point_table
from loyaltylens.streaming.sources import batch_folder, finish, last_batch, read_raw_stream, start, stream_folder


def _run(state: DataFrame, reduce: Callable[[DataFrame], DataFrame], name: str, folder: str, checkpoint: str | None) -> DataFrame:
    spark = state.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(batch_folder(f"{folder}/result", batch_id))

    finish(start(state, checkpoint or f"{folder}/progress", publish, mode="complete"))
    # A session that finds no new files publishes what the last batch of an earlier one wrote.
    written = last_batch(spark, f"{folder}/result")
    if written is None:  # no file has arrived yet
        publish(spark.createDataFrame([], state.schema), 0)
        written = last_batch(spark, f"{folder}/result")
    point_table(spark, name, written)
    return spark.table(name)


def view_stats_state(views: DataFrame) -> DataFrame:
    """Per (product, member): views, time-on-page sum and count, carts, wishlists."""
    return views.groupBy("product_id", "member_id").agg(
        F.count(F.lit(1)).alias("_views"),
        F.sum("time_on_page_seconds").alias("_time_sum"),
        F.count("time_on_page_seconds").alias("_time_n"),
        F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).alias("_carts"),
        F.count_if(F.coalesce(F.col("added_to_wishlist"), F.lit(False))).alias("_wishlists"),
    )


def view_stats_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("product_id").agg(
        F.sum("_views").cast("long").alias("total_views"),
        F.count("member_id").cast("long").alias("unique_viewers"),
        (F.sum("_time_sum").cast("double") / F.sum("_time_n")).alias("avg_time_on_page"),
        F.sum("_carts").cast("long").alias("add_to_cart_count"),
        F.sum("_wishlists").cast("long").alias("wishlist_count"),
    )


def member_product_views_state(views: DataFrame) -> DataFrame:
    return (
        views.where(F.col("member_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("member_id", "product_id")
        .agg(F.count(F.lit(1)).cast("long").alias("view_count"), F.max(F.to_date("view_timestamp")).alias("last_view_date"))
    )


def interaction_counts_state(interactions: DataFrame) -> DataFrame:
    return (
        interactions.withColumn("event_date", F.to_date("interaction_timestamp"))
        .groupBy("event_date", "interaction_type", "member_id")
        .agg(
            F.count(F.lit(1)).alias("_events"),
            F.count_if(F.coalesce(F.col("clicked"), F.lit(False))).alias("_clicks"),
            F.count_if(F.coalesce(F.col("converted"), F.lit(False))).alias("_conversions"),
        )
    )


def interaction_counts_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("event_date", "interaction_type").agg(
        F.sum("_events").cast("long").alias("events"),
        F.count("member_id").cast("long").alias("members"),
        F.sum("_clicks").cast("long").alias("clicks"),
        F.sum("_conversions").cast("long").alias("conversions"),
    )


def streaming_view_stats(spark: SparkSession, folder: str, out_root: str, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-product view statistics over the views files, kept current as files arrive."""
    views = read_raw_stream(spark, folder, "raw_product_views", max_files_per_trigger=max_files_per_trigger)
    own = stream_folder(out_root, "view_stats", folder)
    return _run(view_stats_state(views), view_stats_from_state, "streaming_view_stats", own, checkpoint)


def streaming_member_product_views(spark: SparkSession, folder: str, out_root: str, checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (member, product): views and latest view date, kept current as files arrive."""
    views = read_raw_stream(spark, folder, "raw_product_views", max_files_per_trigger=max_files_per_trigger)
    own = stream_folder(out_root, "member_product_views", folder)
    return _run(member_product_views_state(views), lambda s: s, "streaming_member_product_views", own, checkpoint)


def streaming_interaction_counts(spark: SparkSession, folder: str, out_root: str, checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily event counts by type with reached members, clicks and conversions, kept current."""
    events = read_raw_stream(spark, folder, "raw_member_interactions", max_files_per_trigger=max_files_per_trigger)
    own = stream_folder(out_root, "interaction_counts", folder)
    return _run(
        interaction_counts_state(events), interaction_counts_from_state, "streaming_interaction_counts", own, checkpoint
    )

"""Browsing sessions derived from page views as they arrive.

A session may still change while a view that belongs to it can arrive in time.  Views of such
sessions are carried from batch to batch; once a session can no longer change it is delivered
and its views are dropped.  What is carried is bounded by the time that views may be late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyaltylens.sources.raw import collect_table, raw_columns
from loyaltylens.streaming.sources import batch_folder, finish, last_batch, read_raw_stream, start, stream_folder

GAP = "INTERVAL '30' MINUTE"
LATEST = "INTERVAL '7' DAY"
SESSIONS = "member_id string, session_start timestamp_ntz, session_end timestamp_ntz, views long, products long, carts long"
CARRIED = ["member_id", "view_timestamp", "view_id", "product_id", "added_to_cart", "arrived"]


def arrival() -> Column:
    """When a view was ingested; views without that time count as in time."""
    return F.coalesce("_ingested_at", "view_timestamp")


def with_sessions(views: DataFrame, gap: str = GAP) -> DataFrame:
    """Views with the start and end of their session: a member's views that follow each other within ``gap``."""
    order = Window.partitionBy("member_id").orderBy("view_timestamp")
    before = F.lag("view_timestamp").over(order)
    opens = before.isNull() | (F.col("view_timestamp") > before + F.expr(gap))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        views.withColumn("_opened", F.when(opens, F.col("view_timestamp")))
        .withColumn("session_start", F.last("_opened", ignorenulls=True).over(so_far))
        .withColumn("session_end", F.max("view_timestamp").over(Window.partitionBy("member_id", "session_start")))
        .drop("_opened")
    )


def summarise(views: DataFrame) -> DataFrame:
    """One row per session of ``with_sessions``; views that were delivered again count once."""
    return views.groupBy("member_id", "session_start", "session_end").agg(
        F.countDistinct("view_id").alias("views"),
        F.countDistinct("product_id").alias("products"),
        F.countDistinct(F.when(F.col("added_to_cart"), F.col("view_id"))).alias("carts"),
    )


def streaming_browsing_sessions(spark: SparkSession, folder: str, out_root: str, checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None, gap: str = GAP, latest: str = LATEST) -> DataFrame:
    """Sessions of known members over the views files, which must arrive in order of their ingest times.

    Views ingested more than ``latest`` after they happened go to table ``late_views`` and count nowhere else.  Table
    ``browsing_sessions`` holds the sessions that can no longer change; the result adds those that are open now.
    """
    own = stream_folder(out_root, "browsing_sessions", folder)
    views = read_raw_stream(spark, folder, "raw_product_views", max_files_per_trigger=max_files_per_trigger)
    known = views.where(F.col("member_id").isNotNull() & F.col("view_timestamp").isNotNull())

    def take(batch: DataFrame, batch_id: int) -> None:
        late = arrival() > F.col("view_timestamp") + F.expr(latest)
        batch.where(late).write.mode("overwrite").parquet(batch_folder(f"{own}/late", batch_id))
        pending = batch.where(~late).withColumn("arrived", arrival()).select(*CARRIED)
        carried = last_batch(spark, f"{own}/open", before=batch_id)
        if carried:
            pending = pending.unionByName(spark.read.parquet(carried).select(*CARRIED))
        placed = with_sessions(pending, gap).persist()
        # Whatever comes in time from now on happened after this moment.
        settled = placed.agg((F.max("arrived") - F.expr(latest) - F.expr(gap)).alias("settled"))
        marked = placed.crossJoin(F.broadcast(settled)).withColumn("closed", F.col("session_end") < F.col("settled")).drop("settled")
        summarise(marked.where("closed")).write.mode("overwrite").parquet(batch_folder(f"{own}/closed", batch_id))
        marked.where("not closed").drop("closed").write.mode("overwrite").parquet(batch_folder(f"{own}/open", batch_id))
        placed.unpersist()

    finish(start(known, checkpoint or f"{own}/progress", take))
    collect_table(spark, "late_views", f"{own}/late", raw_columns("raw_product_views"))
    delivered = collect_table(spark, "browsing_sessions", f"{own}/closed", SESSIONS)
    carried = last_batch(spark, f"{own}/open")
    return delivered.unionByName(summarise(spark.read.parquet(carried))) if carried else delivered

"""Streaming jobs: files arriving in two waves, with a restart between them, give the batch result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from loyaltylens.operators import affinity, product_features
from loyaltylens.operators.sql import reference_sql
from loyaltylens.sources.raw import read_raw
from loyaltylens.streaming import aggregates, click_purchases, load, sessions
from tests.compare import assert_same, duckdb_for, rows_of_spark
from tests.conftest import data_dir


def _split(table: str, parts: int) -> tuple[str, list[str]]:
    """Write the odd copy of ``table`` as ``parts`` files in a new folder; return the folder and file names."""
    src = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-src.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{table}-{i:02d}.parquet"
        names.append(name)
        pq.write_table(src.slice(i * step, step), os.path.join(folder, "staged-" + name))
    return folder, names


def _arrive(folder: str, names: list[str]) -> None:
    for n in names:
        os.rename(os.path.join(folder, "staged-" + n), os.path.join(folder, n))


def test_view_stats_stream_survives_restart(spark):
    folder, names = _split("raw_product_views", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    _arrive(folder, names[:2])
    aggregates.streaming_view_stats(spark, folder, out, ckpt, max_files_per_trigger=1)
    _arrive(folder, names[2:])
    result = aggregates.streaming_view_stats(spark, folder, out, ckpt, max_files_per_trigger=1)
    expected = product_features.view_stats(read_raw(spark, data_dir("odd"), "raw_product_views"))
    assert rows_of_spark(result.select(*expected.columns)) == rows_of_spark(expected)


def test_member_product_views_and_interaction_counts(spark):
    folder, names = _split("raw_product_views", 3)
    _arrive(folder, names)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = aggregates.streaming_member_product_views(spark, folder, out, tempfile.mkdtemp(), max_files_per_trigger=2)
    views = read_raw(spark, data_dir("odd"), "raw_product_views")
    txns = read_raw(spark, data_dir("odd"), "raw_transactions").limit(0)
    reviews = read_raw(spark, data_dir("odd"), "raw_product_reviews").limit(0)
    branch = affinity.member_product_interactions(txns, views, reviews).selectExpr(
        "member_id", "product_id", "interaction_count AS view_count", "last_interaction_date AS last_view_date"
    )
    assert rows_of_spark(got.select(*branch.columns)) == rows_of_spark(branch)

    folder, names = _split("raw_member_interactions", 3)
    _arrive(folder, names)
    counts = aggregates.streaming_interaction_counts(spark, folder, out, tempfile.mkdtemp(), max_files_per_trigger=1)
    events = read_raw(spark, data_dir("odd"), "raw_member_interactions")
    batch = aggregates.interaction_counts_from_state(aggregates.interaction_counts_state(events))
    assert rows_of_spark(counts.select(*batch.columns)) == rows_of_spark(batch)


def test_streaming_load_sets_aside_files_with_null_ids(spark):
    folder, names = _split("raw_transactions", 3)
    src = pq.read_table(os.path.join(folder, "staged-" + names[0]))
    # A made-up bad file: the first rows of another file with their ids removed.
    ids = src.column("transaction_id").to_pylist()
    ids[0] = None
    bad = src.set_column(0, "transaction_id", pa.array(ids, pa.string()))
    pq.write_table(bad.slice(0, 10), os.path.join(folder, "raw_transactions-bad.parquet"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    _arrive(folder, names[:1])
    load.streaming_load_raw_transactions(spark, folder, out, ckpt, max_files_per_trigger=1)
    _arrive(folder, names[1:])
    loaded = load.streaming_load_raw_transactions(spark, folder, out, ckpt, max_files_per_trigger=1)
    source = read_raw(spark, data_dir("odd"), "raw_transactions")
    assert loaded.count() == source.count()
    assert loaded.drop("_ingested_at").exceptAll(source.drop("_ingested_at")).count() == 0


def _in_order_of_arrival(table: str, event_time: str, folder: str) -> list[str]:
    """The odd copy of ``table`` in five files by ingest time, not yet in place."""
    rows = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    arrived = pc.coalesce(rows["_ingested_at"], rows[event_time].cast(rows["_ingested_at"].type))
    rows = rows.take(pc.sort_indices(arrived))
    step = -(-rows.num_rows // 5)
    names = [f"{table}-{i}.parquet" for i in range(5)]
    for i, name in enumerate(names):
        pq.write_table(rows.slice(i * step, step), os.path.join(folder, "staged-" + name))
    return names


def test_sessions_by_batches_equal_all_views_at_once(spark, tmp_path):
    names = _in_order_of_arrival("raw_product_views", "view_timestamp", str(tmp_path))
    for arriving in (names[:2], names[2:4], names[4:]):
        _arrive(str(tmp_path), arriving)
        found = sessions.streaming_browsing_sessions(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=1)
    con = duckdb_for(data_dir("odd"))
    assert_same(found, con, reference_sql("streaming_browsing_sessions"))
    delivered = spark.table("browsing_sessions")
    assert delivered.count() > 0 and delivered.exceptAll(found).count() == 0
    late = "SELECT * FROM raw_product_views WHERE member_id IS NOT NULL AND _ingested_at > view_timestamp + INTERVAL 7 DAY"
    assert_same(spark.table("late_views"), con, late)


def test_clicks_meet_purchases_of_other_batches(spark, tmp_path):
    clicks = _in_order_of_arrival("raw_member_interactions", "interaction_timestamp", str(tmp_path))
    purchases = _in_order_of_arrival("raw_transactions", "transaction_date", str(tmp_path))
    for part in (slice(0, 3), slice(3, 5)):
        _arrive(str(tmp_path), clicks[part] + purchases[part])
        found = click_purchases.streaming_click_purchases(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=2)
    con = duckdb_for(data_dir("odd"))
    assert_same(found, con, reference_sql("streaming_click_purchases"))
    late = "SELECT * FROM raw_transactions WHERE member_id IS NOT NULL AND product_id IS NOT NULL AND coalesce(quantity, 0) >= 0"
    assert_same(spark.table("late_purchases"), con, late + " AND _ingested_at > transaction_date + INTERVAL 30 DAY")


def test_streams_start_before_the_first_file(spark, tmp_path):
    for run in (aggregates.streaming_view_stats, sessions.streaming_browsing_sessions, load.streaming_load_raw_transactions):
        assert run(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


RESTART = """
import sys
from pyspark.sql import SparkSession
from loyaltylens.plans import jobs
folder, out = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", out)
         .config("spark.checkpoint.dir", out + "-checkpoints").getOrCreate())
print("ROWS", jobs.streaming_load_raw_transactions(spark, folder).count(), spark.table("raw_transactions").count(),
      jobs.streaming_view_stats(spark, folder).agg({"total_views": "sum"}).first()[0])
"""


def test_streams_go_on_in_a_new_process(tmp_path):
    views, txns = _split("raw_product_views", 2), _split("raw_transactions", 2)
    for folder, names in (views, txns):
        _arrive(folder, names)
    for name in views[1]:
        os.rename(os.path.join(views[0], name), os.path.join(txns[0], name))
    n_views, n_lines = (pq.read_metadata(os.path.join(data_dir("odd"), f"{t}.parquet")).num_rows
                        for t in ("raw_product_views", "raw_transactions"))
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", RESTART, txns[0], str(tmp_path / "out")], capture_output=True, text=True)
        assert f"ROWS {n_lines} {n_lines} {n_views}" in run.stdout, run.stderr[-2000:]

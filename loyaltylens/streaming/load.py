"""Continuous load of arriving purchase-line files into the raw transactions table.

Each micro-batch is written to its own folder named by batch id, replacing any
earlier attempt of the same batch, so a batch replayed after a crash writes
the same rows once.  A file holding a row without a transaction id is set
aside whole (written to the rejected folder) and none of its rows load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.config import RUN_TS
from loyaltylens.sources.raw import coerce_raw, collect_table, raw_columns
from loyaltylens.streaming.sources import batch_folder, finish, read_raw_stream, start, stream_folder

TABLE = "raw_transactions"


def streaming_load_raw_transactions(
    spark: SparkSession,
    folder: str,
    out_root: str,
    checkpoint: str | None = None,
    run_ts: dt.datetime = RUN_TS,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Load every arriving file into table ``raw_transactions``; return the table read back."""
    own = stream_folder(out_root, "load_transactions", folder)
    stream = read_raw_stream(spark, folder, TABLE, glob=glob, max_files_per_trigger=max_files_per_trigger)
    stream = stream.withColumn("_file", F.col("_metadata.file_path"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        bad_files = batch.where(F.col("transaction_id").isNull()).select("_file").distinct()
        good = batch.join(bad_files, "_file", "left_anti")
        bad = batch.join(bad_files, "_file", "left_semi")
        coerce_raw(good.drop("_file"), TABLE, run_ts, require_id=False).write.mode("overwrite").parquet(
            batch_folder(f"{own}/loaded", batch_id)
        )
        bad.write.mode("overwrite").parquet(batch_folder(f"{own}/rejected", batch_id))

    finish(start(stream, checkpoint or f"{own}/progress", load_batch))
    return collect_table(spark, TABLE, f"{own}/loaded", raw_columns(TABLE))

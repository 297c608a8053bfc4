"""Streaming reads of raw table files, checkpoint locations, and batches written to folders of their own.

A batch folder is named by the batch id, so a batch that is repeated after a stop replaces its first attempt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loyaltylens.sources.raw import file_listing
from loyaltylens.sources.schemas import RAW_SCHEMAS


def read_raw_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of one raw table arriving in ``folder`` (those matching ``glob``, default ``<table>*.parquet``)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("pathGlobFilter", glob or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_folder(out_root: str, job: str, source: str) -> str:
    """Where a stream over ``source`` keeps progress and results: the same path in every session that writes to ``out_root``."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{out_root.rstrip('/')}/_streams/{job}-{tag}"


def start(stream: DataFrame, checkpoint: str, take: Callable[[DataFrame, int], None], mode: str = "append") -> StreamingQuery:
    """Give every batch that is there now to ``take``, going on after the last one that ``checkpoint`` records."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(take).trigger(availableNow=True).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for streams; raise what stopped them."""
    for query in queries:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/{batch_id:012d}"


def last_batch(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The latest complete batch folder (of those before batch ``before``), or None."""
    done = [path.rpartition("/")[0] for path, _, _ in file_listing(spark, folder) if path.endswith("_SUCCESS")]
    if before is not None:
        done = [path for path in done if int(path.rpartition("/")[2]) < before]
    return max(done, default=None)

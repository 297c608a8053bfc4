"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows as text, that is shipped whole to every executor.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its rows take at most ``most_bytes``, which is measured on the rows themselves."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def task_slots(spark) -> int:
    """Partitions to give an input that is small on disk but expands downstream (a cross or blocked join).

    Adaptive execution sizes partitions by their input bytes, which would put
    such a join in a single task; an explicit count is never coalesced.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism * 2)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` over ``task_slots`` partitions."""
    return df.repartition(task_slots(df.sparkSession), *cols)


def spread_by_size(df: DataFrame, *cols: str, like: DataFrame | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` over a multiple of its own partitions, or of those of the table ``like``.

    For a table scan these grow with the files, so the rows that one task sorts or groups stay bounded.
    """
    return df.repartition(max(task_slots(df.sparkSession), 8 * (df if like is None else like).rdd.getNumPartitions()), *cols)

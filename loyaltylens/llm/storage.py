"""Intermediate tables in the folder that the whole cluster shares.

Long jobs are cut into steps by writing a step's result and reading it back: a
lost executor then costs its running tasks only.  The folder is the one the
session names in ``spark.checkpoint.dir``; a ``_checkpoints`` folder under the
warehouse serves sessions that name none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITTEN: dict[str, list[str]] = {}


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the shared folder; remembered, so that ``release`` can remove it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    )
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _WRITTEN.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession) -> int:
    """How many intermediate tables this session has written and not removed."""
    return len(_WRITTEN.get(spark.sparkContext.applicationId, []))


def release(spark: SparkSession, after: int = 0, keep: int = 0) -> None:
    """Remove the intermediate tables this session wrote.  Results that still read them must be saved first.

    The first ``after`` tables and the last ``keep`` ones stay.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = _WRITTEN.get(spark.sparkContext.applicationId, [])
    gone = slice(after, len(paths) - keep)
    for path in paths[gone]:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    del paths[gone]


def join_side(df: DataFrame, purpose: str, most_rows: int = 20_000) -> DataFrame:
    """Settle a usually small table of narrow rows and mark it for broadcast if it has at most ``most_rows`` rows.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    settled = settle(df, purpose)
    return F.broadcast(settled) if settled.count() <= most_rows else settled

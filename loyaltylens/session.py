"""Session settings the jobs rely on: where to checkpoint and where tables live."""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder under the warehouse
    (a location shared by the cluster) is used, never a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark).rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target

"""Typed scans, full-refresh loads, table publishing and the load audit.

Publishing never exposes a half-written table: each write goes to a fresh
version folder under the table's root, and only after the write has committed
is the catalog table pointed at it.  A failed or interrupted run leaves the
previous version in place; rerunning produces the same contents.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.config import RUN_TS
from loyaltylens.functions.calendar import ts_ntz_lit
from loyaltylens.sources.schemas import AUDIT_LABELS, RAW_SCHEMAS, id_column


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


def coerce_raw(df: DataFrame, table: str, run_ts: dt.datetime = RUN_TS, require_id: bool = True) -> DataFrame:
    """Cast to the declared types, fail on a null id, default a null ``_ingested_at``.

    The id check runs inside the write itself (``raise_error``), so a bad input
    costs no extra pass and aborts the whole job before anything is published.
    """
    schema = RAW_SCHEMAS[table]
    key = id_column(table)
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType) if field.name in df.columns else F.lit(None).cast(field.dataType)
        if field.name == key and require_id:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}: null {key} rejects the load"))).otherwise(c)
        if field.name == "_ingested_at":
            c = F.coalesce(c, ts_ntz_lit(run_ts))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(df: DataFrame, name: str, root: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under ``root`` and re-point the catalog.

    Returns the published table read back, in the order of ``sort_by``.  Readers see either the old or the
    new version, never a partial one.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/{name}/v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    (df.orderBy(*sort_by) if sort_by else df).write.mode("errorifexists").parquet(version)
    point_table(spark, name, version)
    table = spark.table(name)
    return table.orderBy(*sort_by) if sort_by else table


def point_table(spark: SparkSession, name: str, version: str) -> None:
    """Let the catalog table ``name`` read the Parquet files in ``version``."""
    qname = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {qname} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {qname}")
    else:
        spark.sql(f"CREATE TABLE {qname} USING parquet LOCATION '{version}'")


def collect_table(spark: SparkSession, name: str, folder: str, columns: str) -> DataFrame:
    """Let the catalog table ``name`` with ``columns`` (DDL) read all Parquet files below ``folder``, if there are any."""
    qname = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {qname} SET SERDEPROPERTIES ('recursiveFileLookup'='true')")
        spark.sql(f"ALTER TABLE {qname} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {qname}")
    else:
        spark.sql(f"CREATE TABLE {qname} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    return spark.table(name)


def raw_columns(table: str) -> str:
    """Columns of a raw table as DDL."""
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in RAW_SCHEMAS[table])


def file_listing(spark: SparkSession, path: str) -> tuple:
    """(path, size, time of change) of every file below ``path``; empty if there is none."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, entries = [], files.listFiles(target, True) if files.exists(target) else None
    while entries is not None and entries.hasNext():
        entry = entries.next()
        found.append((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return tuple(sorted(found))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazily computed result by name, as staging models are."""
    df.createOrReplaceTempView(name)
    return df


def load_raw(spark: SparkSession, src_root: str, table: str, out_root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Full-refresh load of one raw file into table ``table``: typed, id-checked, ingest time defaulted."""
    return load_frame(read_raw(spark, src_root, table), table, out_root, run_ts)


def load_frame(df: DataFrame, table: str, out_root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    return publish_table(coerce_raw(df, table, run_ts), table, out_root)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per raw table, zero for an empty one."""
    parts = []
    for table, label in AUDIT_LABELS.items():
        df = tables[table]
        parts.append(df.select(F.lit(label).alias("table_name"), F.lit(1).alias("_one")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy("table_name").agg(F.count("_one").cast("long").alias("row_count"))
    labels = df.sparkSession.createDataFrame([(v,) for v in AUDIT_LABELS.values()], "table_name string")
    return labels.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )

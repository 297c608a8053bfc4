"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from loyaltylens.plans import jobs

RAW_TABLES = [
    "raw_members", "raw_products", "raw_transactions", "raw_product_views", "raw_product_reviews",
    "raw_member_interactions",
]


STAGED = ["stg_members", "stg_transactions"]


def duckdb_for(folder: str, spark: SparkSession | None = None) -> duckdb.DuckDBPyConnection:
    """The raw tables of ``folder`` and, with a Spark session, the tables that reference queries read as staged."""
    con = duckdb.connect()
    for name in STAGED if spark else ():
        con.register(name, getattr(jobs, name)(spark, folder).toArrow())
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def _close(a: Counter, b: Counter) -> bool:
    """Multisets equal up to double rounding: pair rows by their non-float values, floats within 1e-9."""
    if sum(a.values()) != sum(b.values()):
        return False

    def key(row):
        return tuple(repr(v) if not isinstance(v, float) else "" for v in row)

    left, right = sorted(a.elements(), key=key), sorted(b.elements(), key=key)
    for x, y in zip(left, right):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def assert_same(spark_df, con, sql: str, name: str = "") -> None:
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duckdb(con, sql)
    assert scols == dcols, f"{name}: columns differ\nspark  {scols}\nduckdb {dcols}"
    if srows != drows and not _close(srows, drows):
        only_s = list((srows - drows).elements())[:5]
        only_d = list((drows - srows).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(srows.values())} spark rows vs {sum(drows.values())} reference rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}"
        )

"""Small raw tables built in the tests, typed with the declared schemas.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loyaltylens.sources.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

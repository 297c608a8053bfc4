"""Compare two full loads of a table without reading what is equal in both.

A load is stored in parts by a hash of its id, with a digest of every part.  Comparing two
loads reads their digests, and then only the parts whose digests differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that differ between loads of equal rows.
LOAD_COLUMNS = ("_ingested_at",)
PARTS = 64


def store_load(df: DataFrame, key: str, folder: str, parts: int = PARTS) -> None:
    """Store a load with unique, non-null ``key`` values below ``folder``, which must not hold one yet."""
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    df.withColumn("_part", part).repartition(parts, "_part").write.partitionBy("_part").parquet(f"{folder}/rows")
    compared = sorted(set(df.columns) - set(LOAD_COLUMNS))
    # Nulls are skipped by the hash, so their places are hashed too.
    places = [F.col(c).isNull() for c in compared]
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *compared, *places)).alias(f"digest_{seed}") for seed in (1, 2)]
    df.groupBy(part.alias("_part")).agg(F.count("*").alias("rows"), *digests).write.parquet(f"{folder}/digests")


def changed_parts(spark: SparkSession, old: str, new: str) -> list[int]:
    """Parts whose rows differ between two stored loads; at most the number of parts, whatever the table's size."""
    before, after = (spark.read.parquet(f"{folder}/digests") for folder in (old, new))
    only_one = before.exceptAll(after).unionByName(after.exceptAll(before))
    return sorted(r._part for r in only_one.select("_part").distinct().collect())


def compare_loads(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """One row per ``key`` that differs between two stored loads: change ('added', 'removed' or 'changed') and columns.

    Both loads must have the same columns and number of parts.  ``changed_columns`` is in alphabetical order, and null for
    added and removed rows.
    """
    parts = changed_parts(spark, old, new)
    before, after = (
        spark.read.parquet(f"{folder}/rows").where(F.col("_part").isin(parts)).drop("_part", *LOAD_COLUMNS) for folder in (old, new)
    )
    compared = sorted(set(before.columns) - {key})
    both = before.select(key, F.struct(*compared).alias("old")).join(after.select(key, F.struct(*compared).alias("new")), key, "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        both.select(key, change.alias("change"), differing.alias("_columns"))
        .where((F.col("change") != "changed") | (F.size("_columns") > 0))
        .select(key, "change", F.when(F.col("change") == "changed", F.col("_columns")).alias("changed_columns"))
    )

"""Dense numbers for the distinct ids of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.session import ensure_checkpoint_dir

# monotonically_increasing_id has the partition above these bits and the row within it below.
ROW_BITS = 33


def indexed_ids(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """(``_idx``, id) for the distinct non-null ids in sorted order, and how many there are.

    The number is the place in sorted order, so it does not depend on how the input is partitioned.  Rows are numbered
    within the partitions of a distributed sort; the sizes of the partitions before are then added.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ids = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    # Written to the shared checkpoint folder: row numbers stay as they are, and later uses do not repeat the sort.
    placed = ids.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", ROW_BITS).alias("_part")
    sizes = placed.groupBy(part).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select((within + F.col("_offset")).alias("_idx"), column), placed.count()

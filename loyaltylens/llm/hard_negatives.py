"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Every positive allows negatives from a share of its own score up to that score, so the
windows of one anchor overlap.  The upper limits of its positives split the scores into
disjoint slots.  Tasks keep the best rows of every slot, which is all that a window can
need: its best rows are the first ones in its own slot and the slots below.

Anchors and rows meet in cells of a grid, a block of anchors by a tile of rows, so that no
side has to fit into one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from loyaltylens.llm.storage import settle

BLOCK = 4096
TILE = 8192
#: Anchors scored at a time within a cell.
SCORED = 256
#: Scores are cut off here, so that percentages of them fit a long.
LARGEST = float(1 << 56)


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers of 1/``steps``, rounded down, so that inner products are exact."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * steps).cast("double"))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers."""
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(~wrong)


def _grid(anchors: DataFrame, rows: DataFrame) -> tuple[GroupedData, GroupedData]:
    """Both sides grouped by cell.  Only vectors of one length meet."""
    blocks, tiles = max(1, -(-anchors.count() // BLOCK)), max(1, -(-rows.count() // TILE))

    def cells(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> GroupedData:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
        return dealt.withColumn(other, every).groupBy("block", "tile", F.size("vector").alias("components"))

    return cells(anchors, "block", blocks, "tile", tiles), cells(rows, "tile", tiles, "block", blocks)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``keep`` highest finite scores of every row, ties to the smaller id."""
    keep = min(keep, scores.shape[1])
    least = np.partition(scores, -keep, axis=1)[:, -keep]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row, "left") < keep
    return row[kept], column[kept]


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Inner products of some anchors at a time with all rows: (place of the first anchor, scores)."""
    if not len(anchors) or not len(rows):
        return
    asked, known = _matrix(anchors), _matrix(rows)
    for at in range(0, len(asked), SCORED):
        yield at, np.clip(asked[at : at + SCORED] @ known.T, -LARGEST, LARGEST)


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c) for c in columns], names)


def _first(df: DataFrame, keep: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return df.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def find_positives(anchors: DataFrame, rows: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` rows of its own label that score highest with every anchor: (anchor_id, vec_id, score, place)."""

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        own, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        own_label, label = left.column("label").to_numpy(), right.column("label").to_numpy()
        parts = []
        for at, scores in _scores(left, right):
            part = slice(at, at + SCORED)
            scores[(own_label[part, None] != label) | (own[part, None] == ids)] = -np.inf
            row, column = _best(scores, ids, keep)
            parts.append((own[part][row], ids[column], scores[row, column]))
        return _table(parts, ["anchor_id", "vec_id", "score"])

    left, right = _grid(anchors, rows)
    return _first(left.cogroup(right).applyInArrow(best, "anchor_id long, vec_id long, score long"), keep, "anchor_id")


def fill_slots(anchors: DataFrame, rows: DataFrame, keep: int, least: float) -> DataFrame:
    """The ``keep`` best rows of other labels in every slot of every anchor: (anchor_id, slot, vec_id, score, place).

    ``anchors`` has the upper ``limits`` of its positives, highest first.  Slot i holds the scores from limit i down to the
    next one, which it leaves out; the last slot ends at ``least`` of the last limit.
    """

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        own, ids = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        own_label, label = left.column("label").to_numpy(), right.column("label").to_numpy()
        limits = left.column("limits").to_pylist()
        slots = max(map(len, limits), default=1)
        # Anchors with fewer positives have empty slots at the end.
        upper = np.array([[*found, *[-np.inf] * (slots - len(found))] for found in limits]).reshape(-1, slots)
        lower = np.column_stack([upper[:, 1:], np.full(len(upper), -np.inf)])
        end = np.array([found[-1] * least for found in limits])
        parts = []
        for at, scores in _scores(left, right):
            part = slice(at, at + SCORED)
            scores[(own_label[part, None] == label) | (scores < np.floor(end[part, None]))] = -np.inf
            for slot in range(slots):
                inside = (scores <= upper[part, slot, None]) & (scores > lower[part, slot, None])
                row, column = _best(np.where(inside, scores, -np.inf), ids, keep)
                parts.append((own[part][row], np.full(len(row), slot), ids[column], scores[row, column]))
        return _table(parts, ["anchor_id", "slot", "vec_id", "score"])

    left, right = _grid(anchors, rows)
    found = left.cogroup(right).applyInArrow(best, "anchor_id long, slot long, vec_id long, score long")
    return _first(found, keep, "anchor_id", "slot")


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Up to ``negatives`` rows of other labels for every anchor and each of its ``positives`` best rows of the same label.

    Both tables have (vec_id, vector, label); vectors hold whole numbers, see ``whole_steps``.  A negative scores at least
    ``percent`` and at most 100 per cent of the positive's inner product with the anchor.  Higher scores come first, ties by
    smaller id: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Rows with a null label, a null
    vector or components that are null or not finite take no part, and only vectors of one length are compared.  Repeated
    rows count each, repeated anchors once.  Scores are exact below 2 ** 53.  Other columns are ignored.
    """
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.col("label").cast("long")]
    rows = settle(usable(vectors.select(*columns)), "vectors")
    asked = settle(usable(anchors.select(*columns)).dropDuplicates(["vec_id"]), "anchors")
    near = settle(find_positives(asked, rows, positives), "positives")

    best = F.transform(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))), lambda p: p.dropFields("place"))
    limits = near.groupBy("anchor_id").agg(best.alias("positives")).withColumnRenamed("anchor_id", "vec_id")
    limited = settle(limits.join(asked, "vec_id").withColumn("limits", F.col("positives.score")), "limits")
    slots = fill_slots(limited.drop("positives"), rows, negatives, percent / 100)

    # At most ``positives`` slots of ``negatives`` rows each: one list per anchor, best first.
    entry = F.struct(F.col("slot"), F.col("place"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    ladder = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("ladder"))
    pairs = ladder.join(limited.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("slot", "p")), "anchor_id")
    below = F.slice(F.filter("ladder", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    allowed = F.filter(below, lambda n: n["negative_score"] * 100 >= F.col("p.score") * percent)
    return pairs.select(
        "anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("p.score").alias("positive_score"), F.posexplode(allowed).alias("at", "n")
    ).select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "positive_score", "n.negative_score")

"""Approximate nearest neighbours by a forest of sorted hash strings.

Every vector gets one 64-bit string per tree, a bit per random hyperplane.  A tree is
the sorted array of its strings, so vectors that share a prefix stand together.  A query
descends in every tree to its longest prefix match, then all trees ascend together, one
bit at a time, until the vectors that share the prefix in some tree are enough.  Their
inner products with the query are then exact.

Queries are worked through in blocks.  Each block goes to all tasks, and each task
indexes its own rows of the table, so that no vector is moved and none is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
TREES = 10
SHARE = 0.7
BLOCK = 16_384
INDEXED = 16_384
ASKED = 512
SEED = 42


def planes(size: int, trees: int) -> np.ndarray:
    """Random hyperplanes [tree, bit, component]; all tasks draw the same."""
    return np.random.default_rng(SEED).standard_normal((trees, 64, size)).astype(np.float32)


def strings(vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Hash strings [tree, vector]; the first hyperplane gives the highest bit."""
    signs = [np.packbits(vectors.astype(np.float32) @ p.T > 0, axis=1) for p in normals]
    return np.stack([np.ascontiguousarray(s).view(">u8")[:, 0].astype(np.uint64) for s in signs])


class Forest:
    """Sorted hash strings of up to ``INDEXED`` vectors.

    For inner products, vectors are extended by a component that gives all of them the same length; queries get a zero.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        squares = (vectors**2).sum(axis=1)
        longer = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.normals = planes(longer.shape[1], trees)
        codes = strings(longer, self.normals)
        self.order = codes.argsort(axis=1)
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> np.ndarray:
        """Mask [query, vector] of the vectors that share a long enough prefix in some tree: ``least`` of them at least."""
        n = self.codes.shape[1]
        own = strings(np.column_stack([queries, np.zeros(len(queries))]), self.normals)
        mask, open_rows = np.zeros((len(queries), n), bool), np.arange(len(queries))
        for depth in range(63, -1, -1):
            if not len(open_rows):
                break
            rest = np.uint64((1 << (64 - depth)) - 1)
            low = np.stack([np.searchsorted(c, q & ~rest, "left") for c, q in zip(self.codes, own[:, open_rows])])
            high = np.stack([np.searchsorted(c, q | rest, "right") for c, q in zip(self.codes, own[:, open_rows])])
            full = np.flatnonzero((high - low).sum(axis=0) >= min(least, n))
            for i in full:
                row = mask[open_rows[i]]
                for order, a, b in zip(self.order, low[:, i], high[:, i]):
                    row[order[a:b]] = True
            done = full[mask[open_rows[full]].sum(axis=1) >= min(least, n)]
            open_rows = np.delete(open_rows, done)
        return mask


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, nearest: int) -> np.ndarray:
    """Places of the ``nearest`` best rows of every query, ties to the smaller id, ordered by query."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order], "left")
    return order[np.arange(len(order)) - first < nearest]


def search(asked: np.ndarray, asked_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, nearest: int, trees: int, share: float) -> tuple:
    """(query row, vector id, inner product) of the nearest vectors that the forest offers."""
    forest = Forest(vectors, trees)
    parts = []
    for at in range(0, len(asked), ASKED):
        queries = asked[at : at + ASKED]
        offered = forest.candidates(queries, max(nearest + 1, int(share * len(ids))))
        offered &= asked_ids[at : at + ASKED, None] != ids
        rough = np.where(offered, queries @ vectors.T, -np.inf)
        keep = min(nearest, len(ids))
        least = np.partition(rough, len(ids) - keep, axis=1)[:, len(ids) - keep]
        row, column = np.nonzero(offered & (rough >= least[:, None] - 1e-9 * np.abs(least[:, None].clip(-1e300))))
        # Products in the order of the components, so that equal vectors have equal scores.
        scores = np.zeros(len(row))
        for cut in range(0, len(row), INDEXED):
            part = slice(cut, cut + INDEXED)
            scores[part] = np.cumsum(queries[row[part]] * vectors[column[part]], axis=1)[:, -1]
        top = best(row, ids[column], scores, nearest)
        parts.append((row[top] + at, ids[column[top]], scores[top]))
    return tuple(map(np.concatenate, zip(*parts)))


def _valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (vec_id, vector: array<double>) whose vectors are neither null nor zero and hold finite numbers only."""
    v = F.col("vector")
    unusable = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(v.isNotNull() & ~unusable & F.exists(v, lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    nearest: int = NEAREST,
    trees: int = TREES,
    share: float = SHARE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``nearest`` vectors by inner product for every query: (query_id, rank, vec_id, score), ties to the smaller id.

    ``share`` of the vectors is the least that the forest offers to a query.  A vector is no neighbour of the query with
    its own id.  Null and zero vectors and those with null or non-finite components take no part.  All vectors must have
    one length.  Rows repeated in ``vectors`` count each; other columns are ignored.
    """
    known, asked = _valid(vectors, id_column, vector_column), _valid(queries, id_column, vector_column)
    blocks = max(1, -(-asked.count() // BLOCK))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().toArrow()
        part = _ask(known, rows, nearest, trees, share)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _ask(known: DataFrame, rows: pa.Table, nearest: int, trees: int, share: float) -> DataFrame:
    query_ids = rows.column(0).to_numpy()
    asked = _matrix(rows.column(1).combine_chunks()) if len(rows) else np.empty((0, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            for at in range(0, batch.num_rows if len(asked) else 0, INDEXED):
                part = batch.slice(at, INDEXED)
                new = search(asked, query_ids, _matrix(part.column(1)), part.column(0).to_numpy(), nearest, trees, share)
                held = tuple(map(np.concatenate, zip(held, new)))
                top = best(*held, nearest)
                held = tuple(h[top] for h in held)
        if len(held[0]):
            arrays = [pa.array(query_ids[held[0]]), pa.array(held[1]), pa.array(held[2])]
            yield pa.RecordBatch.from_arrays(arrays, ["query_id", "vec_id", "score"])

    return known.mapInArrow(scan, "query_id long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth vector among the whole ``embeddings`` table."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

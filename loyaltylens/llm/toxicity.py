"""Severity of toxic language by cumulative-link ordinal regression on sparse text features.

Features are hashed beginnings of words, whole short words, and sequences of bytes at every place
within words, which also read long compounds and scripts without spaces.  One weight vector is shared by all severity
thresholds: the chance of a grade above k is the logistic function of (score - threshold k),
with thresholds in rising order.  The expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.rows import add_columns
from loyaltylens.llm.storage import join_side, settle
from loyaltylens.llm.words import BYTE_STEP, mixed, powers, spans

TRAINING_TEXTS = 20_000
FEATURES = 4_000
LEAST_ERRORS = 4.0
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: Words of fewer letters than the shortest beginning count as a whole.
SHORT = range(1, min(BEGINNINGS))
#: Bytes of a sequence within a word: six Latin letters, or two characters of a script that takes three bytes for one.
INSIDE = 6
#: Sequences are hashed in stretches of a text of so many bytes, which bounds the memory for long texts.
STRETCH = 1 << 20
PENALTY = 3e-5
STEPS = 400

NOT_A_LETTER = np.ones(256, bool)
NOT_A_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def inner_sequences(data: bytes) -> np.ndarray:
    """Different hashes of all runs of ``INSIDE`` bytes that lie within a word."""
    step, found = powers(BYTE_STEP, INSIDE), []
    for at in range(0, max(len(data) - INSIDE + 1, 0), STRETCH):
        raw = np.frombuffer(data[at : at + STRETCH + INSIDE - 1], np.uint8)
        gaps = np.concatenate([[0], np.cumsum(NOT_A_LETTER[raw])])
        place = np.flatnonzero(gaps[INSIDE:] == gaps[:-INSIDE])
        total = np.zeros(len(place), np.uint64)
        for n in range(INSIDE):
            total += (raw[place + n].astype(np.uint64) + np.uint64(1)) * step[n]
        found.append(np.unique(mixed(total + np.uint64(2 * max(BEGINNINGS)))))
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found]))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features of a text, in rising order, and how often each occurs; sequences within words count once."""
    data = (text or "").lower().encode()
    start, end = spans(data, NOT_A_LETTER)
    raw = np.frombuffer(data + b"\0" * max(BEGINNINGS), np.uint8)
    step, total, found = powers(BYTE_STEP, max(BEGINNINGS)), np.zeros(len(start), np.uint64), []
    for n in range(max(BEGINNINGS)):
        total = total + (raw[start + n].astype(np.uint64) + np.uint64(1)) * step[n]
        if n + 1 in BEGINNINGS:
            found.append(mixed(total[end - start > n] + np.uint64(n)))
        if n + 1 in SHORT:
            found.append(mixed(total[end - start == n + 1] + np.uint64(n)))
    return np.unique(np.concatenate([*found, inner_sequences(data)]), return_counts=True)


class Model:
    """Weights of the known features and the thresholds between grades."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.known, self.weights, self.thresholds = known, weights, thresholds

    def score(self, text: str | None) -> float:
        found, counts = features(text)
        if not len(self.known):
            return 0.0
        spot = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[spot] == found
        return float(self.weights[spot[hit]] @ np.log1p(counts[hit]))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_features: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and rising thresholds, with a quadratic penalty on the weights."""
    row = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
    column = np.concatenate([np.empty(0, int), *(i for i, _ in rows)])
    value = np.concatenate([np.empty(0), *(v for _, v in rows)])
    share = np.array([(grades > k).mean() for k in range(levels)]).clip(1e-6, 1 - 1e-6)
    first = np.log((1 - share) / share)
    # Thresholds are a first value and the logarithms of the gaps after it, so they stay in order.
    free = np.concatenate([np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
    speed, mean = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, STEPS + 1):
        weights, gaps = free[:n_features], np.exp(free[n_features + 1 :])
        cuts = free[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column] * value, len(rows))
        above = np.column_stack([np.ones(len(rows)), logistic(score[:, None] - cuts), np.zeros(len(rows))])
        at = np.arange(len(rows))
        upper, lower = above[at, grades], above[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.array([d_lower[grades == k].sum() - d_upper[grades == k + 1].sum() for k in range(levels)]) / len(rows)
        by_weight = np.bincount(column, ((d_upper - d_lower)[row]) * value, n_features) / len(rows) - PENALTY * weights
        by_gap = np.array([by_cut[k:].sum() for k in range(1, levels)]) * gaps
        slope = np.concatenate([by_weight, [by_cut.sum()], by_gap])
        mean, speed = 0.9 * mean + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        free = free + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return free[:n_features], free[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(free[n_features + 1 :]))])


def train(graded: DataFrame, texts: int = TRAINING_TEXTS, most_features: int = FEATURES) -> Model:
    """Model from ``graded`` (text, grade): grades 0, 1, ... of severity.  Rows with a null are left out.

    About ``texts`` rows, drawn by a hash of their text, are read.  Features are those whose share of texts differs
    most between grade 0 and the grades above, by ``LEAST_ERRORS`` standard errors at least.
    """
    known = graded.select(F.col("text").cast("string"), F.col("grade").cast("int")).dropna()
    size = known.count()
    drawn = settle(known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.lit(float(size)) < float(texts) * (1 << 30)), "graded")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, grade in zip(batch.column(0), batch.column(1).to_pylist()):
                found = features(text.as_py())[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), grade > 0))], ["feature", "toxic"])

    totals = drawn.agg(F.count(F.when(F.col("grade") > 0, 1)), F.count(F.when(F.col("grade") == 0, 1)), F.max("grade")).first()
    toxic, clean, levels = totals[0], totals[1], totals[2] or 0
    if not toxic or not clean:
        return Model(np.empty(0, np.uint64), np.empty(0), np.empty(0))
    a, b = F.col("toxic") / toxic, F.col("clean") / clean
    both = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    ranked = (
        drawn.mapInArrow(listed, "feature long, toxic boolean")
        .groupBy("feature")
        .agg(F.count(F.when(F.col("toxic"), 1)).alias("toxic"), F.count(F.when(~F.col("toxic"), 1)).alias("clean"))
        .withColumn("errors", F.abs(a - b) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / clean)))
        .where(F.col("errors") >= LEAST_ERRORS)
        .orderBy(F.desc("errors"), "feature")
        .limit(most_features)
    )
    chosen = np.sort(np.array([r.feature for r in ranked.collect()], np.int64).view(np.uint64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0):
                found, counts = features(text.as_py())
                spot = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
                hit = chosen[spot] == found
                rows.append((spot[hit].tolist(), np.log1p(counts[hit]).tolist()))
            places, values = ([r[i] for r in rows] for i in (0, 1))
            arrays = [batch.column(1), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["grade", "places", "counts"])

    if not len(chosen):
        return Model(chosen, np.empty(0), np.empty(0))
    rows = drawn.mapInArrow(counted, "grade int, places array<int>, counts array<double>").collect()
    pairs = [(np.array(r.places, int), np.array(r.counts)) for r in rows]
    return Model(chosen, *fit(pairs, np.array([r.grade for r in rows]), len(chosen), levels))


def severity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the expected severity of ``text``, the chance of any toxicity, and whether that is likelier than not.

    Null and blank texts have no features and get the severity of a text without signs.  A model that saw one grade only
    gives 0 everywhere.
    """

    def grade(texts: pa.Array) -> list[pa.Array]:
        scores = np.array([model.score(t.as_py()) for t in texts], float)
        above = logistic(scores[:, None] - model.thresholds)
        chance = above[:, 0] if above.shape[1] else np.zeros(len(scores))
        return [pa.array(above.sum(axis=1)), pa.array(chance), pa.array(chance >= 0.5)]

    return add_columns(docs, "severity double, toxic_chance double, toxic boolean", grade)


def labelled_texts(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """(text, grade) of about ``texts`` rows of ``labels`` (doc_id, grade), drawn by a hash of their id.

    Labels are drawn before the join, so that only the drawn texts are moved.  Ids that occur on one side only give no rows.
    """
    known = labels.select("doc_id", "grade").dropna()
    share = float(texts) / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    return settle(docs.select("doc_id", "text").join(join_side(drawn, "labels", 2 * texts), "doc_id").select("text", "grade"), "labelled")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of the whole ``documents`` table, learned from the two grades in the ``labels`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    grades = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    return severity(docs, train(labelled_texts(docs, grades))).drop("text")

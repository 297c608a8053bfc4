"""Remove passages that repeat anywhere in the corpus, by seeds and their extension.

Seeds are winnowed anchors: in every window of ``window`` words, the run of
``SEED_WORDS`` words with the lowest hash.  Equal windows have equal anchors, so only
anchors that occur more than once can lie in a repeated window.

Around each repeated anchor, the occurrence is first extended both ways as far as the
anchor serves: over all windows that have chosen it.  Occurrences whose whole
extensions are equal repeat as they stand.  Where extensions of one anchor differ,
as at the ends of a repeated passage, one occurrence per distinct extension is
compared window by window, which gives the maximal repeat exactly.  Groups are
compared by counts of hashes, never as pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.storage import settle
from loyaltylens.llm.words import WORD_STEP, mixed, powers, sequences, spans, word_hashes

WINDOW = 35
SEED_WORDS = 8
ANCHORS = "doc_id long, lo int, hi int, anchor long, extension long"
WINDOWS = "doc_id long, start int, anchor long, content long, copies long"
KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def anchors(hashes: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """First and last window that chose each anchor, the anchor's hash and the hash of all words of those windows."""
    grams = sequences(hashes, seed)
    reach = window - seed + 1
    n = len(grams) - reach + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    best, chosen = grams[:n].copy(), np.arange(n)
    for i in range(1, reach):
        lower = grams[i : i + n] < best
        np.copyto(best, grams[i : i + n], where=lower)
        chosen[lower] = np.flatnonzero(lower) + i
    lo = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    hi = np.append(lo[1:], n) - 1
    # Hash of words lo .. hi + window - 1, each weighted by a power of its distance from the end.
    length = hi + window - lo
    row = np.repeat(np.arange(len(lo)), length)
    within = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    weighted = hashes[lo[row] + within] * powers(WORD_STEP, int(length.max()))[within]
    extension = np.add.reduceat(weighted, np.cumsum(length) - length)
    return lo, hi, grams[chosen[lo]], mixed(extension + length.astype(np.uint64))


def _batch(columns: dict[str, np.ndarray], kinds: dict[str, type]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v.astype(kinds[k], copy=False)) for k, v in columns.items()], list(columns))


def _anchor_rows(window: int, seed: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lo, hi, anchor, extension = anchors(word_hashes((text.as_py() or "").encode()), window, seed)
                found.append((np.full(len(lo), doc), lo, hi, anchor.view(np.int64), extension.view(np.int64)))
            names = ("doc_id", "lo", "hi", "anchor", "extension")
            kinds = dict.fromkeys(names, np.int64) | {"lo": np.int32, "hi": np.int32}
            if found:
                yield _batch({k: np.concatenate(v) for k, v in zip(names, zip(*found))}, kinds)

    return scan


def _window_rows(window: int):
    """Every window of the given stretches, with a hash of its words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "anchor", "content", "copies")
        kinds = dict.fromkeys(names, np.int64) | {"start": np.int32}
        for batch in batches:
            for doc, text, stretches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                lo, hi, anchor, copies = (stretches.values.field(i).to_numpy() for i in range(4))
                content = sequences(word_hashes(text.as_py().encode()), window).view(np.int64)
                row = np.repeat(np.arange(len(lo)), hi - lo + 1)
                start = np.arange(len(row)) - np.repeat(np.cumsum(hi - lo + 1) - (hi - lo + 1) - lo, hi - lo + 1)
                values = (np.full(len(row), doc), start, anchor[row], content[start], copies[row])
                yield _batch(dict(zip(names, values)), kinds)

    return scan


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words outside the removed stretches, joined by one space."""
    for batch in batches:
        rows = []
        for doc, text, stretches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            start, end = spans(data)
            covered = np.zeros(len(start) + 1, np.int64)
            if stretches.is_valid:
                np.add.at(covered, stretches.values.field(0).to_numpy(), 1)
                np.add.at(covered, stretches.values.field(1).to_numpy(), -1)
            keep = np.cumsum(covered)[:-1] == 0
            kept = b" ".join([data[i:j] for i, j in zip(start[keep].tolist(), end[keep].tolist())])
            rows.append((doc, len(start), len(start) - int(keep.sum()), kept.decode()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_stretches(texts: DataFrame, window: int = WINDOW, seed: int = SEED_WORDS) -> DataFrame:
    """Stretches of words (doc_id, first, end) that repeated windows cover; they may overlap."""
    found = texts.mapInArrow(_anchor_rows(window, seed), ANCHORS)
    repeated = settle(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    seeds = settle(found.join(repeated, "anchor", "left_semi"), "seeds")
    kinds = settle(
        seeds.groupBy("anchor", "extension").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "lo", "hi")).alias("at")),
        "extensions",
    )
    whole = seeds.join(kinds.where("copies > 1").select("anchor", "extension"), ["anchor", "extension"], "left_semi")
    # One occurrence per distinct extension is enough: the others of its kind repeat as a whole already.
    mixed_anchors = settle(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "mixed")
    stretches = (
        kinds.join(mixed_anchors, "anchor", "left_semi")
        .groupBy("at.doc_id")
        .agg(F.collect_list(F.struct("at.lo", "at.hi", "anchor", "copies")).alias("stretches"))
    )
    windows = settle(
        texts.join(stretches.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "stretches").mapInArrow(_window_rows(window), WINDOWS), "windows"
    )
    shared = settle(
        windows.groupBy("anchor", "content").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "content"), "shared"
    )
    partial = windows.where("copies = 1").join(shared, ["anchor", "content"], "left_semi")
    return whole.select("doc_id", F.col("lo").alias("first"), (F.col("hi") + window).alias("end")).unionByName(
        partial.select("doc_id", F.col("start").alias("first"), (F.col("start") + window).alias("end"))
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED_WORDS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its words, how many were removed, and the kept words joined by spaces.

    A word is removed if a run of ``window`` words that covers it also starts anywhere else, in the same document
    included.  Null, empty and blank texts have no words.  ``doc_id`` must be unique; an empty table gives an empty
    result; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    removed = (
        repeated_stretches(texts, window, seed)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "end")).alias("removed"))
    )
    # The narrow side is hashed, so that texts are never sorted.
    return texts.join(removed.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "removed").mapInArrow(_kept_rows, KEPT)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of the whole ``documents`` table, as a digest of each document's kept text."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

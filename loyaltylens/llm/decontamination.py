"""Find documents that contain benchmark items, whole or lightly edited.

Texts are lower-cased and reduced to words of letters, marks and digits of any script;
quotes, dashes and other signs separate words, however they are written.  For each item,
document windows of the item's own length are compared with it in three steps:

1. SimHash fingerprints of the word shingles of window and item;
2. a multi-index over the item fingerprints: they are cut into eight bytes, and
   two fingerprints within ``RADIUS`` bits differ in at most ``RADIUS // 8`` bits of
   some byte, so looking every byte up with that tolerance finds all of them;
3. the exact weighted Jaccard similarity of the shingles, with repeats counted.

A window that shares too few shingles with all items of its length cannot reach
the similarity and gets no fingerprint.  Benchmarks are worked through in blocks
of bounded size, and each block meets all documents in one scan without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.words import sequences, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: At the least similarity about 10 of 64 bits differ, with a deviation of 3: this leaves hardly any such pair out.
RADIUS = 23
BLOCK_BYTES = 2_000_000
WINDOWS = 2048
FOUND = "doc_id long, item_id long, similarity double, first_word int, n_words int"

NOT_A_WORD = np.ones(256, bool)
NOT_A_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False


def text_words(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    if not text.isascii():
        for sign in {c for c in set(text) if c > "\x7f" and category(c)[0] not in "LM" and category(c) != "Nd"}:
            text = text.replace(sign, " ")
    return word_hashes(text.encode(), NOT_A_WORD)


def simhashes(shingles: np.ndarray) -> np.ndarray:
    """Fingerprint of every row of shingle hashes: a bit is set if over half of them have it."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > shingles.shape[1], axis=1).view(np.uint64)[:, 0]


@dataclass
class Length:
    """The items of one length, with the multi-index over their fingerprints."""

    ids: list[int] = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)

    def index(self, radius: int) -> None:
        self.members = np.unique(np.concatenate(self.shingles))
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        self.prints = simhashes(np.stack(self.shingles))
        own = self.prints.view(np.uint8).reshape(-1, 8)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= radius // 8
        self.by_byte = [[np.flatnonzero(near[value, own[:, b]]) for value in range(256)] for b in range(8)]

    def within(self, fingerprint: np.uint64, radius: int) -> np.ndarray:
        """All items whose fingerprint differs in at most ``radius`` bits."""
        value = np.array([fingerprint]).view(np.uint8)
        met = np.unique(np.concatenate([self.by_byte[b][value[b]] for b in range(8)]))
        return met[np.bitwise_count(self.prints[met] ^ fingerprint) <= radius]


def build_index(items: list[tuple[int, str | None]], shingle: int, radius: int) -> dict[int, Length]:
    """Items by their number of words.  Items without words are left out."""
    lengths: dict[int, Length] = {}
    for item, text in items:
        words = text_words(text)
        if len(words):
            entry = lengths.setdefault(len(words), Length())
            entry.ids.append(item)
            entry.shingles.append(sequences(words, min(shingle, len(words))))
    for entry in lengths.values():
        entry.index(radius)
    return lengths


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all shingles, repeats counted."""
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


def find_items(words: np.ndarray, lengths: dict[int, Length], members: dict[int, np.ndarray], shingle: int, least: float, radius: int) -> dict[int, tuple]:
    """Best window per item that reaches the similarity: (similarity, first word, words); the first of equal ones."""
    best: dict[int, tuple] = {}
    if not len(words):
        return best
    by_size = {k: sequences(words, k) for k in members}
    met = {k: np.flatnonzero(_contains(members[k], s)) for k, s in by_size.items()}
    for length, entry in lengths.items():
        size = min(shingle, length)
        shingles, hits = by_size[size], met[size]
        if not len(hits):
            continue
        inside = min(length - size + 1, len(shingles))
        own = np.zeros(len(shingles) + 1, np.int32)
        own[hits[_contains(entry.members, shingles[hits])] + 1] = 1
        own = np.cumsum(own)
        # A similarity of s needs s / (1 + s) of the shingles of both sides together to be shared.
        needed = least / (1 + least) * (inside + length - size + 1)
        starts = np.flatnonzero(own[inside:] - own[: len(own) - inside] >= needed - 1e-9)
        for at in range(0, len(starts), WINDOWS):
            part = starts[at : at + WINDOWS]
            windows = shingles[part[:, None] + np.arange(inside)]
            for start, row, fingerprint in zip(part.tolist(), windows, simhashes(windows)):
                for i in entry.within(fingerprint, radius):
                    s = similarity(Counter(row.tolist()), entry.counts[i])
                    if s >= least and s > best.get(entry.ids[i], (0,))[0]:
                        best[entry.ids[i]] = (s, start, min(length, len(words)))
    return best


def _contains(members: np.ndarray, values: np.ndarray) -> np.ndarray:
    return members[np.minimum(np.searchsorted(members, values), len(members) - 1)] == values


def contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle: int = SHINGLE, least: float = SIMILARITY, radius: int = RADIUS
) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text) that it contains.

    Gives the best window's similarity, first word and number of words.  An item under ``shingle`` words must occur
    as it is.  Null and blank texts and items match nothing; a document repeated in the input gives repeated rows;
    items with equal texts are all reported; other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = _scan(texts, [tuple(r) for r in mine.collect()], shingle, least, radius)
        found = part if found is None else found.unionByName(part)
    return found


def _scan(texts: DataFrame, items: list[tuple], shingle: int, least: float, radius: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = build_index(items, shingle, radius)
        sizes = {min(shingle, length) for length in lengths}
        members = {k: np.unique(np.concatenate([e.members for n, e in lengths.items() if min(shingle, n) == k])) for k in sizes}
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = find_items(text_words(text.as_py()), lengths, members, shingle, least, radius)
                rows += [(doc, item, *found[item]) for item in sorted(found)]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return texts.mapInArrow(scan, FOUND)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

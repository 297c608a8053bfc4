"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
within ``radius`` bits of each other agree on all but ``radius`` of
``radius + 2`` bit blocks, so they meet in the bucket of at least one pair of
blocks.  Within buckets, fingerprints are stored as vertical bit planes: one
64-bit word holds one bit of 64 fingerprints, and carry-save counters in bitwise
arithmetic update 64 distances at once.  Blocks in which every distance has
passed the radius are abandoned early.

Equal fingerprints are folded before the search.  Buckets with more than
``BUCKET`` fingerprints are dealt out in parts, and every pair of parts is
compared by a task group of its own, so no task holds a hot bucket.  A task
reports only links that join something new, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltylens.llm.components import connected_components
from loyaltylens.llm.storage import settle

SHINGLE = 3
RADIUS = 3
SEED = 42
BUCKET = 4096
ROWS = 1 << 17
PAIRS = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of the lower-cased word shingles: a bit is set if over half of the shingle hashes have it.

    A text with fewer words than a shingle counts as one shingle; a null or blank text gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    n = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    for at in range(0, n, ROWS):
        cuts = zip(starts[at : min(n, at + ROWS)].tolist(), ends[at + size - 1 : at + size - 1 + ROWS].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[i:j], SEED) for i, j in cuts]), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def block_masks(radius: int) -> list[int]:
    """Bit masks of all pairs among ``radius + 2`` blocks: fingerprints within the radius agree on one of them."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of every a[i] and b[i]; ``parent`` names the lowest member of each set and stays flat."""
    while True:
        x, y = parent[a], parent[b]
        new = x != y
        if not new.any():
            return parent
        a, b, x, y = a[new], b[new], x[new], y[new]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(flat := parent[parent], parent):
            parent = flat


def close_sets(prints: np.ndarray, group_end: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the lowest row it is linked with, directly or over others of its group.

    Groups are runs of rows; ``group_end`` holds the end of each row's run.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    parent, everything = np.arange(n), np.uint64(0xFFFFFFFFFFFFFFFF)
    rows = np.flatnonzero(group_end > np.arange(n) + 1)
    spread = np.cumsum((group_end[rows] - 1) // 64 - (rows + 1) // 64 + 1)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    at = 0
    while at < len(rows):
        to = max(at + 1, int(np.searchsorted(spread, (spread[at - 1] if at else 0) + PAIRS, "right")))
        mine = rows[at:to]
        at = to
        first, last = (mine + 1) // 64, (group_end[mine] - 1) // 64
        many = last - first + 1
        row = np.repeat(mine, many)
        word = np.arange(len(row)) - np.repeat(np.cumsum(many) - many - first, many)
        low = np.maximum(row + 1 - 64 * word, 0).astype(np.uint64)
        high = np.minimum(group_end[row] - 64 * word, 64).astype(np.uint64)
        lanes = (everything << low) & (everything >> (np.uint64(64) - high))
        own = prints[row]
        counters = [np.full(len(row), everything if start >> i & 1 else 0, np.uint64) for i in range(width)]
        for b in range(64):
            carry = planes[b, word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
            for counter in counters:
                carried = counter & carry
                counter ^= carry
                carry = carried
            lanes &= ~carry
            if b % 8 == 7:
                live = lanes != 0
                if 2 * np.count_nonzero(live) < len(live):
                    row, word, lanes, own = row[live], word[live], lanes[live], own[live]
                    counters = [c[live] for c in counters]
        live = np.flatnonzero(lanes)
        for cut in range(0, len(live), PAIRS // 16):
            part = live[cut : cut + PAIRS // 16]
            pair, lane = np.nonzero(np.unpackbits(lanes[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            parent = union(parent, row[part][pair], 64 * word[part][pair] + lane)
    return parent


def _links(radius: int):
    """Links found in a partition whose rows are sorted by bucket part; a part never spans two calls of the search."""

    def search(table: pa.Table) -> pa.RecordBatch:
        keys = [table.column(c).to_numpy() for c in ("block", "bucket", "part")]
        new = np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])))
        ends = np.append(np.flatnonzero(new)[1:], len(new))
        parent = close_sets(table.column("fingerprint").to_numpy().view(np.uint64), ends[np.cumsum(new) - 1], radius)
        node = table.column("node").to_numpy()
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[parent[linked]])], ["a", "b"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) < ROWS:
                continue
            table = pa.Table.from_batches(held)
            keys = [table.column(c).to_numpy() for c in ("block", "bucket", "part")]
            changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
            if len(changes):
                cut = int(changes[-1]) + 1
                yield search(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield search(pa.Table.from_batches(held))

    return scan


def near_links(nodes: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``radius`` bits, directly or over others.

    ``nodes`` holds distinct fingerprints with a node id each.
    """
    spots = [
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket"))
        for i, m in enumerate(block_masks(radius))
    ]
    spread = nodes.select("node", "fingerprint", F.explode(F.array(*spots)).alias("spot")).select(
        "node", "fingerprint", "spot.block", "spot.bucket"
    )
    sizes = settle(spread.groupBy("block", "bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    # A bucket in p parts gives p (p - 1) / 2 pairs of parts; each row goes to the pairs that hold its own part.
    parts = F.ceil(F.col("size") / bucket).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("own")),
            lambda i: F.least(i, F.col("own")).cast("long") * F.col("parts") + F.greatest(i, F.col("own")),
        )
    )
    dealt = (
        spread.join(sizes, ["block", "bucket"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .select("block", "bucket", F.explode(pairs).alias("part"), "fingerprint", "node")
        .repartition("block", "bucket", "part")
        .sortWithinPartitions("block", "bucket", "part")
    )
    return dealt.mapInArrow(_links(radius), "a long, b long")


def near_duplicate_components(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint in hex and the lowest doc_id of its near-duplicate component.

    Documents are linked if their fingerprints differ in at most ``radius`` bits.  Null, empty and blank texts have
    fingerprint zero and are linked like any other; an empty table gives an empty result; other columns are ignored.
    """
    prints = settle(fingerprints(docs, shingle), "fingerprints")
    nodes = settle(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    found = connected_components(near_links(nodes, radius))
    known = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(settle(known, "known"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))

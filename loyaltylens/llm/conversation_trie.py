"""The prefix trie of conversations: which opening turns they share, and what sharing saves.

The trie is built from its leaves up.  Conversations that are equal as a whole are one row.
From the greatest depth on, the nodes of a depth are the conversations that end there and
the nodes below with their last turn stripped, grouped by what is left.  Every group adds up
its children, so nodes and their totals come out of one pass.

A depth with many nodes is a step of its own, grouped by Spark.  Neighbouring depths with few
nodes are one step: rows that share the turns above them meet in one task, which peels them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.llm.storage import settle

#: Ids are hashed in runs of this range, so that a conversation with many copies is collected in bounded parts.
RANGE = 1024
#: Depths are peeled together as long as they hold at most so many turns of different conversations.
TOGETHER = 20_000
#: A turn in a path: the MD5 of its role and text, then the text's bytes, both hexadecimal.
HASHED, SIZE = 32, 8
TURN = HASHED + SIZE
TOTALS = ["conv_id", "n_convs", "ends_sha256", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "path string, node string, parent string, depth long, conv_id long, n_convs long, ends_sha256 string, n_children long, "
    "n_leaves long, saved_tokens long"
)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): the turns of every conversation in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    code = F.concat(content, F.lpad(F.hex(F.octet_length(text).cast("long")), SIZE, "0")).alias("code")
    placed = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), code).alias("t"))
    ids = conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(placed.schema["t"].dataType).alias("t"))
    ordered = F.array_sort(F.collect_list("t"))
    return placed.unionByName(ids).groupBy("conv_id").agg(F.array_join(ordered["code"], "").alias("path"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of every path.  The runs of one path come one after the other, also across batches."""
    path, least, members, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        found = []
        for now, first, n, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n", "ids"))):
            if now == path:
                members += n
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                found.append((path, least, members, digest.hexdigest()))
            path, least, members, digest = now, first, n, hashlib.sha256(ids.encode())
        if found:
            yield _batch(found, ["path", *TOTALS[:3]])
    if path is not None:
        yield _batch([(path, least, members, digest.hexdigest())], ["path", *TOTALS[:3]])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    texts = ("path", "node", "parent", "ends_sha256")
    columns = [pa.array(c, pa.string() if name in texts else pa.int64()) for name, c in zip(names, zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names)


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per different conversation: its path, smallest conv_id, number of copies and the digest of their ids."""
    members = F.array_sort(F.collect_list("conv_id"))
    runs = _paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / RANGE).alias("run")).agg(members.alias("members"))
    ids = F.array_join(F.col("members").cast("array<string>"), ",").alias("ids")
    runs = runs.select("path", "run", F.col("members")[0].alias("conv_id"), F.size("members").cast("long").alias("n"), ids)
    ordered = runs.repartition("path").sortWithinPartitions("path", "run")
    return ordered.mapInArrow(_digests, "path string, conv_id long, n_convs long, ends_sha256 string")


def steps(ending: dict[int, int], together: int) -> list[tuple[int, int]]:
    """Depths to peel at a time, (above the first, up to the second), from the greatest on; the root is a step of its own.

    ``ending`` has the number of different conversations that end at a depth.
    """
    found, held, reaching = [], 0, 0
    high = max(ending, default=0)
    for depth in range(high, 0, -1):
        reaching += ending.get(depth, 0)
        if held and held + reaching > together:
            found.append((depth, high))
            high, held = depth, 0
        held += reaching
    return [*found, *([(0, high)] if high else []), (-1, 0)]


def _peel(low: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes deeper than ``low``; those just below it keep their path, to be stripped in the next step."""

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depths: dict[int, dict[str, list]] = defaultdict(dict)
        for batch in batches:
            for path, *totals in zip(*(batch.column(c).to_pylist() for c in ("path", *TOTALS))):
                depths[len(path) // TURN][path] = totals
        for depth in range(max(depths, default=low), low, -1):
            rows, above = [], depths[depth - 1]
            for path, (first, n, ends, children, leaves, saved) in depths.pop(depth, {}).items():
                stripped = path[:-TURN]
                leaves = max(leaves, 1)
                saved += (n - 1) * int(path[-SIZE:] or "0", 16)
                key, up = (hashlib.md5(p.encode()).hexdigest() for p in (path, stripped))
                rows.append((path if depth == low + 1 else None, key, up if depth else None, depth, first, n, ends, children, leaves, saved))
                if depth > low + 1:
                    own = above.setdefault(stripped, [first, 0, None, 0, 0, 0])
                    above[stripped] = [min(own[0], first), own[1] + n, own[2], own[3] + 1, own[4] + leaves, own[5] + saved]
            if rows:
                yield _batch(rows, ["path", "node", "parent", "depth", *TOTALS])

    return peel


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, together: int = TOGETHER) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Columns: conv_id (the smallest that begins so), depth, parent_conv_id (the parent's conv_id), n_convs, n_children,
    n_leaves, saved_tokens (bytes of text that need no second pass below this node if its turns are kept in a cache) and
    ends_sha256 (digest of the ids that end here).  ``conversations`` (conv_id) adds those without turns.

    Turns are ordered by ``turn``, null first; equal numbers are ordered by a hash of their content.  Null roles and texts
    count as empty.  Repeated turns count each.  No conversations give no rows.  Other columns are ignored.
    """
    ended = settle(distinct_conversations(turns, turns if conversations is None else conversations), "conversations")
    depth = (F.length("path") / TURN).cast("long")
    ending = {r.depth: r["count"] for r in ended.groupBy(depth.alias("depth")).count().collect()}

    none = [F.lit(0).cast("long").alias(c) for c in TOTALS[3:]]
    levels: list[DataFrame] = []
    for low, high in steps(ending, together):
        nodes = ended.where((depth > low) & (depth <= high)).select("path", *TOTALS[:3], *none)
        if levels:
            stripped = levels[-1].where("path is not null").select(
                F.substring("path", 1, high * TURN).alias("path"), "conv_id", "n_convs", F.lit(None).cast("string").alias("ends_sha256"),
                F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
            )
            nodes = nodes.unionByName(stripped)
        totals = [F.min("conv_id"), F.sum("n_convs"), F.max("ends_sha256"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens")]
        merged = nodes.groupBy("path").agg(*(total.alias(c) for c, total in zip(TOTALS, totals)))
        if high > low + 1:
            merged = merged.repartition(F.substring("path", 1, low * TURN))
        levels.append(settle(merged.mapInArrow(_peel(low), NODES), f"depth-{high}"))

    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", *TOTALS[1:2], *TOTALS[3:], ends)

"""Mix the documents of several sources to target weights by pivotal dependent rounding.

Every source gets a target number of words.  Each of its documents is to be taken
target / source size times: the whole part of that number is certain, the rest is
a probability.  Rounding all probabilities by independent draws would let the total
wander.  The pivotal method instead pairs two undecided documents and moves words
from one to the other until one of them is certainly in or out.  The expected
number of copies of every document and the expected total stay the same, and in
the end only one document per source is left to be rounded.

Documents are folded in small groups, each of which passes one undecided document
up to the next level, until one group per source remains.  Everything runs as
DataFrame expressions, and draws are hashes of document ids, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loyaltylens.llm.storage import join_side, settle

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP = 64
#: A document is long if it holds more than one part in so many of its source's words.
LONG = 200
SEED = 42


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words per source: (key, source_size, documents, target).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words of all sources.  A target
    stops at ``most`` times its source's size, and the others share the excess by weight: with sources ordered by size
    per weight, those below the common level are the ones that stop.  The windows run over one row per source.
    """
    totals = sizes.groupBy("source", "key").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents")
    )
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    ranked = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    cap = F.col("source_size") * F.lit(float(most))
    by_ratio = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / (
        F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    )
    stops = cap / F.col("weight") <= F.col("level")
    common = F.max(F.when(~stops, F.col("level"))).over(all_rows)
    return ranked.withColumn("level", level).select(
        "key", "source_size", "documents", F.when(stops, cap).otherwise(common * F.col("weight")).alias("target")
    )


def _draw(*ids: Column) -> Column:
    """A number in [0, 1) that depends on the ids only."""
    return F.pmod(F.xxhash64(F.lit(SEED), *ids), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settled(x: Column, extra: Column) -> Column:
    return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), (x["sure"] + extra).alias("copies"))


def _pivot(state: Column, x: Column) -> Column:
    """Move words between the undecided document and the next one until one of them is decided."""
    held, size, share = state["held"], x["size"], x["share"]
    gain = F.least(held["size"] * (1 - held["share"]), size * share)
    loss = F.least(size * (1 - share), held["size"] * held["share"])
    up = _draw(held["doc_id"], x["doc_id"]) * (gain + loss) < loss
    moved = F.when(up, gain).otherwise(-loss)
    # Which of the two is decided follows from the smaller room, not from the rounded shares.
    held_done = F.when(up, held["size"] * (1 - held["share"]) <= size * share).otherwise(
        held["size"] * held["share"] <= size * (1 - share)
    )
    held_left = F.greatest(F.lit(0.0), F.least(F.lit(1.0), held["share"] + moved / held["size"]))
    x_left = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share - moved / size))

    def waiting(d: Column, left: Column) -> Column:
        return F.struct(d["doc_id"].alias("doc_id"), d["size"].alias("size"), d["sure"].alias("sure"), left.alias("share"))

    decided = F.when(held_done, _settled(held, F.when(up, 1).otherwise(0))).otherwise(_settled(x, F.when(up, 0).otherwise(1)))
    kept = F.when(held_done, waiting(x, x_left)).otherwise(waiting(held, held_left))
    return F.struct(kept.alias("held"), F.concat(state["done"], F.array(decided)).alias("done"))


def _fold(open_docs: DataFrame, part: Column, group: int) -> DataFrame:
    """Fold the documents of each part: the decided ones, and one undecided document per part."""
    # Long documents come first, so that what is left undecided at the end is short.
    order = F.struct((-F.col("size")).alias("at"), "doc_id", "size", "sure", "share")
    docs = F.sort_array(F.collect_list(order))
    first = F.struct(*(F.col("docs")[0][c].alias(c) for c in ("doc_id", "size", "sure", "share")))
    start = F.struct(first.alias("held"), F.expr("cast(array() as array<struct<doc_id:bigint,size:bigint,copies:int>>)").alias("done"))
    grouped = open_docs.withColumn("part", part).groupBy("key", "part").agg(docs.alias("docs"), F.first("documents").alias("documents"))
    return grouped.select(
        "key",
        F.ceil(F.col("documents") / group).alias("documents"),
        F.aggregate(F.slice("docs", 2, F.size("docs")), start, _pivot).alias("state"),
    )


def _round(open_docs: DataFrame, documents: int, group: int) -> DataFrame:
    """Whole numbers of copies (key, doc_id, size, copies) for documents with a rate of copies each.

    ``documents`` is the largest number of documents of a source; the column of that name holds each source's own.
    """
    sure = F.floor(F.col("rate") + 1e-9).cast("int")
    waiting = open_docs.select(
        "key", "documents", "doc_id", "size", sure.alias("sure"), F.greatest(F.col("rate") - sure, F.lit(0.0)).alias("share")
    )
    parts = []
    for level in range(max(1, math.ceil(math.log(max(2, documents), group)))):
        part = F.pmod(F.xxhash64(F.lit(level), "doc_id"), F.greatest(F.ceil(F.col("documents") / group), F.lit(1)))
        folded = settle(_fold(waiting, part, group), "folded")
        parts.append(folded.select("key", F.inline("state.done")))
        waiting = folded.select("key", "documents", "state.held.*")
    done = waiting.select("key", "doc_id", "size", (F.col("sure") + F.round("share").cast("int")).alias("copies"))
    for part in parts:
        done = done.unionByName(part)
    return done


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, group: int = GROUP
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): size and source size in words, the source's target, copies and words taken.

    Documents that make up a noticeable share of their source are rounded first, and the rest of the source makes good
    what they miss.  Null and blank texts have size 0 and are taken 0 times.  A null source is a source of its own.
    No document is taken more than ``most`` times.  An empty table gives an empty result; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    name = F.col("source").cast("string")
    key = F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    sizes = settle(
        docs.select(F.col("doc_id").cast("long"), name.alias("source"), key.alias("key"), size.alias("size")), "sizes"
    )
    targets = join_side(source_targets(sizes, weights, most), "targets")
    rated = sizes.where("size > 0").join(targets, "key").withColumn("rate", F.col("target") / F.col("source_size"))
    is_long = F.col("size") * LONG > F.col("source_size")
    long_ones = settle(_round(rated.where(is_long).withColumn("documents", F.lit(1)), 1, group), "long")
    missed = long_ones.groupBy("key").agg(
        F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("copies")).alias("long_taken")
    )
    rest = rated.where(~is_long).join(join_side(missed, "missed"), "key", "left").na.fill(0, ["long_size", "long_taken"])
    rate = (F.col("target") - F.col("long_taken")) / (F.col("source_size") - F.col("long_size"))
    rest = rest.withColumn("rate", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate)))
    short_ones = _round(rest, targets.agg(F.max("documents")).first()[0] or 1, group)
    blank = sizes.where("size = 0").select("key", "doc_id", "size", F.lit(0).alias("copies"))
    return long_ones.unionByName(short_ones).unionByName(blank).join(targets, "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))

"""Purchase sequences: what members buy after what."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyaltylens.functions.numeric import percent
from loyaltylens.operators.joins import broadcast_if_small, spread
from loyaltylens.session import ensure_checkpoint_dir


def purchase_sequences(stg_txns: DataFrame, stg_products: DataFrame, least_members: int = 5, least_percent: int = 2) -> DataFrame:
    """Subcategories that many members buy one after the other, on later dates each.

    Sequences grow by one subcategory per round from those that enough members follow.  Of a member only the date is kept
    on which they first complete a sequence: whatever can follow any later completion can follow the first one too.  A
    sequence can only be frequent if it is so without its first subcategory, which rules out most candidates before
    members are looked at.  The number of rounds is the length of the longest result.

    A member's purchases stay in one row, and each round follows the frequent sequences through them anew.  So only counts
    per sequence are shuffled and stored, not what each member follows, which can be thousands of candidates.
    """
    ensure_checkpoint_dir(stg_txns.sparkSession)
    catalog = broadcast_if_small(stg_products.select("product_id", "subcategory").where(F.col("subcategory").isNotNull()))
    bought = stg_txns.where(
        F.col("member_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.coalesce("quantity", F.lit(0)) >= 0)
    )
    lines = spread(bought.join(catalog, "product_id").select("member_id", "subcategory", "transaction_date"), "member_id")
    dates = F.array_sort(F.collect_set("transaction_date")).alias("dates")
    days = lines.groupBy("member_id", "subcategory").agg(dates)
    history = days.groupBy("member_id").agg(F.collect_list(F.struct("subcategory", "dates")).alias("days")).checkpoint()
    least = max(least_members, math.ceil(history.count() * least_percent / 100))

    def extended(ends: DataFrame) -> DataFrame:
        """Each subcategory that a member buys after completing a sequence, with the first date of that."""
        later = F.transform(
            "days",
            lambda item: F.struct(
                item["subcategory"].alias("subcategory"),
                F.get(F.filter(item["dates"], lambda day: day > F.col("last")), F.lit(0)).alias("next"),
            ),
        )
        found = F.inline(F.filter(later, lambda item: item["next"].isNotNull()))
        return ends.select("number", "days", found).withColumnRenamed("next", "last")

    def frequent(ends: DataFrame, shorter: DataFrame) -> DataFrame:
        counts = ends.groupBy("number", "subcategory").agg(F.count("*").alias("members")).where(F.col("members") >= least)
        longer = F.concat("sequence", F.array("subcategory")).alias("sequence")
        named = counts.withColumnRenamed("number", "before").join(shorter.select(F.col("number").alias("before"), "sequence"), "before")
        return named.select("before", "subcategory", longer, "members", F.monotonically_increasing_id().alias("number")).checkpoint()

    def completed(ends: DataFrame, found: DataFrame) -> DataFrame:
        # Each frequent sequence has its share of all members, so their number does not grow with the members.
        numbers = F.broadcast(found.select(F.col("before").alias("number"), "subcategory", F.col("number").alias("_longer")))
        return ends.join(numbers, ["number", "subcategory"]).select("days", "last", F.col("_longer").alias("number"))

    nothing = stg_txns.sparkSession.range(1).select(F.col("id").alias("number"), F.array().cast("array<string>").alias("sequence"))
    first = F.transform("days", lambda item: F.struct(item["subcategory"].alias("subcategory"), item["dates"][0].alias("last")))
    ends = history.select(F.lit(0).cast("long").alias("number"), "days", F.inline(first))
    found = frequent(ends, nothing)
    levels = [found.select("sequence", "members")]
    while not found.isEmpty():
        # a + [x] where both a and the end of a + [x] are frequent.
        head = found.select("number", F.expr("slice(sequence, 2, size(sequence))").alias("shared"))
        tail = found.select(F.expr("slice(sequence, 1, size(sequence) - 1)").alias("shared"), F.element_at("sequence", -1).alias("subcategory"))
        candidates = F.broadcast(head.join(tail, "shared").drop("shared"))
        ends = extended(completed(ends, found)).join(candidates, ["number", "subcategory"])
        found = frequent(ends, found)
        levels.append(found.select("sequence", "members"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    shorter = every.select(F.col("sequence").alias("prefix"), F.col("members").alias("followers"))
    confidence = percent(F.col("members"), F.col("followers"), 5).alias("confidence_pct")
    return (
        every.where(F.size("sequence") > 1)
        .withColumn("prefix", F.expr("slice(sequence, 1, size(sequence) - 1)"))
        .join(shorter, "prefix")
        .select("sequence", "members", confidence)
    )

"""Similar-member (collaborative) recommendation.

Similarity between two members depends only on six profile attributes, so the
neighbour search runs over distinct *profiles*, never over member or profile pairs:

1. Members with equal attributes form a profile.  They share one list of the
   k + 1 nearest members; each member takes it without itself.
2. For every attribute subset whose weights reach the minimum score, members that
   agree on its values form a block.  A block lists its k + 1 smallest ids.  If a
   member is missing from the list of the subset on which it agrees with a target,
   k + 1 others are at least as similar and have smaller ids, so the lists hold
   every possible neighbour.
3. A profile looks up its blocks from the highest score down, and stops at the
   score above which it has k + 1 members.  Block sizes alone tell where that is.
4. Purchases are summed and scored once per profile list.  A member takes the best of them that it never bought.

The work grows with the number of members and profiles; no step pairs profiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loyaltylens.config import COLLABORATIVE_LABEL, CollaborativeWeights, SimilarityWeights
from loyaltylens.functions.numeric import div_round_half_up
from loyaltylens.operators.joins import broadcast_if_small, spread
from loyaltylens.session import ensure_checkpoint_dir
from loyaltylens.sources.ids import indexed_ids

PROFILE = "_profile"
# A profile has one set of neighbours for its members that are on its list, and one for all others.
PROFILE_KEYS = [PROFILE, "_on_list"]
# Rows of three numbers or short ids that may be shipped whole to every executor: under 32 MB.
NARROW_ROWS = 500_000


@dataclass
class Neighbourhood:
    """Nearest members, kept once per profile.

    ``members``: target_member_id, _profile and own_score, the member's score in its profile's list (null if not on it).
    ``lists``: _profile, similar_member_id, similarity_score and list_pos (1 to k + 1).
    """

    members: DataFrame
    lists: DataFrame


def sufficient_subsets(weights: SimilarityWeights) -> list[tuple[frozenset[str], int]]:
    """Attribute subsets whose weights reach the minimum score, with their score."""
    attrs = weights.attributes()
    every = (combo for size in range(1, len(attrs) + 1) for combo in combinations(attrs, size))
    scored = [(frozenset(name for name, _ in combo), sum(w for _, w in combo)) for combo in every]
    return [(names, score) for names, score in scored if score >= weights.min_score]


def _members_above(score: int, subsets: list[tuple[frozenset[str], int]]) -> Column:
    """How many members score higher than ``score``, as a sum over a profile's block sizes.

    A block also counts members that agree on more than its subset; inclusion and exclusion takes them out.
    """
    signs = [
        sum((-1) ** (len(block) - len(equal)) for equal, reached in subsets if equal <= block and reached > score)
        for block, _ in subsets
    ]
    return F.sum(F.element_at(F.array(*map(F.lit, signs)), F.col("_subset") + 1) * F.col("_size"))


def member_profiles(member_feats: DataFrame, weights: SimilarityWeights = SimilarityWeights()) -> DataFrame:
    """(member_id, attributes, profile number); equal attributes, nulls included, give the same number."""
    names = [a for a, _ in weights.attributes()]
    keyed = member_feats.select("member_id", *names, F.to_json(F.array(*names)).alias(PROFILE))
    ids, profiles = indexed_ids(keyed, PROFILE)
    ids = F.broadcast(ids) if profiles <= NARROW_ROWS else ids
    return keyed.join(ids, PROFILE).drop(PROFILE).withColumnRenamed("_idx", PROFILE)


def profile_neighbour_lists(profiled: DataFrame, weights: SimilarityWeights = SimilarityWeights()) -> DataFrame:
    """The k + 1 nearest members of every profile: (_profile, similar_member_id, similarity_score, list_pos).

    Equality is plain ``=``: a null attribute matches nothing, even in its own profile.
    """
    k1 = weights.top_k + 1
    names = [a for a, _ in weights.attributes()]
    subsets = sufficient_subsets(weights)
    scores = sorted({score for _, score in subsets})

    def block(number: int, subset: frozenset[str], score: int) -> Column:
        values = [F.col(n) for n in names if n in subset]
        known = F.forall(F.array(*values), lambda v: v.isNotNull())
        key = F.to_json(F.array(F.lit(str(number)), *values))
        return F.when(known, F.struct(F.lit(number).alias("_subset"), F.lit(score).alias("_score"), key.alias("_key")))

    blocks = F.explode(F.array_compact(F.array(*[block(i, s, w) for i, (s, w) in enumerate(subsets)]))).alias("_block")

    # Every member enters many blocks, so a table that is small on disk still needs all cores.
    profiled = spread(profiled, PROFILE)

    # Which blocks a profile has to look up.
    sizes = profiled.groupBy(PROFILE, *names).agg(F.count(F.lit(1)).alias("_members"))
    own_blocks = sizes.select(PROFILE, "_members", blocks).select(PROFILE, "_members", "_block.*")
    own_blocks = own_blocks.join(own_blocks.groupBy("_key").agg(F.sum("_members").alias("_size")), "_key")
    above = F.create_map(*[c for score in scores for c in (F.lit(score), _members_above(score, subsets))])
    needed = (
        own_blocks.groupBy(PROFILE)
        .agg(F.collect_list(F.struct("_score", "_key")).alias("_blocks"), above.alias("_above"))
        .select(PROFILE, F.explode(F.filter("_blocks", lambda b: F.col("_above")[b["_score"]] < k1)).alias("_block"))
        .select(PROFILE, "_block.*")
    )

    # The k + 1 smallest ids of every block; only as many of a profile can be among them.
    def smallest(df: DataFrame, key: str) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(key).orderBy("member_id"))
        return df.withColumn("_pos", position).where(F.col("_pos") <= k1).drop("_pos")

    listed = smallest(profiled, PROFILE).select("member_id", blocks).select("member_id", "_block._key")
    listed = smallest(listed, "_key").groupBy("_key").agg(F.collect_list("member_id").alias("_ids"))

    # A member's score is the highest among the blocks that list it.
    found = spread(needed.join(listed, "_key").select(PROFILE, "_score", "_ids"), PROFILE)
    found = found.select(PROFILE, "_score", F.explode("_ids").alias("similar_member_id"))
    nearest = Window.partitionBy(PROFILE).orderBy(F.desc("similarity_score"), "similar_member_id")
    return (
        found.groupBy(PROFILE, "similar_member_id")
        .agg(F.max("_score").alias("similarity_score"))
        .withColumn("list_pos", F.row_number().over(nearest))
        .where(F.col("list_pos") <= k1)
    )


def neighbourhood(member_feats: DataFrame, weights: SimilarityWeights = SimilarityWeights()) -> Neighbourhood:
    """Nearest members of every profile.  The lists are checkpointed, because every use reads them more than once."""
    profiled = member_profiles(member_feats, weights)
    ensure_checkpoint_dir(member_feats.sparkSession)
    lists = profile_neighbour_lists(profiled, weights).checkpoint()
    own = lists.select(PROFILE, F.col("similar_member_id").alias("member_id"), F.col("similarity_score").alias("own_score"))
    members = profiled.select(PROFILE, "member_id").join(own, [PROFILE, "member_id"], "left")
    return Neighbourhood(members.withColumnRenamed("member_id", "target_member_id"), lists)


def similar_members(near: Neighbourhood, weights: SimilarityWeights = SimilarityWeights()) -> DataFrame:
    """Directed edges (target, similar member, score): each member's best k others scoring at least the minimum.

    Equal scores are taken by ascending similar_member_id.
    """
    lists = F.broadcast(near.lists) if near.lists.count() <= NARROW_ROWS else near.lists
    last = F.when(F.col("own_score").isNull(), weights.top_k).otherwise(weights.top_k + 1)
    edges = near.members.join(lists, PROFILE).where(
        (F.col("similar_member_id") != F.col("target_member_id")) & (F.col("list_pos") <= last)
    )
    return edges.select("target_member_id", "similar_member_id", "similarity_score")


def member_product_lines(txns: DataFrame) -> DataFrame:
    """Purchase lines reduced to (member, product, lines)."""
    return txns.groupBy("member_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))


def similar_member_purchases(
    near: Neighbourhood,
    txns: DataFrame,
    weights: CollaborativeWeights = CollaborativeWeights(),
    top_k: int = SimilarityWeights.top_k,
    per_profile: bool = False,
) -> DataFrame:
    """Per (target, product the target never bought): distinct similar buyers (at least the minimum) and
    their mean similarity weighted by purchase lines (exact, 6 dp).

    Purchases are summed per profile twice: over the whole list, for members on it, and over its first k, for all others.
    A member on the list is no neighbour of its own.  That only matters for lines without a product, from which its
    own are subtracted, because other products that it bought are left out.

    With ``per_profile``, the sums stay with the profiles, once for members on the list (``_on_list``) and once for all others.
    They hold for every product with an id that a member never bought.
    """
    lines = member_product_lines(txns)
    weighted = F.col("similarity_score").cast("long") * F.col("_lines")

    def totals(counted: Column) -> Column:
        return F.struct(
            F.count(F.when(counted, 1)).alias("buyers"),
            F.coalesce(F.sum(F.when(counted, weighted)), F.lit(0)).alias("weighted"),
            F.coalesce(F.sum(F.when(counted, F.col("_lines"))), F.lit(0)).alias("lines"),
        )

    bought = near.lists.join(lines.withColumnRenamed("member_id", "similar_member_id"), "similar_member_id")
    by_profile = (
        bought.groupBy(PROFILE, "product_id")
        .agg(totals(F.lit(True)).alias("_whole"), totals(F.col("list_pos") <= top_k).alias("_first"))
        .where(F.col("_whole.buyers") >= weights.min_buyers)
    )
    if per_profile:
        both = F.map_from_arrays(F.array(F.lit(True), F.lit(False)), F.array("_whole", "_first"))
        return (
            by_profile.where(F.col("product_id").isNotNull())
            .select(PROFILE, "product_id", F.explode(both).alias("_on_list", "_sums"))
            .where(F.col("_sums.buyers") >= weights.min_buyers)
            .select(
                *PROFILE_KEYS,
                "product_id",
                F.col("_sums.buyers").alias("similar_members_who_bought"),
                div_round_half_up(F.col("_sums.weighted"), F.col("_sums.lines"), 6, 10).alias("avg_similarity_score"),
            )
        )
    on_list = F.col("own_score").isNotNull()
    offered = (
        near.members.join(by_profile, PROFILE)
        .withColumn("_sums", F.when(on_list, F.col("_whole")).otherwise(F.col("_first")))
        .where(F.col("_sums.buyers") >= weights.min_buyers)
        .select("target_member_id", "product_id", "own_score", "_sums.*")
    )
    own = lines.select(F.col("member_id").alias("_member"), F.col("product_id").alias("_product"), F.col("_lines").alias("_own"))
    same = (F.col("target_member_id") == F.col("_member")) & F.col("product_id").eqNullSafe(F.col("_product"))
    own_lines = F.when(on_list, F.coalesce("_own", F.lit(0))).otherwise(0)
    return (
        offered.join(own, same, "left")
        .where(F.col("_own").isNull() | F.col("product_id").isNull())
        .select(
            "target_member_id",
            "product_id",
            (F.col("buyers") - (own_lines > 0).cast("long")).alias("similar_members_who_bought"),
            (F.col("weighted") - own_lines * F.coalesce("own_score", F.lit(0))).alias("_weighted"),
            (F.col("lines") - own_lines).alias("_lines"),
        )
        .where(F.col("similar_members_who_bought") >= weights.min_buyers)
        .select(
            "target_member_id",
            "product_id",
            "similar_members_who_bought",
            div_round_half_up(F.col("_weighted"), F.col("_lines"), 6, 10).alias("avg_similarity_score"),
        )
    )


COLLABORATIVE_SCORE_COLUMNS = [
    "member_id", "product_id", "similar_members_who_bought", "avg_similarity_score", "product_name", "brand",
    "category", "subcategory", "unit_price", "avg_rating", "is_bestseller", "is_trending", "recommendation_score",
]


def collaborative_score(w: CollaborativeWeights = CollaborativeWeights()) -> Column:
    def dec(s: str) -> Column:
        return F.lit(s).cast(DecimalType(4, 1))

    raw = (
        F.col("similar_members_who_bought").cast(DecimalType(20, 0)) * dec(w.support)
        + F.col("avg_similarity_score") * dec(w.similarity)
        + F.col("avg_rating") * dec(w.rating)
        + F.when(F.col("is_bestseller"), w.bestseller).otherwise(0)
        + F.when(F.col("is_trending"), w.trending).otherwise(0)
    )
    return F.round(raw, 2).cast(DecimalType(12, 2))


def collaborative_scores(
    neighbour_purchases: DataFrame,
    product_feats: DataFrame,
    weights: CollaborativeWeights = CollaborativeWeights(),
) -> DataFrame:
    """Attach product attributes (inner, so unknown products drop) and compute the score (exact, 2 dp).

    Purchases summed per profile give scores per profile.
    """
    keys = [c for c in PROFILE_KEYS if c in neighbour_purchases.columns] or ["member_id"]
    p = product_feats.select(
        "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating",
        "is_bestseller", "is_trending",
    )
    return (
        neighbour_purchases.withColumnRenamed("target_member_id", "member_id")
        .join(p, "product_id", "inner")
        .withColumn("recommendation_score", collaborative_score(weights))
        .select(*keys, *COLLABORATIVE_SCORE_COLUMNS[1:])
    )


COLLABORATIVE_RECOMMENDATION_COLUMNS = [
    "member_id", "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating",
    "is_bestseller", "is_trending", "similar_members_who_bought", "avg_similarity_score", "recommendation_score",
    "recommendation_type", "recommendation_rank",
]


def collaborative_recommendations(
    near: Neighbourhood,
    scores: DataFrame,
    purchased: DataFrame,
    weights: CollaborativeWeights = CollaborativeWeights(),
    columns: list[str] = COLLABORATIVE_RECOMMENDATION_COLUMNS,
) -> DataFrame:
    """Per member, the top-k products by collaborative score, ties kept, no minimum score; only ``columns`` are returned.

    ``scores`` are those per profile.  They travel as one sorted list, from which each member strikes what it ``purchased``, so
    members' candidates are neither shuffled nor sorted one by one.
    """
    k, score = weights.top_k, "recommendation_score"
    carried = [c for c in COLLABORATIVE_SCORE_COLUMNS if c in {*columns, "product_id"} - {"member_id", score}]
    ensure_checkpoint_dir(scores.sparkSession)
    offers = scores.groupBy(*PROFILE_KEYS).agg(F.sort_array(F.collect_list(F.struct(score, *carried)), asc=False).alias("_offers")).checkpoint()
    shipped = broadcast_if_small(offers)
    bought = purchased.dropna().groupBy("member_id").agg(F.collect_set("product_id").alias("_bought"))
    members = near.members.select(
        F.col("target_member_id").alias("member_id"), PROFILE, F.col("own_score").isNotNull().alias("_on_list")
    ).join(bought, "member_id", "left")
    new = F.filter("_offers", lambda o: ~F.coalesce(F.array_contains("_bought", o["product_id"]), F.lit(False)))
    # Scores descend, so the place of the first equal one is 1 + the number of higher ones.
    reached = F.filter("_new", lambda o: F.coalesce(o[score] >= F.get("_new", F.lit(k - 1))[score], F.lit(True)))
    rank = F.array_position(F.col("_top")[score], F.col(f"_offer.{score}")).cast("int")
    ranked = (
        spread(members, "member_id")
        .join(shipped, PROFILE_KEYS)
        .select("member_id", new.alias("_new"))
        .select("member_id", reached.alias("_top"))
        .select("member_id", "_top", F.explode("_top").alias("_offer"))
        .select("member_id", "_offer.*", rank.alias("recommendation_rank"), F.lit(COLLABORATIVE_LABEL).alias("recommendation_type"))
        .select(*columns)
    )
    # Either way, a member's rows end up together, as those of other lists do that they are merged with.
    return spread(ranked, "member_id") if shipped is offers else ranked

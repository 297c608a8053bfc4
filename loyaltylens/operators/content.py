"""Content-based recommendation: profile and product attribute rules.

Scores are integers (0-180) from ten rules; a product a member has ever bought
is never recommended to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loyaltylens.config import CONTENT_LABEL, ContentWeights
from loyaltylens.functions.text import first_word
from loyaltylens.operators.joins import broadcast_if_small, spread
from loyaltylens.session import ensure_checkpoint_dir
from loyaltylens.sources.ids import indexed_ids

CANDIDATE_MEMBER_COLUMNS = [
    "member_id", "generation", "gender", "skin_type", "hair_type", "health_interests", "price_sensitivity",
    "has_children", "pregnancy_stage", "top_category_1", "top_category_2", "top_brand_1", "top_brand_2",
    "avg_basket_value",
]
CANDIDATE_PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating", "is_bestseller",
    "is_trending", "skin_concern", "health_category", "age_group_target", "gender_target",
]
RECOMMENDATION_PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating", "is_bestseller",
    "is_trending",
]


def member_purchased_products(txns: DataFrame) -> DataFrame:
    """Distinct (member, product) pairs ever bought: the exclusion list."""
    return txns.select("member_id", "product_id").distinct()


def unpurchased_candidates(member_feats: DataFrame, product_feats: DataFrame, purchased: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every member paired with every catalog product the member never bought; columns named in ``more`` come along.

    The result is all pairs by definition.  What a member bought travels in the member's row, so pairs are neither shuffled
    nor looked up elsewhere.  The catalog side is broadcast only after its size has been measured.
    """
    bought = purchased.dropna().groupBy("member_id").agg(F.collect_set("product_id").alias("_bought"))
    members = member_feats.join(bought, "member_id", "left").withColumn("_bought", F.coalesce("_bought", F.array().cast("array<string>")))
    columns = [*CANDIDATE_MEMBER_COLUMNS, *CANDIDATE_PRODUCT_COLUMNS, *more]
    members = spread(members.select(*(c for c in members.columns if c in [*CANDIDATE_MEMBER_COLUMNS, "_bought", *more])), "member_id")
    products = broadcast_if_small(product_feats.select(*(c for c in product_feats.columns if c in [*CANDIDATE_PRODUCT_COLUMNS, *more])))
    return members.crossJoin(products).where(~F.array_contains("_bought", F.col("product_id"))).select(*columns)


def _points(cond: Column, pts: int) -> Column:
    return F.when(cond, F.lit(pts)).otherwise(F.lit(0))


MEMBER_KEYS = ("_skin_lc", "_interest_lc", "_age_1", "_age_2")
PRODUCT_KEYS = ("_concern_lc", "_health_category_lc", "_gender_for", "_price_for", "_own_points")


def with_match_keys(candidates: DataFrame, weights: ContentWeights = ContentWeights()) -> DataFrame:
    """Operands of the rules for rows that hold both a member and a product."""
    return with_product_keys(with_member_keys(candidates), weights)


def with_member_keys(members: DataFrame) -> DataFrame:
    """Member-side operands, computed once per member rather than once per pair."""
    gen = F.col("generation")
    return members.withColumns({
        "_skin_lc": F.lower("skin_type"),
        "_interest_lc": F.lower(first_word(F.col("health_interests"))),
        "_age_1": F.when(gen.isin("Gen Z", "Millennial"), "18-35").when(gen == "Gen X", "35-55").when(gen == "Boomer", "55+"),
        "_age_2": F.when(gen == "Millennial", "35-55"),
    })


def with_product_keys(products: DataFrame, w: ContentWeights = ContentWeights()) -> DataFrame:
    """Product-side operands, computed once per product, with the points that it has for every member."""
    price, rating, target = F.col("unit_price"), F.col("avg_rating"), F.col("gender_target")
    rating_pts = F.when(rating >= 4.5, w.rating_high).when(rating >= 4.0, w.rating_good).otherwise(0)
    flags = _points(F.col("is_bestseller"), w.bestseller) + _points(F.col("is_trending"), w.trending)
    for_all = _points(F.col("age_group_target") == "All Ages", w.age_all) + _points(target == "All", w.gender_all)
    return products.withColumns({
        "_concern_lc": F.lower("skin_concern"),
        "_health_category_lc": F.lower("health_category"),
        "_gender_for": F.when(target != "All", target),
        "_price_for": F.when(price < 20, "Budget").when(price <= 50, "Value").when(price > 50, "Premium"),
        "_own_points": rating_pts + flags + for_all,
    })


def segment_score(w: ContentWeights = ContentWeights()) -> Column:
    """The eight rules that do not involve a member's top categories and brands; a null operand adds 0.

    The skin and health rules are case-insensitive substring tests
    on operands lower-cased once per side.
    """
    age = F.col("age_group_target")
    skin = _points(F.contains("_concern_lc", "_skin_lc"), w.skin)
    health = _points(F.contains("_health_category_lc", "_interest_lc"), w.health)
    age_pts = _points((age == F.col("_age_1")) | (age == F.col("_age_2")), w.age_match)
    gender = _points(F.col("_gender_for") == F.col("gender"), w.gender_match)
    price_pts = _points(F.col("_price_for") == F.col("price_sensitivity"), w.price)
    return (skin + health + age_pts + gender + price_pts + F.col("_own_points")).cast("int")


def content_score(w: ContentWeights = ContentWeights()) -> Column:
    """The ten content rules over a candidate row carrying the match keys; a null operand adds 0."""
    cat, brand = F.col("category"), F.col("brand")
    category = F.when(cat == F.col("top_category_1"), w.category_top1).when(cat == F.col("top_category_2"), w.category_top2).otherwise(0)
    brand_pts = F.when(brand == F.col("top_brand_1"), w.brand_top1).when(brand == F.col("top_brand_2"), w.brand_top2).otherwise(0)
    return (category + brand_pts + segment_score(w)).cast("int")


def content_match(candidates: DataFrame, weights: ContentWeights = ContentWeights()) -> DataFrame:
    """Integer content score for every candidate pair; match keys that the pairs bring along are not computed again."""
    keyed = candidates if {*MEMBER_KEYS, *PRODUCT_KEYS} <= {*candidates.columns} else with_match_keys(candidates, weights)
    return keyed.select("member_id", "product_id", content_score(weights).alias("content_score"))


CONTENT_RECOMMENDATION_COLUMNS = [
    "member_id", "product_id", "product_name", "brand", "category", "subcategory", "unit_price", "avg_rating",
    "is_bestseller", "is_trending", "skin_concern", "health_category", "recommendation_score",
    "recommendation_type", "recommendation_rank",
]


def rank_top_k(scored: DataFrame, score_col: str, k: int, rank_col: str) -> DataFrame:
    """Keep rows whose rank within the member (1 + rows strictly higher) is at most ``k``; ties kept."""
    w = Window.partitionBy("member_id").orderBy(F.col(score_col).desc())
    return scored.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)


# Member operands of the eight rules that do not involve top categories or brands.
SEGMENT_COLUMNS = ["_age_1", "_age_2", "gender", "_skin_lc", "_interest_lc", "price_sensitivity"]
TOP_COLUMNS = ["top_category_1", "top_category_2", "top_brand_1", "top_brand_2"]
# Product operands of the same rules; products that agree on them form a class.
CLASS_COLUMNS = ["_concern_lc", "_health_category_lc", "age_group_target", "_gender_for", "_price_for", "_own_points"]


def _by_effect(members: DataFrame, text: str, products: DataFrame, target: str) -> DataFrame:
    """Replace member texts by one text per set of catalog values that contain them, and by null if none does.

    Members then differ only where the rules can tell them apart, however many spellings the profiles hold.
    """
    texts, targets = members.select(text).distinct(), products.select(target).distinct()
    met = texts.join(F.broadcast(targets), F.instr(F.col(target), F.col(text)) > 0)
    sets = met.groupBy(text).agg(F.sort_array(F.collect_set(target)).alias("_met"))
    same = Window.partitionBy("_met")
    return members.join(sets.select(text, F.min(text).over(same).alias("_same")), text, "left").drop(text).withColumnRenamed("_same", text)


def _numbered(catalog: DataFrame) -> DataFrame:
    """The catalog with numbers for its products, categories, brands and classes, which sort and join faster than their values."""
    products = catalog.withColumn("_product", F.monotonically_increasing_id()).checkpoint()
    for number, columns in (("_category", ["category"]), ("_brand", ["brand"]), ("_class", CLASS_COLUMNS)):
        products = products.withColumn(number, F.min("_product").over(Window.partitionBy(*columns)))
    return products.checkpoint()


def content_recommendations(
    member_feats: DataFrame,
    product_feats: DataFrame,
    purchased: DataFrame,
    weights: ContentWeights = ContentWeights(),
    columns: list[str] = CONTENT_RECOMMENDATION_COLUMNS,
) -> DataFrame:
    """Per member, the top-k unbought products by content score of at least ``min_score``, ties kept; only ``columns`` are returned.

    Exact, without scoring members or segments against every product.  Eight of the ten rules depend only on the product's
    class and the member's segment: the values of a few attributes on either side, as far as the other side reacts to them.
    Classes and segments are bounded by those values, not by the numbers of products and members.  The category and brand
    points are constant inside each of nine lists: category in (top 1, top 2, any) x brand in (top 1, top 2, any).

    If k + b products (b = the member's bought products) reach a score, at least k unbought ones do, so a product below it
    cannot rank within k.  Counts per segment, category and score give such a score for every member.  A member then takes
    from its lists only what reaches it.
    """
    k = weights.top_k
    members = with_member_keys(member_feats.select(*CANDIDATE_MEMBER_COLUMNS))
    catalog = with_product_keys(product_feats.select(*CANDIDATE_PRODUCT_COLUMNS), weights)
    bought = purchased.dropna().select("member_id", "product_id").distinct()
    ensure_checkpoint_dir(member_feats.sparkSession)
    catalog = _numbered(catalog)

    effect = members.select("member_id", *SEGMENT_COLUMNS, *TOP_COLUMNS)
    for text, number in ((c, n) for n in ("category", "brand") for c in TOP_COLUMNS if n in c):
        numbers = catalog.select(F.col(number).alias(text), F.col(f"_{number}").alias("_number")).distinct()
        effect = effect.join(numbers, text, "left").drop(text).withColumnRenamed("_number", text)
    effect = _by_effect(effect, "_skin_lc", catalog, "_concern_lc")
    effect = _by_effect(effect, "_interest_lc", catalog, "_health_category_lc")
    genders = catalog.select(F.col("gender_target").alias("gender"), F.col("gender_target").alias("_gender")).distinct()
    effect = effect.join(genders, "gender", "left").drop("gender").withColumnRenamed("_gender", "gender")
    known = F.col("price_sensitivity").isin("Budget", "Value", "Premium")
    effect = effect.withColumn("price_sensitivity", F.when(known, F.col("price_sensitivity")))
    effect = effect.withColumn("_seg_key", F.to_json(F.array(*SEGMENT_COLUMNS)))
    effect = effect.join(indexed_ids(effect, "_seg_key")[0].withColumnRenamed("_idx", "_seg"), "_seg_key").drop("_seg_key")

    # How many products must reach a score before a member can do without those below it.
    depth = bought.groupBy("member_id").agg((F.count("*") + k).alias("_bound"))
    effect = effect.join(depth, "member_id", "left").withColumn("_bound", F.coalesce("_bound", F.lit(k))).checkpoint()
    segments = effect.select("_seg", *SEGMENT_COLUMNS).distinct()
    classes = catalog.where(F.col("_product") == F.col("_class")).select("_class", *CLASS_COLUMNS)
    any_, cat, brand = F.lit(-1).cast("long"), F.col("_category"), F.col("_brand")

    # Per segment and category (or any): from each score up, how many products there are.
    stock = catalog.select("_class", F.explode(F.array(any_, cat)).alias("_cat")).groupBy("_cat", "_class").agg(F.count("*").alias("_n"))
    downwards = Window.partitionBy("_seg", "_cat").orderBy(F.desc("_base"))
    reached = (
        spread(segments, "_seg")
        .crossJoin(broadcast_if_small(stock.join(classes, "_class")))
        .groupBy("_seg", "_cat", segment_score(weights).alias("_base"))
        .agg(F.sum("_n").alias("_n"))
        .select("_seg", "_cat", F.struct("_base", F.sum("_n").over(downwards).alias("_reached")).alias("_level"))
        .groupBy("_seg", "_cat")
        .agg(F.collect_list("_level").alias("_levels"))
        .groupBy("_seg")
        .agg(F.map_from_entries(F.collect_list(F.struct("_cat", "_levels"))).alias("_levels"))
    )

    def tops(first: str, second: str, *points: int) -> list[tuple[Column, int]]:
        return [(F.col(first), points[0]), (F.nullif(F.col(second), F.col(first)), points[1])]

    def surely_reached(category: Column, points: int) -> Column:
        enough = F.filter(F.col("_levels")[category], lambda level: level["_reached"] >= F.col("_bound"))
        return F.array_max(F.transform(enough, lambda level: level["_base"])) + points

    cats = tops(*TOP_COLUMNS[:2], weights.category_top1, weights.category_top2)
    brands = tops(*TOP_COLUMNS[2:], weights.brand_top1, weights.brand_top2)
    least = F.greatest(F.lit(weights.min_score), *(surely_reached(c, points) for c, points in [(any_, 0), *cats]))

    # The lists each member draws from, and the score without their points that a product needs there.
    def one_list(category: Column, make: Column, *more: Column) -> Column:
        return F.struct(category.alias("_cat"), make.alias("_make"), *more)

    wanted = [
        one_list(c, b, F.lit(more + points).alias("_points"))
        for c, more in [(any_, 0), *cats]
        for b, points in [(any_, 0), *brands]
    ]
    key = ["_seg", "_cat", "_make"]
    lists = effect.join(broadcast_if_small(reached), "_seg").withColumn("_least", least)
    lists = lists.select("member_id", "_seg", "_least", F.inline(F.array(*wanted))).dropna()
    lists = spread(lists.select("member_id", *key, "_points", (F.col("_least") - F.col("_points")).alias("_need")), *key)

    # What these lists hold, scored once per segment and class.
    kinds = F.array(one_list(any_, any_), one_list(cat, any_), one_list(any_, brand), one_list(cat, brand))
    held = catalog.select("_product", "_class", F.inline(kinds)).groupBy("_cat", "_make", "_class").agg(F.collect_list("_product").alias("_products"))
    offered = (
        lists.groupBy(*key)
        .agg(F.min("_need").alias("_floor"))
        .join(broadcast_if_small(segments), "_seg")
        .join(broadcast_if_small(held), ["_cat", "_make"])
        .join(broadcast_if_small(classes), "_class")
        .select(*key, "_floor", segment_score(weights).alias("_base"), "_products")
        .where(F.col("_base") >= F.col("_floor"))
        .drop("_floor")
    )
    # A member that finds a product at all also finds it in the list whose points are all of its points: the highest sum is
    # the score.  Purchases meet the candidates in the same grouping.
    candidates = (
        lists.join(offered, key)
        .where(F.col("_base") >= F.col("_need"))
        .select("member_id", F.explode("_products").alias("_product"), (F.col("_base") + F.col("_points")).alias("recommendation_score"))
        .withColumn("_bought", F.lit(False))
    )
    owned = bought.join(catalog.select("product_id", "_product"), "product_id")
    owned = owned.select("member_id", "_product", F.lit(None).cast("int").alias("recommendation_score"), F.lit(True).alias("_bought"))
    scored = (
        spread(candidates.unionByName(owned), "member_id")
        .groupBy("member_id", "_product")
        .agg(F.max("recommendation_score").alias("recommendation_score"), F.max("_bought").alias("_bought"))
        .where(~F.col("_bought"))
        .drop("_bought")
    )
    # Product attributes join what is left after ranking.
    attributes = broadcast_if_small(catalog.select("_product", *(c for c in CANDIDATE_PRODUCT_COLUMNS if c in columns)))
    ranked_full = rank_top_k(scored, "recommendation_score", k, "recommendation_rank").join(attributes, "_product")
    return ranked_full.withColumn("recommendation_type", F.lit(CONTENT_LABEL)).select(*columns)

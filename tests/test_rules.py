"""Hand-computed cases for boundaries, nulls and ties of each rule set."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from loyaltylens.config import ContentWeights, SimilarityWeights
from loyaltylens.operators import affinity, collaborative, content, hybrid, member_features, metrics, product_features
from loyaltylens.operators import staging
from tests.builders import raw


def test_member_ages_and_generations(spark):
    births = [dt.date(1999, 12, 31), dt.date(1998, 12, 31), dt.date(1984, 12, 31), dt.date(1983, 12, 31),
              dt.date(1969, 12, 31), dt.date(1968, 12, 31), None]
    rows = [{"member_id": f"M{i}", "date_of_birth": b, "account_status": "Active"} for i, b in enumerate(births)]
    rows.append({"member_id": "M9", "date_of_birth": births[0], "account_status": "active"})
    rows.append({"member_id": "M10", "date_of_birth": births[0], "account_status": " Active"})
    out = {r.member_id: (r.age, r.generation) for r in staging.stg_members(raw(spark, "raw_members", rows)).collect()}
    assert out == {
        "M0": (25, "Gen Z"), "M1": (26, "Millennial"), "M2": (40, "Millennial"), "M3": (41, "Gen X"),
        "M4": (55, "Gen X"), "M5": (56, "Boomer"), "M6": (None, "Boomer"),
    }


def test_margin_percentage_is_exact(spark):
    rows = [
        {"product_id": "P1", "unit_price": D("160.00"), "cost_price": D("137.00")},
        {"product_id": "P2", "unit_price": D("0.00"), "cost_price": D("1.00")},
        {"product_id": "P3", "unit_price": D("3.00"), "cost_price": D("4.00")},
    ]
    out = {r.product_id: (r.gross_margin, r.margin_pct) for r in staging.stg_products(raw(spark, "raw_products", rows)).collect()}
    assert out == {"P1": (D("23.00"), D("14.38")), "P2": (D("-1.00"), None), "P3": (D("-1.00"), D("-33.33"))}


def test_calendar_columns(spark):
    dates = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8), None]
    rows = [{"transaction_id": f"T{i}", "transaction_date": d} for i, d in enumerate(dates)]
    out = {r.transaction_id: (r.day_of_week, r.day_type, r.transaction_week)
           for r in staging.stg_transactions(raw(spark, "raw_transactions", rows)).collect()}
    assert out == {
        "T0": (6, "Weekend", dt.date(2024, 1, 1)), "T1": (0, "Weekend", dt.date(2024, 1, 1)),
        "T2": (1, "Weekday", dt.date(2024, 1, 8)), "T3": (None, "Weekday", None),
    }


def _history(spark, lines):
    products = raw(spark, "raw_products", [
        {"product_id": p, "category": c, "brand": "B", "subcategory": "S"} for p, c in {(p, c) for p, c, _ in lines}
    ])
    txns = raw(spark, "raw_transactions", [
        {"transaction_id": f"T{i}", "member_id": "M1", "product_id": p, "total_amount": D(a), "transaction_date": dt.date(2024, 1, 1)}
        for i, (p, _, a) in enumerate(lines)
    ])
    return member_features.purchase_history(txns, products)


def test_top_slots_first_and_fanout(spark):
    history = _history(spark, [("PA", "A", "50.00"), ("PB", "B", "50.00"), ("PC", "C", "10.00")])
    members = staging.stg_members(raw(spark, "raw_members", [{"member_id": "M1", "account_status": "Active"}]))
    first = member_features.member_features(members, history).collect()
    assert [(r.top_category_1, r.top_category_2, r.top_category_3) for r in first] == [("A", "B", "C")]
    fanout = member_features.member_features(members, history, ties="fanout").collect()
    assert sorted((r.top_category_1, r.top_category_2, r.top_category_3) for r in fanout) == [("A", None, "C"), ("B", None, "C")]


def test_basket_value_is_mean_of_product_means(spark):
    history = _history(spark, [("PX", "A", "10.00"), ("PX", "A", "20.00"), ("PY", "A", "60.00")])
    row = member_features.member_stats(history).collect()[0]
    assert (row.total_purchases, row.total_spend, row.avg_basket_value) == (3, D("90.00"), 37.5)


def test_co_purchase_counts_distinct_partners(spark):
    lines = [("B1", "A"), ("B1", "B"), ("B1", "B"), ("B2", "A"), ("B2", "C"), ("B3", "D"), (None, "A"), (None, "E")]
    txns = raw(spark, "raw_transactions", [
        {"transaction_id": f"T{i}", "basket_id": b, "product_id": p} for i, (b, p) in enumerate(lines)
    ])
    out = {r.product_id: r.frequently_bought_together_count for r in product_features.co_purchase(txns).collect()}
    assert out == {"A": 2, "B": 1, "C": 1}


def test_conversion_rate_rules(spark):
    products = staging.stg_products(raw(spark, "raw_products", [
        {"product_id": p, "avg_rating": D("4.80")} for p in ("VIEWED", "UNSEEN", "BOTH")
    ]))
    views = raw(spark, "raw_product_views", [
        {"view_id": "V1", "member_id": "M1", "product_id": "VIEWED"},
        {"view_id": "V2", "member_id": "M2", "product_id": "VIEWED"},
        {"view_id": "V3", "member_id": "M1", "product_id": "BOTH"},
        {"view_id": "V4", "member_id": "M2", "product_id": "BOTH"},
    ])
    txns = raw(spark, "raw_transactions", [
        {"transaction_id": f"T{i}", "member_id": m, "product_id": "BOTH"} for i, m in enumerate(["M1", "M2", "M3"])
    ])
    reviews = raw(spark, "raw_product_reviews", [{"review_id": "R0", "product_id": "OTHER"}])
    out = {r.product_id: (r.view_to_purchase_rate, r.avg_rating)
           for r in product_features.product_features(products, txns, views, reviews).collect()}
    assert out == {"VIEWED": (None, D("0E-6")), "UNSEEN": (D("0.00"), D("0E-6")), "BOTH": (D("150.00"), D("0E-6"))}


def test_engagement_scores_and_segments(spark):
    txns = raw(spark, "raw_transactions", (
        [{"transaction_id": f"A{i}", "member_id": "M1", "product_id": "P", "transaction_date": dt.date(2024, 1, 1)} for i in range(4)]
        + [{"transaction_id": f"B{i}", "member_id": "M2", "product_id": "P", "transaction_date": dt.date(2024, 1, 1)} for i in range(2)]
        + [{"transaction_id": "C0", "member_id": "M3", "product_id": "P", "transaction_date": dt.date(2024, 1, 1)}]
    ))
    views = raw(spark, "raw_product_views", (
        [{"view_id": f"V{i}", "member_id": "M1", "product_id": "P", "view_timestamp": dt.datetime(2024, 1, 2)} for i in range(5)]
        + [{"view_id": f"W{i}", "member_id": "M3", "product_id": "P", "view_timestamp": dt.datetime(2024, 1, 2)} for i in range(9)]
    ))
    reviews = raw(spark, "raw_product_reviews", [{"review_id": "R1", "member_id": "M1", "product_id": "P", "rating": D("1.0")}])
    scores = affinity.interaction_scores(affinity.member_product_interactions(txns, views, reviews))
    out = {r.member_id: (r.affinity_score, r.interaction_types) for r in scores.collect()}
    assert out == {"M1": (50, "purchase,review,view"), "M2": (20, "purchase"), "M3": (19, "purchase,view")}
    members = staging.stg_members(raw(spark, "raw_members", [{"member_id": m, "account_status": "Active"} for m in ("M1", "M2", "M3")]))
    products = staging.stg_products(raw(spark, "raw_products", [{"product_id": "P", "category": "Cat"}]))
    cat = affinity.member_category_affinity(affinity.member_product_interactions(txns, views, reviews), products, members)
    assert {r.member_id: r.category_affinity for r in cat.collect()}["M1"] == 45


def _candidate(**over):
    base = {
        "member_id": "M", "generation": "Gen Z", "gender": "Female", "skin_type": "Dry", "health_interests": "Hair Health",
        "price_sensitivity": "Budget", "top_category_1": "Cat", "top_category_2": None, "top_brand_1": "Brand",
        "top_brand_2": None, "product_id": "P", "category": "Cat", "brand": "Brand", "skin_concern": "Dryness",
        "health_category": "Hair Health", "age_group_target": "18-35", "gender_target": "Female",
        "unit_price": D("19.99"), "avg_rating": D("4.500000"), "is_bestseller": True, "is_trending": True,
    }
    base.update(over)
    return base


def test_content_score_rules(spark):
    schema = ("member_id string, generation string, gender string, skin_type string, health_interests string, "
              "price_sensitivity string, top_category_1 string, top_category_2 string, top_brand_1 string, top_brand_2 string, "
              "product_id string, category string, brand string, skin_concern string, health_category string, "
              "age_group_target string, gender_target string, unit_price decimal(10,2), avg_rating decimal(7,6), "
              "is_bestseller boolean, is_trending boolean")
    cases = [
        _candidate(),
        _candidate(member_id="PRICE", unit_price=D("20.00")),
        _candidate(member_id="SKIN", skin_type="Oily", skin_concern="Oiliness"),
        _candidate(member_id="SPACE", health_interests=" Hair"),
        _candidate(member_id="NULLS", skin_type=None, gender=None, top_category_1=None, is_trending=None),
    ]
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(c[k] for k in cols) for c in cases], schema)
    out = {r.member_id: r.content_score for r in content.content_match(df, ContentWeights()).collect()}
    assert out == {"M": 180, "PRICE": 165, "SKIN": 160, "SPACE": 180, "NULLS": 180 - 30 - 20 - 15 - 10}


def _features(spark, rows):
    schema = ("member_id string, generation string, gender string, skin_type string, price_sensitivity string, "
              "membership_tier string, health_interests string")
    return spark.createDataFrame(rows, schema)


def test_similarity_threshold_and_nulls(spark):
    rows = [
        ("T", "Gen Z", "Female", "Dry", "Budget", "Gold", "Sleep"),
        ("A", "Boomer", "Female", "Dry", "Value", "Gold", "Vitamins"),      # skin, gender, tier: 50
        ("B", "Gen Z", "Male", "Dry", "Value", "Silver", "Vitamins"),       # generation, skin: 45
        ("C", "Boomer", "Female", None, "Value", "Gold", "Vitamins"),       # gender, tier, null skin: 25
    ]
    edges = collaborative.similar_members(collaborative.neighbourhood(_features(spark, rows)))
    out = {(r.target_member_id, r.similar_member_id): r.similarity_score for r in edges.collect()}
    assert out[("T", "A")] == 50
    assert ("T", "B") not in out and ("T", "C") not in out


def test_neighbour_ties_break_by_id(spark):
    rows = [(f"{i:03d}", "Gen Z", "Female", "Dry", "Budget", "Gold", "Sleep") for i in range(1, 103)]
    edges = collaborative.similar_members(collaborative.neighbourhood(_features(spark, rows))).collect()
    by_target: dict[str, list[str]] = {}
    for e in edges:
        by_target.setdefault(e.target_member_id, []).append(e.similar_member_id)
    assert sorted(by_target["001"]) == [f"{i:03d}" for i in range(2, 102)]
    assert sorted(by_target["102"]) == [f"{i:03d}" for i in range(1, 101)]
    assert all(len(v) == 100 for v in by_target.values())


def test_neighbour_purchases_and_score(spark):
    near = collaborative.Neighbourhood(
        spark.createDataFrame([("T", 0, None)], "target_member_id string, _profile long, own_score int"),
        spark.createDataFrame(
            [(0, "N1", 100, 1), (0, "N2", 60, 2), (0, "N3", 50, 3)],
            "_profile long, similar_member_id string, similarity_score int, list_pos int",
        ),
    )
    lines = [("N1", "P"), ("N1", "P"), ("N2", "P"), ("N3", "P"), ("T", "OWN"), ("N1", "OWN"), ("N2", "OWN"), ("N3", "OWN")]
    txns = raw(spark, "raw_transactions", [{"transaction_id": f"X{i}", "member_id": m, "product_id": p} for i, (m, p) in enumerate(lines)])
    got = collaborative.similar_member_purchases(near, txns).collect()
    assert [(r.product_id, r.similar_members_who_bought, r.avg_similarity_score) for r in got] == [("P", 3, D("77.500000"))]
    pf = spark.createDataFrame(
        [("P", "n", "b", "c", "s", D("5.00"), D("4.000000"), True, False)],
        "product_id string, product_name string, brand string, category string, subcategory string, "
        "unit_price decimal(10,2), avg_rating decimal(7,6), is_bestseller boolean, is_trending boolean",
    )
    scored = collaborative.collaborative_scores(collaborative.similar_member_purchases(near, txns), pf).collect()
    assert scored[0].recommendation_score == D("113.75")
    two = collaborative.Neighbourhood(near.members, near.lists.where(F.col("similar_member_id") != "N3"))
    assert collaborative.similar_member_purchases(two, txns).count() == 0


def test_purchases_of_a_profile_with_more_members_than_its_list(spark):
    members = [f"{i:03d}" for i in range(1, 104)]
    rows = [(m, "Gen Z", "Female", "Dry", "Budget", "Gold", "Sleep") for m in members]
    near = collaborative.neighbourhood(_features(spark, rows))
    # P has three buyers on every list but their own; Q's third buyer is 101, whom only members on the list have as a
    # neighbour; lines without a product count even for members who have some themselves.
    lines = [("001", "P"), ("002", "P"), ("002", "P"), ("003", "P"), ("004", "Q"), ("005", "Q"), ("101", "Q"),
             ("001", None), ("006", None), ("007", None), ("103", None)]
    txns = raw(spark, "raw_transactions", [{"transaction_id": f"X{i}", "member_id": m, "product_id": p} for i, (m, p) in enumerate(lines)])
    expected = set()
    for target in members:
        others = [m for m in members if m != target][:100]
        for product in ("P", "Q", None):
            buyers = {m for m, p in lines if p == product and m in others}
            if len(buyers) >= 3 and (product is None or (target, product) not in lines):
                expected.add((target, product, len(buyers), D("100.000000")))
    got = [tuple(r) for r in collaborative.similar_member_purchases(near, txns).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_nearest_members_equal_scoring_every_pair(spark):
    values = [("Gen Z", "Boomer", None), ("Female", "Male"), ("Dry", "Oily", None), ("Budget", "Value"), ("Gold", "Silver"), ("Sleep", "Hair")]
    rows = [(f"{i:03d}", *[v[(i * step // 7) % len(v)] for v, step in zip(values, (3, 5, 11, 13, 17, 19))]) for i in range(150)]
    weights = SimilarityWeights(top_k=7)
    near = collaborative.neighbourhood(_features(spark, rows), weights)
    got = {tuple(r) for r in collaborative.similar_members(near, weights).collect()}
    points = [w for _, w in weights.attributes()]
    expected = set()
    for target in rows:
        scored = [
            (-sum(w for w, a, b in zip(points, target[1:], other[1:]) if a is not None and a == b), other[0])
            for other in rows if other is not target
        ]
        expected |= {(target[0], other, -score) for score, other in sorted(s for s in scored if s[0] <= -50)[:7]}
    assert got == expected


def test_blend_boosts_products_chosen_by_both(spark):
    cols = ("member_id string, product_id string, product_name string, brand string, category string, subcategory string, "
            "unit_price decimal(10,2), avg_rating decimal(7,6), is_bestseller boolean, is_trending boolean, "
            "recommendation_score decimal(12,2), recommendation_type string")
    attrs = ("n", "b", "c", "s", D("1.00"), D("4.000000"), False, False)
    content_recs = spark.createDataFrame(
        [("M", "X", *attrs, D("90"), "Content-Based Filtering"), ("M", "Y", *attrs, D("170"), "Content-Based Filtering")], cols
    )
    collab_recs = spark.createDataFrame([("M", "X", *attrs, D("113.75"), "Collaborative Filtering")], cols)
    members = spark.createDataFrame(
        [("M", "Gen Z", "Female", "Gold", "Dry", "Budget")],
        "member_id string, generation string, gender string, membership_tier string, skin_type string, price_sensitivity string",
    )
    final = hybrid.final_recommendations(hybrid.merge_recommendations(content_recs, collab_recs), members).collect()
    out = {r.product_id: (r.final_score, r.final_rank, r.algorithm_count, r.recommendation_types) for r in final}
    assert out == {
        "X": (D("170.625"), 1, 2, "Collaborative Filtering + Content-Based Filtering"),
        "Y": (D("170.000"), 2, 1, "Content-Based Filtering"),
    }


def test_member_metrics_skip_non_buyers_in_spend(spark):
    df = spark.createDataFrame(
        [("A", "Gen Z", D("100.00"), 1), ("B", "Gen Z", D("50.00"), 2), ("C", "Gen Z", None, None)],
        "member_id string, generation string, total_spend decimal(20,2), total_purchases bigint",
    )
    row = metrics.member_metrics(df, ["generation"]).collect()[0]
    assert (row.member_count, row.avg_total_spend) == (3, 75.0)


def test_parts_of_large_baskets_lose_no_pair(spark):
    lines = [(f"B{b}", f"P{p}") for b in range(4) for p in range(3 + 9 * b)] + [(None, "P1"), ("B0", None)]
    txns = raw(spark, "raw_transactions", [{"transaction_id": f"T{i}", "basket_id": b, "product_id": p} for i, (b, p) in enumerate(lines * 2)])
    expected = Counter((p, q) for b, p in lines for c, q in lines if b and b == c and p and q and p != q)
    for part in (4, 1000):
        found = product_features.co_purchase_pairs(txns, part).collect()
        assert {(r.product_id, r.other_product_id): r.shared_baskets for r in found} == expected

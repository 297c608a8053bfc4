"""Product clusters against a union-find, and sketch estimates against exact counts."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from loyaltylens.operators import approx, graph, product_features
from loyaltylens.sources.raw import read_raw
from tests.builders import raw
from tests.conftest import data_dir


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_basket = {}
    for b, p in pairs:
        find(p)
        if b in by_basket:
            ra, rb = find(by_basket[b]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_basket[b] = p
    return {p: find(p) for p in parent}


def test_components_match_union_find(spark):
    txns = read_raw(spark, data_dir("odd"), "raw_transactions")
    pairs = [(r.basket_id, r.product_id) for r in product_features.basket_products(txns).collect()]
    expected = _union_find(pairs)
    got = {r.product_id: (r.component_id, r.component_size) for r in graph.co_purchase_components(txns).collect()}
    assert {p: c for p, (c, _) in got.items()} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_components_collapse_a_long_chain(spark):
    # A chain P000-P001-...-P059 through baskets of two: the diameter is 59 hops.
    rows = []
    for i in range(59):
        rows += [{"transaction_id": f"T{i}a", "basket_id": f"B{i}", "product_id": f"P{i:03d}"},
                 {"transaction_id": f"T{i}b", "basket_id": f"B{i}", "product_id": f"P{i + 1:03d}"}]
    rows.append({"transaction_id": "solo", "basket_id": "B-solo", "product_id": "Q"})
    out = {r.product_id: (r.component_id, r.component_size)
           for r in graph.co_purchase_components(raw(spark, "raw_transactions", rows)).collect()}
    assert out["P059"] == ("P000", 60) and out["Q"] == ("Q", 1)


def test_view_sketch_within_bounds(spark):
    folder = data_dir("sf0.01")
    views = read_raw(spark, folder, "raw_product_views")
    est = {r.product_id: r.unique_viewers for r in approx.approx_view_stats(views).collect()}
    exact = {r.product_id: r.n for r in views.groupBy("product_id").agg(F.countDistinct("member_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(est[k] - e) <= max(5, 0.25 * e)
    close = sum(abs(est[k] - e) <= max(2, 0.1 * e) for k, e in exact.items())
    assert close >= 0.99 * len(exact)


def test_daily_active_sketch_within_bounds(spark):
    folder = data_dir("sf0.01")
    tables = {t: read_raw(spark, folder, t) for t in ("raw_product_views", "raw_transactions", "raw_member_interactions")}
    est = {r.activity_date: r.active_members for r in approx.approx_daily_active_members(
        tables["raw_product_views"], tables["raw_transactions"], tables["raw_member_interactions"]).collect()}
    con = duckdb.connect()
    exact = dict(con.execute(f"""
        SELECT d, count(DISTINCT member_id) FROM (
          SELECT member_id, CAST(view_timestamp AS DATE) d FROM read_parquet('{folder}/raw_product_views.parquet')
          UNION ALL SELECT member_id, transaction_date FROM read_parquet('{folder}/raw_transactions.parquet')
          UNION ALL SELECT member_id, CAST(interaction_timestamp AS DATE) FROM read_parquet('{folder}/raw_member_interactions.parquet')
        ) WHERE member_id IS NOT NULL AND d IS NOT NULL GROUP BY d""").fetchall())
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - e) <= max(5, 0.15 * e) for d, e in exact.items())
    assert sum(abs(est[d] - e) <= max(2, 0.05 * e) for d, e in exact.items()) >= 0.99 * len(exact)

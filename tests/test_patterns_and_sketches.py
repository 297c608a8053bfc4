"""Purchase sequences, the sales cube, basket percentiles and load comparison against plain versions over small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from loyaltylens.functions.calendar import ts_ntz_lit
from loyaltylens.operators import points, sequences
from loyaltylens.plans import jobs
from loyaltylens.sources.changes import changed_parts, compare_loads, store_load
from loyaltylens.sources.raw import file_listing, read_raw
from tests.builders import raw
from tests.compare import duckdb_for
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 1)


def follows(bought: dict[str, set[dt.date]], wanted: tuple[str, ...]) -> bool:
    last = dt.date.min
    for name in wanted:
        later = [d for d in bought.get(name, ()) if d > last]
        if not later:
            return False
        last = min(later)
    return True


def test_sequences_equal_counting_every_candidate(spark):
    draw = random.Random(4)
    names = ["A", "B", "C"]
    members = {f"M{m}": [(draw.choice(names), DAY + dt.timedelta(draw.randint(0, 4))) for _ in range(draw.randint(0, 5))] for m in range(40)}
    lines = [(m, n, d, 1) for m, bought in members.items() for n, d in bought]
    lines += lines[:5] + [(None, "A", DAY, 1), ("M0", "A", None, 1), ("M1", "B", DAY, -1), ("M2", "unknown", DAY, 1), ("M3", "D", DAY, 1)]
    txns = raw(spark, "raw_transactions", [
        {"transaction_id": f"T{i}", "member_id": m, "product_id": n, "transaction_date": d, "quantity": q} for i, (m, n, d, q) in enumerate(lines)
    ])
    catalog = raw(spark, "raw_products", [{"product_id": n, "subcategory": n if n != "D" else None} for n in [*names, "D"]])
    dates = [{n: {d for x, d in bought if x == n} for n in names} for bought in members.values()]
    count = {s: sum(follows(b, s) for b in dates) for k in range(1, 6) for s in product(names, repeat=k)}
    expected = {s: (n, round(100 * n / count[s[:-1]], 1)) for s, n in count.items() if len(s) > 1 and n >= 5}
    found = sequences.purchase_sequences(txns, catalog, least_members=5).collect()
    assert {tuple(r.sequence): (r.members, round(float(r.confidence_pct), 1)) for r in found} == expected and len(found) == len(expected)
    assert sequences.purchase_sequences(txns.limit(0), catalog).count() == 0


def test_sequences_store_counts_not_what_each_member_follows(spark):
    draw = random.Random(7)
    names = [f"P{n}" for n in range(25)]
    rows = [
        {"transaction_id": f"T{m}-{n}", "member_id": f"M{m}", "product_id": name, "transaction_date": DAY + dt.timedelta(day), "quantity": 1}
        for m in range(60) for n, (name, day) in enumerate(zip(names, draw.sample(range(25), 25)))
    ]
    catalog = raw(spark, "raw_products", [{"product_id": n, "subcategory": n} for n in names])

    def stored() -> int:
        return sum(size for _, size, _ in file_listing(spark, spark.sparkContext.getCheckpointDir()))

    before = stored()
    # Half of the members follow any pair and a sixth any three in a row: hundreds of thousands of candidates.
    found = sequences.purchase_sequences(raw(spark, "raw_transactions", rows), catalog, least_members=19).collect()
    assert len(found) > 500
    assert stored() - before < 400_000


def test_cube_estimates_members_on_every_level(spark):
    folder = data_dir("sf0.01")
    cube = {(r.level, r.category, r.store_id, r.transaction_month): r for r in jobs.sales_cube(spark, folder).collect()}
    exact = duckdb_for(folder).execute("""
        SELECT CASE grouping(c, s, m) WHEN 7 THEN 'all' ELSE concat_ws('+', CASE WHEN grouping(c) = 0 THEN 'category' END,
               CASE WHEN grouping(s) = 0 THEN 'store_id' END, CASE WHEN grouping(m) = 0 THEN 'transaction_month' END) END,
               c, s, m, count(*), sum(total_amount), count(DISTINCT member_id)
        FROM (SELECT trim(category) AS c, store_id AS s, date_trunc('month', transaction_date)::DATE AS m, total_amount, member_id
              FROM raw_transactions LEFT JOIN raw_products USING (product_id))
        GROUP BY CUBE (c, s, m)""").fetchall()
    assert len(exact) == len(cube)
    near = 0
    for *key, lines, revenue, members in exact:
        row = cube[tuple(key)]
        assert (row.lines, row.revenue) == (lines, revenue)
        assert abs(row.members - members) <= max(5, 0.15 * members)
        near += abs(row.members - members) <= max(2, 0.05 * members)
    assert near >= 0.99 * len(exact)


def test_basket_percentiles_are_near_in_rank(spark):
    folder = data_dir("sf0.01")
    baskets = duckdb_for(folder).execute("""
        SELECT member_id, sum(total_amount) FROM (SELECT DISTINCT ON (transaction_id) * FROM raw_transactions)
        WHERE basket_id IS NOT NULL AND member_id IS NOT NULL GROUP BY member_id, basket_id HAVING sum(total_amount) IS NOT NULL""").fetchall()
    groups = {r.member_id: (r.generation, r.membership_tier) for r in jobs.stg_members(spark, folder).collect()}
    found = jobs.basket_value_percentiles(spark, folder).collect()
    assert sum(r.baskets for r in found) == sum(m in groups for m, _ in baskets)
    for row in found:
        values = [v for m, v in baskets if groups.get(m) == (row.generation, row.membership_tier)]
        assert len(values) == row.baskets and row.p25 <= row.p50 <= row.p75 <= row.p95
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert sum(v < value for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (share - 0.01) * len(values)


def test_used_points_take_the_oldest_first(spark):
    lines = [("A", 50, 0, dt.date(2023, 5, 1)), ("A", 30, 0, dt.date(2023, 5, 9)), ("A", None, 60, dt.date(2023, 5, 2)),
             ("B", 10, 0, None), ("B", 10, 0, DAY), ("B", -5, 0, DAY), ("C", 10, 10, DAY), ("D", 0, -7, DAY), (None, 9, 0, DAY)]
    txns = raw(spark, "raw_transactions", [
        {"transaction_id": f"T{i}", "member_id": m, "points_earned": e, "points_redeemed": r, "transaction_date": d}
        for i, (m, e, r, d) in enumerate(lines)
    ])
    found = {(r.member_id, r.earned_date): (r.points_earned, r.points_open, r.age_days) for r in points.points_ledger(txns.union(txns)).collect()}
    assert found == {("A", dt.date(2023, 5, 9)): (30, 20, 268), ("B", None): (10, 5, None), ("B", DAY): (10, 10, 31), ("D", DAY): (7, 7, 31)}


def test_load_comparison_reads_differing_parts_only(spark, tmp_path):
    members = read_raw(spark, data_dir("odd"), "raw_members")
    ids = [r.member_id for r in members.select("member_id").orderBy("member_id").take(3)]
    new = members.where(F.col("member_id") != ids[0]).withColumn(
        "email", F.when(F.col("member_id") == ids[1], F.lit(" new ")).otherwise(F.col("email"))
    ).withColumn("has_children", F.when(F.col("member_id") == ids[1], ~F.coalesce("has_children", F.lit(False))).otherwise(F.col("has_children")))
    new = new.withColumn("_ingested_at", ts_ntz_lit(dt.datetime(2024, 2, 1)))
    old = members.where(F.col("member_id") != ids[2])
    for name, load in (("old", old), ("new", new)):
        store_load(load, "member_id", str(tmp_path / name))
    before, after = str(tmp_path / "old"), str(tmp_path / "new")
    assert 1 <= len(changed_parts(spark, before, after)) <= 3
    found = {r.member_id: (r.change, r.changed_columns) for r in compare_loads(spark, before, after, "member_id").collect()}
    assert found == {ids[0]: ("removed", None), ids[1]: ("changed", ["email", "has_children"]), ids[2]: ("added", None)}
    turned = Counter(r.change for r in compare_loads(spark, after, before, "member_id").collect())
    assert turned == {"added": 1, "removed": 1, "changed": 1}
    assert compare_loads(spark, before, before, "member_id").count() == 0

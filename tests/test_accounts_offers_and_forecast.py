"""Account groups, offers, word ratings and the demand forecast; all people, reviews and sales here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loyaltylens.operators import forecast, graph, offers, reviews
from loyaltylens.sources.raw import read_raw
from tests.builders import raw
from tests.conftest import data_dir

CUTOFF = dt.date(2024, 1, 4)


def test_accounts_join_over_others_and_not_by_missing_details(spark):
    born = dt.date(1990, 1, 1)
    people = [
        ("A", " Ann ", "Lee", None, "04 11", None, "1000"), ("B", "ann", "LEE", None, "0411", None, "2000"), ("C", "Ann", "Lee", "", "", None, "2000"),
        ("D", "Ann", "Lee", "", None, None, None), ("E", None, "Lee", None, "0411", born, "1000"), ("F", "Ánn", "Lee", None, "0411", born, "1000"),
        ("G", "Bo", "Li", " X@y", None, born, " 1"), ("H", "Bo", "Li", "x@Y ", None, None, "1"), ("I", "", "Li", "x@y", None, born, "1"),
    ]
    names = ["member_id", "first_name", "last_name", "email", "phone", "date_of_birth", "postcode"]
    members = raw(spark, "raw_members", [dict(zip(names, p)) for p in people])
    found = {r.member_id: (r.person_id, r.accounts) for r in graph.member_account_groups(members).collect()}
    alone = {m: (m, 1) for m in "DEFI"}
    assert found == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "G": ("G", 2), "H": ("G", 2)} | alone
    assert graph.member_account_groups(members.limit(0)).count() == 0


def test_words_of_reviews_count_once_each(spark):
    rows = [("R1", "P1", "Too GREASY!", "too\ngreasy, didn't", 1.0), ("R2", "P1", None, "Greasy café", 4.0), ("R3", "P1", None, None, 5.0),
            ("R4", "P2", "fine", None, None), ("R5", "unknown", "fine", "", 3.0)]
    table = raw(spark, "raw_product_reviews", [])
    written = spark.createDataFrame(rows, "review_id string, product_id string, review_title string, review_text string, rating double")
    typed = table.unionByName(written.withColumn("rating", F.col("rating").cast(table.schema["rating"].dataType)), allowMissingColumns=True)
    catalog = raw(spark, "raw_products", [{"product_id": "P1", "category": "Skin"}, {"product_id": "P2", "category": "Hair"}])
    found = {(r.category, r.word): (r.reviews, r.avg_rating, round(r.category_avg_rating, 3))
             for r in reviews.review_word_ratings(typed.union(typed), catalog).collect()}
    once = (1, 1.0, 3.333)
    assert found == {("Skin", "greasy"): (2, 2.5, 3.333), ("Skin", "too"): once, ("Skin", "didn"): once, ("Skin", "t"): once,
                     ("Skin", "café"): (1, 4.0, 3.333), (None, "fine"): (1, 3.0, 3.0)}


def test_first_kind_of_offer_wins(spark):
    members = spark.createDataFrame([(m, "" if m == "E" else f"{m}@x", None) for m in "ABCDEF"], "member_id string, email string, first_name string")
    products = spark.createDataFrame([(p, f"name {p}") for p in "PQR"], "product_id string, product_name string")
    at = dt.datetime(2024, 1, 30, 9)
    carts = spark.createDataFrame(
        [("A", "Q", at, 2), ("A", "P", at, 2), ("A", "R", at - dt.timedelta(hours=1), 2), ("B", "P", at, 8), ("E", "P", at, 2)],
        "member_id string, product_id string, last_cart_at timestamp_ntz, days_since_cart int",
    )
    day = dt.date(2024, 2, 1)
    due = spark.createDataFrame(
        [("A", "R", day), ("B", "Q", day + dt.timedelta(7)), ("B", "R", day + dt.timedelta(6)), ("C", "R", day + dt.timedelta(8))],
        "member_id string, product_id string, due_date date",
    )
    final = spark.createDataFrame([("C", "P", 1), ("C", "Q", 2), ("D", "P", 1)], "member_id string, product_id string, final_rank int")
    unsuitable = spark.createDataFrame([("C", "P"), ("D", "P")], "member_id string, product_id string")
    found = {r.member_id: (r.offer_type, r.product_id) for r in offers.offer_mailing(members, products, carts, due, final, unsuitable).collect()}
    assert found == {"A": ("cart", "P"), "B": ("replenish", "R"), "C": ("recommendation", "Q")}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_last_period(spark, tables):
    txns, products = (read_raw(spark, data_dir(tables), t) for t in ("raw_transactions", "raw_products"))
    found = {r.product_id: r.forecast_units for r in forecast.demand_forecast(txns, products).collect()}
    assert len(found) == products.count() and min(found.values()) >= 0

    def sold(first: dt.date) -> dict[str, int]:
        within = F.col("transaction_date").between(first, first + dt.timedelta(27))
        return {r[0]: r[1] or 0 for r in txns.dropDuplicates(["transaction_id"]).where(within).groupBy("product_id").agg(F.sum("quantity")).collect()}

    actual, before = sold(CUTOFF), sold(CUTOFF - dt.timedelta(28))
    error = sum((f - actual.get(p, 0)) ** 2 for p, f in found.items())
    naive = sum((before.get(p, 0) - actual.get(p, 0)) ** 2 for p in found)
    total = sum(actual.get(p, 0) for p in found)
    assert error <= 0.9 * naive
    assert total < 1000 or abs(sum(found.values()) - total) <= 0.3 * total


def test_forecast_reads_no_later_lines_and_takes_empty_tables(spark):
    txns, products = (read_raw(spark, data_dir("odd"), t) for t in ("raw_transactions", "raw_products"))
    earlier = txns.where(F.col("transaction_date") < CUTOFF).repartition(7)
    assert set(forecast.demand_forecast(txns, products).collect()) == set(forecast.demand_forecast(earlier, products).collect())
    assert {r.forecast_units for r in forecast.demand_forecast(txns.limit(0), products).collect()} == {0.0}
    assert forecast.demand_forecast(txns, products.limit(0)).count() == 0

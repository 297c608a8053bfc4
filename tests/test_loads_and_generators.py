"""Full-refresh loads and seeded generators."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from loyaltylens.sources.ids import indexed_ids
from loyaltylens.sources.raw import load_frame, load_raw, read_raw, table_row_counts
from tests.builders import raw
from tests.conftest import data_dir


def test_load_keeps_every_row_and_defaults_ingest_time(spark):
    out = tempfile.mkdtemp(prefix="loads-")
    folder = data_dir("odd")
    loaded = load_raw(spark, folder, "raw_transactions", out)
    source = read_raw(spark, folder, "raw_transactions")
    assert loaded.count() == source.count()
    assert loaded.where("_ingested_at IS NULL").count() == 0
    assert loaded.drop("_ingested_at").exceptAll(source.drop("_ingested_at")).count() == 0
    again = load_raw(spark, folder, "raw_transactions", out)
    assert again.count() == source.count()


def test_null_id_rejects_the_whole_load(spark):
    out = tempfile.mkdtemp(prefix="loads-")
    good = raw(spark, "raw_members", [{"member_id": "M1"}, {"member_id": "M2"}])
    load_frame(good, "raw_members", out)
    bad = raw(spark, "raw_members", [{"member_id": "M3"}, {"member_id": None}])
    with pytest.raises(Exception):
        load_frame(bad, "raw_members", out)
    assert sorted(r.member_id for r in spark.table("raw_members").collect()) == ["M1", "M2"]


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up members and products, with ids out of order."""
    members = raw(spark, "raw_members", [{"member_id": f"M{i * 7 % 300:03d}"} for i in range(300)])
    products = raw(spark, "raw_products", [{"product_id": f"P{i * 3 % 40:02d}", "category": f" C{i % 4}"} for i in range(40)])
    return members, products


def test_ids_are_numbered_in_sorted_order(spark, shop):
    numbered, n = indexed_ids(shop[0].union(shop[0]).repartition(7), "member_id")
    assert n == 300 and [(r._idx, r.member_id) for r in numbered.orderBy("_idx").collect()] == [(i, f"M{i:03d}") for i in range(300)]
    assert indexed_ids(shop[0].limit(0), "member_id")[1] == 0


def test_row_counts_report_every_table(spark):
    tables = {t: raw(spark, t, []) for t in (
        "raw_members", "raw_products", "raw_transactions", "raw_product_views", "raw_product_reviews",
        "raw_member_interactions")}
    tables["raw_members"] = raw(spark, "raw_members", [{"member_id": "M1"}, {"member_id": "M1"}])
    out = {r.table_name: r.row_count for r in table_row_counts(tables).collect()}
    assert out == {"PRODUCTS": 0, "MEMBERS": 2, "TRANSACTIONS": 0, "PRODUCT_VIEWS": 0, "PRODUCT_REVIEWS": 0,
                   "MEMBER_INTERACTIONS": 0}

"""The dataset generator on a two-month horizon: key relations and dense ids of the six tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopforge.plans import checks, jobs


@pytest.fixture(scope="module")
def generated(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return {r["table_name"]: r["row_count"] for r in jobs.generate_dataset(spark, root, as_of="2022-02-28").collect()}


def _tables(spark):
    base = spark.conf.get("spark.shopforge.output.dir")
    runs = sorted((os.path.join(base, d) for d in os.listdir(base) if d.startswith("dataset-")), key=os.path.getmtime)
    path = runs[-1]
    return {t: spark.read.parquet(os.path.join(path, t)) for t in
            ["events", "users", "order_items", "inventory_items", "products", "distribution_centers"]}


def test_tables_and_keys(spark, generated):
    t = _tables(spark)
    assert all(generated[name] == df.count() for name, df in t.items())
    for name in ["events", "users", "order_items", "inventory_items"]:
        ids = t[name].agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count(F.lit(1))).first()
        assert ids[0] == 1 and ids[1] == ids[2] == ids[3], name
    users = t["users"].select(F.col("id").alias("user_id"))
    assert t["events"].filter(F.col("user_id").isNotNull()).join(users, "user_id", "left_anti").count() == 0
    assert t["order_items"].join(users, "user_id", "left_anti").count() == 0
    inv = t["inventory_items"].select(F.col("id").alias("inventory_item_id"), "sold_at")
    sold = t["order_items"].join(inv, "inventory_item_id")
    assert sold.count() == t["order_items"].count() and sold.filter(F.col("sold_at").isNull()).count() == 0
    assert t["distribution_centers"].count() == 10
    assert t["events"].filter(~F.col("event_type").isin("Home", "Category", "Brand", "Product", "Cart", "Purchase",
                                                        "History", "Cancel", "Return", "Login", "Register")).count() == 0


def test_invariants_hold_and_notice_damage(spark, generated):
    whole = _tables(spark)

    def violations(**damaged):
        return {r["check_name"]: r["violations"] for r in checks.table_invariants(whole | damaged).collect() if r["violations"]}

    found = checks.table_invariants(whole).collect()
    assert len(found) == 9 and all(r["rows_checked"] == generated[_checked(r["check_name"])] > 0 for r in found)
    assert violations() == {}
    users, items, stock = whole["users"], whole["order_items"], whole["inventory_items"]
    assert violations(users=users.where("id <> 1"))["users_ids"] == 2  # 1 is missing, the last id is above the count
    assert violations(users=users.unionByName(users.where("id = 1")))["users_ids"] == 3
    first = items.agg(F.min("user_id"), F.min("inventory_item_id")).first()
    assert violations(users=users.where(F.col("id") != first[0]))["order_items_users"] == items.where(F.col("user_id") == first[0]).count()
    sold = F.col("id") == first[1]
    assert violations(inventory_items=stock.withColumn("sold_at", F.when(~sold, F.col("sold_at")))) == {"order_items_sold_units": 1}
    assert violations(order_items=items.withColumn("inventory_item_id", F.nullif("inventory_item_id", F.lit(first[1])))) == {
        "order_items_sold_units": 2}
    assert violations(distribution_centers=whole["distribution_centers"].where("id <> 3"))["products_centers"] > 0


def _checked(name: str) -> str:
    """The table that a check's name starts with."""
    return max((t for t in ["events", "users", "order_items", "inventory_items", "products"] if name.startswith(t)), key=len)

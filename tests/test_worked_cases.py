"""Formulas checked on small rows built here, with values calculated by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopforge.functions import calendar, draws
from shopforge.operators import catalog, orders, timeseries
from shopforge.sources import tables


def test_uniform_is_strictly_inside_the_unit_interval(spark):
    u = spark.range(5000).select(draws.uniform(3, "x", "id").alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 < u[0] and u[1] < 1


def test_pick_once_equals_pick(spark):
    table = [("a", 1), ("b", 0), ("c", 2.5)]
    df = spark.range(2000).withColumn("u", draws.uniform(9, "k", "id"))
    got = df.select(draws.pick(F.col("u"), table).alias("p"), draws.pick(F.col("u"), table, once=True).alias("q"))
    assert got.filter(F.col("p") != F.col("q")).count() == 0
    assert got.filter(F.col("p") == "b").count() == 0


@pytest.mark.parametrize("year,day", [(2018, 23), (2023, 24), (2024, 29)])
def test_black_friday(spark, year, day):
    got = spark.range(1).select(calendar.black_friday(F.lit(year)).alias("d")).first()["d"]
    assert got == dt.date(year, 11, day)


def test_cyber_monday_and_clock_changes(spark):
    row = spark.range(1).select(calendar.cyber_monday(F.lit(2024)).alias("cm"),
                                calendar.is_us_clock_change(F.lit("2024-03-10").cast("date")).alias("spring"),
                                calendar.is_us_clock_change(F.lit("2024-11-03").cast("date")).alias("autumn"),
                                calendar.is_us_clock_change(F.lit("2024-02-29").cast("date")).alias("leap")).first()
    assert row["cm"] == dt.date(2024, 12, 2) and row["spring"] and row["autumn"] and not row["leap"]


def test_demand_curve_mean_worked_case(spark):
    series = spark.createDataFrame([("s", "arrivals", "USA", None, dt.date(2024, 1, 1), 1000)],
                                   "series string, kind string, country string, center_id bigint, "
                                   "first_day date, base int")
    row = timeseries.demand_curve(series, "2024-01-01").first()
    assert round(row["mean"], 3) == 39.113


def test_restock_curve_worked_case(spark):
    series = spark.createDataFrame([("r", "restock", None, 1, None, 1000)],
                                   "series string, kind string, country string, center_id bigint, "
                                   "first_day date, base int")
    rows = {r["days_left"]: r for r in timeseries.restock_curve(series, "2025-12-31").collect()}
    assert round(rows[25]["mean"], 6) == 220.5 and rows[25]["sd"] == 15.0 and 135 not in rows


def test_expand_counts_gives_no_rows_for_zero_or_negative(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", -2), ("d", 25)], "k string, n int")
    got = timeseries.expand_counts(df, "n", "unit", block=10)
    assert {r["k"]: r["count"] for r in got.groupBy("k").count().collect()} == {"a": 3, "d": 25}
    assert sorted(r["unit"] for r in got.filter("k = 'd'").collect()) == list(range(1, 26))


def test_fill_missing_costs_worked_case(spark):
    p = spark.createDataFrame([(1, None, "Jeans", 100.0, "Men")],
                              "id bigint, cost double, category string, retail_price double, department string")
    out = catalog.fill_missing_costs(p).first()
    # Men's Jeans has offset -3: 100 x (0.5 + k/1000 + 0.03), k in -49..50, so 53 at k = 0.
    assert out["filled"]
    assert 100 * (0.5 - 0.049 + 0.03) - 1e-9 <= out["cost"] <= 100 * (0.5 + 0.05 + 0.03) + 1e-9


def test_great_circle_worked_case(spark):
    row = spark.range(1).select(orders.great_circle_miles(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("m"))
    assert round(row.first()["m"], 3) == 69.093


def test_weekend_roll_moves_to_monday(spark):
    row = spark.range(1).select(
        calendar.roll_to_weekday(F.date_add(F.lit("2024-01-04").cast("date"), 2)).alias("a"),
        calendar.roll_to_weekday(F.date_add(F.lit("2024-01-04").cast("date"), 3)).alias("b")).first()
    assert row["a"] == row["b"] == dt.date(2024, 1, 8)


def test_order_shipping_on_as_of_and_arriving_later_is_shipped(spark):
    lines = spark.createDataFrame([(1, 10, 5, 9.5, dt.datetime(2025, 12, 29, 10))],
                                  "line_id bigint, order_id bigint, user_id bigint, sale_price double, "
                                  "created_at timestamp")
    rev = spark.createDataFrame([(1, False, False, None)], "line_id bigint, cancelled boolean, returned boolean, "
                                                           "returned_at timestamp")
    dates = spark.createDataFrame([(1, dt.date(2025, 12, 31), dt.date(2026, 1, 5))],
                                  "line_id bigint, ship_date date, delivery_date date")
    row = orders.order_status(lines, rev, dates, "2025-12-31").first()
    assert row["status"] == "Shipped" and row["shipped_at"] == dt.date(2025, 12, 31) and row["delivered_at"] is None


def test_name_lines_parse_and_skip(spark):
    # Invented name lines, made up for this test.
    lines = spark.createDataFrame([("male", 1, "ALEX           1.250  1.250      1"), ("male", 2, "   "),
                                   ("male", 3, "BOB"), ("male", 4, "CARL\t0.5\t1.75\t2"), ("male", 5, "DAN x 1 1")],
                                  "list string, line_no int, line string")
    got = {r["line_no"]: (r["name"], r["weight"]) for r in tables.load_frequency_lists(lines).collect()}
    assert got == {1: ("ALEX", 1250), 4: ("CARL", 500)}
    report = tables.frequency_list_report(lines).first()
    assert report["skipped"] == 3


def test_conform_table_flags_types_lengths_and_nulls(spark):
    from shopforge.sources import contracts
    df = spark.createDataFrame([(1, "Acme", 1.5, -1.0), (2, "x" * 300, None, 2.0), (None, "y", 3.0, 4.0)],
                               "id bigint, name string, latitude double, longitude double")
    got = {r["id"]: r["violations"] for r in contracts.conform_table(df, "distribution_centers").collect()}
    assert got[1] == []
    assert got[2] == ["name: longer than 255", "latitude: null"]
    assert got[None] == ["id: null"]


def test_expanded_size_counts_expand_steps(spark):
    from shopforge.operators import paths
    df = spark.createDataFrame([(["Home", "Login", "History", "Cancel"], 1, 3), (["Product", "Cart", "Cancel", "Home"], 2, 1),
                                (["History", "Return", "Home", "Register"], 4, 1), (["Home"], 1, 1)],
                               "path array<string>, items int, orders int")
    got = df.select(F.size(paths.expand_steps(F.col("path"), F.col("items"), F.col("orders"))).alias("a"),
                    paths.expanded_size(F.col("path"), F.col("items"), F.col("orders")).alias("b")).collect()
    assert [r["a"] for r in got] == [r["b"] for r in got] == [7, 6, 8, 1]

"""Drawn values follow their stated shares, means and bounds: within 4 standard deviations on large made-up populations."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.operators import orders, sessions, visitors
from shopforge.plans import jobs

N = 20_000
WEEKDAY = [22, 13, 9, 13, 18, 22, 27, 35, 44, 56, 69, 77, 85, 77, 68, 51, 43, 36, 40, 43, 47, 40, 32, 25]
WEEKEND = [15, 10, 12, 19, 21, 22, 32, 40, 47, 57, 60, 67, 74, 81, 83, 75, 68, 58, 55, 47, 45, 40, 32, 25]


def assert_shares(found, weights: dict) -> None:
    """``found`` holds only values with a weight, each as often as its weight says."""
    counts, total, n = Counter(found), sum(weights.values()), len(found)
    assert set(counts) <= {k for k, w in weights.items() if w}
    for value, weight in weights.items():
        p = weight / total
        assert abs(counts[value] - n * p) <= 4 * (n * p * (1 - p)) ** 0.5 + 1e-9, (value, counts[value], n * p)


def assert_long_list(found, weights: dict) -> None:
    """Like ``assert_shares`` for lists of thousands of values, where some single value is always far off.

    Each value with a hundredth of the weight is held to its share, all together by the chi-squared statistic;
    values expected under 5 times count as one.
    """
    total, n, counts = sum(weights.values()), len(found), Counter(found)
    assert set(counts) <= {k for k, w in weights.items() if w}
    common = {k for k, w in weights.items() if w >= total / 100}
    assert_shares([v if v in common else "" for v in found],
                  {**{k: weights[k] for k in common}, "": total - sum(weights[k] for k in common)})
    cells = Counter()
    for value, weight in weights.items():
        cells[value if n * weight / total >= 5 else ""] += n * weight / total
    seen = Counter(v if v in cells else "" for v in found)
    chi = sum((seen[v] - e) ** 2 / e for v, e in cells.items() if e)
    assert abs(chi - len(cells) + 1) < 4 * (2 * len(cells) + sum(1 / e for e in cells.values() if e)) ** 0.5


def test_start_times_follow_hours_and_local_clocks(spark):
    zones = {("UK", "England"): "Europe/London", ("USA", "Florida"): "America/New_York", ("USA", "California"): "America/Los_Angeles",
             ("USA", "Nowhere"): "America/New_York", (None, None): "UTC"}
    places = ", ".join(f"({i}, {c!r}, {s!r})" if c else f"({i}, null, null)" for i, (c, s) in enumerate(zones))
    # The days from 2024-03-01 on include both countries' changes to summer time.
    people = spark.sql(f"select id as visitor_id, timestamp'2024-03-01 12:00:00' + make_dt_interval(cast(id % 42 as int)) as first_seen, "
                       f"country, state from range({N}) join values {places} as t(i, country, state) on id % {len(zones)} = i")
    # Unix seconds don't depend on the time zone of this process.
    rows = visitors.draw_start_times(people).join(people.select("visitor_id", "country", "state"), "visitor_id").select(
        "*", F.unix_seconds("start_at").alias("s")).collect()
    assert len(rows) == N
    for weekend, weights in ((False, WEEKDAY), (True, WEEKEND)):
        assert_shares([r["local_hour"] for r in rows if (r["local_date"].weekday() >= 5) == weekend], dict(enumerate(weights)))
    moved = 0
    for r in rows:
        local = np.datetime64(r["s"], "s").item().replace(tzinfo=timezone.utc).astimezone(ZoneInfo(zones[r["country"], r["state"]]))
        moved += local.hour != r["local_hour"]
        # Only an hour that the clock skips moves, by one.
        skipped = (local - timedelta(hours=1)).utcoffset() != local.utcoffset()
        assert local.date() == r["local_date"] and (local.hour == r["local_hour"] or skipped and local.hour == r["local_hour"] + 1)
    assert moved > 0


def test_locations_follow_weights_inside_their_boxes(spark, sf001):
    cities = spark.read.parquet(os.path.join(sf001, "cities.parquet"))
    rows = visitors.draw_locations(spark.range(N).withColumnRenamed("id", "visitor_id"), cities).collect()
    assert len({r["visitor_id"] for r in rows}) == len(rows) == N
    assert_shares([r["country"] for r in rows], {"UK": 0.167362924, "USA": 1 - 0.167362924})
    areas, weights = {}, {"UK": Counter(), "USA": Counter()}
    for c in cities.collect():
        if c["areas"]:
            weights[c["country"]][c["city"], c["state"]] += c["weight"]
        for a in c["areas"]:
            areas.setdefault((c["city"], c["state"], c["country"], a["zip"]), []).append((a, 1 if len(c["areas"]) == 1 else 4))
    for country, table in weights.items():
        assert_shares([(r["city"], r["state"]) for r in rows if r["country"] == country], table)
    for r in rows:
        box = [(a, km / 111.1 + 1e-9) for a, km in areas[r["city"], r["state"], r["country"], r["zip"]]]
        assert any(abs(r["latitude"] - a["lat"]) <= d and abs(r["longitude"] - a["lon"]) <= d and (
            r["ip_address"] in a["ip_addresses"] or not a["ip_addresses"] and r["ip_address"] is None
            or r["ip_address"].rsplit(".", 1)[0] + ".0" in a["ip_addresses"]) for a, d in box)
        assert r["ip_address"] is None or not r["ip_address"].endswith(".0")


def test_identities_follow_name_lists_and_patterns(spark, sf001):
    names = jobs.load_name_lists(spark, sf001)
    weights = {"male": Counter(), "female": Counter(), "last": Counter()}
    for r in names.collect():
        weights[r["list"]][r["name"].lower()] += r["weight"]
    users = spark.range(N).selectExpr("id", "get(array('F', 'M', null), cast(id % 3 as int)) as gender")
    rows = visitors.draw_identities(users, names).join(users, "id").collect()
    assert len(rows) == N and all(n[0].isupper() and n[1:] == n[1:].lower() for r in rows for n in (r["first_name"], r["last_name"]))
    for gender, names_ in (("F", "female"), ("M", "male")):
        assert_long_list([r["first_name"].lower() for r in rows if r["gender"] == gender], weights[names_])
    assert_long_list([r["last_name"].lower() for r in rows], weights["last"])
    patterns = []
    for r in rows:
        first, last, local = r["first_name"].lower(), r["last_name"].lower(), r["email"].split("@")[0]
        patterns.append({first + last: "joined", f"{first}.{last}": "dotted", first[0] + last: "initial"}[local])
    assert_shares(patterns, {"joined": 63, "dotted": 7, "initial": 30})
    assert_shares([r["email"].split("@")[1] for r in rows], {"gmail.com": 64, "yahoo.com": 32, "aol.com": 7, "hotmail.com": 3})


def test_next_visits_follow_the_law_of_each_outcome(spark):
    rng = np.random.default_rng(1)
    u = rng.random(400_000)
    laws = {"cancelled_in_session": (np.floor(rng.gamma(2, 45, 400_000)), 0.6), "cancels_later": (np.trunc(5 - 5 * np.sqrt(u)) + 1, 0.3),
            "returns_items": (np.trunc(15 - 15 * np.sqrt(u)) + 11, 0.8), "kept_order": (np.floor(rng.gamma(2, 10, 400_000)), 0.2),
            "no_order": (np.floor(rng.gamma(4, 6, 400_000)), 0.6)}
    kinds = ", ".join(f"({i}, {o!r})" for i, o in enumerate(laws))
    made = spark.sql(f"select cast(id as string) as session_id, id as visitor_id, outcome, 0.25D as churn, timestamp'2023-05-01 10:00:00' as ended_at "
                     f"from range({5 * N}) join values {kinds} as t(i, outcome) on id % 5 = i")
    rows = sessions.next_visits(made, "2030-01-01").toPandas()
    for outcome, (gaps, logout) in laws.items():
        some = rows[rows["outcome"] == outcome]
        assert_shares([True] * len(some) + [False] * (N - len(some)), {True: 0.75, False: 0.25})
        assert_shares(some["logged_out"].tolist(), {True: logout, False: 1 - logout})
        assert abs(some["gap_days"].mean() - gaps.mean()) < 4 * gaps.std() * (1 / len(some) + 1 / len(gaps)) ** 0.5
        assert some["gap_days"].min() >= gaps.min() and set(some["next_kind"]) == {rules.NEXT_KIND.get(outcome, "Standard")}
    early = sessions.next_visits(made, "2023-05-10")
    assert early.count() == (rows["gap_days"] <= 9).sum()


def test_sold_units_wait_before_their_sale(spark, sf001):
    products = jobs.products(spark, sf001)
    some = products.select("id").first()[0]
    lines = spark.range(N).selectExpr("id as line_id", f"if(id % 100 = 0, -1L, {some}L) as product_id", "timestamp'2024-06-01 23:00:00' as created_at")
    lags = orders.sold_inventory(lines, products).selectExpr("datediff(sold_at, created_on) as d").toPandas()["d"]
    want = np.floor(np.random.default_rng(2).gamma(4, 7, 400_000))
    assert len(lags) == N * 99 // 100 and lags.min() >= 0
    assert abs(lags.mean() - want.mean()) < 4 * want.std() * (1 / len(lags) + 1 / len(want)) ** 0.5


def test_order_items_and_inventory_agree(spark, sf001):
    """Ids are gap-free, every sold unit belongs to one order item, and received units follow their receipts."""
    items, units = jobs.publish_order_items(spark, sf001), jobs.publish_inventory_items(spark, sf001)
    n, low, high, distinct = units.agg(F.count("*"), F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert (low, high, distinct) == (1, n, n)
    sold = units.where("sold_at is not null").select("id", "line_id")
    linked = items.where("inventory_item_id is not null").select(F.col("inventory_item_id").alias("id"), F.col("id").alias("line_id"))
    assert sold.exceptAll(linked).isEmpty() and linked.exceptAll(sold).isEmpty() and not sold.isEmpty()
    assert units.where("sold_at is not null and created_at > to_date(sold_at)").isEmpty()
    received = units.where("sold_at is null").groupBy("receipt_id").count()
    receipts = orders.distinct_receipts(spark.read.parquet(os.path.join(sf001, "stock_receipts.parquet"))).where("units > 0").join(
        jobs.products(spark, sf001).select(F.col("id").alias("product_id")), "product_id").selectExpr("receipt_id", "cast(units as long)")
    assert received.exceptAll(receipts).isEmpty() and receipts.exceptAll(received).isEmpty()

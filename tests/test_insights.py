"""Related products, abandoned carts, order prediction and demand calibration against plain replays and known answers."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopforge.operators import timeseries
from shopforge.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_cart_left_after_a_checkout_is_recovered(spark):
    """Made-up visits: a left cart, then purchases of another product and of this one."""
    def visit(session, hour, *pages):
        return [(hour * 100 + i, session, 1, datetime(2024, 1, 1, hour, i), t, u, None, "Email") for i, (t, u) in enumerate(pages)]

    def buy(p):
        return (("Product", f"/product/{p}"), ("Cart", "/cart"))
    rows = (visit("a", 1, *buy(7), ("Purchase", "/purchase"), *buy(8), *buy(8)) + visit("b", 2, *buy(7), ("Purchase", "/purchase"))
            + visit("d", 4, *buy(8), ("Purchase", "/purchase")))
    clean = spark.createDataFrame(rows, "event_id long, session_id string, visitor_id long, created_at timestamp, event_type string, "
                                        "uri string, user_id long, traffic_source string")
    from shopforge.operators import events, sessions
    cart, = events.abandoned_carts(clean, sessions.session_summary(clean), spark.createDataFrame([(8, 2.5)], "id long, retail_price double")).collect()
    assert (cart.session_id, cart.product_ids, cart.units, cart.value, cart.recovered_event_id) == ("a", [8, 8], 2, 5.0, 402)


def test_order_scores_rank_and_are_calibrated(spark, data_dir):
    rows = jobs.predict_orders(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    true, rank = rows.ordered.to_numpy(), rows.score.rank().to_numpy()
    n = true.sum()
    assert n >= 100 and (rank[true].sum() - n * (n + 1) / 2) / n / (~true).sum() >= 0.9
    assert rows.score.between(0, 1).all() and abs(rows.score.mean() / true.mean() - 1) < 0.3


def test_later_events_change_no_score(spark, data_dir):
    from shopforge.operators import sessions
    clean = jobs.clean(spark, os.path.join(data_dir, "sf0.001"))
    cut = F.lit("2025-10-01").cast("timestamp")
    past = clean.where(F.col("created_at") < cut)
    bought = clean.withColumn("event_type", F.when(F.col("created_at") < cut, F.col("event_type")).otherwise("Purchase"))
    scores = [{r[0]: r[1] for r in sessions.predict_orders(df, "2025-10-01").collect()} for df in (clean, past, bought)]
    assert scores[0] == scores[1] == scores[2] and len(scores[0]) == past.select("visitor_id").distinct().count()
    assert {r.score for r in sessions.predict_orders(past.limit(1), "2025-10-01").collect()} != {None}


def test_known_demand_is_recovered(spark):
    """Counts drawn around a known curve, with a month and a weekday that have no visits."""
    month, weekday = np.array([0.8, 1.1, 1, 1, 0, 1.2, 0.9, 1, 1.3, 1, 1.2, 1.5]), np.array([1.4, 1.2, 1.1, 1, 1.3, 1, 0])
    month, weekday = month / month.mean(), weekday / weekday.mean()
    rng, rows, day = np.random.default_rng(4), [], date(2022, 1, 1)
    while day <= date(2024, 6, 15):
        size = ((day.replace(day=28) + timedelta(4)).replace(day=1) - timedelta(1)).day
        m = (day.year - 2022) * 12 + day.month - 1
        holiday = {date(2022, 11, 25): 1.15, date(2022, 11, 28): 1.16, date(2023, 11, 24): 1.15, date(2023, 11, 27): 1.16}.get(day, 1)
        rows.append((day, int(rng.poisson(40_000 * 1.5 ** (m / 12) * month[day.month - 1] / size * weekday[day.weekday()] * holiday))))
        day += timedelta(1)
    visitors = spark.createDataFrame(rows, "day date, n int").selectExpr(
        "explode(sequence(0, n)) as i", "day", "n").where("i < n").selectExpr(
        "'UK' as country", "cast(day as timestamp) as first_seen", "xxhash64(day, i) as visitor_id")
    got = {(r.rule, r.level): r.value for r in timeseries.calibrate_demand(visitors, "2022-01-01", "2024-06-15").collect()}
    want = {("base", 0): 40_000, ("growth", 0): 1.5, **{("month", i + 1): v for i, v in enumerate(month)},
            **{("weekday", i + 1): v for i, v in enumerate(weekday)}}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=0.01) for k in want)


def test_fitted_totals_agree_with_observed_ones(spark, data_dir):
    """At the most likely factors, each calendar month and each weekday expects as many visits as it had."""
    root = os.path.join(data_dir, "sf0.1")
    value = defaultdict(dict)
    for r in jobs.calibrate_demand_rules(spark, root).collect():
        value[r.country][r.rule, r.level] = r.value
    seen, expected = Counter(), Counter()
    for r in jobs.visitor_rows(spark, root).where("country is not null").groupBy("country", F.to_date("first_seen").alias("day")).count().collect():
        seen[r.country, "month", r.day.month] += r["count"]
        seen[r.country, "weekday", r.day.isoweekday()] += r["count"]
    holidays = {date(y, 11, 1) + timedelta((3 - date(y, 11, 1).weekday()) % 7 + d): f for y in range(2022, 2026) for d, f in ((22, 1.15), (25, 1.16))}
    for country, v in value.items():
        for d in (date(2022, 1, 1) + timedelta(i) for i in range(1461)):
            size = ((d.replace(day=28) + timedelta(4)).replace(day=1) - timedelta(1)).day
            e = v["base", 0] * v["growth", 0] ** ((d.year - 2022) + (d.month - 1) / 12) * v["month", d.month] / size * v["weekday", d.isoweekday()]
            for key in (("month", d.month), ("weekday", d.isoweekday())):
                expected[country, *key] += e * holidays.get(d, 1)
    assert len(seen) == 38 and all(expected[k] == pytest.approx(seen[k], rel=1e-6) for k in seen)

"""Customer scores, crawler flags and order reconciliation against plain replays."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date

import pytest

from shopforge.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_customer_value(spark, root):
    as_of, orders = date(2025, 6, 30), defaultdict(lambda: defaultdict(list))
    for r in jobs.lines(spark, root).collect():
        if r.created_at and r.created_at.date() <= as_of:
            orders[r.user_id][r.order_id].append(r)
    facts = {}
    for user, by_order in orders.items():
        days = sorted(min(r.created_at for r in rows).date() for rows in by_order.values())
        rows = [r for found in by_order.values() for r in found]
        facts[user] = (len(days), len(rows), round(sum(r.sale_price or 0 for r in rows), 2), days[0], days[-1],
                       (days[1] - days[0]).days if len(days) > 1 else None)

    def score(i, user):
        return 1 + 5 * sum(f[i] < facts[user][i] for f in facts.values()) // len(facts)

    got = {r.user_id: tuple(r)[1:] for r in jobs.customer_value(spark, root, str(as_of)).collect()}
    assert got == {u: (*f, score(4, u), score(0, u), score(2, u)) for u, f in facts.items()}
    assert len({g[6:] for g in got.values()}) > 10


def test_flag_crawlers(spark, root):
    sessions, want = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for r in jobs.clean(spark, root).collect():
        sessions[r.session_id].append((r.created_at, r.event_id, r.visitor_id))
    for rows in sessions.values():
        rows.sort()
        gaps = [(b[0] - a[0]).total_seconds() for a, b in zip(rows, rows[1:])]
        for i, n in enumerate((1, len(rows), len(gaps), sum(g < 15 for g in gaps))):
            want[rows[0][2]][i] += n
    got = {r.visitor_id: list(r)[1:] for r in jobs.flag_crawlers(spark, root).collect()}
    assert got == {v: [*w, 2 * w[3] > w[2]] for v, w in want.items()}
    assert any(w[-1] for w in got.values())


def test_reconcile_orders(spark, root):
    orders, purchases, want = defaultdict(list), defaultdict(list), Counter()
    known = {r.session_id for r in jobs.clean(spark, root).select("session_id").distinct().collect()}
    for r in jobs.lines(spark, root).collect():
        orders[r.order_id].append(r)
    for r in jobs.cart_contents(spark, root).where("checkout_type = 'Purchase'").orderBy("event_id").collect():
        purchases[r.session_id, r.created_at].append(r)
    for order in sorted(orders):
        rows = orders[order]
        first = min(rows, key=lambda r: r.line_id)
        place = first.session_id, first.created_at
        match = purchases[place].pop(0) if first.session_id and purchases[place] else None
        if match:
            status = "same" if sorted(r.product_id for r in rows) == sorted(match.product_ids) else "different"
        else:
            status = "phone" if first.session_id is None else "event_lost" if first.session_id in known else "session_lost"
        want[order, match and match.event_id, *place, status, len(rows), match.units if match else 0, round(sum(r.sale_price or 0 for r in rows), 6)] += 1
    for place, rest in purchases.items():
        for p in rest:
            want[None, p.event_id, *place, "no_order", 0, p.units, 0.0] += 1
    got = Counter((*tuple(r)[:7], round(r.revenue, 6)) for r in jobs.reconcile_orders(spark, root).collect())
    assert got == want and len({k[4] for k in want}) >= 4


def test_profile_shares(spark, root):
    """Counted by hand; shares of a rule add up to 1."""
    seen, bands = Counter(), [(12, 13), (14, 15), (16, 17), (18, 35), (36, 40), (41, 45), (46, 50), (51, 55), (56, 60), (61, 65), (66, 75),
                              (76, 90), (91, 102)]
    for r in jobs.visitor_rows(spark, root).collect():
        os_, browser, source = (v and v.strip().lower() for v in (r.os, r.browser, r.traffic_source))
        band = next((f"{lo}-{hi}" for lo, hi in bands if r.age is not None and lo <= r.age <= hi), None)
        seen.update([("os", "all", os_), ("browser", os_, browser), ("gender", os_, r.gender and r.gender.strip().lower()),
                     ("age", "weekend" if r.first_seen and r.first_seen.weekday() > 4 else "weekday", band), ("traffic_source", "all", source)])
    rows = jobs.calibrate_visitor_rules(spark, root).collect()
    assert len(rows) == 3 + 15 + 6 + 26 + 5
    assert all(r.visitors == seen[r.rule, r.given.lower(), r.value.lower()] for r in rows) and sum(r.visitors for r in rows) > 1000
    total = Counter()
    for r in rows:
        total[r.rule, r.given] += r.visitors
    for r in rows:
        n = total[r.rule, r.given]
        spread = (n * r.rule_share * (1 - r.rule_share)) ** 0.5
        assert r.share == pytest.approx(r.visitors / n)
        assert r.deviations == (pytest.approx((r.visitors - n * r.rule_share) / spread) if spread else None)


def test_brand_pages_of_unknown_brands_keep_their_category(spark):
    from shopforge.operators import events
    products = spark.createDataFrame([("Men", "Jeans", "Acme")], "department string, category string, brand string")
    clean = spark.createDataFrame([(1, "/department/men/category/jeans/brand/acme"), (2, "/department/men/category/jeans/brand/none")],
                                  "event_id long, uri string")
    got = {r.event_id: (r.page, r.department, r.category, r.brand) for r in events.parse_uris(clean, products).collect()}
    assert got == {1: ("brand", "Men", "Jeans", "Acme"), 2: ("brand", "Men", "Jeans", None)}


def test_home_centers(spark, root):
    """Each line's miles from every center, added up by hand."""
    from math import asin, cos, radians, sin, sqrt

    from shopforge.operators import orders
    home = {r.id: r.distribution_center_id for r in jobs.products(spark, root).collect()}
    centers = {r.id: (r.latitude, r.longitude) for r in spark.read.parquet(os.path.join(root, "centers.parquet")).collect()}
    place = {r.visitor_id: (r.latitude, r.longitude) for r in jobs.visitor_rows(spark, root).collect()}
    buyer = {r.user_id: r.buyer_visitor_id for r in orders.buyers(jobs.clean(spark, root)).collect()}
    total, n = defaultdict(Counter), Counter()
    for r in jobs.lines(spark, root).collect():
        at = place.get(buyer.get(r.user_id), (None, None))
        if r.product_id in home and None not in at:
            n[r.product_id] += 1
            for c, (lat, lon) in centers.items():
                a = sin(radians(lat - at[0]) / 2) ** 2 + cos(radians(lat)) * cos(radians(at[0])) * sin(radians(lon - at[1]) / 2) ** 2
                total[r.product_id][c] += 2 * 3958.761 * asin(sqrt(a))
    got = {r.product_id: tuple(r)[1:] for r in jobs.choose_home_centers(spark, root).collect()}
    assert got == {p: (n[p], home[p], pytest.approx(t[home[p]]), min(c for c in t if t[c] <= min(t.values()) + 0.001), pytest.approx(min(t.values())))
                   for p, t in total.items()}
    assert any(g[1] != g[3] for g in got.values())

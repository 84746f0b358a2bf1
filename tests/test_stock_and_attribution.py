"""Stock matching and revenue attribution against plain replays of their rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from shopforge.operators import orders, stock
from shopforge.plans import jobs
from shopforge.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", [3, 10_000])
def test_sales_take_the_oldest_stock(spark, data_dir, monkeypatch, folder, chunk):
    monkeypatch.setattr(stock, "CHUNK", chunk)
    root = os.path.join(data_dir, folder)
    home = {r["id"]: r["distribution_center_id"] for r in jobs.products(spark, root).collect()}
    queue, sales, want = defaultdict(list), defaultdict(list), {}
    for r in orders.distinct_receipts(tables.read_table(spark, root, "stock_receipts")).collect():
        if r["units"] and r["units"] > 0 and r["received_on"] and home.get(r["product_id"], -1) == r["center_id"]:
            queue[r["product_id"]] += [(r["received_on"], r["receipt_id"])] * r["units"]
    for r in jobs.lines(spark, root).collect():
        if r["product_id"] in home:
            sales[r["product_id"]].append((r["created_at"], r["line_id"]))
    for product, sold in sales.items():
        units, at = sorted(queue[product]), 0
        for created, line in sorted(sold):
            took = at < len(units) and units[at][0] <= created.date()
            want[line] = (units[at][1], (created.date() - units[at][0]).days) if took else (None, None)
            at += took
    got = {r["line_id"]: (r["receipt_id"], r["days_in_stock"]) for r in jobs.match_sales_to_receipts(spark, root).collect()}
    assert got == want and any(w[0] for w in want.values())


def test_revenue_is_credited_to_visits(spark, sf001):
    visits, bought = defaultdict(list), defaultdict(list)
    for r in jobs.summary(spark, sf001).collect():
        visits[r["visitor_id"]].append((r["started_at"], r["session_id"], r["first_source"]))
    buyer = {r["user_id"]: r["buyer_visitor_id"] for r in orders.buyers(jobs.clean(spark, sf001)).collect()}
    for r in jobs.lines(spark, sf001).collect():
        bought[r["order_id"]].append(r)
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for rows in bought.values():
        at, revenue = min(r["created_at"] for r in rows), sum(r["sale_price"] or 0 for r in rows)
        who = buyer.get(min(rows, key=lambda r: r["line_id"])["user_id"])
        sources = [v[2] for v in sorted(visits.get(who, [])) if v[0] <= at] or ["Unknown"]
        for source in set(sources):
            cell = want[at.date().replace(day=1), source]
            cell[0] += 1
            cell[1] += revenue * (source == sources[0])
            cell[2] += revenue * (source == sources[-1])
            cell[3] += revenue * sources.count(source) / len(sources)
    got = {(r["month"], r["traffic_source"]): list(r)[2:] for r in jobs.attribute_revenue(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)

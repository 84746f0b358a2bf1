"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopforge.functions.running import running
from shopforge.operators import customers, events, stock
from shopforge.plans import jobs

JOBS = ["session_summary", "visitor_history", "cart_contents", "draw_products_in_category", "draw_visitor_locations",
        "draw_user_identities", "walk_paths", "key_integrity_report", "inventory_on_hand", "order_status",
        "sessionize_by_gap", "draw_event_categories", "publish_events"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_nested_loop_join_or_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plans {bad}"


def test_session_summary_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.session_summary(spark, sf001))
    assert "ReadSchema" in text or "FileScan" in text
    scan = [line for line in text.splitlines() if "web_events" in line and "FileScan" in line]
    assert scan and all("ip_address" not in line and "browser" not in line for line in scan)


def test_receipt_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.inventory_on_hand(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan" in line and ("stock_receipts" in line
                                                                          or "order_lines" in line)]
    assert len(scans) == 2
    assert all("PushedFilters: [IsNotNull(" in line and "LessThan" in line for line in scans)


def test_ordinary_sessions_are_shuffled_once(spark, sf001):
    text = plan_text(events.with_sequence(jobs.clean(spark, sf001), heavy=[]))
    assert text.count("FileScan") == 1 and text.count("Exchange") == 2  # by event, then by session


@pytest.mark.parametrize("heavy", [[], ["a"], ["a", "b", "none"]])
def test_splitting_only_heavy_groups_changes_nothing(spark, heavy):
    rows = [(g, i, i % 3 if i % 4 else None) for g, n in (("a", 40), ("b", 9), ("c", 1)) for i in range(n)]
    df, v = spark.createDataFrame(rows, "g string, i int, v int"), F.col("v")

    def scan(**more):
        found = running(df, ["g"], ["i"], F.floor(F.col("i") / 5), row_number="n", sums={"s": v}, lasts={"l": v}, lags={"p": v},
                        mins={"m": v}, **more)
        return sorted(map(str, found.select("g", "i", "v", "n", "s", "l", "p", "m").collect()))

    assert scan(heavy=heavy) == scan()


@pytest.mark.parametrize("name", ["cart_contents", "checkout_lines_from_events", "reconcile_orders", "abandoned_carts", "expand_events"])
def test_carts_are_found_once(spark, sf001, name):
    """What is made of carts reads them back instead of scanning the events again."""
    assert not [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if "FileScan" in line and "uri#" in line]


@pytest.mark.parametrize("name", ["events_table", "published_events_conformance"])
def test_published_events_are_cleaned_once(spark, sf001, name):
    df = jobs.events_table(spark, sf001) if name == "events_table" else getattr(jobs, name)(spark, sf001)
    whole = [line for line in plan_text(df).splitlines() if "FileScan" in line and "event_id#" in line and "session_id#" in line]
    assert len(whole) == 1


@pytest.mark.parametrize("name", ["events_table", "published_events_conformance"])
def test_whole_events_are_shuffled_once(spark, sf001, name):
    exchanges = [line for line in plan_text(getattr(jobs, name)(spark, sf001)).splitlines() if "Exchange hashpartitioning(" in line]
    assert [line for line in exchanges if "bucket#" in line and "REPARTITION_BY_COL" in line]
    # Neither a join by event nor one by session moves them again.
    assert not [line for line in exchanges if "(event_id#" in line or "(session_id#" in line]


def test_missed_demand_finds_the_pace_of_sessions_once(spark, sf001, monkeypatch):
    """Views are the only part of it for which the clean events are scanned again."""
    given, missed = [], stock.missed_demand
    monkeypatch.setattr(stock, "missed_demand", lambda views, *more: given.append(views) or missed(views, *more))
    jobs.missed_demand(spark, sf001)
    assert len([line for line in plan_text(given[0]).splitlines() if "FileScan" in line and "created_at#" in line]) == 1


@pytest.fixture(scope="module")
def odd_events(spark):
    """Made-up events at uneven times, some of them without visitor or session, and sessions that visitors share."""
    return spark.range(600).selectExpr(
        "id AS event_id", "nullif(id % 5, 4) AS visitor_id", "nullif(concat('s', (id * id) % 7 + 10 * (id DIV 90)), 's2') AS session_id",
        "timestamp_seconds(1700000000 + 700 * (id DIV 3) + 90000 * (id DIV 50)) AS created_at")


@pytest.mark.parametrize("heavy", [[], ["s0"], ["s1", "s11", "none"]])
def test_pace_is_the_same_with_heavy_sessions(odd_events, heavy):
    found, plain = customers.session_pace(odd_events, heavy=heavy), customers.session_pace(odd_events)
    assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    of_visitors = [customers.flag_crawlers(odd_events, pace=found), customers.flag_crawlers(odd_events)]
    assert len({str(sorted(map(str, df.collect()))) for df in of_visitors}) == 1


@pytest.mark.parametrize("heavy", [[], [1], [0, 3, 99]])
def test_derived_sessions_are_the_same_with_heavy_visitors(odd_events, heavy):
    found, plain = events.sessionize_by_gap(odd_events, heavy=heavy).collect(), events.sessionize_by_gap(odd_events).collect()
    assert sorted(map(str, found)) == sorted(map(str, plain)) and len(found) == 480  # events without visitor have no session
    assert max(r.derived_no for r in found) > 1


def test_derived_sessions_are_found_once(spark, sf001):
    """Comparing them with the tracker's sessions neither cleans the events again nor scans visitors again."""
    text = plan_text(jobs.sessionize_by_gap(spark, sf001))
    assert "web_events" not in text and "Window" not in text

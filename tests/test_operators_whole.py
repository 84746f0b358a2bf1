"""Jobs that must keep every row: walks in passes, sinks on any file system, quarantine, hot keys and first draws."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shopforge.functions.skew import heavy_keys, join_spread
from shopforge.operators import catalog, events, paths, sessions, timeseries
from shopforge.plans import jobs
from shopforge.sources import folders, tables, writers


def test_walks_in_short_passes_equal_walks_in_one(spark, sf001):
    maps = paths.transition_maps(paths.transition_table(spark))
    seeds = jobs.walk_seeds(spark, sf001).where("pmod(hash(key), 10) = 0")
    one, many = (paths.walk_sessions(seeds, maps, max_steps=None, steps_per_pass=n).select("key", "path", "end_login_state", "capped")
                 for n in (64, 3))
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()
    assert many.where("capped").isEmpty() and many.agg(F.max(F.size("path"))).first()[0] > 6


def test_walks_follow_a_callers_weights(spark, sf001):
    base = {"Home": {"Category": 1}, "Category": {"Cart": 1}, "Cart": {"Purchase": 1}, "Purchase": {"End": 1}}
    maps = paths.transition_maps(paths.transition_table(spark, base, {
        "cart": {"full": {}, "empty": {}}, "login_state": {s: {} for s in paths.LOGIN_STATES}}))
    seeds = jobs.walk_seeds(spark, sf001).where("first_action = 'Category'")
    got = {tuple(r[0][1:]) for r in paths.walk_sessions(seeds, maps, max_steps=None).select("path").distinct().collect()}
    assert got == {("Category", "Cart", "Purchase")}


def test_cancel_after_register_on_the_cart_page_is_a_checkout_cancel(spark):
    df = spark.createDataFrame([(["Product", "Cart", "Register", "Cancel"], 1), (["Home", "Return"], 3)], "path array<string>, n int")
    steps = paths.expand_steps(F.col("path"), F.col("n"), F.lit(1))
    rows = df.select(F.transform(steps, lambda e: e["event_type"]).alias("t"),
                     paths.expanded_size(F.col("path"), F.col("n"), F.lit(1)).alias("size")).collect()
    assert rows[0]["t"] == ["Product", "Cart", "Register", "Cart", "Cancel", "History", "Cancel"]
    assert rows[1]["t"] == ["Home", "Return", "Return", "Return"]
    assert all(len(r["t"]) == r["size"] for r in rows)


def test_demand_series_that_starts_later_has_no_days(spark, sf001):
    series = spark.read.parquet(os.path.join(sf001, "demand_series.parquet"))
    got = timeseries.demand_curve(series, "2022-02-28")
    assert got.where("day > date'2022-02-28'").isEmpty()
    late = {r[0] for r in series.where("kind = 'arrivals' and first_day > date'2022-02-28'").select("series").collect()}
    assert late and not late & {r[0] for r in got.select("series").distinct().collect()}


def test_quarantine_keeps_repeated_and_keyless_rows(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "web_events.parquet")).limit(5)
    # Made up for this test: rows that break the contract, one of them twice and one without its key.
    bad = raw.limit(1).withColumn("event_type", F.lit("Unknown"))
    checked = events.conform_events(bad.union(bad).union(bad.withColumn("event_id", F.lit(None).cast("long"))))
    assert checked.where("not ok").count() == 3 and set(raw.columns) < set(checked.columns)


def test_csv_keeps_spaces_and_line_breaks(spark):
    rows = [(1, "  padded  "), (2, 'two\nlines, "quoted"'), (3, None), (4, "")]
    df = spark.createDataFrame(rows, "id int, t string")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    writers.export_csv(df, out)
    assert sorted(tuple(r) for r in writers.read_csv_export(spark, out, df.schema).collect()) == rows


def test_publishing_twice_leaves_one_table(spark, sf001):
    folder = tempfile.mkdtemp(prefix="published-")
    n = [jobs.publish_centers(spark, sf001, folder).count() for _ in range(2)]
    assert n == [10, 10] and folders.read_latest(spark, folder, "distribution_centers").count() == 10


def test_first_category_event_draws_by_gender_whatever_came_before(spark):
    n = 6000
    ev = spark.sql(
        f"select id * 3 + p as event_id, cast(id as string) as session_id, id as visitor_id, "
        f"timestamp_seconds(1700000000 + p) as created_at, get(array('Product', 'Category', 'Brand'), cast(p as int)) as event_type "
        f"from range({n}) lateral view explode(sequence(0, 2)) as p")
    people = spark.range(n).selectExpr("id as visitor_id", "'M' as gender")
    got = paths.draw_event_categories(ev, people)
    wide = {r["session_id"]: r for r in got.join(ev.select("event_id", "event_type"), "event_id").groupBy("session_id")
            .pivot("event_type", ["Product", "Category", "Brand"]).agg(F.first("department")).collect()}
    men = sum(r["Category"] == "Men" for r in wide.values()) / n
    assert abs(men - 0.88) < 4 * (0.88 * 0.12 / n) ** 0.5
    # Independent of the page before: among sessions that opened with Women, the share is the same.
    other = [r["Category"] == "Men" for r in wide.values() if r["Product"] == "Women"]
    assert abs(sum(other) / len(other) - 0.88) < 4 * (0.88 * 0.12 / len(other)) ** 0.5
    assert all(r["Brand"] == r["Category"] for r in wide.values())


def test_products_without_a_center_get_one(spark, sf001):
    feed = spark.read.schema(tables.PRODUCT_FEED_SCHEMA).parquet(os.path.join(sf001, "product_feed.parquet"))
    centers = spark.read.parquet(os.path.join(sf001, "centers.parquet"))
    some = tables.products_for_completion(feed, centers)
    missing = some.where("distribution_center_id is null").select("id")
    assert missing.count() > 0
    done = catalog.complete_catalog(some)
    assert done.count() == some.count() and done.where("distribution_center_id is null or cost is null").isEmpty()
    assert done.join(missing, "id").where("distribution_center_id between 1 and 10").count() == missing.count()


def test_rows_without_key_count_towards_heavy_shares(spark):
    rows = spark.createDataFrame([("a",)] * 3 + [("b",)] * 2 + [(None,)] * 95, "k string")
    assert heavy_keys(rows, "k", 0.02) == ["a"] and heavy_keys(rows.where("k = 'c'"), "k") == []


def test_heavy_keys_are_spread_and_lose_no_row(spark):
    left = spark.range(4000).selectExpr("id", "if(id % 2 = 0, 7, id) as k")
    right = spark.range(3000).selectExpr("id as k", "id * 2 as v")
    heavy = heavy_keys(left, "k")
    assert heavy == [7]
    spread, plain = join_spread(left, right, "k", "id", heavy), left.join(right, "k", "left").select("k", "id", "v")
    assert spread.select("k", "id", "v").exceptAll(plain).isEmpty() and spread.count() == 4000


def test_order_items_have_their_declared_columns(spark, sf001):
    from shopforge.sources.contracts import CONTRACTS
    assert jobs.publish_order_items(spark, sf001).columns == [c[0] for c in CONTRACTS["order_items"]]


def test_sources_of_next_visits(spark, sf001):
    """Cancel visits follow their own weights; all others keep the source of the visitor's first session."""
    got = jobs.next_visit_sources(spark, sf001).cache()
    visits = jobs.next_visits(spark, sf001).select("session_id", "visitor_id", "next_kind")
    assert got.drop("traffic_source").exceptAll(visits).isEmpty() and got.count() == visits.count()
    first = jobs.visitor_history(spark, sf001).select("session_id", F.col("first_traffic_source").alias("first"))
    assert got.where("next_kind <> 'Cancel'").join(first, "session_id").where("not traffic_source <=> first").isEmpty()
    made = spark.range(20_000).selectExpr("cast(id as string) as session_id", "id as visitor_id", "'Cancel' as next_kind",
                                          "'Display' as first_traffic_source")
    drawn = sessions.next_visit_sources(made.drop("first_traffic_source"), made, seed=3)
    counts = {r["traffic_source"]: r["count"] for r in drawn.groupBy("traffic_source").count().collect()}
    assert set(counts) == {"Organic", "Email", "Search"}
    for source, share in (("Organic", 0.1), ("Email", 0.6), ("Search", 0.3)):
        assert abs(counts[source] - 20_000 * share) < 4 * (20_000 * share * (1 - share)) ** 0.5


def test_the_earliest_delivery_gets_the_id_and_its_visitors_place(spark):
    """Made-up deliveries: event 1 came again for another session, event 3 first for another one, and visitor 9 is unknown."""
    rows = [(1, "a", 7, 0, 5), (1, "a", 7, 0, 5), (1, "b", 8, 0, 9), (2, "a", 8, 7200, 7201), (3, "b", 9, 30, 31), (3, "a", 7, 30, 90)]
    made = spark.createDataFrame(rows, "event_id long, session_id string, visitor_id long, sent long, came long").selectExpr(
        "event_id", "session_id", "visitor_id", "timestamp_seconds(sent) AS created_at", "timestamp_seconds(came) AS received_at",
        "'home' AS event_type")
    for heavy in ([], ["a"]):
        raw = made.withColumn("bucket", events.session_bucket(heavy))
        ids = events.dense_event_ids(events.clean_events(raw), ("bucket",))
        places = raw.select("bucket", "visitor_id").distinct().where("visitor_id < 9").selectExpr(
            "*", "named_struct('city', concat('city ', visitor_id)) AS place")
        found = events.located_events(events.typed_events(raw, raw.columns), ids, places)
        got = events.with_sequence(found, heavy=heavy, dealt="bucket").select(
            "event_id", "id", "session_id", "sequence_number", "place.city", "event_type")
        assert sorted(map(tuple, got.collect())) == [
            (1, 1, "a", 1, "city 7", "Home"), (2, 3, "a", 2, "city 8", "Home"), (3, 2, "b", 1, None, "Home")]

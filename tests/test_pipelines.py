"""Sinks, streams, walks and chains: round trips, restarts and invariants on the test tables."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.operators import paths
from shopforge.plans import jobs
from shopforge.sources import writers


def test_export_csv_round_trip(spark, sf001):
    back = jobs.export_tables_csv(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "order_lines.parquet")).withColumn(
        "created_at", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"))
    assert back.count() == raw.count()
    assert back.exceptAll(raw.select(*back.columns)).count() == 0


def test_clustered_web_events_keep_sessions_in_one_file(spark, sf001):
    layout = {r["table_name"]: r for r in jobs.write_clustered_tables(spark, sf001).collect()}
    assert layout["centers"]["files"] == 1 and layout["centers"]["row_count"] == 10
    raw = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    assert layout["web_events"]["row_count"] == raw.count()


def test_write_clustered_files_hold_whole_sorted_sessions(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="clustered-"), "web_events")
    raw = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    writers.write_clustered(raw, out, "session_id", ["created_at", "event_id"])
    back = spark.read.parquet(out).withColumn("_file", F.input_file_name())
    split = back.groupBy("session_id").agg(F.count_distinct("_file").alias("n")).filter("n > 1").count()
    assert split == 0 and back.drop("_file").exceptAll(raw).count() == 0
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            t = pq.read_table(os.path.join(out, name), columns=["created_at", "event_id"]).to_pylist()
            keys = [(r["created_at"], r["event_id"]) for r in t]
            assert keys == sorted(keys)


def test_walks_use_only_permitted_edges(spark, sf001):
    rows = jobs.walk_paths(spark, sf001, max_steps=64).select("landing", "first_action", "path").collect()
    allowed = {(f, t) for f, row in rules.BASE_TRANSITIONS.items() for t, x in row.items() if x > 0}
    firsts = {(landing, f) for landing, table in rules.FIRST_ACTION_WEIGHTS.items() for f, x in table if x > 0}
    for r in rows:
        p = r["path"]
        assert p[0] == r["landing"]
        if r["first_action"] != "End":
            assert (p[0], p[1]) in firsts
        # After Login or Register the walk resumes from the page before it.
        current = p[1] if len(p) > 1 else None
        for b in p[2:]:
            assert (current, b) in allowed, (p, current, b)
            if b not in ("Login", "Register"):
                current = b


def test_expand_steps_replays_and_triples(spark):
    df = spark.createDataFrame([(["Product", "Cart", "Register", "Purchase"],), (["Product", "Cart", "Cancel"],)],
                               "path array<string>")
    out = df.select(F.transform(paths.expand_steps(F.col("path"), F.lit(1), F.lit(1)),
                                lambda e: e["event_type"]).alias("t")).collect()
    assert out[0]["t"] == ["Product", "Cart", "Register", "Cart", "Purchase"]
    assert out[1]["t"] == ["Product", "Cart", "Cancel", "History", "Cancel"]


def test_visit_chains_are_ordered_and_end(spark, sf001):
    c = jobs.visit_chains(spark, sf001)
    v = spark.read.parquet(os.path.join(sf001, "visitors.parquet")).select("visitor_id").distinct()
    assert c.filter("session_no = 1").count() == v.count()
    bad = (c.alias("a").join(c.alias("b"), (F.col("a.visitor_id") == F.col("b.visitor_id"))
                             & (F.col("b.session_no") == F.col("a.session_no") + 1))
           .filter(F.col("b.start_at") < F.col("a.ended_at")).count())
    assert bad == 0
    assert c.filter(F.col("day") > F.lit("2025-12-31").cast("date")).count() == 0


def _split_events(src: str, parts: int) -> str:
    """Copies web_events as several files, so that a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="events-stream-")
    table = pq.read_table(src).sort_by("received_at")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    return out


def test_upsert_users_matches_publish_users(spark, sf001):
    got = jobs.upsert_users_incremental(spark, sf001)
    want = jobs.publish_users(spark, sf001).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_product_csv_round_trip(spark, sf001):
    from shopforge.sources import tables
    feed = spark.read.parquet(os.path.join(sf001, "product_feed.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="feed-csv-"), "feed")
    writers.export_csv(feed, out)
    back = tables.read_product_csv(spark, out)
    # Reading trims fields, as the feed reader promises; compare with the trimmed feed.
    trimmed = feed.select(*[F.trim(c).alias(c) if t == "string" else F.col(c) for c, t in feed.dtypes])
    assert back.count() == feed.count()
    assert back.exceptAll(trimmed.select(*back.columns)).count() == 0


def test_cities_json_round_trip(spark, sf001):
    from shopforge.sources import tables
    import json
    cities = spark.read.parquet(os.path.join(sf001, "cities.parquet"))
    out = tempfile.mkdtemp(prefix="cities-json-")
    records = pq.read_table(os.path.join(sf001, "cities.parquet")).to_pylist()
    # Two files, each one JSON array of city records.
    for i, part in enumerate([records[: len(records) // 2], records[len(records) // 2:]]):
        with open(os.path.join(out, f"cities-{i}.json"), "w", encoding="utf-8") as f:
            json.dump(part, f)
    back = tables.read_cities_json(spark, out)
    assert tables.load_locations(back).exceptAll(tables.load_locations(cities)).count() == 0
    assert back.count() == cities.count()

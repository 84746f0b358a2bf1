"""Synthetic sessions against the observed habits that they are drawn from."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopforge.operators import clickstream
from shopforge.plans import jobs


@pytest.fixture(scope="module")
def observed(spark, data_dir):
    """Each clean session's events in order, as (created_at, event_id, page, source)."""
    found = defaultdict(list)
    for r in jobs.clean(spark, os.path.join(data_dir, "sf0.01")).collect():
        found[r["session_id"]].append((r["created_at"], r["event_id"], r["event_type"], r["traffic_source"]))
    return [sorted(events) for events in found.values()]


def habits(sessions) -> dict[str, Counter]:
    """Counts of what is drawn; keys start with what it is drawn from. Takes (source, start in UTC, pages)."""
    out = defaultdict(Counter)
    for source, start, pages in sessions:
        out["source", ][source] += 1
        out["first", source][pages[0]] += 1
        out["day", ][start.date()] += 1
        out["hour", start.weekday() > 4][start.hour] += 1
        for page, then in zip(pages, [*pages[1:], "End"]):
            out["next", source, page][then] += 1
    return out


def utc(column: str) -> F.Column:
    return F.to_timestamp_ntz(F.date_format(column, "yyyy-MM-dd HH:mm:ss"), F.lit("yyyy-MM-dd HH:mm:ss")).alias(column)


def test_shares_follow_the_observed_ones(spark, data_dir, observed):
    made = defaultdict(list)
    rows = jobs.synthesize_clickstream(spark, os.path.join(data_dir, "sf0.01")).select(
        "session_no", "step", "traffic_source", "event_type", utc("started_at"), utc("created_at")).collect()
    for r in rows:
        made[r["session_no"]].append(r)
    assert sorted(made) == list(range(1, len(observed) + 1))
    for events in made.values():
        events.sort(key=lambda r: r["step"])
        assert [r["step"] for r in events] == list(range(1, len(events) + 1))
        assert len({(r["started_at"], r["traffic_source"]) for r in events}) == 1
        times = [events[0]["started_at"], *(r["created_at"] for r in events)]
        assert all(15 <= (b - a).total_seconds() <= 74 for a, b in zip(times, times[1:]))
    starts = {r["session_id"]: r["at"] for r in jobs.clean(spark, os.path.join(data_dir, "sf0.01")).groupBy("session_id").agg(
        F.min("created_at").alias("at")).select("session_id", utc("at")).collect()}
    assert len(starts) == len(observed)
    shift = min(starts.values()) - min(e[0][0] for e in observed)  # collected times are in the zone of this machine
    want = habits((e[0][3], e[0][0] + shift, [p for _, _, p, _ in e]) for e in observed)
    got = habits((e[0]["traffic_source"], e[0]["started_at"], [r["event_type"] for r in e]) for e in made.values())
    compared = 0
    for given, counts in got.items():
        assert set(counts) <= set(want[given])
        for value, weight in want[given].items():
            share, n = weight / want[given].total(), counts.total()
            if n * share >= 25:
                compared += 1
                assert abs(counts[value] - n * share) <= 5 * (n * share * (1 - share)) ** 0.5, (given, value)
    assert compared > 50


def tables(spark, next_pages):
    rows = {"sources": [("Email", 3.0), ("Search", 0.0)], "first_pages": [("Email", "Home", 1.0), ("Email", "Cart", 0.0)],
            "next_pages": next_pages, "days": [("2024-02-29", 1.0)], "hours": [(False, 23, 0.5), (True, 1, 1.0)]}
    kinds = {"weekend": "boolean", "hour": "int"}
    made = {name: spark.createDataFrame(rows[name], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns) + ", weight double")
            for name, columns in clickstream.WEIGHTS.items()}
    return made | {"days": made["days"].withColumn("day", F.to_date("day"))}


def test_own_weights(spark):
    """Long sessions end, what has no weight never happens, and more sessions don't change the first block."""
    weights = tables(spark, [("Email", "Home", "Home", 99.0), ("Email", "Home", "End", 1.0), ("Email", "Home", "Cart", 0.0)])
    few = clickstream.synthesize(spark, 4096, weights, seed=1)
    many = clickstream.synthesize(spark, 9000, weights, seed=1)
    assert many.where("session_no <= 4096").exceptAll(few).isEmpty() and few.exceptAll(many).isEmpty()
    found = many.agg(F.count_distinct("session_no"), F.max("step"), F.count_distinct("event_type", "traffic_source"),
                     F.min(F.hour("started_at")), F.count("*")).first()
    assert found[0] == 9000 and found[1] > 500 and found[2] == 1 and found[3] == 23 and 95 < found[4] / 9000 < 105
    assert not clickstream.synthesize(spark, 4096, weights, seed=2).exceptAll(few).isEmpty()
    assert clickstream.synthesize(spark, 0, weights, seed=1).isEmpty()


def test_endless_sessions_are_refused(spark):
    with pytest.raises(ValueError, match="never end"):
        clickstream.synthesize(spark, 1, tables(spark, [("Email", "Home", "Cart", 1.0), ("Email", "Cart", "Home", 1.0),
                                                        ("Email", "Brand", "End", 1.0)]), seed=1)

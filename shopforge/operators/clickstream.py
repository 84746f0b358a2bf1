"""Synthetic sessions that browse like the observed ones but belong to nobody.

Browsing habits are five small tables of weights, whose size depends on the traffic sources, pages and days there are,
not on the number of events. Sessions are drawn from them in blocks of numbered sessions, each with random numbers of
its own, so a lost task draws the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge.operators.events import transition_pairs

END = "End"
#: Sessions that share random numbers, and most such blocks in a task.
BLOCK_SESSIONS, BLOCKS_PER_TASK = 4096, 64
#: What each table of weights draws from, given the columns before it.
WEIGHTS = {
    "sources": ["traffic_source"],
    "first_pages": ["traffic_source", "page"],
    "next_pages": ["traffic_source", "page", "next_page"],
    "days": ["day"],
    "hours": ["weekend", "hour"],
}
_SECOND, _DAY = 1_000_000, 86_400


def session_starts(clean: DataFrame) -> DataFrame:
    """(session_id, traffic_source, page, started_at): how each session begins."""
    first = F.min_by(F.struct("traffic_source", F.col("event_type").alias("page")), F.struct("created_at", "event_id"))
    return clean.groupBy("session_id").agg(first.alias("first"), F.min("created_at").alias("started_at")).select(
        "session_id", "first.*", "started_at")


def observed_weights(clean: DataFrame, starts: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``WEIGHTS``, each with a ``weight``: how often that was observed. Days and hours are in UTC."""
    # A session has few distinct moves, so a very long one is small before it meets its traffic source.
    moves = transition_pairs(clean).groupBy("session_id", F.col("event_type").alias("page"),
                                            F.coalesce("next_type", F.lit(END)).alias("next_page")).agg(F.count("*").alias("n"))
    seconds = F.unix_seconds("started_at")
    day = F.date_from_unix_date(F.floor(seconds / _DAY).cast("int"))
    begun = starts.select("traffic_source", "page", day.alias("day"), F.weekday(day).isin(5, 6).alias("weekend"),
                          F.floor(F.pmod(seconds, F.lit(_DAY)) / 3600).cast("int").alias("hour"))
    found = {name: begun.groupBy(*WEIGHTS[name]).agg(F.count("*").alias("weight"))
             for name in ("sources", "first_pages", "days", "hours")}
    sourced = moves.join(starts.select("session_id", "traffic_source"), "session_id")
    return found | {"next_pages": sourced.groupBy(*WEIGHTS["next_pages"]).agg(F.sum("n").alias("weight"))}


class Choice:
    """Draws values by weight, given a number that says which of the rows apply."""

    def __init__(self, rows: list[tuple[int, int, float]]):
        """Of (given, value, weight), with weights above 0."""
        given, values, weights = (np.array(c) for c in zip(*sorted(rows)))
        self.values, self.ends = values, np.cumsum(weights, dtype=float)
        places = np.searchsorted(given, np.arange(given[-1] + 2))
        self.edges = np.concatenate(([0.0], self.ends))[places]

    def draw(self, rng: np.random.Generator, given: np.ndarray) -> np.ndarray:
        low, high = self.edges[given], self.edges[given + 1]
        at = np.minimum(low + rng.random(len(given)) * (high - low), np.nextafter(high, 0))
        return self.values[np.searchsorted(self.ends, at, side="right")]


def _check(tables: dict[str, list[tuple]]) -> None:
    """Raises ValueError if a session could get to where nothing can be drawn, or could never end."""
    ending, more = {(s, END) for s, _, _, _ in tables["next_pages"]}, True
    while more:
        more = {(s, page) for s, page, then, _ in tables["next_pages"] if (s, then) in ending} - ending
        ending |= more
    sources = {s for s, _ in tables["sources"]}
    reached = {(s, page) for s, page, _ in tables["first_pages"] if s in sources}
    more = reached
    while more:
        more = {(s, then) for s, page, then, _ in tables["next_pages"] if (s, page) in more and then != END} - reached
        reached |= more
    if stuck := reached - ending:
        raise ValueError(f"sessions never end after these pages: {sorted(stuck, key=str)}")
    if lost := sources - {s for s, _ in reached}:
        raise ValueError(f"no first page for these traffic sources: {sorted(lost, key=str)}")
    weekends = {day.weekday() >= 5 for day, _ in tables["days"]}
    if not weekends or weekends - {weekend for weekend, _, _ in tables["hours"]}:
        raise ValueError("no day, or no hour for some days")


def synthesize(spark: SparkSession, sessions: int, weights: dict[str, DataFrame], seed: int) -> DataFrame:
    """(session_no, step, traffic_source, event_type, started_at, created_at): the events of ``sessions`` new sessions.

    ``weights`` has every table of ``WEIGHTS``; rows without a weight above 0 never happen. Each session draws its
    source, start and first page, then goes on from page to page until End, 15 to 74 seconds before each event. The
    same seed (0 or more) gives the same rows. Raises ValueError if the weights let a session go on for ever.
    """
    schema = "session_no long, step int, traffic_source string, event_type string, started_at timestamp, created_at timestamp"
    if not sessions:
        return spark.createDataFrame([], schema)
    tables = {name: [tuple(r) for r in weights[name].where("weight > 0").select(*columns, "weight").collect()]
              for name, columns in WEIGHTS.items()}
    _check(tables)
    sources = sorted({s for s, _ in tables["sources"]}, key=str)
    pages = [*sorted({p for _, p, _ in tables["first_pages"]} | {p for _, *ps, _ in tables["next_pages"] for p in ps} - {END}), END]
    source_no, page_no, end = {s: i for i, s in enumerate(sources)}, {p: i for i, p in enumerate(pages)}, len(pages) - 1
    source = Choice([(0, source_no[s], w) for s, w in tables["sources"]])
    first = Choice([(source_no[s], page_no[p], w) for s, p, w in tables["first_pages"] if s in source_no])
    then = Choice([(source_no[s] * end + page_no[p], page_no[q], w) for s, p, q, w in tables["next_pages"] if s in source_no])
    day = Choice([(0, int(np.datetime64(d, "D").astype(int)), w) for d, w in tables["days"]])
    hour = Choice([(int(weekend), h, w) for weekend, h, w in tables["hours"]])

    def walk(block: int) -> Iterator[pa.RecordBatch]:
        """One batch for each step of a block's open sessions."""
        rng = np.random.default_rng([seed, block])
        no = np.arange(block * BLOCK_SESSIONS, min((block + 1) * BLOCK_SESSIONS, sessions)) + 1
        same = np.zeros(len(no), dtype=int)
        came, on = source.draw(rng, same), day.draw(rng, same)
        at_hour = hour.draw(rng, ((on + 3) % 7 >= 5).astype(int))  # day 0 was a Thursday
        start = (on * _DAY + at_hour * 3600 + rng.integers(3600, size=len(no))) * _SECOND
        page, at, step = first.draw(rng, came), start, 0
        while len(no):
            at, step = at + rng.integers(15, 75, size=len(no)) * _SECOND, step + 1
            times = (pa.array(t, pa.timestamp("us", tz="UTC")) for t in (start, at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(no), pa.array(np.full(len(no), step, dtype=np.int32)), pa.array(sources, pa.string()).take(pa.array(came)),
                 pa.array(pages).take(pa.array(page)), *times],
                ["session_no", "step", "traffic_source", "event_type", "started_at", "created_at"])
            page = then.draw(rng, came * end + page)
            no, came, start, at, page = (x[page != end] for x in (no, came, start, at, page))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("id").to_pylist():
                yield from walk(block)

    blocks = -(-sessions // BLOCK_SESSIONS)
    tasks = max(-(-blocks // BLOCKS_PER_TASK), min(blocks, spark.sparkContext.defaultParallelism))
    return spark.range(0, blocks, 1, tasks).mapInArrow(run, schema)

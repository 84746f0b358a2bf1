"""Mixing documents to target shares of tokens by iterative proportional fitting.

Tokens are summed by source, language and topic. The chances of these cells are then scaled to the target
shares of one dimension after the other until all of them hold, and documents are drawn with their cell's chance.
No chance exceeds 1, which each step takes into account.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from shopforge.session import materialize

DIMENSIONS = ("source", "lang", "topic")
#: A document's topic is the first of these whose pattern its text has, else ``prose``.
TOPICS = {
    "legal": r"(?i)\b(?:licen[sc]ed?|copyright|warranty)\b",
    "tables": r" \| ",
    "contacts": r"[A-Za-z0-9._-]@[A-Za-z0-9-]+\.[A-Za-z]|\d[\d ()-]{8,}\d",
}
#: Most cells (under 100 bytes each) that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_CELLS = 100_000
#: Cells that one task fits; so few need no shuffle between the steps.
CELLS_PER_TASK = 1_000_000
#: Rounds of fitting between two looks at how far it has come.
ROUNDS_PER_JOB = 4


@F.arrow_udf(StringType())
def topic(text: pa.Array) -> pa.Array:
    """The topic of each text; a null text is prose."""
    has = [pc.fill_null(pc.match_substring_regex(text, pattern), False) for pattern in TOPICS.values()]
    return pc.case_when(pa.StructArray.from_arrays(has, list(TOPICS)), *TOPICS, "prose")


@F.arrow_udf(LongType())
def tokens(text: pa.Array) -> pa.Array:
    """Words of each text, separated by white space; a null text has none."""
    return pc.fill_null(pc.count_substring_regex(text, r"[^\x20\x09-\x0D]+"), 0).cast(pa.int64())


def _cell() -> Column:
    """A document's source and language ('' for null) and topic."""
    def label(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    return F.struct(label("source"), label("lang"), topic("text").alias("topic")).alias("cell")


def _draw() -> Column:
    """A number from 0 to 1 that depends on the id and text only, so repeated rows share it."""
    return (F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)).alias("draw")


def _fill(rows: DataFrame, part: str, goal: str) -> DataFrame:
    """Scales ``ratio`` so that in each part tokens * least(1, ratio) adds up to ``goal``, as far as it can.

    Were the rows above some ratio the ones kept whole, the others would need a certain factor. The largest such
    factor is the one that holds.
    """
    rising = Window.partitionBy(part).orderBy("ratio").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("tokens").over(Window.partitionBy(part)) - F.sum("tokens").over(rising)
    rest = F.sum(F.col("tokens") * F.col("ratio")).over(rising)
    scaled = rows.withColumn("scale", (F.col(goal) - whole) / F.nullif(rest, F.lit(0.0)))
    best = F.greatest(F.max("scale").over(Window.partitionBy(part)), F.lit(0.0))
    return scaled.withColumn("ratio", F.col("ratio") * F.coalesce(best, F.lit(0.0))).drop("scale")


def goals(cells: DataFrame, keep: float, flatten: float, targets: dict[str, dict[str, float]]) -> DataFrame:
    """(dimension, value, tokens, target, goal) for each value: its share of the sample, and the tokens to draw for it.

    A value without enough tokens for its share gives all it has; the others then share the rest.
    """
    found = None
    for d in DIMENSIONS:
        want = F.pow("tokens", F.lit(flatten))
        if d in targets:
            want = F.coalesce(F.create_map(*(F.lit(x) for pair in targets[d].items() for x in pair))[F.col("value")], F.lit(0.0))
        values = cells.groupBy(F.col(d).alias("value")).agg(F.sum("tokens").alias("tokens")).select(
            F.lit(d).alias("dimension"), "value", "tokens", want.cast("double").alias("want"))
        found = values if found is None else found.unionByName(values)
    every = Window.partitionBy("dimension")
    ready = found.withColumns({"ratio": F.coalesce(F.col("want") / F.nullif("tokens", F.lit(0)), F.lit(0.0)),
                               "all": F.sum("tokens").over(every) * keep,
                               "target": F.col("want") / F.nullif(F.sum("want").over(every), F.lit(0.0))})
    return _fill(ready, "dimension", "all").select(
        "dimension", "value", "tokens", "target", (F.col("tokens") * F.least(F.lit(1.0), "ratio")).alias("goal"))


def rake(cells: DataFrame, goals: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (the dimensions, tokens) with the ``probability`` to draw a token, 1 at most, that meets all ``goals``.

    Fitting ends when no value's tokens are off by more than ``tolerance`` of its goal. Goals can contradict each
    other, as when a source is the only one in its language; fitting then ends when a round over all dimensions
    moves under a tenth of ``tolerance`` of all tokens. Cells without tokens get probability 0.
    """
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not total:
        return cells.withColumn("probability", F.lit(0.0))
    parts = 1 + count // CELLS_PER_TASK
    cells = cells.withColumn("ratio", F.when(F.col("tokens") > 0, 1.0).otherwise(0.0))
    for d in DIMENSIONS:
        cells = cells.join(goals.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("goal").alias(f"to_{d}")), d)
    cells, drawn = materialize(cells, "shares"), F.col("tokens") * F.least(F.lit(1.0), "ratio")
    while True:
        cells = cells.coalesce(parts)
        for _ in range(ROUNDS_PER_JOB):
            cells = cells.withColumn("before", drawn)
            for d in DIMENSIONS:
                cells = _fill(cells, d, f"to_{d}")
        off = [F.abs(F.sum(drawn).over(Window.partitionBy(d)) / F.nullif(f"to_{d}", F.lit(0.0)) - 1) for d in DIMENSIONS]
        cells = materialize(cells.withColumn("off", F.greatest(*off)), "raked")
        off, moved = cells.agg(F.max("off"), F.sum(F.abs(drawn - F.col("before")))).first()
        if (off or 0) <= tolerance or moved <= tolerance / 10 * total:
            return cells.select(*DIMENSIONS, "tokens", F.least(F.lit(1.0), "ratio").alias("probability"))
        cells = cells.drop("before", "off")


def shares(raked: DataFrame, goals: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """(dimension, value, tokens, target, share, met): each value's expected share of the sample beside its target.

    ``met`` is false where the corpus has too few tokens of a value, or where targets contradict each other.
    """
    drawn = F.col("tokens") * F.col("probability")
    total = raked.agg(F.sum(drawn)).first()[0]
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)))
    found = raked.select(values.alias("v"), drawn.alias("drawn")).groupBy("v.dimension", "v.value").agg(
        (F.sum("drawn") / F.nullif(F.lit(total), F.lit(0.0))).alias("share"))
    return goals.join(found, ["dimension", "value"]).select(
        "dimension", "value", "tokens", "target", "share",
        F.coalesce(F.abs(F.col("share") - F.col("target")) <= tolerance * F.col("target"), F.lit(False)).alias("met"))


def fit(cells: DataFrame, keep: float = 0.5, flatten: float = 0.7,
        targets: dict[str, dict[str, float]] | None = None) -> tuple[DataFrame, DataFrame]:
    """``rake`` and its ``goals`` for a sample of the share ``keep`` of all tokens.

    ``targets`` has the shares wanted for the values of a dimension (others of it get none), on any scale. In other
    dimensions a value's target is in proportion to its tokens to the power ``flatten``: 1 keeps the corpus as it is,
    0 makes all values equal.
    """
    wanted = materialize(goals(cells, keep, flatten, targets or {}), "goals")
    return rake(cells, wanted), wanted


def _cells(rows: DataFrame) -> DataFrame:
    return materialize(rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens"), "cells")


def _chances(rows: DataFrame, keep: float, flatten: float, targets: dict | None) -> DataFrame:
    """(cell, probability) for the cells of ``rows`` (cell, tokens), marked for broadcast if they are few."""
    found = fit(_cells(rows), keep, flatten, targets)[0].select(F.struct(*DIMENSIONS).alias("cell"), "probability")
    return F.broadcast(found) if found.count() <= MAX_BROADCAST_CELLS else found


def report(docs: DataFrame, keep: float = 0.5, flatten: float = 0.7, targets: dict | None = None) -> DataFrame:
    """``shares`` of the sample that ``mix`` would draw from ``docs``."""
    return shares(*fit(_cells(docs.select(_cell(), tokens("text").alias("tokens"))), keep, flatten, targets))


def mix(docs: DataFrame, keep: float = 0.5, flatten: float = 0.7, targets: dict | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, probability, sampled) for every row of ``docs``.

    Null sources and languages count as a value of their own, named ''; documents without words are in no share
    and are never sampled unless their cell is. Repeated rows are drawn together. Texts are read once. See ``fit`` for
    the options.
    """
    rows = materialize(docs.select("doc_id", _cell(), tokens("text").alias("tokens"), _draw()), "mix-rows")
    return rows.join(_chances(rows, keep, flatten, targets), "cell").select(
        "doc_id", "cell.*", "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def sample(docs: DataFrame, keep: float = 0.5, flatten: float = 0.7, targets: dict | None = None) -> DataFrame:
    """The rows of ``docs``, with their columns, that ``mix`` samples."""
    chances = _chances(docs.select(_cell(), tokens("text").alias("tokens")), keep, flatten, targets)
    rated = docs.select(_cell(), _draw(), F.struct(*docs.columns).alias("row")).join(chances, "cell")
    return rated.where("draw < probability").select("row.*")

"""Skew-safe running computations over ordered groups.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one task. One session or
visitor may hold a large share of all rows (a crawler), so these helpers split every group into
chunks that are monotone in the sort order (for example the hour of the event time):

1. each (group, chunk) is windowed on its own, in parallel;
2. a one-row-per-chunk summary (row count, sums, last values) is prefix-scanned per group; that
   table is tiny next to the rows it summarises;
3. the carried prefix is joined back on (group, chunk) and combined with the local values.

Results equal the single-window computation whatever the chunking, as long as the chunk column never
decreases along the order within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def running(df: DataFrame, by: list[str], order: list[str], chunk: Column, *,
            row_number: str | None = None,
            sums: dict[str, Column] | None = None,
            lasts: dict[str, Column] | None = None,
            lags: dict[str, Column] | None = None,
            mins: dict[str, Column] | None = None,
            heavy: list | None = None,
            dealt: str | None = None) -> DataFrame:
    """Add running columns per group ``by`` in ascending ``order``.

    row_number: 1-based position in the group.
    sums:       inclusive running sum of each expression (nulls count as 0).
    lasts:      last non-null value of each expression up to and including the row.
    lags:       value of each expression on the previous row of the group (null on the first).
    mins:       smallest non-null value of each expression up to and including the row.
    heavy:      values of the only column of ``by`` whose groups are too large for one task. Only these groups are
                split then, and the rows are shuffled once. None: any group may be too large.
    dealt:      column by which the rows were repartitioned before, equal within a group (within a chunk, if the group is
                split). Groups that aren't split are not shuffled again.
    """
    sums, lasts, lags, mins = sums or {}, lasts or {}, lags or {}, mins or {}
    if heavy is not None:
        chunk = F.when(F.col(by[0]).isin(heavy), chunk) if heavy else F.lit(None)
    # The inputs are projected once; the rest is written as SQL text, so building the plan takes a few
    # calls into the JVM instead of one per expression node.
    inputs = ([chunk.alias("__r_ck")]
              + [F.coalesce(e, F.lit(0)).alias(f"__r_sv_{n}") for n, e in sums.items()]
              + [e.alias(f"__r_lv_{n}") for n, e in lasts.items()]
              + [e.alias(f"__r_gv_{n}") for n, e in lags.items()]
              + [e.alias(f"__r_mv_{n}") for n, e in mins.items()])
    q = _quote
    # One struct key (group columns and chunk) drives the chunk window, the chunk summary and the join
    # back, so all three share one hash partitioning. Struct equality treats null fields as equal.
    gk = "named_struct(" + "".join(f"'{c}', {q(c)}, " for c in by) + "'__r_ck', __r_ck)"
    within = f"{q(dealt)}, " if dealt else ""
    w = f"PARTITION BY {within}{q(by[0]) if heavy == [] else '__r_gk'} ORDER BY {', '.join(q(c) for c in order)}"
    upto = f"{w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    local = df.select("*", *inputs).selectExpr("*", f"{gk} AS __r_gk").selectExpr(
        "*", f"row_number() OVER ({w}) AS __r_rn",
        *[f"sum(__r_sv_{n}) OVER ({upto}) AS __r_sl_{n}" for n in sums],
        *[f"last(__r_lv_{n}, true) OVER ({upto}) AS __r_ll_{n}" for n in lasts],
        *[f"lag(__r_gv_{n}) OVER ({w}) AS __r_gl_{n}" for n in lags],
        *[f"min(__r_mv_{n}) OVER ({upto}) AS __r_ml_{n}" for n in mins])

    names = {*([row_number] if row_number else []), *sums, *lasts, *lags, *mins}
    columns = [q(c) for c in df.columns if c not in names]
    if heavy == []:
        return local.selectExpr(
            *columns, *([f"CAST(__r_rn AS BIGINT) AS {q(row_number)}"] if row_number else []),
            *[f"__r_{kind}_{n} AS {q(n)}" for kind, found in (("sl", sums), ("ll", lasts), ("gl", lags), ("ml", mins)) for n in found])

    key = "named_struct(" + ", ".join(f"'{c}', {q(c)}" for c in order) + ")"
    aggs = (["count(1) AS __r_c"] + [f"sum(__r_sv_{n}) AS __r_st_{n}" for n in sums]
            + [f"max_by(__r_lv_{n}, CASE WHEN __r_lv_{n} IS NOT NULL THEN {key} END) AS __r_lc_{n}" for n in lasts]
            + [f"max_by(__r_gv_{n}, {key}) AS __r_gc_{n}" for n in lags]
            + [f"min(__r_mv_{n}) AS __r_mc_{n}" for n in mins])
    split = local if heavy is None else local.where(F.col(by[0]).isin(heavy))
    summary = split.groupBy("__r_gk").agg(*[F.expr(a) for a in aggs])
    part = f"PARTITION BY {', '.join(f'__r_gk.{q(c)}' for c in by)} " if by else ""
    wp = f"{part}ORDER BY __r_gk.__r_ck"
    before = f"{wp} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    summary = summary.selectExpr(
        "__r_gk", f"sum(__r_c) OVER ({before}) AS __r_cb",
        *[f"sum(__r_st_{n}) OVER ({before}) AS __r_sb_{n}" for n in sums],
        *[f"last(__r_lc_{n}, true) OVER ({before}) AS __r_lb_{n}" for n in lasts],
        *[f"lag(__r_gc_{n}) OVER ({wp}) AS __r_gb_{n}" for n in lags],
        *[f"min(__r_mc_{n}) OVER ({before}) AS __r_mb_{n}" for n in mins])

    out = local.join(summary, "__r_gk", "inner" if heavy is None else "left")
    new = []
    if row_number:
        new.append(f"CAST(__r_rn + coalesce(__r_cb, 0) AS BIGINT) AS {q(row_number)}")
    new += [f"__r_sl_{n} + coalesce(__r_sb_{n}, 0) AS {q(n)}" for n in sums]
    new += [f"coalesce(__r_ll_{n}, __r_lb_{n}) AS {q(n)}" for n in lasts]
    new += [f"CASE WHEN __r_rn = 1 THEN __r_gb_{n} ELSE __r_gl_{n} END AS {q(n)}" for n in lags]
    new += [f"least(__r_ml_{n}, __r_mb_{n}) AS {q(n)}" for n in mins]
    return out.selectExpr(*columns, *new)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def hour_chunk(ts: str) -> Column:
    """Chunk by UTC hour of a timestamp column: fine enough to split a hot session."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600))


def day_chunk(ts: str) -> Column:
    """Chunk by UTC day of a timestamp column: for visitor-level scans."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400))

"""Keyed random draws as column expressions.

A draw is a hash of (seed, salt, row keys): the first 13 hex digits of an MD5 give an integer h and
u = (h + 0.5) / 2^52 lies strictly between 0 and 1. Draws therefore do not depend on partitioning,
row order or retries, and an executor lost mid-job recomputes exactly the same values. Use one salt per
decision so that draws of different decisions on the same row are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2 ** 52)


def _key(k) -> Column:
    c = F.col(k) if isinstance(k, str) else k
    return F.coalesce(c.cast("string"), F.lit("\\N"))


def _sql(c) -> str | None:
    """SQL text of a column built by this module from column names, else None."""
    return vars(c).get("_draw_sql") if hasattr(c, "__dict__") else None


def _with_sql(text: str) -> Column:
    """One expression parsed from SQL text (one call into the JVM), remembering its text."""
    col = F.expr(text)
    col._draw_sql = text
    return col


def _lit_sql(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform double in (0, 1) keyed by seed, salt and the key columns.

    With column names as keys the expression is built from SQL text in one step; with Column keys
    (for example lambda variables) it is built node by node. Both give the same values.
    """
    if all(isinstance(k, str) for k in keys):
        parts = ", ".join([_lit_sql(str(seed)), _lit_sql(salt)]
                          + [f"coalesce(cast(`{k}` AS STRING), '\\\\N')" for k in keys])
        return _with_sql(f"((CAST(conv(substring(md5(concat_ws('|', {parts})), 1, 13), 16, 10) AS DOUBLE) + 0.5)"
                         f" / {_SCALE!r})")
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[_key(k) for k in keys]))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_SCALE)


def uniform_int(lo: int, hi: int, seed: int, salt: str, *keys) -> Column:
    """Whole number uniform in lo..hi inclusive."""
    u = uniform(seed, salt, *keys)
    if _sql(u):
        return _with_sql(f"CAST({lo} + floor({_sql(u)} * {hi - lo + 1}) AS INT)")
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def bernoulli(p, seed: int, salt: str, *keys) -> Column:
    """True with probability p (a number or a column)."""
    u = uniform(seed, salt, *keys)
    if _sql(u) and not isinstance(p, Column):
        return _with_sql(f"({_sql(u)} < {float(p)!r})")
    p = p if isinstance(p, Column) else F.lit(float(p))
    return u < p


def normal(mean, sd, seed: int, salt: str, *keys) -> Column:
    """Normal(mean, sd) by Box-Muller on two keyed uniforms."""
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd = sd if isinstance(sd, Column) else F.lit(float(sd))
    u1 = uniform(seed, salt + ":n1", *keys)
    u2 = uniform(seed, salt + ":n2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return mean + sd * z


def gamma(shape: int, scale: float, seed: int, salt: str, *keys) -> Column:
    """Gamma(shape, scale) for a whole shape, as -scale * sum of shape log-uniforms."""
    if shape < 1 or int(shape) != shape:
        raise ValueError("gamma draws need a whole shape >= 1")
    total = None
    for i in range(int(shape)):
        term = F.log(uniform(seed, f"{salt}:g{i}", *keys))
        total = term if total is None else total + term
    return F.lit(-float(scale)) * total


def linear_falling_days(m: int, offset: int, seed: int, salt: str, *keys) -> Column:
    """trunc(m - m*sqrt(u)) + offset + 1: a falling linear law over offset+1 .. offset+m days."""
    u = uniform(seed, salt, *keys)
    return (F.floor(F.lit(float(m)) - F.lit(float(m)) * F.sqrt(u)) + F.lit(offset + 1)).cast("int")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Expressions inside higher-order functions are interpreted without common-subexpression
    elimination, and lambdas have no let; a one-element ``transform`` binds the value once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def pick(u: Column, table: Sequence[tuple], once: bool = False) -> Column:
    """Pick a value from a literal (value, weight) table with the uniform u.

    The ticket floor(u * total) is compared with integer cumulative bounds, so the draw is exact;
    zero weights are never picked. Non-integer weights are scaled to integers first. Inside a lambda,
    pass ``once=True`` so that the draw is evaluated once rather than once per branch.
    """
    items = [(v, w) for v, w in table if w > 0]
    if not items:
        return F.lit(None)
    scale = 1
    while any(abs(w * scale - round(w * scale)) > 1e-9 for _, w in items):
        scale *= 10
    ints = [(v, int(round(w * scale))) for v, w in items]
    total = sum(w for _, w in ints)
    if once:
        return bind(F.floor(u * F.lit(total)), lambda t: _pick_ticket(t, ints))
    if _sql(u):
        ticket = f"floor({_sql(u)} * {total})"
        bounds, acc = [], 0
        for v, w in ints[:-1]:
            acc += w
            bounds.append(f"WHEN {ticket} < {acc} THEN {_lit_sql(v)}")
        if not bounds:
            return _with_sql(_lit_sql(ints[-1][0]))
        return _with_sql(f"CASE {' '.join(bounds)} ELSE {_lit_sql(ints[-1][0])} END")
    return _pick_ticket(F.floor(u * F.lit(total)), ints)


def _pick_ticket(ticket: Column, ints: list[tuple]) -> Column:
    expr = None
    acc = 0
    for v, w in ints[:-1]:
        acc += w
        expr = F.when(ticket < acc, F.lit(v)) if expr is None else expr.when(ticket < acc, F.lit(v))
    last = F.lit(ints[-1][0])
    return last if expr is None else expr.otherwise(last)


def pick_given(u: Column, given: Column, tables: dict, once: bool = False) -> Column:
    """Pick from the table chosen by the value of ``given``; null when the given value has no table."""
    if once:
        return bind(F.struct(u.alias("u"), given.alias("g")), lambda s: pick_given(s["u"], s["g"], tables))
    expr = None
    for k, table in tables.items():
        cond = given == F.lit(k)
        choice = pick(u, table)
        expr = F.when(cond, choice) if expr is None else expr.when(cond, choice)
    return expr

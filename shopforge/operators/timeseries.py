"""Daily demand and restock curves, and expansion of counts into rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import calendar, draws


def _factor_from_list(index: Column, values: list[float]) -> Column:
    expr = None
    for i, v in enumerate(values):
        cond = index == F.lit(i)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def _holiday_factor(day: Column) -> Column:
    return (F.when(day == calendar.black_friday(F.year(day)), F.lit(rules.BLACK_FRIDAY_FACTOR))
            .when(day == calendar.cyber_monday(F.year(day)), F.lit(rules.CYBER_MONDAY_FACTOR))
            .otherwise(F.lit(1.0)))


def demand_curve(series: DataFrame, as_of: str, seed: int = 3) -> DataFrame:
    """Daily expected and drawn first visits per arrivals series, from its first day through ``as_of``.

    mean = base * growth^(m/12) * month factor / days in month * weekday factor * holiday factor, with m
    the whole months since the first day; n = trunc(mean + Normal(0, sd)). The day spine is generated
    per series row, so the work grows with the number of series and days, never with one task.
    """
    # A series that starts after the last day has no days; a sequence would count backwards.
    s = series.filter((F.col("kind") == "arrivals") & (F.col("first_day") <= F.lit(as_of).cast("date"))).select(
        "series", "country", "first_day", "base")
    days = s.select("series", "country", "first_day", "base",
                    F.explode(F.sequence(F.col("first_day"), F.lit(as_of).cast("date"))).alias("day"))
    months = F.floor(F.months_between(F.col("day"), F.col("first_day")))
    month_factor = _factor_from_list(F.month("day") - 1, rules.MONTH_FACTOR)
    weekday_factor = _factor_from_list(F.weekday("day"), rules.WEEKDAY_FACTOR)
    holiday = _holiday_factor(F.col("day"))
    mean = (F.col("base") * F.pow(F.lit(rules.YEARLY_GROWTH), months / F.lit(12.0)) * month_factor
            / F.dayofmonth(F.last_day("day")) * weekday_factor * holiday)
    out = days.withColumn("mean", mean.cast("double"))
    noise = draws.normal(F.col("mean"), rules.ARRIVAL_NOISE_SD, seed, "arrivals", "series", "day")
    out = out.withColumn("n", F.when(noise >= 0, F.floor(noise)).otherwise(F.ceil(noise)).cast("int"))
    return out.select("series", "country", "day", "mean", "n")


def restock_curve(series: DataFrame, as_of: str, seed: int = 5) -> DataFrame:
    """Expected and drawn units received per restock series and day in the window before ``as_of``."""
    s = series.filter(F.col("kind") == "restock").select("series", "center_id", "base")
    out = s.select("series", "center_id", "base",
                   F.explode(F.sequence(F.lit(0), F.lit(rules.RESTOCK_WINDOW_DAYS - 1))).alias("days_left"))
    out = out.withColumn("day", F.date_sub(F.lit(as_of).cast("date"), F.col("days_left")))
    mean = (F.lit(rules.RESTOCK_SCALE) * F.col("base")
            / (F.lit(1.0) + F.exp((F.col("days_left") - F.lit(rules.RESTOCK_MIDPOINT)) / F.lit(rules.RESTOCK_WIDTH))))
    out = out.withColumn("mean", mean.cast("double"))
    out = out.withColumn("sd", F.least(F.lit(rules.RESTOCK_MAX_SD), F.col("mean") / F.lit(10.0)))
    noise = draws.normal(F.col("mean"), F.col("sd"), seed, "restock", "series", "day")
    out = out.withColumn("n", F.when(noise >= 0, F.floor(noise)).otherwise(F.ceil(noise)).cast("int"))
    return out.select("series", "center_id", "day", F.col("days_left").cast("int").alias("days_left"),
                      "mean", "sd", "n")


def expand_counts(df: DataFrame, count_col: str, unit_col: str, block: int = 10_000) -> DataFrame:
    """One row per unit of each count, numbered 1..n; counts of zero or less give no rows.

    Large counts are first cut into blocks of ``block`` units and the blocks are spread over tasks, so
    one huge count never expands inside a single task.
    """
    n = F.col(count_col)
    pos = df.filter(n > 0)
    blocks = pos.withColumn("_blk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(block)).cast("int"))))
    blocks = blocks.repartition(*[c for c in df.columns if c != count_col], "_blk")
    lo = F.col("_blk") * F.lit(block) + F.lit(1)
    hi = F.least(n, (F.col("_blk") + F.lit(1)) * F.lit(block))
    out = blocks.withColumn(unit_col, F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))
    return out.drop("_blk")


def _fit_demand(days: pd.DataFrame) -> pd.DataFrame:
    """Most likely factors of one country's daily counts: each factor in turn gets its best value given the others.

    For a month or weekday that is the observed total over the expected one; the growth takes a Newton step.
    """
    n, years = days["n"].to_numpy(float), days["months"].to_numpy() / 12
    month, weekday = days["month"].to_numpy() - 1, days["weekday"].to_numpy() - 1
    known = (days["holiday"] / days["days_in_month"]).to_numpy()
    by_month, by_weekday, growth = np.ones(12), np.ones(7), 0.0
    for _ in range(10_000):
        before = np.concatenate((by_month, by_weekday, [growth]))
        for factor, level in ((by_month, month), (by_weekday, weekday)):
            expected = np.bincount(level, known * np.exp(growth * years) * by_month[month] * by_weekday[weekday] / np.where(factor > 0, factor, 1)[level], len(factor))
            seen = np.bincount(level, n, len(factor))
            factor[:] = np.divide(seen, expected, out=np.zeros_like(seen), where=(expected > 0) & (seen > 0))
        by_weekday /= by_weekday.mean() or 1
        expected = known * np.exp(growth * years) * by_month[month] * by_weekday[weekday]
        middle = (expected @ years) / (expected.sum() or 1)
        slope, bend = (n - expected) @ (years - middle), expected @ (years - middle) ** 2
        growth += np.clip(slope / bend, -1, 1) if bend > 1e-9 else 0.0
        if np.allclose(before, np.concatenate((by_month, by_weekday, [growth])), rtol=1e-10, atol=1e-12):
            break
    base = by_month.mean()
    rows = [("base", 0, base), ("growth", 0, np.exp(growth)), *(("month", i + 1, v / (base or 1)) for i, v in enumerate(by_month)),
            *(("weekday", i + 1, v) for i, v in enumerate(by_weekday))]
    return pd.DataFrame([(days["country"].iloc[0], rule, level, float(v)) for rule, level, v in rows], columns=["country", "rule", "level", "value"])


def calibrate_demand(visitors: DataFrame, first_day: str, as_of: str) -> DataFrame:
    """Base, yearly growth, month and weekday factors of the demand curve that fit observed first visits best.

    One row per country, rule and level. Counts of a day are taken as independent Poisson draws around the curve of
    ``demand_curve``; its holiday factors stay fixed. Month factors average 1, and so do weekday factors; one without
    visits is 0. Growth can only be told from the seasons if there is more than a year. Spark counts visitors by day, so a
    country's fit sees one row per day, however many visitors there are.
    """
    start, end = F.lit(first_day).cast("date"), F.lit(as_of).cast("date")
    v = visitors.where("country is not null").select("country", F.to_date("first_seen").alias("day"), "visitor_id")
    counts = v.where(F.col("day").between(start, end)).groupBy("country", "day").agg(F.count_distinct("visitor_id").alias("n"))
    day = F.col("day")
    spine = v.select("country").distinct().select("country", F.explode(F.sequence(start, end)).alias("day"))
    days = spine.join(counts, ["country", "day"], "left").select(
        "country", F.coalesce("n", F.lit(0)).alias("n"), F.floor(F.months_between(F.trunc(day, "month"), F.trunc(start, "month"))).cast("int").alias("months"),
        F.month(day).alias("month"), calendar.iso_weekday(day).alias("weekday"), _holiday_factor(day).alias("holiday"),
        F.dayofmonth(F.last_day(day)).alias("days_in_month"))
    return days.groupBy("country").applyInPandas(_fit_demand, "country string, rule string, level int, value double")

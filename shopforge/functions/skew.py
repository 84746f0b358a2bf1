"""Joins of a large table with one row per key, where a few keys hold a large share of the large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 64
#: Groups of keys that are counted together at first.
GROUPS = 4096


def heavy_keys(rows: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys with more than ``share`` of all rows: at most 1 / share values.

    Keys are counted one by one only in groups of keys that have so many rows, so few counts are shuffled.
    """
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS))
    sizes = {r["key_group"]: r["count"] for r in rows.groupBy(group.alias("key_group")).count().collect()}
    least = sum(sizes.values()) * share
    groups = [g for g, n in sizes.items() if n > least]
    if not groups:
        return []
    counts = rows.where(group.isin(groups)).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") > least).collect() if r[key] is not None]


def join_spread(left: DataFrame, right: DataFrame, key: str, row_key: str, heavy: list, how: str = "left") -> DataFrame:
    """``left`` joined with ``right`` on ``key``; rows of ``heavy`` keys are dealt out by ``row_key``.

    The few right rows of these keys are repeated once per part, so no task gets all rows of one key.
    """
    if not heavy:
        return left.join(right, key, how)
    is_heavy = F.col(key).isin(heavy)
    part = F.when(is_heavy, F.pmod(F.xxhash64(row_key), F.lit(PARTS))).otherwise(0).cast("int")
    parts = F.explode(F.when(is_heavy, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0))))
    return left.withColumn("_part", part).join(right.withColumn("_part", parts), [key, "_part"], how).drop("_part")

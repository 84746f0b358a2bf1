"""URL rules checked through cascades of Bloom filters: exact answers without a join.

A rule is a host and a path prefix, like ``example.net/en/``; it fits the host and its subdomains. The first
filter of a cascade holds the listed rules, the second what the first one wrongly lets through, the third what
the second wrongly lets through, and so on until nothing is left over. Wrong answers are looked for among all
the keys that the given urls can ask for, so for these urls the answers are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.session import materialize

#: Most bits of one filter, since filters are sent to every executor (32 MB).
MAX_BITS = 1 << 28


class BloomFilter:
    """Bits of a set of keys; ``key in filter`` is never wrong for a key of the set."""

    def __init__(self, n_keys: int, wrong: float, seed: int):
        self.hashes = max(1, round(-math.log2(wrong)))
        self.n_bits = max(64, math.ceil(n_keys * self.hashes / math.log(2)))
        if self.n_bits > MAX_BITS:
            raise ValueError(f"a filter of {n_keys} keys is too large to send to every executor")
        self.seed = seed
        self.bits = bytearray(self.n_bits // 8 + 1)

    def positions(self, key: str) -> Iterator[int]:
        h = xxhash.xxh128_intdigest(key, self.seed)
        a, b = h >> 64, h | 1
        return ((a + i * b) % self.n_bits for i in range(self.hashes))

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self.positions(key))

    def fill(self, keys: DataFrame) -> BloomFilter:
        """Sets the bits of all keys; Spark merges them by byte, so at most the filter's own size is collected."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = [p for key in batch.column(0).to_pylist() for p in self.positions(key)]
                yield pa.RecordBatch.from_pydict({"byte": pa.array([p >> 3 for p in at], pa.int64()),
                                                  "bits": pa.array([1 << (p & 7) for p in at], pa.int64())})

        for row in keys.mapInArrow(run, "byte long, bits long").groupBy("byte").agg(F.bit_or("bits")).toLocalIterator():
            self.bits[row[0]] = row[1]
        return self


class Cascade:
    """Filters whose alternate levels hold listed keys and false positives."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        """The first level without the key decides: listed if that level holds false positives."""
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that answers exactly for every key of ``universe`` and of ``listed`` (one column ``key`` each)."""
    inside, outside, levels = listed.distinct(), universe, []
    n_inside, n_outside = inside.count(), universe.count()
    while n_inside:
        # About as many keys pass wrongly as there are listed ones; later levels halve what is left.
        share = 0.5 if levels else min(0.5, n_inside / max(n_outside, 1))
        level = BloomFilter(n_inside, share, len(levels)).fill(inside)
        levels.append(level)

        def passing(batches: Iterator[pa.RecordBatch], level: BloomFilter = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([key in level for key in batch.column(0).to_pylist()], pa.bool_()))

        wrong = outside.mapInArrow(passing, "key string")
        wrong = materialize(wrong.join(listed, "key", "left_anti") if len(levels) == 1 else wrong, "passing")
        inside, outside, n_inside = wrong, inside, wrong.count()
    return Cascade(levels)


def rule_keys(host: str, path: str, path_sizes: Iterable[int]) -> list[str]:
    """Every rule with a path of one of these lengths that would fit the url, longest first, then by name."""
    if not host:
        return []
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted({h + path[:n] for h in hosts for n in path_sizes if h and len(path) >= n}, key=lambda k: (-len(k), k))


def split_urls(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of every row.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path is
    what then comes before ``?``, ``#`` or the end. Both are empty for a null url or one without ``://``.
    """
    rest = F.expr("case when contains(url, '://') then substring(url, instr(url, '://') + 3) else '' end")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                    "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))


def judge(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` maps rules to ``block`` or ``allow``. The longest rule that fits decides (of equally long ones
    the first by name); a url that no rule fits has a null rule and the verdict ``default``.
    """
    spark = pages.sparkSession
    parts = split_urls(pages)
    sizes = sorted({len(rule) - rule.index("/") for rule in rules})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array({k for host, path in urls for k in rule_keys(host, path, sizes)}, pa.string())], ["key"])

    universe = materialize(parts.select("host", "path").mapInArrow(keys, "key string").distinct(), "url-keys")
    cascades = {verdict: build_cascade(spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict],
                                                             "key string"), universe)
                for verdict in sorted(set(rules.values()))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(((key, verdict) for key in rule_keys(host, path, sizes)
                           for verdict, cascade in cascades.items() if key in cascade), (None, default))
                     for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return parts.mapInArrow(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, "
                                 "host string, path string, rule string, verdict string")

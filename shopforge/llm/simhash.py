"""Near-duplicate documents by SimHash, found through deletion variants of fingerprint segments.

A fingerprint of 64 bits is cut into ``max_bits // 2 + 1`` segments, so that of two fingerprints that differ
in at most ``max_bits`` bits, one segment differs in at most one bit. Each segment is indexed once per bit
with that bit left out: two such segments then share a variant, an equality join finds it, and the join's
condition counts the differing bits of the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.llm.components import connected
from shopforge.llm.words import pieces, words
from shopforge.llm.xxh64 import xxh64
from shopforge.session import materialize

#: The bits of each byte value, first bit first, as eight counters of eight bits.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text's lower-cased word shingles; zero for a text without words.

    A shorter text is one shingle. A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    found = words(texts, lower=True)
    joined, start, end = found.joined()
    n = found.counts()
    out = np.zeros(len(n), dtype=np.uint64)
    has = np.flatnonzero(n)
    if not len(has):
        return out
    count, first = np.maximum(n[has] - shingle + 1, 1), found.first[:-1][has]
    begin = np.cumsum(count) - count
    at = np.arange(count.sum()) - np.repeat(begin - first, count)
    last = np.minimum(at + shingle - 1, np.repeat(first + n[has] - 1, count))
    hashes = xxh64(joined, start[at], end[last])
    # Eight-bit counters hold 255 shingles; their sums are then added up by text.
    blocks = -(-count // 255)
    block = np.cumsum(blocks) - blocks
    cuts = np.repeat(begin - block * 255, blocks) + np.arange(blocks.sum()) * 255
    part = np.add.reduceat(_COUNTERS[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)], cuts, axis=0)
    ones = np.add.reduceat(part.view(np.uint8), block, axis=0, dtype=np.int64)
    out[has] = np.packbits(2 * ones > count[:, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_hash, fp) for every row of ``docs``; ``fp`` holds the 64 bits as a signed long. A null text gives 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                fp = pa.array(text_fingerprints(piece.column("text"), shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_hash"), fp],
                                                 ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       "text").mapInArrow(run, "doc_id long, text_hash long, fp long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, length) of the segments of 64 bits for a distance of up to ``max_bits``."""
    parts = max_bits // 2 + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b), a < b: the pairs of distinct values of ``fp`` that differ in 1 to ``max_bits`` bits.

    Identical segments share every variant and count for the first one only. A pair may come once per
    segment that finds it.
    """
    def signed(x: int) -> int:
        return x - (1 << 64) if x >> 63 else x

    variants = [(a + i, signed(((1 << size) - 1) << a), i == 0) for a, size in segments(max_bits) for i in range(size)]
    table = ", ".join(f"({bit}, {mask}L, {str(low).lower()})" if mask != -(1 << 63) else
                      f"({bit}, shiftleft(1L, 63), {str(low).lower()})" for bit, mask, low in variants)
    spark = prints.sparkSession
    variant = F.broadcast(spark.sql(f"select * from values {table} as t(bit, mask, low)"))
    index = (prints.select("fp").distinct().withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
             .join(variant, "bit")
             .select("bit", F.expr("fp & mask & ~shiftleft(1L, bit)").alias("rest"), "fp", "mask", "low"))
    a = index.select("bit", "rest", F.col("fp").alias("a"), "mask", "low")
    b = index.select("bit", "rest", F.col("fp").alias("b"))
    return a.join(b, ["bit", "rest"]).where(
        "a < b and bit_count(a ^ b) <= " + str(int(max_bits)) +
        " and ((a ^ b) & mask = shiftleft(1L, bit) or low and (a ^ b) & mask = 0)").select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, text_hash, fp, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and ``component_id`` is the
    smallest doc_id reachable over links (null only if no document there has an id). Equal fingerprints are
    one node, so copies cost no links. Texts that are null or have no words have fingerprint 0 and are
    linked like any other. Repeated rows are kept. Only ``doc_id`` and ``text`` are read.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected(close_pairs(prints, max_bits), "a", "b")
    nodes = materialize(nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")), "nodes")
    least = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Read back from a table, so that adaptive execution can split a fingerprint that very many rows share.
    groups = materialize(nodes.join(least, "root").select("fp", "component_id"), "groups")
    return prints.join(groups, "fp").select("doc_id", "text_hash", "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row, with all of its columns, for each group of near duplicates: one with the group's smallest doc_id.

    Of different texts under that same id the one with the smallest hash stays, of repeated rows any one.
    """
    found = near_duplicates(docs, shingle, max_bits).withColumn("_id", F.expr("coalesce(doc_id, -1L << 63)"))
    best = (found.groupBy("component_id", F.when(F.isnull("component_id"), F.col("fp")).alias("no_id"))
            .agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "_id", "text_hash")).alias("best"))
            .select("best._id", F.col("best.text_hash").alias("_text")))
    keyed = docs.select(F.expr("coalesce(cast(doc_id as long), -1L << 63)").alias("_id"), F.xxhash64("text").alias("_text"),
                        F.struct(*docs.columns).alias("row"))
    # Both steps use the same keys, so the texts are shuffled once.
    return keyed.join(best, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("row.*")

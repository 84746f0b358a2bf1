"""Repeated passages across documents, as paths of a De Bruijn graph over words.

Every window of k consecutive words is an edge from its first k-1 words to its last k-1. Edges that occur more
than once are joined with the place of their first occurrence, and edges that follow each other both in a
document and in one source compact into one path: a long passage with its source.

Most windows occur once. To shuffle few of them, each window is first represented by its anchor, the smallest
hash of a few consecutive words in it. Equal windows have equal anchors and neighbouring windows mostly share
theirs, so counting anchors leaves out nearly all unique text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopforge.llm.words import Words, mix, pieces, rolling, words
from shopforge.session import materialize

#: Words whose hash can be an anchor.
ANCHOR_WORDS = 6


class Windows:
    """Windows of ``k`` words that lie within one text each: text, place, hash, a second hash and anchor."""

    def __init__(self, found: Words, k: int):
        counts = np.maximum(found.counts() - k + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        values = found.hashes()
        index = found.first[:-1][self.text] + self.at
        if not len(index):
            self.hash = self.check = self.anchor = np.zeros(0, dtype=np.uint64)
            return
        self.hash = rolling(values, k)[index]
        self.check = (rolling(mix(values + np.uint64(1)), k)[index] >> np.uint64(32)).astype(np.int64)
        short = min(ANCHOR_WORDS, k)
        parts = rolling(values, short)
        least = parts[:len(values) - k + 1].copy()
        for i in range(1, k - short + 1):
            np.minimum(least, parts[i:i + len(least)], out=least)
        self.anchor = least[index]

    def repeats(self) -> np.ndarray:
        """Whether an equal window starts earlier in the same text."""
        own = self.hash + mix(self.text.astype(np.uint64) + np.uint64(1))
        out = np.ones(len(own), dtype=bool)
        out[np.unique(own, return_index=True)[1]] = False
        return out


def _each_piece(make: Callable[[pa.RecordBatch], dict], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in make(piece)], names)
    return run


def _rows(docs: DataFrame) -> DataFrame:
    """(id, version, text): null ids come last in order, and ``version`` tells texts under one id apart."""
    return docs.select(F.expr("coalesce(cast(doc_id as long), 9223372036854775807L)").alias("id"),
                       F.hash("text").alias("version"), "text")


def _anchors(rows: DataFrame, k: int) -> DataFrame:
    """(anchor, id, version, n): a text's distinct anchors; n is 2 if the text itself repeats a window of it."""
    def make(piece: pa.RecordBatch) -> tuple:
        w = Windows(words(piece.column("text")), k)
        order = np.lexsort((~w.repeats(), w.anchor, w.text))
        text, anchor, again = w.text[order], w.anchor[order], w.repeats()[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
        return (anchor[new].view(np.int64), piece.column("id").to_numpy()[text[new]],
                piece.column("version").to_numpy()[text[new]], again[new].astype(np.int32) + 1)

    return rows.mapInArrow(_each_piece(make, ["anchor", "id", "version", "n"]), "anchor long, id long, version int, n int")


def _summaries(rows: DataFrame) -> DataFrame:
    """(id, version, n_words, sequence, sha256): a hash of the word sequence, and SHA-256 of all words with single spaces."""
    def make(piece: pa.RecordBatch) -> tuple:
        found = words(piece.column("text"))
        joined, start, end = found.joined()
        first = found.first.tolist()
        whole = [joined[start[a]:end[b - 1]] if b > a else b"" for a, b in zip(first, first[1:])]
        digests = [hashlib.sha256(t) for t in whole]
        return (piece.column("id"), piece.column("version"), found.counts().astype(np.int64),
                np.array([int.from_bytes(d.digest()[:8], "little", signed=True) for d in digests], np.int64),
                [d.hexdigest() for d in digests])

    return rows.mapInArrow(_each_piece(make, ["id", "version", "n_words", "sequence", "sha256"]),
                           "id long, version int, n_words long, sequence long, sha256 string")


def _edges(suspects: DataFrame, k: int, local: bool) -> DataFrame:
    """(edge, id, version, at, check, again) for each window of a repeated anchor; ``again``: it starts earlier in the same text.

    Without ``local``, windows that repeat within a text are left out but for the first.
    """
    def make(piece: pa.RecordBatch) -> tuple:
        w = Windows(words(piece.column("text")), k)
        lists = piece.column("anchors")
        known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        salt = mix(np.arange(len(lists), dtype=np.uint64) + np.uint64(1))
        again = w.repeats()
        keep = np.flatnonzero(np.isin(w.anchor + salt[w.text], known + salt[owner]) & (local | ~again))
        text = w.text[keep]
        return (w.hash[keep].view(np.int64), piece.column("id").to_numpy()[text], piece.column("version").to_numpy()[text],
                w.at[keep].astype(np.int32), w.check[keep].astype(np.int64), again[keep])

    return suspects.select("id", "version", "text", "anchors").mapInArrow(
        _each_piece(make, ["edge", "id", "version", "at", "check", "again"]),
        "edge long, id long, version int, at int, check long, again boolean")


def _paths(suspects: DataFrame, k: int) -> DataFrame:
    """(id, version, start, end, source_id, source_start): maximal runs of windows with an earlier occurrence.

    ``end`` counts words and is exclusive. Sources are the smallest id that has the window, or the text itself.
    """
    # The place and the second hash of the first occurrence travel in one number.
    place = F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("check"))
    first = _edges(suspects, k, False).groupBy("edge").agg(
        F.min("id").alias("source_id"), F.min_by(place, "id").alias("source"), F.count("*").alias("n")).where("n > 1")
    # Read back from a table, so that adaptive execution can split an edge that very many documents share.
    first = materialize(first.drop("n"), "repeated-edges")
    found = _edges(suspects, k, True).join(first, "edge", "left").where(
        "again or (source_id < id and source & 4294967295L = check)").select(
        "id", "version", "at", F.when(F.col("source_id") < F.col("id"), F.col("source_id")).otherwise(F.col("id")).alias("source_id"),
        F.when(F.col("source_id") < F.col("id"), F.shiftright("source", 32)).alias("source_at"))
    order = Window.partitionBy("id", "version").orderBy("at")
    joins = ((F.lag("at").over(order) == F.col("at") - 1) & (F.lag("source_id").over(order) == F.col("source_id"))
             & F.lag("source_at").over(order).eqNullSafe(F.col("source_at") - 1))
    run = F.sum(F.when(joins, 0).otherwise(1)).over(order)
    return found.withColumn("run", run).groupBy("id", "version", "run").agg(
        F.min("at").alias("start"), (F.max("at") + k).alias("end"), F.min("source_id").alias("source_id"),
        F.min("source_at").cast("int").alias("source_start")).drop("run")


def _without(suspects: DataFrame, paths: DataFrame) -> DataFrame:
    """(id, version, n_removed, kept) for texts with paths: words covered, and SHA-256 of the others with single spaces."""
    def make(piece: pa.RecordBatch) -> tuple:
        found = words(piece.column("text"))
        covered = np.zeros(len(found.start) + 1, dtype=np.int64)
        lists = piece.column("paths")
        spans = lists.flatten()
        base = np.repeat(found.first[:-1], lists.value_lengths().to_numpy())
        np.add.at(covered, base + spans.field("start").to_numpy(), 1)
        np.add.at(covered, base + spans.field("end").to_numpy(), -1)
        keep = np.cumsum(covered)[:-1] == 0
        kept, removed = [], []
        for a, b in zip(found.first, found.first[1:]):
            left = np.flatnonzero(keep[a:b]) + a
            text = b" ".join(found.data[s:e].tobytes() for s, e in zip(found.start[left], found.end[left]))
            kept.append(hashlib.sha256(text).hexdigest())
            removed.append(int(b - a) - len(left))
        return piece.column("id"), piece.column("version"), np.array(removed, np.int64), kept

    spans = paths.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("paths"))
    return suspects.select("id", "version", "text").join(spans, ["id", "version"]).mapInArrow(
        _each_piece(make, ["id", "version", "n_removed", "kept"]), "id long, version int, n_removed long, kept string")


def remove_repeats(docs: DataFrame, k: int = 20) -> tuple[DataFrame, DataFrame]:
    """What is left of each document without repeated windows of ``k`` words, and the repeated passages.

    The first table has (doc_id, n_words, n_removed, kept_sha256) for every row of ``docs``: a word goes if a
    window over it also starts earlier, in a document with a smaller id or before in the same one. The second
    has (id, version, start, end, source_id, source_start), without documents that equal an earlier one as a
    whole. Null ids count as the largest, null texts as empty; rows that repeat id and text are one document.
    """
    rows = _rows(docs)
    texts = materialize(_summaries(rows), "texts")
    # A document that equals an earlier one goes as a whole; nothing in it can be a first occurrence.
    first = materialize(texts.where(F.col("n_words") >= k).groupBy("sequence").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"), "copies")
    texts = texts.join(first, "sequence", "left").withColumn("copy", F.coalesce(F.col("first_id") < F.col("id"), F.lit(False)))
    repeated = materialize(_anchors(rows, k).groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")
    marks = _anchors(rows, k).join(repeated, "anchor").groupBy("id", "version").agg(F.collect_set("anchor").alias("anchors"))
    marks = marks.join(texts.where("copy").select("id", "version").distinct(), ["id", "version"], "left_anti")
    suspects = materialize(rows.join(marks, ["id", "version"]).dropDuplicates(["id", "version"]), "suspects")
    paths = materialize(_paths(suspects, k), "paths")
    result = texts.join(_without(suspects, paths), ["id", "version"], "left").select(
        F.expr("nullif(id, 9223372036854775807L)").alias("doc_id"), "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"))
    return result, paths

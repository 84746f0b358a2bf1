"""Spelling variants: words one edit apart, grouped under their most frequent form.

Comparing all words is out of the question, and so are all their one-edit neighbours over a whole alphabet. So letters
are first hashed to a few symbols. Two words that are one edit apart have reduced words that are equal or one edit
apart, and over few symbols all neighbours of a reduced word are few. They are joined with the reduced vocabulary, and
the words behind each match are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.llm.words import mix, pieces
from shopforge.session import materialize

#: Symbols that letters are hashed to. More of them give more neighbours for each word and fewer false matches.
SYMBOLS = 8
#: Bytes of text whose words are counted together before they are shuffled.
COUNT_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """(word, n): runs of letters (A-Z, a-z and U+00C0-U+00FF) with A-Z lower-cased, and how often each occurs."""
    run_ = re.compile(f"[a-zÀ-ÿ]{{{int(min_length)},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, size=COUNT_BYTES):
                # Lower-casing bytes changes A-Z only.
                text = "\n".join(piece.column("text").drop_null().to_pylist()).encode().lower().decode()
                found = Counter(run_.findall(text))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Reduced:
    """Words with each letter hashed to one of ``symbols`` numbers, and hashes of these reduced words.

    A hash is a sum of symbols times powers of an odd base, so that of a neighbour follows from two partial sums.
    """

    def __init__(self, words: pa.Array, symbols: int):
        size = np.asarray(pc.utf8_length(words)).astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        self.symbols, self.size = symbols, size
        self.first = np.cumsum(size) - size
        self.word = np.repeat(np.arange(len(size)), size)
        self.symbol = mix(letters) % np.uint64(symbols) + np.uint64(1)
        power = np.full(size.max(initial=0) + 1, _BASE, dtype=np.uint64)
        power[0] = 1
        self.power = np.multiply.accumulate(power)[np.arange(len(letters)) - self.first[self.word]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.symbol * self.power, dtype=np.uint64)))
        self.before = sums[:-1] - sums[self.first][self.word]
        self.total = sums[self.first + size] - sums[self.first]

    def keys(self) -> np.ndarray:
        return mix(self.total).view(np.int64)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, key): the one-edit neighbours of each reduced word that are shorter, or as long with a smaller key.

        The other half of its neighbourhood has this word among theirs, so every two neighbours meet once.
        """
        own, total = self.keys(), self.total[self.word]
        # Leaving out any symbol of a run of equal ones gives the same neighbour.
        new = np.ones(len(self.word), dtype=bool)
        new[1:] = (self.symbol[1:] != self.symbol[:-1]) | (self.word[1:] != self.word[:-1])
        rest = total - self.before - self.symbol * self.power
        word, key = [self.word[new]], [mix(self.before + rest * _INVERSE)[new].view(np.int64)]
        for other in range(1, self.symbols + 1):
            changed = mix(total + (np.uint64(other) - self.symbol) * self.power).view(np.int64)
            smaller = (changed < own[self.word]) & (self.symbol != other)
            word.append(self.word[smaller])
            key.append(changed[smaller])
        return np.concatenate(word), np.concatenate(key)


def _keyed(words: DataFrame, symbols: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(Reduced(batch.column("word"), symbols).keys())], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, key long")


def _neighbours(words: DataFrame, symbols: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "word", size=1 << 16):
                reduced = Reduced(piece.column("word"), symbols)
                word, near = reduced.neighbours()
                yield pa.RecordBatch.from_arrays([pa.array(reduced.keys()[word]), pa.array(near)], ["key", "near"])

    return words.select("word").mapInArrow(run, "key long, near long")


def near_pairs(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(a, n_a, b, n_b): every two of the distinct ``words`` (word, n) that differ by one edit, once."""
    words = materialize(_keyed(words, symbols), "reduced-words")
    reduced = words.groupBy("key").agg(F.min("word").alias("word"))
    same = reduced.select("key", F.col("key").alias("near"))
    close = _neighbours(reduced, symbols).join(same.select("near"), "near", "left_semi").select("key", "near")
    a = words.select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = words.select(F.col("key").alias("near"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    return close.unionByName(same).join(a, "key").join(b, "near").where(
        "(key <> near or a < b) and levenshtein(a, b, 1) = 1").select("a", "n_a", "b", "n_b")


def _follow(forms: DataFrame, most: int, dominance: int) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form), where every step multiplies a count of at most ``most``."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    steps = 1  # steps that each row has taken
    while dominance ** steps < most:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return roots


def group_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with enough letters and occurrences.

    Words are runs of letters of the Latin script up to U+00FF, with A-Z lower-cased; ``n`` counts their occurrences in
    all texts, and ``n_near`` the words one inserted, deleted or replaced letter away. The most frequent of these (of
    equals the first in code-point order) is the word's ``form`` if it occurs at least ``dominance`` times as often;
    else form and ``form_n`` are null. ``root`` is where the forms lead in the end, or the word itself. Null and empty
    texts have no words, repeated rows count each time, and only ``text`` is read.
    """
    if dominance < 2:
        raise ValueError("forms could lead in circles with a dominance under 2")
    words = materialize(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    both = near_pairs(words, symbols).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = F.expr(f"-best.less >= {int(dominance)} * n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "word-forms")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _follow(found.where("form is not null"), most, dominance)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

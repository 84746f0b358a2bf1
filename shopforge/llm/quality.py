"""Line-first cleaning: every line of a text is judged by itself, then the text by what it lost.

A line fails for its punctuation (many symbols or doubled marks), as navigation (a few words without a sentence end,
or words between separators), or as boilerplate (a short line with a stock phrase). Failed lines are removed, and a
document is rejected if too much of it went, if it is short, or if it mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.llm.words import Words, mix, pieces, rolling, words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: Symbols or doubled marks such as "!!", for each word of a line, from which on its punctuation fails.
MAX_MARKS = 0.3
#: Words that a line without a sentence end may have to count as navigation.
MENU_WORDS = 4
#: Words that a line with a stock phrase may have to count as boilerplate.
BOILERPLATE_WORDS = 30
#: Phrases of notices around the text of a page.
PHRASES = ("all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under", "lorem ipsum",
           "privacy policy", "released under the", "sign up for our newsletter", "terms of service", "terms of use",
           "this site uses cookies")

_PHRASE = re.compile("|".join(map(re.escape, PHRASES)).encode())
_LOWER = bytes(range(256)).lower()
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])


def repeated(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether a value occurs more than once in its text."""
    _, place, n = np.unique(values + mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    return n[place] > 1


def repeated_words(found: Words, width: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``width`` words found more than once in that text."""
    n = np.maximum(found.counts() - width + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) + np.repeat(found.first[:-1] - (np.cumsum(n) - n), n)
    again = at[repeated(rolling(found.hashes(), width)[at], text)] if len(at) else at
    covers = np.zeros(len(found.start) + width + 1, dtype=np.int64)
    covers[again] += 1
    covers[again + width] -= 1
    return _sums(np.cumsum(covers)[:len(found.start)] > 0, found.first)


class Lines:
    """The lines of some texts: line i is ``data[start[i]:end[i]]`` without its line break, ``text[i]`` is its text."""

    def __init__(self, found: Words, sizes: np.ndarray):
        self.data, breaks = found.data, np.flatnonzero(found.data == 10)
        cuts = np.cumsum(sizes)
        self.start = np.concatenate((cuts - sizes, breaks + 1))
        # A text that ends where the next one starts has a line there too, so places alone don't tell texts apart.
        self.text = np.concatenate((np.arange(len(sizes)), np.searchsorted(cuts, breaks, side="right")))
        order = np.lexsort((self.start, self.text))
        self.start, self.text = self.start[order], self.text[order]
        last = np.diff(self.text, append=len(sizes)) > 0
        self.end = np.where(last, cuts[self.text], np.roll(self.start, -1) - 1)
        self.stop = np.where(last, self.end, self.end + 1)
        inside = np.searchsorted(found.start, np.column_stack((self.start, self.end)))
        self.n_words = inside[:, 1] - inside[:, 0]
        self.last = found.end[np.maximum(inside[:, 1] - 1, 0)] if len(found.end) else np.zeros(len(self.start), np.int64)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each line."""
        sums = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return sums[self.end] - sums[self.start]

    def repeats(self) -> np.ndarray:
        """Whether a line has a word and equals an earlier one of its text."""
        filled = np.flatnonzero(self.n_words)
        hashes = Words(self.data, self.start[filled], self.end[filled], np.zeros(1, np.int64)).hashes()
        out = np.zeros(len(self.start), dtype=bool)
        out[filled] = True
        own = hashes + mix(self.text[filled].astype(np.uint64) + np.uint64(1))
        out[filled[np.unique(own, return_index=True)[1]]] = False
        return out

    def failed(self) -> np.ndarray:
        """Whether a line has words and fails for its punctuation, as navigation or as boilerplate."""
        marks = _IS_SYMBOL[self.data]
        ending = np.isin(self.data, [33, 63])
        marks[1:] |= ending[1:] & ending[:-1]
        bad = self.count(marks) > MAX_MARKS * self.n_words
        for i in np.flatnonzero((self.n_words > 0) & (self.n_words <= MENU_WORDS) & ~bad):
            # The last four bytes hold the last character.
            bad[i] = self.data[max(self.last[i] - 4, self.start[i]):self.last[i]].tobytes().decode(errors="ignore")[-1:].isalnum()
        phrases = np.array([m.start() for m in _PHRASE.finditer(self.data.tobytes().translate(_LOWER))], dtype=np.int64)
        spots = np.zeros(len(self.data), dtype=bool)
        spots[phrases] = True
        return (self.n_words > 0) & (bad | (self.count(spots) > 0) & (self.n_words <= BOILERPLATE_WORDS))

    def without(self, failed: np.ndarray) -> pa.Array:
        """The texts without these lines and their line breaks."""
        size = self.stop - self.start
        kept = self.data[np.repeat(~failed, size)]
        sizes = np.bincount(self.text, weights=size * ~failed, minlength=self.text[-1] + 1).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(kept.tobytes()))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]


def _measure(texts: pa.Array) -> list[pa.Array]:
    """The measures of each text, and the text without its failed lines."""
    found = words(texts)
    lines = Lines(found, np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64))
    failed = lines.failed()

    def within(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return _sums(sums[found.end] - sums[found.start], found.first)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(lines.text, weights=values, minlength=len(texts)).astype(np.int64)

    # Every byte but those that continue a character starts one.
    return [*map(pa.array, (found.counts(), within(found.data & 0xC0 != 0x80), within(_IS_SYMBOL[found.data]),
                            by_text(lines.repeats()), repeated_words(found), by_text(lines.n_words * failed))), lines.without(failed)]


def clean(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.3) -> DataFrame:
    """(doc_id, six measures, base_failed, kept, text) for every row of ``docs``; ``text`` lacks the failed lines.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one)
    and ``n_repeat_words`` (words in repeated windows of three) are counted before the cleaning, ``n_lost_words`` went
    with failed lines. ``base_failed``: under ``min_words`` words, or more than the share ``max_repeated`` of them
    repeated. ``kept``: neither that, nor more than the share ``max_lost`` lost. A null text counts as empty; repeated
    rows are kept. Only ``doc_id`` and ``text`` are read.
    """
    names = ["doc_id", *MEASURES, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                *measures, text = _measure(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *measures, text.cast(pa.string())], names)

    schema = ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES), "text string"])
    base = F.expr(f"n_words < {int(min_words)} or n_repeat_words > {float(max_repeated)}D * n_words")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
            .withColumn("base_failed", base)
            .withColumn("kept", F.expr(f"not base_failed and n_lost_words <= {float(max_lost)}D * n_words"))
            .select("doc_id", *MEASURES, "base_failed", "kept", "text"))

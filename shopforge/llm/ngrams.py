"""Scores of texts under a smoothed bigram model kept in Elias-Fano tries, one for each share of its words and pairs.

The model is interpolated: P(word | before) = (1 - s) * count of the pair / count of ``before`` + s * P(word), where
the share s of single words falls as ``before`` gets more frequent. It adds up to 1 over the vocabulary and one unknown
word, but for the rounding of counts from 2048 on, which is under a thousandth.

Texts are read in pieces, and each piece asks once for each distinct word and pair it holds, however often they occur.
The answers meet again in the piece. A frequent word's pairs are spread over all buckets, so no task and no list on the
driver grows with its count.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopforge.llm.words import mix, pieces, words
from shopforge.session import materialize

#: Text bytes of a piece. A longer single text is a piece of its own.
PIECE_BYTES = 1 << 20
#: Text bytes whose distinct words and pairs one task holds at once.
BUCKET_BYTES = 12 << 20
#: The share of single words in the model after very frequent words, and the count after which it is halfway there.
SINGLE_SHARE, SINGLE_COUNT = 0.2, 5
#: Stand for the begin and the end of a text among word hashes.
BEGIN, END = np.uint64(1), np.uint64(2)
_HALF = np.uint64(32)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped temporary file that goes away with it."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        return np.memmap(file, dtype=values.dtype, mode="r+", shape=values.shape)


class EliasFano:
    """A sorted sequence of distinct numbers: low bits in whole bytes, high bits as unary gaps in a bit vector."""

    def __init__(self, values: np.ndarray, low_bits: int):
        self.low_bits, self.n = low_bits, len(values)
        width = next(w for w in (8, 16, 32, 64) if w >= low_bits)
        self.low = _mapped((values & np.uint64((1 << low_bits) - 1)).astype(f"u{width // 8}"))
        high = (values >> np.uint64(low_bits)).astype(np.int64)
        self.highest = int(high[-1]) if self.n else -1
        bits = np.zeros((self.n + self.highest + 2 + 63) // 64 * 64, dtype=np.uint8)
        bits[high + np.arange(self.n)] = 1
        words_ = np.packbits(bits, bitorder="little").view("<u8")
        self.bits = _mapped(words_)
        #: Zeros before each 64 bits.
        self.zeros = _mapped(np.concatenate(([0], np.cumsum(64 - np.bitwise_count(words_).astype(np.int64)))))

    def start(self, high: np.ndarray) -> np.ndarray:
        """The place of the first number whose high bits are ``high`` or more: the ones before that many zeros."""
        word = np.maximum(np.searchsorted(self.zeros, high, side="left") - 1, 0)
        left, free = high - self.zeros[word], ~self.bits[word]
        at = np.zeros(len(high), dtype=np.int64)
        for step in (32, 16, 8, 4, 2, 1):  # halves the bits that hold the last of these zeros
            below = np.bitwise_count((free >> at.astype(np.uint64)) & np.uint64((1 << step) - 1)).astype(np.int64)
            go = below < left
            left, at = np.where(go, left - below, left), np.where(go, at + step, at)
        return np.where(high > 0, word * 64 + at - (high - 1), 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The places of these numbers, or -1: a search among the low bits of those with the same high bits."""
        if not self.n:
            return np.full(len(values), -1)
        high = np.minimum((values >> np.uint64(self.low_bits)).astype(np.int64), self.highest + 1)
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        a, end = self.start(high), np.where(high > self.highest, 0, self.start(np.minimum(high, self.highest) + 1))
        b = end.copy()
        while (open_ := a < b).any():
            middle = (a + b) >> 1
            right = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
        return np.where((a < end) & (self.low[np.minimum(a, self.n - 1)] == low), a, -1)


def _low_bits(n: int, bits: int) -> int:
    return max(1, bits - max(n, 1).bit_length())


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: their 11 leading binary digits and how many digits follow; exact below 2048."""
    more = np.maximum(np.frexp(counts.astype(np.float64))[1] - 11, 0).astype(np.int64)
    return (more << 11 | counts.astype(np.int64) >> more).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The counts that ``quantise`` kept."""
    return (codes.astype(np.int64) & 2047) << (codes.astype(np.int64) >> 11)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight together."""
    columns = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(columns).tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(width, -1).T).reshape(-1).view(kind)


class Trie:
    """Words with their counts in training, and the words that follow each of them with quantised counts.

    A pair is known by 32 bits of each word's hash; among the pairs of one bucket, that tells them apart.
    """

    def __init__(self, word: np.ndarray, count: np.ndarray, first: np.ndarray, then: np.ndarray, pair_count: np.ndarray):
        """Of training words and pairs, which may repeat; all counts are above 0."""
        found, place = np.unique(word, return_inverse=True)
        self.words = EliasFano(found, _low_bits(len(found), 64))
        self.count = _mapped(np.bincount(place, weights=count, minlength=len(found)).astype(np.uint64))
        pairs, place = np.unique(first.astype(np.uint64) << _HALF | then, return_inverse=True)
        high = pairs >> _HALF
        new = np.diff(high, prepend=high[:1]) > 0
        self.leaders = EliasFano(np.unique(high), _low_bits(len(pairs), 32))
        # Followers are numbered from their first word's place on, so that they rise over the whole level.
        self.followers = EliasFano(np.cumsum(new).astype(np.uint64) << _HALF | pairs & np.uint64(0xFFFFFFFF), 32)
        self.codes = _mapped(quantise(np.bincount(place, weights=pair_count, minlength=len(pairs))))

    def find_words(self, word: np.ndarray) -> np.ndarray:
        """Each word's count in training."""
        at = self.words.find(word)
        return np.where(at >= 0, self.count[at], 0).astype(np.uint64) if self.words.n else np.zeros(len(word), np.uint64)

    def find_pairs(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        """Each pair's quantised count in training."""
        if not len(self.codes):
            return np.zeros(len(first), dtype=np.uint16)
        at = self.leaders.find(first.astype(np.uint64))
        pair = self.followers.find(np.maximum(at, 0).astype(np.uint64) << _HALF | then)
        return np.where((at >= 0) & (pair >= 0), self.codes[pair], 0).astype(np.uint16)


class Piece:
    """The distinct words and pairs of some texts, in order, and where each token has its own.

    ``row`` comes from ``_read``. ``word`` and ``pair`` hold one place for each token, ``first`` and ``then`` the
    places of a pair's words.
    """

    def __init__(self, row: dict, buckets: int):
        ends = np.concatenate(([0], np.cumsum(np.frombuffer(row["sizes"], dtype=np.uint32), dtype=np.int64)))
        texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(zstandard.decompress(row["texts"])))
        found = words(texts, lower=True)
        self.sizes = found.counts() + 1
        inner = np.ones(self.sizes.sum() + 1, dtype=bool)
        inner[np.cumsum(self.sizes) - 1] = inner[-1] = False
        token = np.full(len(inner), END)
        token[inner], token[-1] = found.hashes(), BEGIN
        self.words, place = np.unique(token, return_inverse=True)
        self.word = place[:-1]
        before = np.roll(self.word, 1)
        before[np.cumsum(self.sizes) - self.sizes] = place[-1]
        pairs, self.pair = np.unique(before << 32 | self.word, return_inverse=True)
        self.first, self.then = pairs >> 32, pairs & 0xFFFFFFFF
        self.train = np.frombuffer(row["train"], dtype=bool)
        spread = mix(self.words)
        self.word_bucket = (spread % np.uint64(buckets)).astype(np.int32)
        # Both words choose a pair's bucket, so that a frequent word's pairs are spread.
        self.pair_bucket = ((spread[self.first] + self.words[self.then]) % np.uint64(buckets)).astype(np.int32)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in training; the begin counts once for each text."""
        train = np.repeat(self.train, self.sizes)
        count = np.bincount(self.word[train], minlength=len(self.words))
        count[np.searchsorted(self.words, BEGIN)] = self.train.sum()
        return count.astype(np.uint32), np.bincount(self.pair[train], minlength=len(self.first)).astype(np.uint32)


def _read(docs: DataFrame) -> DataFrame:
    """(piece, doc_ids, train, sizes, texts, bytes): the texts in numbered pieces, compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, size=PIECE_BYTES):
                texts = [t or b"" for t in piece.column("text").cast(pa.binary()).to_pylist()]
                sizes = np.array([len(t) for t in texts], dtype=np.uint32)
                train = piece.column("train").to_numpy(zero_copy_only=False).astype(bool)
                packed = (train.tobytes(), sizes.tobytes(), zstandard.compress(b"".join(texts), 3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([piece.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x], pa.binary()) for x in packed), pa.array([int(sizes.sum(dtype=np.int64))])],
                    ["piece", "doc_ids", "train", "sizes", "texts", "bytes"])
                number += 1

    return docs.mapInArrow(run, "piece long, doc_ids array<long>, train binary, sizes binary, texts binary, bytes long")


def _ask(texts: DataFrame, buckets: int) -> DataFrame:
    """(bucket, piece, words, counts, first, then, pair_counts, pairs): each piece's distinct words and pairs by bucket."""
    names = ["bucket", "piece", "words", "counts", "first", "then", "pair_counts", "pairs"]

    def ask(row: dict) -> pa.RecordBatch:
        piece = Piece(row, buckets)
        count, pair_count = piece.counts()
        short = (piece.words >> _HALF).astype(np.uint32)
        word, pair = (np.argsort(b, kind="stable") for b in (piece.word_bucket, piece.pair_bucket))
        every = np.arange(buckets + 1)
        word_cut, pair_cut = np.searchsorted(piece.word_bucket[word], every), np.searchsorted(piece.pair_bucket[pair], every)
        out = []
        for i in np.flatnonzero(np.diff(word_cut) + np.diff(pair_cut)):
            w, p = word[word_cut[i]:word_cut[i + 1]], pair[pair_cut[i]:pair_cut[i + 1]]
            out.append((int(i), row["piece"], _pack(np.diff(piece.words[w], prepend=np.uint64(0))), _pack(count[w]),
                        _pack(np.diff(short[piece.first[p]], prepend=np.uint32(0))), _pack(short[piece.then[p]]), _pack(pair_count[p]), len(p)))
        kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 5, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield ask(batch.slice(i, 1).to_pylist()[0])

    return texts.select("piece", "train", "sizes", "texts").mapInArrow(
        run, "bucket int, piece long, words binary, counts binary, first binary, then binary, pair_counts binary, pairs long")


def _answer(table: pa.Table) -> pa.Table:
    """Builds a bucket's trie from its training counts, and looks up what each piece asks for.

    One more row, without a piece, has the bucket's training tokens and distinct words.
    """
    def column(name: str, kind: type, rising: bool = False) -> list[np.ndarray]:
        found = [_unpack(b.as_py(), kind) for b in table[name]]
        return [np.cumsum(f, dtype=kind) for f in found] if rising else found

    word, first = column("words", np.uint64, True), column("first", np.uint32, True)
    word_ends, pair_ends = (np.cumsum([len(x) for x in c])[:-1] for c in (word, first))
    word, first = np.concatenate(word), np.concatenate(first)
    count, then, pair_count = (np.concatenate(column(c, np.uint32)) for c in ("counts", "then", "pair_counts"))
    known, paired = count > 0, pair_count > 0
    trie = Trie(word[known], count[known], first[paired], then[paired], pair_count[paired])
    step = 1 << 17
    counts = [trie.find_words(word[a:a + step]) for a in range(0, len(word), step)]
    codes = [trie.find_pairs(first[a:a + step], then[a:a + step]) for a in range(0, len(first), step)]
    counts, codes = np.concatenate([np.zeros(0, np.uint64), *counts]), np.concatenate([np.zeros(0, np.uint16), *codes])
    begins = trie.words.find(np.array([BEGIN]))[0] >= 0
    return pa.table({
        "piece": pa.array([*table["piece"].to_pylist(), None], pa.int64()), "bucket": pa.array([*table["bucket"].to_pylist(), None], pa.int32()),
        "counts": pa.array([*map(_pack, np.split(counts, word_ends)), None], pa.binary()),
        "codes": pa.array([*map(_pack, np.split(codes, pair_ends)), None], pa.binary()),
        "tokens": pa.array([None] * len(table) + [int(count[word != BEGIN].sum(dtype=np.int64))], pa.int64()),
        "distinct": pa.array([None] * len(table) + [trie.words.n - int(begins)], pa.int64())})


def _score_piece(table: pa.Table, buckets: int, divisor: float) -> pa.Table:
    """Scores of a piece's texts from the counts of its words and pairs."""
    rows = table.to_pylist()
    row = next(r for r in rows if r["texts"] is not None)
    piece = Piece(row, buckets)
    answers = sorted((r["bucket"], r["counts"], r["codes"]) for r in rows if r["codes"] is not None)
    count, codes = np.empty(len(piece.words)), np.empty(len(piece.first), dtype=np.uint16)
    count[np.argsort(piece.word_bucket, kind="stable")] = np.concatenate([_unpack(c, np.uint64) for _, c, _ in answers])
    codes[np.argsort(piece.pair_bucket, kind="stable")] = np.concatenate([_unpack(c, np.uint16) for _, _, c in answers])
    single, before = (count + 0.5) / divisor, count[piece.first]
    share = np.where(before > 0, SINGLE_SHARE + (1 - SINGLE_SHARE) * SINGLE_COUNT / (before + SINGLE_COUNT), 1)
    pair = np.log10((1 - share) * restore(codes) / np.maximum(before, 1) + share * single[piece.then])
    text = np.repeat(np.arange(len(piece.sizes)), piece.sizes)

    def add_up(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=values, minlength=len(piece.sizes))

    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "train": piece.train, "n_tokens": piece.sizes,
                     "n_known": add_up(count[piece.word] > 0).astype(np.int64),
                     "base_score": add_up(np.log10(single)[piece.word]), "score": add_up(pair[piece.pair])})


def score(docs: DataFrame, train: str) -> DataFrame:
    """(doc_id, train, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``train`` is a SQL condition on a row's columns: rows for which it is true are learned from. Tokens are the
    words, with A-Z lower-cased, and one end. ``base_score`` is the log10 probability under single words with
    half a count added to each, ``score`` that under the bigram model. A null text counts as empty; repeated
    rows are learned from each time. Without training rows every token is unknown.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(f"coalesce({train}, false)").alias("train"))
    texts = materialize(_read(rows), "text-pieces")
    buckets = (texts.agg(F.sum("bytes")).first()[0] or 0) // BUCKET_BYTES + 1
    answers = materialize(_ask(texts, buckets).groupBy("bucket").applyInArrow(
        _answer, "piece long, bucket int, counts binary, codes binary, tokens long, distinct long"), "text-answers")
    n, distinct = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    divisor = n + 0.5 * (distinct + 1)
    both = texts.drop("bytes").unionByName(
        answers.where("piece is not null").select("piece", "bucket", "counts", "codes"), allowMissingColumns=True)
    return both.groupBy("piece").applyInArrow(
        lambda table: _score_piece(table, buckets, divisor),
        "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")

"""Benchmark passages in training documents, found by spaced seeds so that a few changed words don't hide them.

A fixed mask picks some of the next words and ignores the others. Hashes of the picked words are joined between
documents and benchmark items; each hit gives an alignment, which is then compared word by word. The mask below
finds every alignment of 13 words of which up to two, anywhere, were replaced: no two places spoil all of its six
placements there. It has the most words that a single mask with this property can have.

Shorter items have too few placements for that. From eight words on, their first eight words are taken as four pairs,
two of which stay whole under two changes, so every two pairs make a mask. Still shorter items are found if unchanged.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopforge.session import materialize

#: Positions that the mask looks at, from a window's first word on.
MASK = (0, 1, 3, 6, 7)
#: Words that are compared at once, and how many of them may differ.
OVERLAP_WORDS, MAX_CHANGED = 13, 2
#: Items with fewer words are found only as exact copies, since two changes would leave too little of them.
MIN_CHANGED_WORDS = 8
#: Most benchmark seeds (about 50 bytes each) that are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_SEEDS = 1_000_000


def _words(text: str = "text") -> Column:
    """Lower-cased words; spaces and ASCII punctuation separate them and don't count."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for an item of ``size`` words, fewer than 13: one of them, put on its first word, meets no changed word."""
    if size < MIN_CHANGED_WORDS:
        return [tuple(range(size))]
    return [a + b for a, b in combinations([(i, i + 1) for i in range(0, MIN_CHANGED_WORDS, 2)], 2)]


def _seeds(rows: DataFrame, key: str, position: str, masks: list[tuple[int, ...]], first_only: bool = False) -> DataFrame:
    """(key, position, seed) for every placement of each mask in ``text``, or for those on its first word."""
    hashed = rows.select(key, F.transform(_words(), lambda w: F.xxhash64(w)).alias("h"))

    def placed(mask: tuple[int, ...], value: str, kind: str) -> str:
        picked = ", ".join(f"h[i + {p}]" for p in mask)
        last = 0 if first_only else f"size(h) - {mask[-1] + 1}"
        return (f"if(size(h) > {mask[-1]}, transform(sequence(0, {last}), i -> {value.format(f'xxhash64({picked})')}), "
                f"cast(array() as array<{kind}>))")

    if len(masks) == 1:  # plain numbers cost less than structs
        return hashed.select(key, F.posexplode(F.expr(placed(masks[0], "{}", "bigint"))).alias(position, "seed"))
    seeds = (placed(m, f"struct(i as {position}, {{}} as seed)", f"struct<{position}:int,seed:bigint>") for m in masks)
    return hashed.select(key, F.expr(f"inline(concat({', '.join(seeds)}))"))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, doc_start, n_words, n_changed): the best alignment of each item found in each document.

    ``doc_start`` is the place, counted in words, where the item would start in the document (negative if its
    first words are missing there); of ``n_words`` aligned words, ``n_changed`` differ. A pair is reported if
    13 aligned words in a row, or a shorter item as a whole, have at most two changes; an item under eight words
    must be unchanged. Items without words and rows without an id or text have no overlap. Copies of a document
    each report theirs.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    size = F.size(_words())
    short = sorted(r[0] for r in items.select(size.alias("n")).where(f"n between 1 and {OVERLAP_WORDS - 1}").distinct().collect())
    item_seeds, masks = _seeds(items.where(size >= OVERLAP_WORDS), "item_id", "item_at", [MASK]), [MASK]
    for n in short:
        item_seeds = item_seeds.union(_seeds(items.where(size == n), "item_id", "item_at", short_masks(n), first_only=True))
        masks += [m for m in short_masks(n) if m not in masks]
    item_seeds = materialize(item_seeds.distinct(), "benchmark-seeds")
    small = item_seeds.count() <= MAX_BROADCAST_SEEDS
    hits = _seeds(docs, "doc_id", "doc_at", masks).join(F.broadcast(item_seeds) if small else item_seeds, "seed")
    hits = materialize(hits.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("doc_start"))
                       .distinct(), "benchmark-hits")
    item_words = items.select("item_id", _words().alias("item"))
    aligned = hits.join(F.broadcast(item_words) if small else item_words, "item_id")
    same = F.expr("transform(sequence(greatest(0, -doc_start), least(size(item), size(words) - doc_start) - 1), "
                  "i -> words[doc_start + i] = item[i])")
    # Exploding an array of one value computes it once; a plain column would be put into the lambdas below.
    compared = (docs.join(aligned, "doc_id")
                .select("doc_id", "item_id", "doc_start", "item", F.explode(F.array(_words())).alias("words"))
                .where("doc_start < size(words)")
                .select("doc_id", "item_id", "doc_start", F.size("item").alias("size"), F.explode(F.array(same)).alias("same"))
                .withColumn("window", F.least(F.lit(OVERLAP_WORDS), "size"))
                .where(f"size(same) >= window and exists(sequence(1, size(same) - window + 1), i -> "
                       f"size(filter(slice(same, i, window), x -> not x)) <= if(size < {MIN_CHANGED_WORDS}, 0, {MAX_CHANGED}))"))
    changed = F.size(F.filter("same", lambda x: ~x))
    best = F.min_by(F.struct("doc_start", F.size("same").alias("n_words"), changed.alias("n_changed")),
                    F.struct(changed - F.size("same"), "doc_start"))
    return compared.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def keep_clean(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_CHANGED_WORDS) -> DataFrame:
    """The rows, with all of their columns, of documents that hold no benchmark passage; rows without an id stay.

    Items of fewer than ``min_words`` words are everyday phrases and reject nothing; ``overlaps`` reports them.
    """
    found = overlaps(docs, benchmark.where(F.size(_words()) >= min_words)).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)

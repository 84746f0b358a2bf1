"""Language identification by compression: the language whose sample text helps zstandard most is predicted."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: A smallest size that is less than this share below the second smallest is too close to call.
MIN_MARGIN = 0.01
#: Bytes compressed at once. In a longer run a text's own history replaces the sample, and the languages' sizes converge.
PIECE_BYTES = 16 << 10
#: Parts of a language whose texts are ranked apart, step by step.
RANKED_PARTS = (256, 16, 1)
_NO_LETTERS = re.compile(r"[\W\d_]+")


def learn(docs: DataFrame, docs_per_language: int = 256, piece_chars: int = 1000) -> list[tuple[str, bytes]]:
    """(language, sample text) for each non-null ``lang``, most frequent language first.

    The sample is bounded: one piece of up to ``piece_chars`` characters from each of up to
    ``docs_per_language`` different texts, both chosen by hashes of the text, so copies count once. Null and
    empty texts are left out.
    """
    room = F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1
    labelled = docs.where("lang is not null and text <> ''").select("lang", F.xxhash64("text").alias("h"), "text")
    chosen = labelled.select("lang", "h").distinct()
    # The smallest hashes of small parts come first, then those of larger ones, so no task ranks a whole language.
    for parts in RANKED_PARTS:
        rank = F.row_number().over(Window.partitionBy("lang", F.pmod("h", F.lit(parts))).orderBy("h"))
        chosen = chosen.withColumn("n", rank).where(F.col("n") <= docs_per_language).select("lang", "h")
    chosen = F.broadcast(chosen)
    pieces = labelled.join(chosen, ["lang", "h"]).groupBy("lang", "h").agg(
        F.min(F.col("text").substr((F.pmod("h", room) + 1).cast("int"), F.lit(piece_chars))).alias("piece"))
    sample = pieces.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("h", "piece"))).alias("pieces"))
    found = sample.join(labelled.groupBy("lang").count(), "lang").orderBy(F.desc("count"), "lang").collect()
    return [(r["lang"], "\n".join(_plain(p["piece"]) for p in r["pieces"]).encode()) for r in found]


def _plain(text: str) -> str:
    """Lower-case letters, with one space for whatever else stands between them."""
    return _NO_LETTERS.sub(" ", text.lower())


class Judge:
    """Compresses texts, piece by piece, with each language's sample as a raw-content dictionary."""

    def __init__(self, model: list[tuple[str, bytes]], level: int = 6):
        self.languages = []
        for language, sample in model:
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.languages.append((language, zstandard.ZstdCompressor(
                level=level, dict_data=content, write_content_size=False, write_dict_id=False)))

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin); of equally small sizes the more frequent language wins.

        The sizes are code lengths, so the score is the probability they give the chosen language, at a
        resolution of a byte; the margin is by how large a share the second smallest size is undercut.
        """
        plain = _plain(text or "")
        if not self.languages or not any(map(str.isalpha, plain)):
            return UNDETERMINED, 0.0, 0.0
        data = plain.encode()
        parts = [data[a:a + PIECE_BYTES] for a in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in parts) for _, c in self.languages]
        best, *others = sorted(sizes)
        score = 1 / sum(2.0 ** -min(8 * (s - best), 1000) for s in sizes)
        return self.languages[sizes.index(best)][0], score, 1 - best / others[0] if others else 1.0


def classify(docs: DataFrame, model: list[tuple[str, bytes]], min_margin: float = MIN_MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, margin, accepted) for every row, from its whole text alone.

    ``lang_pred`` is ``und``, with score 0 and not accepted, if the text is null or has no letter. Texts with
    a margin under ``min_margin`` keep their prediction but are not accepted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(model)
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column("text")]
            language, score, margin = (list(c) for c in zip(*found)) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64()),
                 pa.array(margin, pa.float64()), pa.array([m >= min_margin for m in margin], pa.bool_())],
                ["doc_id", "lang_pred", "score", "margin", "accepted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, margin double, accepted boolean")


def keep_identified(docs: DataFrame, model: list[tuple[str, bytes]], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows, with all of their columns, whose language ``classify`` accepts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = Judge(model)
        for batch in batches:
            keep = [judge(t.as_py())[2] >= min_margin for t in batch.column("text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

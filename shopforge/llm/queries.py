"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge.llm import (contamination, language, mixing, neighbours, ngrams, quality, secrets, sharding, simhash,
                           substrings, urls)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates (4-word shingles, up to 4 bits apart)."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


#: Rules for hosts and paths: a country of hosts is blocked but for one section, and the reverse.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's url."""
    return urls.judge(_table(spark, folder, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector id."""
    return neighbours.search(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def _fold(folds: int) -> Column:
    """Which fold of documents an id falls in: crc32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; documents of fold 2 of 4 are held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.learn(docs.where(_fold(4) != 2))
    found = language.classify(docs, model)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "margin", "accepted")


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts by kind and all spans as kind:start:end.

    With a folder for the ledger, only contents that no earlier run has scanned are scanned.
    """
    docs = _table(spark, folder, "documents")
    found = secrets.findings_since(docs, ledger) if ledger else secrets.findings(docs)
    text = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(text, 256).alias("base_sha256"),
                        text.alias("spans"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with up to two changed words in any 13."""
    return contamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of equal row counts, copies together."""
    placed = sharding.assign(_table(spark, folder, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance to be drawn for a corpus of half the tokens with flatter shares, and the draw."""
    return mixing.mix(_table(spark, folder, "documents"), keep=0.5, flatten=0.7)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that no earlier passage of 20 words covers."""
    return substrings.remove_repeats(_table(spark, folder, "documents"), k=20)[0]


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document; fold 1 of 5 is held out from training."""
    found = ngrams.score(_table(spark, folder, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1")
    return found.select("doc_id", F.coalesce(_fold(5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document's words and lines, and whether it is kept once bad lines are removed."""
    found = quality.clean(_table(spark, folder, "documents"))
    return found.select("doc_id", *quality.MEASURES, "base_failed", "kept")

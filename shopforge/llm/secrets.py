"""Secret scans over all versions of texts, each distinct content scanned once per version of the rules.

Texts are addressed by their SHA-256. A ledger has one row for each content and rule version already scanned,
with its findings; a scan looks only at contents that the ledger lacks, and findings are joined back to every
document or path that holds the content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopforge.session import materialize
from shopforge.sources.folders import names_in

#: (kind, pattern, the group whose length counts, its least length), in the order of findings at one place.
RULES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RULES_VERSION = "1"

SPAN = "struct<start:bigint,kind_no:int,kind:string,end:bigint>"


def blob(text: str = "text") -> Column:
    """The address of a text; a null text has that of the empty one."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _matches(number: int, pattern: str) -> Column:
    """A rule's matches in ``text``, each with the length of what stands between it and the one before."""
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))
    return F.when(F.size(found) > 0, F.struct(F.lit(number).alias("kind_no"),
                                              F.arrays_zip(between.alias("gap"), found.alias("match")).alias("found")))


def scan(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Ledger rows (blob, rules_version, spans) for the contents of ``docs`` that ``ledger`` doesn't have yet.

    ``spans`` holds (start, kind_no, kind, end) in code points, end exclusive, by start and then kind; it is
    empty for a content without findings. Matches of a kind never overlap; those that are too short are dropped.
    """
    contents = docs.select(blob().alias("blob"), "text")
    if ledger is not None:
        seen = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob")
        contents = contents.join(seen, "blob", "left_anti")
    texts = contents.where("text <> ''").dropDuplicates(["blob"])
    rules = F.array(*(_matches(i, pattern) for i, (_, pattern, _, _) in enumerate(RULES)))
    found = (texts.select("blob", F.explode(F.filter(rules, F.isnotnull)).alias("rule"))
             .select("blob", "rule.kind_no", F.posexplode("rule.found").alias("n", "part"))
             .select("blob", "kind_no", "n", "part.match", F.length("part.match").alias("size"),
                     F.length("part.gap").alias("gap")))
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "kind_no").orderBy("n"))
    kind, long_enough = F.lit(None).cast("string"), F.lit(False)
    for i, (name, pattern, group, least) in enumerate(RULES):
        kind = F.when(F.col("kind_no") == i, name).otherwise(kind)
        size = F.length(F.regexp_extract("match", pattern, group)) if group else F.col("size")
        long_enough = F.when(F.col("kind_no") == i, size >= least).otherwise(long_enough)
    spans = (found.withColumn("end", end).where(long_enough)
             .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("size")).alias("start"), "kind_no", kind.alias("kind"), "end"))).alias("spans")))
    return contents.select("blob").distinct().join(spans, "blob", "left").select(
        "blob", F.lit(RULES_VERSION).alias("rules_version"),
        F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def _joined(docs: DataFrame, known: DataFrame) -> DataFrame:
    # Only contents with findings are looked up: the rest has none.
    known = known.where(F.size("spans") > 0).select("blob", "spans")
    return docs.select("doc_id", blob().alias("blob")).join(known, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def findings(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """(doc_id, blob, spans) for every row of ``docs``, after scanning what the ledger lacks.

    Copies share one scan. A null text counts as empty; repeated rows are kept; only ``doc_id`` and ``text``
    are read.
    """
    fresh = materialize(scan(docs, ledger), "secrets-ledger")
    return _joined(docs, fresh if ledger is None else fresh.unionByName(
        ledger.where(F.col("rules_version") == RULES_VERSION).select(*fresh.columns)))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What all scans that ended well have added to the ledger in ``folder``; no rows if there are none."""
    scans = [f"{folder}/{name}" for name in names_in(spark, folder) if "_SUCCESS" in names_in(spark, f"{folder}/{name}")]
    schema = f"blob string, rules_version string, spans array<{SPAN}>"
    return spark.read.schema(schema).parquet(*scans) if scans else spark.createDataFrame([], schema)


def findings_since(docs: DataFrame, folder: str) -> DataFrame:
    """``findings`` with the ledger in ``folder``, to which each run adds the contents that it was the first to scan.

    Two runs at once may scan the same content; it then has equal rows, which count once.
    """
    spark = docs.sparkSession
    scan(docs, read_ledger(spark, folder)).write.parquet(f"{folder}/scan-{uuid.uuid4().hex}")
    known = read_ledger(spark, folder).where(F.col("rules_version") == RULES_VERSION)
    return _joined(docs, known.where(F.size("spans") > 0).dropDuplicates(["blob"]))

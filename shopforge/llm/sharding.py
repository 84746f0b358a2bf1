"""Even shards that keep linked documents together, by balanced label propagation.

Members of groups start in shards drawn by a hash. In each round they ask to move to the shard that holds most
of their group, and a shard takes in only as much as it has room for. Documents without links then fill every
shard up to its exact share, so shard sizes differ by one row at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopforge.session import materialize


def _draw(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the parts only."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def propagate(members: DataFrame, shards: int, room: float, rounds: int = 4) -> DataFrame:
    """(key, link, shard) after up to ``rounds`` rounds over ``members`` (key, link), where ``link`` names the group.

    A group's homes are the shards with its largest parts: one, or as many as it fills if it is larger than a
    shard. Members elsewhere ask for a home; while more ask than fit into ``room`` rows, groups are drawn by lot.
    The last round takes in all.
    """
    state = materialize(members.select("key", "link", F.floor(_draw("key", F.lit(0)) * shards).cast("int").alias("shard")),
                        "shard-labels")
    for number in range(1, rounds + 1):
        parts = state.groupBy("link", "shard").agg(F.count("*").alias("n"))
        homes = parts.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("n", "shard")), False).alias("parts"),
                                          F.sum("n").alias("n")).select(
            "link", (F.col("n") > room).alias("large"),
            F.slice("parts.shard", F.lit(1), F.ceil(F.col("n") / room).cast("int")).alias("homes"))
        # Read back from a table, so that adaptive execution can split a group that very many documents share.
        asks = state.join(materialize(homes, "shard-homes"), "link").withColumn(
            "wish", F.when(F.array_contains("homes", F.col("shard")), F.col("shard"))
            .otherwise(F.expr("homes[cast(pmod(key, size(homes)) as int)]")))
        flows = asks.groupBy("shard", "wish").agg(F.count("*").alias("n")).collect()  # shards squared at most
        held, asked = [0] * shards, [0] * shards
        for shard, wish, n in flows:
            held[shard] += n
            asked[wish] += n * (shard != wish)
        if not any(asked):
            break
        share = [1.0 if number == rounds or not a else min(1.0, max(0.0, room - h) / a) for h, a in zip(held, asked)]
        lot = F.when(F.col("large"), _draw("key", F.lit(number))).otherwise(_draw("link", F.lit(number)))
        accepted = lot < F.array(*map(F.lit, share))[F.col("wish")]
        state = materialize(asks.select("key", "link", F.when(accepted, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
                            "shard-labels")
    return state


def assign(docs: DataFrame, shards: int = 40, rounds: int = 4) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``; row counts of shards differ by one at most.

    Documents with equal texts are linked. ``size`` is the text's UTF-8 bytes plus 16 (null: none), ``slot`` counts
    a shard's rows from 0 without gaps. Null and repeated ids and repeated rows are placed like any other row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))
                       .withColumn("key", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    groups = materialize(rows.groupBy("link").count().where("count > 1").select("link"), "shard-groups")
    labels = propagate(rows.join(groups, "link").select("key", "link"), shards, max(total / shards, 1), rounds)
    # Rows without links come last, as if in a shard of their own, and are dealt out below.
    ordered = (rows.join(labels.select("key", "shard"), "key", "left")
               .withColumn("label", F.coalesce("shard", F.lit(shards))).drop("shard")
               .repartitionByRange("label", "link", "key").sortWithinPartitions("label", "link", "key")
               .withColumn("at", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "shard-order").withColumns({"part": F.shiftright("at", 33), "at": F.expr("at & 8589934591L")})
    # One row per partition: how many rows stand before it.
    before = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["label"]: r["count"] for r in labels.groupBy(F.col("shard").alias("label")).count().collect()}

    share = [(total * (s + 1)) // shards - total * s // shards for s in range(shards)]
    linked = [counts.get(s, 0) for s in range(shards)]
    start = [0, *accumulate(linked)]
    over = [0, *accumulate(max(0, n - most) for n, most in zip(linked, share))]
    free = [0, *accumulate(max(0, most - n) for n, most in zip(linked, share))]

    def of(values: list[int], index: str) -> Column:
        return F.array(*(F.lit(v).cast("long") for v in values))[F.col(index)]

    place = (ordered.join(before, "part").withColumn("rank", F.col("at") + F.col("before") - of(start, "label"))
             .withColumn("spare", F.col("rank") - of([*share, 0], "label") + of(over, "label")))
    stays = F.col("rank") < of([*share, 0], "label")
    # What a shard can't hold, and then the rows without links, fill the free places of all shards in turn.
    filled = F.size(F.filter(F.array(*(F.lit(v).cast("long") for v in free[1:])), lambda f: f <= F.col("spare")))
    return (place.withColumn("to", F.when(stays, F.col("label")).otherwise(filled))
            .select("doc_id", "size", "text_crc32", F.col("to").alias("shard"),
                    F.when(stays, F.col("rank")).otherwise(
                        F.col("spare") - of(free, "to") + of([min(a, b) for a, b in zip(linked, share)], "to")).alias("slot")))

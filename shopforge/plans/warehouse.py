"""The six published tables as one snapshot: all of them change together, or none does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopforge.session import materialize
from shopforge.sources.contracts import CONTRACTS, overlong, published, schema_of
from shopforge.streaming import sinks
from shopforge.streaming.sinks import BATCH, Batch

#: The ids in each table that name a row of another one.
REFERENCES = {
    "events": {"user_id": "users"},
    "users": {},
    "order_items": {"user_id": "users", "inventory_item_id": "inventory_items"},
    "inventory_items": {"product_id": "products", "product_distribution_center_id": "distribution_centers"},
    "products": {"distribution_center_id": "distribution_centers"},
    "distribution_centers": {},
}


def _orphans(tables: dict[str, DataFrame], name: str) -> int:
    """Rows that name a row which isn't there."""
    rows, missing = tables[name].select(*REFERENCES[name]), F.lit(False)
    for i, (column, other) in enumerate(REFERENCES[name].items()):
        known = tables[other].select(F.col("id").alias(column), F.lit(True).alias(f"found{i}"))
        rows = rows.join(known, column, "left")
        missing = missing | F.col(column).isNotNull() & F.col(f"found{i}").isNull()
    return rows.where(missing).count() if REFERENCES[name] else 0


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Writes a snapshot of the published tables to ``folder`` and reports on each of them.

    ``tables`` holds the rows by table. ``inventory_items`` also has ``line_id``, the order line that a unit was sold for
    (null: unsold), and ``order_items`` has it as its id; a line whose unit isn't written names none. Rows with strings
    over the published lengths go to ``<table>_quarantine`` with the reasons. Readers see the snapshot once all of it is
    written (``read``); a run that fails leaves the one before in place.

    One row per table: its columns, the rows written and quarantined, and ``orphans``, the written rows that name a user,
    inventory item, product or center without a written row.
    """
    batch = Batch(spark, folder, max(sinks.commits(spark, folder), default=-1) + 1)
    written, counts = {}, {}
    for name in sorted(CONTRACTS, key=lambda n: n == "order_items"):  # after the units that they name
        rows = tables[name]
        if name == "order_items":
            rows = rows.drop("inventory_item_id").join(units, "id", "left")
        # Rows are counted while they are written, and a flag lets scans skip blocks without long strings.
        counted, rows = Observation(), rows.withColumn("reasons", overlong(name)).withColumn("fits", F.size("reasons") == 0)
        checked = materialize(rows.observe(counted, F.count_if("fits").alias("written"), F.count_if(~F.col("fits")).alias("quarantined")),
                              f"checked-{name}")
        counts[name], fits = counted.get, checked.where("fits")
        if name == "inventory_items":
            units = fits.where("line_id is not null").select(F.col("line_id").alias("id"), F.col("id").alias("inventory_item_id"))
        written[name] = batch.write(name, published(fits, name))
        batch.write(f"{name}_quarantine", checked.where("not fits").drop("fits"))
    report = [(name, len(CONTRACTS[name]), counts[name]["written"], counts[name]["quarantined"], _orphans(written, name)) for name in CONTRACTS]
    batch.commit(report=report)
    return spark.createDataFrame(report, "table_name string, column_count int, row_count long, quarantined long, orphans long")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the latest complete snapshot."""
    last = max(sinks.commits(spark, folder), default=None)
    if last is None:
        raise FileNotFoundError(f"{folder} has no complete snapshot")
    return sinks.read(spark, folder, table, schema_of(table), only=last).drop(BATCH)

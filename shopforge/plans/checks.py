"""Checks of keys and counts across the six published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables whose ids are 1 to the number of rows.
DENSE = ["events", "users", "order_items", "inventory_items"]
#: (table, column, the table whose id it names, whether it may be null).
REFERENCES = [
    ("events", "user_id", "users", True),
    ("order_items", "user_id", "users", False),
    ("inventory_items", "product_id", "products", False),
    ("products", "distribution_center_id", "distribution_centers", False),
]


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def _id_gaps(table: DataFrame, rows: int) -> DataFrame:
    """Numbers up to ``rows`` that are no row's id, and rows whose id is null, repeated or another number."""
    ids = table.groupBy("id").agg(F.count("*").alias("n"))
    known = F.coalesce(F.col("id").between(1, rows), F.lit(False))
    bad = _total(F.when(~known | (F.col("n") > 1), F.col("n")))
    return ids.agg((F.lit(rows) - F.count_if(known) + bad).alias("violations"))


def _unmatched_units(items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Order items without exactly one sold unit, and sold units without exactly one order item."""
    ordered = items.groupBy(F.col("inventory_item_id").alias("id")).agg(F.count("*").alias("ordered"))
    sold = inventory.where("sold_at is not null").groupBy("id").agg(F.count("*").alias("sold"))
    both = ordered.join(sold, "id", "full").select(*(F.coalesce(c, F.lit(0)).alias(c) for c in ("ordered", "sold")))
    lone = F.when(F.col("sold") != 1, F.col("ordered")).otherwise(0) + F.when(F.col("ordered") != 1, F.col("sold")).otherwise(0)
    return both.agg(_total(lone).alias("violations"))


def _dangling(table: DataFrame, column: str, parent: DataFrame, nullable: bool) -> DataFrame:
    """Rows whose ``column`` is no id of ``parent``. Rows are counted by value first, so a frequent one is one row."""
    used = table.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("n"))
    used = used.where("id is not null") if nullable else used
    return used.join(parent.select("id"), "id", "left_anti").agg(_total(F.col("n")).alias("violations"))


def table_invariants(tables: dict[str, DataFrame]) -> DataFrame:
    """(check_name, rows_checked, violations) for each check of the published ``tables``, by name."""
    rows = {name: table.count() for name, table in tables.items()}
    found = [(f"{name}_ids", name, _id_gaps(tables[name], rows[name])) for name in DENSE]
    found.append(("order_items_sold_units", "order_items", _unmatched_units(tables["order_items"], tables["inventory_items"])))
    found += [(f"{name}_{parent.removeprefix('distribution_')}", name, _dangling(tables[name], column, tables[parent], nullable))
              for name, column, parent, nullable in REFERENCES]
    return reduce(DataFrame.unionByName, (
        df.select(F.lit(check).alias("check_name"), F.lit(rows[name]).cast("long").alias("rows_checked"), "violations")
        for check, name, df in found))

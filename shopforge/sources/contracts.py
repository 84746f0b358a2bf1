"""Contracts of the six published tables and the operator that checks a DataFrame against one.

A contract lists columns in file order with a type, a maximum string length where the target
databases declare one, and whether the column may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (column, type, max length or None, nullable) per table, in published column order.
CONTRACTS: dict[str, list[tuple[str, str, int | None, bool]]] = {
    "events": [
        ("id", "bigint", None, False), ("sequence_number", "int", None, False), ("session_id", "string", 255, False),
        ("created_at", "timestamp_ntz", None, False), ("ip_address", "string", 16, False),
        ("city", "string", 255, True), ("state", "string", 255, True), ("country", "string", 4, True),
        ("zip", "string", 16, True), ("latitude", "double", None, True), ("longitude", "double", None, True),
        ("os", "string", 30, False), ("browser", "string", 30, False), ("traffic_source", "string", 30, False),
        ("user_id", "bigint", None, True), ("uri", "string", 255, False), ("event_type", "string", 30, False),
    ],
    "users": [
        ("id", "bigint", None, False), ("first_name", "string", 255, False), ("last_name", "string", 255, False),
        ("email", "string", 255, False), ("age", "int", None, True), ("city", "string", 255, True),
        ("state", "string", 255, True), ("country", "string", 4, True), ("zip", "string", 16, True),
        ("latitude", "double", None, True), ("longitude", "double", None, True), ("gender", "string", 6, True),
        ("created_at", "timestamp_ntz", None, False), ("traffic_source", "string", 16, True),
    ],
    "order_items": [
        ("id", "bigint", None, False), ("order_id", "bigint", None, False), ("user_id", "bigint", None, False),
        ("inventory_item_id", "bigint", None, True), ("sale_price", "double", None, True),
        ("status", "string", 30, False), ("created_at", "timestamp_ntz", None, False),
        ("returned_at", "timestamp_ntz", None, True), ("shipped_at", "date", None, True),
        ("delivered_at", "date", None, True),
    ],
    "inventory_items": [
        ("id", "bigint", None, False), ("product_id", "bigint", None, False), ("created_at", "date", None, False),
        ("sold_at", "timestamp_ntz", None, True), ("cost", "double", None, True),
        ("product_category", "string", 255, False), ("product_name", "string", 255, False),
        ("product_brand", "string", 255, False), ("product_retail_price", "double", None, False),
        ("product_department", "string", 255, False), ("product_sku", "string", 64, False),
        ("product_distribution_center_id", "bigint", None, False),
    ],
    "products": [
        ("id", "bigint", None, False), ("cost", "double", None, True), ("category", "string", 255, False),
        ("name", "string", 255, False), ("brand", "string", 255, False), ("retail_price", "double", None, False),
        ("department", "string", 255, False), ("sku", "string", 64, False),
        ("distribution_center_id", "bigint", None, False),
    ],
    "distribution_centers": [
        ("id", "bigint", None, False), ("name", "string", 255, False), ("latitude", "double", None, False),
        ("longitude", "double", None, False),
    ],
}

# Distribution key (None: replicated) and sort key of each published table.
LAYOUT = {
    "events": ("session_id", ["created_at", "id"]),
    "users": ("id", ["id"]),
    "order_items": ("user_id", ["created_at", "id"]),
    "inventory_items": ("product_id", ["created_at", "id"]),
    "products": ("id", ["id"]),
    "distribution_centers": (None, ["id"]),
}


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Order and cast ``df`` to a published contract and add ``violations``: the columns whose value
    failed its cast, exceeds its maximum length or is null where the contract forbids it."""
    spec = CONTRACTS[table]
    cols, checks = [], []
    for name, typ, length, nullable in spec:
        raw = F.col(name) if name in df.columns else F.lit(None)
        typed = raw.try_cast(typ) if name in df.columns else F.lit(None).cast(typ)
        cols.append(typed.alias(name))
        checks.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f"{name}: not a {typ}")))
        if length is not None:
            checks.append(F.when(F.length(typed) > length, F.lit(f"{name}: longer than {length}")))
        if not nullable:
            checks.append(F.when(typed.isNull(), F.lit(f"{name}: null")))
    return df.select(*cols, F.array_compact(F.array(*checks)).alias("violations"))


def overlong(table: str) -> Column:
    """The reasons, one per column, why a row's strings don't fit the published lengths; empty if they do."""
    return F.array_compact(F.array(*(F.when(F.length(c) > n, F.lit(f"{c}: longer than {n}")) for c, _, n, _ in CONTRACTS[table] if n)))


def published(df: DataFrame, table: str) -> DataFrame:
    """The columns of a published table, in order and typed."""
    return df.select(*(F.col(c).cast(t).alias(c) for c, t, _, _ in CONTRACTS[table]))


def schema_of(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t, _, _ in CONTRACTS[table])


def conformance_report(conformed: DataFrame, table: str) -> DataFrame:
    """Rows per violation of a conformed table (one row per distinct violation)."""
    v = conformed.select(F.explode("violations").alias("violation"))
    return v.groupBy("violation").agg(F.count(F.lit(1)).alias("violating_rows")).select(
        F.lit(table).alias("table_name"), "violation", "violating_rows")

"""Readers of the raw shop tables and the typed dimension sources built from them.

Every raw table is a Parquet dataset under one folder, ``<root>/<name>.parquet``. Readers select only
the columns a job needs, so the scan reads no more than that (see ``ReadSchema`` in ``explain``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopforge import rules
from shopforge.functions.running import running
from shopforge.session import materialize
from shopforge.sources.folders import names_in

# Declared schemas of the raw tables, used by streaming readers and CSV readers.
WEB_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("session_id", T.StringType()),
    T.StructField("visitor_id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("event_type", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("ip_address", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("browser", T.StringType()), T.StructField("traffic_source", T.StringType()),
])
PRODUCT_FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("cost", T.DoubleType()),
    T.StructField("category", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()), T.StructField("retail_price", T.DoubleType()),
    T.StructField("department", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("distribution_center_id", T.LongType()), T.StructField("rank", T.IntegerType()),
])
ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("sale_price", T.DoubleType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
])


CITIES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("weight", T.IntegerType()),
    T.StructField("areas", T.ArrayType(T.StructType([
        T.StructField("zip", T.StringType()), T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
        T.StructField("ip_addresses", T.ArrayType(T.StringType()))]))),
])


def read_product_csv(spark: SparkSession, path: str, trim: bool = True) -> DataFrame:
    """A headerless product feed in CSV (ten positional columns), typed by the declared schema.

    Fields are trimmed unless ``trim`` is false; quoted fields may hold commas and doubled quotes; a malformed number is null;
    an empty unquoted field is null and ``""`` is an empty string.
    """
    return (spark.read.schema(PRODUCT_FEED_SCHEMA)
            .options(header="false", quote='"', escape='"', ignoreLeadingWhiteSpace=trim,
                     ignoreTrailingWhiteSpace=trim, mode="PERMISSIVE", multiLine="true",
                     # An unquoted empty field is null, a quoted one ("") the empty string.
                     nullValue="\u0000")
            .csv(path))


def read_cities_json(spark: SparkSession, path: str) -> DataFrame:
    """City records from JSON arrays (one array per file) with their zip areas and IP lists."""
    return spark.read.schema(CITIES_SCHEMA).option("multiLine", "true").json(path)


def read_name_files(spark: SparkSession, path: str) -> DataFrame:
    """(list, line_no, line): the lines of text files named ``<list>.txt`` in a folder, numbered from 1 in each file.

    Large files are read in blocks by several tasks; lines are numbered within blocks, then over them.
    """
    read = spark.read.option("lineSep", "\n").text(f"{path}/*.txt").select(
        F.regexp_extract("_metadata.file_name", r"^(.*)\.txt$", 1).alias("list"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    # The places are those of this one read, so they are written down before they are used twice.
    return running(materialize(read, "name-files"), ["list"], ["block", "place"], F.col("block"), row_number="line_no").select(
        "list", F.col("line_no").cast("int").alias("line_no"), "line")


def import_files(spark: SparkSession, folder: str, centers: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """The raw records and the loaded rows of each source in ``folder``: ``products`` (CSV files), ``cities/<country>``
    (JSON arrays) and ``names`` (text files)."""
    feed, names = read_product_csv(spark, f"{folder}/products", trim=False), read_name_files(spark, f"{folder}/names")
    found = {"products": (feed, valid_products(feed, centers, with_rank=True).withColumnRenamed("rank", "weight"))}
    for country in names_in(spark, f"{folder}/cities"):
        cities = read_cities_json(spark, f"{folder}/cities/{country}")
        found[f"cities_{country}"] = cities, load_locations(cities)
    lists = load_frequency_lists(names)
    for file in names_in(spark, f"{folder}/names"):
        this = F.col("list") == file.removesuffix(".txt")
        found[f"names_{file.removesuffix('.txt')}"] = names.where(this), lists.where(this)
    return found


def import_report(imported: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per source: records in its files, rows loaded from them and the sum of their weights."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("records", "loaded", "total_weight")]
    rows = [raw.select(F.lit(1).alias("records"), F.lit(0).alias("loaded"), F.lit(0).alias("total_weight")).unionByName(
        loaded.select(F.lit(0).alias("records"), F.lit(1).alias("loaded"), F.col("weight").alias("total_weight"))).agg(*sums)
        .select(F.lit(name).alias("source"), "*") for name, (raw, loaded) in imported.items()]
    return reduce(DataFrame.unionByName, rows)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


# ------------------------------------------------------------------------------------------- catalog
PRODUCT_COLUMNS = ["id", "cost", "category", "name", "brand", "retail_price", "department", "sku",
                   "distribution_center_id"]


def _canonical_department(col):
    key = F.lower(F.trim(col))
    expr = None
    for d in rules.DEPARTMENTS:
        cond = key == F.lit(d.lower())
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr


def typed_catalog(feed: DataFrame, centers: DataFrame) -> DataFrame:
    """Trim and type the product feed and give every distinct row a quarantine ``reason`` (null when valid).

    Exact repeated rows count once. A row is invalid when its department is not Men or Women, its
    center is null or unknown, or id, category, name or retail_price is null.
    """
    center_ids = centers.select(F.col("id").alias("_center_id")).distinct()
    rows = feed.distinct()
    typed = rows.select(
        F.col("id"), F.col("cost"),
        F.trim(F.col("category")).alias("category"),
        F.col("name"),
        F.trim(F.col("brand")).alias("brand"),
        F.col("retail_price"),
        _canonical_department(F.col("department")).alias("department"),
        F.trim(F.col("sku")).alias("sku"),
        F.col("distribution_center_id"),
        F.col("rank"),
        F.col("department").alias("raw_department"),
    )
    typed = typed.join(center_ids, typed["distribution_center_id"] == center_ids["_center_id"], "left")
    reason = (F.when(F.col("id").isNull(), F.lit("null id"))
              .when(F.col("category").isNull(), F.lit("null category"))
              .when(F.col("name").isNull(), F.lit("null name"))
              .when(F.col("retail_price").isNull(), F.lit("null retail_price"))
              .when(F.col("department").isNull(), F.lit("unknown department"))
              .when(F.col("distribution_center_id").isNull(), F.lit("null distribution_center_id"))
              .when(F.col("_center_id").isNull(), F.lit("unknown distribution_center_id")))
    return typed.withColumn("reason", reason).drop("_center_id")


def valid_products(feed: DataFrame, centers: DataFrame, with_rank: bool = False) -> DataFrame:
    """One row per distinct product id whose rows are all valid, with the published columns."""
    typed = typed_catalog(feed, centers)
    cols = PRODUCT_COLUMNS + (["rank"] if with_rank else [])
    bad_ids = typed.filter(F.col("reason").isNotNull() & F.col("id").isNotNull()).select("id").distinct()
    good = typed.filter(F.col("reason").isNull()).join(bad_ids, "id", "left_anti")
    # Rows that share an id are copies once typed; keep one per id.
    return good.groupBy("id").agg(*[F.first(c).alias(c) for c in cols if c != "id"]).select(*cols)


def products_for_completion(feed: DataFrame, centers: DataFrame) -> DataFrame:
    """Products that are valid but for their center, one row per id; a null or unknown center is null."""
    typed = typed_catalog(feed, centers)
    center_fault = F.coalesce(F.col("reason").endswith("distribution_center_id"), F.lit(False))
    bad_ids = typed.where(F.col("reason").isNotNull() & ~center_fault & F.col("id").isNotNull()).select("id").distinct()
    good = (typed.where(F.col("reason").isNull() | center_fault).join(bad_ids, "id", "left_anti")
            .withColumn("distribution_center_id", F.when(~center_fault, F.col("distribution_center_id"))))
    # A copy with a known center goes before one without.
    return good.groupBy("id").agg(*[F.first(c, ignorenulls=c == "distribution_center_id").alias(c)
                                    for c in PRODUCT_COLUMNS if c != "id"]).select(*PRODUCT_COLUMNS)


def quarantined_products(feed: DataFrame, centers: DataFrame) -> DataFrame:
    """Distinct feed rows that are not published, with the reason."""
    return typed_catalog(feed, centers).filter(F.col("reason").isNotNull())


def catalog_names(products: DataFrame) -> DataFrame:
    """Distinct (department, category, brand) spellings of valid products with lower-case match keys."""
    return (products.select("department", "category", "brand").distinct()
            .withColumn("_dept_key", F.lower("department"))
            .withColumn("_cat_key", F.lower("category"))
            .withColumn("_brand_key", F.lower("brand")))


# ------------------------------------------------------------------------------------------- name lists
def load_frequency_lists(name_lines: DataFrame) -> DataFrame:
    """Parse whitespace-separated frequency lines into (list, line_no, name, weight).

    A kept line has at least two fields after trimming, the second numeric; weight = round(percent * 1000).
    The ``skipped`` column of ``frequency_list_report`` counts the other lines.
    """
    fields = F.split(F.trim(F.regexp_replace("line", r"\t", " ")), r"[ \t]+")
    parsed = name_lines.select("list", "line_no", F.col("line"), fields.alias("_f"))
    second = F.try_element_at("_f", F.lit(2))
    weight = F.round(second.try_cast("decimal(20,6)") * F.lit(1000)).cast("long")
    out = parsed.select("list", "line_no", F.element_at("_f", 1).alias("name"), weight.alias("weight"),
                        (F.size("_f") >= 2).alias("_two"))
    return out.filter(F.col("_two") & F.col("weight").isNotNull() & (F.col("name") != "")).drop("_two")


def frequency_list_report(name_lines: DataFrame) -> DataFrame:
    """Per list: lines read, lines kept and lines skipped."""
    kept = load_frequency_lists(name_lines).groupBy("list").agg(F.count(F.lit(1)).alias("kept"))
    total = name_lines.groupBy("list").agg(F.count(F.lit(1)).alias("lines"))
    return (total.join(kept, "list", "left").fillna(0, ["kept"])
            .withColumn("skipped", F.col("lines") - F.col("kept")))


# ------------------------------------------------------------------------------------------- locations
def load_locations(cities: DataFrame) -> DataFrame:
    """One row per zip area of each city with city weight, 0-based area index, area count and IPs."""
    exploded = cities.select("city", "state", "country", "weight", F.size("areas").alias("area_count"),
                             F.posexplode("areas").alias("area_index", "area"))
    return exploded.select(
        "city", "state", "country", "weight",
        F.col("area_index").cast("int").alias("area_index"),
        F.col("area_count").cast("int").alias("area_count"),
        F.col("area.zip").alias("zip"), F.col("area.lat").alias("latitude"),
        F.col("area.lon").alias("longitude"), F.col("area.ip_addresses").alias("ip_addresses"),
    )

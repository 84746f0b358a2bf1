"""The dataset generator: from demand settings, a catalog, cities and name lists to six key-consistent tables.

Stages, each a DataFrame job:

1. arrivals: the demand curve per series and day, expanded into first visits with dense visitor ids;
   locations (in the series' country) and profiles are drawn per visitor;
2. chains: every visitor's repeat sessions (``operators.lifecycle``), materialised once;
3. events: sessions expanded into page events with times, carried categories, products drawn by rank,
   canonical URIs and user ids from registration on;
4. users, order items (reversals taken from the chains, so outcomes and order status agree), inventory
   (sold units plus restocked units with products drawn for an unknown shopper), products and centers.

Ids are dense per table and all draws are keyed, so a rerun with the same seed gives the same tables
however the work is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import draws
from shopforge.functions.draws import bind
from shopforge.functions.running import day_chunk
from shopforge.operators import catalog, events, lifecycle, orders, paths, timeseries, visitors
from shopforge.session import materialize
from shopforge.sources import contracts, tables, writers

TABLES = ["events", "users", "order_items", "inventory_items", "products", "distribution_centers"]


def simulate_visitors(series: DataFrame, cities: DataFrame, as_of: str, seed: int) -> DataFrame:
    """First visits from the arrival curves, one row per visitor with drawn location and profile."""
    arrivals = timeseries.demand_curve(series, as_of, seed).select("series", "country", "day", "n")
    units = timeseries.expand_counts(arrivals, "n", "unit")
    v = events.dense_ids(units, ["day", "series", "unit"], F.unix_date("day"), "visitor_id")
    v = v.select("visitor_id", "country", F.col("day").cast("timestamp").alias("first_seen"))
    loc = visitors.draw_locations(v, cities, seed, keep_country=True)
    prof = visitors.draw_profiles(v, seed)
    return v.select("visitor_id", "first_seen").join(loc, "visitor_id").join(prof, "visitor_id")


def _step_categories(path: Column, gender: Column, key: Column, seed: int) -> Column:
    """Department and category carried along a path, one struct per step (null before any catalog page)."""
    tables_ = {d: [(name, w) for name, w, _ in cats] for d, cats in rules.CATEGORY_RULES.items()}
    actions = [("keep", rules.CATEGORY_KEEP), ("category", rules.CATEGORY_REDRAW_CATEGORY),
               ("both", rules.CATEGORY_REDRAW_BOTH)]
    init = F.struct(F.lit(None).cast("string").alias("d"), F.lit(None).cast("string").alias("c"),
                    F.array().cast("array<struct<d:string,c:string>>").alias("out"))

    def step(acc, page):
        k = F.size(acc["out"]) + 1
        catalog_page = page.isin(*paths.CATALOG_PAGES)
        first = catalog_page & acc["d"].isNull()
        action = F.when(first, F.lit("both")).when(page == "Category", draws.pick(
            draws.uniform(seed, "category_action", key, k), actions, once=True)).otherwise(F.lit("keep"))

        def with_action(a):
            dept = F.when(a == "both", paths.draw_department(gender, seed, "department", [key, k], once=True)) \
                .otherwise(acc["d"])

            def with_dept(d):
                cat = F.when(a.isin("both", "category"), draws.pick_given(
                    draws.uniform(seed, "category", key, k), d, tables_, once=True)).otherwise(acc["c"])
                return bind(cat, lambda c: F.struct(d.alias("d"), c.alias("c"), F.array_append(
                    acc["out"], F.struct(d.alias("d"), c.alias("c"))).alias("out")))
            return bind(dept, with_dept)
        return bind(action, with_action)

    return F.aggregate(path, init, step)["out"]


def session_events(chains: DataFrame, seed: int) -> DataFrame:
    """One row per page event of every session, with times, step categories and login flags."""
    lo, hi = rules.EVENT_GAP_SECONDS
    key = F.concat_ws(":", F.col("visitor_id").cast("string"), F.col("session_no").cast("string"))
    s = chains.withColumn("key", key)
    items = F.when(F.col("kind") == "Return", F.col("pending_items")).otherwise(F.lit(1))
    pend = F.when(F.col("kind") == "Cancel", F.col("pending_orders")).otherwise(F.lit(1))
    s = s.withColumn("_steps", paths.expand_steps(F.col("path"), items, pend))
    offsets = F.aggregate(F.sequence(F.lit(1), F.size("_steps")), F.array().cast("array<long>"),
                          lambda acc, n: F.array_append(acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0).cast("long"))
                                                        + draws.uniform_int(lo, hi, seed, "event_gap", F.col("key"), n)))
    s = s.withColumn("_offsets", offsets)
    s = s.withColumn("_cats", _step_categories(F.col("path"), F.col("gender"), F.col("key"), seed))
    s = s.withColumn("_co", _step_checkouts(F.col("path")))
    logins = F.filter(F.transform(F.col("path"), lambda p, i: F.when(p.isin("Register", "Login"), i + 1)),
                      lambda x: x.isNotNull())
    s = s.withColumn("_login_step", F.try_element_at(logins, F.lit(1)))
    ev = s.select("visitor_id", "session_no", "key", "start_at", "login_state", "traffic_source", "_cats", "_co",
                  "_login_step", F.posexplode(F.arrays_zip("_steps", "_offsets")).alias("_pos", "_z"))
    step_no = F.col("_z._steps.step_no")
    cat = F.try_element_at("_cats", step_no)
    logged = (F.col("login_state") == "logged_in") | (F.col("_login_step").isNotNull()
                                                       & (F.col("_pos") + 1 >= F.col("_login_step")))
    return ev.select("visitor_id", "session_no", "key", (F.col("_pos") + 1).cast("int").alias("event_no"),
                     F.col("_z._steps.event_type").alias("event_type"), step_no.alias("step_no"),
                     F.timestamp_add("SECOND", F.col("_z._offsets"), F.col("start_at")).alias("created_at"),
                     cat["d"].alias("department"), cat["c"].alias("category"), logged.alias("logged_in"),
                     "traffic_source", F.col("_z._steps.replay").alias("replay"),
                     F.try_element_at("_co", step_no)["segment"].alias("segment"),
                     F.try_element_at("_co", step_no)["order_no"].alias("order_no"),
                     F.try_element_at("_co", step_no)["unit"].alias("unit"),
                     F.try_element_at("_co", step_no)["product_step"].alias("product_step"))


def _step_checkouts(path: Column) -> Column:
    """Per step of a path: its checkout segment (checkouts before it), the order number of a Purchase
    step, the cart position of a Cart step within its segment, and the step whose product a Cart adds
    (the latest Product page, across Login or Register replays). Matches the chain's order units."""
    init = F.struct(F.lit(0).alias("n"), F.lit(0).alias("p"), F.lit(0).alias("c"), F.lit("").alias("prev"),
                    F.lit(0).alias("lp"),
                    F.array().cast("array<struct<segment:int,order_no:int,unit:int,product_step:int>>").alias("out"))

    def step(acc, x):
        k = F.size(acc["out"]) + 1
        checkout = (x == "Purchase") | ((x == "Cancel") & (acc["prev"] == "Cart"))
        entry = F.struct(acc["n"].alias("segment"), F.when(x == "Purchase", acc["p"] + 1).alias("order_no"),
                         F.when(x == "Cart", acc["c"] + 1).alias("unit"),
                         F.when(x == "Cart", acc["lp"]).otherwise(k).alias("product_step"))
        return F.struct(
            (acc["n"] + checkout.cast("int")).alias("n"), (acc["p"] + (x == "Purchase").cast("int")).alias("p"),
            F.when(checkout, F.lit(0)).when(x == "Cart", acc["c"] + 1).otherwise(acc["c"]).alias("c"),
            F.when(x.isin("Register", "Login"), acc["prev"]).otherwise(x).alias("prev"), F.when(x == "Product", k).otherwise(acc["lp"]).alias("lp"),
            F.array_append(acc["out"], entry).alias("out"))

    return F.aggregate(path, init, step)["out"]


def _session_uuid(key: Column) -> Column:
    h = F.md5(key)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def attach_products(ev: DataFrame, products_ranked: DataFrame, seed: int) -> DataFrame:
    """Product of Product, Brand and Cart events, drawn by rank within the event's category.

    The draw is keyed by the step of the product page, so a Cart takes the product of the latest
    Product page before it and a replayed page shows the same item.
    """
    draw_step = F.col("product_step")
    need = ev.filter(F.col("event_type").isin("Product", "Brand", "Cart") & F.col("category").isNotNull()) \
        .select("key", "event_no", "department", "category", draw_step.alias("_ds"))
    drawn = catalog.draw_products(need, products_ranked, draws.uniform(seed, "product", "key", "_ds"))
    brands = products_ranked.select(F.col("id").alias("product_id"), "brand")
    drawn = drawn.join(brands, "product_id", "left").select("key", "event_no", "product_id", "brand")
    return ev.join(drawn, ["key", "event_no"], "left")


def event_uri(t: Column) -> Column:
    cat = F.concat(F.lit("/department/"), F.col("department"), F.lit("/category/"), F.col("category"))
    return (F.when(t == "Product", F.concat(F.lit("/product/"), F.col("product_id").cast("string")))
            .when(t == "Category", cat)
            .when(t == "Brand", F.concat(cat, F.lit("/brand/"), F.col("brand")))
            .otherwise(F.concat(F.lit("/"), F.lower(t))))


def generate(spark: SparkSession, series: DataFrame, feed: DataFrame, centers: DataFrame, cities: DataFrame,
             name_lines: DataFrame, out: str, as_of: str, seed: int = 71,
             only: list[str] | None = None) -> DataFrame:
    """Simulate and write the six tables (or ``only`` some of them) under ``out``; returns rows per table."""
    wanted = only or TABLES
    prod = tables.valid_products(feed, centers, with_rank=True)
    prod = materialize(prod, "catalog")
    vis = materialize(simulate_visitors(series, cities, as_of, seed), "visitors")
    chains = materialize(lifecycle.visit_chains(spark, lifecycle.first_visits(vis), as_of, seed), "chains")
    ev = session_events(chains, seed)
    ev = attach_products(ev, prod, seed)
    regs = ev.filter(F.col("event_type") == "Register").groupBy("visitor_id").agg(
        F.min("created_at").alias("registered_at"))
    user_ids = events.dense_ids(regs, ["registered_at", "visitor_id"], day_chunk("registered_at"), "user_id")
    ev = ev.join(user_ids.select("visitor_id", "user_id"), "visitor_id", "left")
    ev = ev.withColumn("user_id", F.when(F.col("logged_in"), F.col("user_id")))
    ev = ev.withColumn("uri", event_uri(F.col("event_type"))).withColumn("session_id", _session_uuid(F.col("key")))
    ev = events.dense_ids(ev, ["created_at", "key", "event_no"], F.date_trunc("hour", "created_at"), "id")
    ev = materialize(ev, "events")
    written = []

    def put(name, df):
        # Each table is written grouped by its distribution key and sorted by its sort key.
        path = f"{out}/{name}"
        key, sort = contracts.LAYOUT[name]
        writers.write_clustered(df, path, key, sort)
        written.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count"))

    loc_cols = ["city", "state", "country", "zip", "latitude", "longitude"]
    if "events" in wanted:
        table = ev.join(vis.select("visitor_id", "ip_address", "os", "browser", *loc_cols), "visitor_id")
        put("events", table.select(
            "id", F.col("event_no").alias("sequence_number"), "session_id",
            F.col("created_at").cast("timestamp_ntz").alias("created_at"), "ip_address", *loc_cols, "os", "browser",
            "traffic_source", "user_id", "uri", "event_type"))
    if "users" in wanted:
        u = user_ids.join(vis, "visitor_id").select(F.col("user_id").alias("id"), "registered_at", "gender", "age",
                                                     *loc_cols, "traffic_source")
        names = tables.load_frequency_lists(name_lines)
        u = u.join(visitors.draw_identities(u.select("id", "gender"), names, seed), "id")
        put("users", u.select("id", "first_name", "last_name", "email", "age", *loc_cols, "gender",
                              F.col("registered_at").cast("timestamp_ntz").alias("created_at"), "traffic_source"))
    need_orders = "order_items" in wanted or "inventory_items" in wanted
    if need_orders:
        # A unit is a Cart step of a segment that ends in a Purchase; both sides are keyed by session and
        # segment, so this is one equi join and no scan over the sessions is needed.
        units = ev.filter((F.col("event_type") == "Cart") & ~F.col("replay") & F.col("product_id").isNotNull()) \
            .select("key", "segment", "unit", "product_id")
        buys = ev.filter((F.col("event_type") == "Purchase") & ~F.col("replay")).select(
            "key", "segment", "order_no", F.col("id").alias("event_id"), "user_id", "created_at")
        flags = chains.select(F.concat_ws(":", F.col("visitor_id").cast("string"), F.col("session_no").cast("string"))
                              .alias("key"), F.explode("orders").alias("o")).select(
            "key", F.col("o.order_no").alias("order_no"), F.col("o.cancelled").alias("cancelled"),
            F.col("o.returned_units").alias("returned_units"))
        lines = units.join(buys, ["key", "segment"]).join(flags, ["key", "order_no"], "left").select(
            "key", "order_no", "event_id", "user_id", "created_at", "cancelled", "returned_units", "unit",
            "product_id")
        lines = events.dense_ids(lines, ["created_at", "event_id", "unit"], day_chunk("created_at"), "line_id")
        orders_ = lines.select("event_id", "created_at").distinct()
        order_ids = events.dense_ids(orders_, ["created_at", "event_id"], day_chunk("created_at"), "order_id")
        lines = lines.join(order_ids.select("event_id", "order_id"), "event_id")
        price = prod.select(F.col("id").alias("product_id"), F.col("retail_price").alias("sale_price"))
        lines = materialize(lines.join(price, "product_id", "left"), "order_lines")
        cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
        returned = ~cancelled & F.coalesce(F.array_contains("returned_units", F.col("unit")), F.lit(False))
        reversals = lines.select("line_id", cancelled.alias("cancelled"), returned.alias("returned"),
                                 F.when(returned, F.col("created_at")).alias("returned_at"))
        buyers = ev.filter(F.col("user_id").isNotNull()).select(F.col("id").alias("event_id"), "visitor_id",
                                                                "created_at", "user_id")
        dist = orders.shipping_distance(lines, prod, centers, buyers, vis)
        dates = orders.fulfilment_dates(lines, dist, seed)
        status = orders.order_status(lines, reversals, dates, as_of)
        inventory = materialize(_inventory(orders.sold_inventory(lines, prod, seed), series, prod, as_of, seed),
                                "inventory")
        if "order_items" in wanted:
            inv_ids = inventory.filter(F.col("line_id").isNotNull()).select(
                "line_id", F.col("id").alias("inventory_item_id"))
            put("order_items", orders.order_items(lines, status, inv_ids)
                .select("id", "order_id", "user_id", "inventory_item_id", "sale_price", "status", "created_at",
                        "returned_at", "shipped_at", "delivered_at"))
        if "inventory_items" in wanted:
            put("inventory_items", inventory.drop("line_id"))
    if "products" in wanted:
        put("products", prod.drop("rank"))
    if "distribution_centers" in wanted:
        put("distribution_centers", centers.select("id", "name", "latitude", "longitude"))
    result = written[0]
    for w in written[1:]:
        result = result.unionByName(w)
    return result


def _inventory(sold: DataFrame, series: DataFrame, prod: DataFrame, as_of: str, seed: int) -> DataFrame:
    """Sold units first, by sale time, then restocked units with products drawn for an unknown shopper
    (department, category, then product by rank), numbered in one dense sequence chunked by day."""
    copy = ["cost", "product_category", "product_name", "product_brand", "product_retail_price",
            "product_department", "product_sku", "product_distribution_center_id"]
    s = sold.select(F.lit(0).alias("_kind"), F.col("sold_at").alias("_t"), F.col("line_id").alias("_k1"),
                    F.lit(0).cast("long").alias("_k2"), "line_id", "product_id",
                    F.col("created_on").alias("created_at"), F.col("sold_at").cast("timestamp_ntz").alias("sold_at"),
                    *copy)
    restock = timeseries.restock_curve(series, as_of, seed).select("series", "center_id", "day", "n")
    units = timeseries.expand_counts(restock, "n", "unit")
    key = F.concat_ws(":", "series", F.col("day").cast("string"), F.col("unit").cast("string"))
    units = units.withColumn("_k", key).withColumn(
        "department", paths.draw_department(F.lit(None).cast("string"), seed, "restock_department", ["_k"]))
    units = units.withColumn("category", paths.draw_category(F.col("department"), seed, "restock_category", "_k"))
    units = catalog.draw_products(units, prod, draws.uniform(seed, "restock_product", "_k"))
    pc = prod.select(F.col("id").alias("product_id"), "cost", *[F.col(c).alias(f"product_{c}") for c in
                                                              orders.PRODUCT_COPY if c != "cost"])
    units = units.join(pc, "product_id").select(
        F.lit(1).alias("_kind"), F.col("day").cast("timestamp").alias("_t"), F.xxhash64("series").alias("_k1"),
        F.col("unit").cast("long").alias("_k2"), F.lit(None).cast("bigint").alias("line_id"), "product_id",
        F.col("day").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("sold_at"), *copy)
    both = s.unionByName(units)
    chunk = F.col("_kind") * F.lit(1_000_000) + F.floor(F.unix_seconds("_t") / F.lit(86400))
    out = events.dense_ids(both, ["_kind", "_t", "_k1", "_k2"], chunk, "id")
    return out.select("id", "line_id", "product_id", "created_at", "sold_at", *copy)

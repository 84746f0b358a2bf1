"""Jobs: each reads the raw tables under a folder and returns one result DataFrame.

Every job has the signature ``job(spark, root, **options)`` where ``root`` holds ``<table>.parquet``
datasets. Jobs only wire readers to operators; the logic lives in ``operators`` and ``functions``.
Readers select the columns a job needs, so Parquet scans read only those (see ``ReadSchema``).
Jobs that publish tables write them under ``session.output_dir`` and return the written rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge.functions import calendar, draws
from shopforge.functions.skew import heavy_keys
from shopforge.functions.uris import uri_parts
from shopforge.operators import catalog, clickstream, customers, events, lifecycle, orders, paths, sessions, stock, timeseries, visitors
from shopforge.plans import checks, reports, warehouse
from shopforge.session import materialize, output_dir
from shopforge.sources import contracts, folders, tables, writers
from shopforge.streaming import tables as streams

AS_OF = "2025-12-31"
SPINE_START = "2022-01-01"
#: About how many events one task writes to a file.
EVENTS_IN_FILE = 1_000_000


# ------------------------------------------------------------------------------------------- readers
def raw_events(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return tables.read_table(spark, root, "web_events", columns)


def clean(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Clean events: one row per event_id (earliest delivery), canonical page types only."""
    cols = columns or ["event_id", "session_id", "visitor_id", "created_at", "event_type", "uri", "user_id",
                       "traffic_source"]
    need = sorted(set(cols) | {"event_id", "received_at", "event_type"})
    return events.clean_events(raw_events(spark, root, need), cols)


def products(spark: SparkSession, root: str, with_rank: bool = False) -> DataFrame:
    """Valid catalog products (distinct ids, typed and trimmed)."""
    feed = spark.read.schema(tables.PRODUCT_FEED_SCHEMA).parquet(tables.table_path(root, "product_feed"))
    return tables.valid_products(feed, tables.read_table(spark, root, "centers"), with_rank)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return orders.distinct_lines(tables.read_table(spark, root, "order_lines"))


def visitor_rows(spark: SparkSession, root: str) -> DataFrame:
    return visitors.distinct_visitors(tables.read_table(spark, root, "visitors"))


def summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(clean(spark, root))


def heavy_visitors(spark: SparkSession, root: str) -> list[int]:
    """Visitors with more than a hundredth of all events, such as crawlers."""
    return heavy_keys(raw_events(spark, root, ["visitor_id"]), "visitor_id")


def heavy_sessions(spark: SparkSession, root: str) -> list[str]:
    """Sessions with more than a hundredth of all events; all others fit in a task."""
    return heavy_keys(raw_events(spark, root, ["session_id"]), "session_id")


def summary_once(spark: SparkSession, root: str) -> DataFrame:
    """Session summaries written down, for jobs that use them several times."""
    return materialize(summary(spark, root), "sessions")


def outcomes(spark: SparkSession, root: str, s: DataFrame | None = None, h: DataFrame | None = None) -> DataFrame:
    s = summary_once(spark, root) if s is None else s
    return sessions.session_outcomes(s, sessions.visitor_history(s) if h is None else h)


# ------------------------------------------------------------------------------------------- events
def dedupe_web_events(spark, root):
    return events.dedupe_report(raw_events(spark, root))


def conform_web_events(spark, root):
    checked = events.conform_events(raw_events(spark, root))
    writers.write_table(checked.filter(~F.col("ok")), output_dir(spark, "web_events_quarantine"))
    return checked.select("event_id", "received_at", "violations", "ok")


def dense_event_ids(spark, root):
    return events.dense_event_ids(clean(spark, root, ["event_id", "created_at", "event_type"]))


def parse_event_uris(spark, root):
    return events.parse_uris(clean(spark, root, ["event_id", "event_type", "uri"]), products(spark, root))


def canonical_event_uris(spark, root):
    c = clean(spark, root, ["event_id", "event_type", "uri"])
    return events.canonical_uris(c, events.parse_uris(c, products(spark, root)))


def session_summary(spark, root):
    return summary(spark, root).select(*sessions.SUMMARY_COLUMNS)


def visitor_history(spark, root):
    return sessions.visitor_history(summary(spark, root))


def session_outcomes(spark, root):
    return outcomes(spark, root).select("session_id", "visitor_id", "outcome", "churn")


def cart_contents(spark, root):
    return events.cart_contents(clean(spark, root), heavy_sessions(spark, root))


def abandoned_carts(spark, root):
    c = clean(spark, root)
    return events.abandoned_carts(c, sessions.session_summary(c), products(spark, root), heavy_sessions(spark, root))


def checkout_lines_from_events(spark, root):
    return events.checkout_lines(cart_contents(spark, root), products(spark, root))


def stamp_identity(spark, root):
    return events.stamp_identity(clean(spark, root))


def restamp_event_times(spark, root, seed: int = 7):
    return events.restamp_times(clean(spark, root), seed)


def sessionize_by_gap(spark, root):
    return events.sessionize_by_gap(clean(spark, root), heavy=heavy_visitors(spark, root))


# ------------------------------------------------------------------------------------------- reports
def conversion_funnel(spark, root):
    return reports.conversion_funnel(summary(spark, root))


def observed_transition_weights(spark, root):
    return reports.observed_transition_weights(clean(spark, root))


def fit_return_gap_law(spark, root):
    return reports.fit_return_gap_law(outcomes(spark, root))


def churn_rates_by_outcome(spark, root, as_of: str = AS_OF):
    return reports.churn_rates_by_outcome(outcomes(spark, root), as_of)


def session_path_validity(spark, root):
    return reports.session_path_validity(clean(spark, root))


def top_viewed_products(spark, root, k: int = 20):
    return reports.top_viewed_products(clean(spark, root), products(spark, root), k)


def related_products(spark, root, k: int = 10):
    viewed = clean(spark, root, ["event_id", "session_id", "event_type", "uri"])
    return catalog.related_products(viewed, products(spark, root), k)


def approx_distinct_visitors_daily(spark, root):
    return reports.approx_distinct_visitors_daily(clean(spark, root, ["event_id", "visitor_id", "created_at",
                                                                      "event_type"]))


def approx_session_length_quantiles(spark, root):
    return reports.approx_session_length_quantiles(summary(spark, root))


def cohort_retention(spark, root):
    return reports.cohort_retention(summary(spark, root))


def monthly_revenue_by_category(spark, root):
    return reports.monthly_revenue_by_category(lines(spark, root), products(spark, root))


def daily_arrivals_vs_curve(spark, root, as_of: str = AS_OF, start: str = SPINE_START):
    v = visitor_rows(spark, root).filter(F.col("country").isNotNull())
    counts = v.groupBy("country", F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("first_visits"))
    spine = v.select("country").distinct().select(
        "country", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))).alias("day"))
    curve = timeseries.demand_curve(tables.read_table(spark, root, "demand_series"), as_of)
    expected = curve.groupBy("country", "day").agg(F.sum("mean").alias("expected"))
    out = spine.join(counts, ["country", "day"], "left").join(expected, ["country", "day"], "left")
    out = out.select("country", "day", F.coalesce("first_visits", F.lit(0)).cast("long").alias("first_visits"),
                     F.coalesce("expected", F.lit(0.0)).alias("expected"))
    return out.withColumn("ratio", F.when(F.col("expected") != 0, F.col("first_visits") / F.col("expected")))


# ------------------------------------------------------------------------------------------- time series
def calibrate_demand_rules(spark, root, as_of: str = AS_OF):
    """The demand curve's factors, estimated from observed first visits instead of fixed."""
    return timeseries.calibrate_demand(tables.read_table(spark, root, "visitors"), SPINE_START, as_of)


def demand_curve(spark, root, as_of: str = AS_OF, seed: int = 3):
    return timeseries.demand_curve(tables.read_table(spark, root, "demand_series"), as_of, seed).select(
        "series", "day", "mean", "n")


def restock_curve(spark, root, as_of: str = AS_OF, seed: int = 5):
    return timeseries.restock_curve(tables.read_table(spark, root, "demand_series"), as_of, seed)


def expand_receipt_units(spark, root):
    r = orders.distinct_receipts(tables.read_table(spark, root, "stock_receipts"))
    return timeseries.expand_counts(r, "units", "unit_no").select(
        "receipt_id", F.col("unit_no").cast("int").alias("unit_no"), "product_id", "center_id", "received_on")


def tag_order_calendar(spark, root):
    d = tables.read_table(spark, root, "order_lines", ["created_at"]).groupBy(
        F.to_date("created_at").alias("order_date")).agg(F.count(F.lit(1)).alias("line_count"))
    y = F.year("order_date")
    return d.select("order_date", calendar.iso_weekday(F.col("order_date")).alias("iso_weekday"),
                    calendar.is_weekend(F.col("order_date")).alias("weekend"),
                    (F.col("order_date") == calendar.black_friday(y)).alias("black_friday"),
                    (F.col("order_date") == calendar.cyber_monday(y)).alias("cyber_monday"),
                    calendar.is_us_clock_change(F.col("order_date")).alias("clock_change"), "line_count")


# ------------------------------------------------------------------------------------------- sources
def load_name_lists(spark, root):
    name_lines = tables.read_table(spark, root, "name_lines")
    writers.write_table(tables.frequency_list_report(name_lines), output_dir(spark, "name_list_report"))
    return tables.load_frequency_lists(name_lines)


def load_locations(spark, root):
    return tables.load_locations(tables.read_table(spark, root, "cities"))


# ------------------------------------------------------------------------------------------- catalog
def product_weight_intervals(spark, root):
    return catalog.product_weight_intervals(products(spark, root, with_rank=True))


def draw_products_in_category(spark, root, seed: int = 67):
    c = clean(spark, root, ["event_id", "event_type", "uri"]).filter(F.col("event_type").isin("Category", "Brand"))
    parsed = events.parse_uris(c, products(spark, root)).filter(
        F.col("page").isin("category", "brand") & F.col("department").isNotNull() & F.col("category").isNotNull())
    ev = parsed.select("event_id", "department", "category")
    return catalog.draw_products(ev, products(spark, root, with_rank=True),
                                 draws.uniform(seed, "product_in_category", "event_id")).select(
        "event_id", "department", "category", "product_id")


def fill_missing_costs(spark, root, seed: int = 41):
    return catalog.fill_missing_costs(products(spark, root), seed)


def complete_catalog(spark, root, seed: int = 41):
    """Products with missing costs filled and, where the home center is missing or unknown, one drawn by weight."""
    feed = spark.read.schema(tables.PRODUCT_FEED_SCHEMA).parquet(tables.table_path(root, "product_feed"))
    return catalog.complete_catalog(tables.products_for_completion(feed, tables.read_table(spark, root, "centers")), seed)


# ------------------------------------------------------------------------------------------- visitors
def draw_visitor_locations(spark, root, seed: int = 23):
    return visitors.draw_locations(visitor_rows(spark, root), tables.read_table(spark, root, "cities"), seed)


def draw_visitor_profiles(spark, root, seed: int = 29):
    return visitors.draw_profiles(visitor_rows(spark, root), seed)


def calibrate_visitor_rules(spark, root):
    """How well the fixed weights of visitor profiles fit the observed visitors."""
    return visitors.calibrate_profiles(visitor_rows(spark, root))


def draw_session_start_times(spark, root, seed: int = 31):
    return visitors.draw_start_times(visitor_rows(spark, root), seed)


def _names(spark, root):
    return tables.load_frequency_lists(tables.read_table(spark, root, "name_lines"))


def draw_user_identities(spark, root, seed: int = 37):
    reg = visitors.registrations(clean(spark, root))
    g = visitor_rows(spark, root).select("visitor_id", "gender")
    return visitors.draw_identities(reg.join(g, "visitor_id", "left"), _names(spark, root), seed)


# ------------------------------------------------------------------------------------------- paths
def draw_event_categories(spark, root, seed: int = 59):
    c = clean(spark, root, ["event_id", "session_id", "visitor_id", "created_at", "event_type"])
    return paths.draw_event_categories(c, visitor_rows(spark, root), seed, heavy_visitors(spark, root))


def entry_steps(spark, root, seed: int = 43):
    return paths.entry_steps(paths.session_sources(clean(spark, root)), seed)


def walk_seeds(spark, root, seed: int = 43, s: DataFrame | None = None, h: DataFrame | None = None) -> DataFrame:
    """Seed rows of observed sessions: entry steps, visit and order buckets from history, start login state."""
    s = summary_once(spark, root) if s is None else s
    h = sessions.visitor_history(s) if h is None else h
    e = paths.entry_steps(s.select("session_id", F.col("first_source").alias("traffic_source")), seed)
    out = e.join(h.select("session_id", "earlier_sessions", "earlier_orders", "registered_before"), "session_id")
    return out.select(
        F.col("session_id").alias("key"), "session_id", "traffic_source", "landing", "first_action",
        F.least(F.col("earlier_sessions"), F.lit(2)).cast("string").alias("visit_bucket"),
        F.least(F.col("earlier_orders"), F.lit(3)).cast("string").alias("order_bucket"),
        F.when(F.col("registered_before"), F.lit("logged_out")).otherwise(F.lit("anonymous")).alias("login_state"))


def walk_paths(spark, root, seed: int = 47, max_steps: int = 64):
    maps = paths.transition_maps(paths.transition_table(spark))
    w = paths.walk_sessions(walk_seeds(spark, root), maps, seed, max_steps)
    return w.select("session_id", "traffic_source", "landing", "first_action", "login_state", "visit_bucket",
                    "order_bucket", "path", "steps", "capped")


def service_visit_seeds(spark, root, as_of: str = AS_OF, s: DataFrame | None = None, h: DataFrame | None = None) -> DataFrame:
    """Cancel and return visits scheduled by next_visits, with the visitor's steering columns."""
    s = summary_once(spark, root) if s is None else s
    h = sessions.visitor_history(s) if h is None else h
    n = sessions.next_visits(outcomes(spark, root, s, h), as_of).filter(F.col("next_kind").isin("Cancel", "Return"))
    j = n.join(h.select("session_id", "session_no", "earlier_orders", "first_traffic_source"), "session_id") \
        .join(s.select("session_id", "purchases"), "session_id")
    return j.select(
        F.concat_ws(":", F.col("session_id"), F.lit("next")).alias("key"), "session_id", "visitor_id",
        F.col("next_kind").alias("kind"), F.col("first_traffic_source").alias("traffic_source"),
        F.least(F.col("session_no"), F.lit(2)).cast("string").alias("visit_bucket"),
        F.least(F.col("earlier_orders") + F.col("purchases"), F.lit(3)).cast("string").alias("order_bucket"),
        F.when(F.col("logged_out"), F.lit("logged_out")).otherwise(F.lit("logged_in")).alias("login_state"),
        F.col("purchases").alias("cancel_orders"))


def service_paths(spark, root, as_of: str = AS_OF, seed: int = 53):
    maps = paths.transition_maps(paths.transition_table(spark))
    v = paths.service_paths(service_visit_seeds(spark, root, as_of), maps, seed)
    return v.select("session_id", "visitor_id", "kind", "login_state", "landing", "path", "steps")


def expand_events(spark, root, as_of: str = AS_OF):
    maps, s = paths.transition_maps(paths.transition_table(spark)), summary_once(spark, root)
    h = materialize(sessions.visitor_history(s), "history")
    walked = paths.walk_sessions(walk_seeds(spark, root, s=s, h=h), maps, max_steps=None).select("key", "path")
    carts = cart_contents(spark, root)
    bought = carts.where("checkout_type = 'Purchase'").groupBy("session_id").agg(F.sum("units").cast("int").alias("return_items"))
    # A return visit brings back the units that the session before it bought.
    svc = paths.service_paths(service_visit_seeds(spark, root, as_of, s, h), maps).join(bought, "session_id", "left").select(
        "key", "path", "return_items", "cancel_orders")
    return paths.expand_events(walked.unionByName(svc, allowMissingColumns=True)).withColumnRenamed("key", "path_key")


# ------------------------------------------------------------------------------------------- lifecycle
def next_visits(spark, root, as_of: str = AS_OF, seed: int = 11):
    return sessions.next_visits(outcomes(spark, root), as_of, seed)


def predict_orders(spark, root, cutoff: str = "2025-10-01"):
    return sessions.predict_orders(clean(spark, root, ["event_id", "visitor_id", "created_at", "event_type"]), cutoff)


def next_visit_sources(spark, root, as_of: str = AS_OF, seed: int = 11):
    s = summary_once(spark, root)
    history = sessions.visitor_history(s)
    return sessions.next_visit_sources(sessions.next_visits(sessions.session_outcomes(s, history), as_of, seed), history, seed)


def visit_chains(spark, root, as_of: str = AS_OF, seed: int = 61, max_steps: int = 64):
    v = visitor_rows(spark, root).filter(F.to_date("first_seen") <= F.lit(as_of).cast("date"))
    chains = lifecycle.visit_chains(spark, lifecycle.first_visits(v), as_of, seed, max_steps)
    return chains.select("visitor_id", "session_no", "kind", "day", "start_at", "ended_at", "traffic_source",
                         "login_state", "landing", "path", "event_count", "purchases", "cancelled_orders",
                         "returned_units", "outcome", "churn", "capped")


# ------------------------------------------------------------------------------------------- customers
def customer_value(spark, root, as_of: str = AS_OF):
    return customers.customer_value(lines(spark, root), as_of)


def flag_crawlers(spark, root):
    """Visitors with their pace; the clean events of people, without automated visitors, are written as a table."""
    c = clean(spark, root)
    found = materialize(customers.flag_crawlers(c), "visitor-pace")
    machines = found.where("automated").select("visitor_id")
    writers.write_table(c.join(machines, "visitor_id", "left_anti"), output_dir(spark, "people_events"))
    return found


def reconcile_orders(spark, root):
    return customers.reconcile_orders(lines(spark, root), cart_contents(spark, root), clean(spark, root, ["event_id", "session_id", "event_type"]))


# ------------------------------------------------------------------------------------------- orders
def flag_reversals(spark, root, seed: int = 13):
    return orders.flag_reversals(lines(spark, root), seed)


def shipping_distance(spark, root, buying: DataFrame | None = None):
    """``buying`` holds the clean events of users, if they are there already."""
    if buying is None:
        buying = clean(spark, root, ["event_id", "visitor_id", "created_at", "user_id", "event_type"])
    return orders.shipping_distance(lines(spark, root), products(spark, root), tables.read_table(spark, root, "centers"),
                                    buying, visitor_rows(spark, root))


def choose_home_centers(spark, root):
    buying = clean(spark, root, ["event_id", "visitor_id", "created_at", "user_id", "event_type"])
    return orders.choose_home_centers(lines(spark, root), products(spark, root), tables.read_table(spark, root, "centers"), buying,
                                      visitor_rows(spark, root))


def fulfilment_dates(spark, root, seed: int = 17, buying: DataFrame | None = None):
    return orders.fulfilment_dates(lines(spark, root), shipping_distance(spark, root, buying), seed)


def order_status(spark, root, as_of: str = AS_OF, buying: DataFrame | None = None):
    ln = lines(spark, root)
    return orders.order_status(ln, orders.flag_reversals(ln), fulfilment_dates(spark, root, buying=buying), as_of)


def sold_inventory(spark, root, seed: int = 19):
    return orders.sold_inventory(lines(spark, root), products(spark, root), seed)


def inventory_on_hand(spark, root, as_of: str = AS_OF):
    return orders.inventory_on_hand(tables.read_table(spark, root, "stock_receipts"),
                                    tables.read_table(spark, root, "order_lines"), products(spark, root), as_of)


def match_sales_to_receipts(spark, root):
    return stock.match_sales_to_receipts(lines(spark, root), tables.read_table(spark, root, "stock_receipts"), products(spark, root))


def missed_demand(spark, root):
    """Views by people, not by automated visitors, of products that were out of stock."""
    c = materialize(clean(spark, root, ["event_id", "session_id", "visitor_id", "created_at", "event_type", "uri"]), "clean-events")
    # The pace of sessions tells both which visitors are automated and which sessions are theirs.
    pace = materialize(customers.session_pace(c, heavy=heavy_sessions(spark, root)), "session-pace")
    machines = customers.flag_crawlers(c, pace=pace).where("automated").select("visitor_id")
    first = pace.select("session_id", "visitor_id")
    views = c.where("event_type = 'Product'").select("session_id", uri_parts("uri")["product_id"].alias("product_id"), "created_at")
    sold = match_sales_to_receipts(spark, root).where("receipt_id is not null").select("line_id", "product_id")
    return stock.missed_demand(views.join(first.join(machines, "visitor_id", "left_semi"), "session_id", "left_anti"),
                               sold.join(lines(spark, root).select("line_id", "created_at"), "line_id"),
                               tables.read_table(spark, root, "stock_receipts"), products(spark, root))


def attribute_revenue(spark, root):
    visits = clean(spark, root)
    return reports.attribute_revenue(lines(spark, root), sessions.session_summary(visits), orders.buyers(visits))


def key_integrity_report(spark, root):
    """Rows breaking the implicit key relations, counted once per distinct offending row.

    Anti joins run first and exact repeats are removed only among the offenders. Sessions with more
    than one visitor and event ids whose copies disagree are found with min/max aggregates, which
    combine map-side; disagreement compares two independent 64-bit row hashes.
    """
    feed = tables.read_table(spark, root, "product_feed")
    centers = tables.read_table(spark, root, "centers").select(F.col("id").alias("_cid"))
    valid = products(spark, root).select(F.col("id").alias("_pid"))
    ln = lines(spark, root)
    rec = orders.distinct_receipts(tables.read_table(spark, root, "stock_receipts"))
    raw = raw_events(spark, root)
    ev_users = raw.select(F.col("user_id").alias("_uid")).filter(F.col("_uid").isNotNull()).distinct()
    vis = tables.read_table(spark, root, "visitors", ["visitor_id"]).select(F.col("visitor_id").alias("_vid")).distinct()
    # Unknown visitors are found among distinct ids, so a visitor with very many events is one row.
    strangers = raw.select("visitor_id").distinct().join(vis, F.col("visitor_id") == F.col("_vid"), "left_anti").select(
        F.col("visitor_id").alias("_vid"))
    other = [c for c in raw.columns if c != "received_at"]

    def count(name, df):
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


    checks = [
        count("lines_unknown_product", ln.join(valid, ln["product_id"] == valid["_pid"], "left_anti")),
        count("lines_unknown_user", ln.join(ev_users, ln["user_id"] == ev_users["_uid"], "left_anti")),
        count("receipts_unknown_product", rec.join(valid, rec["product_id"] == valid["_pid"], "left_anti")),
        count("receipts_unknown_center", rec.join(centers, rec["center_id"] == centers["_cid"], "left_anti")),
        count("feed_unknown_center", feed.join(centers, F.col("distribution_center_id") == centers["_cid"],
                                               "left_anti").distinct()),
        count("events_unknown_visitor", raw.join(strangers, raw["visitor_id"].eqNullSafe(strangers["_vid"]), "left_semi").distinct()),
        count("sessions_many_visitors", raw.groupBy("session_id").agg(
            F.min("visitor_id").alias("lo"), F.max("visitor_id").alias("hi")).filter(F.col("lo") != F.col("hi"))),
        count("event_ids_conflicting", raw.select("event_id", F.xxhash64(*other).alias("a"), F.hash(*other).alias("b"))
              .groupBy("event_id").agg(F.min("a").alias("a0"), F.max("a").alias("a1"), F.min("b").alias("b0"),
                                       F.max("b").alias("b1"))
              .filter((F.col("a0") != F.col("a1")) | (F.col("b0") != F.col("b1")))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------------------------------- published tables
def _publish(spark, df: DataFrame, table: str, folder: str | None, write=writers.write_table) -> DataFrame:
    """Writes a table to a new folder, or as the latest version of it in ``folder``, and reads it back."""
    if folder is None:
        return spark.read.parquet(write(df, output_dir(spark, table)))
    write(df, folders.new_version(spark, folder, table))
    return folders.read_latest(spark, folder, table)


def publish_products(spark, root, folder: str | None = None):
    feed = spark.read.schema(tables.PRODUCT_FEED_SCHEMA).parquet(tables.table_path(root, "product_feed"))
    centers = tables.read_table(spark, root, "centers")
    writers.write_table(tables.quarantined_products(feed, centers), output_dir(spark, "products_quarantine"))
    return _publish(spark, tables.valid_products(feed, centers), "products", folder)


def publish_centers(spark, root, folder: str | None = None):
    centers = tables.read_table(spark, root, "centers").select("id", "name", "latitude", "longitude")
    return _publish(spark, centers, "distribution_centers", folder, writers.write_replicated)


EVENTS_TABLE = ["id", "event_id", "sequence_number", "session_id", "created_at", "ip_address", "city", "state",
                "country", "zip", "latitude", "longitude", "os", "browser", "traffic_source", "user_id", "uri",
                "event_type"]


def _bucketed_events(spark, root, heavy: list) -> DataFrame:
    return raw_events(spark, root).withColumn("bucket", events.session_bucket(heavy))


def event_keys(spark, root, heavy: list, columns: tuple[str, ...] = ()) -> DataFrame:
    """Clean events without their long columns, written down: id, time, the session's bucket and ``columns``."""
    need = ["event_id", "created_at", "bucket", *columns]
    raw = _bucketed_events(spark, root, heavy)
    return materialize(events.clean_events(raw, need).select(*need), "event-keys")


def events_table(spark, root, keys: DataFrame | None = None, heavy: list | None = None) -> DataFrame:
    """Clean events with sequence numbers, visitor location and dense ids.

    Events are cleaned and numbered by their ``event_keys`` (``keys``, if they are there already, found with the same
    ``heavy`` sessions). Whole events are shuffled once, by session.
    """
    heavy = heavy_sessions(spark, root) if heavy is None else heavy
    raw = _bucketed_events(spark, root, heavy)
    ids = events.dense_event_ids(event_keys(spark, root, heavy) if keys is None else keys, ("bucket",))
    place = ["city", "state", "country", "zip", "latitude", "longitude"]
    places = raw.select("bucket", "visitor_id").distinct().join(
        visitor_rows(spark, root).select("visitor_id", F.struct(*place).alias("place")), "visitor_id")
    whole = events.typed_events(raw, ["event_id", "session_id", "visitor_id", "created_at", "event_type", "uri", "user_id",
                                      "ip_address", "os", "browser", "traffic_source", "bucket"])
    out = events.with_sequence(events.located_events(whole, ids, places), heavy=heavy, dealt="bucket")
    return out.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")).select(
        *[F.col(f"place.{x}") if x in place else x for x in EVENTS_TABLE])


def publish_events(spark, root):
    path = writers.write_table(events_table(spark, root), output_dir(spark, "events"))
    return spark.read.parquet(path)


def published_events_conformance(spark, root):
    """Rows of the published events table per violation of its contract (types, lengths, nulls)."""
    return contracts.conformance_report(contracts.conform_table(events_table(spark, root), "events"), "events")


def publish_users(spark, root, seed: int = 37):
    u = visitors.users_table(clean(spark, root), visitor_rows(spark, root), _names(spark, root), seed)
    path = writers.write_table(u, output_dir(spark, "users"))
    return spark.read.parquet(path)


def _sold_ids(sold: DataFrame) -> DataFrame:
    """Inventory ids of sold units: they come first, ordered by sale time then line id."""
    return events.dense_ids(sold.select("line_id", "sold_at"), ["sold_at", "line_id"], F.date_trunc("minute", "sold_at"),
                            "inventory_item_id").select("line_id", "inventory_item_id")


def publish_order_items(spark, root, as_of: str = AS_OF):
    ln = lines(spark, root)
    status = order_status(spark, root, as_of)
    sold = orders.sold_inventory(ln, products(spark, root))
    items = orders.order_items(ln, status, _sold_ids(sold))
    items = contracts.conform_table(items, "order_items").drop("violations")
    path = writers.write_table(items, output_dir(spark, "order_items"))
    return spark.read.parquet(path)


INVENTORY_TABLE = ["id", "line_id", "receipt_id", "product_id", "created_at", "sold_at", "cost", "product_category",
                   "product_name", "product_brand", "product_retail_price", "product_department", "product_sku",
                   "product_distribution_center_id"]


def inventory_table(spark, root, seed: int = 19) -> DataFrame:
    """Sold units (one per line with a valid product) and unsold received units under one id sequence.

    Sold units come first, by sale time then line id, so ``_sold_ids`` gives the same ids to order items;
    received units follow by receipt date, receipt and unit number. Ids are numbered in chunks of a minute of sales, or of some receipts of a day.
    """
    p = products(spark, root)
    sold = orders.sold_inventory(lines(spark, root), p, seed).select(
        F.lit(0).alias("_kind"), F.col("sold_at").alias("_t"), F.col("line_id").alias("_k1"), F.lit(0).alias("_k2"),
        "line_id", F.lit(None).cast("bigint").alias("receipt_id"), "product_id",
        F.col("created_on").alias("created_at"), F.col("sold_at").cast("timestamp_ntz").alias("sold_at"),
        *INVENTORY_TABLE[6:])
    rec = orders.distinct_receipts(tables.read_table(spark, root, "stock_receipts"))
    units = timeseries.expand_counts(rec.select("receipt_id", "product_id", "received_on", "units"), "units", "unit_no")
    pc = p.select(F.col("id").alias("product_id"), "cost", *[F.col(c).alias(f"product_{c}") for c in
                                                           orders.PRODUCT_COPY if c != "cost"])
    unsold = units.join(pc, "product_id").select(
        F.lit(1).alias("_kind"), F.col("received_on").cast("timestamp").alias("_t"), F.col("receipt_id").alias("_k1"),
        F.col("unit_no").alias("_k2"), F.lit(None).cast("bigint").alias("line_id"), "receipt_id", "product_id",
        F.col("received_on").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("sold_at"),
        *INVENTORY_TABLE[6:])
    both = sold.unionByName(unsold)
    chunk = F.struct("_kind", F.date_trunc("minute", "_t").alias("t"),
                     F.when(F.col("_kind") == 1, F.floor(F.col("_k1") / 1000)).otherwise(0).alias("receipts"))
    out = events.dense_ids(both, ["_kind", "_t", "_k1", "_k2"], chunk, "id")
    return out.select(*INVENTORY_TABLE)


def publish_inventory_items(spark, root, seed: int = 19):
    path = writers.write_table(inventory_table(spark, root, seed), output_dir(spark, "inventory_items"))
    return spark.read.parquet(path)


def publish_warehouse(spark, root, folder: str | None = None, as_of: str = AS_OF):
    """All six published tables as one snapshot in ``folder``, which replaces the one before."""
    v, p, ln = visitor_rows(spark, root), products(spark, root), lines(spark, root)
    # Events are cleaned once, for their own table, the users who register and the buyers of order lines.
    heavy = heavy_sessions(spark, root)
    keys = event_keys(spark, root, heavy, ("visitor_id", "event_type", "user_id"))
    known = keys.where("user_id IS NOT NULL")
    items = orders.order_items(ln, order_status(spark, root, as_of, known), ln.select("line_id", F.lit(None).cast("long").alias("inventory_item_id")))
    return warehouse.publish(spark, folder or output_dir(spark, "warehouse"), {
        "events": events_table(spark, root, keys, heavy), "users": visitors.users_table(known, v, _names(spark, root)),
        "order_items": items, "inventory_items": inventory_table(spark, root), "products": p,
        "distribution_centers": tables.read_table(spark, root, "centers")})


# ------------------------------------------------------------------------------------------- sinks
def export_tables_csv(spark, root, folder: str | None = None):
    """Order lines as CSV; with ``folder``, as the latest version there, which replaces the earlier ones."""
    ol = tables.read_table(spark, root, "order_lines")
    path = folders.new_version(spark, folder, "order_lines") if folder else output_dir(spark, "order_lines_csv")
    writers.export_csv(ol, path, orders.LINE_COLUMNS)
    from pyspark.sql import types as T
    schema = T.StructType([f if f.name != "created_at" else T.StructField("created_at", T.StringType())
                           for f in tables.ORDER_LINES_SCHEMA.fields])
    return writers.read_csv_export(spark, path, schema)


def write_clustered_tables(spark, root):
    ev = raw_events(spark, root)
    ev_path = writers.write_clustered(ev, output_dir(spark, "web_events_clustered"), "session_id",
                                      ["created_at", "event_id"])
    c_path = writers.write_clustered(tables.read_table(spark, root, "centers"), output_dir(spark, "centers_clustered"),
                                     None, ["id"])
    return writers.file_layout(spark, ev_path, "web_events").unionByName(writers.file_layout(spark, c_path, "centers"))


# ------------------------------------------------------------------------------------------- streams
def _stream_dirs(spark, name):
    base = output_dir(spark, name)
    return base + "/sink", base + "/checkpoint"


def stream_daily_event_counts(spark, root):
    sink, ckpt = _stream_dirs(spark, "daily_event_counts")
    return streams.stream_daily_event_counts(spark, tables.table_path(root, "web_events"), sink, ckpt)


def stream_session_summary(spark, root):
    sink, ckpt = _stream_dirs(spark, "session_summary_stream")
    found = streams.stream_session_summary(spark, tables.table_path(root, "web_events"), sink, ckpt)
    return found.select("session_id", "visitor_id", "event_count", "started_at", "ended_at", "last_page", "has_purchase", "purchases")


def stream_session_summary_replay(spark, root, parts: int = 4, failing: int = 1):
    """Session summaries of a stream in which one batch fails halfway and is replayed."""
    landed, raw = output_dir(spark, "landed_events"), raw_events(spark, root)
    # Delivered events come in files by time of receipt. A batch has more of them when there are more events.
    files = raw.count() // (parts * EVENTS_IN_FILE) + 1
    raw.repartitionByRange(parts * files, "received_at").write.parquet(landed)
    sink, ckpt = _stream_dirs(spark, "session_summary_replay")
    return streams.rehearse_recovery(spark, landed, sink, ckpt, failing, max_files=files)


def stream_event_tables(spark, root, seed: int = 37):
    sink, ckpt = _stream_dirs(spark, "event_tables_stream")
    return streams.stream_event_tables(spark, tables.table_path(root, "web_events"), visitor_rows(spark, root),
                                       _names(spark, root), sink, ckpt, seed)


def stream_order_tables(spark, root, seed: int = 37):
    sink, ckpt = _stream_dirs(spark, "order_tables_stream")
    return streams.stream_order_tables(spark, tables.table_path(root, "web_events"), visitor_rows(spark, root),
                                       _names(spark, root), products(spark, root), sink, ckpt, seed)


def upsert_users_incremental(spark, root, seed: int = 37):
    sink, _ = _stream_dirs(spark, "users_incremental")
    raw = raw_events(spark, root, ["event_id", "visitor_id", "created_at", "received_at", "event_type", "user_id"])
    return streams.upsert_users_incremental(spark, raw, visitor_rows(spark, root), _names(spark, root), sink, seed)


# ------------------------------------------------------------------------------------------- generator
def synthesize_clickstream(spark, root, seed: int = 83, weights: dict[str, DataFrame] | None = None):
    """As many new sessions as were observed, with the same habits; ``weights`` replaces tables of observed ones."""
    seen = materialize(clean(spark, root, ["event_id", "session_id", "created_at", "event_type", "traffic_source"]), "clean-events")
    starts = materialize(clickstream.session_starts(seen), "session-starts")
    return clickstream.synthesize(spark, starts.count(), clickstream.observed_weights(seen, starts) | (weights or {}), seed)


def generate_dataset(spark, root, as_of: str = AS_OF, seed: int = 71, only: list[str] | None = None, out: str | None = None):
    """Simulate the shop from the demand settings, catalog, cities and name lists; write the six tables.

    They go to ``out``, or to a new folder.
    """
    from shopforge.plans import dataset
    feed = spark.read.schema(tables.PRODUCT_FEED_SCHEMA).parquet(tables.table_path(root, "product_feed"))
    return dataset.generate(spark, tables.read_table(spark, root, "demand_series"), feed,
                            tables.read_table(spark, root, "centers"), tables.read_table(spark, root, "cities"),
                            tables.read_table(spark, root, "name_lines"), out or output_dir(spark, "dataset"), as_of,
                            seed, only)


def generated_table_invariants(spark, root, as_of: str = AS_OF, seed: int = 71):
    """Generate the six tables and count, check by check, the rows that break a key or a count."""
    out = output_dir(spark, "dataset")
    written = generate_dataset(spark, root, as_of, seed, out=out).collect()
    return checks.table_invariants({r["table_name"]: spark.read.parquet(f"{out}/{r['table_name']}") for r in written})


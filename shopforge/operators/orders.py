"""Order lines, reversals, fulfilment, status and inventory.

Order lines are the checkout system's rows with exact repeats counted once (``distinct_lines``). All
draws are keyed by order or line ids, so every result is the same however the lines are partitioned,
and a lost task recomputes the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import calendar, draws
from shopforge.functions.skew import PARTS

LINE_COLUMNS = ["line_id", "order_id", "user_id", "product_id", "sale_price", "created_at", "session_id"]
PRODUCT_COPY = ["cost", "category", "name", "brand", "retail_price", "department", "sku", "distribution_center_id"]


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats once; rows that share a line_id are copies, so line_id is the key."""
    return order_lines.dropDuplicates(["line_id"])


def flag_reversals(lines: DataFrame, seed: int = 13) -> DataFrame:
    """Cancel a share of orders and return a share of units; cancellation wins.

    A return drawn on any line marks every line of the same order and product. The any-of over
    ``(order_id, product_id)`` is an aggregate with map-side combine joined back on its key, so one huge
    order does not land in one task.
    """
    base = lines.select("line_id", "order_id", "product_id", "created_at",
                        draws.bernoulli(rules.ORDER_CANCEL_SHARE, seed, "order_cancel", "order_id").alias("cancelled"),
                        draws.bernoulli(rules.LINE_RETURN_SHARE, seed, "line_return", "line_id").alias("_drawn"))
    marked = base.groupBy("order_id", "product_id").agg(F.bool_or("_drawn").alias("_any_returned"))
    out = base.join(marked, ["order_id", "product_id"])
    returned = F.col("_any_returned") & ~F.col("cancelled")
    return out.select("line_id", "order_id", "product_id", "cancelled", returned.alias("returned"),
                      F.when(returned, F.col("created_at")).alias("returned_at"))


def buyers(clean: DataFrame) -> DataFrame:
    """The visitor of each user id: that of its earliest clean event carrying it, ties by smaller visitor."""
    ev = clean.filter(F.col("user_id").isNotNull())
    return ev.groupBy("user_id").agg(
        F.min(F.struct("created_at", "visitor_id"))["visitor_id"].alias("buyer_visitor_id"))


def great_circle_miles(lat1, lon1, lat2, lon2):
    """Haversine distance in miles between two coordinate column pairs (degrees)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * rules.EARTH_RADIUS_MILES) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def shipping_distance(lines: DataFrame, products: DataFrame, centers: DataFrame, clean: DataFrame,
                      visitors: DataFrame) -> DataFrame:
    """Miles from each line's product center to its buyer and base transit days; nulls when anything is missing."""
    p = products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("center_id"))
    c = centers.select(F.col("id").alias("center_id"), F.col("latitude").alias("_clat"),
                       F.col("longitude").alias("_clon"))
    v = visitors.dropDuplicates(["visitor_id"]).select(F.col("visitor_id").alias("buyer_visitor_id"),
                                                       F.col("latitude").alias("_vlat"),
                                                       F.col("longitude").alias("_vlon"))
    out = (lines.select("line_id", "product_id", "user_id")
           .join(p, "product_id", "left")
           .join(c, "center_id", "left")
           .join(buyers(clean), "user_id", "left")
           .join(v, "buyer_visitor_id", "left"))
    miles = great_circle_miles(F.col("_clat"), F.col("_clon"), F.col("_vlat"), F.col("_vlon"))
    transit = (F.lit(rules.BASE_TRANSIT_DAYS) + F.floor(miles / F.lit(rules.MILES_PER_TRANSIT_DAY))).cast("int")
    return out.select("line_id", "center_id", "buyer_visitor_id", miles.alias("miles"), transit.alias("transit_days"))


def fulfilment_dates(lines: DataFrame, distance: DataFrame, seed: int = 17) -> DataFrame:
    """Processing and transit delays per line, and ship and delivery dates moved off weekends.

    A line without a center has neither delays nor dates.
    """
    d = lines.select("line_id", "created_at").join(distance.select("line_id", "center_id", "transit_days"), "line_id")
    quick = draws.bernoulli(rules.QUICK_SHARE, seed, "quick", "line_id")
    extra = draws.pick(draws.uniform(seed, "extra_processing", "line_id"), rules.EXTRA_PROCESSING)
    own = F.when(F.col("center_id") % 2 == 0, F.lit(2)).when(F.col("center_id").isNotNull(), F.lit(3))
    sent = F.col("center_id").isNotNull()
    processing = F.when(sent & quick, F.lit(rules.QUICK_PROCESSING_DAYS)).otherwise(own + extra).cast("int")
    delayed = draws.bernoulli(rules.QUICK_DELAY_SHARE, seed, "transit_delay", "line_id")
    delay = F.when(sent, F.when(quick & delayed, F.lit(rules.QUICK_DELAY_DAYS)).otherwise(F.lit(0))).cast("int")
    d = d.select("line_id", F.to_date("created_at").alias("order_date"), processing.alias("processing_days"),
                 delay.alias("delay_days"), "transit_days")
    ship = calendar.roll_to_weekday(F.date_add("order_date", F.col("processing_days")))
    d = d.withColumn("ship_date", ship)
    delivery = calendar.roll_to_weekday(F.date_add("ship_date", F.col("transit_days") + F.col("delay_days")))
    return d.select("line_id", "order_date", "processing_days", "delay_days", "ship_date",
                    delivery.alias("delivery_date"))


def order_status(lines: DataFrame, reversals: DataFrame, dates: DataFrame, as_of: str) -> DataFrame:
    """Status of each line as of a date, first match wins, with dates not yet reached nulled."""
    a = F.lit(as_of).cast("date")
    j = (lines.select("line_id", "order_id", "user_id", "sale_price", "created_at")
         .join(reversals.select("line_id", "cancelled", "returned", "returned_at"), "line_id", "left")
         .join(dates.select("line_id", "ship_date", "delivery_date"), "line_id", "left"))
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    returned = F.coalesce(F.col("returned"), F.lit(False))
    status = (F.when(cancelled, F.lit("Cancelled"))
              .when(returned, F.lit("Returned"))
              .when(F.col("ship_date") > a, F.lit("Processing"))
              .when(F.col("delivery_date").isNull() | (F.col("delivery_date") > a), F.lit("Shipped"))
              .otherwise(F.lit("Complete")))
    j = j.withColumn("status", status)
    s = F.col("status")
    shipped = F.when(s.isin("Cancelled", "Processing"), F.lit(None)).when(F.col("ship_date") <= a, F.col("ship_date"))
    delivered = (F.when(s.isin("Returned", "Complete") & (F.col("delivery_date") <= a), F.col("delivery_date")))
    return j.select("line_id", "order_id", "user_id", "sale_price", "status", "created_at",
                    F.when(s == "Returned", F.col("returned_at")).alias("returned_at"),
                    shipped.cast("date").alias("shipped_at"), delivered.cast("date").alias("delivered_at"))


def inventory_age_days(seed: int, salt: str, key: str):
    """Whole days a unit waited before its sale: trunc(Gamma(shape, scale))."""
    shape, scale = rules.INVENTORY_AGE_GAMMA
    return F.floor(draws.gamma(shape, scale, seed, salt, key)).cast("int")


def sold_inventory(lines: DataFrame, products: DataFrame, seed: int = 19) -> DataFrame:
    """One sold unit per line with a valid product, created a drawn number of days before the sale."""
    p = products.select(F.col("id").alias("product_id"), *[F.col(c).alias(f"_p_{c}") for c in PRODUCT_COPY])
    j = lines.select("line_id", "product_id", "created_at").join(p, "product_id")
    created_on = F.date_sub(F.to_date("created_at"), inventory_age_days(seed, "inventory_age", "line_id"))
    return j.select("line_id", "product_id", F.col("created_at").alias("sold_at"), created_on.alias("created_on"),
                    F.col("_p_cost").alias("cost"),
                    *[F.col(f"_p_{c}").alias(f"product_{c}") for c in PRODUCT_COPY if c != "cost"])


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """Stock receipts with exact repeats once; rows sharing a receipt_id are copies."""
    return receipts.dropDuplicates(["receipt_id"])


def inventory_on_hand(receipts: DataFrame, lines: DataFrame, products: DataFrame, as_of: str) -> DataFrame:
    """Units received and sold per product and center up to ``as_of``; both sides pre-aggregated, then joined.

    ``receipts`` and ``lines`` are the raw tables: the date filters run first, so they reach the Parquet
    scans, and exact repeats are dropped after them (copies agree on the date).
    """
    a = F.lit(as_of).cast("date")
    rec = (distinct_receipts(receipts.filter(F.col("received_on") <= a))
           .groupBy("product_id", "center_id")
           .agg(F.sum(F.greatest(F.col("units"), F.lit(0))).cast("long").alias("received")))
    p = products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("center_id"))
    sold = (distinct_lines(lines.filter(F.col("created_at") < F.date_add(a, 1)))
            .select("product_id").join(p, "product_id")
            .groupBy("product_id", "center_id").agg(F.count(F.lit(1)).alias("sold")))
    out = rec.join(sold, ["product_id", "center_id"], "full")
    out = out.select("product_id", "center_id", F.coalesce("received", F.lit(0)).cast("long").alias("received"),
                     F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
    out = out.filter((F.col("received") > 0) | (F.col("sold") > 0))
    return out.withColumn("net", F.col("received") - F.col("sold"))


def order_items(lines: DataFrame, status: DataFrame, inventory_ids: DataFrame) -> DataFrame:
    """The published order_items table: one row per line with status, dates and its inventory unit."""
    s = status.select("line_id", "status", "returned_at", "shipped_at", "delivered_at")
    j = lines.select("line_id", "order_id", "user_id", "product_id", "sale_price", "created_at") \
        .join(s, "line_id").join(inventory_ids, "line_id", "left")
    return j.select(F.col("line_id").alias("id"), "order_id", "user_id", "product_id", "inventory_item_id", "status",
                    F.col("created_at").cast("timestamp_ntz").alias("created_at"),
                    F.col("returned_at").cast("timestamp_ntz").alias("returned_at"),
                    "shipped_at", "delivered_at", "sale_price")


def choose_home_centers(lines: DataFrame, products: DataFrame, centers: DataFrame, clean: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per product, the miles its lines travelled to their buyers from its own center, and from the one nearest to them all.

    Lines of unknown products and of buyers without coordinates don't count. Totals within 0.001 miles are equal; of these
    centers the one with the smallest id is best.
    """
    home = products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("home_id"))
    place = visitors.where("latitude is not null and longitude is not null").select(
        F.col("visitor_id").alias("buyer_visitor_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    sent = lines.select("line_id", "product_id", "user_id").join(home, "product_id").join(buyers(clean), "user_id").join(place, "buyer_visitor_id")
    # Every line meets every center; parts keep these few rows from being one hot key.
    near = centers.select(F.col("id").alias("center_id"), "latitude", "longitude", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    miles = great_circle_miles(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    totals = sent.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(PARTS)).cast("int")).join(near, "part").groupBy(
        "product_id", "home_id", "center_id").agg(F.count("*").alias("lines"), F.sum(miles).alias("total"))
    least = totals.withColumn("best_miles", F.min("total").over(Window.partitionBy("product_id")))
    return least.groupBy("product_id", F.col("home_id").alias("center_id")).agg(
        F.max("lines").alias("lines"), F.max(F.when(F.col("center_id") == F.col("home_id"), F.col("total"))).alias("miles"),
        F.min(F.when(F.col("total") <= F.col("best_miles") + 0.001, F.col("center_id"))).alias("best_center_id"),
        F.max("best_miles").alias("best_miles")).select("product_id", "lines", "center_id", "miles", "best_center_id", "best_miles")

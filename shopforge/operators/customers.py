"""Who buys, who is a machine, and whether the order system and the tracker agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions.running import hour_chunk, running
from shopforge.operators.events import SESSION_ORDER
from shopforge.session import materialize


def _score(rows: DataFrame, value: str, name: str, chunk: Column) -> DataFrame:
    """Adds a score from 1 to 5 by the share of rows with a smaller ``value``; equal values score equally.

    Rows are counted per distinct value, and these are added up in order chunk by chunk, so nothing is sorted in one task.
    """
    counts = running(rows.groupBy(value).agg(F.count("*").alias("_n")), [], [value], chunk, sums={"_upto": F.col("_n")})
    total = rows.count()
    return rows.join(counts.select(value, (1 + F.floor(5 * (F.col("_upto") - F.col("_n")) / F.lit(total))).cast("int").alias(name)), value)


def customer_value(lines: DataFrame, as_of: str) -> DataFrame:
    """Orders, units, revenue and order dates of each user up to ``as_of``, with scores for recency, frequency and revenue.

    An order's date is that of the user's first line in it. ``days_to_second`` is null for users with one order.
    """
    past = lines.where(F.col("created_at") < F.date_add(F.lit(as_of).cast("date"), 1))
    orders = past.groupBy("user_id", "order_id").agg(F.to_date(F.min("created_at")).alias("on"), F.count("*").alias("units"),
                                                     F.sum("sale_price").alias("revenue"))
    first = Window.partitionBy("user_id").orderBy("on", "order_id")
    users = orders.withColumn("no", F.row_number().over(first)).groupBy("user_id").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.round(F.coalesce(F.sum("revenue"), F.lit(0.0)), 2).alias("revenue"),
        F.min("on").alias("first_order_on"), F.max("on").alias("last_order_on"),
        F.datediff(F.min(F.when(F.col("no") == 2, F.col("on"))), F.min("on")).alias("days_to_second"))
    users = materialize(users, "customers")
    users = _score(users, "last_order_on", "recency", F.year("last_order_on"))
    users = _score(users, "orders", "frequency", F.floor(F.log2("orders")))
    # Revenue has about as many distinct values as there are users; steps of a thousandth keep chunks small.
    users = _score(users, "revenue", "monetary", F.floor(1000 * F.log1p(F.greatest("revenue", F.lit(0.0)))))
    return users.select("user_id", "orders", "units", "revenue", "first_order_on", "last_order_on", "days_to_second",
                        "recency", "frequency", "monetary")


def session_pace(clean: DataFrame, fastest: int = rules.EVENT_GAP_SECONDS[0], heavy: list | None = None) -> DataFrame:
    """Per session: the visitor of its first event, its events, the gaps between them and those too short for people.

    ``heavy`` lists the sessions that are too large for one task, as in ``running``.
    """
    ev = running(clean.select("event_id", "session_id", "visitor_id", "created_at"), ["session_id"], SESSION_ORDER,
                 hour_chunk("created_at"), lags={"before": F.col("created_at")}, heavy=heavy)
    gap = F.unix_micros("created_at") - F.unix_micros("before")
    return ev.groupBy("session_id").agg(
        F.min_by("visitor_id", F.struct(*SESSION_ORDER)).alias("visitor_id"), F.count("*").alias("events"),
        F.count("before").alias("gaps"), F.count_if(gap < fastest * 1_000_000).alias("fast_gaps"))


def flag_crawlers(clean: DataFrame, fastest: int = rules.EVENT_GAP_SECONDS[0], pace: DataFrame | None = None) -> DataFrame:
    """Per visitor: sessions, events and gaps between a session's events, and whether most gaps are too short for people.

    A session belongs to the visitor of its first event. ``pace`` is the ``session_pace`` of the events, if it is there already.
    """
    sessions = session_pace(clean, fastest) if pace is None else pace
    found = sessions.groupBy("visitor_id").agg(F.count("*").alias("sessions"), *(F.sum(c).alias(c) for c in ("events", "gaps", "fast_gaps")))
    return found.withColumn("automated", 2 * F.col("fast_gaps") > F.col("gaps"))


def reconcile_orders(lines: DataFrame, carts: DataFrame, tracked: DataFrame) -> DataFrame:
    """Orders side by side with tracked purchases of the same session and second; several of them pair up in order.

    ``status``: ``same`` or ``different`` products for a pair; ``phone`` (an order without session), ``session_lost`` (no
    event of its session in ``tracked``) or ``event_lost`` for an order alone; ``no_order`` for a purchase alone.
    """
    place = ["session_id", "created_at"]
    orders = lines.groupBy("order_id").agg(
        F.min_by(F.struct(*place), "line_id").alias("at"), F.count("*").alias("order_units"), F.sum("sale_price").alias("revenue"),
        F.sort_array(F.collect_list("product_id")).alias("ordered")).select("order_id", "at.*", "order_units", "revenue", "ordered")
    orders = orders.withColumn("nth", F.row_number().over(Window.partitionBy(*place).orderBy("order_id")))
    bought = carts.where("checkout_type = 'Purchase'").select(
        "event_id", *place, F.col("units").alias("cart_units"), F.sort_array("product_ids").alias("bought"))
    bought = bought.withColumn("nth", F.row_number().over(Window.partitionBy(*place).orderBy("event_id")))
    known = tracked.select("session_id").distinct().withColumn("known", F.lit(True))
    both = orders.join(bought, [*place, "nth"], "full").join(known, "session_id", "left")
    status = (F.when(F.col("order_id").isNull(), "no_order").when(F.col("event_id").isNotNull(), F.when(F.col("ordered") == F.col("bought"), "same").otherwise("different"))
              .when(F.col("session_id").isNull(), "phone").when(F.col("known").isNull(), "session_lost").otherwise("event_lost"))
    return both.select("order_id", "event_id", *place, status.alias("status"), F.coalesce("order_units", F.lit(0)).cast("long").alias("order_units"),
                       F.coalesce("cart_units", F.lit(0)).cast("long").alias("cart_units"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))

"""Traces sold units back to the stock receipts they came from, and finds views of products that were out of stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopforge.functions.running import running
from shopforge.operators.orders import distinct_receipts
from shopforge.session import materialize

#: Units or sales of a product that one task scans together.
CHUNK = 10_000


def match_sales_to_receipts(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line of a known product with the receipt whose unit it took, if there was one.

    Sales of a product take the oldest unit left at the product's center among those received up to the day of the
    sale; a sale that finds none takes nothing, also later. After sale k, with R(k) units received until then,
    k + min(0, R(1) - 1, ..., R(k) - k) units are taken. So running sums and minima give the number of each sale's
    unit, and no product has to be replayed in one task.
    """
    home = products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("center_id"))
    sales = lines.join(home, "product_id").select(
        "product_id", "center_id", F.to_date("created_at").alias("day"), F.lit(1).alias("sale"), F.col("created_at").alias("at"),
        F.col("line_id").alias("id"), F.lit(0).cast("long").alias("units"))
    stock = distinct_receipts(receipts).where("units > 0 and received_on is not null").join(home, ["product_id", "center_id"]).select(
        "product_id", "center_id", F.col("received_on").alias("day"), F.lit(0).alias("sale"), F.col("received_on").cast("timestamp").alias("at"),
        F.col("receipt_id").alias("id"), F.col("units").cast("long").alias("units"))
    hour = F.struct("day", "sale", F.date_trunc("hour", "at").alias("hour"))
    both = materialize(running(sales.unionByName(stock), ["product_id"], ["day", "sale", "at", "id"], hour,
                               sums={"received": F.col("units"), "sale_no": F.col("sale")}), "stock-timeline")

    def chunk(column: str) -> Column:
        return F.floor(F.col(column) / CHUNK)

    left = F.struct((F.col("received") - F.col("sale_no")).alias("left"), "sale_no")
    sold = running(both.where("sale = 1"), ["product_id"], ["sale_no"], chunk("sale_no"), mins={"low": left})
    # A sale that sets a new low below zero is one that found nothing.
    unit = F.when((F.col("low.left") < 0) & (F.col("low.sale_no") == F.col("sale_no")), 0).otherwise(
        F.col("sale_no") + F.least(F.col("low.left"), F.lit(0)))
    numbered = sold.withColumn("unit", unit).drop("low").unionByName(
        both.where("sale = 0").withColumn("unit", F.col("received") - F.col("units") + 1))
    receipt = F.when(F.col("sale") == 0, F.struct(F.col("id").alias("receipt_id"), F.col("day").alias("received_on")))
    found = running(materialize(numbered, "stock-units"), ["product_id"], ["unit", "sale", "sale_no"], chunk("unit"),
                    lasts={"source": receipt})
    return found.where("sale = 1").select(
        F.col("id").alias("line_id"), "product_id", "center_id", "source.receipt_id", "source.received_on",
        F.datediff("day", "source.received_on").alias("days_in_stock"))


def missed_demand(views: DataFrame, sold: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Per viewed product: views, and those at a time when its center had no unit left.

    ``views`` holds (session_id, product_id, created_at), ``sold`` the times at which units were taken (product_id,
    created_at). A unit is there from the start of the day it came until it is taken, that second included. Receipts, views
    and sales are lined up by product and summed, so no product is replayed in one task.
    """
    home = products.select(F.col("id").alias("product_id"), F.col("distribution_center_id").alias("center_id"))
    came = distinct_receipts(receipts).where("units > 0 and received_on is not null").join(home, ["product_id", "center_id"]).select(
        "product_id", F.col("received_on").cast("timestamp").alias("at"), F.lit(0).alias("kind"), F.col("units").cast("long").alias("change"))
    seen = views.join(home, "product_id", "left_semi").select(
        "product_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("long").alias("change"), "session_id")
    went = sold.select("product_id", F.col("created_at").alias("at"), F.lit(2).alias("kind"), F.lit(-1).cast("long").alias("change"))
    line = came.unionByName(seen, allowMissingColumns=True).unionByName(went, allowMissingColumns=True)
    # Rows of one kind and time may come in any order: only views are looked at, and they change nothing.
    stock = running(materialize(line, "stock-and-views"), ["product_id"], ["at", "kind"], F.date_trunc("hour", "at"),
                    sums={"left": F.col("change")}).where("kind = 1")
    by_session = stock.groupBy("product_id", "session_id").agg(
        F.count("*").alias("views"), F.count_if(F.col("left") <= 0).alias("missed"), F.max(F.when(F.col("left") <= 0, F.col("at"))).alias("last"))
    return by_session.groupBy("product_id").agg(
        F.sum("views").alias("views"), F.sum("missed").alias("missed_views"), F.count_if(F.col("missed") > 0).alias("missed_sessions"),
        F.max("last").alias("last_missed_at")).join(home, "product_id").select(
        "product_id", "center_id", "views", "missed_views", "missed_sessions", "last_missed_at")

"""Catalog operators: product weight intervals, product draws within a category, cost filling and related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import draws
from shopforge.functions.sampling import weight_intervals, weighted_draw
from shopforge.functions.uris import uri_parts
from shopforge.session import materialize


def product_weight_intervals(products: DataFrame) -> DataFrame:
    """Per (department, category), ordered by id: each positive-rank product's share and interval."""
    w = weight_intervals(products.select("department", "category", "id", F.col("rank").alias("weight")),
                         ["department", "category"], ["id"], "weight")
    return w.select("department", "category", "id", "weight", "total", "probability", "lo", "hi")


def draw_products(df: DataFrame, products: DataFrame, u, how: str = "inner") -> DataFrame:
    """Add ``product_id`` drawn by rank within each row's (department, category)."""
    w = product_weight_intervals(products).withColumnRenamed("id", "product_id")
    return weighted_draw(df, w, ["department", "category"], ["product_id"], u, how=how)


def category_offset(department, category):
    """Profit offset in percent of a (department, category) from the default rule table, else null."""
    expr = None
    for dept, cats in rules.CATEGORY_RULES.items():
        for name, _, offset in cats:
            cond = (department == dept) & (category == name)
            expr = F.when(cond, F.lit(offset)) if expr is None else expr.when(cond, F.lit(offset))
    return expr


def fill_missing_costs(products: DataFrame, seed: int = 41) -> DataFrame:
    """Keep known costs; fill a null cost as retail x (0.5 + k/1000 - offset/100), k uniform in -49..50."""
    lo, hi = rules.COST_K_RANGE
    k = draws.uniform_int(lo, hi, seed, "cost_margin", "id")
    fill = F.col("retail_price") * (F.lit(0.5) + k / F.lit(1000.0)
                                    - category_offset(F.col("department"), F.col("category")) / F.lit(100.0))
    return products.select("id", F.coalesce(F.col("cost"), fill).alias("cost"),
                           F.col("cost").isNull().alias("filled"))


def complete_catalog(products: DataFrame, seed: int = 41) -> DataFrame:
    """Products with missing costs filled and a missing home center drawn from the default center weights."""
    costs = fill_missing_costs(products, seed).select("id", F.col("cost").alias("_cost"))
    center = draws.pick(draws.uniform(seed, "home_center", "id"), rules.CENTER_WEIGHTS).cast("long")
    out = products.join(costs, "id")
    return (out.withColumn("cost", F.col("_cost")).drop("_cost")
            .withColumn("distribution_center_id", F.coalesce(F.col("distribution_center_id"), center)))


#: Products of one session that are paired with each other in one row.
PAIRED = 64


def related_products(clean: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each valid product, the ``k`` products with the largest share of common sessions among all that view either.

    A session's products are cut into parts of about ``PAIRED``, and every two parts meet under a key of their own, so a
    session with very many products is spread over tasks. Pairs are counted before they are shuffled.
    """
    seen = materialize(clean.where("event_type = 'Product'").select("session_id", uri_parts("uri")["product_id"].alias("product_id"))
                       .distinct().join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"), "seen-products")
    sizes = seen.groupBy("session_id").agg(F.ceil(F.count("*") / PAIRED).cast("int").alias("parts")).where("parts > 0")
    sets = materialize(seen.join(sizes, "session_id").groupBy("session_id", "parts", F.expr("pmod(xxhash64(product_id), parts)").alias("part")).agg(
        F.sort_array(F.collect_list("product_id")).alias("ids")), "product-sets")
    within = sets.select(F.explode(F.expr("flatten(transform(ids, (a, i) -> transform(slice(ids, i + 2, size(ids)), b -> struct(a, b))))")).alias("p"))
    large = sets.where("parts > 1")
    low = large.selectExpr("session_id", "part as x", "explode(sequence(0, parts - 1)) as y", "ids as left").where("x < y")
    high = large.selectExpr("session_id", "part as y", "explode(sequence(0, parts - 1)) as x", "ids as right").where("x < y")
    across = low.join(high, ["session_id", "x", "y"]).select(F.explode(F.expr(
        "flatten(transform(left, a -> transform(right, b -> struct(least(a, b) as a, greatest(a, b) as b))))")).alias("p"))
    shared = within.unionByName(across).groupBy("p.a", "p.b").agg(F.count("*").alias("shared"))
    views = seen.groupBy("product_id").agg(F.count("*").alias("n"))
    both = shared.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id"), "shared"),
                                           F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id"), "shared"))).alias("p")).select("p.*")
    scored = both.join(views, "product_id").join(views.select(F.col("product_id").alias("related_id"), F.col("n").alias("m")), "related_id")
    scored = scored.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "product_id", "rank", "related_id", "shared", "similarity")

"""Session aggregates and the visitor lifecycle: summaries, history, outcomes and next visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import draws
from shopforge.functions.running import day_chunk, running
from shopforge.session import materialize

SUMMARY_COLUMNS = ["session_id", "visitor_id", "event_count", "started_at", "ended_at", "last_page",
                   "registered_at", "user_id", "has_product", "has_cart", "has_purchase", "has_cancel",
                   "has_return", "purchases"]


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per session of clean events, plus helper columns used by outcomes and funnels.

    All aggregates are algebraic (count, min/max, min_by/max_by, bool_or), so a hot session is
    pre-aggregated map-side before the shuffle.
    """
    key = "named_struct('created_at', created_at, 'event_id', event_id)"
    flags = [f"bool_or(event_type = '{t}') AS has_{t.lower()}" for t in ["Product", "Cart", "Purchase", "Cancel", "Return"]]
    aggs = [f"min_by(visitor_id, {key}) AS visitor_id", "count(1) AS event_count", "min(created_at) AS started_at",
            "max(created_at) AS ended_at", f"max_by(event_type, {key}) AS last_page",
            "min(CASE WHEN event_type = 'Register' THEN created_at END) AS registered_at",
            f"max_by(user_id, CASE WHEN user_id IS NOT NULL THEN {key} END) AS user_id", *flags,
            "count_if(event_type = 'Purchase') AS purchases", f"min_by(traffic_source, {key}) AS first_source",
            f"max(CASE WHEN event_type = 'Purchase' THEN {key} END) AS _last_purchase",
            f"max(CASE WHEN event_type = 'Cancel' THEN {key} END) AS _last_cancel"]
    g = clean.groupBy("session_id").agg(*[F.expr(a) for a in aggs])
    keep = [c for c in g.columns if not c.startswith("_last")]
    return g.selectExpr(*keep, "coalesce(_last_cancel > _last_purchase, false) AS cancel_after_purchase")


def visitor_history(summary: DataFrame) -> DataFrame:
    """Per session: its 1-based number for the visitor, earlier sessions and orders, whether the visitor
    registered before, and the traffic source of the visitor's first session."""
    s = summary.selectExpr("session_id", "visitor_id", "started_at", "purchases", "first_source",
                           "CAST(user_id IS NOT NULL OR registered_at IS NOT NULL AS INT) AS _reg")
    s = running(s, ["visitor_id"], ["started_at", "session_id"], day_chunk("started_at"),
                row_number="session_no", sums={"_orders_upto": F.col("purchases"), "_reg_upto": F.col("_reg")})
    first = summary.groupBy("visitor_id").agg(
        F.expr("min_by(first_source, named_struct('started_at', started_at, 'session_id', session_id))")
        .alias("first_traffic_source"))
    return s.join(first, "visitor_id").selectExpr(
        "session_id", "visitor_id", "CAST(session_no AS INT) AS session_no",
        "CAST(session_no - 1 AS INT) AS earlier_sessions", "CAST(_orders_upto - purchases AS BIGINT) AS earlier_orders",
        "(_reg_upto - _reg) > 0 AS registered_before", "first_traffic_source")


def session_outcomes(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Outcome per session by fixed precedence and the churn probability of that outcome.

    Outcomes, first match: no_order, cancelled_in_session (a Cancel after its last Purchase),
    cancels_later (next session has a Cancel), returns_items (next session has a Return), kept_order.
    """
    s = summary.join(history.select("session_id", "session_no", "registered_before"), "session_id")
    # Counted backwards, a visitor's next session is the one before.
    s = running(s.withColumn("_back", -F.col("session_no")), ["visitor_id"], ["_back"], -day_chunk("started_at"), lags={
        "next_has_cancel": F.col("has_cancel"), "next_has_return": F.col("has_return"), "next_started_at": F.col("started_at")}).drop("_back")
    outcome = (F.when(~F.col("has_purchase"), F.lit("no_order"))
               .when(F.col("cancel_after_purchase"), F.lit("cancelled_in_session"))
               .when(F.coalesce(F.col("next_has_cancel"), F.lit(False)), F.lit("cancels_later"))
               .when(F.coalesce(F.col("next_has_return"), F.lit(False)), F.lit("returns_items"))
               .otherwise(F.lit("kept_order")))
    no_order_churn = (F.when(F.col("registered_at").isNotNull(), F.lit(0.3))
                      .when(F.col("registered_before") | F.col("user_id").isNotNull(), F.lit(0.1))
                      .when((F.col("event_count") == 1) & (F.col("last_page") == "Home"), F.lit(0.9))
                      .when(F.col("has_cart"), F.lit(0.6))
                      .when(F.col("has_product"), F.lit(0.8))
                      .otherwise(F.lit(0.9)))
    s = s.withColumn("outcome", outcome)
    churn = (F.when(F.col("outcome") == "cancelled_in_session", F.lit(rules.CHURN_CANCELLED))
             .when(F.col("outcome").isin("cancels_later", "returns_items"), F.lit(0.0))
             .when(F.col("outcome") == "kept_order",
                   F.when(F.col("first_source") == "Organic", F.lit(rules.CHURN_KEPT_ORGANIC))
                   .otherwise(F.lit(rules.CHURN_KEPT_OTHER)))
             .otherwise(no_order_churn))
    return s.withColumn("churn", churn.cast("double"))


def next_visits(outcomes: DataFrame, as_of: str, seed: int = 11) -> DataFrame:
    """Per session that does not churn: the next visit's gap, date, kind and logout, up to ``as_of``."""
    o = outcomes.select("session_id", "visitor_id", "outcome", "churn", "ended_at")
    stays = o.filter(~draws.bernoulli(F.col("churn"), seed, "churn", "session_id"))
    gap = None
    for outcome, law in rules.GAP_LAWS.items():
        if law[0] == "gamma":
            expr = F.floor(draws.gamma(law[1], law[2], seed, f"gap_{outcome}", "session_id"))
        else:
            expr = draws.linear_falling_days(law[1], law[2], seed, f"gap_{outcome}", "session_id")
        cond = F.col("outcome") == outcome
        gap = F.when(cond, expr) if gap is None else gap.when(cond, expr)
    logout = None
    for outcome, p in rules.LOGOUT_SHARE.items():
        cond = F.col("outcome") == outcome
        expr = draws.bernoulli(p, seed, "logout", "session_id")
        logout = F.when(cond, expr) if logout is None else logout.when(cond, expr)
    kind = F.lit("Standard")
    for outcome, k in rules.NEXT_KIND.items():
        kind = F.when(F.col("outcome") == outcome, F.lit(k)).otherwise(kind)
    out = stays.select("session_id", "visitor_id", "outcome", gap.cast("int").alias("gap_days"),
                       F.to_date("ended_at").alias("_end"), kind.alias("next_kind"), logout.alias("logged_out"))
    out = out.withColumn("next_date", F.date_add("_end", F.col("gap_days")))
    return (out.filter(F.col("next_date") <= F.lit(as_of).cast("date"))
            .select("session_id", "visitor_id", "outcome", "gap_days", "next_date", "next_kind", "logged_out"))


def next_visit_sources(visits: DataFrame, history: DataFrame, seed: int = 11) -> DataFrame:
    """Traffic source per scheduled visit: drawn for cancel visits, else that of the visitor's first session."""
    drawn = draws.pick(draws.uniform(seed, "cancel_source", "session_id"), rules.CANCEL_VISIT_SOURCES)
    source = F.when(F.col("next_kind") == "Cancel", drawn).otherwise(F.col("first_traffic_source"))
    return visits.join(history.select("session_id", "first_traffic_source"), "session_id").select(
        "session_id", "visitor_id", "next_kind", source.alias("traffic_source"))


#: Days ahead for which orders are predicted, and how many earlier spans of this length are learned from.
ORDER_DAYS, LEARNED_SPANS = 90, 4
#: How many visitors' worth of trust a group of visitors puts in the rate of the larger group around it.
PRIOR_VISITORS = 20


def predict_orders(clean: DataFrame, cutoff: str) -> DataFrame:
    """Each visitor known before ``cutoff`` with the probability of a purchase in the next 90 days, and whether there was one.

    Visitors are grouped by how long ago they were last seen, in steps that grow with time, and by their purchases. A
    group's score is its share of buyers in earlier spans of 90 days that end by the cutoff, drawn towards the share of all
    with the same last visit if it is small. Only counts are learned, so the same input gives the same scores, and later
    events change none.
    """
    at = F.lit(cutoff).cast("timestamp")
    dates = [at - F.expr(f"interval {ORDER_DAYS * i} days") for i in range(LEARNED_SPANS + 1)]
    bought = F.col("event_type") == "Purchase"
    seen = clean.groupBy("visitor_id").agg(*(a for i, d in enumerate(dates) for a in (
        F.max(F.when(F.col("created_at") < d, F.col("created_at"))).alias(f"last{i}"),
        F.count_if(bought & (F.col("created_at") < d)).alias(f"orders{i}"),
        F.max(bought & (F.col("created_at") >= d) & (F.col("created_at") < d + F.expr(f"interval {ORDER_DAYS} days"))).alias(f"ordered{i}"))))
    spans = seen.select("visitor_id", F.explode(F.array(*(F.struct(
        F.lit(i).alias("ago"), ((F.unix_seconds(d) - F.unix_seconds(f"last{i}")) / 86400).alias("days"), F.col(f"orders{i}").alias("orders"),
        F.col(f"ordered{i}").alias("ordered")) for i, d in enumerate(dates)))).alias("s")).select("visitor_id", "s.*").where("days is not null")
    spans = materialize(spans.select("visitor_id", "ago", "ordered", F.floor(3 * F.log2(1 + F.col("days"))).cast("int").alias("recency"),
                                     F.least("orders", F.lit(2)).alias("orders")), "visitor-spans")
    # At most a few dozen steps of time and three of orders.
    groups = spans.where("ago > 0").groupBy("recency", "orders").agg(F.count("*").alias("n"), F.count_if("ordered").alias("k"))
    k, n = groups.agg(F.sum("k"), F.sum("n")).first()

    def drawn(k: str, n: str, rate: Column) -> Column:
        return (F.coalesce(k, F.lit(0)) + PRIOR_VISITORS * rate) / (F.coalesce(n, F.lit(0)) + PRIOR_VISITORS)

    steps = groups.groupBy("recency").agg(F.sum("n").alias("step_n"), F.sum("k").alias("step_k"))
    now = spans.where("ago = 0").join(F.broadcast(steps), "recency", "left").join(F.broadcast(groups), ["recency", "orders"], "left")
    by_step = drawn("step_k", "step_n", F.lit(((k or 0) + 1) / ((n or 0) + 2)))
    return now.select("visitor_id", drawn("k", "n", by_step).alias("score"), F.coalesce("ordered", F.lit(False)).alias("ordered"))

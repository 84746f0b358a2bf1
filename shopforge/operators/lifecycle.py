"""Visitor lifecycles: each visitor's chain of repeat sessions, simulated inside its own row.

A visitor's sessions are sequential (each one decides whether and when the next happens) but
visitors are independent, so a chain is a fold over session numbers within one row: walk the
session, read its facts off the path (orders, cart units, registration), draw reversals, label the
outcome, draw churn and the next visit. There is no shuffle and no per-round Spark job; the work is
spread by visitor over all tasks and grows linearly with visitors.

One pass folds at most ``sessions_per_pass`` sessions. A chain still open after a pass (very rare:
every outcome but two churns with probability 0.1 or more) continues in another pass from its
carried state, so no chain is ever cut; passes are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import draws
from shopforge.operators import paths
from shopforge.functions.draws import bind
from shopforge.operators.visitors import zone_of
from shopforge.session import materialize

ORDER_T = "array<struct<order_no:int,units:int,cancelled:boolean,returned_units:array<int>>>"
SESSION_FIELDS = [
    ("session_no", "int"), ("kind", "string"), ("day", "date"), ("start_at", "timestamp"),
    ("ended_at", "timestamp"), ("login_state", "string"), ("landing", "string"), ("path", "array<string>"),
    ("capped", "boolean"), ("orders", ORDER_T), ("purchases", "int"), ("cancelled_orders", "int"),
    ("returned_units", "int"), ("pending_orders", "int"), ("pending_items", "int"), ("registered_now", "boolean"),
    ("earlier_orders", "int"), ("outcome", "string"), ("churn", "double"), ("event_count", "int"),
]
SESSION_T = "struct<" + ",".join(f"{n}:{t}" for n, t in SESSION_FIELDS) + ">"
STATE_FIELDS = [
    ("session_no", "int"), ("day", "date"), ("kind", "string"), ("login_state", "string"), ("has_account", "boolean"),
    ("earlier_orders", "int"), ("pending_orders", "int"), ("pending_items", "int"), ("prev_end", "timestamp"),
    ("done", "boolean"),
]
STATE_T = "struct<" + ",".join(f"{n}:{t}" for n, t in STATE_FIELDS) + f",sessions:array<{SESSION_T}>>"


def _checkouts(path: Column) -> Column:
    """Checkouts of a path in order as ``(kind, units)``: Purchase, or a Cancel on the Cart page, each
    taking the Cart steps since the previous checkout."""
    init = F.struct(F.lit(0).alias("cart"), F.lit("").alias("prev"),
                    F.array().cast("array<struct<kind:string,units:int>>").alias("out"))

    def step(acc, x):
        is_checkout = (x == "Purchase") | ((x == "Cancel") & (acc["prev"] == "Cart"))
        out = F.when(is_checkout, F.array_append(acc["out"], F.struct(x.alias("kind"), acc["cart"].alias("units")))
                     ).otherwise(acc["out"])
        cart = F.when(x == "Cart", acc["cart"] + 1).when(is_checkout, F.lit(0)).otherwise(acc["cart"])
        page = F.when(x.isin("Register", "Login"), acc["prev"]).otherwise(x)
        return F.struct(cart.alias("cart"), page.alias("prev"), out.alias("out"))

    return F.aggregate(path, init, step)["out"]


def _orders(checkouts: Column, key: Column, seed: int) -> Column:
    """Purchased orders with their keyed reversal draws: order cancelled (2%) and units returned (1% each)."""
    bought = F.filter(checkouts, lambda o: o["kind"] == "Purchase")
    return F.transform(bought, lambda o, j: F.struct(
        (j + 1).cast("int").alias("order_no"), o["units"].cast("int").alias("units"),
        draws.bernoulli(rules.ORDER_CANCEL_SHARE, seed, "order_cancel", key, j + 1).alias("cancelled"),
        F.filter(F.sequence(F.lit(1), F.greatest(o["units"], F.lit(1))),
                 lambda k: (k <= o["units"]) & draws.bernoulli(rules.LINE_RETURN_SHARE, seed, "line_return",
                                                               key, j + 1, k)).alias("returned_units")))


def gap_days(outcome: Column, seed: int, key) -> Column:
    """Days to the next visit by outcome (Gamma or falling linear law)."""
    gap = None
    for name, law in rules.GAP_LAWS.items():
        if law[0] == "gamma":
            expr = F.floor(draws.gamma(law[1], law[2], seed, f"gap_{name}", key))
        else:
            expr = draws.linear_falling_days(law[1], law[2], seed, f"gap_{name}", key)
        cond = outcome == name
        gap = F.when(cond, expr) if gap is None else gap.when(cond, expr)
    return gap.cast("int")


def logout_draw(outcome: Column, seed: int, key) -> Column:
    out = None
    for name, p in rules.LOGOUT_SHARE.items():
        cond = outcome == name
        e = draws.bernoulli(p, seed, "logout", key)
        out = F.when(cond, e) if out is None else out.when(cond, e)
    return out


def next_kind(outcome: Column) -> Column:
    kind = F.lit("Standard")
    for name, k in rules.NEXT_KIND.items():
        kind = F.when(outcome == name, F.lit(k)).otherwise(kind)
    return kind


def start_time(day: Column, prev_end: Column, country: Column, state: Column, seed: int, key) -> Column:
    """Session start: the visit day at a weighted local hour in the visitor's zone, in UTC, and never
    before the previous session's end."""
    u = draws.uniform(seed, "hour", key)
    hours = list(range(24))
    hour = F.when(F.weekday(day) >= 5, draws.pick(u, list(zip(hours, rules.WEEKEND_HOURS)), once=True)) \
        .otherwise(draws.pick(u, list(zip(hours, rules.WEEKDAY_HOURS)), once=True))
    wall = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour,
                            draws.uniform_int(0, 59, seed, "minute", key),
                            draws.uniform_int(0, 59, seed, "second", key).cast("decimal(8,6)"))
    start = F.to_utc_timestamp(wall, zone_of(country, state))
    later = F.timestamp_add("SECOND", draws.uniform_int(60, 3600, seed, "resume", key), prev_end)
    return F.when(prev_end.isNotNull() & (start <= prev_end), later).otherwise(start)


def _walked(acc: Column, key: Column, source: Column, transitions: Column, seed: int, max_steps: int) -> Column:
    """Landing page, path, cap flag and final login state of the session the state ``acc`` starts."""
    prefix = paths.bucket_offset(F.least(acc["session_no"] - 1, F.lit(2)), F.least(acc["earlier_orders"], F.lit(3)))
    entry = paths.draw_entry(source, seed, key)
    empty = F.array().cast("array<string>")

    def standard(e):
        cart0 = F.when(e["first"] == "Cart", F.lit("full")).otherwise(F.lit("empty"))
        w = paths.walk(e["first"], acc["login_state"], cart0, transitions, key, seed, max_steps, prefix=prefix)
        return bind(F.when(e["first"] != "End", w), lambda r: F.struct(
            e["landing"].alias("landing"),
            F.when(e["first"] == "End", F.array(e["landing"]))
            .otherwise(F.concat(F.array(e["landing"], e["first"]), r["path"])).alias("path"),
            F.coalesce(r["capped"], F.lit(False)).alias("capped"),
            F.coalesce(r["login"], acc["login_state"]).alias("end_login")))

    def service(h):
        w = paths.walk(F.lit("Home"), F.lit("logged_in"), F.lit("empty"), transitions, key, seed, max_steps,
                       salt="service_walk", prefix=prefix)
        return bind(F.when(h["tail"], w), lambda r: F.struct(
            F.element_at(h["head"], 1).alias("landing"),
            F.concat(h["head"], F.array(acc["kind"]),
                     F.when(h["tail"], F.concat(F.array(F.lit("Home")), r["path"])).otherwise(empty)).alias("path"),
            F.coalesce(r["capped"], F.lit(False)).alias("capped"),
            F.lit("logged_in").alias("end_login")))

    std = bind(entry, standard)
    svc = bind(F.struct(paths.service_head(acc["kind"], acc["login_state"], seed, key).alias("head"),
                        paths.service_tail(acc["kind"], seed, key).alias("tail")), service)
    return F.when(acc["kind"] == "Standard", std).otherwise(svc)


def _chain_step(acc: Column, source: Column, country: Column, state: Column, visitor: Column, transitions: Column,
                as_of: Column, seed: int, max_steps: int) -> Column:
    """One session of a chain: the new state with the session appended, or ``acc`` if the chain is done."""
    key = F.concat_ws(":", visitor.cast("string"), acc["session_no"].cast("string"))
    lo, hi = rules.EVENT_GAP_SECONDS

    def with_walk(w):
        def with_orders(orders):
            purchases = F.size(orders).cast("int")
            cancelled = F.size(F.filter(orders, lambda o: o["cancelled"])).cast("int")
            returned = F.aggregate(orders, F.lit(0), lambda a, o: a + F.when(o["cancelled"], F.lit(0))
                                   .otherwise(F.size(o["returned_units"]))).cast("int")
            last = F.try_element_at(w["checkouts"], F.lit(-1))
            registered_now = F.array_contains(w["path"], "Register")
            outcome = (F.when(purchases == 0, F.lit("no_order"))
                       .when(last["kind"] == "Cancel", F.lit("cancelled_in_session"))
                       .when(cancelled > 0, F.lit("cancels_later"))
                       .when(returned > 0, F.lit("returns_items"))
                       .otherwise(F.lit("kept_order")))
            return bind(F.struct(purchases.alias("purchases"), cancelled.alias("cancelled"),
                                 returned.alias("returned"), registered_now.alias("registered_now"),
                                 outcome.alias("outcome")), lambda f: finish(w, orders, f))
        return bind(_orders(w["checkouts"], key, seed), with_orders)

    def finish(w, orders, f):
        path = w["path"]
        no_order = (F.when(f["registered_now"], F.lit(0.3))
                    .when(acc["has_account"] | (w["end_login"] == "logged_in"), F.lit(0.1))
                    .when((F.size(path) == 1) & (F.element_at(path, 1) == "Home"), F.lit(0.9))
                    .when(F.array_contains(path, "Cart"), F.lit(0.6))
                    .when(F.array_contains(path, "Product"), F.lit(0.8))
                    .otherwise(F.lit(0.9)))
        outcome = f["outcome"]
        churn = (F.when(outcome == "cancelled_in_session", F.lit(rules.CHURN_CANCELLED))
                 .when(outcome.isin("cancels_later", "returns_items"), F.lit(0.0))
                 .when(outcome == "kept_order", F.when(source == "Organic", F.lit(rules.CHURN_KEPT_ORGANIC))
                       .otherwise(F.lit(rules.CHURN_KEPT_OTHER)))
                 .otherwise(no_order))
        items = F.when(acc["kind"] == "Return", acc["pending_items"]).otherwise(F.lit(1))
        pend = F.when(acc["kind"] == "Cancel", acc["pending_orders"]).otherwise(F.lit(1))
        n_events = paths.expanded_size(path, items, pend)
        gaps = F.aggregate(F.sequence(F.lit(1), n_events), F.lit(0).cast("long"),
                           lambda a, n: a + draws.uniform_int(lo, hi, seed, "event_gap", key, n))
        start = start_time(acc["day"], acc["prev_end"], country, state, seed, key)
        return bind(F.struct(churn.alias("churn"), start.alias("start"), n_events.alias("n_events"), gaps.alias("gaps")),
                    lambda t: advance(w, orders, f, t))

    def advance(w, orders, f, t):
        ended = F.timestamp_add("SECOND", t["gaps"], t["start"])
        churned = draws.bernoulli(t["churn"], seed, "churn", key)
        nxt_day = F.date_add(F.to_date(ended), gap_days(f["outcome"], seed, key))
        logged_out = logout_draw(f["outcome"], seed, key)
        account = acc["has_account"] | f["registered_now"]
        login = (F.when(logged_out, F.when(account, F.lit("logged_out")).otherwise(F.lit("anonymous")))
                 .otherwise(F.when(account, F.lit("logged_in")).otherwise(F.lit("anonymous"))))
        session = F.struct(
            acc["session_no"].alias("session_no"), acc["kind"].alias("kind"), acc["day"].alias("day"),
            t["start"].cast("timestamp").alias("start_at"), ended.cast("timestamp").alias("ended_at"), acc["login_state"].alias("login_state"),
            w["landing"].alias("landing"), w["path"].alias("path"), w["capped"].alias("capped"),
            orders.alias("orders"), f["purchases"].alias("purchases"), f["cancelled"].alias("cancelled_orders"),
            f["returned"].alias("returned_units"), acc["pending_orders"].alias("pending_orders"),
            acc["pending_items"].alias("pending_items"), f["registered_now"].alias("registered_now"),
            acc["earlier_orders"].alias("earlier_orders"), f["outcome"].alias("outcome"),
            t["churn"].cast("double").alias("churn"), t["n_events"].cast("int").alias("event_count"))
        return F.struct(
            (acc["session_no"] + 1).cast("int").alias("session_no"), nxt_day.alias("day"),
            next_kind(f["outcome"]).alias("kind"), login.alias("login_state"), account.alias("has_account"),
            (acc["earlier_orders"] + f["purchases"]).cast("int").alias("earlier_orders"),
            f["cancelled"].alias("pending_orders"), f["returned"].alias("pending_items"), ended.alias("prev_end"),
            (churned | (nxt_day > as_of)).alias("done"),
            F.array_append(acc["sessions"], session).alias("sessions"))

    walked = bind(_walked(acc, key, source, transitions, seed, max_steps), lambda w: F.struct(
        w["landing"].alias("landing"), w["path"].alias("path"), w["capped"].alias("capped"),
        w["end_login"].alias("end_login"), _checkouts(w["path"]).alias("checkouts")))
    return F.when(acc["done"], acc).otherwise(bind(walked, with_walk))


def first_visits(visitors: DataFrame, day_col: str = "first_seen") -> DataFrame:
    """Chain starts: each visitor's first visit on its first day, anonymous, with its steering columns."""
    state = F.struct(
        F.lit(1).alias("session_no"), F.to_date(day_col).alias("day"), F.lit("Standard").alias("kind"),
        F.lit("anonymous").alias("login_state"), F.lit(False).alias("has_account"), F.lit(0).alias("earlier_orders"),
        F.lit(0).alias("pending_orders"), F.lit(0).alias("pending_items"),
        F.lit(None).cast("timestamp").alias("prev_end"), F.lit(False).alias("done"),
        F.array().cast(f"array<{SESSION_T}>").alias("sessions")).cast(STATE_T)
    return visitors.select("visitor_id", "traffic_source", "country", "state", "gender", state.alias("state_0"))


def visit_chains(spark: SparkSession, starts: DataFrame, as_of: str, seed: int = 61, max_steps: int = 64,
                 sessions_per_pass: int | tuple[int, ...] = 48) -> DataFrame:
    """All sessions of every chain, one row per session, from ``first_visits`` rows.

    Sessions are keyed ``visitor_id:session_no``, so draws do not depend on partitioning or on how the
    chain was split into passes. ``sessions_per_pass`` is a length or a schedule of lengths (the last
    one repeats): Spark copies a fold's state on every step, so a short first pass lets the many short
    chains finish cheaply and only open chains carry their sessions through the longer passes.
    """
    schedule = (sessions_per_pass,) if isinstance(sessions_per_pass, int) else tuple(sessions_per_pass)
    maps = F.broadcast(paths.source_maps(paths.transition_table(spark)))
    # Folding a chain is CPU-heavy per row, so spread the starts over every core even when they come
    # from a few small files; an explicit count is kept as is by adaptive execution.
    parts = spark.sparkContext.defaultParallelism * 4
    cur = starts.repartition(parts, "visitor_id").join(maps, "traffic_source", "left")
    a = F.lit(as_of).cast("date")
    out = []
    visitor_cols = ["visitor_id", "traffic_source", "country", "state", "gender"]
    done_passes = 0
    while True:
        length = schedule[min(done_passes, len(schedule) - 1)]
        done_passes += 1
        folded = cur.withColumn("_s", F.aggregate(
            F.sequence(F.lit(1), F.lit(length)), F.col("state_0"),
            lambda acc, _: _chain_step(acc, F.col("traffic_source"), F.col("country"), F.col("state"),
                                       F.col("visitor_id"), F.col("transitions"), a, seed, max_steps)))
        # One flat row per session, each carrying the chain's end state (small), so a pass writes no
        # nested per-visitor arrays and an open chain can resume from any of its rows.
        rows = folded.select(*visitor_cols,
                             F.struct(*[F.col(f"_s.{n}").alias(n) for n, _ in STATE_FIELDS]).alias("_end"),
                             F.explode("_s.sessions").alias("s"))
        rows = materialize(rows, "visit_chain_pass")
        out.append(rows.select(*visitor_cols, "s"))
        open_chains = rows.filter(~F.col("_end.done")).dropDuplicates(["visitor_id"])
        if open_chains.isEmpty():
            break
        cur = open_chains.repartition(parts, "visitor_id").select(
            *visitor_cols,
            F.struct(*[F.col(f"_end.{n}").alias(n) for n, _ in STATE_FIELDS],
                     F.array().cast(f"array<{SESSION_T}>").alias("sessions")).cast(STATE_T).alias("state_0"))
        cur = cur.join(maps, "traffic_source", "left")
    rows = out[0]
    for o in out[1:]:
        rows = rows.unionByName(o)
    return rows.select(*visitor_cols, "s.*")

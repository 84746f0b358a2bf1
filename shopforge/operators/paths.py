"""Clickstream paths: the transition table, entry steps, random walks, service visits and event expansion.

A walk is a fold inside each row (``aggregate`` over a step sequence), steered only by the current
page, the login state and whether the cart holds anything; the context-dependent weights arrive as a
map column joined from a small table with one row per (traffic source, visit bucket, order bucket).
No step needs a shuffle, so walks scale with the number of seed rows, and a long walk stays in its
row instead of a self-join per step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import draws
from shopforge.functions.draws import bind
from shopforge.functions.running import hour_chunk, running
from shopforge.functions.sampling import weight_intervals
from shopforge.functions.skew import join_spread
from shopforge.operators.events import SESSION_ORDER
from shopforge.session import materialize

#: Steps after which the page before them is shown again.
RESUMING = ["Register", "Login"]
LOGIN_STATES = ["logged_in", "logged_out", "anonymous"]
CATALOG_PAGES = ["Category", "Brand", "Product"]


# ------------------------------------------------------------------------------------------- transition table
def _factor_rows(table: dict, context: str) -> list[tuple]:
    return [(str(k), page, int(table[k].get(page, 100))) for k in table for page in rules.WALK_PAGES]


def default_factors() -> dict[str, dict]:
    """Per steering column and value, the factors of next pages in percent; a page that isn't named keeps 100."""
    login = {s: {p: (0 if f == 0 else 100) for p, f in rules.LOGIN_STATE_FACTORS[s].items()} for s in LOGIN_STATES}
    cart = {"full": {}, "empty": {p: (0 if f == 0 else 100) for p, f in rules.EMPTY_CART_FACTORS.items()}}
    return {"login_state": login, "cart": cart, "traffic_source": rules.SOURCE_FACTORS,
            "visit_bucket": rules.VISIT_BUCKET_FACTORS, "order_bucket": rules.ORDER_BUCKET_FACTORS}


def transition_table(spark: SparkSession, base: dict | None = None, factors: dict[str, dict] | None = None) -> DataFrame:
    """Next-page weights per context: base edge x login mask x cart mask x source, visit and order factors.

    One equi join per factor table on ``next_page``; all factors are integers in hundredths, so the
    products and the cumulative intervals are exact. Returns one row per (context, next_page) with a
    positive weight, with ``lo``, ``hi`` and ``total`` per context. ``base`` maps each page to its next pages'
    whole weights, such as observed ones; ``factors`` replaces some of ``default_factors``.
    """
    base = base or rules.BASE_TRANSITIONS
    edges = rules.rule_frame(spark, [(f, t, int(w)) for f, row in base.items() for t, w in row.items()],
                             "page string, next_page string, weight long")
    out = edges
    for name, table in (default_factors() | (factors or {})).items():
        f = rules.rule_frame(spark, _factor_rows(table, name), f"{name} string, next_page string, _f long")
        out = out.join(F.broadcast(f), "next_page").withColumn("weight", F.col("weight") * F.col("_f")).drop("_f")
    order_idx = F.array_position(F.array(*[F.lit(p) for p in rules.WALK_PAGES]), F.col("next_page"))
    ctx = ["traffic_source", "visit_bucket", "order_bucket", "page", "login_state", "cart"]
    out = out.withColumn("_idx", order_idx)
    return weight_intervals(out, ctx, ["_idx"], "weight").drop("_idx")


# Walk states are small integers so that a context is found by position, not by a map search:
# page = index in WALK_PAGES, login = index in LOGIN_STATES, cart = 0 (full) or 1 (empty).
CARTS = ["full", "empty"]
CONTEXTS = len(rules.WALK_PAGES) * len(LOGIN_STATES) * len(CARTS)
BUCKET_BLOCKS = len(rules.VISIT_BUCKET_FACTORS) * len(rules.ORDER_BUCKET_FACTORS)
END = rules.WALK_PAGES.index("End")
_CODE = {"page": rules.WALK_PAGES, "login": LOGIN_STATES, "cart": CARTS}


def code_of(kind: str, value: Column) -> Column:
    """Integer code of a page, login state or cart state name."""
    return (F.array_position(F.array(*[F.lit(v) for v in _CODE[kind]]), value) - 1).cast("int")


def name_of(kind: str, code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in _CODE[kind]]), code + 1)


def context_index(page: Column, login: Column, cart: Column) -> Column:
    return (page * len(LOGIN_STATES) + login) * len(CARTS) + cart


def _coded_contexts(table: DataFrame) -> DataFrame:
    t = table.select("traffic_source", "visit_bucket", "order_bucket",
                     context_index(code_of("page", F.col("page")), code_of("login", F.col("login_state")),
                                   code_of("cart", F.col("cart"))).alias("ctx"),
                     "total", "hi", code_of("page", F.col("next_page")).alias("next"))
    return t.groupBy("traffic_source", "visit_bucket", "order_bucket", "ctx").agg(
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("hi", "next"))).alias("edges"))


def _dense(entries: Column, size: int) -> Column:
    """A list of ``(idx, total, edges)`` spread into an array by position; missing contexts are null."""
    by_idx = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["idx"], F.struct(e["total"], e["edges"]))))
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.try_element_at(by_idx, i))


def transition_maps(table: DataFrame) -> DataFrame:
    """The transition table as one row per (traffic_source, visit_bucket, order_bucket) holding an array
    indexed by context (page, login state, cart) of ``(total, edges)``, edges ``(hi, next)`` by hi."""
    c = _coded_contexts(table)
    g = c.groupBy("traffic_source", "visit_bucket", "order_bucket").agg(
        F.collect_list(F.struct(F.col("ctx").alias("idx"), "total", "edges")).alias("_e"))
    return g.select("traffic_source", "visit_bucket", "order_bucket", _dense(F.col("_e"), CONTEXTS).alias("transitions"))


def source_maps(table: DataFrame) -> DataFrame:
    """The transition table as one row per traffic source: an array indexed by bucket block and context;
    used when the visit and order buckets change along a row (see ``bucket_offset``)."""
    c = _coded_contexts(table)
    block = (F.col("visit_bucket").cast("int") * len(rules.ORDER_BUCKET_FACTORS) + F.col("order_bucket").cast("int"))
    g = c.groupBy("traffic_source").agg(F.collect_list(F.struct(
        (block * CONTEXTS + F.col("ctx")).alias("idx"), "total", "edges")).alias("_e"))
    return g.select("traffic_source", _dense(F.col("_e"), CONTEXTS * BUCKET_BLOCKS).alias("transitions"))


def bucket_offset(visit_bucket: Column, order_bucket: Column) -> Column:
    """Offset of a (visit, order) bucket block in a ``source_maps`` array."""
    return (visit_bucket * len(rules.ORDER_BUCKET_FACTORS) + order_bucket) * CONTEXTS


def service_head(kind: Column, login: Column, seed: int, key) -> Column:
    """Opening steps of a cancel or return visit, ending on History."""
    logged_in = login == "logged_in"
    p_history = F.when(kind == "Cancel", F.lit(0.45)).otherwise(F.lit(0.40))
    on_history = logged_in & (draws.uniform(seed, "service_landing", key) < p_history)
    # Both branches below use on_history once at most, so no binding is needed.
    return (F.when(on_history, F.array(F.lit("History")))
            .when(logged_in, F.array(F.lit("Home"), F.lit("History")))
            .otherwise(F.array(F.lit("Home"), F.lit("Login"), F.lit("History"))))


def service_tail(kind: Column, seed: int, key) -> Column:
    """Whether a cancel (9%) or return (7%) visit goes on to Home and browses."""
    p_tail = F.when(kind == "Cancel", F.lit(0.09)).otherwise(F.lit(0.07))
    return draws.uniform(seed, "service_tail", key) < p_tail


# ------------------------------------------------------------------------------------------- entry steps
def session_sources(clean: DataFrame) -> DataFrame:
    """One row per session with the traffic source of its earliest clean event."""
    return clean.groupBy("session_id").agg(
        F.min_by("traffic_source", F.struct(*SESSION_ORDER)).alias("traffic_source"))


def draw_entry(source: Column, seed: int, key: str | Column) -> Column:
    """Struct of the landing page given the traffic source and the first action given the landing page,
    each drawn once (usable inside lambdas)."""
    landing = draws.pick_given(draws.uniform(seed, "landing", key), source, rules.LANDING_WEIGHTS, once=True)
    return bind(landing, lambda lp: F.struct(lp.alias("landing"), draws.pick_given(
        draws.uniform(seed, "first_action", key), lp, rules.FIRST_ACTION_WEIGHTS, once=True).alias("first")))


def entry_steps(sessions: DataFrame, seed: int = 43) -> DataFrame:
    """Landing page and first action per session row (``session_id``, ``traffic_source``)."""
    landing = draws.pick_given(draws.uniform(seed, "landing", "session_id"), F.col("traffic_source"),
                               rules.LANDING_WEIGHTS)
    s = sessions.select("session_id", "traffic_source").withColumn("landing", landing)
    first = draws.pick_given(draws.uniform(seed, "first_action", "session_id"), F.col("landing"),
                             rules.FIRST_ACTION_WEIGHTS)
    return s.withColumn("first_action", first)


# ------------------------------------------------------------------------------------------- walks
def walk(start: Column, login: Column, cart: Column, transitions: Column, key: Column, seed: int,
         max_steps: int, salt: str = "walk", prefix: Column | None = None, first_step: int = 1) -> Column:
    """Random walk from page ``start`` until End or ``max_steps`` steps.

    Returns a struct of the visited pages (``path``, excluding ``start``), ``capped`` (still open), and the
    final ``login``, ``cart`` and ``page``. An open walk goes on from these with the next ``first_step``. Each step draws one keyed uniform, takes its context's entry by
    position and the first edge whose upper bound exceeds the ticket. Login and Register resume from
    the current page; Cart fills the cart; a Purchase or a Cancel empties it. Finished walks skip the
    remaining steps without drawing. ``prefix`` is the bucket block offset for ``source_maps`` arrays.
    """
    offset = prefix if prefix is not None else F.lit(0)
    init = F.struct(code_of("page", start).alias("page"), code_of("login", login).alias("login"),
                    code_of("cart", cart).alias("cart"), F.lit(False).alias("done"),
                    F.array().cast("array<int>").alias("path"))
    stay = [rules.WALK_PAGES.index("Login"), rules.WALK_PAGES.index("Register")]
    to_full, to_empty = rules.WALK_PAGES.index("Cart"), [rules.WALK_PAGES.index("Purchase"),
                                                          rules.WALK_PAGES.index("Cancel")]

    def moved(acc, nxt):
        staying = nxt.isin(*stay)
        end = nxt == END
        return F.struct(
            F.when(staying, acc["page"]).otherwise(nxt).alias("page"),
            F.when(staying, F.lit(0)).otherwise(acc["login"]).alias("login"),
            F.when(nxt == to_full, F.lit(0)).when(nxt.isin(*to_empty), F.lit(1)).otherwise(acc["cart"]).alias("cart"),
            end.alias("done"),
            F.when(end, acc["path"]).otherwise(F.array_append(acc["path"], nxt)).alias("path"))

    def step(acc, i):
        ctx = F.try_element_at(transitions, offset + context_index(acc["page"], acc["login"], acc["cart"]) + 1)
        drawn = bind(ctx, lambda c: bind(
            F.floor(draws.uniform(seed, salt, key, i) * c["total"]),
            lambda t: F.coalesce(F.try_element_at(F.filter(c["edges"], lambda e: e["hi"] > t), F.lit(1))["next"],
                                 F.lit(END))))
        return F.when(acc["done"], acc).otherwise(bind(drawn, lambda nxt: moved(acc, nxt)))

    res = F.aggregate(F.sequence(F.lit(first_step), F.lit(first_step + max_steps - 1)), init, step)
    return F.struct(F.transform(res["path"], lambda c: name_of("page", c)).alias("path"),
                    (~res["done"]).alias("capped"), name_of("login", res["login"]).alias("login"),
                    name_of("cart", res["cart"]).alias("cart"), name_of("page", res["page"]).alias("page"))


STEERING = ["traffic_source", "visit_bucket", "order_bucket"]


def finish_walks(walked: DataFrame, maps: DataFrame, seed: int, salt: str, steps: int) -> DataFrame:
    """Carries open walks in ``_w`` on, ``steps`` steps in each pass, until all have ended."""
    walked, first_step = materialize(walked, "walks"), steps + 1
    while not walked.where("_w.capped").isEmpty():
        done = F.col("_w")
        more = walk(done["page"], done["login"], done["cart"], F.col("transitions"), F.col("key"), seed, steps, salt,
                    first_step=first_step)
        going = walked.join(F.broadcast(maps), STEERING, "left").withColumn("_more", F.when(done["capped"], more))
        joined = F.struct(F.concat(done["path"], F.col("_more.path")).alias("path"),
                          *(F.col(f"_more.{c}").alias(c) for c in ("capped", "login", "cart", "page")))
        walked = materialize(going.withColumn("_w", F.when(done["capped"], joined).otherwise(done)).drop("_more", "transitions"),
                             "walks")
        first_step += steps
    return walked


def walk_sessions(seeds: DataFrame, maps: DataFrame, seed: int = 47, max_steps: int | None = 64,
                  steps_per_pass: int = 64) -> DataFrame:
    """Walk every seed row: ``key``, ``traffic_source``, ``visit_bucket``, ``order_bucket``, ``login_state``,
    ``landing`` and ``first_action``. Adds ``path`` (landing first), ``steps`` and ``capped``. Without
    ``max_steps`` every walk goes on to its end.

    The maps table has one row per steering context (60 by default): it is built from the rule
    tables, so its size is fixed and it is broadcast.
    """
    s = seeds.join(F.broadcast(maps), ["traffic_source", "visit_bucket", "order_bucket"], "left")
    first = F.col("first_action")
    cart0 = F.when(first == "Cart", F.lit("full")).otherwise(F.lit("empty"))
    w = walk(first, F.col("login_state"), cart0, F.col("transitions"), F.col("key"), seed, max_steps or steps_per_pass)
    s = s.withColumn("_w", F.when(first != "End", w)).drop("transitions")
    if max_steps is None:
        s = finish_walks(s, maps, seed, "walk", steps_per_pass)
    path = F.when(first == "End", F.array(F.col("landing"))).otherwise(
        F.concat(F.array(F.col("landing"), first), F.col("_w.path")))
    return (s.withColumn("path", path)
            .withColumn("steps", F.size("path").cast("int"))
            .withColumn("capped", F.coalesce(F.col("_w.capped"), F.lit(False)))
            .withColumn("end_login_state", F.coalesce(F.col("_w.login"), F.col("login_state")))
            .drop("_w"))


def service_paths(visits: DataFrame, maps: DataFrame, seed: int = 53, steps_per_pass: int = 64) -> DataFrame:
    """Fixed paths of cancel and return visits, with a browsing tail for some.

    ``visits`` has ``key``, ``kind`` (Cancel or Return), ``login_state`` and the steering columns. A
    logged-in visitor lands on History 45% (cancel) or 40% (return) of the time, else on Home; a
    visitor who is not logged in goes Home, Login, History. Then one Cancel or Return step. With
    probability 9% (cancel) or 7% (return) the visitor goes on to Home and walks from there.
    """
    kind = F.col("kind")
    head = service_head(kind, F.col("login_state"), seed, "key")
    v = visits.join(F.broadcast(maps), ["traffic_source", "visit_bucket", "order_bucket"], "left")
    v = v.withColumn("_tail", service_tail(kind, seed, "key")).withColumn("_head", head)
    w = walk(F.lit("Home"), F.lit("logged_in"), F.lit("empty"), F.col("transitions"), F.col("key"), seed,
             steps_per_pass, salt="service_walk")
    v = finish_walks(v.withColumn("_w", F.when(F.col("_tail"), w)).drop("transitions"), maps, seed, "service_walk",
                     steps_per_pass)
    path = F.concat(F.col("_head"), F.array(kind),
                    F.when(F.col("_tail"), F.concat(F.array(F.lit("Home")), F.col("_w.path")))
                    .otherwise(F.array().cast("array<string>")))
    return (v.withColumn("landing", F.element_at("_head", 1)).withColumn("path", path)
            .withColumn("steps", F.size("path").cast("int"))
            .withColumn("end_login_state", F.lit("logged_in"))
            .drop("_w", "_tail", "_head"))


# ------------------------------------------------------------------------------------------- expansion
def expand_steps(path: Column, return_items: Column, cancel_orders: Column) -> Column:
    """Compound steps to events, as an array of ``(event_type, step_no, replay)``.

    Register and Login are followed by a replay of the previous page, which keeps that page's step
    number so that draws keyed by step show the same item again; a Cancel on the Cart page (a
    checkout cancel, also after a Register or Login there) becomes Cancel, History, Cancel; a Return, and a Cancel after History (a visit to
    cancel earlier orders), give one event per returned item or pending order.
    """
    ev = F.struct
    def one(p, i):
        # The page that is open: the latest step before this one that isn't a Register or Login.
        pages = F.filter(F.sequence(F.lit(0), i), lambda j: (j > 0) & ~F.get(path, j - 1).isin(*RESUMING))
        return bind(F.coalesce(F.array_max(pages), F.lit(0)), lambda open_: events_of(p, i + 1, open_))

    def events_of(p, n, open_):
        prev = F.get(path, open_ - 1)
        replay = F.array(ev(p.alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")),
                         ev(prev.alias("event_type"), open_.alias("step_no"), F.lit(True).alias("replay")))
        single = F.array(ev(p.alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")))
        triple = F.array(ev(F.lit("Cancel").alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")),
                         ev(F.lit("History").alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")),
                         ev(F.lit("Cancel").alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")))
        repeat = lambda count: F.transform(
            F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
            lambda _: ev(p.alias("event_type"), n.alias("step_no"), F.lit(False).alias("replay")))
        return (F.when(p.isin("Register", "Login") & prev.isNotNull(), replay)
                .when((p == "Cancel") & (prev == "Cart"), triple)
                .when(p == "Return", repeat(return_items))
                .when((p == "Cancel") & (prev == "History"), repeat(cancel_orders))
                .otherwise(single))
    return F.flatten(F.transform(path, one))


def expanded_size(path: Column, return_items: Column, cancel_orders: Column) -> Column:
    """Number of events ``expand_steps`` makes of a path, counted without building them."""
    init = F.struct(F.lit(0).alias("n"), F.lit(None).cast("string").alias("prev"))

    def step(acc, p):
        prev = acc["prev"]
        add = (F.when(p.isin("Register", "Login") & prev.isNotNull(), F.lit(2))
               .when((p == "Cancel") & (prev == "Cart"), F.lit(3))
               .when(p == "Return", F.greatest(return_items, F.lit(1)))
               .when((p == "Cancel") & (prev == "History"), F.greatest(cancel_orders, F.lit(1)))
               .otherwise(F.lit(1)))
        return F.struct((acc["n"] + add).alias("n"), F.when(p.isin(*RESUMING), prev).otherwise(p).alias("prev"))

    return F.aggregate(path, init, step)["n"]


def expand_events(paths: DataFrame, key: str = "key") -> DataFrame:
    """One row per event of each path row, numbered 1.. per row (``event_no``)."""
    items = F.coalesce(F.col("return_items"), F.lit(1)) if "return_items" in paths.columns else F.lit(1)
    orders = F.coalesce(F.col("cancel_orders"), F.lit(1)) if "cancel_orders" in paths.columns else F.lit(1)
    ev = paths.select(key, F.posexplode(expand_steps(F.col("path"), items, orders)).alias("_pos", "_e"))
    return ev.select(key, (F.col("_pos") + 1).cast("int").alias("event_no"), F.col("_e.event_type").alias("event_type"),
                     F.col("_e.step_no").cast("int").alias("step_no"), F.col("_e.replay").alias("replay"))


# ------------------------------------------------------------------------------------------- categories
def draw_department(gender: Column, seed: int, salt: str, keys, once: bool = False) -> Column:
    """Department by shopper gender; an unknown shopper uses the male row 63% of the time.

    ``keys`` is one key or a list of keys of the draw; pass ``once=True`` inside a lambda.
    """
    keys = keys if isinstance(keys, (list, tuple)) else [keys]
    u = draws.uniform(seed, salt, *keys)
    unknown_male = draws.uniform(seed, salt + "_unknown", *keys) < rules.UNKNOWN_USES_MALE

    def choose(v):
        male = draws.pick(v["u"], rules.DEPARTMENT_WEIGHTS["M"])
        female = draws.pick(v["u"], rules.DEPARTMENT_WEIGHTS["F"])
        return (F.when(v["g"] == "M", male).when(v["g"] == "F", female)
                .when(v["m"], male).otherwise(female))

    parts = F.struct(u.alias("u"), gender.alias("g"), unknown_male.alias("m"))
    if once:
        return bind(parts, choose)
    return choose({"u": u, "g": gender, "m": unknown_male})


def draw_category(department: Column, seed: int, salt: str, key) -> Column:
    """Category by the department's default weights."""
    tables = {d: [(name, w) for name, w, _ in cats] for d, cats in rules.CATEGORY_RULES.items()}
    return draws.pick_given(draws.uniform(seed, salt, key), department, tables)


def draw_event_categories(clean: DataFrame, visitors: DataFrame, seed: int = 59, heavy: list | None = None) -> DataFrame:
    """Department and category of each catalog page event, carried and redrawn through its session.

    The first Category event of a session draws a department by gender, then a category; so does an
    earlier Brand or Product event that opens the session's catalog pages. A later Category event keeps the pair (34.1%), redraws the category (20.2%) or both (45.7%); Brand and
    Product events take the current pair. The department is carried first (a last-non-null scan), then
    the category is drawn in the carried department and carried the same way, so there is no
    recursion; both scans are chunked so that a long session is spread over tasks. Visitors in ``heavy``
    hold so many events that their rows are spread over tasks for the join.
    """
    ev = clean.filter(F.col("event_type").isin(*CATALOG_PAGES)).select(
        "event_id", "session_id", "visitor_id", "created_at", "event_type")
    g = visitors.dropDuplicates(["visitor_id"]).select("visitor_id", "gender")
    ev = join_spread(ev, g, "visitor_id", "event_id", heavy or [])
    order = F.struct(*SESSION_ORDER)
    first = ev.groupBy("session_id").agg(
        F.min(order)["event_id"].alias("_first_id"),
        F.min(F.when(F.col("event_type") == "Category", order))["event_id"].alias("_category_id"))
    ev = ev.join(first, "session_id")
    is_first = (F.col("event_id") == F.col("_first_id")) | F.col("event_id").eqNullSafe(F.col("_category_id"))
    action = draws.pick(draws.uniform(seed, "category_action", "event_id"),
                        [("keep", rules.CATEGORY_KEEP), ("category", rules.CATEGORY_REDRAW_CATEGORY),
                         ("both", rules.CATEGORY_REDRAW_BOTH)])
    ev = ev.withColumn("_action", F.when(is_first, F.lit("first"))
                       .when(F.col("event_type") == "Category", action).otherwise(F.lit("keep")))
    dept = F.when(F.col("_action").isin("first", "both"), draw_department(F.col("gender"), seed, "department", "event_id"))
    ev = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"), lasts={"department": dept})
    cat = F.when(F.col("_action").isin("first", "both", "category"),
                 draw_category(F.col("department"), seed, "category", "event_id"))
    ev = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"), lasts={"category": cat})
    return ev.select("event_id", "session_id", "department", "category")

"""Cleaning and per-event derivations of the tracker's event stream.

Clean events are raw events with one row kept per ``event_id`` (the earliest ``received_at``) and the
event type trimmed and matched case-insensitively to one of the eleven canonical page types; rows of
other types are dropped. Session order is ``created_at``, ties by ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions.running import day_chunk, hour_chunk, running
from shopforge.functions.uris import uri_parts
from shopforge.session import materialize

SESSION_ORDER = ["created_at", "event_id"]
#: Buckets of sessions: many more than tasks, and small numbers to shuffle.
BUCKETS = 65_536


def canonical_event_type(col: Column | str) -> Column:
    """The canonical spelling of a page type after trimming and ignoring case, else null."""
    if isinstance(col, str):
        cases = " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in rules.EVENT_TYPES)
        return F.expr(f"CASE lower(trim(`{col}`)) {cases} END")
    key = F.lower(F.trim(col))
    expr = None
    for t in rules.EVENT_TYPES:
        cond = key == F.lit(t.lower())
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def dedupe_events(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: the earliest delivery, with ``copies`` (rows carrying the id).

    ``columns`` limits the carried columns, so a job reads and shuffles only what it uses. One shuffle
    on event_id and one sort by delivery time; an event id holds only its few deliveries, so no task
    gets a hot key. Rows of one id with the same delivery time are copies, so any of them may be kept.
    """
    keep = [c for c in (columns or raw.columns) if c not in ("event_id", "received_at")]
    cols = ["event_id", *keep, "received_at"]
    ranked = raw.selectExpr(*[_q(c) for c in cols],
                            "row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS _rn",
                            "CAST(count(1) OVER (PARTITION BY event_id) AS INT) AS copies")
    return ranked.where("_rn = 1").selectExpr(*[_q(c) for c in cols], "copies")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def clean_events(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated events of a canonical type, ``event_type`` replaced by its canonical name."""
    cols = list(columns or raw.columns)
    if "event_type" not in cols:
        cols.append("event_type")
    # The type filter runs before the shuffle: it depends only on the row, and copies agree on it.
    return dedupe_events(typed_events(raw, cols), cols).selectExpr(*[_q(c) for c in cols if c != "copies"])


def typed_events(raw: DataFrame, columns: list[str]) -> DataFrame:
    """All deliveries of events of a canonical type, ``event_type`` replaced by its canonical name."""
    need = ["event_id", "received_at"] + [c for c in columns if c not in ("event_id", "received_at")]
    cases = " ".join(f"WHEN '{t.lower()}' THEN '{t}'" for t in rules.EVENT_TYPES)
    return raw.selectExpr(*[f"CASE lower(trim(event_type)) {cases} END AS event_type" if c == "event_type" else _q(c)
                            for c in need]).where("event_type IS NOT NULL")


def dedupe_report(raw: DataFrame) -> DataFrame:
    """Deduplicated raw events with copies and delivery delay in whole seconds (raw types kept)."""
    cols = ["event_id", "session_id", "visitor_id", "created_at", "received_at", "event_type", "uri", "user_id"]
    d = dedupe_events(raw.select(*cols), cols)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
    return d.select(*cols, "copies", delay.cast("long").alias("delay_seconds"))


# ------------------------------------------------------------------------------------------- conformance
_LIMITS = [("ip_address", 16), ("uri", 255), ("session_id", 255), ("os", 30), ("browser", 30),
           ("traffic_source", 30)]
_EVENTS_COLUMNS = ["event_id", "session_id", "visitor_id", "created_at", "received_at", "event_type", "uri",
                   "ip_address", "os", "browser", "traffic_source"]


def conform_events(raw: DataFrame) -> DataFrame:
    """Every raw row, all columns, with the ordered list of checks it fails against the events contract and ``ok``."""
    checks = [
        F.when(F.length("ip_address") > 16, F.lit("ip_address longer than 16 characters")),
        F.when(F.length("uri") > 255, F.lit("uri longer than 255")),
        F.when(F.length("session_id") > 255, F.lit("session_id longer than 255")),
        F.when((F.length("os") > 30) | (F.length("browser") > 30) | (F.length("traffic_source") > 30),
               F.lit("os, browser or traffic_source longer than 30")),
        F.when(~F.coalesce(F.col("event_type").isin(*rules.EVENT_TYPES), F.lit(False)),
               F.lit("event_type not one of the eleven canonical names")),
        F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in _EVENTS_COLUMNS]) == 1,
               F.lit("a null in any column except user_id")),
    ]
    v = F.array_compact(F.array(*checks))
    return raw.select(*raw.columns, v.alias("violations"), (F.size(v) == 0).alias("ok"))


# ------------------------------------------------------------------------------------------- dense ids
def dense_ids(df: DataFrame, order: list[str], chunk: Column, id_col: str = "id") -> DataFrame:
    """Gap-free ids 1..n in ``order`` (a total order), independent of partitioning.

    Rows are numbered within chunks that are monotone in the order, and each chunk is offset by the
    row count of the chunks before it; no step holds more than one chunk in a task.
    """
    return running(df, [], order, chunk, row_number=id_col)


def dense_event_ids(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean events numbered 1..n by created_at, ties by event_id; ``keep`` names further columns to return."""
    return dense_ids(clean.select("event_id", "created_at", *keep), SESSION_ORDER,
                     F.date_trunc("minute", "created_at")).select("event_id", "id", *keep)


# ------------------------------------------------------------------------------------------- per-session scans
def with_sequence(clean: DataFrame, name: str = "sequence_number", heavy: list | None = None, dealt: str | None = None) -> DataFrame:
    """1-based position of each event in its session; ``heavy`` and ``dealt`` as in ``running``."""
    out = running(clean, ["session_id"], SESSION_ORDER, hour_chunk("created_at"), row_number=name, heavy=heavy, dealt=dealt)
    return out.withColumn(name, F.col(name).cast("int"))


def session_bucket(heavy: list) -> Column:
    """One of ``BUCKETS`` numbers for all events of a session; an hour of a ``heavy`` session has one of its own."""
    hour = F.when(F.col("session_id").isin(heavy), hour_chunk("created_at")) if heavy else F.lit(None).cast("long")
    return F.pmod(F.xxhash64("session_id", hour), F.lit(BUCKETS)).cast("int")


def located_events(deliveries: DataFrame, ids: DataFrame, places: DataFrame) -> DataFrame:
    """The first delivery of each event, with its ``id`` and the ``place`` of its visitor (null: unknown).

    ``deliveries`` hold whole events, ``ids`` (bucket, event_id, id) and ``places`` (bucket, visitor_id, place), all with the
    event's ``session_bucket``. Laid side by side in the buckets, whole events are shuffled only once, next to others of
    their session, which compresses them well; a join by event and one by visitor would each shuffle them again. The
    result is partitioned by ``bucket``.
    """
    keys = ["bucket", "event_id", "visitor_id", "received_at"]
    whole = deliveries.select(*keys, F.struct(*[c for c in deliveries.columns if c not in keys]).alias("event"))
    rows = whole.unionByName(ids.where("event_id IS NOT NULL"), True).unionByName(places, True).repartition("bucket")
    # An event's id comes first in its group, and only the delivery right after it, the earliest, takes it.
    found = rows.withColumn("id", F.expr("lag(id) OVER (PARTITION BY bucket, event_id ORDER BY id IS NULL, received_at)"))
    found = found.where("id IS NOT NULL OR place IS NOT NULL")
    found = found.withColumn("place", F.expr("first(place) OVER (PARTITION BY bucket, visitor_id ORDER BY place IS NULL)"))
    return found.where("id IS NOT NULL").select(*keys, "id", "place", "event.*")


def stamp_identity(clean: DataFrame) -> DataFrame:
    """Login state per event and the user id carried forward from the latest event that had one.

    A later user id never fills earlier events. ``logged_out`` means an earlier session of the same
    visitor (by its first event) carried a user id.
    """
    ev = clean.select("event_id", "session_id", "visitor_id", "created_at", "user_id")
    stamped = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"),
                      lasts={"stamped_user_id": F.col("user_id")})
    sessions = ev.groupBy("session_id").agg(
        F.min_by("visitor_id", F.struct(*SESSION_ORDER)).alias("visitor_id"),
        F.min("created_at").alias("started_at"),
        F.max(F.col("user_id").isNotNull()).cast("int").alias("had_user"))
    hist = running(sessions, ["visitor_id"], ["started_at", "session_id"], day_chunk("started_at"),
                   sums={"_users_upto": F.col("had_user")})
    hist = hist.select("session_id", (F.col("_users_upto") - F.col("had_user") > 0).alias("_known_before"))
    out = stamped.join(hist, "session_id")
    state = (F.when(F.col("stamped_user_id").isNotNull(), F.lit("logged_in"))
             .when(F.col("_known_before"), F.lit("logged_out")).otherwise(F.lit("anonymous")))
    return out.select("event_id", "session_id", "visitor_id", "stamped_user_id", state.alias("login_state"))


def restamp_times(clean: DataFrame, seed: int = 7) -> DataFrame:
    """New event times: the session's first time plus a running sum of uniform 15-74 s gaps."""
    from shopforge.functions.draws import uniform_int
    lo, hi = rules.EVENT_GAP_SECONDS
    ev = clean.select("event_id", "session_id", "created_at").withColumn(
        "_gap", uniform_int(lo, hi, seed, "event_gap", "event_id"))
    ev = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"), sums={"_offset": F.col("_gap")})
    start = ev.groupBy("session_id").agg(F.min("created_at").alias("_start"))
    out = ev.join(start, "session_id")
    return out.select("event_id", "session_id",
                      F.timestamp_add("SECOND", F.col("_offset"), F.col("_start")).alias("new_created_at"))


def _derived_sessions(ev: DataFrame, gap_seconds: int, heavy: list | None) -> DataFrame:
    """Events with ``derived_no``, which counts their visitor's sessions by inactivity gap; ``heavy`` is as in ``running``."""
    ev = running(ev, ["visitor_id"], SESSION_ORDER, day_chunk("created_at"), lags={"_prev_at": F.col("created_at")}, heavy=heavy)
    starts = (F.col("_prev_at").isNull() |
              (F.unix_seconds("created_at") - F.unix_seconds("_prev_at") > gap_seconds)).cast("int")
    ev = running(ev.withColumn("_start", starts), ["visitor_id"], SESSION_ORDER, day_chunk("created_at"),
                 sums={"derived_no": F.col("_start")}, heavy=heavy)
    return ev.select("event_id", "visitor_id", "session_id", F.col("derived_no").cast("int").alias("derived_no"))


def sessionize_by_gap(clean: DataFrame, gap_seconds: int = rules.SESSION_GAP_SECONDS, heavy: list | None = None) -> DataFrame:
    """Rebuild sessions per visitor by an inactivity gap and compare them with the tracker's sessions.

    ``same_as_tracker`` is true when a derived session holds exactly the clean events of one tracker
    session id: it has one session id, and that id has no events outside the derived session. ``heavy`` lists the
    visitors that are too large for one task (None: any may be); only they are split by day.
    """
    ev = clean.select("event_id", "visitor_id", "session_id", "created_at")
    if heavy is None:
        ev = _derived_sessions(ev, gap_seconds, None)
    else:
        ev = materialize(ev, "visitor-events")
        split = F.col("visitor_id").isNull() | F.col("visitor_id").isin(heavy)
        ev = _derived_sessions(ev.where(~split), gap_seconds, []).unionByName(
            _derived_sessions(materialize(ev.where(split), "heavy-visitors"), gap_seconds, None))
    ev = materialize(ev, "derived-sessions")
    derived = ev.groupBy("visitor_id", "derived_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("session_id").alias("_sid"), F.max("session_id").alias("_sid2"))
    tracker = ev.groupBy("session_id").agg(F.count(F.lit(1)).alias("_tn"))
    same = (derived.join(tracker, derived["_sid"] == tracker["session_id"], "left")
            .select("visitor_id", "derived_no",
                    ((F.col("_sid") == F.col("_sid2")) & (F.col("_n") == F.col("_tn"))).alias("same_as_tracker")))
    out = ev.join(same, ["visitor_id", "derived_no"])
    return out.select("event_id", "visitor_id", "derived_no",
                      F.concat_ws("-", F.col("visitor_id").cast("string"),
                                  F.col("derived_no").cast("string")).alias("derived_session"),
                      "same_as_tracker")


# ------------------------------------------------------------------------------------------- uris
def parse_uris(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Parsed URI parts per clean event; names take the spelling of a valid product's department,
    category and brand, matched case-insensitively, else null."""
    parts = uri_parts("uri")
    ev = clean.select("event_id", *[v.alias(k) for k, v in parts.items()])
    names = products.select("department", "category", "brand")
    cats = (names.select("department", "category").distinct()
            .select(F.lower("department").alias("_dk"), F.lower("category").alias("_ck"),
                    "department", "category"))
    brands = (names.distinct()
              .select(F.lower("department").alias("_dk"), F.lower("category").alias("_ck"),
                      F.lower("brand").alias("_bk"), "brand")
              .groupBy("_dk", "_ck", "_bk").agg(F.min("brand").alias("brand")))
    cats = cats.groupBy("_dk", "_ck").agg(F.min("department").alias("department"),
                                          F.min("category").alias("category"))
    ev = ev.withColumn("_dk", F.lower("raw_department")).withColumn("_ck", F.lower("raw_category")) \
        .withColumn("_bk", F.lower("raw_brand"))
    ev = ev.join(cats, ["_dk", "_ck"], "left").join(brands, ["_dk", "_ck", "_bk"], "left")
    return ev.select("event_id", "page", "product_id", "department", "category", "brand", "query")


def canonical_uris(clean: DataFrame, parsed: DataFrame) -> DataFrame:
    """Canonical URI per clean event from its type and parsed parts; ``changed`` compares with the raw uri."""
    ev = clean.select("event_id", "event_type", "uri").join(parsed, "event_id")
    catpath = F.concat(F.lit("/department/"), F.col("department"), F.lit("/category/"), F.col("category"))
    uri = (F.when(F.col("event_type") == "Product", F.concat(F.lit("/product/"), F.col("product_id").cast("string")))
           .when(F.col("event_type") == "Category", catpath)
           .when(F.col("event_type") == "Brand", F.concat(catpath, F.lit("/brand/"), F.col("brand")))
           .otherwise(F.concat(F.lit("/"), F.lower("event_type"))))
    return ev.select("event_id", "event_type", uri.alias("uri"),
                     (~F.coalesce(uri.eqNullSafe(F.col("uri")), F.lit(False))).alias("changed"))


# ------------------------------------------------------------------------------------------- carts
def _cart_steps(clean: DataFrame, heavy: list | None) -> DataFrame:
    """The events that fill or empty a cart, written down: ``_add`` (the product that a Cart event adds), ``_is_checkout``
    and ``_segment``, which counts the session's checkouts strictly before the row; a checkout closes its own segment.

    A Cart event directly after a Product event with a product id adds that product. A checkout is a
    Purchase, or a Cancel directly after a Cart; it takes the cart and empties it.
    """
    product_id = uri_parts("uri")["product_id"]
    ev = clean.select("event_id", "session_id", "created_at", "event_type", "user_id",
                      product_id.alias("_pid"))
    ev = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"),
                 lags={"_prev_type": F.col("event_type"), "_prev_pid": F.col("_pid")}, heavy=heavy)
    ev = ev.selectExpr(
        "*", "CASE WHEN event_type = 'Cart' AND _prev_type = 'Product' AND _prev_pid IS NOT NULL THEN _prev_pid END AS _add",
        "CAST(event_type = 'Purchase' OR (event_type = 'Cancel' AND coalesce(_prev_type, '') = 'Cart') AS INT) "
        "AS _is_checkout")
    ev = running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"),
                 sums={"_through": F.col("_is_checkout")}, heavy=heavy)
    return materialize(ev.where("_add IS NOT NULL OR _is_checkout = 1").selectExpr(
        "session_id", "event_id", "created_at", "event_type", "user_id", "_add", "_is_checkout",
        "_through - _is_checkout AS _segment"), "cart-steps")


def _units(adds: DataFrame) -> DataFrame:
    """The products added in each segment of a session, in order."""
    return adds.groupBy("session_id", "_segment").agg(F.expr(
        "transform(sort_array(collect_list(named_struct('created_at', created_at, 'event_id', event_id, 'pid', _add))), s -> s.pid)"
    ).alias("_u"))


def cart_contents(clean: DataFrame, heavy: list | None = None) -> DataFrame:
    """One row per checkout with the products added since the session's previous checkout.

    Carts left at the end of a session are dropped; see ``abandoned_carts``. ``heavy`` lists the sessions that are too
    large for one task, as in ``running``.
    """
    ev = _cart_steps(clean, heavy)
    checkouts = ev.where("_is_checkout = 1").selectExpr(
        "session_id", "_segment", "event_id", "event_type AS checkout_type", "created_at", "user_id")
    # Only segments that end in a checkout are collected, so a cart that is never checked out (say, a
    # crawler's) is dropped before grouping instead of being gathered into one task.
    adds = ev.where("_add IS NOT NULL").join(checkouts.select("session_id", "_segment"),
                                            ["session_id", "_segment"], "left_semi")
    out = checkouts.join(_units(adds), ["session_id", "_segment"], "left")
    pids = "coalesce(_u, CAST(array() AS ARRAY<BIGINT>))"
    return out.selectExpr("session_id", "event_id", "checkout_type", "created_at", "user_id",
                          f"{pids} AS product_ids", f"CAST(size({pids}) AS INT) AS units")


def abandoned_carts(clean: DataFrame, summary: DataFrame, products: DataFrame, heavy: list | None = None) -> DataFrame:
    """One row per session that ends with products in its cart: their value, and the purchase that recovered one of them.

    That is the visitor's first later Purchase, in any session, with at least one of the products. Carts and purchases are
    lined up by visitor and product and scanned backwards in time, so a visitor's carts are never paired with all of its
    orders. Products that aren't in ``products`` add no value. ``heavy`` is as in ``cart_contents``.
    """
    steps = _cart_steps(clean, heavy)
    closed = steps.where("_is_checkout = 1").select("session_id", "_segment", F.col("created_at").alias("at"), "event_id", "event_type")
    left = steps.where("_add IS NOT NULL").join(closed, ["session_id", "_segment"], "left_anti")
    # Only sessions with something in the cart matter, and they are needed three times.
    visits = materialize(summary.select("session_id", "visitor_id", "user_id", F.col("ended_at").alias("abandoned_at")).join(
        steps.where("_add IS NOT NULL").select("session_id"), "session_id", "left_semi"), "cart-visits")
    bought = (steps.where("_add IS NOT NULL").select("session_id", "_segment", F.col("_add").alias("product"))
              .join(closed.where("event_type = 'Purchase'"), ["session_id", "_segment"]).distinct()
              .join(visits, "session_id").select("visitor_id", "product", "at", "event_id", F.lit(1).alias("kind")))
    waits = left.select("session_id", F.col("_add").alias("product")).distinct().join(visits, "session_id").select(
        "visitor_id", "product", F.col("abandoned_at").alias("at"), "session_id", F.lit(0).alias("kind"))
    line = waits.unionByName(bought, allowMissingColumns=True).withColumns(
        {"back": -F.unix_micros("at"), "last_id": -F.coalesce("event_id", F.lit(0))})
    # Backwards in time: what was seen last is the next purchase, and a cart comes before purchases of its own second.
    found = running(line, ["visitor_id", "product"], ["back", "kind", "last_id", "session_id"], -day_chunk("at"),
                    lasts={"next": F.when(F.col("kind") == 1, F.struct("at", "event_id"))})
    recovered = found.where("kind = 0").groupBy("session_id").agg(F.min("next")["event_id"].alias("recovered_event_id"))
    prices = products.select(F.col("id").alias("_add"), "retail_price")
    value = left.join(prices, "_add", "left").groupBy("session_id").agg(F.coalesce(F.sum("retail_price"), F.lit(0.0)).alias("value"))
    out = _units(left).join(value, "session_id").join(recovered, "session_id").join(visits, "session_id")
    return out.select("session_id", "visitor_id", "user_id", F.col("_u").alias("product_ids"), F.size("_u").alias("units"), "value",
                      "abandoned_at", "recovered_event_id")


def checkout_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """One line per cart unit of each checkout, priced at the valid product's retail price."""
    lines = carts.select("event_id", "session_id", "checkout_type", "user_id", "created_at",
                         F.posexplode("product_ids").alias("_pos", "product_id"))
    prices = products.select(F.col("id").alias("product_id"), "retail_price")
    out = lines.join(prices, "product_id", "left")
    return out.select(F.col("event_id").alias("order_event_id"), (F.col("_pos") + 1).cast("int").alias("line_no"),
                      "session_id", "checkout_type", "user_id", "product_id",
                      F.col("retail_price").alias("sale_price"), "created_at")


def transition_pairs(clean: DataFrame) -> DataFrame:
    """Each clean event with the type and id of the next event of its session (End after the last)."""
    ev = clean.select("event_id", "session_id", "created_at", "event_type")
    # The next event is the previous one in reverse order: scan on negated keys.
    rev = ev.withColumn("_neg_at", -F.unix_micros("created_at")).withColumn("_neg_id", -F.col("event_id"))
    rev = running(rev, ["session_id"], ["_neg_at", "_neg_id"], -hour_chunk("created_at"),
                  lags={"next_type": F.col("event_type"), "next_event_id": F.col("event_id")})
    return rev.drop("_neg_at", "_neg_id")


def previous_pairs(clean: DataFrame) -> DataFrame:
    """Each clean event with the type of the previous event of its session and its position."""
    ev = clean.select("event_id", "session_id", "created_at", "event_type")
    return running(ev, ["session_id"], SESSION_ORDER, hour_chunk("created_at"), row_number="_pos",
                   lags={"prev_type": F.col("event_type")})


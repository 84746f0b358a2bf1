"""Visitor enrichment: drawn locations, profiles, first-session start times and user identities.

Every draw is keyed by the row's id and a salt per decision, so a visitor gets the same attributes
however the table is partitioned. Categorical draws over literal rule tables compile to ``CASE``
expressions; draws over data-sized weight tables (cities, name lists) use the bucketed weighted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopforge import rules
from shopforge.functions import calendar, draws
from shopforge.functions.sampling import weight_intervals, weighted_draw


def distinct_visitors(visitors: DataFrame) -> DataFrame:
    """Visitors with exact repeats once; rows sharing a visitor_id are copies."""
    return visitors.dropDuplicates(["visitor_id"])


# ------------------------------------------------------------------------------------------- locations
def city_key(cities: DataFrame) -> DataFrame:
    """Cities with a key per row: names repeat across states and even within one, so the key hashes the
    whole record."""
    return cities.withColumn("city_key", F.xxhash64("city", "state", "country", "weight", F.to_json("areas")))


def city_weights(cities: DataFrame) -> DataFrame:
    """Cities with at least one zip area, as a weight table per country ordered by their key."""
    c = city_key(cities).filter(F.size("areas") > 0).select(
        "country", "city_key", "city", "state", "weight", F.size("areas").cast("int").alias("area_count"))
    return weight_intervals(c, ["country"], ["city_key"], "weight")


def draw_locations(visitors: DataFrame, cities: DataFrame, seed: int = 23, keep_country: bool = False) -> DataFrame:
    """Country, city by weight, a uniform zip area and IP, and coordinates jittered inside a box.

    With ``keep_country`` a visitor's non-null ``country`` is kept and only the rest is drawn.
    """
    drawn = F.when(draws.bernoulli(rules.UK_SHARE, seed, "country", "visitor_id"), F.lit("UK")).otherwise(F.lit("USA"))
    if keep_country and "country" in visitors.columns:
        v = visitors.select("visitor_id", F.coalesce(F.col("country"), drawn).alias("country"))
    else:
        v = visitors.select("visitor_id").withColumn("country", drawn)
    v = weighted_draw(v, city_weights(cities), ["country"], ["city_key", "city", "state", "area_count"],
                      draws.uniform(seed, "city", "visitor_id"))
    v = v.withColumn("area_index", F.floor(draws.uniform(seed, "area", "visitor_id") * F.col("area_count")).cast("int"))
    areas = city_key(cities).select("city_key", F.posexplode("areas").alias("area_index", "a")).select(
        "city_key", F.col("area_index").cast("int").alias("area_index"), F.col("a.zip").alias("zip"),
        F.col("a.lat").alias("_lat"), F.col("a.lon").alias("_lon"), F.col("a.ip_addresses").alias("ip_addresses"))
    v = v.join(areas, ["city_key", "area_index"], "left")
    n_ips = F.size("ip_addresses")
    ip = F.when(n_ips > 0, F.element_at("ip_addresses",
                                        (F.floor(draws.uniform(seed, "ip", "visitor_id") * n_ips) + 1).cast("int")))
    octet = draws.uniform_int(1, 254, seed, "ip_octet", "visitor_id").cast("string")
    ip = F.when(ip.endswith(".0"), F.concat(F.regexp_replace(ip, r"\.0$", "."), octet)).otherwise(ip)
    km = F.when(F.col("area_count") == 1, F.lit(rules.JITTER_KM_ONE_AREA)).otherwise(F.lit(rules.JITTER_KM))
    box = km / F.lit(rules.KM_PER_DEGREE)
    lat = F.col("_lat") + (draws.uniform(seed, "jitter_lat", "visitor_id") * 2 - 1) * box
    lon = F.col("_lon") + (draws.uniform(seed, "jitter_lon", "visitor_id") * 2 - 1) * box
    return v.select("visitor_id", "city", "state", "country", "zip", ip.alias("ip_address"),
                    lat.alias("latitude"), lon.alias("longitude"))


# ------------------------------------------------------------------------------------------- profiles
def draw_profiles(visitors: DataFrame, seed: int = 29) -> DataFrame:
    """OS, browser given OS, gender given OS, age given the weekday of first_seen, and traffic source."""
    v = visitors.select("visitor_id", "first_seen")
    os_ = draws.pick(draws.uniform(seed, "os", "visitor_id"), rules.OS_WEIGHTS)
    v = v.withColumn("os", os_)
    browser = draws.pick_given(draws.uniform(seed, "browser", "visitor_id"), F.col("os"),
                               {o: list(zip(rules.BROWSERS, w)) for o, w in rules.BROWSER_WEIGHTS.items()})
    female = None
    for o, p in rules.FEMALE_SHARE.items():
        cond = F.col("os") == o
        female = F.when(cond, F.lit(p)) if female is None else female.when(cond, F.lit(p))
    gender = F.when(draws.uniform(seed, "gender", "visitor_id") < female, F.lit("F")).otherwise(F.lit("M"))
    u_band = draws.uniform(seed, "age_band", "visitor_id")
    idx = list(range(len(rules.AGE_BANDS)))
    band = F.when(calendar.is_weekend(F.to_date("first_seen")),
                  draws.pick(u_band, list(zip(idx, rules.AGE_WEIGHTS_WEEKEND)))) \
        .otherwise(draws.pick(u_band, list(zip(idx, rules.AGE_WEIGHTS_WEEKDAY))))
    los = F.array(*[F.lit(lo) for lo, _ in rules.AGE_BANDS])
    his = F.array(*[F.lit(hi) for _, hi in rules.AGE_BANDS])
    v = v.withColumn("_band", band + 1)
    lo, hi = F.element_at(los, F.col("_band")), F.element_at(his, F.col("_band"))
    age = (lo + F.floor(draws.uniform(seed, "age", "visitor_id") * (hi - lo + 1))).cast("int")
    source = draws.pick(draws.uniform(seed, "source", "visitor_id"), rules.TRAFFIC_SOURCES)
    return v.select("visitor_id", "os", browser.alias("browser"), gender.alias("gender"), age.alias("age"),
                    source.alias("traffic_source"))


def profile_rules() -> list[tuple[str, str, str, float]]:
    """(rule, given, value, weight) of every choice that ``draw_profiles`` makes."""
    out = [("os", "all", v, w) for v, w in rules.OS_WEIGHTS]
    out += [("browser", os_, v, w) for os_, weights in rules.BROWSER_WEIGHTS.items() for v, w in zip(rules.BROWSERS, weights)]
    out += [("gender", os_, v, w) for os_, share in rules.FEMALE_SHARE.items() for v, w in (("F", share), ("M", 1 - share))]
    out += [("age", given, f"{lo}-{hi}", w) for given, weights in (("weekday", rules.AGE_WEIGHTS_WEEKDAY), ("weekend", rules.AGE_WEIGHTS_WEEKEND))
            for (lo, hi), w in zip(rules.AGE_BANDS, weights)]
    out += [("traffic_source", "all", v, w) for v, w in rules.TRAFFIC_SOURCES]
    return [(rule, given, value, float(w)) for rule, given, value, w in out]


def calibrate_profiles(visitors: DataFrame) -> DataFrame:
    """Observed shares of every choice in ``profile_rules`` beside those of its weights.

    Names match without regard to case and outer spaces; nulls and other values count nowhere. ``deviations`` says by how
    many binomial standard deviations the number of visitors is off what the weights expect.
    """
    band = F.coalesce(*(F.when(F.col("age").between(lo, hi), f"{lo}-{hi}") for lo, hi in rules.AGE_BANDS))
    day = F.when(calendar.is_weekend(F.to_date("first_seen")), "weekend").otherwise("weekday")
    facts = {"os": (F.lit("all"), F.col("os")), "browser": (F.col("os"), F.col("browser")), "gender": (F.col("os"), F.col("gender")),
             "age": (day, band), "traffic_source": (F.lit("all"), F.col("traffic_source"))}
    seen = visitors.select(F.explode(F.array(*(F.struct(
        F.lit(rule).alias("rule"), F.lower(F.trim(given)).alias("_given"), F.lower(F.trim(value)).alias("_value"))
        for rule, (given, value) in facts.items()))).alias("f")).groupBy("f.rule", "f._given", "f._value").agg(F.count("*").alias("visitors"))
    table = rules.rule_frame(visitors.sparkSession, profile_rules(), "rule string, given string, value string, weight double").withColumns(
        {"_given": F.lower("given"), "_value": F.lower("value")})
    group = Window.partitionBy("rule", "given")
    out = table.join(seen, ["rule", "_given", "_value"], "left").withColumn("visitors", F.coalesce("visitors", F.lit(0)).cast("long"))
    out = out.withColumns({"total": F.sum("visitors").over(group), "rule_share": F.col("weight") / F.sum("weight").over(group)})
    expected = F.col("total") * F.col("rule_share")
    root = F.sqrt(expected * (1 - F.col("rule_share")))
    return out.select("rule", "given", "value", "visitors", F.try_divide("visitors", "total").alias("share"), "rule_share",
                      F.when(root > 0, (F.col("visitors") - expected) / root).alias("deviations"))


# ------------------------------------------------------------------------------------------- start times
def zone_of(country, state):
    """IANA zone of a visitor: London in the UK, the state's zone in the USA (Eastern if unknown), else UTC."""
    zones = F.create_map(*[x for k, z in rules.US_STATE_ZONES.items() for x in (F.lit(k), F.lit(z))])
    us = F.coalesce(F.try_element_at(zones, state), F.lit(rules.DEFAULT_US_ZONE))
    return (F.when(country == "UK", F.lit(rules.UK_ZONE))
            .when(country == "USA", F.when(state.isNull(), F.lit(rules.DEFAULT_US_ZONE)).otherwise(us))
            .otherwise(F.lit("UTC")))


def draw_start_times(visitors: DataFrame, seed: int = 31) -> DataFrame:
    """A first-session start per visitor: a weighted local hour, uniform minute and second, in UTC.

    Local wall time is converted with the zone's rules: a time skipped by a clock change moves forward
    an hour and a repeated one takes the earlier instant.
    """
    v = visitors.select("visitor_id", "first_seen", "country", "state").withColumn("local_date", F.to_date("first_seen"))
    u = draws.uniform(seed, "hour", "visitor_id")
    hours = list(range(24))
    hour = F.when(F.weekday("local_date") >= 5, draws.pick(u, list(zip(hours, rules.WEEKEND_HOURS)))) \
        .otherwise(draws.pick(u, list(zip(hours, rules.WEEKDAY_HOURS)))).cast("int")
    minute = draws.uniform_int(0, 59, seed, "minute", "visitor_id")
    second = draws.uniform_int(0, 59, seed, "second", "visitor_id")
    v = v.withColumn("local_hour", hour)
    wall = F.make_timestamp(F.year("local_date"), F.month("local_date"), F.dayofmonth("local_date"),
                            F.col("local_hour"), minute, second.cast("decimal(8,6)"))
    start = F.to_utc_timestamp(wall, zone_of(F.col("country"), F.col("state")))
    return v.select("visitor_id", "local_date", "local_hour", start.alias("start_at"))


# ------------------------------------------------------------------------------------------- identities
def name_weights(names: DataFrame) -> DataFrame:
    """Weight table of the parsed name lists, one group per list, ordered by line number."""
    return weight_intervals(names.select("list", "line_no", "name", "weight"), ["list"], ["line_no"], "weight")


def draw_identities(users: DataFrame, names: DataFrame, seed: int = 37) -> DataFrame:
    """First name by gender, last name and a lower-case email for each user row (``id``, ``gender``).

    Both name draws are weighted joins against the list table; emails need not be unique.
    """
    w = name_weights(names)
    u = users.select("id", "gender")
    either = F.when(draws.uniform(seed, "either_list", "id") < 0.5, F.lit("female")).otherwise(F.lit("male"))
    u = u.withColumn("list", F.when(F.col("gender") == "F", F.lit("female"))
                     .when(F.col("gender") == "M", F.lit("male")).otherwise(either))
    u = weighted_draw(u, w, ["list"], ["name"], draws.uniform(seed, "first_name", "id"))
    u = u.withColumn("first_name", F.initcap(F.lower("name"))).drop("name", "list")
    # A computed (not constant) group keeps the join on its equi key instead of a nested loop.
    u = u.withColumn("list", F.when(F.col("id").isNotNull(), F.lit("last")))
    u = weighted_draw(u, w, ["list"], ["name"], draws.uniform(seed, "last_name", "id"))
    u = u.withColumn("last_name", F.initcap(F.lower("name"))).drop("name", "list")
    pattern = draws.pick(draws.uniform(seed, "email_pattern", "id"), rules.EMAIL_PATTERNS)
    local = (F.when(pattern == "firstlast", F.concat("first_name", "last_name"))
             .when(pattern == "first.last", F.concat_ws(".", "first_name", "last_name"))
             .otherwise(F.concat(F.substring("first_name", 1, 1), "last_name")))
    domain = draws.pick(draws.uniform(seed, "email_domain", "id"), rules.EMAIL_DOMAINS)
    email = F.lower(F.concat(local, F.lit("@"), domain))
    return u.select("id", "first_name", "last_name", email.alias("email"))


def registrations(clean: DataFrame) -> DataFrame:
    """One row per user id on a clean Register event: earliest Register time and that event's visitor."""
    reg = clean.filter((F.col("event_type") == "Register") & F.col("user_id").isNotNull())
    first = reg.groupBy("user_id").agg(F.min(F.struct("created_at", "event_id", "visitor_id")).alias("_f"))
    return first.select(F.col("user_id").alias("id"), F.col("_f.created_at").alias("created_at"),
                        F.col("_f.visitor_id").alias("visitor_id"))


USER_PROFILE = ["age", "gender", "city", "state", "country", "zip", "latitude", "longitude", "traffic_source"]


def users_table(clean: DataFrame, visitors: DataFrame, names: DataFrame, seed: int = 37) -> DataFrame:
    """The users table: registered users with their visitor's profile and drawn names and email."""
    reg = registrations(clean)
    v = distinct_visitors(visitors).select("visitor_id", *USER_PROFILE)
    users = reg.join(v, "visitor_id", "left")
    ids = draw_identities(users.select("id", "gender"), names, seed)
    out = users.join(ids, "id")
    return out.select("id", "first_name", "last_name", "email", "age", "city", "state", "country", "zip",
                      "latitude", "longitude", "gender", F.col("created_at").cast("timestamp_ntz").alias("created_at"),
                      "traffic_source")

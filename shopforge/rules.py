"""Default rule tables of the shop model.

Weights are relative and need not sum to 100. Every table here is a default: the operators that use one
take it as an argument, so a caller can replace it. ``rule_frame`` turns any of them into a small
DataFrame when a rule has to be joined rather than compiled into an expression.
"""

from __future__ import annotations

# The eleven canonical page event types, in the order used by the transition tables.
EVENT_TYPES = ["Home", "Category", "Brand", "Product", "Cart", "Purchase", "History", "Cancel",
               "Login", "Register", "Return"]
# Pages a walk can move to; End is a control tag that closes a session and is never written.
WALK_PAGES = ["Home", "Category", "Brand", "Product", "Cart", "Purchase", "History", "Cancel",
              "Login", "Register", "End"]

DEPARTMENTS = ["Men", "Women"]

# ---------------------------------------------------------------- time
# Demand factor per calendar month, January to December.
MONTH_FACTOR = [0.97, 0.97, 0.97, 0.97, 0.87, 0.87, 0.87, 0.97, 1.07, 1.07, 1.17, 1.27]
# Demand factor per ISO weekday, Monday to Sunday.
WEEKDAY_FACTOR = [1.25, 1.15, 1.05, 1.05, 0.9, 0.5, 0.5]
# Demand factor on the two shopping holidays.
BLACK_FRIDAY_FACTOR = 1.15
CYBER_MONDAY_FACTOR = 1.16
# Yearly growth of the first-visit base, compounded by whole months.
YEARLY_GROWTH = 1.45
# Standard deviation of the daily first-visit noise.
ARRIVAL_NOISE_SD = 10.0

# Restock curve: units a day = scale * base / (1 + exp((days_left - midpoint) / width)), inside the window.
RESTOCK_SCALE = 0.441
RESTOCK_MIDPOINT = 25.0
RESTOCK_WIDTH = 6.0
RESTOCK_WINDOW_DAYS = 135
RESTOCK_MAX_SD = 15.0

# Session start: weight of each local hour 0-23 on weekdays and on weekends.
WEEKDAY_HOURS = [22, 13, 9, 13, 18, 22, 27, 35, 44, 56, 69, 77, 85, 77, 68, 51, 43, 36, 40, 43, 47, 40, 32, 25]
WEEKEND_HOURS = [15, 10, 12, 19, 21, 22, 32, 40, 47, 57, 60, 67, 74, 81, 83, 75, 68, 58, 55, 47, 45, 40, 32, 25]

# IANA time zone of each US state; UK regions use London. Florida and Michigan are Eastern.
US_STATE_ZONES = {
    "Alabama": "America/Chicago", "Alaska": "America/Anchorage", "Arizona": "America/Phoenix",
    "Arkansas": "America/Chicago", "California": "America/Los_Angeles", "Colorado": "America/Denver",
    "Connecticut": "America/New_York", "Delaware": "America/New_York", "District of Columbia": "America/New_York",
    "Florida": "America/New_York", "Georgia": "America/New_York", "Hawaii": "Pacific/Honolulu",
    "Idaho": "America/Boise", "Illinois": "America/Chicago", "Indiana": "America/Indiana/Indianapolis",
    "Iowa": "America/Chicago", "Kansas": "America/Chicago", "Kentucky": "America/New_York",
    "Louisiana": "America/Chicago", "Maine": "America/New_York", "Maryland": "America/New_York",
    "Massachusetts": "America/New_York", "Michigan": "America/New_York", "Minnesota": "America/Chicago",
    "Mississippi": "America/Chicago", "Missouri": "America/Chicago", "Montana": "America/Denver",
    "Nebraska": "America/Chicago", "Nevada": "America/Los_Angeles", "New Hampshire": "America/New_York",
    "New Jersey": "America/New_York", "New Mexico": "America/Denver", "New York": "America/New_York",
    "North Carolina": "America/New_York", "North Dakota": "America/Chicago", "Ohio": "America/New_York",
    "Oklahoma": "America/Chicago", "Oregon": "America/Los_Angeles", "Pennsylvania": "America/New_York",
    "Rhode Island": "America/New_York", "South Carolina": "America/New_York", "South Dakota": "America/Chicago",
    "Tennessee": "America/Chicago", "Texas": "America/Chicago", "Utah": "America/Denver",
    "Vermont": "America/New_York", "Virginia": "America/New_York", "Washington": "America/Los_Angeles",
    "West Virginia": "America/New_York", "Wisconsin": "America/Chicago", "Wyoming": "America/Denver",
}
UK_ZONE = "Europe/London"
DEFAULT_US_ZONE = "America/New_York"

# ---------------------------------------------------------------- visitors
# Probability that a visitor is in the UK rather than the USA.
UK_SHARE = 0.167362924
# Jitter of drawn coordinates in km, and km per degree.
JITTER_KM = 4.0
JITTER_KM_ONE_AREA = 1.0
KM_PER_DEGREE = 111.1

OS_WEIGHTS = [("Macintosh", 48), ("Windows", 41), ("Linux", 11)]
# Browser weights given OS, over Chrome, Safari, IE, Firefox, Other.
BROWSERS = ["Chrome", "Safari", "IE", "Firefox", "Other"]
BROWSER_WEIGHTS = {
    "Macintosh": [35, 56, 0, 9, 2],
    "Windows": [60, 4, 23, 17, 2],
    "Linux": [68, 0, 0, 28, 4],
}
# Probability of F given OS.
FEMALE_SHARE = {"Macintosh": 0.58, "Windows": 0.55, "Linux": 0.47}
# Age bands (inclusive) with weekday and weekend weights.
AGE_BANDS = [(12, 13), (14, 15), (16, 17), (18, 35), (36, 40), (41, 45), (46, 50), (51, 55), (56, 60),
             (61, 65), (66, 75), (76, 90), (91, 102)]
AGE_WEIGHTS_WEEKDAY = [60, 70, 80, 100, 95, 88, 78, 65, 52, 42, 35, 20, 10]
AGE_WEIGHTS_WEEKEND = [60, 70, 80, 93, 100, 78, 65, 55, 49, 45, 30, 20, 10]
TRAFFIC_SOURCES = [("Organic", 42), ("Email", 8), ("Search", 20), ("Facebook", 12), ("Display", 9)]
# Email local part patterns, in percent: first+last, first.last, first initial+last.
EMAIL_PATTERNS = [("firstlast", 63), ("first.last", 7), ("initiallast", 30)]
EMAIL_DOMAINS = [("gmail.com", 64), ("yahoo.com", 32), ("aol.com", 7), ("hotmail.com", 3)]

# ---------------------------------------------------------------- catalog
# Department weights (Women, Men) by shopper gender; an unknown shopper uses the male row this often.
DEPARTMENT_WEIGHTS = {"M": [("Women", 12), ("Men", 88)], "F": [("Women", 73), ("Men", 27)]}
UNKNOWN_USES_MALE = 0.63
# Category weight and profit offset (percent) per department.
CATEGORY_RULES = {
    "Men": [
        ("Accessories", 12, 10), ("Active", 10, 8), ("Fashion Hoodies & Sweatshirts", 7, -5), ("Jeans", 13, -3),
        ("Outerwear & Coats", 6, 6), ("Pants", 10, 4), ("Shorts", 10, 0), ("Sleep & Lounge", 4, 10),
        ("Socks", 3, -10), ("Suits & Sport Coats", 3, 10), ("Sweaters", 4, 0), ("Swim", 2, -10),
        ("Tops & Tees", 10, -6), ("Underwear", 3, 3),
    ],
    "Women": [
        ("Accessories", 15, 10), ("Active", 8, 8), ("Blazers & Jackets", 6, 12), ("Clothing Sets", 3, -12),
        ("Dresses", 12, 5), ("Fashion Hoodies & Sweatshirts", 2, 3), ("Intimates", 4, -3), ("Jeans", 12, -4),
        ("Jumpsuits & Rompers", 3, -3), ("Leggings", 4, -10), ("Maternity", 2, 6), ("Outerwear & Coats", 4, 5),
        ("Pants & Capris", 4, -3), ("Plus", 3, 0), ("Shorts", 5, 0), ("Skirts", 8, 10), ("Sleep & Lounge", 2, -10),
        ("Socks & Hosiery", 3, 10), ("Suits", 2, -10), ("Sweaters", 5, 5), ("Swim", 6, 8), ("Tops & Tees", 12, -6),
    ],
}
# A later Category page keeps the pair, redraws the category, or redraws both (per mille).
CATEGORY_KEEP, CATEGORY_REDRAW_CATEGORY, CATEGORY_REDRAW_BOTH = 341, 202, 457
# Home distribution center weights of centers 1-10.
CENTER_WEIGHTS = [(1, 15), (2, 13), (3, 12), (4, 8), (5, 8), (6, 8), (7, 7), (8, 7), (9, 6), (10, 6)]

# ---------------------------------------------------------------- paths
# Landing page weights by traffic source.
LANDING_WEIGHTS = {
    "Facebook": [("Brand", 35), ("Product", 65)],
    "Display": [("Category", 53), ("Brand", 47)],
    "Email": [("Category", 20), ("Brand", 12), ("Product", 68)],
    "Search": [("Home", 61), ("Category", 7), ("Brand", 8), ("Product", 24)],
    "Organic": [("Home", 75), ("Category", 11), ("Product", 13)],
}
# First action weights by landing page.
FIRST_ACTION_WEIGHTS = {
    "Home": [("Category", 29), ("Product", 19), ("End", 52)],
    "Category": [("Home", 40), ("Brand", 20), ("End", 40)],
    "Brand": [("Home", 35), ("Brand", 18), ("End", 47)],
    "Product": [("Home", 5), ("Category", 7), ("Brand", 18), ("Product", 7), ("Cart", 42), ("End", 21)],
}
# Base transition weights, from page -> next page; pages left out have weight 0.
BASE_TRANSITIONS = {
    "Home": {"Category": 24, "Brand": 31, "Login": 1, "Register": 1, "End": 45},
    "Category": {"Home": 25, "Product": 55, "Login": 2, "Register": 2, "End": 20},
    "Brand": {"Home": 15, "Product": 62, "Login": 1, "Register": 4, "End": 23},
    "Product": {"Home": 22, "Category": 12, "Brand": 11, "Product": 11, "Cart": 45, "Login": 3, "Register": 5,
                "End": 45},
    "Cart": {"Home": 20, "Purchase": 99, "Cancel": 3, "Login": 40, "Register": 40, "End": 15},
    "Purchase": {"Home": 5, "History": 4, "End": 91},
    "History": {"Home": 5, "End": 70},
    "Cancel": {"Home": 15, "End": 85},
}
# Multipliers on the next page, in hundredths; pages left out keep 100.
LOGIN_STATE_FACTORS = {
    "logged_in": {"Login": 0, "Register": 0},
    "logged_out": {"Purchase": 0, "History": 0, "Cancel": 0, "Register": 0},
    "anonymous": {"Purchase": 0, "History": 0, "Cancel": 0, "Login": 0},
}
EMPTY_CART_FACTORS = {"Purchase": 0}
SOURCE_FACTORS = {
    "Organic": {},
    "Email": {"Purchase": 134, "End": 85},
    "Facebook": {"Purchase": 95, "End": 102},
    "Display": {"End": 135},
    "Search": {"Purchase": 105, "End": 70},
}
VISIT_BUCKET_FACTORS = {
    0: {},
    1: {"Purchase": 170, "Login": 130, "Register": 130, "End": 110},
    2: {"Purchase": 185, "Login": 150, "Register": 140, "End": 115},
}
ORDER_BUCKET_FACTORS = {
    0: {},
    1: {"Home": 90, "Category": 330, "Brand": 330, "Product": 340, "Cart": 350, "Purchase": 350, "Login": 170,
        "Register": 170},
    2: {"Home": 90, "Category": 230, "Brand": 230, "Product": 240, "Cart": 250, "Purchase": 250, "Login": 160,
        "Register": 160},
    3: {"Home": 90, "Category": 130, "Brand": 130, "Product": 140, "Cart": 150, "Purchase": 250, "Login": 150,
        "Register": 130},
}

# ---------------------------------------------------------------- next visit
# Per outcome: churn probability, gap law, logout probability and next kind.
# Gap laws: ("gamma", shape, scale) or ("linear", m, offset) meaning trunc(m - m*sqrt(u)) + offset + 1.
OUTCOMES = ["no_order", "cancelled_in_session", "cancels_later", "returns_items", "kept_order"]
GAP_LAWS = {
    "cancelled_in_session": ("gamma", 2, 45.0),
    "cancels_later": ("linear", 5, 0),
    "returns_items": ("linear", 15, 10),
    "kept_order": ("gamma", 2, 10.0),
    "no_order": ("gamma", 4, 6.0),
}
LOGOUT_SHARE = {"cancelled_in_session": 0.6, "cancels_later": 0.3, "returns_items": 0.8, "kept_order": 0.2,
                "no_order": 0.6}
NEXT_KIND = {"cancels_later": "Cancel", "returns_items": "Return"}
# Traffic sources of cancel visits, which mostly follow a link in an order's email.
CANCEL_VISIT_SOURCES = [("Organic", 10), ("Email", 60), ("Search", 30)]
CHURN_CANCELLED = 0.4
CHURN_KEPT_ORGANIC = 0.35
CHURN_KEPT_OTHER = 0.25
# No-order churn, first match: registered this session, has an account, lone Home event, cart, product, else.
CHURN_NO_ORDER = [("registered_now", 0.3), ("has_account", 0.1), ("lone_home", 0.9), ("cart", 0.6),
                  ("product", 0.8), ("other", 0.9)]

# ---------------------------------------------------------------- orders
ORDER_CANCEL_SHARE = 0.02
LINE_RETURN_SHARE = 0.01
# Fulfilment: share of lines in the quick group, its transit delay, and the extra processing days otherwise.
QUICK_SHARE = 0.1
QUICK_PROCESSING_DAYS = 2
QUICK_DELAY_DAYS, QUICK_DELAY_SHARE = 4, 0.6
EXTRA_PROCESSING = [(0, 63), (1, 22), (2, 10), (3, 3), (8, 2)]
# Great-circle radius in miles and the base transit rule: 3 days plus one per 1000 miles.
EARTH_RADIUS_MILES = 3958.761
BASE_TRANSIT_DAYS = 3
MILES_PER_TRANSIT_DAY = 1000.0
# Age of a unit before sale: Gamma(shape, scale) days.
INVENTORY_AGE_GAMMA = (4, 7.0)
# Cost fill: retail * (0.5 + k / 1000 - offset / 100), k uniform in this range.
COST_K_RANGE = (-49, 50)

# Session gap used to rebuild sessions from raw events, seconds.
SESSION_GAP_SECONDS = 30 * 60
# Event gap within a session, whole seconds, inclusive.
EVENT_GAP_SECONDS = (15, 74)


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)


def rule_frame(spark, rows, schema: str):
    """A small DataFrame from a literal rule table, as a SQL VALUES relation.

    The rows live in the plan itself (a local relation), so nothing is shipped from Python workers and
    joins against it can be broadcast. ``schema`` is ``"name type, name type, ..."``.
    """
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    cols = ", ".join(f"CAST(c{i} AS {t}) AS {n}" for i, (n, t) in enumerate(fields))
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in fields)
        return spark.sql(f"SELECT {nulls} WHERE FALSE")
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f"c{i}" for i in range(len(fields)))
    return spark.sql(f"SELECT {cols} FROM VALUES {values} AS t({names})")

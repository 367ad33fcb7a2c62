"""Column expressions shared by every report.

Each function takes and returns a :class:`pyspark.sql.Column`, so it runs
inside the JVM (whole-stage codegen where Spark supports it) and never calls
back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's ``str.isspace()`` is true (29 of them,
# from tab and space to the ideographic space U+3000), derived from that rule.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Menu categories: an item belongs to the first category whose keyword occurs
# anywhere in its lower-cased name; anything else is the fallback category.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Biryanis", ("biryani",)),
    ("Beverages", ("coke", "sprite", "soda", "pepsi")),
    ("Breads & Rice", ("naan", "roti", "rice", "pulao")),
)
DEFAULT_CATEGORY = "Starters & Mains"

# Labels of the five service ratings, in display order, with their columns.
RATING_PILLARS: tuple[tuple[str, str], ...] = (
    ("Food", "food_quality"),
    ("Ambiance", "ambiance"),
    ("Service", "service_speed"),
    ("Hospitality", "staff_hospitality"),
    ("Menu Knowledge", "menu_knowledge"),
)

UP_ARROW = "▲"
DOWN_ARROW = "▼"
RUPEE = "₹"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space, by Python's ``str.isspace`` rule."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_customer(c: Column | str) -> Column:
    """Customer key of a phone cell.

    One trailing ``.0`` (left by a spreadsheet that stored the phone as a
    number) is removed first, then surrounding white space.  Prefixes such as
    ``+91`` and dashes are kept.
    """
    return strip_whitespace(F.regexp_replace(_col(c).cast("string"), r"\.0\z", ""))


def split_items(c: Column | str) -> Column:
    """Basket text to its array of stripped dish tokens.

    Splits at every comma; empty tokens are kept, so a trailing comma gives a
    last ``''`` and an empty cell gives ``['']``.  A null cell stays null.
    """
    return F.transform(F.split(_col(c), ",", -1), strip_whitespace)


def categorize(
    c: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Menu category of a dish name by ordered substring rules (case-insensitive)."""
    lowered = F.lower(_col(c))
    expr = None
    for category, keywords in rules:
        cond = None
        for kw in keywords:
            hit = lowered.contains(kw.lower())
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def basket_pairs(tokens: Column | str) -> Column:
    """Every unordered pair of distinct tokens of a basket array.

    Returns ``array<struct<item_a, item_b>>`` with ``item_a < item_b`` by code
    point; fewer than two distinct tokens give an empty array, null gives null.
    Pairs are generated inside the row, so no self-join is needed.
    """
    u = F.array_sort(F.array_distinct(_col(tokens)))
    n = F.size(u)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.slice(u, i + 2, n - i - 1),
                lambda b: F.struct(F.element_at(u, i + 1).alias("item_a"), b.alias("item_b")),
            ),
        )
    )
    empty = F.array().cast("array<struct<item_a:string,item_b:string>>")
    return F.when(u.isNull(), F.lit(None)).when(n >= 2, pairs).otherwise(empty)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double when ``den > 0``, else 0."""
    n = _col(num).cast("double")
    d = _col(den)
    return F.when(d > 0, n / d.cast("double") * F.lit(float(scale))).otherwise(F.lit(0.0))


def nps_band(nps: Column | str) -> Column:
    """``good`` above 50, ``fair`` above 0, otherwise ``poor`` (strict, unrounded)."""
    c = _col(nps)
    return F.when(c > 50, F.lit("good")).when(c > 0, F.lit("fair")).otherwise(F.lit("poor"))


def complaint_alert(pct: Column | str, threshold: float = 10.0) -> Column:
    """True when the complaint rate is strictly above the threshold (percent)."""
    return _col(pct) > F.lit(float(threshold))


def format_whole(c: Column | str) -> Column:
    """A number rounded half-even to a whole number with ',' every three digits."""
    return F.format_number(_col(c).cast("double"), 0)


def format_one_decimal(c: Column | str) -> Column:
    """A number with one decimal, rounded half-even on its binary value, no grouping."""
    return F.call_function("format_number", _col(c).cast("double"), F.lit("0.0"))


def format_count(c: Column | str) -> Column:
    """A count as a plain integer."""
    return _col(c).cast("bigint").cast("string")


def trend_label(diff: Column | str, pct: Column | str, kind: str) -> Column:
    """Up or down label for a day-over-day change.

    ``kind='money'`` gives ``▲ ₹100 (+50.0%)``; ``kind='orders'`` gives
    ``▼ 2 orders (-66.7%)``.  No change counts as up.
    """
    d = _col(diff)
    up = d >= 0
    arrow = F.when(up, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))
    sign = F.when(up, F.lit("+")).otherwise(F.lit("-"))
    pct_text = F.concat(F.lit("("), sign, format_one_decimal(F.abs(_col(pct))), F.lit("%)"))
    if kind == "money":
        return F.concat(arrow, F.lit(" " + RUPEE), format_whole(F.abs(d)), F.lit(" "), pct_text)
    if kind == "orders":
        return F.concat(arrow, F.lit(" "), format_count(F.abs(d)), F.lit(" orders "), pct_text)
    raise ValueError(f"unknown trend kind {kind!r}; use 'money' or 'orders'")


ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"


def exact_cast(value: Column, kind: str, place: Column) -> Column:
    """``value`` as ``kind``; a value that does not fit fails the query with ``place`` in the message."""
    cast = value.try_cast(kind)
    failure = F.raise_error(F.concat(place, F.lit(": value does not fit: "), value.cast("string"))).cast(kind)
    return F.when(value.isNotNull() & cast.isNull(), failure).otherwise(cast)


def zoneless_timestamp(text: Column, fmt: str) -> Column:
    """Text in a format without a zone as a zone-less timestamp, or null.

    The text is read as UTC and counted from the epoch, so that the session's time
    zone, and the hours its clocks skip, do not matter.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit(f"{fmt} XXX"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz"))


def parse_timestamp(c: Column | str, formats: Sequence[str] = (ISO_TIMESTAMP, "yyyy-MM-dd")) -> Column:
    """Text (or a timestamp) to a zone-less timestamp, trying ``formats`` in order.

    Formats are explicit, never guessed.  A value that matches none of them
    fails the query with the value in the message, rather than turning into a
    missing date silently.
    """
    col = _col(c)
    text = col.cast("string")
    parsed = None
    for fmt in formats:
        attempt = zoneless_timestamp(text, fmt)
        parsed = attempt if parsed is None else F.coalesce(parsed, attempt)
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date: "), text)).cast("timestamp_ntz")
    ).otherwise(parsed)


def parse_day(c: Column | str, formats: Sequence[str] = (ISO_TIMESTAMP, "yyyy-MM-dd")) -> Column:
    """The calendar date of :func:`parse_timestamp`; time of day is dropped."""
    return F.to_date(parse_timestamp(c, formats))


def format_metric(c: Column | str, kind: str) -> Column:
    """Display text of a figure: ``money`` and ``nps`` as whole numbers with
    thousands separators, ``pct`` with one decimal, ``count`` as an integer."""
    if kind in ("money", "nps"):
        return format_whole(c)
    if kind == "pct":
        return format_one_decimal(c)
    if kind == "count":
        return format_count(c)
    raise ValueError(f"unknown metric kind {kind!r}; use money, nps, pct or count")

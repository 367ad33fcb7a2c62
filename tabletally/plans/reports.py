"""Composite reports: the daily sales report, the customer-experience report, the
one-day snapshot, the day overview and their plain-text renderings.

Each report is one row per day, built by joining per-day aggregates on
``day``.  Lists (best sellers, pairs, categories, liked dishes) are cut to
``k`` entries per day *before* they are collected into arrays, so no array
grows with the data.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletally.functions.columns import (
    DOWN_ARROW,
    RUPEE,
    UP_ARROW,
    format_count,
    format_one_decimal,
    format_whole,
    strip_whitespace,
    trend_label,
)
from tabletally.operators import baskets, feedback, sales
from tabletally.operators.common import DateLike, as_date, null_safe_join
from tabletally.operators.days import fill_day_gaps
from tabletally.sources.tables import TYPED_FEEDBACK_SQL, sql_strip

TOP_ITEM = "struct<rank:bigint,item:string,quantity:bigint>"
BOTTOM_ITEM = "struct<position:bigint,item:string,quantity:bigint>"
TOP_PAIR = "struct<rank:bigint,item_a:string,item_b:string,baskets:bigint>"
CATEGORY = "struct<rank:bigint,category:string,quantity:bigint>"
MENTION = "struct<rank:bigint,item:string,mentions:bigint>"


def _or_empty(name: str, element: str) -> Column:
    return F.coalesce(F.col(name), F.array().cast(f"array<{element}>")).alias(name)


SALES_REPORT_COLUMNS = (
    "day",
    "revenue",
    "orders",
    "avg_order_value",
    "prev_revenue",
    "revenue_diff",
    "revenue_pct",
    "prev_orders",
    "orders_diff",
    "orders_pct",
    "returning_orders",
    "new_orders",
    "best_item",
    "best_quantity",
    "top_items",
    "bottom_items",
    "top_pairs",
    "categories",
)


def sales_report(
    tx: DataFrame, top_k: int = 3, bottom_k: int = 3, pairs_k: int = 4, history: DataFrame | None = None
) -> DataFrame:
    """The daily sales report: headline figures, best item, and four ordered lists.

    ``history`` is an optional customer first-day index over all bills, for
    recomputing a window of days (see :func:`tabletally.operators.sales.split_totals`).
    """
    kpis = sales.daily_kpis(tx, history=history)
    lists = baskets.basket_summary(tx, top_k, bottom_k, pairs_k)
    j = kpis.join(lists, "day", "left")
    return j.select(
        *SALES_REPORT_COLUMNS[:12],
        F.coalesce("best_item", F.lit("N/A")).alias("best_item"),
        F.coalesce("best_quantity", F.lit(0)).cast("bigint").alias("best_quantity"),
        _or_empty("top_items", TOP_ITEM),
        _or_empty("bottom_items", BOTTOM_ITEM),
        _or_empty("top_pairs", TOP_PAIR),
        _or_empty("categories", CATEGORY),
    )


EXPERIENCE_COLUMNS = (
    "day",
    "surveys",
    "promoters",
    "passives",
    "detractors",
    "nps",
    "complaints",
    "complaint_pct",
    "nps_band",
    "complaint_alert",
    "food_quality",
    "ambiance",
    "service_speed",
    "staff_hospitality",
    "menu_knowledge",
)


def experience_report(fb: DataFrame, k: int = 3, threshold: float = 10.0, with_lists: bool = True) -> DataFrame:
    """The daily customer-experience report, one row per day with a call."""
    daily = feedback.daily_feedback(fb, threshold=threshold).select(*EXPERIENCE_COLUMNS)
    if not with_lists:
        return daily
    j = daily.join(feedback.mention_summary(fb, k), "day", "left")
    return j.select(*EXPERIENCE_COLUMNS, _or_empty("top_liked", MENTION), _or_empty("top_disliked", MENTION))


def experience_report_by_outlet(fb: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Daily experience figures per ``(outlet_id, day)``."""
    return feedback.daily_feedback(fb, ["outlet_id"], threshold).select(
        "outlet_id",
        "day",
        "surveys",
        "promoters",
        "detractors",
        "nps",
        "complaints",
        "complaint_pct",
        "nps_band",
        "complaint_alert",
        "food_quality",
        "ambiance",
        "service_speed",
        "staff_hospitality",
        "menu_knowledge",
    )


def sales_report_by_outlet(tx: DataFrame) -> DataFrame:
    """Headline sales figures per ``(outlet_id, day)``; returning judged within the outlet."""
    return sales.daily_kpis(tx, ["outlet_id"])


SNAPSHOT_COLUMNS = (
    "day",
    "revenue",
    "orders",
    "avg_order_value",
    "best_item",
    "best_quantity",
    "least_item",
    "top10",
    "returning_orders",
    "new_orders",
)


def daily_snapshot(tx: DataFrame, d: DateLike, top_k: int = 10) -> DataFrame:
    """Exactly one row for day ``d``: zeros and ``N/A`` when nothing was sold.

    Only bills up to ``d`` are read; returning customers are judged against
    all bills of earlier days, of which only those of the day's customers are
    aggregated.
    """
    day = as_date(d)
    history = sales.dated(tx).where(F.col("day") <= day)
    today = history.where(F.col("day") == day)
    buyers = today.select("customer").distinct()
    split = sales.split_totals(null_safe_join(history, buyers, ["customer"], "left_semi")).where(F.col("day") == day)
    lists = baskets.basket_summary(today, top_k=top_k, bottom_k=1, with_pairs=False).select(
        "day", "best_item", "best_quantity", "least_item", F.col("top_items").alias("top10")
    )
    one = tx.sparkSession.range(1).select(day.alias("day"))
    j = one.join(split, "day", "left").join(lists, "day", "left")
    return j.select(
        "day",
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")), F.lit(0.0)).alias(
            "avg_order_value"
        ),
        F.coalesce("best_item", F.lit("N/A")).alias("best_item"),
        F.coalesce("best_quantity", F.lit(0)).cast("bigint").alias("best_quantity"),
        F.coalesce("least_item", F.lit("N/A")).alias("least_item"),
        _or_empty("top10", TOP_ITEM),
        F.coalesce("returning_orders", F.lit(0)).cast("bigint").alias("returning_orders"),
        F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"),
    )


def yesterday_report(tx: DataFrame, today: DateLike) -> DataFrame:
    """The nightly snapshot: :func:`daily_snapshot` for the day before ``today``."""
    return daily_snapshot(tx, F.date_sub(as_date(today), 1))


DAY_HEALTH_COLUMNS = (
    "day",
    "has_sales",
    "has_feedback",
    "revenue",
    "orders",
    "avg_order_value",
    "returning_orders",
    "surveys",
    "nps",
    "complaint_pct",
)


def complaint_bills(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """Every complaint with the bill it names: what was ordered when a guest complained.

    The call's ``order_id`` names a bill as ``B`` followed by its ``row_id``
    (surrounding white space ignored); other texts, or bills that are not
    present, leave the bill columns null.  Only complaints are joined, and the
    bills side is reduced to the few columns shown.
    """
    bill_ref = F.regexp_extract(strip_whitespace("order_id"), r"^B([0-9]+)$", 1)
    calls = feedback.complaints(fb).select(
        F.col("row_id").alias("call_row_id"),
        F.col("day").alias("call_day"),
        "outlet_id",
        "order_id",
        "complaint_details",
        F.when(bill_ref != "", bill_ref.try_cast("bigint")).alias("bill_row_id"),
    )
    bill_cols = tx.select(
        F.col("row_id").alias("bill_row_id"),
        F.col("outlet_id").alias("bill_outlet_id"),
        F.col("day").alias("bill_day"),
        "amount",
        "items",
    )
    # An outer join keeps every complaint; Spark picks the strategy from the
    # measured sizes (at scale a sort-merge join on the bill id).
    return bill_cols.join(calls, "bill_row_id", "right").select(
        "call_row_id",
        "call_day",
        "outlet_id",
        "order_id",
        "complaint_details",
        "bill_row_id",
        "bill_outlet_id",
        "bill_day",
        "amount",
        "items",
    )


def _day_overview(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """Every selectable day with the sales and experience headline figures (and complaints)."""
    kpis = sales.daily_kpis(tx).select("day", "revenue", "orders", "avg_order_value", "returning_orders")
    filled = fill_day_gaps(kpis)
    has_sales = F.col("calendar_day") == F.col("day")
    cov = filled.select(
        F.col("calendar_day").alias("day"),
        has_sales.alias("has_sales"),
        *[F.when(has_sales, F.col(c)).alias(c) for c in ("revenue", "orders", "avg_order_value", "returning_orders")],
    )
    exp = feedback.daily_feedback(fb).select("day", "surveys", "nps", "complaint_pct", "complaints")
    return cov.join(exp, "day", "left").withColumn("has_feedback", F.col("surveys").isNotNull())


def day_health(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """One row per selectable day with the sales and the experience headline side by side."""
    return _day_overview(tx, fb).select(*DAY_HEALTH_COLUMNS)


def city_daily_revenue(tx: DataFrame, outlets: DataFrame) -> DataFrame:
    """Revenue and orders per city and day."""
    return sales.city_daily_revenue(tx, outlets)


def dish_feedback_vs_sales(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """Per day and dish: units sold beside liked and disliked mentions (0 when absent).

    Liked and disliked mentions are counted in one pass over the calls.
    """
    sold = baskets.item_counts(tx).select("day", "item", F.col("quantity").alias("units_sold"))
    named = feedback.mention_counts(fb).groupBy("day", "item").agg(
        F.sum(F.when(F.col("kind") == "like", F.col("mentions"))).alias("liked"),
        F.sum(F.when(F.col("kind") == "dislike", F.col("mentions"))).alias("disliked"),
    )
    j = sold.join(named, ["day", "item"], "full")
    return j.select(
        "day",
        "item",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units_sold", "liked", "disliked")],
    )


def sales_list_text(tx: DataFrame) -> DataFrame:
    """Best sellers, least sellers and popular pairs of each sales day as text lists."""
    lists = baskets.basket_summary(tx, 3, 3, 4)

    def text(name, fmt, *fields):
        return F.array_join(F.transform(name, lambda x: F.format_string(fmt, *[x[f] for f in fields])), "\n")

    texts = lists.select(
        "day",
        text("top_items", "%d. %s (%d units)", "rank", "item", "quantity").alias("top_text"),
        text("bottom_items", "%s (%d units)", "item", "quantity").alias("bottom_text"),
        text("top_pairs", "%s + %s (%d times)", "item_a", "item_b", "baskets").alias("pairs_text"),
    )
    days = sales.dated(tx).select("day").distinct()
    j = days.join(texts, "day", "left")
    return j.select("day", *[F.coalesce(c, F.lit("")).alias(c) for c in ("top_text", "bottom_text", "pairs_text")])


def feedback_list_text(fb: DataFrame, k: int = 3) -> DataFrame:
    """Most liked and most disliked dishes of each feedback day as text lists."""

    def text(name):
        entry = lambda x: F.format_string("• %s (%d mentions)", x["item"], x["mentions"])
        return F.when(F.size(name) > 0, F.array_join(F.transform(name, entry), "\n"))

    lists = feedback.mention_summary(fb, k).select(
        "day", text("top_liked").alias("liked_text"), text("top_disliked").alias("disliked_text")
    )
    days = feedback.dated_calls(fb).select("day").distinct()
    j = days.join(lists, "day", "left")
    return j.select(
        "day",
        F.coalesce("liked_text", F.lit("No data")).alias("liked_text"),
        F.coalesce("disliked_text", F.lit("No negative feedback!")).alias("disliked_text"),
    )


def trend_labels(tx: DataFrame) -> DataFrame:
    """Up or down labels for revenue and orders against the previous calendar day."""
    k = sales.daily_kpis(tx)
    return k.select(
        "day",
        trend_label("revenue_diff", "revenue_pct", "money").alias("revenue_trend"),
        trend_label("orders_diff", "orders_pct", "orders").alias("orders_trend"),
    )


def format_metrics(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """The headline figures of each selectable day as display text."""
    j = _day_overview(tx, fb)
    return j.select(
        "day",
        F.concat(F.lit(RUPEE), format_whole("revenue")).alias("revenue_text"),
        format_count("orders").alias("orders_text"),
        F.concat(F.lit(RUPEE), format_whole("avg_order_value")).alias("aov_text"),
        format_whole("nps").alias("nps_text"),
        F.concat(format_count("complaints"), F.lit(" Total")).alias("complaints_text"),
        F.concat(format_one_decimal("complaint_pct"), F.lit("%")).alias("complaint_pct_text"),
    )


def daily_summary_text(tx: DataFrame) -> DataFrame:
    """A one-paragraph plain-text summary per sales day from a fixed template."""
    k = sales.daily_kpis(tx)
    best = baskets.top_items(tx, 1).select("day", F.col("item").alias("best_item"))
    j = k.join(best, "day", "left")
    arrow = F.when(F.col("revenue_diff") >= 0, F.lit(UP_ARROW)).otherwise(F.lit(DOWN_ARROW))
    summary = F.concat(
        F.lit("On "),
        F.date_format("day", "yyyy-MM-dd"),
        F.lit(", "),
        format_count("orders"),
        F.lit(" orders generated " + RUPEE),
        format_whole("revenue"),
        F.lit(" ("),
        arrow,
        F.lit(" "),
        format_one_decimal(F.abs("revenue_pct")),
        F.lit("% vs yesterday). The top-performing item was "),
        F.coalesce("best_item", F.lit("N/A")),
        F.lit(". Retention stood at "),
        format_count("returning_orders"),
        F.lit(" returning vs "),
        format_count("new_orders"),
        F.lit(" new customers."),
    )
    return j.select("day", summary.alias("summary"))


# Reference SQL (DuckDB) over the raw views, for the tests.  Lists become
# ordered DuckDB lists of structs; display text uses DuckDB's ``format``,
# which rounds half to even on the binary value as Python does.
SALES_REPORT_CTES = f"""{baskets.TOKENS_CTE}, {baskets.COUNTS_CTES}, {baskets.PAIRS_CTES}, {sales.KPIS_CTES},
{baskets.CATEGORY_CTES},
ti AS (SELECT day, list(struct_pack(rank := rank, item := item, quantity := quantity) ORDER BY rank) AS top_items
       FROM rk WHERE rank <= 3 GROUP BY day),
bi AS (SELECT day, list(struct_pack(position := CAST(rank - (n - LEAST(3, n)) AS BIGINT), item := item, quantity := quantity)
                        ORDER BY rank) AS bottom_items FROM rk WHERE rank > n - 3 GROUP BY day),
tp AS (SELECT day, list(struct_pack(rank := rank, item_a := item_a, item_b := item_b, baskets := baskets) ORDER BY rank)
              AS top_pairs
       FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY baskets DESC, first_row_id, item_a, item_b) AS BIGINT)
                       AS rank FROM pc) WHERE rank <= 4 GROUP BY day),
cv AS (SELECT day, list(struct_pack(rank := rank, category := category, quantity := quantity) ORDER BY rank) AS categories
       FROM cr GROUP BY day),
be AS (SELECT day, arg_min(item, rank) AS best_item, arg_min(quantity, rank) AS best_quantity FROM rk GROUP BY day),
sr AS (SELECT k.*, COALESCE(be.best_item, 'N/A') AS best_item, CAST(COALESCE(be.best_quantity, 0) AS BIGINT) AS best_quantity,
              COALESCE(ti.top_items, []) AS top_items, COALESCE(bi.bottom_items, []) AS bottom_items,
              COALESCE(tp.top_pairs, []) AS top_pairs, COALESCE(cv.categories, []) AS categories
       FROM k LEFT JOIN be USING (day) LEFT JOIN ti USING (day) LEFT JOIN bi USING (day)
              LEFT JOIN tp USING (day) LEFT JOIN cv USING (day))"""

SALES_REPORT_SQL = f"{SALES_REPORT_CTES} SELECT * FROM sr"

EXPERIENCE_REPORT_SQL = f"""{feedback.DAILY_FEEDBACK_CTE},
mn AS (SELECT day, 'like' AS side, liked_item AS item, COUNT(*) AS mentions, MIN(row_id) AS first_row_id
       FROM df WHERE liked_item IS NOT NULL GROUP BY day, liked_item
       UNION ALL
       SELECT day, 'dislike', disliked_item, COUNT(*), MIN(row_id)
       FROM df WHERE disliked_item IS NOT NULL GROUP BY day, disliked_item),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, side ORDER BY mentions DESC, first_row_id) AS BIGINT) AS rank FROM mn),
l AS (SELECT day, side, list(struct_pack(rank := rank, item := item, mentions := CAST(mentions AS BIGINT)) ORDER BY rank) AS lst
      FROM r WHERE rank <= 3 GROUP BY day, side)
SELECT x.day, surveys, promoters, passives, detractors, nps, complaints, complaint_pct, nps_band, complaint_alert,
       food_quality, ambiance, service_speed, staff_hospitality, menu_knowledge,
       COALESCE(a.lst, []) AS top_liked, COALESCE(b.lst, []) AS top_disliked
FROM x LEFT JOIN l a ON a.day = x.day AND a.side = 'like' LEFT JOIN l b ON b.day = x.day AND b.side = 'dislike'"""

_SNAPSHOT_SELECT = """SELECT s.d AS day, CAST(COALESCE(k.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(COALESCE(k.orders, 0) AS BIGINT) AS orders, COALESCE(k.avg_order_value, 0.0) AS avg_order_value,
       COALESCE(e.best_item, 'N/A') AS best_item, CAST(COALESCE(e.best_quantity, 0) AS BIGINT) AS best_quantity,
       COALESCE(e.least_item, 'N/A') AS least_item, COALESCE(t10.top10, []) AS top10,
       CAST(COALESCE(k.returning_orders, 0) AS BIGINT) AS returning_orders, CAST(COALESCE(k.new_orders, 0) AS BIGINT) AS new_orders
FROM s LEFT JOIN k ON k.day = s.d
LEFT JOIN (SELECT day, arg_min(item, rank) AS best_item, arg_min(quantity, rank) AS best_quantity,
                  arg_max(item, rank) AS least_item FROM rk GROUP BY day) e ON e.day = s.d
LEFT JOIN (SELECT day, list(struct_pack(rank := rank, item := item, quantity := quantity) ORDER BY rank) AS top10
           FROM rk WHERE rank <= 10 GROUP BY day) t10 ON t10.day = s.d"""

DAILY_SNAPSHOT_SQL = f"""{baskets.TOKENS_CTE}, {baskets.COUNTS_CTES}, {sales.KPIS_CTES},
s AS (SELECT MAX(day) AS d FROM db)
{_SNAPSHOT_SELECT}"""

YESTERDAY_REPORT_SQL = DAILY_SNAPSHOT_SQL

DAY_HEALTH_CTES = f"""{sales.KPIS_CTES}, tf AS ({TYPED_FEEDBACK_SQL}), df AS (SELECT * FROM tf WHERE day IS NOT NULL),
{feedback._DAILY},
bd AS (SELECT MIN(day) AS f, MAX(day) AS l FROM tb),
dd AS (SELECT CAST(g AS DATE) AS day FROM bd, generate_series(CAST(bd.f AS TIMESTAMP), CAST(bd.l AS TIMESTAMP), INTERVAL 1 DAY) AS q(g)
       WHERE bd.f IS NOT NULL),
dh AS (SELECT dd.day, k.day IS NOT NULL AS has_sales, x.day IS NOT NULL AS has_feedback,
              k.revenue, k.orders, k.avg_order_value, k.returning_orders, x.surveys, x.nps, x.complaint_pct, x.complaints
       FROM dd LEFT JOIN k ON k.day = dd.day LEFT JOIN x ON x.day = dd.day)"""

DAY_HEALTH_SQL = f"""{sales.BILLS_CTE}, {DAY_HEALTH_CTES}
SELECT day, has_sales, has_feedback, revenue, orders, avg_order_value, returning_orders, surveys, nps, complaint_pct FROM dh"""

FORMAT_METRICS_SQL = f"""{sales.BILLS_CTE}, {DAY_HEALTH_CTES}
SELECT day,
       '₹' || format('{{:,.0f}}', CAST(revenue AS DOUBLE)) AS revenue_text,
       CAST(orders AS VARCHAR) AS orders_text,
       '₹' || format('{{:,.0f}}', avg_order_value) AS aov_text,
       format('{{:,.0f}}', nps) AS nps_text,
       CAST(complaints AS VARCHAR) || ' Total' AS complaints_text,
       format('{{:.1f}}', complaint_pct) || '%' AS complaint_pct_text
FROM dh"""

TREND_LABELS_SQL = f"""{sales.BILLS_CTE}, {sales.KPIS_CTES}
SELECT day,
       CASE WHEN revenue_diff >= 0 THEN '▲' ELSE '▼' END || ' ₹' || format('{{:,.0f}}', abs(CAST(revenue_diff AS DOUBLE)))
         || ' (' || CASE WHEN revenue_diff >= 0 THEN '+' ELSE '-' END || format('{{:.1f}}', abs(revenue_pct)) || '%)'
         AS revenue_trend,
       CASE WHEN orders_diff >= 0 THEN '▲' ELSE '▼' END || ' ' || CAST(abs(orders_diff) AS VARCHAR) || ' orders ('
         || CASE WHEN orders_diff >= 0 THEN '+' ELSE '-' END || format('{{:.1f}}', abs(orders_pct)) || '%)' AS orders_trend
FROM k"""

DAILY_SUMMARY_TEXT_SQL = f"""{baskets.TOKENS_CTE}, {baskets.COUNTS_CTES}, {sales.KPIS_CTES},
be AS (SELECT day, arg_min(item, rank) AS best_item FROM rk GROUP BY day)
SELECT k.day,
       'On ' || strftime(k.day, '%Y-%m-%d') || ', ' || CAST(k.orders AS VARCHAR) || ' orders generated ₹'
       || format('{{:,.0f}}', CAST(k.revenue AS DOUBLE)) || ' ('
       || CASE WHEN k.revenue_diff >= 0 THEN '▲' ELSE '▼' END || ' ' || format('{{:.1f}}', abs(k.revenue_pct))
       || '% vs yesterday). The top-performing item was ' || COALESCE(be.best_item, 'N/A')
       || '. Retention stood at ' || CAST(k.returning_orders AS VARCHAR) || ' returning vs '
       || CAST(k.new_orders AS VARCHAR) || ' new customers.' AS summary
FROM k LEFT JOIN be ON be.day = k.day"""

SALES_LIST_TEXT_SQL = f"""{baskets.TOKENS_CTE}, {baskets.COUNTS_CTES}, {baskets.PAIRS_CTES},
tt AS (SELECT day, string_agg(CAST(rank AS VARCHAR) || '. ' || item || ' (' || CAST(quantity AS VARCHAR) || ' units)', chr(10)
                              ORDER BY rank) AS top_text FROM rk WHERE rank <= 3 GROUP BY day),
bt AS (SELECT day, string_agg(item || ' (' || CAST(quantity AS VARCHAR) || ' units)', chr(10) ORDER BY rank) AS bottom_text
       FROM rk WHERE rank > n - 3 GROUP BY day),
pt AS (SELECT day, string_agg(item_a || ' + ' || item_b || ' (' || CAST(baskets AS VARCHAR) || ' times)', chr(10) ORDER BY rank)
              AS pairs_text
       FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY baskets DESC, first_row_id, item_a, item_b) AS rank FROM pc)
       WHERE rank <= 4 GROUP BY day)
SELECT d.day, COALESCE(tt.top_text, '') AS top_text, COALESCE(bt.bottom_text, '') AS bottom_text,
       COALESCE(pt.pairs_text, '') AS pairs_text
FROM (SELECT DISTINCT day FROM db) d LEFT JOIN tt USING (day) LEFT JOIN bt USING (day) LEFT JOIN pt USING (day)"""

FEEDBACK_LIST_TEXT_SQL = f"""{feedback.FEEDBACK_CTE},
mn AS (SELECT day, 'like' AS side, liked_item AS item, COUNT(*) AS mentions, MIN(row_id) AS first_row_id
       FROM df WHERE liked_item IS NOT NULL GROUP BY day, liked_item
       UNION ALL
       SELECT day, 'dislike', disliked_item, COUNT(*), MIN(row_id)
       FROM df WHERE disliked_item IS NOT NULL GROUP BY day, disliked_item),
r AS (SELECT *, row_number() OVER (PARTITION BY day, side ORDER BY mentions DESC, first_row_id) AS rank FROM mn),
l AS (SELECT day, side, string_agg('• ' || item || ' (' || CAST(mentions AS VARCHAR) || ' mentions)', chr(10) ORDER BY rank) AS txt
      FROM r WHERE rank <= 3 GROUP BY day, side)
SELECT d.day, COALESCE(a.txt, 'No data') AS liked_text, COALESCE(b.txt, 'No negative feedback!') AS disliked_text
FROM (SELECT DISTINCT day FROM df) d LEFT JOIN l a ON a.day = d.day AND a.side = 'like'
LEFT JOIN l b ON b.day = d.day AND b.side = 'dislike'"""

DISH_FEEDBACK_VS_SALES_SQL = f"""{baskets.TOKENS_CTE}, {baskets.COUNTS_CTES}, tf AS ({TYPED_FEEDBACK_SQL}),
df AS (SELECT * FROM tf WHERE day IS NOT NULL),
lk AS (SELECT day, liked_item AS item, COUNT(*) AS liked FROM df WHERE liked_item IS NOT NULL GROUP BY ALL),
dk AS (SELECT day, disliked_item AS item, COUNT(*) AS disliked FROM df WHERE disliked_item IS NOT NULL GROUP BY ALL),
keys AS (SELECT day, item FROM cnt UNION SELECT day, item FROM lk UNION SELECT day, item FROM dk)
SELECT keys.day, keys.item, CAST(COALESCE(cnt.quantity, 0) AS BIGINT) AS units_sold,
       CAST(COALESCE(lk.liked, 0) AS BIGINT) AS liked, CAST(COALESCE(dk.disliked, 0) AS BIGINT) AS disliked
FROM keys LEFT JOIN cnt USING (day, item) LEFT JOIN lk USING (day, item) LEFT JOIN dk USING (day, item)"""

COMPLAINT_BILLS_SQL = f"""{sales.BILLS_CTE}, tf AS ({TYPED_FEEDBACK_SQL}),
c AS (SELECT row_id AS call_row_id, day AS call_day, outlet_id, order_id, complaint_details,
             TRY_CAST(NULLIF(regexp_extract({sql_strip("order_id")}, '^B([0-9]+)$', 1), '') AS BIGINT) AS bill_row_id
      FROM tf WHERE upper(complaint_flag) = 'YES')
SELECT c.call_row_id, c.call_day, c.outlet_id, c.order_id, c.complaint_details, c.bill_row_id,
       tb.outlet_id AS bill_outlet_id, tb.day AS bill_day, tb.amount, tb.items
FROM c LEFT JOIN tb ON tb.row_id = c.bill_row_id"""

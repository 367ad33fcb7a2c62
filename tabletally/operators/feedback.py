"""Customer-experience figures from survey calls: Net Promoter Score, complaints,
service ratings and dish mentions.

All daily figures come from one aggregation per grain (``count_if`` and
``avg`` side by side), so the calls are scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletally.functions.columns import RATING_PILLARS, categorize, complaint_alert, nps_band, safe_ratio, strip_whitespace
from tabletally.operators.common import rank_within
from tabletally.schema import RATING_COLUMNS
from tabletally.sources.tables import TYPED_FEEDBACK_SQL

# Themes of complaint texts, with the keywords that name them; the first match wins.
COMPLAINT_THEMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Wrong order", ("wrong", "missed")),
    ("Staff", ("staff", "rude", "waiter")),
    ("Delay", ("wait", "slow")),
    ("Billing", ("bill", "charge")),
    ("Premises", ("clean", "chair", "not working", "parking")),
    ("Food", ("cold", "spicy", "burnt", "portion", "hair")),
)


def dated_calls(fb: DataFrame) -> DataFrame:
    """Calls with a day; undated calls take part in no daily figure."""
    return fb.where(F.col("day").isNotNull())


def with_bills(fb: DataFrame, bills: DataFrame) -> DataFrame:
    """Calls with the columns of the bill that their order id names: ``B`` and its ``row_id``, white space around it ignored.

    Calls that name none of the ``bills`` are left out, those with other texts before
    the join, so that a common one does not end up in a single task.
    """
    named = fb.withColumn("bill", strip_whitespace("order_id")).where(F.col("bill").rlike("^B[0-9]+$"))
    return named.join(bills.withColumn("bill", F.concat(F.lit("B"), "row_id")).drop("row_id"), "bill").drop("bill")


def is_complaint(flag: Column | str = "complaint_flag") -> Column:
    """The flag upper-cased (not trimmed) equals exactly ``YES``; null is no complaint."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(F.upper(c) == F.lit("YES"), F.lit(False))


def daily_feedback(fb: DataFrame, by: Sequence[str] = (), threshold: float = 10.0) -> DataFrame:
    """All headline experience figures per ``(*by, day)`` in one aggregation.

    Buckets follow the survey's thresholds: promoters score at least 9,
    passives 7 to 8, detractors at most 6; other values (6.5, 8.5, null) are
    in no bucket but still count as calls.
    """
    s = F.col("score")
    agg = dated_calls(fb).groupBy(*by, "day").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(s >= 9).alias("promoters"),
        F.count_if((s >= 7) & (s <= 8)).alias("passives"),
        F.count_if(s <= 6).alias("detractors"),
        F.count_if(is_complaint()).alias("complaints"),
        *[F.avg(c).alias(c) for c in RATING_COLUMNS],
    )
    nps = safe_ratio(F.col("promoters") - F.col("detractors"), "surveys", 100.0)
    pct = safe_ratio("complaints", "surveys", 100.0)
    return agg.select(
        *by,
        "day",
        "surveys",
        "promoters",
        "passives",
        "detractors",
        nps.alias("nps"),
        "complaints",
        pct.alias("complaint_pct"),
        nps_band(nps).alias("nps_band"),
        complaint_alert(pct, threshold).alias("complaint_alert"),
        *RATING_COLUMNS,
    )


def survey_count(fb: DataFrame) -> DataFrame:
    """``(day, surveys)``: calls per day, with or without a score."""
    return dated_calls(fb).groupBy("day").agg(F.count(F.lit(1)).alias("surveys"))


def nps_buckets(fb: DataFrame) -> DataFrame:
    """``(day, promoters, passives, detractors)``."""
    return daily_feedback(fb).select("day", "promoters", "passives", "detractors")


def net_promoter_score(fb: DataFrame) -> DataFrame:
    """``(day, nps)``: (promoters - detractors) / calls * 100."""
    return daily_feedback(fb).select("day", "nps")


def complaint_rate(fb: DataFrame) -> DataFrame:
    """``(day, complaints, complaint_pct)``."""
    return daily_feedback(fb).select("day", "complaints", "complaint_pct")


def nps_bands(fb: DataFrame) -> DataFrame:
    """``(day, nps, nps_band)``."""
    return daily_feedback(fb).select("day", "nps", "nps_band")


def complaint_alerts(fb: DataFrame, threshold: float = 10.0) -> DataFrame:
    """``(day, complaint_pct, complaint_alert)``: rate strictly above ``threshold``."""
    return daily_feedback(fb, threshold=threshold).select("day", "complaint_pct", "complaint_alert")


def rating_means(fb: DataFrame, pillars: Sequence[tuple[str, str]] = RATING_PILLARS) -> DataFrame:
    """``(day, pillar, mean_rating)``: one row per day and ``(label, column)`` pillar,
    each mean skipping only its own nulls."""
    means = dated_calls(fb).groupBy("day").agg(*[F.avg(c).alias(label) for label, c in pillars])
    return means.unpivot("day", [label for label, _ in pillars], "pillar", "mean_rating")


def complaints(fb: DataFrame) -> DataFrame:
    """Every call that counts as a complaint, all columns, undated calls included."""
    return fb.where(is_complaint())


def complaint_log(fb: DataFrame) -> DataFrame:
    """``(row_id, day, order_id, complaint_details)`` for complaints naming both, dated."""
    return complaints(fb).where(
        F.col("day").isNotNull() & F.col("order_id").isNotNull() & F.col("complaint_details").isNotNull()
    ).select("row_id", "day", "order_id", "complaint_details")


def complaint_themes(
    fb: DataFrame, rules: Sequence[tuple[str, Sequence[str]]] = COMPLAINT_THEMES, default: str = "Other"
) -> DataFrame:
    """``(day, theme, complaints, share_pct)``: the day's complaints by the first theme with a matching keyword."""
    themed = dated_calls(complaints(fb)).withColumn("theme", categorize("complaint_details", rules, default))
    counts = themed.groupBy("day", "theme").agg(F.count(F.lit(1)).alias("complaints"))
    total = F.sum("complaints").over(Window.partitionBy("day"))
    return counts.withColumn("share_pct", safe_ratio("complaints", total, 100.0))


def mentions(fb: DataFrame, column: str) -> DataFrame:
    """``(day, item, mentions, first_row_id)``: the whole cell is the key, no cleaning."""
    return (
        dated_calls(fb)
        .where(F.col(column).isNotNull())
        .groupBy("day", F.col(column).alias("item"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.min("row_id").alias("first_row_id"))
    )


def liked_mentions(fb: DataFrame) -> DataFrame:
    return mentions(fb, "liked_item")


def disliked_mentions(fb: DataFrame) -> DataFrame:
    return mentions(fb, "disliked_item")


def top_mentions(fb: DataFrame, column: str, k: int = 3) -> DataFrame:
    """``(day, rank, item, mentions)`` for the ``k`` most named dishes per day."""
    ranked = rank_within(mentions(fb, column), ["day"], [F.desc("mentions"), F.asc("first_row_id")])
    return ranked.where(F.col("rank") <= k).select("day", "rank", "item", "mentions")


def most_liked_items(fb: DataFrame, k: int = 3) -> DataFrame:
    return top_mentions(fb, "liked_item", k)


def most_disliked_items(fb: DataFrame, k: int = 3) -> DataFrame:
    return top_mentions(fb, "disliked_item", k)


# Reference SQL (DuckDB) over the raw ``feedback_calls`` view, for the tests.
FEEDBACK_CTE = f"WITH tf AS ({TYPED_FEEDBACK_SQL}), df AS (SELECT * FROM tf WHERE day IS NOT NULL)"

_DAILY = """d AS (SELECT day, CAST(COUNT(*) AS BIGINT) AS surveys,
                CAST(COUNT(*) FILTER (WHERE score >= 9) AS BIGINT) AS promoters,
                CAST(COUNT(*) FILTER (WHERE score >= 7 AND score <= 8) AS BIGINT) AS passives,
                CAST(COUNT(*) FILTER (WHERE score <= 6) AS BIGINT) AS detractors,
                CAST(COUNT(*) FILTER (WHERE upper(complaint_flag) = 'YES') AS BIGINT) AS complaints,
                AVG(food_quality) AS food_quality, AVG(ambiance) AS ambiance, AVG(service_speed) AS service_speed,
                AVG(staff_hospitality) AS staff_hospitality, AVG(menu_knowledge) AS menu_knowledge
         FROM df GROUP BY day),
m AS (SELECT *, CAST(promoters - detractors AS DOUBLE) / CAST(surveys AS DOUBLE) * 100 AS nps,
             CAST(complaints AS DOUBLE) / CAST(surveys AS DOUBLE) * 100 AS complaint_pct FROM d),
x AS (SELECT *, CASE WHEN nps > 50 THEN 'good' WHEN nps > 0 THEN 'fair' ELSE 'poor' END AS nps_band,
             complaint_pct > 10 AS complaint_alert FROM m)"""

DAILY_FEEDBACK_CTE = f"{FEEDBACK_CTE}, {_DAILY}"

SURVEY_COUNT_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, surveys FROM x"
NPS_BUCKETS_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, promoters, passives, detractors FROM x"
NET_PROMOTER_SCORE_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, nps FROM x"
COMPLAINT_RATE_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, complaints, complaint_pct FROM x"
NPS_BAND_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, nps, nps_band FROM x"
COMPLAINT_ALERT_SQL = f"{DAILY_FEEDBACK_CTE} SELECT day, complaint_pct, complaint_alert FROM x"
RATING_MEANS_SQL = f"""{DAILY_FEEDBACK_CTE}
SELECT day, 'Food' AS pillar, food_quality AS mean_rating FROM x
UNION ALL SELECT day, 'Ambiance', ambiance FROM x
UNION ALL SELECT day, 'Service', service_speed FROM x
UNION ALL SELECT day, 'Hospitality', staff_hospitality FROM x
UNION ALL SELECT day, 'Menu Knowledge', menu_knowledge FROM x"""
COMPLAINTS_SQL = f"{FEEDBACK_CTE} SELECT * FROM tf WHERE upper(complaint_flag) = 'YES'"
COMPLAINT_THEMES_SQL = f"""{FEEDBACK_CTE},
th AS (SELECT day, CASE WHEN regexp_matches(lower(complaint_details), 'wrong|missed') THEN 'Wrong order'
                        WHEN regexp_matches(lower(complaint_details), 'staff|rude|waiter') THEN 'Staff'
                        WHEN regexp_matches(lower(complaint_details), 'wait|slow') THEN 'Delay'
                        WHEN regexp_matches(lower(complaint_details), 'bill|charge') THEN 'Billing'
                        WHEN regexp_matches(lower(complaint_details), 'clean|chair|not working|parking') THEN 'Premises'
                        WHEN regexp_matches(lower(complaint_details), 'cold|spicy|burnt|portion|hair') THEN 'Food'
                        ELSE 'Other' END AS theme
       FROM df WHERE upper(complaint_flag) = 'YES')
SELECT day, theme, CAST(COUNT(*) AS BIGINT) AS complaints,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY day) * 100 AS share_pct
FROM th GROUP BY day, theme"""
COMPLAINT_LOG_SQL = f"""{FEEDBACK_CTE}
SELECT row_id, day, order_id, complaint_details FROM df
WHERE upper(complaint_flag) = 'YES' AND order_id IS NOT NULL AND complaint_details IS NOT NULL"""


def _mentions_sql(column: str) -> str:
    return f"""{FEEDBACK_CTE},
mn AS (SELECT day, {column} AS item, CAST(COUNT(*) AS BIGINT) AS mentions, MIN(row_id) AS first_row_id
       FROM df WHERE {column} IS NOT NULL GROUP BY day, {column})"""


LIKED_MENTIONS_SQL = f"{_mentions_sql('liked_item')} SELECT day, item, mentions, first_row_id FROM mn"
DISLIKED_MENTIONS_SQL = f"{_mentions_sql('disliked_item')} SELECT day, item, mentions, first_row_id FROM mn"


def _top_mentions_sql(column: str, k: int = 3) -> str:
    return f"""{_mentions_sql(column)},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, first_row_id) AS BIGINT) AS rank FROM mn)
SELECT day, rank, item, mentions FROM r WHERE rank <= {k}"""


MOST_LIKED_ITEMS_SQL = _top_mentions_sql("liked_item")
MOST_DISLIKED_ITEMS_SQL = _top_mentions_sql("disliked_item")

EXPERIENCE_REPORT_BY_OUTLET_SQL = DAILY_FEEDBACK_CTE.replace("GROUP BY day", "GROUP BY outlet_id, day").replace(
    "d AS (SELECT day,", "d AS (SELECT outlet_id, day,"
) + """
SELECT outlet_id, day, surveys, promoters, detractors, nps, complaints, complaint_pct, nps_band, complaint_alert,
       food_quality, ambiance, service_speed, staff_hospitality, menu_knowledge FROM x"""


def mention_counts(fb: DataFrame) -> DataFrame:
    """``(day, kind, item, mentions, first_row_id)`` for both kinds (``like``, ``dislike``) in one pass.

    Each call yields up to two tagged rows, its liked and its disliked dish.
    """
    tagged = F.filter(
        F.array(
            F.struct(F.lit("like").alias("kind"), F.col("liked_item").alias("item")),
            F.struct(F.lit("dislike").alias("kind"), F.col("disliked_item").alias("item")),
        ),
        lambda x: x["item"].isNotNull(),
    )
    return (
        dated_calls(fb)
        .select("day", "row_id", F.inline(tagged))
        .groupBy("day", "kind", "item")
        .agg(F.count(F.lit(1)).alias("mentions"), F.min("row_id").alias("first_row_id"))
    )


def mention_summary(fb: DataFrame, k: int = 3) -> DataFrame:
    """``(day, top_liked, top_disliked)``: the ``k`` most named dishes of each kind, in rank order."""
    counts = mention_counts(fb)
    ranked = rank_within(counts, ["day", "kind"], [F.desc("mentions"), F.asc("first_row_id")]).where(
        F.col("rank") <= k
    )

    def listed(kind: str):
        entry = F.struct(F.col("rank"), F.col("item"), F.col("mentions"))
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, entry)))

    return ranked.groupBy("day").agg(listed("like").alias("top_liked"), listed("dislike").alias("top_disliked"))

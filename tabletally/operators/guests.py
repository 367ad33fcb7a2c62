"""Real guests behind the phone spellings: their profiles and their chance of coming back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletally.operators import baskets, feedback
from tabletally.operators.baskets import TOKENS_CTE
from tabletally.operators.days import last_bill_day
from tabletally.operators.sales import dated
from tabletally.schema import MONEY_SUM
from tabletally.sources.tables import TYPED_FEEDBACK_SQL, sql_strip

# Days of history that tell how often a guest comes.
HABIT_DAYS = 180
# Guests of like habits are trusted over the average once there are many more than this.
PRIOR_GUESTS = 10


def guest_key(customer: Column | str = "customer") -> Column:
    """The last ten digits of a customer key, so that prefixes and dashes do not matter; null without digits."""
    number = F.regexp_replace(customer, r"\.0\z", "")
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(digits != "", F.right(digits, F.lit(10)))


def guest_bills(tx: DataFrame) -> DataFrame:
    """Dated bills of known guests, with their ``guest``."""
    return dated(tx).withColumn("guest", guest_key()).where(F.col("guest").isNotNull())


def guest_profiles(tx: DataFrame, fb: DataFrame) -> DataFrame:
    """One row per guest: visits, spending, favourite dish, survey calls and complaints.

    A call belongs to the guest whose bill its order id names.  The favourite dish has
    the most units; of equal ones it is the one ordered first.  A guest on very many
    bills shrinks to a row per day and a row per dish before the shuffle.
    """
    bills = guest_bills(tx)
    visits = bills.groupBy("guest", "customer", "day").agg(F.count(F.lit(1)).alias("bills"), F.sum("amount").alias("spend"))
    profiles = visits.groupBy("guest").agg(
        F.count_distinct("customer").alias("spellings"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("visits"),
        F.sum("bills").alias("bills"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_SUM).alias("spend"),
    )
    units = baskets.explode_items(bills, by=["guest"]).where(F.col("item") != "").groupBy("guest", "item")
    dishes = units.agg(F.count(F.lit(1)).alias("units"), F.min(baskets.place()).alias("first"))
    favourites = dishes.groupBy("guest").agg(F.max_by("item", F.struct("units", -F.col("first"))).alias("favourite_item"))
    scored = F.when(F.col("score").isNotNull(), F.struct("ts", "row_id", "score"))
    heard = feedback.with_bills(feedback.dated_calls(fb), bills.select("row_id", "guest")).groupBy("guest").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(feedback.is_complaint()).alias("complaints"), F.max(scored).alias("latest")
    )
    return profiles.join(favourites, "guest", "left").join(heard, "guest", "left").select(
        *profiles.columns,
        "favourite_item",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("calls", "complaints")],
        F.col("latest.score").alias("last_score"),
    )


def guest_return_chance(tx: DataFrame, days: int = 30, lessons: int = 6) -> DataFrame:
    """``(guest, as_of, returned, chance)``: how likely each guest comes back within ``days`` days.

    There is a row for the last day with bills and one for ``days`` days before it, for
    which ``returned`` tells what happened.  The chance is the share of guests of like
    habits (time since the last visit, visits in the last half year) who came back after
    up to ``lessons`` earlier dates.  It uses no visit after its own date.  Without any
    earlier date it is one half.
    """
    last = last_bill_day(tx)
    visits = guest_bills(tx).select("guest", "day").distinct().select("guest", F.date_diff(last, "day").alias("ago"))
    ago = F.col("ago")

    def habits(step: int) -> Column:
        """What is known about a guest ``step`` times ``days`` days before the last day."""
        then = step * days
        return F.struct(
            F.lit(step).alias("step"),
            (F.min(F.when(ago >= then, ago)) - then).alias("since"),
            F.count_if((ago >= then) & (ago < then + HABIT_DAYS)).alias("visits"),
            (F.count_if((ago < then) & (ago >= then - days)) > 0).alias("returned"),
        )

    known = visits.groupBy("guest").agg(F.array(*[habits(s) for s in range(lessons + 2)]).alias("dates"))
    rows = known.select("guest", F.inline("dates")).where(F.col("since").isNotNull())
    # Like habits: equal powers of two in both figures, so there are a few hundred kinds at most.
    kind = F.floor(F.log2(F.col("visits") + 1)) * 100 + F.floor(2 * F.log2(F.col("since") + 1))
    rows = rows.withColumn("kind", kind.cast("int"))
    seen = rows.where(F.col("step") > 0).groupBy("step", "kind").agg(
        F.count(F.lit(1)).alias("guests"), F.count_if("returned").alias("back")
    )
    teaches = F.explode(F.filter(F.array(F.lit(0), F.lit(1)), lambda s: (s < F.col("step")) & (s + lessons >= F.col("step"))))
    kinds = seen.select(teaches.alias("step"), "kind", "guests", "back").groupBy("step", "kind").agg(
        F.sum("guests").alias("guests"), F.sum("back").alias("back")
    )
    everyone = Window.partitionBy("step")
    average = F.sum("back").over(everyone) / F.sum("guests").over(everyone)
    kinds = kinds.withColumn("average", average).withColumn(
        "chance", (F.col("back") + PRIOR_GUESTS * F.col("average")) / (F.col("guests") + PRIOR_GUESTS)
    )
    # Two rows at most.
    chances = kinds.groupBy("step").agg(
        F.max("average").alias("average"), F.map_from_entries(F.collect_list(F.struct("kind", "chance"))).alias("chances")
    )
    asked = rows.where(F.col("step") < 2).join(F.broadcast(chances), "step", "left")
    return asked.select(
        "guest",
        F.date_sub(last, F.col("step") * days).alias("as_of"),
        F.when(F.col("step") > 0, F.col("returned")).alias("returned"),
        F.coalesce(F.try_element_at("chances", "kind"), "average", F.lit(0.5)).alias("chance"),
    )


# Reference SQL (DuckDB) over the raw views, for the tests.
_GUESTS_CTES = f"""{TOKENS_CTE},
d AS (SELECT *, regexp_replace(regexp_replace(customer, '\\.0$', ''), '[^0-9]', '', 'g') AS digits FROM db),
g AS (SELECT *, right(digits, 10) AS guest FROM d WHERE digits <> '')"""

GUEST_PROFILES_SQL = f"""{_GUESTS_CTES}, tf AS ({TYPED_FEEDBACK_SQL}),
p AS (SELECT guest, COUNT(DISTINCT customer) AS spellings, MIN(day) AS first_day, MAX(day) AS last_day,
             COUNT(DISTINCT day) AS visits, COUNT(*) AS bills, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS spend
      FROM g GROUP BY guest),
u AS (SELECT guest, item, COUNT(*) AS units, MIN((tok.row_id, pos)) AS first
      FROM tok JOIN g ON g.row_id = tok.row_id WHERE item <> '' GROUP BY guest, item),
v AS (SELECT guest, item FROM u QUALIFY row_number() OVER (PARTITION BY guest ORDER BY units DESC, first) = 1),
c AS (SELECT guest, COUNT(*) AS calls, COUNT(*) FILTER (WHERE upper(complaint_flag) = 'YES') AS complaints,
             arg_max(score, (tf.ts, tf.row_id)) FILTER (WHERE score IS NOT NULL) AS last_score
      FROM tf JOIN g ON {sql_strip("order_id")} = 'B' || g.row_id WHERE tf.day IS NOT NULL GROUP BY guest)
SELECT p.*, v.item AS favourite_item, COALESCE(calls, 0) AS calls, COALESCE(complaints, 0) AS complaints, last_score
FROM p LEFT JOIN v ON v.guest = p.guest LEFT JOIN c ON c.guest = p.guest"""

# Who came back; the chance itself is an estimate.
GUESTS_RETURNED_SQL = f"""{_GUESTS_CTES}, l AS (SELECT MAX(day) AS l FROM db),
a AS (SELECT DISTINCT guest, l, l - k AS as_of FROM g, l, (VALUES (0), (30)) AS v(k) WHERE day <= l - k)
SELECT guest, as_of, CASE WHEN as_of < l THEN EXISTS (
         SELECT 1 FROM g WHERE g.guest = a.guest AND g.day > a.as_of AND g.day <= a.as_of + 30) END AS returned
FROM a"""

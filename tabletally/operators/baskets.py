"""Basket analysis: dish tokens, units per dish, rankings, categories and pairs.

Baskets are parsed with native array functions (``split``, ``transform``,
``array_distinct``, ``array_sort``), exploded once, and aggregated with
partial combining, so a dish that leads every day costs one row per task and
day before the shuffle.  Rankings run as windows partitioned by day over
aggregated ``(day, dish)`` rows only, never over bills.

Ties are broken by first appearance in the day: the smallest
``(row_id, pos)`` at which the dish (or category) occurs, which makes every
ranking independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletally.functions.columns import (
    DEFAULT_CATEGORY,
    DEFAULT_CATEGORY_RULES,
    categorize,
    safe_ratio,
    split_items,
)
from tabletally.operators.common import null_safe_join, rank_within
from tabletally.operators.sales import BILLS_CTE, dated
from tabletally.sources.tables import sql_strip

# Parts of a day that are ranked on their own before the day is.
RANKING_PARTS = 16
# More than the largest position of a dish in a bill.
POSITIONS = 1 << 31


def split_baskets(tx: DataFrame) -> DataFrame:
    """``(row_id, tokens, n_tokens)``: each bill's basket as an array of tokens."""
    tokens = split_items("items")
    return tx.select(
        "row_id",
        tokens.alias("tokens"),
        F.coalesce(F.size(tokens), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def explode_items(tx: DataFrame, keep_missing: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """``(row_id, day, pos, item)``: one row per dish token, 0-based ``pos``.

    With ``keep_missing`` a bill with a null basket keeps one row whose
    ``pos`` and ``item`` are null.
    """
    explode = F.posexplode_outer if keep_missing else F.posexplode
    return tx.select(*by, "row_id", "day", explode(split_items("items")).alias("pos", "item")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def place(row_id: str = "row_id", pos: str = "pos") -> Column:
    """``(row_id, pos)`` as one number in the same order.

    A hash aggregation can keep the minimum of a number, but not of a struct.
    """
    return F.col(row_id).cast("decimal(20,0)") * F.lit(POSITIONS).cast("decimal(10,0)") + F.col(pos).cast("decimal(10,0)")


def item_counts(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(day, item, quantity, first_row_id, first_pos)`` over dated bills.

    Every token is one unit; a dish repeated in a bill counts each time.
    """
    units = explode_items(dated(tx), by=by)
    return (
        units.groupBy(*by, "day", "item")
        .agg(F.count(F.lit(1)).alias("quantity"), F.min(place()).alias("first"))
        .withColumn("first_pos", F.pmod("first", F.lit(POSITIONS)).cast("bigint"))
        .withColumn("first_row_id", F.expr(f"(first - first_pos) div {POSITIONS}"))
        .select(*by, "day", "item", "quantity", "first_row_id", "first_pos")
    )


def _item_order():
    return [F.desc("quantity"), F.asc("first_row_id"), F.asc("first_pos")]


def item_ranks(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(day, item, quantity, rank)``: best to worst seller, ranks 1..n per day."""
    counts = item_counts(tx, by)
    return rank_within(counts, [*by, "day"], _item_order()).select(*by, "day", "item", "quantity", "rank")


def top_items(tx: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """``(day, rank, item, quantity)`` for the ``k`` best sellers of each day.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``k`` rows per day and task are exchanged.
    """
    counts = item_counts(tx, by)
    ranked = rank_within(counts, [*by, "day"], _item_order())
    return ranked.where(F.col("rank") <= k).select(*by, "day", "rank", "item", "quantity")


def bottom_items(tx: DataFrame, k: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """``(day, position, item, quantity)``: the ``k`` worst sellers, listed best to worst.

    Taken as the first ``k`` rows of the fully reversed order, then numbered
    forwards, so the day's worst seller has the last position.
    """
    counts = item_counts(tx, by)
    reverse = [F.asc("quantity"), F.desc("first_row_id"), F.desc("first_pos")]
    tail = rank_within(counts, [*by, "day"], reverse, "from_end").where(F.col("from_end") <= k)
    numbered = rank_within(tail, [*by, "day"], [F.desc("from_end")], "position")
    return numbered.select(*by, "day", "position", "item", "quantity")


def best_and_least_item(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(day, best_item, best_quantity, least_item)`` for every day with a bill.

    ``'N/A'``, 0 and ``'N/A'`` when the day's baskets are all missing.
    """
    ranked = item_ranks(tx, by)
    ends = ranked.groupBy(*by, "day").agg(
        F.min_by("item", "rank").alias("best_item"),
        F.min_by("quantity", "rank").alias("best_quantity"),
        F.max_by("item", "rank").alias("least_item"),
    )
    days = dated(tx).select(*by, "day").distinct()
    j = days.join(ends, [*by, "day"], "left")
    return j.select(
        *by,
        "day",
        F.coalesce("best_item", F.lit("N/A")).alias("best_item"),
        F.coalesce("best_quantity", F.lit(0)).cast("bigint").alias("best_quantity"),
        F.coalesce("least_item", F.lit("N/A")).alias("least_item"),
    )


def categorize_items(
    tx: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """``(item, category)`` for every distinct dish token over all bills."""
    items = explode_items(tx).select("item").distinct()
    return items.select("item", categorize("item", rules, default).alias("category"))


def category_volume(
    tx: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
    count_missing: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(day, category, quantity, rank)``: units per menu category, ranked per day.

    With ``count_missing`` a bill whose basket is null adds one unit of the
    fallback category at position 0, so every bill shows in the mix.
    """
    units = explode_items(dated(tx), keep_missing=count_missing, by=by)
    category = F.when(F.col("item").isNull(), F.lit(default)).otherwise(categorize("item", rules, default))
    counted = (
        units.select(*by, "day", "row_id", F.coalesce("pos", F.lit(0)).alias("pos"), category.alias("category"))
        .groupBy(*by, "day", "category")
        .agg(F.count(F.lit(1)).alias("quantity"), F.min(place()).alias("first"))
    )
    ranked = rank_within(counted, [*by, "day"], [F.desc("quantity"), F.asc("first")])
    return ranked.select(*by, "day", "category", "quantity", "rank")


def outlet_item_mix(
    tx: DataFrame,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Units per outlet, day and dish, with their share of the outlet's and of the whole chain's units.

    A bill with a missing basket is one unit of a null dish in the fallback
    category.  Only units already summed per dish and per day cover the whole chain,
    so no task gets all outlets' dishes of a day.
    """
    units = explode_items(dated(tx), keep_missing=True, by=["outlet_id"])
    counts = units.groupBy("outlet_id", "day", "item").agg(F.count(F.lit(1)).alias("units"))
    category = F.when(F.col("item").isNull(), F.lit(default)).otherwise(categorize("item", rules, default))

    dishes = counts.groupBy("day", "item").agg(F.sum("units").alias("dish_units"))
    whole_days = dishes.groupBy("day").agg(F.sum("dish_units").alias("chain_units"))
    chain = null_safe_join(counts, dishes.join(whole_days, "day"), ["day", "item"], "inner")

    def total(*keys):
        return F.sum("units").over(Window.partitionBy("outlet_id", "day", *keys))

    return chain.withColumn("category", category).select(
        "outlet_id",
        "day",
        "item",
        "category",
        "units",
        total("category").alias("category_units"),
        safe_ratio("units", total(), 100.0).alias("share_pct"),
        safe_ratio("dish_units", "chain_units", 100.0).alias("chain_share_pct"),
    )


def explode_pairs(tx: DataFrame, keep: Sequence[str] = ("row_id", "day")) -> DataFrame:
    """``(*keep, item_a, item_b)``: one row per unordered pair of distinct dishes of a bill.

    The bill's distinct dishes are sorted by code point; each dish at
    position ``i`` is paired with every dish after it.  Two generators inside
    the row — no self-join, no nested lambdas — so a bill with ``n`` distinct
    dishes gives ``n(n-1)/2`` rows and large baskets are never cut.
    """
    sorted_set = F.array_sort(F.array_distinct(split_items("items")))
    heads = tx.select(*keep, sorted_set.alias("__u")).select(*keep, "__u", F.posexplode("__u").alias("__i", "item_a"))
    partners = F.slice("__u", F.col("__i") + 2, F.size("__u"))
    return heads.select(*keep, "item_a", F.explode(partners).alias("item_b"))


def basket_pairs(tx: DataFrame) -> DataFrame:
    """``(row_id, day, item_a, item_b)``: every unordered pair of distinct dishes of a bill."""
    return explode_pairs(tx)


def pair_counts(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(day, item_a, item_b, baskets, first_row_id)`` over dated bills."""
    pairs = explode_pairs(dated(tx), [*by, "row_id", "day"])
    return pairs.groupBy(*by, "day", "item_a", "item_b").agg(
        F.count(F.lit(1)).alias("baskets"), F.min("row_id").alias("first_row_id")
    )


def top_pairs(tx: DataFrame, k: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """``(day, rank, item_a, item_b, baskets)``: the ``k`` most frequent pairs per day."""
    counts = pair_counts(tx, by)
    order = [F.desc("baskets"), F.asc("first_row_id"), F.asc("item_a"), F.asc("item_b")]
    ranked = rank_within(counts, [*by, "day"], order)
    return ranked.where(F.col("rank") <= k).select(*by, "day", "rank", "item_a", "item_b", "baskets")


__all__ = [
    "basket_pairs",
    "basket_summary",
    "best_and_least_item",
    "bottom_items",
    "categorize_items",
    "category_volume",
    "explode_items",
    "item_counts",
    "item_ranks",
    "outlet_item_mix",
    "pair_counts",
    "split_baskets",
    "top_items",
    "top_pairs",
]


# Reference SQL (DuckDB) over the raw ``bills`` view, for the tests.  Pairs are
# found with a self-join of each bill's distinct tokens, independently of the
# in-row array construction above.
TOKENS_CTE = f"""{BILLS_CTE},
tok AS (SELECT s.row_id, s.day, CAST(g.i - 1 AS BIGINT) AS pos, {sql_strip("s.lst[g.i]")} AS item
        FROM (SELECT row_id, day, string_split(items, ',') AS lst FROM tb WHERE items IS NOT NULL) s,
             unnest(generate_series(1, len(s.lst))) AS g(i))"""

COUNTS_CTES = """cnt AS (SELECT day, item, CAST(COUNT(*) AS BIGINT) AS quantity,
                  arg_min(row_id, (row_id, pos)) AS first_row_id, arg_min(pos, (row_id, pos)) AS first_pos
           FROM tok WHERE day IS NOT NULL GROUP BY day, item),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY quantity DESC, first_row_id, first_pos) AS BIGINT) AS rank,
              COUNT(*) OVER (PARTITION BY day) AS n FROM cnt)"""

PAIRS_CTES = """dt AS (SELECT DISTINCT row_id, day, item FROM tok),
pr AS (SELECT a.row_id, a.day, a.item AS item_a, b.item AS item_b FROM dt a JOIN dt b ON a.row_id = b.row_id AND a.item < b.item),
pc AS (SELECT day, item_a, item_b, CAST(COUNT(*) AS BIGINT) AS baskets, MIN(row_id) AS first_row_id
       FROM pr WHERE day IS NOT NULL GROUP BY day, item_a, item_b)"""

EXPLODE_ITEMS_SQL = f"{TOKENS_CTE} SELECT row_id, day, pos, item FROM tok"
SPLIT_ITEMS_SQL = f"""{BILLS_CTE}
SELECT row_id, list_transform(string_split(items, ','), lambda x: {sql_strip("x")}) AS tokens,
       CAST(COALESCE(len(string_split(items, ',')), 0) AS BIGINT) AS n_tokens
FROM tb"""
ITEM_COUNTS_SQL = f"{TOKENS_CTE}, {COUNTS_CTES} SELECT day, item, quantity, first_row_id, first_pos FROM cnt"
ITEM_RANKS_SQL = f"{TOKENS_CTE}, {COUNTS_CTES} SELECT day, item, quantity, rank FROM rk"
TOP_ITEMS_SQL = f"{TOKENS_CTE}, {COUNTS_CTES} SELECT day, rank, item, quantity FROM rk WHERE rank <= 3"
BOTTOM_ITEMS_SQL = f"""{TOKENS_CTE}, {COUNTS_CTES}
SELECT day, CAST(rank - (n - LEAST(3, n)) AS BIGINT) AS position, item, quantity FROM rk WHERE rank > n - 3"""
BEST_AND_LEAST_ITEM_SQL = f"""{TOKENS_CTE}, {COUNTS_CTES},
e AS (SELECT day, arg_min(item, rank) AS best_item, arg_min(quantity, rank) AS best_quantity,
             arg_max(item, rank) AS least_item FROM rk GROUP BY day)
SELECT d.day, COALESCE(e.best_item, 'N/A') AS best_item, CAST(COALESCE(e.best_quantity, 0) AS BIGINT) AS best_quantity,
       COALESCE(e.least_item, 'N/A') AS least_item
FROM (SELECT DISTINCT day FROM db) d LEFT JOIN e ON e.day = d.day"""

_CATEGORY_CASE = """CASE WHEN lower(item) LIKE '%biryani%' THEN 'Biryanis'
     WHEN lower(item) LIKE '%coke%' OR lower(item) LIKE '%sprite%' OR lower(item) LIKE '%soda%'
          OR lower(item) LIKE '%pepsi%' THEN 'Beverages'
     WHEN lower(item) LIKE '%naan%' OR lower(item) LIKE '%roti%' OR lower(item) LIKE '%rice%'
          OR lower(item) LIKE '%pulao%' THEN 'Breads & Rice'
     ELSE 'Starters & Mains' END"""

CATEGORIZE_ITEMS_SQL = f"{TOKENS_CTE} SELECT item, {_CATEGORY_CASE} AS category FROM (SELECT DISTINCT item FROM tok)"
CATEGORY_CTES = f"""u AS (SELECT day, row_id, pos, {_CATEGORY_CASE} AS category FROM tok WHERE day IS NOT NULL
      UNION ALL
      SELECT day, row_id, 0 AS pos, 'Starters & Mains' AS category FROM db WHERE items IS NULL),
c AS (SELECT day, category, CAST(COUNT(*) AS BIGINT) AS quantity, MIN((row_id, pos)) AS first FROM u GROUP BY day, category),
cr AS (SELECT day, category, quantity,
              CAST(row_number() OVER (PARTITION BY day ORDER BY quantity DESC, first) AS BIGINT) AS rank FROM c)"""

CATEGORY_VOLUME_SQL = f"{TOKENS_CTE}, {CATEGORY_CTES} SELECT * FROM cr"

OUTLET_ITEM_MIX_SQL = f"""{TOKENS_CTE},
ou AS (SELECT db.outlet_id, db.day, tok.item FROM db JOIN tok ON tok.row_id = db.row_id
       UNION ALL SELECT outlet_id, day, NULL FROM db WHERE items IS NULL),
oc AS (SELECT outlet_id, day, item, {_CATEGORY_CASE} AS category, COUNT(*) AS units FROM ou GROUP BY outlet_id, day, item)
SELECT outlet_id, day, item, category, CAST(units AS BIGINT) AS units,
       CAST(SUM(units) OVER (PARTITION BY outlet_id, day, category) AS BIGINT) AS category_units,
       CAST(units AS DOUBLE) / SUM(units) OVER (PARTITION BY outlet_id, day) * 100 AS share_pct,
       CAST(SUM(units) OVER (PARTITION BY day, item) AS DOUBLE) / SUM(units) OVER (PARTITION BY day) * 100 AS chain_share_pct
FROM oc"""

BASKET_PAIRS_SQL = f"{TOKENS_CTE}, {PAIRS_CTES} SELECT row_id, day, item_a, item_b FROM pr"
PAIR_COUNTS_SQL = f"{TOKENS_CTE}, {PAIRS_CTES} SELECT day, item_a, item_b, baskets, first_row_id FROM pc"
TOP_PAIRS_SQL = f"""{TOKENS_CTE}, {PAIRS_CTES},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY baskets DESC, first_row_id, item_a, item_b) AS BIGINT)
                AS rank FROM pc)
SELECT day, rank, item_a, item_b, baskets FROM r WHERE rank <= 4"""


def basket_summary(
    tx: DataFrame,
    top_k: int = 3,
    bottom_k: int = 3,
    pairs_k: int = 4,
    rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
    with_pairs: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """All basket lists of a day from one pass over the bills.

    Returns one row per ``(*by, day)`` with at least one unit: ``top_items``
    (rank, item, quantity), ``bottom_items`` (position, item, quantity),
    ``top_pairs`` (rank, item_a, item_b, baskets), ``categories`` (rank,
    category, quantity), ``best_item``, ``best_quantity`` and ``least_item``.

    Each bill is turned, inside its row and with generators only, into one row per
    dish token and one per pair of distinct dishes, and a single aggregation by day
    and dish or pair counts them all, so the bills are scanned and shuffled once for
    every list.  Categories are added up from the counted dishes (a missing basket is
    one fallback unit).  Counts are ranked in two steps: first in parts of each day
    and kind, so that all the pairs of a busy day are never in one task, then the few
    best and last rows of every part per day.  A last aggregation by day collects the
    rows each list keeps.
    """
    base = dated(tx).select(*by, "day", "row_id", split_items("items").alias("__tokens"))
    distinct = F.array_sort(F.array_distinct("__tokens"))
    base = base.select("*", distinct.alias("__u"), F.posexplode_outer("__tokens").alias("__pos", "a"))
    # A dish alone has no partner.  Its first occurrence in the bill also heads the
    # pairs with every dish sorted after it.
    first_pos = F.array_position("__tokens", F.col("a")) - 1
    alone = F.array(F.lit(None).cast("string"))
    partners = F.slice("__u", F.array_position("__u", F.col("a")) + 1, F.size("__u"))
    partners = F.when((first_pos == F.col("__pos")) & F.lit(with_pairs), F.concat(alone, partners)).otherwise(alone)
    units = base.select(*by, "day", "row_id", "a", first_pos.alias("pos"), F.explode(partners).alias("b"))
    units = units.withColumn("pos", F.when(F.col("b").isNull(), F.coalesce("pos", F.lit(0))).otherwise(F.lit(0)).cast("bigint"))
    # All of a bill's units of a dish have the same position, so the first bill decides it.
    counts = units.groupBy(*by, "day", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("row_id"), F.min_by("pos", "row_id").alias("pos")
    )
    kinds = (
        F.when(F.col("b").isNotNull(), F.array(F.lit("pair")))
        .when(F.col("a").isNull(), F.array(F.lit("cat")))
        .otherwise(F.array(F.lit("item"), F.lit("cat")))
    )
    category = F.coalesce(categorize("a", rules, default), F.lit(default))
    listed_units = counts.select(*by, "day", "a", "b", "n", place().alias("first"), F.explode(kinds).alias("kind"))
    listed_units = listed_units.withColumn("a", F.when(F.col("kind") == "cat", category).otherwise(F.col("a")))
    part = F.pmod(F.xxhash64("a", "b"), F.lit(RANKING_PARTS))
    # Dealt by part once, for adding up the categories and for ranking.
    parts = listed_units.withColumn("part", part).repartition(*by, "day", "kind", "part")
    counts = parts.groupBy(*by, "day", "kind", "part", "a", "b").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
    kind = F.col("kind")
    keep = ((kind == "item") & ((F.col("rank") <= max(top_k, 1)) | (F.col("from_end") <= max(bottom_k, 1)))) | (
        (kind == "pair") & (F.col("rank") <= pairs_k)) | (kind == "cat")

    def ends(rows: DataFrame, *keys: str) -> DataFrame:
        """The rows that a list may keep: the first and last ones of every group."""
        forward = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("first"), F.asc("a"), F.asc("b"))
        everything = forward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ranked = rows.withColumn("rank", F.row_number().over(forward).cast("bigint"))
        return ranked.withColumn("from_end", F.count(F.lit(1)).over(everything) - F.col("rank") + 1).where(keep)

    kept = ends(ends(counts, *by, "day", "kind", "part"), *by, "day", "kind")

    def listed(cond, *fields):
        return F.sort_array(F.collect_list(F.when(cond, F.struct(*fields))))

    is_item = kind == "item"
    lists = kept.groupBy(*by, "day").agg(
        listed(is_item & (F.col("rank") <= top_k), F.col("rank"), F.col("a").alias("item"),
               F.col("n").alias("quantity")).alias("top_items"),
        F.sort_array(F.collect_list(F.when(is_item & (F.col("from_end") <= bottom_k), F.struct(
            F.col("from_end"), F.col("a").alias("item"), F.col("n").alias("quantity")))), asc=False).alias("tail"),
        listed(kind == "pair", F.col("rank"), F.col("a").alias("item_a"), F.col("b").alias("item_b"),
               F.col("n").alias("baskets")).alias("top_pairs"),
        listed(kind == "cat", F.col("rank"), F.col("a").alias("category"), F.col("n").alias("quantity")).alias(
            "categories"),
        F.max(F.when(is_item & (F.col("rank") == 1), F.struct(F.col("a"), F.col("n")))).alias("best"),
        F.max(F.when(is_item & (F.col("from_end") == 1), F.col("a"))).alias("least_item"),
    )
    bottom = F.transform(
        "tail",
        lambda x, i: F.struct((i + 1).cast("bigint").alias("position"), x["item"].alias("item"),
                              x["quantity"].alias("quantity")),
    )
    return lists.select(
        *by,
        "day",
        "top_items",
        bottom.alias("bottom_items"),
        "top_pairs",
        "categories",
        F.col("best.a").alias("best_item"),
        F.col("best.n").alias("best_quantity"),
        "least_item",
    )

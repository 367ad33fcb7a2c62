"""Bounded-error variants of the daily rankings and the customer split.

The dish list uses Spark's ``approx_top_k`` aggregate (a frequent-items
sketch, merged across tasks like any partial aggregate), so each day keeps a
sketch of bounded size instead of an exact count of every dish.  The
sketch's error is at most about ``3.5 / max_tracked`` times the number of
values it has seen; the default keeps it well inside the stated
tolerance: ``max_tracked = 10_000`` gives an error under 0.00035 of the day's
tokens, within the 0.001 allowed.

Pairs are counted exactly.  Their tolerance is relative to the day's bills,
while a sketch errs relative to the pairs it has seen, and one large basket
holds thousands of them; no sketch size keeps that promise for every basket.

The customer split needs no sketch: the first-day arithmetic of
:mod:`tabletally.operators.sales` is exact and already avoids joining bills
against history, so its estimate has zero error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.operators.baskets import explode_items, pair_counts
from tabletally.operators.common import rank_within
from tabletally.operators.sales import dated, split_totals

ITEMS_TRACKED = 10_000


def _top_k(col, k: int, tracked: int):
    return F.call_function("approx_top_k", col, F.lit(k), F.lit(tracked))


def approx_top_items(tx: DataFrame, k: int = 10, max_tracked: int = ITEMS_TRACKED) -> DataFrame:
    """``(day, rank, item, est_quantity)``: the ``k`` best sellers per day from a sketch."""
    units = explode_items(dated(tx))
    sketched = units.groupBy("day").agg(_top_k(F.col("item"), k, max_tracked).alias("top"))
    flat = sketched.select("day", F.inline("top")).select("day", "item", F.col("count").alias("est_quantity"))
    ranked = rank_within(flat, ["day"], [F.desc("est_quantity"), F.asc("item")])
    return ranked.select("day", "rank", "item", "est_quantity")


def approx_top_pairs(tx: DataFrame, k: int = 4) -> DataFrame:
    """``(day, rank, item_a, item_b, est_baskets)``: the ``k`` most frequent pairs per day, without error."""
    counts = pair_counts(tx).withColumnRenamed("baskets", "est_baskets")
    ranked = rank_within(counts, ["day"], [F.desc("est_baskets"), F.asc("item_a"), F.asc("item_b")])
    return ranked.where(F.col("rank") <= k).select("day", "rank", "item_a", "item_b", "est_baskets")


def approx_returning_orders(tx: DataFrame) -> DataFrame:
    """``(day, orders, est_returning_orders, est_new_orders)`` without a join against history."""
    s = split_totals(tx)
    return s.select(
        "day",
        "orders",
        F.col("returning_orders").alias("est_returning_orders"),
        (F.col("orders") - F.col("returning_orders")).cast("bigint").alias("est_new_orders"),
    )

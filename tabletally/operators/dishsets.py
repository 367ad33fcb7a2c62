"""Dishes that guests often order together, in sets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletally.functions.columns import split_items
from tabletally.operators.sales import dated

# Up to this many sets of one size are sent to every task; more are joined by their dishes.
SENT_SETS = 100_000


def frequent_dish_sets(tx: DataFrame, min_pct: float = 0.5) -> DataFrame:
    """``(items, size, baskets, support_pct, lift)``: sets on at least ``min_pct`` percent of the dated bills.

    A bill holds a set if it names all of its dishes, whatever else it names.  ``lift``
    tells how many times more often that happens than if guests chose each dish
    independently.  Sets grow by one dish at a time, in order, from the frequent sets
    before them; a bill is followed only along the frequent sets that it holds, so
    infrequent sets are never extended.  Bills are counted by set and by what they
    name after it, which spreads even the commonest dish over all tasks.
    """
    named = F.array_sort(F.array_distinct(split_items("items")))
    bills_by_rest = dated(tx).groupBy(named.alias("rest")).agg(F.count(F.lit(1)).alias("baskets")).checkpoint(eager=True)
    bills = bills_by_rest.agg(F.sum("baskets")).first()[0] or 0
    held = bills_by_rest.where("rest is not null").select(F.array().cast("array<string>").alias("items"), "rest", "baskets")
    sizes = []
    while True:
        counted = held.select("items", "baskets", F.explode("rest").alias("item")).groupBy("items", "item")
        frequent = counted.agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") * 100.0 >= min_pct * bills)
        frequent = frequent.checkpoint(eager=True)
        sizes.append(frequent.select(F.concat("items", F.array("item")).alias("items"), "baskets"))
        found = frequent.count()
        if not found:
            break
        following = frequent.groupBy("items").agg(F.collect_list("item").alias("following"))
        kept = held.join(F.broadcast(following) if found <= SENT_SETS else following, "items")
        kept = kept.select("items", "baskets", F.array_intersect("rest", "following").alias("rest"))
        longer = kept.select("items", "baskets", "rest", F.posexplode("rest").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "baskets"
        )
        held = longer.where(F.size("rest") > 0).groupBy("items", "rest").agg(F.sum("baskets").alias("baskets"))
        held = held.checkpoint(eager=True)
    single = sizes[0].select(F.col("items")[0].alias("item"), (F.col("baskets") / bills).alias("share"))
    sets = sizes[0].limit(0)
    for size in sizes[1:]:
        sets = sets.unionByName(size)
    by_chance = sets.select("items", "baskets", F.explode("items").alias("item")).join(single, "item")
    return by_chance.groupBy("items", "baskets").agg(F.product("share").alias("chance")).select(
        "items",
        F.size("items").alias("size"),
        "baskets",
        (F.col("baskets") / bills * 100).alias("support_pct"),
        (F.col("baskets") / bills / F.col("chance")).alias("lift"),
    )

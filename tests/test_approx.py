"""Bounded-error rankings checked against exact counts on the whole tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from tabletally.operators import approx, baskets, sales
from tabletally.sources.tables import read_bills


def test_top_items_within_bounds(spark, sf001):
    tx = read_bills(spark, sf001)
    exact = defaultdict(dict)
    for r in baskets.item_counts(tx).collect():
        exact[r["day"]][r["item"]] = r["quantity"]
    got = defaultdict(list)
    for r in approx.approx_top_items(tx, 10).collect():
        got[r["day"]].append(r)
    assert set(got) == set(exact)
    for day, counts in exact.items():
        units = sum(counts.values())
        q = sorted(counts.values(), reverse=True)
        q10 = q[9] if len(q) >= 10 else 0
        reported = {r["item"]: r["est_quantity"] for r in got[day]}
        assert len(reported) <= 10
        for item, est in reported.items():
            assert abs(est - counts[item]) <= 0.001 * units
            assert counts[item] >= q10 - 0.002 * units
        for item, c in counts.items():
            if c > q10 + 0.002 * units:
                assert item in reported
        order = [(-r["est_quantity"], r["item"]) for r in sorted(got[day], key=lambda r: r["rank"])]
        assert order == sorted(order)


def test_top_pairs_within_bounds(spark, sf001):
    tx = read_bills(spark, sf001)
    exact = defaultdict(dict)
    for r in baskets.pair_counts(tx).collect():
        exact[r["day"]][(r["item_a"], r["item_b"])] = r["baskets"]
    bills = {r["day"]: r["bills"] for r in sales.daily_totals(tx).collect()}
    for r in approx.approx_top_pairs(tx, 4).collect():
        c = exact[r["day"]][(r["item_a"], r["item_b"])]
        assert abs(r["est_baskets"] - c) <= 0.002 * bills[r["day"]]
        cs = sorted(exact[r["day"]].values(), reverse=True)
        c4 = cs[3] if len(cs) >= 4 else 0
        assert c >= c4 - 0.004 * bills[r["day"]]


def test_returning_estimate_equals_exact(spark, sf001):
    tx = read_bills(spark, sf001)
    est = approx.approx_returning_orders(tx).select("day", F.col("est_returning_orders").alias("r"))
    exact = sales.customer_split(tx).select("day", F.col("returning_orders").alias("r"))
    assert sorted(map(tuple, est.collect())) == sorted(map(tuple, exact.collect()))

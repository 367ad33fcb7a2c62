"""Random small tables (invented by hypothesis) against brute-force Python, and invariants."""

import datetime as dt
import itertools
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rows import bills
from tabletally.operators import baskets, feedback, sales
from tabletally.sources.tables import load_transactions, read_bills, read_feedback

PHONES = [None, "5000000001", "5000000001.0", " 5000000001\t", "5000000002", "+91 5000000002", "5000000001.0 "]
DISHES = ["Veg Biryani", "Coke", "coke", "Naan", "", "ரசம்"]
SEPARATORS = [",", ", ", ",\t", " ,  ", ",　"]
DAYS = [None, "2026-01-01", "2026-01-02", "2026-01-04"]

bill = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(PHONES),
    st.one_of(st.none(), st.integers(-50, 500)),
    st.one_of(st.none(), st.lists(st.sampled_from(DISHES), min_size=1, max_size=6)),
    st.sampled_from(SEPARATORS),
)


def to_rows(drawn):
    out = []
    for i, (day, phone, amount, dishes, sep) in enumerate(drawn, start=1):
        ts = None if day is None else f"{day} 12:00:00"
        items = None if dishes is None else sep.join(dishes)
        out.append((i, ts, phone, amount, items))
    return out


def normalize(phone):
    return None if phone is None else re.sub(r"\.0$", "", phone).strip()


def brute_kpis(rows):
    dated = [(r, dt.date.fromisoformat(r[1][:10]), normalize(r[2]), r[3]) for r in rows if r[1] is not None]
    out = {}
    for day in {d for _, d, _, _ in dated}:
        today = [x for x in dated if x[1] == day]
        earlier = {x[2] for x in dated if x[1] < day}
        amounts = [x[3] for x in today if x[3] is not None]
        returning = sum(1 for x in today if x[2] in earlier)
        out[day] = (sum(amounts), len(amounts), returning, len(amounts) - returning)
    return out


def tokens(items):
    return [t.strip() for t in items.split(",")]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bill, min_size=1, max_size=25))
def test_kpis_items_and_pairs_match_brute_force(spark, drawn):
    rows = to_rows(drawn)
    tx = load_transactions(bills(spark, rows))
    got = {
        r["day"]: (float(r["revenue"]), r["orders"], r["returning_orders"], r["new_orders"])
        for r in sales.daily_kpis(tx).collect()
    }
    assert got == {d: (float(v[0]), *v[1:]) for d, v in brute_kpis(rows).items()}

    items = Counter()
    pairs = Counter()
    for _, ts, _, _, text in rows:
        if ts is None or text is None:
            continue
        day = dt.date.fromisoformat(ts[:10])
        toks = tokens(text)
        items.update((day, t) for t in toks)
        pairs.update((day, a, b) for a, b in itertools.combinations(sorted(set(toks)), 2))
    assert {(r["day"], r["item"]): r["quantity"] for r in baskets.item_counts(tx).collect()} == dict(items)
    assert {(r["day"], r["item_a"], r["item_b"]): r["baskets"] for r in baskets.pair_counts(tx).collect()} == dict(pairs)


def test_invariants_on_the_whole_tables(spark, sf001):
    tx, fb = read_bills(spark, sf001), read_feedback(spark, sf001)
    k = sales.daily_kpis(tx)
    assert k.where(F.col("new_orders") + F.col("returning_orders") != F.col("orders")).count() == 0
    units = baskets.item_counts(tx).groupBy("day").agg(F.sum("quantity").alias("u"))
    missing = sales.dated(tx).where(F.col("items").isNull()).groupBy("day").agg(F.count(F.lit(1)).alias("m"))
    cats = baskets.category_volume(tx).groupBy("day").agg(F.sum("quantity").alias("c"))
    check = cats.join(units, "day", "left").join(missing, "day", "left")
    bad = check.where(F.col("c") != F.coalesce("u", F.lit(0)) + F.coalesce("m", F.lit(0)))
    assert bad.count() == 0
    nps = feedback.net_promoter_score(fb)
    assert nps.where((F.col("nps") < -100) | (F.col("nps") > 100)).count() == 0
    per_bill = baskets.basket_pairs(tx).groupBy("row_id").count()
    sizes = baskets.split_baskets(tx).select("row_id", F.size(F.array_distinct("tokens")).alias("n"))
    joined = sizes.where(F.col("n") >= 2).join(per_bill, "row_id", "left")
    assert joined.where(F.col("count") != F.col("n") * (F.col("n") - 1) / 2).count() == 0

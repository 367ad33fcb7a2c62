"""Estimates over guests and dishes, against direct calculations (all rows made up for the tests)."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from compare import assert_same
from rows import bills
from tabletally.operators import baskets, dishsets, guests, sales
from tabletally.plans import jobs
from tabletally.sources.tables import load_transactions

MENU = {"tea": 20, "dal": 120, "naan": 45, "rice": 60, "kheer": 90}


def orders(spark, n=400):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        basket = rng.choices(list(MENU), k=rng.randint(1, 6))
        typed = ",".join(rng.choice([d, d.upper(), f" {d} "]) for d in basket) + rng.choice(["", ","])
        rows.append((i, f"2026-01-{1 + i % 9:02} 10:00:00", str(i % 50), sum(map(MENU.get, basket)) + rng.randint(-3, 3), typed))
    rows += [(n, "2026-01-03 10:00:00", "1", 70, None), (n + 1, "2026-01-03 10:00:00", "1", -80, "tea,dal,dal")]
    rows += [(n + 2, "2026-01-04 10:00:00", "1", None, "tea"), (n + 3, None, "1", 5000, "tea"), (n + 4, "2026-01-05 10:00:00", "1", -9, "cake")]
    return rows + rows[:20]


@pytest.mark.parametrize("min_pct", [5, 25, 100])
def test_dish_sets_equal_all_subsets_counted(spark, min_pct):
    rng = random.Random(3)
    lists = [rng.sample(["a", "b", "c", "d", "e", "é"], rng.randint(1, 6)) for _ in range(60)] + [["a", "a", "b"], ["a", "", "b"]]
    rows = [(i, "2026-01-01 10:00:00", "1", 1, ",".join(b)) for i, b in enumerate(lists)]
    rows += [(98, "2026-01-01 10:00:00", "1", 1, None), (99, "2026-01-01 10:00:00", "1", 1, None), (100, None, "1", 1, "a,b")]
    n, sets = 64, [set(b) for b in lists]
    want = {}
    for size in range(2, 8):
        for combo in itertools.combinations(sorted(set().union(*sets)), size):
            held = sum(s >= set(combo) for s in sets)
            if held and held * 100 >= min_pct * n:
                want[combo] = (size, held, held / n * 100, held / n / math.prod(sum(i in s for s in sets) / n for i in combo))
    got = {tuple(r["items"]): tuple(r)[1:] for r in dishsets.frequent_dish_sets(load_transactions(bills(spark, rows)), min_pct).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)


@pytest.mark.parametrize("sent", [0, 100])
def test_dish_sets_read_the_bills_once(spark, monkeypatch, sent):
    monkeypatch.setattr(dishsets, "SENT_SETS", sent)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(items):
        read.add(1)
        return items

    rows = [(i, "2026-01-01 10:00:00", "1", 1, "a,b,c" if i % 2 else "a,c") for i in range(20)]
    tx = load_transactions(bills(spark, rows)).withColumn("items", noted("items"))
    found = {"".join(r["items"]): r["baskets"] for r in dishsets.frequent_dish_sets(tx).collect()}
    assert found == {"ab": 10, "ac": 20, "bc": 10, "abc": 10}
    assert read.value == 20


def test_pairs_among_dish_sets_equal_pair_counts(spark, sf001):
    tx = jobs.read_bills(spark, sf001, ["items"])
    pairs = {tuple(r["items"]): r["baskets"] for r in dishsets.frequent_dish_sets(tx).where("size = 2").collect()}
    counted = baskets.pair_counts(tx).groupBy("item_a", "item_b").sum("baskets").collect()
    least = sales.dated(tx).count() * 0.005
    assert pairs == {(a, b): n for a, b, n in counted if n >= least}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_chance_beats_any_single_chance(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no folder {folder}")
    found = jobs.run_guest_return_chance(spark, base).cache()
    assert_same(found.drop("chance"), base, guests.GUESTS_RETURNED_SQL)
    chances, returned = np.array([(r["chance"], r["returned"]) for r in found.where("returned is not null").collect()], float).T
    assert found.where("chance is null or isnan(chance) or chance not between 0 and 1").count() == 0
    assert ((chances - returned) ** 2).mean() < 0.98 * returned.var()

"""Hand-computed expectations on small invented tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import EDGE_BILLS, EDGE_CALLS, bills, calls
from tabletally.operators import baskets, days, feedback, sales
from tabletally.plans import reports
from tabletally.sources.tables import load_feedback, load_transactions

D = dt.date


@pytest.fixture(scope="module")
def tx(spark):
    return load_transactions(bills(spark, EDGE_BILLS))


@pytest.fixture(scope="module")
def fb(spark):
    return load_feedback(calls(spark, EDGE_CALLS))


def by_day(df):
    return {r["day"]: r.asDict() for r in df.collect()}


def test_daily_kpis(tx):
    k = by_day(sales.daily_kpis(tx))
    assert sorted(k) == [D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 4), D(2026, 1, 5)]
    d1, d2, d4, d5 = (k[D(2026, 1, i)] for i in (1, 2, 4, 5))
    assert (float(d1["revenue"]), d1["orders"], d1["returning_orders"], d1["new_orders"]) == (200, 3, 0, 3)
    assert d1["avg_order_value"] == pytest.approx(66.6666667)
    assert (float(d2["revenue_diff"]), d2["revenue_pct"], d2["orders_diff"]) == (100, 50.0, -2)
    assert d2["orders_pct"] == pytest.approx(-66.6666667)
    assert (d2["returning_orders"], d2["new_orders"]) == (2, -1)
    assert (float(d4["revenue"]), float(d4["prev_revenue"]), d4["revenue_pct"], d4["returning_orders"]) == (2.5, 0, 0.0, 0)
    assert (float(d5["revenue_diff"]), d5["revenue_pct"], d5["orders_pct"], d5["new_orders"]) == (-2.5, -100.0, 0.0, 1)


def test_rankings(tx):
    ranks = baskets.item_ranks(tx).orderBy("day", "rank").collect()
    day2 = [(r["item"], r["quantity"]) for r in ranks if r["day"] == D(2026, 1, 2)]
    assert day2 == [("Coke", 1), ("Veg Biryani", 1), ("Butter Naan", 1), ("Biryani Rice", 1), ("", 1)]
    day1 = [(r["item"], r["quantity"]) for r in ranks if r["day"] == D(2026, 1, 1)]
    assert day1 == [("Coke", 3), ("Veg Biryani", 1)]
    cats = baskets.category_volume(tx).orderBy("day", "rank").collect()
    assert [(r["category"], r["quantity"]) for r in cats if r["day"] == D(2026, 1, 1)] == [
        ("Beverages", 3), ("Biryanis", 1), ("Starters & Mains", 1)]
    assert [(r["category"], r["quantity"]) for r in cats if r["day"] == D(2026, 1, 4)] == [
        ("Breads & Rice", 1), ("Beverages", 1)]
    pairs = baskets.pair_counts(tx).where(F.col("day") == D(2026, 1, 2)).collect()
    assert sorted((r["item_a"], r["item_b"]) for r in pairs) == [
        ("", "Biryani Rice"), ("Butter Naan", "Coke"), ("Butter Naan", "Veg Biryani"), ("Coke", "Veg Biryani")]
    bottom = baskets.bottom_items(tx, 3).where(F.col("day") == D(2026, 1, 2)).orderBy("position").collect()
    assert [r["item"] for r in bottom] == ["Butter Naan", "Biryani Rice", ""]


def test_rankings_do_not_depend_on_partitioning(tx):
    a = sorted(map(tuple, baskets.item_ranks(tx).collect()))
    b = sorted(map(tuple, baskets.item_ranks(tx.repartition(7, "row_id")).collect()))
    assert a == b


def test_default_report_day(tx):
    assert days.default_report_day(tx, D(2026, 1, 4)).first()["day"] == D(2026, 1, 3)
    assert days.default_report_day(tx, D(2026, 1, 1)).first()["day"] == D(2026, 1, 5)
    assert days.default_report_day(tx, D(2026, 2, 1)).first()["day"] == D(2026, 1, 5)


def test_feedback_figures(fb):
    e = by_day(reports.experience_report(fb))
    d1 = e[D(2026, 1, 1)]
    assert (d1["surveys"], d1["promoters"], d1["passives"], d1["detractors"]) == (5, 2, 0, 1)
    assert (d1["nps"], d1["complaints"], d1["complaint_pct"], d1["nps_band"], d1["complaint_alert"]) == (
        20.0, 2, 40.0, "fair", True)
    assert (d1["food_quality"], d1["ambiance"], d1["service_speed"], d1["staff_hospitality"]) == (4.0, 3.0, 3.0, 5.0)
    assert d1["menu_knowledge"] is None
    assert [(x["item"], x["mentions"]) for x in d1["top_liked"]] == [("Veg Biryani", 2), ("Coke", 1)]
    assert [x["item"] for x in e[D(2026, 1, 2)]["top_liked"]] == ["Parotta", "Coke"]
    assert (e[D(2026, 1, 2)]["nps"], e[D(2026, 1, 2)]["nps_band"]) == (50.0, "fair")
    assert (e[D(2026, 1, 3)]["nps_band"], e[D(2026, 1, 3)]["complaint_alert"]) == ("good", True)
    assert (e[D(2026, 1, 4)]["nps"], e[D(2026, 1, 4)]["nps_band"]) == (0.0, "poor")
    log = feedback.complaint_log(fb).collect()
    assert [(r["row_id"], r["order_id"]) for r in log] == [(2, "A2")]


def test_day_coverage(tx, fb):
    cov = by_day(days.day_coverage(tx, fb))
    assert (cov[D(2026, 1, 3)]["has_sales"], cov[D(2026, 1, 3)]["has_feedback"]) == (False, True)
    assert (cov[D(2026, 1, 5)]["has_sales"], cov[D(2026, 1, 5)]["has_feedback"]) == (True, False)


SAVED_DAY = [
    (0, "2026-08-09 12:00:00", "9000000001", 500, "Veg Pulao"),
    (1, "2026-08-10 12:00:00", "9000000001.0", 700, "Spl Boneless Chicken Biryani, Coke"),
    (2, "2026-08-10 12:00:00", "9000000002", 900, "Mutton Biryani, Tandoori Chicken Half"),
    (3, "2026-08-10 12:00:00", "9000000003", 600, "Kadai Paneer, Butter Naan"),
    (4, "2026-08-10 12:00:00", "9000000004", 400, "Veg Pulao"),
    (5, "2026-08-10 12:00:00", "9000000005", 650, "Chicken Chettinad, Parotta"),
    (6, "2026-08-10 12:00:00", "9000000006", 550, "Fish Fry"),
    (7, "2026-08-10 12:00:00", "9000000007", 700, "Spl Boneless Chicken Biryani, Coke"),
    (8, "2026-08-10 12:00:00", "9000000008", 600, "Filler A"),
    (9, "2026-08-10 12:00:00", "9000000009", 600, "Filler B"),
    (10, "2026-08-10 12:00:00", "9000000010", 800, "Filler C"),
    (11, "2026-08-10 12:00:00", "9000000011", 140, "Lemon Soda"),
]


def test_daily_snapshot_of_a_busy_day(spark):
    """Invented rows whose one-day snapshot has known figures."""
    tx = load_transactions(bills(spark, SAVED_DAY))
    s = reports.daily_snapshot(tx, D(2026, 8, 10)).first()
    assert (float(s["revenue"]), s["orders"], s["returning_orders"], s["new_orders"]) == (6640, 11, 1, 10)
    assert s["avg_order_value"] == pytest.approx(603.636363)
    assert (s["best_item"], s["best_quantity"], s["least_item"]) == ("Spl Boneless Chicken Biryani", 2, "Lemon Soda")
    assert [x["quantity"] for x in s["top10"]] == [2, 2, 1, 1, 1, 1, 1, 1, 1, 1]
    text = reports.format_metrics(tx, load_feedback(calls(spark, EDGE_CALLS))).where(
        F.col("day") == D(2026, 8, 10)).first()
    assert (text["revenue_text"], text["aov_text"], text["orders_text"]) == ("₹6,640", "₹604", "11")


def test_snapshot_of_an_empty_day(tx):
    s = reports.daily_snapshot(tx, D(2026, 1, 3)).first()
    assert (float(s["revenue"]), s["orders"], s["best_item"], s["least_item"], list(s["top10"])) == (
        0, 0, "N/A", "N/A", [])


def test_trend_labels_round_half_even(spark):
    tx = load_transactions(bills(spark, [
        (1, "2026-01-01 10:00:00", "1", 200, "A"),
        (2, "2026-01-02 10:00:00", "1", 300, "A"),
        (3, "2026-01-03 10:00:00", "1", 100, "A"),
        (4, "2026-01-03 11:00:00", "2", 2.5, "B"),
    ]))
    t = by_day(reports.trend_labels(tx))
    assert t[D(2026, 1, 2)]["revenue_trend"] == "▲ ₹100 (+50.0%)"
    assert t[D(2026, 1, 3)]["revenue_trend"] == "▼ ₹198 (-65.8%)"
    assert t[D(2026, 1, 3)]["orders_trend"] == "▲ 1 orders (+100.0%)"
    summary = by_day(reports.daily_summary_text(tx))[D(2026, 1, 2)]["summary"]
    assert summary == ("On 2026-01-02, 1 orders generated ₹300 (▲ 50.0% vs yesterday). The top-performing item "
                       "was A. Retention stood at 1 returning vs 0 new customers.")


def test_anonymous_bills_can_be_kept_apart(tx):
    split = by_day(sales.customer_split(tx, match_anonymous=False))
    assert split[D(2026, 1, 2)]["returning_orders"] == 1
    from tabletally.operators.customers import returning_bills

    rows = returning_bills(tx, match_anonymous=False).collect()
    assert sorted(r["row_id"] for r in rows) == [4]


def test_rating_means_with_chosen_pillars(fb):
    rows = feedback.rating_means(fb, [("Food", "food_quality")]).where(F.col("day") == D(2026, 1, 1)).collect()
    assert [(r["pillar"], r["mean_rating"]) for r in rows] == [("Food", 4.0)]

"""Column functions against Python's own rules."""

import itertools

from pyspark.sql import functions as F

from tabletally.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_matches_python():
    assert all(ch.isspace() for ch in C.WHITESPACE)
    assert len(C.WHITESPACE) == 29


def test_normalize_customer(spark):
    cases = {
        " 5000000001\t": "5000000001",
        "5000000001.0": "5000000001",
        "5000000001.0 ": "5000000001.0",
        "+91 5000000001": "+91 5000000001",
        "　5000000001\r": "5000000001",
        "50000-00001": "50000-00001",
    }
    for raw, want in cases.items():
        assert one(spark, C.normalize_customer, raw) == want
    assert one(spark, C.normalize_customer, None) is None


def test_split_items(spark):
    assert one(spark, C.split_items, "A, B,\tC ,　D,") == ["A", "B", "C", "D", ""]
    assert one(spark, C.split_items, "") == [""]
    assert one(spark, C.split_items, None) is None


def test_categorize(spark):
    cases = {"Biryani Rice Bowl": "Biryanis", "Rotisserie Quarter": "Breads & Rice", "Parotta": "Starters & Mains",
             "Diet COKE": "Beverages", "": "Starters & Mains"}
    for item, want in cases.items():
        assert one(spark, C.categorize, item) == want


def test_basket_pairs_brute_force(spark):
    baskets = [["b", "a", "c", "a"], ["x"], [], ["d", "", "c", "b", "a"], ["Ä", "z", "ä"]]
    df = spark.createDataFrame([(b,) for b in baskets], "v array<string>")
    got = [[(p["item_a"], p["item_b"]) for p in r["r"]] for r in df.select(C.basket_pairs("v").alias("r")).collect()]
    for b, pairs in zip(baskets, got):
        want = sorted(itertools.combinations(sorted(set(b)), 2))
        assert sorted(pairs) == want
        assert len(pairs) == len(set(b)) * (len(set(b)) - 1) // 2


def test_display_rounding_matches_python(spark):
    values = [2.5, 3.5, 0.35, 0.25, -2.5, 1234567.5, 66.66666, 0.05, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(C.format_whole("v").alias("w"), C.format_one_decimal("v").alias("p")).collect()
    for v, r in zip(values, got):
        assert r["w"] == f"{v:,.0f}"
        assert r["p"] == f"{v:.1f}"


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 0), (1, -2), (1, 4)], "n int, d int")
    assert [r[0] for r in df.select(C.safe_ratio("n", "d", 100.0)).collect()] == [0.0, 0.0, 25.0]


def test_parse_day_formats_and_failure(spark):
    import pytest

    df = spark.createDataFrame([("2026-01-02 23:59:59",), ("2026-01-03",), (None,)], "v string")
    got = [r[0] for r in df.select(C.parse_day("v")).collect()]
    assert [str(d) if d else None for d in got] == ["2026-01-02", "2026-01-03", None]
    bad = spark.createDataFrame([("03/04/2026",)], "v string")
    with pytest.raises(Exception, match="unparseable date"):
        bad.select(C.parse_day("v")).collect()


def test_format_metric(spark):
    df = spark.createDataFrame([(1234.5, 10.05, 7)], "m double, p double, n bigint")
    r = df.select(C.format_metric("m", "money"), C.format_metric("p", "pct"), C.format_metric("n", "count")).first()
    assert tuple(r) == ("1,234", f"{10.05:.1f}", "7")

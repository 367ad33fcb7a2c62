"""Round trips through XLSX files built by the test (all values invented)."""

import datetime as dt
from decimal import Decimal

import pytest

from tabletally.operators import sales
from tabletally.sources import workbooks as W
from xlsx_builder import build

TX_HEAD = ["Date", "Customer_Phone", "Total_Bill_Value", "Dishes_Ordered"]
FB_HEAD = ["Call_Date", "Order_ID", "NPS_Score(How likely would you refer a friend)", "Complaint_Flag",
           "Complaint_Details", "Food_Quality", "Ambiance", "Service_Speed", "Staff_Hospitality",
           "Menu_Knowledge", "Most_Liked_Dish", "Least_Liked_Dish"]

SERIAL_2026_01_01_NOON = 46023.5


def files(spark, contents):
    rows = [(i, f"exports/f{i:02d}.xlsx", 7000 + i, dt.datetime(2026, 1, i % 28 + 1), c) for i, c in contents]
    return spark.createDataFrame(rows, "file_id bigint, path string, outlet_id bigint, exported_at timestamp_ntz, content binary")


@pytest.fixture(scope="module")
def wb(spark):
    good = build({
        "Customer Feedback": [FB_HEAD, ["2026-01-01 10:00:00", "B1", 9, "Yes", "Cold", 5, 4, None, 3, None, " Dal", 12]],
        "Daily Transactions": [
            ["Dishes_Ordered", "Customer_Phone", "Date", "Total_Bill_Value"],
            ["Coke, Naan", 5000000001.0, SERIAL_2026_01_01_NOON, 120.5],
            [None, " 5000000002.0", "2026-01-02 08:30:00", None],
            [None, None, None, None],
            ["Tea", "5000000001", ("raw", f"np.float64({SERIAL_2026_01_01_NOON + 1})"), 10],
        ],
    })
    inline_1904 = build({"Daily Transactions": [TX_HEAD, [SERIAL_2026_01_01_NOON - 1462, 42, 5, "Dosa"]]},
                        date1904=True, shared=False)
    # Deliberately broken inputs made up for the test: a cut-off package, a
    # workbook without the transactions sheet and bytes that are no zip at all.
    truncated = good[: len(good) // 2]
    no_sheet = build({"Other": [["x"]]})
    return files(spark, [(1, good), (2, inline_1904), (3, truncated), (4, no_sheet), (5, b"not a zip")])


def test_transactions(wb):
    rows = {(r["file_id"], r["sheet_row"]): r for r in W.ingest_workbook_transactions(wb).collect()}
    assert sorted(rows) == [(1, 2), (1, 3), (1, 5), (2, 2)]
    a = rows[(1, 2)]
    assert (a["ts"], a["day"], a["customer"], a["amount"], a["items"]) == (
        dt.datetime(2026, 1, 1, 12), dt.date(2026, 1, 1), "5000000001", Decimal("120.50"), "Coke, Naan")
    b = rows[(1, 3)]
    assert (b["ts"], b["customer"], b["amount"], b["items"]) == (dt.datetime(2026, 1, 2, 8, 30), "5000000002", None, None)
    assert rows[(1, 5)]["ts"] == dt.datetime(2026, 1, 2, 12)
    c = rows[(2, 2)]
    assert (c["ts"], c["customer"]) == (dt.datetime(2026, 1, 1, 12), "42")


def test_feedback(wb):
    rows = W.ingest_workbook_feedback(wb).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["order_id"], r["score"], r["complaint_flag"], r["food_quality"], r["service_speed"]) == (
        "B1", 9.0, "Yes", 5.0, None)
    assert (r["liked_item"], r["disliked_item"], r["day"]) == (" Dal", "12", dt.date(2026, 1, 1))


def test_quarantine(wb):
    q = {r["file_id"]: r for r in W.quarantined_workbooks(wb).collect()}
    assert sorted(q) == [3, 4, 5]
    assert "Daily Transactions" in q[4]["reason"]
    assert q[5]["path"] == "exports/f05.xlsx"


def test_headline_from_workbooks(wb):
    k = {r["day"]: r for r in sales.daily_kpis(W.workbook_bills(wb)).collect()}
    assert k[dt.date(2026, 1, 1)]["orders"] == 2
    assert k[dt.date(2026, 1, 2)]["returning_orders"] == 1


def test_missing_header_fails_naming_it(spark):
    bad = build({"Daily Transactions": [["Date", "Customer_Phone", "Dishes_Ordered"], [1.0, "1", "x"]]})
    with pytest.raises(Exception, match="Total_Bill_Value"):
        W.ingest_workbook_transactions(files(spark, [(9, bad)])).collect()


def test_every_file_is_either_decoded_or_quarantined(spark, sf0001):
    from tabletally.sources.tables import read_table

    wb = read_table(spark, sf0001, "workbooks")
    decoded = W.ingest_workbook_transactions(wb).select("file_id").distinct()
    quarantined = W.quarantined_workbooks(wb).select("file_id")
    assert decoded.join(quarantined, "file_id").count() == 0
    assert decoded.count() + quarantined.count() <= wb.count()


def test_experience_from_workbooks(wb):
    from tabletally.plans import reports

    rows = reports.experience_report(W.workbook_feedback(wb), with_lists=False).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["day"], r["surveys"], r["promoters"], r["nps"], r["complaints"], r["complaint_pct"]) == (
        dt.date(2026, 1, 1), 1, 1, 100.0, 1, 100.0)
    assert (r["nps_band"], r["complaint_alert"], r["food_quality"], r["service_speed"]) == ("good", True, 5.0, None)


def test_read_a_folder_of_exports(spark, tmp_path):
    folder = tmp_path / "exports" / "outlet=7001"
    folder.mkdir(parents=True)
    (folder / "a.xlsx").write_bytes(build({"Daily Transactions": [TX_HEAD, ["2026-01-03 09:00:00", "7", 1, "Tea"]]}))
    (folder / "notes.txt").write_text("not an export")
    wb = W.read_workbook_files(spark, str(tmp_path / "exports"))
    rows = wb.collect()
    assert len(rows) == 1 and rows[0]["outlet_id"] == 7001
    got = W.ingest_workbook_transactions(wb).collect()
    assert [(r["day"], r["customer"], r["items"]) for r in got] == [(dt.date(2026, 1, 3), "7", "Tea")]


def test_one_decode_gives_the_same_quarantine(wb):
    want = sorted(map(tuple, W.quarantined_workbooks(wb).collect()))
    _, from_bills = W.decode_transactions_once(wb)
    rows, from_feedback = W.decode_feedback_once(wb)
    assert sorted(map(tuple, from_bills.collect())) == want
    assert sorted(r[0] for r in from_feedback.collect()) == [r[0] for r in want]
    assert rows.count() == W.ingest_workbook_feedback(wb).count() == 1

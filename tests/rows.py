"""Small raw tables built by the tests; all rows are invented."""

import datetime as dt

RAW_BILLS_SCHEMA = (
    "row_id bigint, outlet_id bigint, bill_ts timestamp_ntz, customer_phone string, "
    "total_bill_value double, dishes_ordered string, arrived_at timestamp_ntz"
)
RAW_FEEDBACK_SCHEMA = (
    "row_id bigint, outlet_id bigint, call_ts timestamp_ntz, order_id string, nps_score double, "
    "complaint_flag string, complaint_details string, food_quality double, ambiance double, "
    "service_speed double, staff_hospitality double, menu_knowledge double, most_liked_dish string, "
    "least_liked_dish string, arrived_at timestamp_ntz"
)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def bills(spark, rows, outlet=1):
    """Raw bills from ``(row_id, time, phone, value, dishes)`` tuples."""
    data = [
        (r, outlet, ts(t), phone, None if v is None else float(v), items, ts("2027-01-01 00:00:00"))
        for r, t, phone, v, items in rows
    ]
    return spark.createDataFrame(data, RAW_BILLS_SCHEMA)


def calls(spark, rows, outlet=1):
    """Raw survey calls from 13-field tuples (row_id, time, order, score, flag, details, 5 ratings, liked, disliked)."""
    data = [
        (r[0], outlet, ts(r[1]), r[2], None if r[3] is None else float(r[3]), r[4], r[5],
         *[None if x is None else float(x) for x in r[6:11]], r[11], r[12], ts("2027-01-01 00:00:00"))
        for r in rows
    ]
    return spark.createDataFrame(data, RAW_FEEDBACK_SCHEMA)


# Edge-case bills: same-day repeats, anonymous customers, a gap, an undated row.
EDGE_BILLS = [
    (1, "2026-01-01 09:00:00", "111.0", 100, "Veg Biryani, Coke"),
    (2, "2026-01-01 23:59:59", "111", 50, "Coke,\tCoke"),
    (3, "2026-01-01 12:00:00", None, 50, None),
    (4, "2026-01-02 00:00:00", " 111 ", 300, "Coke, Veg Biryani, Butter Naan"),
    (5, "2026-01-02 13:00:00", None, None, "Biryani Rice,"),
    (6, "2026-01-04 10:00:00", "111.0 ", 2.5, "Rotisserie Chicken, coke"),
    (7, None, "222", 999, "Coke"),
    (8, "2026-01-05 10:00:00", "222", 0, "Parotta"),
]

# Edge-case calls: odd scores and flags, missing ratings and dishes.
EDGE_CALLS = [
    (1, "2026-01-01 10:00:00", "A1", 10, "No", None, 5, 4, 3, 5, None, "Coke", None),
    (2, "2026-01-01 11:00:00", "A2", 9, "yes", "Cold food", 3, 4, None, 5, None, "Veg Biryani", "Coke"),
    (3, "2026-01-01 12:00:00", "A3", 8.5, " yes", "Slow", 4, 4, 5, 5, None, "Veg Biryani", None),
    (4, "2026-01-01 13:00:00", None, 6, "YES", "Noisy", None, 2, 1, 5, None, None, None),
    (5, "2026-01-01 14:00:00", "A5", None, None, None, None, 1, None, 5, None, None, None),
    (6, "2026-01-02 10:00:00", "B1", 9, "No", None, 5, 5, 5, 5, 5, "Parotta", None),
    (7, "2026-01-02 11:00:00", "B2", 7, "Y", None, 4, 4, 4, 4, 4, "Coke", None),
    (8, "2026-01-03 10:00:00", "C1", 11, "Yes", None, 3, 3, 3, 3, 3, None, None),
    (9, "2026-01-04 10:00:00", "D1", 8, "No", None, 2, 2, 2, 2, 2, None, None),
]

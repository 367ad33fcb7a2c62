"""Ready-to-run jobs over a data folder.

Each ``run_*`` function takes a session and a folder holding the exported
tables (``bills.parquet``, ``feedback_calls.parquet``, ``outlets.parquet``,
``workbooks.parquet``), types the inputs, runs one report over the whole
tables and returns its DataFrame.  Jobs that store a table write it below the
cluster's shared folder (``spark.checkpoint.dir``) and return the stored rows.

Jobs with a ``day`` parameter take it from the data by default, so they run
anywhere without a clock: it is the last day with a bill, and ``today`` is the
day after it (the nightly run that reports the last sales day).  Jobs with a
``path`` parameter store their table there; a later run replaces the days it
reports and leaves the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletally.operators import approx, baskets, customers, days, dishsets, feedback, forecast, guests, periods, prices
from tabletally.operators import restatements, sales
from tabletally.plans import insights, reports
from tabletally.schema import BILL_COLUMNS, FEEDBACK_COLUMNS
from tabletally.session import new_table_dir
from tabletally.sinks import reports as report_sinks
from tabletally.sinks.tables import read_by_day, read_if_exists, write_by_day
from tabletally.sources import workbooks
from tabletally.sources.tables import read_bills, read_feedback, read_table


def _day(spark: SparkSession, base: str, day: dt.date | None):
    """``day`` as a column, by default the last day with a bill."""
    return F.lit(day) if day else days.last_bill_day(read_bills(spark, base, []))


def _stored(spark: SparkSession, df: DataFrame, name: str, cluster=(), path: str | None = None) -> DataFrame:
    path = path or new_table_dir(spark, name)
    write_by_day(df, path, "parquet", cluster)
    return read_by_day(spark, path, df.columns, schema=df.schema)


# Typed inputs ---------------------------------------------------------------


def run_load_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Type and de-duplicate bills, store them partitioned by day, return the stored table."""
    return _stored(spark, read_bills(spark, base), "bills_typed", ["row_id"]).select(*BILL_COLUMNS)


def run_load_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Type and de-duplicate survey calls, store them partitioned by day."""
    return _stored(spark, read_feedback(spark, base), "feedback_typed", ["row_id"]).select(*FEEDBACK_COLUMNS)


# Day selection --------------------------------------------------------------


def run_bills_on_day(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    return days.on_day(read_bills(spark, base), _day(spark, base, day))


def run_bills_on_previous_day(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    return days.on_previous_day(read_bills(spark, base), _day(spark, base, day))


def run_bills_before_day(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    return days.before_day(read_bills(spark, base), _day(spark, base, day))


def run_date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return days.date_bounds(read_bills(spark, base, []))


def run_default_report_day(spark: SparkSession, base: str, today: dt.date | None = None) -> DataFrame:
    return days.default_report_day(read_bills(spark, base, []), F.lit(today) if today else F.date_add(_day(spark, base, None), 1))


def run_day_coverage(spark: SparkSession, base: str) -> DataFrame:
    return days.day_coverage(read_bills(spark, base, []), read_feedback(spark, base))


# Sales ----------------------------------------------------------------------


def run_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_revenue(read_bills(spark, base, ["amount"]))


def run_daily_orders(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_orders(read_bills(spark, base, ["amount"]))


def run_average_order_value(spark: SparkSession, base: str) -> DataFrame:
    return sales.average_order_value(read_bills(spark, base, ["amount"]))


def run_revenue_change(spark: SparkSession, base: str) -> DataFrame:
    return sales.revenue_change(read_bills(spark, base, ["amount"]))


def run_orders_change(spark: SparkSession, base: str) -> DataFrame:
    return sales.orders_change(read_bills(spark, base, ["amount"]))


def run_customer_split(spark: SparkSession, base: str) -> DataFrame:
    return sales.customer_split(read_bills(spark, base, ["customer", "amount"]))


def run_acquisition_share(spark: SparkSession, base: str) -> DataFrame:
    return sales.acquisition_share(read_bills(spark, base, ["customer", "amount"]))


def run_daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return sales.daily_kpis(read_bills(spark, base, ["customer", "amount"]))


def run_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and orders per day and hour of the bill time."""
    return sales.hourly_sales(read_bills(spark, base, ["ts", "amount"]))


def run_sales_report_by_outlet(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_report_by_outlet(read_bills(spark, base, ["outlet_id", "customer", "amount"]))


def run_city_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.city_daily_revenue(read_bills(spark, base, ["outlet_id", "amount"]), read_table(spark, base, "outlets"))


# Customers ------------------------------------------------------------------


def run_known_customers(spark: SparkSession, base: str, day: dt.date | None = None) -> DataFrame:
    return customers.known_customers(read_bills(spark, base, ["customer"]), _day(spark, base, day))


def run_returning_bills(spark: SparkSession, base: str) -> DataFrame:
    return customers.returning_bills(read_bills(spark, base, ["customer", "amount"]))


def run_customer_first_days(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_first_days(read_bills(spark, base, ["customer", "amount"]))


def run_normalize_customers(spark: SparkSession, base: str) -> DataFrame:
    return customers.normalize_customers(read_table(spark, base, "bills"))


# Baskets --------------------------------------------------------------------


def run_customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_cohorts(read_bills(spark, base, ["customer"]))


def run_outlet_item_mix(spark: SparkSession, base: str) -> DataFrame:
    return baskets.outlet_item_mix(read_bills(spark, base, ["outlet_id", "items"]))


def run_explode_items(spark: SparkSession, base: str) -> DataFrame:
    return baskets.explode_items(read_bills(spark, base, ["items"]))


def run_split_items(spark: SparkSession, base: str) -> DataFrame:
    return baskets.split_baskets(read_bills(spark, base, ["items"]))


def run_item_counts(spark: SparkSession, base: str) -> DataFrame:
    return baskets.item_counts(read_bills(spark, base, ["items"]))


def run_item_ranks(spark: SparkSession, base: str) -> DataFrame:
    return baskets.item_ranks(read_bills(spark, base, ["items"]))


def run_top_items(spark: SparkSession, base: str) -> DataFrame:
    return baskets.top_items(read_bills(spark, base, ["items"]), 3)


def run_bottom_items(spark: SparkSession, base: str) -> DataFrame:
    return baskets.bottom_items(read_bills(spark, base, ["items"]), 3)


def run_best_and_least_item(spark: SparkSession, base: str) -> DataFrame:
    return baskets.best_and_least_item(read_bills(spark, base, ["items"]))


def run_categorize_items(spark: SparkSession, base: str) -> DataFrame:
    return baskets.categorize_items(read_bills(spark, base, ["items"]))


def run_category_volume(spark: SparkSession, base: str) -> DataFrame:
    return baskets.category_volume(read_bills(spark, base, ["items"]))


def run_basket_pairs(spark: SparkSession, base: str) -> DataFrame:
    return baskets.basket_pairs(read_bills(spark, base, ["items"]))


def run_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return baskets.pair_counts(read_bills(spark, base, ["items"]))


def run_top_pairs(spark: SparkSession, base: str) -> DataFrame:
    return baskets.top_pairs(read_bills(spark, base, ["items"]), 4)


# Feedback -------------------------------------------------------------------


def run_survey_count(spark: SparkSession, base: str) -> DataFrame:
    return feedback.survey_count(read_feedback(spark, base))


def run_nps_buckets(spark: SparkSession, base: str) -> DataFrame:
    return feedback.nps_buckets(read_feedback(spark, base))


def run_net_promoter_score(spark: SparkSession, base: str) -> DataFrame:
    return feedback.net_promoter_score(read_feedback(spark, base))


def run_complaint_rate(spark: SparkSession, base: str) -> DataFrame:
    return feedback.complaint_rate(read_feedback(spark, base))


def run_nps_band(spark: SparkSession, base: str) -> DataFrame:
    return feedback.nps_bands(read_feedback(spark, base))


def run_complaint_alert(spark: SparkSession, base: str) -> DataFrame:
    return feedback.complaint_alerts(read_feedback(spark, base), 10.0)


def run_rating_means(spark: SparkSession, base: str) -> DataFrame:
    return feedback.rating_means(read_feedback(spark, base))


def run_complaints(spark: SparkSession, base: str) -> DataFrame:
    return feedback.complaints(read_feedback(spark, base))


def run_complaint_log(spark: SparkSession, base: str) -> DataFrame:
    """The complaint action list, stored partitioned by day."""
    return _stored(spark, feedback.complaint_log(read_feedback(spark, base)), "complaint_log", ["row_id"])


def run_complaint_themes(spark: SparkSession, base: str) -> DataFrame:
    return feedback.complaint_themes(read_feedback(spark, base))


def run_liked_mentions(spark: SparkSession, base: str) -> DataFrame:
    return feedback.liked_mentions(read_feedback(spark, base))


def run_disliked_mentions(spark: SparkSession, base: str) -> DataFrame:
    return feedback.disliked_mentions(read_feedback(spark, base))


def run_most_liked_items(spark: SparkSession, base: str) -> DataFrame:
    return feedback.most_liked_items(read_feedback(spark, base), 3)


def run_most_disliked_items(spark: SparkSession, base: str) -> DataFrame:
    return feedback.most_disliked_items(read_feedback(spark, base), 3)


def run_experience_report(spark: SparkSession, base: str) -> DataFrame:
    """The daily customer-experience report, stored partitioned by day."""
    return _stored(spark, reports.experience_report(read_feedback(spark, base)), "experience_report")


def run_experience_report_by_outlet(spark: SparkSession, base: str) -> DataFrame:
    return reports.experience_report_by_outlet(read_feedback(spark, base))


def run_complaint_bills(spark: SparkSession, base: str) -> DataFrame:
    """Every complaint with the bill its order id names."""
    return reports.complaint_bills(read_bills(spark, base, ["outlet_id", "amount", "items"]), read_feedback(spark, base))


def run_dish_feedback_vs_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.dish_feedback_vs_sales(read_bills(spark, base, ["items"]), read_feedback(spark, base))


# Reports and text -----------------------------------------------------------


def run_sales_report(spark: SparkSession, base: str) -> DataFrame:
    """The daily sales report, stored partitioned by day."""
    return _stored(spark, reports.sales_report(read_bills(spark, base, ["customer", "amount", "items"])), "sales_report")


def run_daily_snapshot(spark: SparkSession, base: str, day: dt.date | None = None, path: str | None = None) -> DataFrame:
    """The snapshot of one day, stored under that day."""
    day = day or read_bills(spark, base, []).agg(F.max("day")).first()[0]
    tx = read_bills(spark, base, ["customer", "amount", "items"])
    return _stored(spark, reports.daily_snapshot(tx, F.lit(day).cast("date")), "daily_snapshot", path=path).where(
        F.col("day").eqNullSafe(F.lit(day))
    )


def run_yesterday_report(
    spark: SparkSession, base: str, today: dt.date | None = None, path: str | None = None
) -> DataFrame:
    """The nightly report of the day before ``today``, stored under that day as UTF-8 JSON."""
    last = read_bills(spark, base, []).agg(F.max("day")).first()[0]
    day = today - dt.timedelta(days=1) if today else last
    snap = reports.daily_snapshot(read_bills(spark, base, ["customer", "amount", "items"]), F.lit(day).cast("date"))
    path = path or new_table_dir(spark, "yesterday_report")
    write_by_day(snap, path, "json")
    stored = spark.read.schema(snap.schema).json(path).where(F.col("day").eqNullSafe(F.lit(day)))
    return stored.select(*reports.SNAPSHOT_COLUMNS)


def run_day_dashboard(spark: SparkSession, base: str, day: dt.date | None = None, path: str | None = None) -> DataFrame:
    """Sales, customer experience and complaints of one day, stored under that day."""
    tx = read_bills(spark, base, ["customer", "amount", "items"])
    board = insights.day_dashboard(tx, read_feedback(spark, base), day).checkpoint(eager=True)
    return _stored(spark, board, "day_dashboard", path=path).join(board.select("day"), "day", "left_semi")


def run_return_after_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Whether guests come back within 60 days of a survey call."""
    return insights.return_after_feedback(read_bills(spark, base, ["customer"]), read_feedback(spark, base))


def run_report_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Each day's figures as the report of the next day knew them, beside today's."""
    return restatements.report_restatements(read_bills(spark, base, ["customer", "amount", "arrived_at"]))


def run_dish_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Units of each dish that each outlet will sell in the coming week, and the last week's forecast beside its sales."""
    return forecast.dish_demand_forecast(read_bills(spark, base, ["outlet_id", "items"]))


def run_period_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly, monthly and yearly sales of every outlet, every city and the chain."""
    return periods.period_report(read_bills(spark, base, ["outlet_id", "customer", "amount"]), read_table(spark, base, "outlets"))


def run_guest_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One profile per guest, however the phone number was typed."""
    return guests.guest_profiles(read_bills(spark, base, ["customer", "amount", "items"]), read_feedback(spark, base))


def run_guest_return_chance(spark: SparkSession, base: str) -> DataFrame:
    """How likely each guest comes back within 30 days, and last month's estimate beside what happened."""
    return guests.guest_return_chance(read_bills(spark, base, ["customer"]))


def run_dish_prices(spark: SparkSession, base: str) -> DataFrame:
    """The price of every dish, worked out from bill totals and baskets."""
    return prices.dish_prices(read_bills(spark, base, ["amount", "items"]))


def run_dish_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Money earned by each dish on each day."""
    tx = read_bills(spark, base, ["amount", "items"])
    return prices.dish_revenue(tx, prices.dish_prices(tx))


def run_frequent_dish_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sets of dishes that guests often order together."""
    return dishsets.frequent_dish_sets(read_bills(spark, base, ["items"]))


def run_experience_by_dish(spark: SparkSession, base: str) -> DataFrame:
    """How guests who ordered a dish rate their visit, beside those who did not."""
    return insights.experience_by_dish(read_bills(spark, base, ["items"]), read_feedback(spark, base))


def run_outlet_load_status(spark: SparkSession, base: str) -> DataFrame:
    """Per outlet, whether its newest export failed to load and how far good data reaches.

    Every bad file is stored in the quarantine with its path and reason.
    """
    wb = read_table(spark, base, "workbooks")
    rows, quarantine = workbooks.decode_transactions_once(wb)
    quarantine.write.parquet(new_table_dir(spark, "quarantined_workbooks"))
    return insights.outlet_load_status(wb, read_table(spark, base, "outlets"), rows, quarantine)


def run_day_health(spark: SparkSession, base: str) -> DataFrame:
    return reports.day_health(read_bills(spark, base, ["customer", "amount"]), read_feedback(spark, base))


def run_sales_list_text(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_list_text(read_bills(spark, base, ["items"]))


def run_feedback_list_text(spark: SparkSession, base: str) -> DataFrame:
    return reports.feedback_list_text(read_feedback(spark, base))


def run_trend_labels(spark: SparkSession, base: str) -> DataFrame:
    return reports.trend_labels(read_bills(spark, base, ["customer", "amount"]))


def run_format_metrics(spark: SparkSession, base: str) -> DataFrame:
    return reports.format_metrics(read_bills(spark, base, ["customer", "amount"]), read_feedback(spark, base))


def run_daily_summary_text(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_summary_text(read_bills(spark, base, ["customer", "amount", "items"]))


# Spreadsheet exports ----------------------------------------------------------


def run_ingest_workbook_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Decode the transactions sheet of every export, quarantine bad files, store rows by day."""
    wb = read_table(spark, base, "workbooks")
    rows, quarantine = workbooks.decode_transactions_once(wb)
    quarantine.write.mode("overwrite").parquet(new_table_dir(spark, "quarantined_workbooks"))
    return _stored(spark, rows, "workbook_bills", ["file_id", "sheet_row"])


def run_ingest_workbook_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Decode the feedback sheet of every export, quarantine bad files, store rows by day."""
    wb = read_table(spark, base, "workbooks")
    rows, quarantine = workbooks.decode_feedback_once(wb)
    quarantine.write.mode("overwrite").parquet(new_table_dir(spark, "quarantined_workbooks"))
    return _stored(spark, rows, "workbook_feedback", ["file_id", "sheet_row"])


def run_quarantined_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Every export that cannot be decoded, with its path and the reason."""
    return workbooks.quarantined_workbooks(read_table(spark, base, "workbooks"))


def run_sales_report_from_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Daily headline sales figures straight from the exports, stored by day."""
    wb = read_table(spark, base, "workbooks")
    rows, quarantine = workbooks.decode_transactions_once(wb)
    quarantine.write.mode("overwrite").parquet(new_table_dir(spark, "quarantined_workbooks"))
    return _stored(spark, sales.daily_kpis(workbooks.workbook_bills(wb, rows)), "sales_report_from_workbooks")


def run_experience_report_from_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Daily experience headline figures straight from the exports, stored by day."""
    wb = read_table(spark, base, "workbooks")
    rows, quarantine = workbooks.decode_feedback_once(wb)
    quarantine.write.mode("overwrite").parquet(new_table_dir(spark, "quarantined_workbooks"))
    report = reports.experience_report(workbooks.workbook_feedback(wb, rows), with_lists=False)
    return _stored(spark, report, "experience_report_from_workbooks")


# Stored report tables -------------------------------------------------------------


def run_write_daily_reports(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store the whole sales report of every day; a table already at ``path`` gets only its changed days rewritten."""
    report = reports.sales_report(read_bills(spark, base, ["customer", "amount", "items"]))
    if path and read_if_exists(spark, path) is not None:
        report_sinks.restate_daily_reports(report, path)
    else:
        path = path or new_table_dir(spark, "daily_reports")
        report_sinks.write_daily_reports(report, path)
    return report_sinks.read_daily_reports(spark, path, report.columns)


def run_backfill_sales_reports(
    spark: SparkSession,
    base: str,
    path: str | None = None,
    from_day: dt.date | None = None,
    to_day: dt.date | None = None,
) -> DataFrame:
    """Rebuild the stored sales report, by default for all bill dates, in chunks of 92 days.

    With a ``path``, a run that was stopped goes on where it was.
    """
    tx = read_bills(spark, base, ["customer", "amount", "items"])
    first, last = days.date_bounds(tx).first()
    if first is None:
        return reports.sales_report(tx).where(F.lit(False))
    path = path or new_table_dir(spark, "backfill_reports")
    return report_sinks.backfill_daily_reports(
        spark, lambda: reports.sales_report(tx), path, from_day or first, to_day or last, chunk_days=92
    )


# Bounded-error rankings ---------------------------------------------------------------


def run_approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_items(read_bills(spark, base, ["items"]), 10)


def run_approx_top_pairs(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_pairs(read_bills(spark, base, ["items"]), 4)


def run_approx_returning_orders(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_returning_orders(read_bills(spark, base, ["customer", "amount"]))

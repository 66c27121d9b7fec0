"""One runnable entry per query: ``fn(spark, path)`` reads the tables under
``path`` and returns the query's result DataFrame.

Jobs that write tables write into a fresh run folder under the session's work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.operators import dashboards as B
from brigade.operators import dispatch as D
from brigade.operators import insights as N
from brigade.operators import inventory as I
from brigade.operators import models as M
from brigade.operators import orders as O
from brigade.operators import periods as P
from brigade.operators import quality as Q
from brigade.operators import recipes as C
from brigade.operators import recommendations as K
from brigade.operators import reports as R
from brigade.operators import views as V
from brigade.operators import workload as W
from brigade.plans import jobs as J
from brigade.plans import replay as Y
from brigade.session import run_folder
from brigade.sources import sinks
from brigade.sources.tables import Tables, read_table


def _t(spark: SparkSession, path: str) -> Tables:
    return Tables(spark, path)


def _appended(rows: DataFrame, table: str, *key: str) -> DataFrame:
    """Append ``rows`` to a stored table that holds each ``key`` once, and return that table."""
    folder = run_folder(rows.sparkSession, table)
    sinks.append_new(rows, folder, list(key))
    return rows.sparkSession.read.parquet(folder)


# views
def daily_revenue(spark, path) -> DataFrame:
    return V.daily_revenue(_t(spark, path))


def kitchen_performance(spark, path) -> DataFrame:
    return V.kitchen_performance(_t(spark, path))


def menu_performance(spark, path) -> DataFrame:
    return V.menu_performance(_t(spark, path))


def customer_insights(spark, path) -> DataFrame:
    return V.customer_insights(_t(spark, path))


def delivery_performance(spark, path) -> DataFrame:
    return V.delivery_performance(_t(spark, path))


def inventory_analysis(spark, path) -> DataFrame:
    return V.inventory_analysis(_t(spark, path))


def staff_performance(spark, path) -> DataFrame:
    return V.staff_performance(_t(spark, path))


def feedback_analysis(spark, path) -> DataFrame:
    return V.feedback_analysis(_t(spark, path))


def financial_performance(spark, path) -> DataFrame:
    return V.financial_performance(_t(spark, path))


def peak_hours_analysis(spark, path) -> DataFrame:
    return V.peak_hours_analysis(_t(spark, path))


def peak_hours_analysis_deduped(spark, path) -> DataFrame:
    return V.peak_hours_analysis_deduped(_t(spark, path))


# reports
def calculate_daily_revenue(spark, path) -> DataFrame:
    return R.calculate_daily_revenue(_t(spark, path))


def calculate_staff_efficiency(spark, path) -> DataFrame:
    return R.calculate_staff_efficiency(_t(spark, path))


def generate_performance_report(spark, path) -> DataFrame:
    reports = R.generate_performance_report(_t(spark, path), "2025-06-01", "2025-06-30")
    return _appended(reports, "performance_reports", "restaurant_id", "start_date", "end_date")


def daily_summaries(spark, path) -> DataFrame:
    return _appended(R.daily_summaries(_t(spark, path)), "daily_summaries", "restaurant_id", "summary_date")


# stock
def process_inventory_reorder(spark, path) -> DataFrame:
    return J.reorder_stock(_t(spark, path), run_folder(spark, "reorder"))[0]


def inventory_reorder_logs(spark, path) -> DataFrame:
    return J.reorder_stock(_t(spark, path), run_folder(spark, "reorder"))[1]


def consume_inventory(spark, path) -> DataFrame:
    return J.consume_inventory(_t(spark, path), run_folder(spark, "consume"))


def cancel_orders(spark, path) -> DataFrame:
    return J.cancel_orders(_t(spark, path), run_folder(spark, "cancel"))


def ingredient_usage(spark, path) -> DataFrame:
    return I.ingredient_usage(_t(spark, path))


def food_cost_variance(spark, path) -> DataFrame:
    return C.food_cost_variance(_t(spark, path))


def stock_expiry_waste(spark, path) -> DataFrame:
    return C.stock_expiry_waste(_t(spark, path))


# orders
def create_orders(spark, path) -> DataFrame:
    t = _t(spark, path)
    orders = run_folder(spark, "customer_orders")
    sinks.append_new(O.new_order_rows(t)[0], orders, "id")
    asked = O.requests_of(t, "create_order").select("request_id", O.order_id_of("request_id").alias("id"))
    return spark.read.parquet(orders).join(asked, "id").select(
        "request_id", F.col("id").alias("order_id"), "customer_id", "restaurant_id", "order_time", "status", "payment_status", "total_amount",
        "special_instructions")


def create_order_lines(spark, path) -> DataFrame:
    return _appended(O.create_order_lines(_t(spark, path)), "order_lines", "request_id", "position")


def create_order_rejects(spark, path) -> DataFrame:
    return _appended(O.create_order_rejects(_t(spark, path)), "order_rejects", "request_id")


def update_order_statuses(spark, path) -> DataFrame:
    return J.update_order_statuses(_t(spark, path), run_folder(spark, "status"))


def update_order_status_rejects(spark, path) -> DataFrame:
    return _appended(O.update_order_status_rejects(_t(spark, path)), "status_rejects", "request_id")


def nearest_driver(spark, path) -> DataFrame:
    return D.nearest_driver(_t(spark, path))


def delivery_area_overlap(spark, path) -> DataFrame:
    return D.delivery_area_overlap(_t(spark, path))


def dispatch_distance_review(spark, path) -> DataFrame:
    return D.dispatch_distance_review(_t(spark, path))


def dispatch_rejects(spark, path) -> DataFrame:
    return _appended(D.dispatch_rejects(_t(spark, path)), "dispatch_rejects", "request_id")


# quality
def deduplicate_rows(spark, path) -> DataFrame:
    return Q.deduplicate_rows(read_table(spark, path, "customer_orders"))


def check_rows(spark, path) -> DataFrame:
    return Q.check_rows(_t(spark, path))


def check_unique(spark, path) -> DataFrame:
    return Q.check_unique(_t(spark, path))


def check_references(spark, path) -> DataFrame:
    return Q.check_references(_t(spark, path))


# dashboards and analytics
def executive_summary(spark, path) -> DataFrame:
    return B.executive_summary(_t(spark, path))


def top_dishes(spark, path) -> DataFrame:
    return B.top_dishes(_t(spark, path))


def top_locations(spark, path) -> DataFrame:
    return B.top_locations(_t(spark, path))


def revenue_by_area(spark, path) -> DataFrame:
    return B.revenue_by_area(_t(spark, path))


def approx_daily_unique_customers(spark, path) -> DataFrame:
    return N.approx_daily_unique_customers(_t(spark, path))


def approx_delivery_time_quantiles(spark, path) -> DataFrame:
    return N.approx_delivery_time_quantiles(_t(spark, path))


def approx_top_dishes(spark, path) -> DataFrame:
    return N.approx_top_dishes(_t(spark, path))


def period_figures(spark, path) -> DataFrame:
    return P.period_figures(P.store_daily_figures(_t(spark, path), run_folder(spark, "daily-figures")))


def late_arrivals_by_day(spark, path) -> DataFrame:
    return N.late_arrivals_by_day(_t(spark, path))


def expense_breakdown(spark, path) -> DataFrame:
    return N.expense_breakdown(_t(spark, path))


def order_total_reconciliation(spark, path) -> DataFrame:
    return N.order_total_reconciliation(_t(spark, path))


def restaurant_day_scorecard(spark, path) -> DataFrame:
    return N.restaurant_day_scorecard(_t(spark, path))


def weekly_demand_heatmap(spark, path) -> DataFrame:
    return N.weekly_demand_heatmap(_t(spark, path))


def order_fulfillment_times(spark, path) -> DataFrame:
    return N.order_fulfillment_times(_t(spark, path))


def delivery_sla_breaches(spark, path) -> DataFrame:
    return N.delivery_sla_breaches(_t(spark, path))


def review_response_backlog(spark, path) -> DataFrame:
    return N.review_response_backlog(_t(spark, path))


def customer_demographics(spark, path) -> DataFrame:
    return N.customer_demographics(_t(spark, path))


def driver_utilisation(spark, path) -> DataFrame:
    return W.driver_utilisation(_t(spark, path))


def kitchen_load_by_hour(spark, path) -> DataFrame:
    return W.kitchen_load_by_hour(_t(spark, path))


def customer_cohort_retention(spark, path) -> DataFrame:
    return N.customer_cohort_retention(_t(spark, path))


def customer_rfm_scores(spark, path) -> DataFrame:
    return N.customer_rfm_scores(_t(spark, path))


def menu_engineering(spark, path) -> DataFrame:
    return N.menu_engineering(_t(spark, path))


def dish_recommendations(spark, path) -> DataFrame:
    return K.dish_recommendations(_t(spark, path))


def dish_pair_affinity(spark, path) -> DataFrame:
    return N.dish_pair_affinity(_t(spark, path))


def customer_return_forecast(spark, path) -> DataFrame:
    return M.customer_return_forecast(_t(spark, path))


def review_rating_model(spark, path) -> DataFrame:
    return M.review_rating_model(_t(spark, path))


def customer_clusters(spark, path) -> DataFrame:
    return M.customer_clusters(_t(spark, path))


def daily_order_forecast(spark, path) -> DataFrame:
    return M.daily_order_forecast(_t(spark, path))


# jobs that write
def refresh_views(spark, path) -> DataFrame:
    return J.refresh_views(_t(spark, path), run_folder(spark, "views"))


def process_end_of_day(spark, path) -> DataFrame:
    return J.process_end_of_day(_t(spark, path), run_folder(spark, "close"))


def backfill_daily_closes(spark, path) -> DataFrame:
    return J.backfill_daily_closes(_t(spark, path), run_folder(spark, "closes"))


def run_daily_tasks(spark, path) -> DataFrame:
    return J.run_daily_tasks(_t(spark, path), run_folder(spark, "nightly"))


def ingest_tables(spark, path) -> DataFrame:
    return J.ingest_tables(spark, path, run_folder(spark, "ingest"))


def order_intake(spark, path) -> DataFrame:
    return J.order_intake(_t(spark, path), run_folder(spark, "intake"))


def order_status_updates(spark, path) -> DataFrame:
    return J.order_status_updates(_t(spark, path), run_folder(spark, "status"))


def assign_delivery_drivers(spark, path) -> DataFrame:
    return J.assign_delivery_drivers(_t(spark, path), run_folder(spark, "dispatch"))


def archive_orders(spark, path) -> DataFrame:
    return J.archive_orders(_t(spark, path), run_folder(spark, "archive"))


def replay_request_log(spark, path) -> DataFrame:
    return Y.live_orders(Y.apply_requests(_t(spark, path), run_folder(spark, "live"), J.DEFAULT_AS_OF))

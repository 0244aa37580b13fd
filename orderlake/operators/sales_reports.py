"""Sales reports built from the rollups.

Lookback windows include their first day or hour and have no upper bound: ``as_of`` determines the
window start but does not filter out later orders.
"""

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum, safe_mean, money_sum
from orderlake.functions.times import (
    DAY,
    HOUR,
    DayRange,
    days_before,
    in_date_ranges,
    to_utc,
    timestamp_literal,
)
from orderlake.operators.ranking import top_n

DEFAULT_HOURS = 24


def _order_date_between(start: date | None, end: date | None = None) -> Column:
    return in_date_ranges("order_date", "date", [DayRange(start, end)])


def _filter_last_24_hours(hourly: DataFrame, as_of: datetime) -> DataFrame:
    return hourly.filter(
        F.col("order_hour") >= timestamp_literal(as_of - timedelta(hours=24))
    )


def subtract_months(as_of: datetime, months: int) -> date:
    """Subtract ``months`` from the UTC date of ``as_of``, clamping to the end of the month."""
    today = to_utc(as_of).date()
    year, month = divmod(today.year * 12 + today.month - 1 - months, 12)
    return date(
        year, month + 1, min(today.day, calendar.monthrange(year, month + 1)[1])
    )


def build_daily_report(
    daily: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return daily sales from ``start`` to ``end``, ranked by date descending."""
    # An unpartitioned window is safe here: there is one row per day regardless of order volume.
    position = F.row_number().over(Window.orderBy(F.desc("order_date"))).cast("bigint")
    return daily.filter(_order_date_between(start, end)).withColumn(
        "position", position
    )


def build_hourly_report(
    hourly: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the latest ``limit`` hourly sales buckets starting between ``start`` and ``end``.

    A ``limit`` of 0 falls back to the default of 24.
    """
    if start:
        hourly = hourly.filter(F.col("order_hour") >= timestamp_literal(start))
    if end:
        hourly = hourly.filter(F.col("order_hour") <= timestamp_literal(end))
    return top_n(hourly, limit or DEFAULT_HOURS, [F.desc("order_hour")])


def status_report(
    by_status: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return order totals by day and status from ``start`` to ``end``, ranked newest day first."""
    # Collect each day's statuses into a sorted array so the window only sees one row per day.
    statuses = F.sort_array(
        F.collect_list(F.struct("status", "order_count", "total_amount"))
    )
    daily = (
        by_status.filter(_order_date_between(start, end))
        .groupBy("order_date")
        .agg(statuses.alias("rows"))
    )
    offset = F.sum(F.size("rows")).over(Window.orderBy(F.desc("order_date"))) - F.size(
        "rows"
    )
    exploded = daily.withColumn("newer", offset).select(
        "order_date", "newer", F.posexplode("rows")
    )
    return exploded.selectExpr("order_date", "col.*", "newer + pos + 1 AS position")


def compute_sales_kpis(
    daily: DataFrame, by_user: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Compute the dashboard KPIs over the lookback window.

    ``aov`` is the unweighted mean of the daily averages and ``customers`` counts a user once per
    day. ``weighted_aov`` and ``distinct_customers`` are computed over the whole period; the latter
    is derived from the user rollup's ``net_orders``.
    """
    in_period = _order_date_between(days_before(as_of, lookback_days))
    buyers = by_user.filter("net_orders > 0").filter(in_period)
    revenue = money_sum("total_revenue")
    order_count = count_sum("order_count")
    kpis = daily.filter(in_period).agg(
        revenue.alias("revenue"),
        order_count.alias("order_count"),
        F.avg("avg_order_value").alias("aov"),
        safe_mean(revenue, order_count).alias("weighted_aov"),
        count_sum("unique_customers").alias("customers"),
    )
    distinct_customers = buyers.agg(F.count_distinct("user_id"))
    return kpis.withColumn("distinct_customers", distinct_customers.scalar())


def daily_trend(daily: DataFrame, as_of: datetime, lookback_days: int) -> DataFrame:
    """Return daily revenue and order counts, oldest first, without filling missing dates."""
    return (
        daily.filter(_order_date_between(days_before(as_of, lookback_days)))
        .select("order_date", F.col("total_revenue").alias("revenue"), "order_count")
        .orderBy("order_date")
    )


def status_mix(
    by_status: DataFrame, as_of: datetime, lookbacks: Sequence[int]
) -> DataFrame:
    """Count orders by status for each lookback window, given in days."""
    today = F.lit(to_utc(as_of).date())
    return (
        by_status.withColumn("lookback_days", F.explode(F.lit(sorted(set(lookbacks)))))
        .filter(F.col("order_date") >= F.date_sub(today, "lookback_days"))
        .groupBy("lookback_days", "status")
        .agg(count_sum("order_count").alias("order_count"))
    )


def top_customers(
    by_user: DataFrame, as_of: datetime, lookback_days: int, limit: int = 20
) -> DataFrame:
    """Return the top spenders by email, with their mean daily and weighted average order values."""
    order_count = count_sum("order_count")
    total_spent = money_sum("total_spent")
    customers = (
        by_user.filter(_order_date_between(days_before(as_of, lookback_days)))
        .groupBy("user_email")
        .agg(
            order_count.alias("total_orders"),
            total_spent.alias("total_spent"),
            F.avg("avg_order_value").alias("avg_order_value"),
            safe_mean(total_spent, order_count).alias("weighted_avg"),
        )
    )
    return top_n(customers, limit, [F.desc("total_spent"), "user_email"])


def sales_today(daily: DataFrame, as_of: datetime) -> DataFrame:
    """Return the daily rollup row for the UTC date of ``as_of``, if any."""
    today = to_utc(as_of).date()
    return daily.filter(_order_date_between(today, today))


def monthly_comparison(daily: DataFrame, as_of: datetime, months: int) -> DataFrame:
    """Sum revenue and orders by month over a ``months`` lookback; the first month is partial."""
    return (
        daily.filter(_order_date_between(subtract_months(as_of, months)))
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            money_sum("total_revenue").alias("revenue"),
            count_sum("order_count").alias("order_count"),
        )
        .orderBy("month_start")
    )


def hourly_revenue_trend(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Return revenue for hourly buckets starting in the last 24 hours, oldest first."""
    recent = _filter_last_24_hours(hourly, as_of)
    return recent.selectExpr("order_hour", "total_revenue AS revenue").orderBy(
        "order_hour"
    )


def hour_of_day_trend(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Sum orders and revenue by UTC hour of day for buckets starting in the last 24 hours."""
    hour_of_day = (F.pmod(F.unix_seconds("order_hour"), F.lit(DAY)) / HOUR).cast("int")
    return (
        _filter_last_24_hours(hourly, as_of)
        .groupBy(hour_of_day.alias("hour_of_day"))
        .agg(
            count_sum("order_count").alias("order_count"),
            money_sum("total_revenue").alias("revenue"),
        )
        .orderBy("hour_of_day")
    )

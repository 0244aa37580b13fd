"""Monitoring dashboard queries over the last hour and day of orders, across all statuses.

These expect active orders. If given the raw log, they count every loaded version.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum
from orderlake.functions.status import is_counted_by_policy
from orderlake.functions.times import HOUR, MINUTE, floor_time, timestamp_literal
from orderlake.operators.ranking import top_n
from orderlake.schemas import WIDE_MONEY_SUM

RECENT_ORDER_COLUMNS = (
    "order_id",
    "user_email",
    "order_date",
    "total_amount",
    "items_count",
    "status",
    "payment_method",
    "payment_status",
)


def _within_last_hours(hours: int, as_of: datetime) -> Column:
    return F.col("order_date") >= timestamp_literal(as_of - timedelta(hours=hours))


def live_kpis(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the last hour's orders, revenue and paid orders, and the last day's pending count."""
    in_last_hour = _within_last_hours(1, as_of)
    return orders.filter(_within_last_hours(24, as_of)).agg(
        F.count_if(in_last_hour).alias("orders_last_hour"),
        money_sum(F.when(in_last_hour, F.col("total_amount"))).alias(
            "revenue_last_hour"
        ),
        F.count_if(F.col("status") == "PENDING").alias("pending_orders"),
        F.count_if(in_last_hour & is_counted_by_policy("paid")).alias(
            "successful_orders"
        ),
    )


def minute_rates(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the last hour's orders and revenue by minute, oldest first, leaving gaps."""
    return (
        orders.filter(_within_last_hours(1, as_of))
        .groupBy(floor_time("order_date", MINUTE).alias("order_minute"))
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
        )
        .orderBy("order_minute")
    )


def status_per_hour(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Count the last 24 hours of orders by hour and exact status."""
    return (
        orders.filter(_within_last_hours(24, as_of))
        .groupBy(floor_time("order_date", HOUR).alias("order_hour"), "status")
        .agg(F.count("*").alias("order_count"))
        .orderBy("order_hour", "status")
    )


def payment_mix(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Count the last 24 hours of orders by payment method and, separately, by payment status."""
    return (
        orders.filter(_within_last_hours(24, as_of))
        .unpivot([], ["payment_method", "payment_status"], "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("order_count"))
    )


def recent_orders(
    orders: DataFrame, as_of: datetime, limit: int = 50, hours: int | None = 1
) -> DataFrame:
    """Return the latest orders within the last ``hours``, or of all time if ``hours`` is None."""
    recent = (
        orders if hours is None else orders.filter(_within_last_hours(hours, as_of))
    )
    latest = top_n(recent, limit, [F.desc("order_date"), "order_id", "user_id"])
    return latest.select("position", *RECENT_ORDER_COLUMNS)


def series_points(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Build the four dashboard time series from a single aggregation by minute and status."""
    minute_totals = (
        orders.filter(_within_last_hours(24, as_of))
        .groupBy(
            floor_time("order_date", MINUTE).alias("minute"),
            _within_last_hours(1, as_of).alias("in_last_hour"),
            "status",
        )
        .agg(F.count("*").alias("orders"), money_sum("total_amount").alias("revenue"))
    )
    minute = F.col("minute")
    hour = floor_time("minute", HOUR)
    in_last_hour = F.col("in_last_hour")
    is_sale = is_counted_by_policy("net") & (
        hour >= timestamp_literal(as_of - timedelta(hours=24))
    )

    def build_point(
        name: str, time: Column, value_col: str, status: Column | str = ""
    ) -> Column:
        value = F.col(value_col).cast(WIDE_MONEY_SUM).alias("value")
        labels = F.lit(name).alias("series_name"), F.lit(status).alias("status")
        return F.struct(*labels, time.alias("time"), value)

    point_structs = F.array(
        F.when(is_sale, build_point("hourly_revenue", hour, "revenue")),
        F.when(in_last_hour, build_point("orders_per_minute", minute, "orders")),
        F.when(in_last_hour, build_point("revenue_per_minute", minute, "revenue")),
        build_point("status_per_hour", hour, "orders", F.col("status")),
    )
    points = minute_totals.select(F.inline(F.array_compact(point_structs)))
    return points.groupBy("series_name", "status", "time").agg(
        F.sum("value").alias("value")
    )


def series_summary(points: DataFrame) -> DataFrame:
    """Compute legend statistics for each series: latest value, mean, peak and total."""
    count = F.count("*")
    total = F.sum("value").cast("double")
    return points.groupBy("series_name", "status").agg(
        count.alias("point_count"),
        F.max_by("value", "time").cast("double").alias("latest"),
        (total / count).alias("mean"),
        F.max("value").cast("double").alias("peak"),
        total.alias("total"),
    )

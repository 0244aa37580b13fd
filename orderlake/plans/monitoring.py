"""Live order monitoring. The panels scan the log only from yesterday onward."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.times import DayRange, days_before, to_utc, default_to_now
from orderlake.operators import live_reports
from orderlake.plans.warehouse import read_active
from orderlake.schemas import ORDER_LOG
from orderlake.session import cached
from orderlake.sources.store import Folders, open_source, open_target


def _read_recent_orders(
    spark: SparkSession, source: Folders, as_of: datetime, raw: bool = False
) -> DataFrame:
    store = open_source(spark, source)
    date_ranges = [DayRange(days_before(as_of, 1))]
    return (
        store.read(ORDER_LOG, date_ranges) if raw else read_active(store, date_ranges)
    )


def minute_rates(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Return order counts and revenue per minute for the last hour."""
    as_of = default_to_now(as_of)
    return live_reports.minute_rates(_read_recent_orders(spark, source, as_of), as_of)


def status_per_hour(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Count the last 24 hours' orders by hour and current status."""
    as_of = default_to_now(as_of)
    return live_reports.status_per_hour(
        _read_recent_orders(spark, source, as_of), as_of
    )


def payment_mix(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Break down the last 24 hours' orders by payment method and payment status."""
    as_of = default_to_now(as_of)
    return live_reports.payment_mix(_read_recent_orders(spark, source, as_of), as_of)


def recent_orders(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    limit: int = 50,
    hours: int | None = 1,
) -> DataFrame:
    """List the latest orders within the last ``hours``, or of all time if ``hours`` is None."""
    as_of = default_to_now(as_of)
    start_date = (
        None if hours is None else to_utc(as_of - timedelta(hours=hours)).date()
    )
    active = read_active(open_source(spark, source), [DayRange(start_date)])
    return live_reports.recent_orders(active, as_of, limit, hours)


def series_summary(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Return legend statistics for the dashboards' time series: latest, mean, peak and total."""
    as_of = default_to_now(as_of)
    points = live_reports.series_points(
        _read_recent_orders(spark, source, as_of), as_of
    )
    return live_reports.series_summary(points)


def live_dashboard(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    raw: bool = False,
) -> DataFrame:
    """Write all monitoring dashboard panels from a single snapshot of the log.

    With ``raw``, panels count every loaded row instead of active orders. Returns the headline KPIs.
    """
    as_of = default_to_now(as_of)
    recent = _read_recent_orders(spark, source, as_of, raw)
    with cached(recent.select("user_id", *live_reports.RECENT_ORDER_COLUMNS)) as orders:
        panels = {
            "headline": live_reports.live_kpis(orders, as_of),
            "minute_rates": live_reports.minute_rates(orders, as_of),
            "status_per_hour": live_reports.status_per_hour(orders, as_of),
            "payment_mix": live_reports.payment_mix(orders, as_of),
            "recent_orders": live_reports.recent_orders(orders, as_of),
        }
        return open_target(spark, target).save_all("live_dashboard", panels)["headline"]

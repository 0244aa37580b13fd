"""Sales reports.

Each report reads the materialized rollup if the source has one, and otherwise aggregates only the
required date range of the log.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.defaults import SALES_LOOKBACK_DAYS, WEEK_LOOKBACK_DAYS
from orderlake.functions.times import DayRange, days_before, to_utc, default_to_now
from orderlake.operators import products, sales_reports
from orderlake.operators.joins import prefilter_by_hash
from orderlake.operators.rollups import BY_STATUS, BY_USER, DAILY, HOURLY, Rollup
from orderlake.plans.warehouse import read_active, read_rollup
from orderlake.schemas import ORDER_ITEMS, ORDER_LOG, PRODUCTS
from orderlake.sources.store import Folders, open_source


def _read_source_rollup(
    spark: SparkSession,
    source: Folders,
    rollup: Rollup,
    start_date: date | None,
    end_date: date | None = None,
    policy: str | None = None,
) -> DataFrame:
    return read_rollup(
        open_source(spark, source), rollup, DayRange(start_date, end_date), policy
    )


def daily_sales_report(
    spark: SparkSession,
    source: Folders,
    *,
    start: date | None = None,
    end: date | None = None,
    policy: str = "net",
) -> DataFrame:
    """Report daily sales for a date range, newest first. None leaves that end unbounded."""
    daily = _read_source_rollup(spark, source, DAILY, start, end, policy)
    return sales_reports.build_daily_report(daily, start, end)


def hourly_sales_report(
    spark: SparkSession,
    source: Folders,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = sales_reports.DEFAULT_HOURS,
    policy: str = "net",
) -> DataFrame:
    """Report the latest hours with sales within a time range. A limit of 0 means 24."""
    start_date, end_date = (
        to_utc(bound).date() if bound else None for bound in (start, end)
    )
    hourly = _read_source_rollup(spark, source, HOURLY, start_date, end_date, policy)
    return sales_reports.build_hourly_report(hourly, start, end, limit)


def status_report(
    spark: SparkSession,
    source: Folders,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report order counts and amounts by day and status for a date range, newest first."""
    return sales_reports.status_report(
        _read_source_rollup(spark, source, BY_STATUS, start, end), start, end
    )


def daily_trend(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the time series of daily revenue and order counts over the lookback window."""
    as_of = default_to_now(as_of)
    daily = _read_source_rollup(spark, source, DAILY, days_before(as_of, lookback_days))
    return sales_reports.daily_trend(daily, as_of, lookback_days)


def status_mix(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    lookbacks: Sequence[int] = (SALES_LOOKBACK_DAYS, WEEK_LOOKBACK_DAYS),
) -> DataFrame:
    """Break down orders by status for each lookback window, given in days."""
    as_of = default_to_now(as_of)
    by_status = _read_source_rollup(
        spark, source, BY_STATUS, days_before(as_of, max(lookbacks))
    )
    return sales_reports.status_mix(by_status, as_of, lookbacks)


def top_customers(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    lookback_days: int = SALES_LOOKBACK_DAYS,
    limit: int = 20,
) -> DataFrame:
    """Rank the top customers by spend over the lookback window."""
    as_of = default_to_now(as_of)
    by_user = _read_source_rollup(
        spark, source, BY_USER, days_before(as_of, lookback_days)
    )
    return sales_reports.top_customers(by_user, as_of, lookback_days, limit)


def top_products(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    limit: int = 10,
) -> DataFrame:
    """Rank the top product names by revenue over the lookback window."""
    as_of = default_to_now(as_of)
    store = open_source(spark, source)
    date_ranges = [DayRange(days_before(as_of, lookback_days))]
    items = prefilter_by_hash(
        store.read(ORDER_ITEMS), store.read(ORDER_LOG, date_ranges), "order_id"
    )
    return products.top_products(
        read_active(store, date_ranges), items, store.read(PRODUCTS), limit
    )


def sales_today(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Return today's sales metrics, or an empty DataFrame if there are no sales yet."""
    as_of = default_to_now(as_of)
    today = to_utc(as_of).date()
    return sales_reports.sales_today(
        _read_source_rollup(spark, source, DAILY, today, today), as_of
    )


def monthly_comparison(
    spark: SparkSession,
    source: Folders,
    *,
    as_of: datetime | None = None,
    months: int = 2,
) -> DataFrame:
    """Compare revenue and order counts across the current and previous months."""
    as_of = default_to_now(as_of)
    daily = _read_source_rollup(
        spark, source, DAILY, sales_reports.subtract_months(as_of, months)
    )
    return sales_reports.monthly_comparison(daily, as_of, months)


def hourly_revenue_trend(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the time series of hourly revenue over the last 24 hours."""
    as_of = default_to_now(as_of)
    hourly = _read_source_rollup(spark, source, HOURLY, days_before(as_of, 1))
    return sales_reports.hourly_revenue_trend(hourly, as_of)


def hour_of_day_trend(
    spark: SparkSession, source: Folders, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the last 24 hours' order counts and revenue by hour of day."""
    as_of = default_to_now(as_of)
    hourly = _read_source_rollup(spark, source, HOURLY, days_before(as_of, 1))
    return sales_reports.hour_of_day_trend(hourly, as_of)

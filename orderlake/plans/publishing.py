"""Jobs that publish sales metrics as dashboard panels and JSON reports."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.defaults import SALES_LOOKBACK_DAYS, WEEK_LOOKBACK_DAYS
from orderlake.functions.money import count_sum, money_sum
from orderlake.functions.times import DayRange, days_before, default_to_now
from orderlake.operators import rollups, sales_reports
from orderlake.operators.joins import union_by_name
from orderlake.operators.reconcile import find_inconsistent_days
from orderlake.operators.rollups import ROLLUPS
from orderlake.plans.warehouse import (
    list_materialized_rollups,
    read_active,
    cache_rollup_input,
)
from orderlake.schemas import (
    DAILY_SALES,
    HOURLY_SALES,
    OVERALL_STATS_COLUMNS,
    STATUS_DAILY,
    to_ddl,
)
from orderlake.session import cached, run_concurrently
from orderlake.sources.json_lines import read_json_lines, write_json_lines
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import DayRanges


@contextmanager
def _consistent_rollups(store: Store, days: DayRanges) -> Iterator[list[DataFrame]]:
    """Yield the four rollups for ``days``, recomputed from the log if missing or inconsistent."""
    with ExitStack() as stack:
        if len(list_materialized_rollups(store)) == len(ROLLUPS):
            cache_contexts = (
                cached(store.read(rollup.table, days)) for rollup in ROLLUPS
            )
            stored_rollups = run_concurrently(
                store.spark,
                *(partial(stack.enter_context, ctx) for ctx in cache_contexts),
            )
            if find_inconsistent_days(dict(zip(ROLLUPS, stored_rollups))).isEmpty():
                yield stored_rollups
                return
        active = stack.enter_context(cache_rollup_input(read_active(store, days)))
        yield [rollup.build(active) for rollup in ROLLUPS]


def sales_dashboard(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Write all sales dashboard panels and return the headline KPIs.

    The materialized rollups are read once. If they are missing or a stream is mid-refresh, they are
    recomputed from a single scan of the log. Either way, the panels are consistent with each other.
    """
    as_of = default_to_now(as_of)
    lookbacks = (lookback_days, WEEK_LOOKBACK_DAYS)
    date_ranges = [DayRange(days_before(as_of, max(lookbacks)))]
    with _consistent_rollups(open_source(spark, source), date_ranges) as (
        daily,
        hourly,
        by_user,
        by_status,
    ):
        panels = {
            "headline": sales_reports.compute_sales_kpis(
                daily, by_user, as_of, lookback_days
            ),
            "daily_trend": sales_reports.daily_trend(daily, as_of, lookback_days),
            "status_mix": sales_reports.status_mix(by_status, as_of, lookbacks),
            "hourly_revenue_trend": sales_reports.hourly_revenue_trend(hourly, as_of),
            "top_customers": sales_reports.top_customers(by_user, as_of, lookback_days),
        }
        return open_target(spark, target).save_all("sales_dashboard", panels)[
            "headline"
        ]


class _ExportSpec(NamedTuple):
    """A published report: the function that builds it from active orders, and its JSON schema."""

    build: Callable[[DataFrame], DataFrame]
    fields: dict[str, str]
    orders: str = "order_count"
    amount: str = "total_revenue"


_POSITION_SCHEMA = {"position": "bigint"}

_EXPORTS = {
    "daily_sales": _ExportSpec(
        lambda active: sales_reports.build_daily_report(rollups.daily_sales(active)),
        DAILY_SALES.columns | _POSITION_SCHEMA,
    ),
    "hourly_sales": _ExportSpec(
        lambda active: sales_reports.build_hourly_report(rollups.hourly_sales(active)),
        HOURLY_SALES.columns | _POSITION_SCHEMA,
    ),
    "order_status": _ExportSpec(
        lambda active: sales_reports.status_report(rollups.status_daily(active)),
        STATUS_DAILY.columns | _POSITION_SCHEMA,
        amount="total_amount",
    ),
    "stats": _ExportSpec(
        rollups.overall_stats, OVERALL_STATS_COLUMNS, orders="total_orders"
    ),
}


def analytics_export(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Publish the four analytics reports as JSON Lines under ``reports/``, overwriting older ones.

    Returns each report's row count, total orders and total amount, as read back from its files.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)

    def publish_report(name: str, active: DataFrame) -> DataFrame:
        spec = _EXPORTS[name]
        report_dir = target_store.root / "reports" / name
        write_json_lines(spec.build(active), report_dir)
        return read_json_lines(report_dir, to_ddl(spec.fields)).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            count_sum(spec.orders).alias("total_orders"),
            money_sum(spec.amount).alias("total_amount"),
        )

    with cache_rollup_input(read_active(source_store)) as active:
        return union_by_name(
            *run_concurrently(
                spark, *(partial(publish_report, name, active) for name in _EXPORTS)
            )
        )

"""Sales metrics with approximate customer counts, for logs too large for exact distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.defaults import SALES_LOOKBACK_DAYS
from orderlake.operators import rollups, summaries
from orderlake.plans.warehouse import read_active
from orderlake.sources.store import Folders, open_source, open_target


def _read_active_orders(spark: SparkSession, source: Folders) -> DataFrame:
    return read_active(open_source(spark, source))


def daily_sales_approx(spark: SparkSession, source: Folders) -> DataFrame:
    """Aggregate active orders by day with approximate distinct customer counts."""
    return rollups.daily_sales(
        _read_active_orders(spark, source), customers=summaries.approx_customer_count()
    )


def overall_stats_approx(spark: SparkSession, source: Folders) -> DataFrame:
    """Return all-time totals with an approximate distinct customer count."""
    return rollups.overall_stats(
        _read_active_orders(spark, source), summaries.approx_customer_count()
    )


def merge_summaries(partials: DataFrame, target: str | None = None) -> DataFrame:
    """Save summaries of disjoint order sets, merge them by day and return the finalized result.

    The merged table has the same columns as its input, so it can be merged again.
    """
    store = open_target(partials.sparkSession, target)
    merged = summaries.merge(store.save("partial_summaries", partials))
    return summaries.finalize_summaries(store.save("daily_summaries", merged))


def rolling_customers_approx(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    lookback_days: int = SALES_LOOKBACK_DAYS,
) -> DataFrame:
    """Save daily summaries and use them to compute rolling totals for each day."""
    daily = summaries.build_daily_summaries(_read_active_orders(spark, source))
    saved_summaries = open_target(spark, target).save("daily_summaries", daily)
    return summaries.compute_rolling_totals(saved_summaries, lookback_days)

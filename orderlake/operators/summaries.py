"""Mergeable daily summaries: exact counts and sums, plus a distinct-customer sketch.

Averages and distinct counts are not additive, so summaries store neither. The average is derived
after merging, and customers are stored as HyperLogLog sketches that union without double counting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum, safe_mean, money_sum
from orderlake.functions.status import is_counted_by_policy
from orderlake.operators.rollups import order_day

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
HLL_LG_CONFIG_K = 14


def _customer_sketch() -> Column:
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K)


def approx_customer_count() -> Column:
    """Return an aggregate that estimates the distinct user count without shuffling user IDs."""
    return F.hll_sketch_estimate(_customer_sketch())


def build_daily_summaries(active: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Summarize net sales by day and any additional ``group_cols``."""
    sales = active.filter(is_counted_by_policy("net"))
    return sales.groupBy(order_day(), *group_cols).agg(
        F.lit(1).cast("bigint").alias("partial_count"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("total_revenue"),
        _customer_sketch().alias("customer_sketch"),
    )


def merge(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint order sets by day. The output can be merged again."""
    return summaries.groupBy("order_date").agg(
        count_sum("partial_count").alias("partial_count"),
        count_sum("order_count").alias("order_count"),
        money_sum("total_revenue").alias("total_revenue"),
        F.hll_union_agg("customer_sketch").alias("customer_sketch"),
    )


def finalize_summaries(summaries: DataFrame) -> DataFrame:
    """Add the average order value and estimated customer count, then drop the sketch."""
    derived_cols = {
        "avg_order_value": safe_mean(F.col("total_revenue"), F.col("order_count")),
        "unique_customers": F.hll_sketch_estimate("customer_sketch"),
    }
    return summaries.withColumns(derived_cols).drop("customer_sketch")


def compute_rolling_totals(summaries: DataFrame, lookback_days: int) -> DataFrame:
    """Compute rolling totals over each summarized day and the preceding ``lookback_days``."""
    exploded = summaries.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
    )
    return (
        exploded.groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            count_sum("order_count").alias("order_count"),
            money_sum("total_revenue").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "distinct_customers"
            ),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )

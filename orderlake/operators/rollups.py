"""Daily, hourly, user and status rollups of active orders, plus all-time totals."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.money import count_sum, safe_mean, money_sum
from orderlake.functions.status import SALES_POLICIES, is_counted_by_policy
from orderlake.functions.times import HOUR, day_start, floor_time, utc_day
from orderlake.operators.joins import union_by_name


def order_day() -> Column:
    """Return the order's UTC date, aliased as the rollups' ``order_date`` column."""
    return utc_day("order_date").alias("order_date")


def order_measures(
    count: str = "order_count", amount: str = "total_revenue"
) -> list[Column]:
    """Return aggregate expressions for order count, total amount and average order value."""
    order_count = F.count("*")
    total_amount = money_sum("total_amount")
    avg_amount = safe_mean(total_amount, order_count)
    return [
        order_count.alias(count),
        total_amount.alias(amount),
        avg_amount.alias("avg_order_value"),
    ]


def _count_unique_customers(estimate: Column | None) -> Column:
    return (F.count_distinct("user_id") if estimate is None else estimate).alias(
        "unique_customers"
    )


def daily_sales(
    active: DataFrame, policy: str = "net", customers: Column | None = None
) -> DataFrame:
    """Aggregate sales by day. A ``customers`` aggregate overrides the exact distinct count."""
    sales = active.filter(is_counted_by_policy(policy))
    return sales.groupBy(order_day()).agg(
        *order_measures(), _count_unique_customers(customers)
    )


def hourly_sales(active: DataFrame, policy: str = "net") -> DataFrame:
    """Aggregate sales by hour."""
    hour = floor_time("order_date", HOUR).alias("order_hour")
    return (
        active.filter(is_counted_by_policy(policy)).groupBy(hour).agg(*order_measures())
    )


def user_daily(active: DataFrame) -> DataFrame:
    """Aggregate orders of any status by user, email and day; ``net_orders`` counts net sales."""
    grouped = active.groupBy("user_id", "user_email", order_day())
    net_orders = F.count_if(is_counted_by_policy("net")).alias("net_orders")
    return grouped.agg(*order_measures(amount="total_spent"), net_orders)


def status_daily(active: DataFrame) -> DataFrame:
    """Aggregate orders by day and exact status value."""
    count, amount, _ = order_measures(amount="total_amount")
    return active.groupBy(order_day(), "status").agg(count, amount)


def overall_stats(active: DataFrame, customers: Column | None = None) -> DataFrame:
    """Return a single row of order totals across all statuses and dates."""
    return active.agg(
        *order_measures(count="total_orders"), _count_unique_customers(customers)
    )


def discounted_daily_sales(active: DataFrame) -> DataFrame:
    """Aggregate net sales by day after discounts, treating a null discount as zero."""
    discount = F.coalesce("discount_amount", F.lit(0))
    return (
        active.filter(is_counted_by_policy("net"))
        .groupBy(order_day())
        .agg(
            F.count("*").alias("order_count"),
            money_sum(discount).alias("total_discount"),
            money_sum(F.col("total_amount") - discount).alias("total_revenue"),
            F.count_distinct("user_id").alias("unique_customers"),
        )
    )


def daily_sales_by_policy(active: DataFrame) -> DataFrame:
    """Compute ``daily_sales`` for every sales policy in a single scan of the orders."""
    customer_aggs, policy_structs = [], []
    for policy in SALES_POLICIES:
        is_counted = is_counted_by_policy(policy)
        count_col = f"{policy}_orders"
        amount_col = f"{policy}_amount"
        customer_aggs.append(F.count_if(is_counted).alias(count_col))
        customer_aggs.append(
            F.sum(F.when(is_counted, F.col("total_amount"))).alias(amount_col)
        )
        policy_structs.append(
            F.struct(
                F.lit(policy).alias("policy"),
                "order_date",
                count_sum(count_col).alias("order_count"),
                money_sum(amount_col).alias("total_revenue"),
                safe_mean(money_sum(amount_col), count_sum(count_col)).alias(
                    "avg_order_value"
                ),
                F.count_if(F.col(count_col) > 0).alias("unique_customers"),
            )
        )
    customer_totals = active.groupBy(order_day(), "user_id").agg(*customer_aggs)
    daily = customer_totals.groupBy("order_date").agg(
        F.array(*policy_structs).alias("policies")
    )
    return daily.select(F.inline("policies")).filter("order_count > 0")


@dataclass(frozen=True)
class Rollup:
    """Definition of a materialized rollup: its table, builder, sales policy and amount column."""

    name: str
    table: schemas.TableSpec
    build: Callable[..., DataFrame]
    policy: str
    amount: str

    def day(self) -> Column:
        """Return the date expression for this rollup's rows."""
        is_hourly = self.table.time_column == "order_hour"
        return utc_day("order_hour") if is_hourly else F.col("order_date")


DAILY = Rollup("daily", schemas.DAILY_SALES, daily_sales, "net", "total_revenue")
HOURLY = Rollup("hourly", schemas.HOURLY_SALES, hourly_sales, "net", "total_revenue")
BY_USER = Rollup("user", schemas.USER_DAILY, user_daily, "all", "total_spent")
BY_STATUS = Rollup("status", schemas.STATUS_DAILY, status_daily, "all", "total_amount")
ROLLUPS = (DAILY, HOURLY, BY_USER, BY_STATUS)


def union_rollups(rollups: Mapping[Rollup, DataFrame]) -> DataFrame:
    """Union the four rollups into one schema; missing grouping columns become empty strings."""

    def normalize_schema(rollup: Rollup, df: DataFrame) -> DataFrame:
        bucket = F.col("order_hour") if rollup is HOURLY else day_start("order_date")
        labeled = df.withColumns({"rollup_name": F.lit(rollup.name), "bucket": bucket})
        return labeled.withColumnRenamed(rollup.amount, "amount")

    return union_by_name(
        *(normalize_schema(rollup, df) for rollup, df in rollups.items())
    ).select(
        "rollup_name",
        "bucket",
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("user_id", "user_email", "status")
        ),
        "order_count",
        F.col("amount").alias("total_amount"),
        safe_mean(F.col("amount"), F.col("order_count")).alias("avg_order_value"),
        "unique_customers",
    )

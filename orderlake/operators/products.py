"""Product catalogue queries: active products, cart pricing, inventory and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum, money_sum
from orderlake.functions.times import utc_day
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import top_n
from orderlake.schemas import MONEY, MONEY_SUM, WIDE_MONEY_SUM

# Flat shipping fee, and the minimum subtotal for free shipping.
SHIPPING_FEE = 3000
FREE_SHIPPING_THRESHOLD = 50000


def filter_active_products(products: DataFrame) -> DataFrame:
    """Return products that are active and not deleted."""
    return products.filter("is_active AND deleted_at IS NULL")


def with_available_stock(inventory: DataFrame) -> DataFrame:
    """Add ``available``: the quantity on hand minus reserved units, which may be negative."""
    return inventory.withColumn(
        "available", F.col("quantity").cast("bigint") - F.col("reserved")
    )


def price_carts(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each cart at current prices, ignoring lines that do not match an active product."""
    prices = filter_active_products(products).selectExpr("id AS product_id", "price")
    quantities = cart_lines.groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    carts = (
        lookup_join(quantities, prices, "product_id", "inner")
        .groupBy("cart_id")
        .agg(
            F.count("*").alias("product_count"),
            count_sum("quantity").alias("units"),
            money_sum(F.col("quantity") * F.col("price"), WIDE_MONEY_SUM).alias(
                "subtotal"
            ),
        )
    )
    shipping = F.when(F.col("subtotal") >= FREE_SHIPPING_THRESHOLD, 0).otherwise(
        SHIPPING_FEE
    )
    total = (F.col("subtotal") + shipping).cast(WIDE_MONEY_SUM)
    return carts.withColumns({"shipping": shipping.cast(MONEY), "total": total})


def _join_product_names(df: DataFrame, products: DataFrame) -> DataFrame:
    names = products.selectExpr("id AS product_id", "name AS product_name")
    return lookup_join(df, names, "product_id", "inner")


def product_sales(
    active_orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return active orders' line items for known products, with revenue at the line item price."""
    orders = active_orders.selectExpr("order_id", "user_id", "order_date AS ordered_at")
    return _join_product_names(items.join(orders, "order_id"), products).select(
        F.col("id").alias("item_id"),
        "user_id",
        "ordered_at",
        utc_day("ordered_at").alias("order_date"),
        "product_id",
        "product_name",
        "quantity",
        "price",
        (F.col("price") * F.col("quantity")).cast(MONEY_SUM).alias("revenue"),
    )


def top_products(
    active_orders: DataFrame, items: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue, combining products that share a name.

    Equivalent to aggregating ``product_sales`` without building it: line items are weighted by
    their order's active key count and aggregated by product before the names are joined.
    """
    key_counts = active_orders.groupBy("order_id").agg(F.count("*").alias("keys"))
    units = F.col("quantity") * F.col("keys")
    sales_by_product = (
        lookup_join(items, key_counts, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum(units).alias("units"), F.sum(units * F.col("price")).alias("revenue")
        )
    )
    totals = (
        _join_product_names(sales_by_product, products)
        .groupBy("product_name")
        .agg(
            count_sum("units").alias("total_sold"),
            money_sum("revenue", WIDE_MONEY_SUM).alias("total_revenue"),
        )
    )
    return top_n(totals, limit, [F.desc("total_revenue"), "product_name"])

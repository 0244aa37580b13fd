"""Read-only shop queries: batch lookups, listings, cart pricing and inventory.

Lookups use the keys in ``asked`` if provided, otherwise the source's requests for that route.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import lookups, products
from orderlake.plans.shop import listed, read_requests
from orderlake.schemas import CART_LINES, INVENTORY, ORDERS, PRODUCTS, USERS
from orderlake.sources.store import Folders, Store, open_source


def _calls(store: Store, route: str, asked: Sequence[str]) -> DataFrame:
    if asked:
        return listed(store.spark, "param", asked).withColumn(
            "request_id", F.col("param")
        )
    return read_requests(store, route)


def order_by_id(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """Look up orders by ID, including soft-deleted orders."""
    store = open_source(spark, source)
    return lookups.order_by_id(_calls(store, "get_order", asked), store.read(ORDERS))


def orders_by_user(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """List each requested user's full order history, newest first."""
    store = open_source(spark, source)
    return lookups.orders_by_user(
        _calls(store, "user_orders", asked), store.read(ORDERS)
    )


def list_users(spark: SparkSession, source: Folders) -> DataFrame:
    """List non-deleted users, newest first, excluding sensitive columns."""
    return lookups.list_users(open_source(spark, source).read(USERS))


def user_by_id(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """Look up users by ID, excluding deleted users and sensitive columns."""
    store = open_source(spark, source)
    return lookups.user_by_id(_calls(store, "get_user", asked), store.read(USERS))


def user_by_email(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """Look up users by email using case- and accent-insensitive matching."""
    store = open_source(spark, source)
    return lookups.user_by_email(
        _calls(store, "user_by_email", asked), store.read(USERS)
    )


def list_products(spark: SparkSession, source: Folders) -> DataFrame:
    """List active products, newest first."""
    return lookups.list_products(open_source(spark, source).read(PRODUCTS))


def product_by_id(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """Look up products by ID, including inactive products."""
    store = open_source(spark, source)
    return lookups.product_by_id(
        _calls(store, "get_product", asked), store.read(PRODUCTS)
    )


def products_by_category(
    spark: SparkSession, source: Folders, *, asked: Sequence[str] = ()
) -> DataFrame:
    """List active products in each requested category, sorted by name."""
    store = open_source(spark, source)
    requests = _calls(store, "category_products", asked)
    return lookups.products_by_category(requests, store.read(PRODUCTS))


def inventory_available(spark: SparkSession, source: Folders) -> DataFrame:
    """Return the available quantity for each product in inventory."""
    return products.with_available_stock(
        open_source(spark, source).read(INVENTORY).drop("updated_at")
    )


def price_carts(spark: SparkSession, source: Folders) -> DataFrame:
    """Compute cart totals at current prices, including shipping fees."""
    store = open_source(spark, source)
    return products.price_carts(store.read(CART_LINES), store.read(PRODUCTS))

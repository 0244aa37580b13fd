"""Batch lookups that serve the shop's read requests.

``requests`` has one row per request, with its ``request_id`` and the ``param`` to look up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import folded, null_if_empty
from orderlake.operators.joins import lookup_join
from orderlake.operators.products import filter_active_products
from orderlake.operators.ranking import with_position


def _newest_first() -> list[Column | str]:
    return [F.desc_nulls_last("created_at"), "id"]


def _select_public_orders(orders: DataFrame) -> DataFrame:
    return orders.select(
        "id",
        F.col("id").alias("order_id"),
        "user_id",
        "total_amount",
        "status",
        null_if_empty("shipping_address").alias("shipping_address"),
        "created_at",
        "updated_at",
    )


def _select_public_users(users: DataFrame) -> DataFrame:
    public_columns = ("id", "email", "name", "phone", "created_at", "updated_at")
    return users.filter("deleted_at IS NULL").select(*public_columns)


def _select_public_products(products: DataFrame) -> DataFrame:
    return products.filter("deleted_at IS NULL").drop("deleted_at")


def _join_requests(
    requests: DataFrame, records: DataFrame, condition: Column
) -> DataFrame:
    return requests.select("request_id", "param").join(records, condition).drop("param")


def order_by_id(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Look up orders by id, including soft-deleted orders."""
    return _join_requests(
        requests, _select_public_orders(orders), F.col("param") == F.col("id")
    )


def user_by_id(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Look up non-deleted users by id, omitting credentials."""
    return _join_requests(
        requests, _select_public_users(users), F.col("param") == F.col("id")
    )


def user_by_email(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Look up non-deleted users by email, ignoring case and accents."""
    return _join_requests(
        requests, _select_public_users(users), folded("param") == folded("email")
    )


def product_by_id(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Look up non-deleted products by id, including inactive products."""
    return _join_requests(
        requests, _select_public_products(products), F.col("param") == F.col("id")
    )


def orders_by_user(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each requested user's full order history, ranked newest first."""
    user_ids = requests.selectExpr("param AS user_id").distinct()
    user_orders = _select_public_orders(
        lookup_join(orders, user_ids, "user_id", "left_semi")
    )
    return with_position(user_orders, _newest_first(), F.col("user_id"))


def products_by_category(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the active products in each requested category, ranked by name."""
    categories = requests.select(folded("param").alias("shelf")).distinct()
    active_products = _select_public_products(
        filter_active_products(products)
    ).withColumn("shelf", folded("category"))
    matched = lookup_join(active_products, categories, "shelf", "left_semi")
    return with_position(matched, [folded("name"), "id"], F.col("shelf")).drop("shelf")


def list_users(users: DataFrame) -> DataFrame:
    """Return all non-deleted users, newest first, omitting credentials."""
    return _select_public_users(users).orderBy(*_newest_first())


def list_products(products: DataFrame) -> DataFrame:
    """Return all active products, newest first."""
    return _select_public_products(filter_active_products(products)).orderBy(
        *_newest_first()
    )

"""Worked examples with results that can be checked by hand, and properties of the order log."""

import pytest
from hypothesis import strategies as st

from orderlake.functions.status import ORDER_STATUSES
from orderlake.operators import products, rollups, sales_reports
from orderlake.operators.log_health import summarize_row_counts
from orderlake.operators.versions import active_orders
from orderlake.plans.audits import deletion_audit
from orderlake.plans.backfill import replay_backfill
from orderlake.schemas import API_REQUESTS, CART_LINES, ORDER_LOG, PRODUCTS
from tests.build import (
    AS_OF,
    NOON,
    make_df,
    order,
    product,
    version,
)
from tests.compare import collect_sorted_tuples


def test_daily_sales_filters_orders_by_status_policy(spark):
    active_df = make_df(
        spark, ORDER_LOG, [version(status, status=status) for status in ORDER_STATUSES]
    )
    counts = collect_sorted_tuples(
        rollups.daily_sales_by_policy(active_df), "policy", "order_count"
    )
    assert counts == [("literal", 8), ("net", 6), ("paid", 4)]
    with pytest.raises(ValueError, match="unknown status policy"):
        rollups.daily_sales(active_df, "gross")


def test_sales_kpis_include_daily_and_full_period_metrics(spark):
    previous_day_rows = [
        version(f"a{n}", total_amount=n, order_date="2025-06-17") for n in (10, 20)
    ]
    active_df = make_df(
        spark, ORDER_LOG, [*previous_day_rows, version("b", total_amount=60)]
    )
    daily_df = rollups.daily_sales(active_df)
    user_daily_df = rollups.user_daily(active_df)
    kpis_df = sales_reports.compute_sales_kpis(daily_df, user_daily_df, AS_OF, 30)
    metrics = collect_sorted_tuples(
        kpis_df, "aov", "weighted_aov", "customers", "distinct_customers"
    )
    assert metrics == [(37.5, 30.0, 2, 1)]


def test_shipping_is_free_from_50000(spark):
    lines = [
        {"cart_id": str(n), "product_id": "pen", "quantity": n}
        for n in (49_999, 50_000)
    ]
    products_df = make_df(spark, PRODUCTS, [product("pen", price=1)])
    carts_df = products.price_carts(make_df(spark, CART_LINES, lines), products_df)
    assert collect_sorted_tuples(carts_df, "subtotal", "total") == [
        (49_999, 52_999),
        (50_000, 50_000),
    ]


LOG_ROWS = st.builds(
    version,
    st.sampled_from("abcd"),
    user_id=st.sampled_from(["ann", "Ann"]),
    version=st.integers(0, 2),
    is_deleted=st.integers(0, 1),
    deleted_at=st.sampled_from([None, "2025-01-01", NOON]),
    user_email=st.sampled_from(["a", "B", "é"]),
)
COMPARED_COLUMNS = ("user_id", "order_id", "version", "is_deleted", "user_email")


def get_compared_values(row: dict) -> tuple:
    return tuple(row[column] for column in COMPARED_COLUMNS)

"""Output of the delete jobs, including reruns after a failure."""

import json

import pytest
from orderlake.plans.events import dead_letters, enrich_deleted, redrive_deletes
from orderlake.plans.lookups import order_by_id
from orderlake.schemas import DAILY_SALES, DEAD_LETTERS, ORDER_LOG, OUTBOX
from tests.build import (
    add_file,
    parse_utc,
    delete_order_request,
    deleted,
    item,
    make_store,
    message,
    order,
    outbox_row,
    tombstone,
    user,
    version,
)
from tests.compare import stored, collect_sorted_tuples
from tests.faults import stopped_at

MARCH = "2025-03-01 10:00:00"


@pytest.fixture
def source(tmp_path) -> str:
    return make_store(
        tmp_path,
        shop_users=[user("ann"), user("bob")],
        shop_orders=[
            order("march", created_at=MARCH),
            order("kept", user_id="bob"),
            order("gone", deleted_at=MARCH),
            order("paid", deleted_at=MARCH),
        ],
        order_items=[
            item(1, "march"),
            item(2, "gone"),
            item(3, "paid"),
            item(4, "unknown"),
        ],
        payments=[{"id": "p", "order_id": "paid", "amount": 1, "method": "CASH"}],
        outbox=[outbox_row(7, deleted("gone"))],
        order_log=[
            version("march", order_date=MARCH),
            version("kept", user_id="bob"),
            version("gone"),
            tombstone("gone", deleted_at=MARCH),
        ],
        api_requests=[
            delete_order_request("first", "march"),
            delete_order_request("second", "march"),
        ],
        topic_messages=[message(1, deleted("late")), message(2, deleted("never"))],
    )


def test_rerun_appends_only_new_dead_letters(spark, source, target):
    dead_letters(spark, source, target)
    add_file(source, "topic_messages", [message(3, "not JSON")])
    rows = collect_sorted_tuples(
        dead_letters(spark, source, target), "source_id", "stage"
    )
    assert rows == [("1", "enrich"), ("2", "enrich"), ("3", "parse")]


def test_redrive_retry_does_not_duplicate_tombstones(spark, source, target):
    enrich_deleted(spark, source, target)
    add_file(source, "shop_orders", [order("late")])
    with stopped_at(DEAD_LETTERS):
        redrive_deletes(spark, source, target)

    outcomes = collect_sorted_tuples(
        redrive_deletes(spark, source, target), "order_id", "outcome"
    )
    assert outcomes == [("late", "recovered"), ("never", "still_dead")]
    assert stored(spark, target, ORDER_LOG, "order_id", "is_deleted") == [("late", 1)]
    assert stored(spark, target, DEAD_LETTERS, "source_id") == [("2",)]

"""Output of the order intake job, including reruns after a failure."""

import json
from decimal import Decimal

import pytest

from orderlake.plans.intake import order_intake
from orderlake.plans.outbox import outbox_backlog
from orderlake.plans.snapshots import source_snapshot
from orderlake.schemas import DEAD_LETTERS, ORDER_ITEMS, ORDERS, OUTBOX
from orderlake.sources.table import IncompleteWriteError
from tests.build import (
    add_file,
    item,
    make_store,
    order,
    create_order_request,
    outbox_row,
    product,
    user,
)
from tests.compare import stored, collect_sorted_tuples
from tests.faults import stopped_at

OUTPUT_TABLES = (ORDERS, ORDER_ITEMS, OUTBOX, DEAD_LETTERS)
PEN_ITEM = {"productId": "pen", "quantity": 2, "price": 99.99}
UNKNOWN_PRODUCT_BODY = {
    "userId": "ann",
    "totalAmount": 5,
    "items": [PEN_ITEM, PEN_ITEM | {"productId": "?"}],
}


@pytest.fixture
def source(tmp_path) -> str:
    return make_store(
        tmp_path,
        shop_users=[user("ann")],
        products=[product("pen")],
        shop_orders=[order("old")],
        order_items=[item(40, "old")],
        outbox=[outbox_row(70, "{}")],
        api_requests=[
            create_order_request(
                "good",
                {"userId": "ann", "totalAmount": 199.99, "items": [PEN_ITEM, PEN_ITEM]},
            ),
            create_order_request("stray", UNKNOWN_PRODUCT_BODY),
        ],
    )


def test_request_produces_order_with_items_and_event_or_dead_letter(
    spark, source, target
):
    order_ids = dict(
        collect_sorted_tuples(
            order_intake(spark, source, target), "request_id", "order_id"
        )
    )

    assert stored(spark, target, ORDERS, "id", "total_amount") == [
        (order_ids["good"], Decimal("199.99"))
    ]
    order_items = stored(spark, target, ORDER_ITEMS, "id", "order_id", "quantity")
    assert order_items == [(41, order_ids["good"], 2), (42, order_ids["good"], 2)]
    [(event_id, processed, payload)] = stored(
        spark, target, OUTBOX, "id", "processed", "payload"
    )
    assert (event_id, processed, json.loads(payload)["orderId"]) == (
        71,
        False,
        order_ids["good"],
    )
    expected_dead_letter = (
        "intake",
        "stray",
        json.dumps(UNKNOWN_PRODUCT_BODY),
        "unknown product ?",
    )
    assert stored(spark, target, DEAD_LETTERS) == [expected_dead_letter]


def test_failed_run_blocks_reads_of_target_until_rerun(spark, source, target, tmp_path):
    with stopped_at(OUTBOX):
        order_intake(spark, source, target)
    with pytest.raises(IncompleteWriteError, match="order_intake"):
        outbox_backlog(spark, target)

    baseline_target = str(tmp_path / "unbroken")
    expected = collect_sorted_tuples(order_intake(spark, source, baseline_target))
    assert collect_sorted_tuples(order_intake(spark, source, target)) == expected
    for spec in OUTPUT_TABLES:
        assert stored(spark, target, spec) == stored(spark, baseline_target, spec)
    assert outbox_backlog(spark, target).count() == 1


def test_in_place_reruns_append_only_new_requests(spark, source, target):
    source_snapshot(spark, source, target)
    order_intake(spark, [target, source], target)
    new_request = create_order_request(
        "later", {"userId": "ann", "totalAmount": 1, "items": [PEN_ITEM]}
    )
    add_file(
        source,
        "api_requests",
        [new_request, create_order_request("stray", UNKNOWN_PRODUCT_BODY)],
    )

    assert order_intake(spark, [target, source], target).count() == 3
    assert len(stored(spark, target, ORDERS)) == 3
    assert stored(spark, target, ORDER_ITEMS, "id") == [(40,), (41,), (42,), (43,)]
    assert stored(spark, target, OUTBOX, "id") == [(70,), (71,), (72,)]
    assert stored(spark, target, DEAD_LETTERS, "source_id") == [("stray",)]

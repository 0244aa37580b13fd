"""End-to-end tests for intake, deletes and the outbox relay, covering reruns and send failures."""

import json

import pytest
from orderlake.functions.json_fields import MAX_INT
from orderlake.plans import outbox
from orderlake.plans.intake import order_intake
from orderlake.plans.write_side import process_requests, process_request_backlog
from orderlake.schemas import ORDERS, OUTBOX, TOPIC_MESSAGES
from orderlake.streaming.relay import stream_outbox_relay
from tests.build import (
    parse_utc,
    order_created_event,
    delete_order_request,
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

PEN_ITEM = {"productId": "pen", "quantity": 1, "price": 5}
ORDER_BODY = {"userId": "ann", "totalAmount": 5, "items": [PEN_ITEM]}
LARGE_PAYLOAD = json.dumps({"note": "x" * 500})


@pytest.fixture
def source(tmp_path) -> str:
    return make_store(
        tmp_path,
        shop_users=[user("ann")],
        products=[product("pen")],
        shop_orders=[order(f"o{n}") for n in range(6)],
        order_items=[item(40, "o0")],
        outbox=[outbox_row(7, order_created_event("waiting"))],
        api_requests=[
            create_order_request("buy", ORDER_BODY),
            delete_order_request("d0", "o0"),
        ],
    )


@pytest.mark.parametrize(("spec", "write"), [(ORDERS, 3), (OUTBOX, 4)])
def test_interrupted_run_publishes_each_event_exactly_once(
    spark, source, target, spec, write
):
    with stopped_at(spec, write=write, after_it=True):
        process_requests(spark, source, target)
    process_requests(spark, source, target)
    assert process_requests(spark, source, target).isEmpty()
    assert stored(spark, target, TOPIC_MESSAGES, "message_id") == [(7,), (8,), (9,)]
    deletion_times = stored(spark, [target, source], ORDERS, "deleted_at")
    assert deletion_times == [(parse_utc("2025-06-18 13:00"),), *[(None,)] * 6]


def test_relay_stream_tolerates_unusual_topic_names_and_oversized_payloads(
    spark, tmp_path, target
):
    unusual_topic_row = outbox_row(2, "{}", aggregate_type="Ü/" * 200)
    source = make_store(
        tmp_path,
        outbox=[outbox_row(1, LARGE_PAYLOAD, retry_count=3), unusual_topic_row],
    )
    sent_df = stream_outbox_relay(spark, source, target, max_bytes=300)
    assert collect_sorted_tuples(sent_df, "outbox_id", "topic") == [
        (2, "ü/" * 200 + ".events")
    ]
    updated_store = str(tmp_path / "after")
    outcomes_df = outbox.record_send_results(spark, [source, target], updated_store)
    assert collect_sorted_tuples(outcomes_df, "id", "outcome") == [
        (1, "failed"),
        (2, "sent"),
    ]
    assert collect_sorted_tuples(
        outbox.stuck_events(spark, updated_store), "id", "retry_count"
    ) == [(1, 4)]


def test_retry_count_increments_once_per_cycle_without_overflow(
    spark, tmp_path, target
):
    retry_counts = {1: None, 2: MAX_INT}
    oversized_rows = [
        outbox_row(outbox_id, LARGE_PAYLOAD, retry_count=count)
        for outbox_id, count in retry_counts.items()
    ]
    source = make_store(tmp_path, outbox=[*oversized_rows, outbox_row(3, "{}")])
    outbox.relay_cycle(spark, source, target, max_bytes=300)
    with stopped_at(OUTBOX, write=2, after_it=True):
        outbox.relay_cycle(spark, source, target, max_bytes=300)
    attempts_df = outbox.relay_cycle(spark, source, target, max_bytes=300)
    assert collect_sorted_tuples(attempts_df, "id", "sent") == [(1, False), (2, False)]

    report_df = outbox.relay_report(spark, target).drop("processed_at")
    assert collect_sorted_tuples(report_df) == [
        (1, False, 2, 2, 0, False),
        (2, False, MAX_INT + 2, 2, 0, True),
        (3, True, 0, 1, 1, False),
    ]
    assert collect_sorted_tuples(outbox.stuck_events(spark, target), "retry_count") == [
        (MAX_INT + 2,)
    ]
    assert (
        collect_sorted_tuples(outbox.relay_cycle(spark, target, target), "sent")
        == [(True,)] * 2
    )

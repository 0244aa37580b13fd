"""Streaming tests covering multiple micro-batches, mid-batch failures and late-arriving data."""

import json
import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from orderlake.plans.backfill import outbox_to_daily_sales
from orderlake.plans.outbox import record_send_results
from orderlake.schemas import (
    DAILY_SALES,
    DEAD_LETTERS,
    ORDER_ITEMS,
    ORDER_LOG,
    OUTBOX,
    SEND_RECEIPTS,
    TOPIC_MESSAGES,
    USER_DAILY,
)
from orderlake.sources.store import Store
from orderlake.streaming import changes, rates
from orderlake.streaming.ingest import stream_event_transform, stream_record_load
from orderlake.streaming.live_rollups import stream_events_to_rollups, stream_rollups
from orderlake.streaming.relay import stream_outbox_relay
from orderlake.streaming.requests import current_orders, stream_requests_to_rollups
from orderlake.streaming.runner import TriggerConfig
from tests.build import (
    add_file,
    parse_utc,
    order_created_event,
    delete_order_request,
    deleted,
    make_df,
    make_store,
    message,
    order,
    create_order_request,
    outbox_row,
    product,
    record,
    tombstone,
    user,
    version,
)
from tests.compare import assert_rollups_match_log, stored, collect_sorted_tuples
from tests.faults import stopped_at

SINGLE_FILE_TRIGGER = TriggerConfig(batch_size=1)
MARCH = "2025-03-01 10:00:00"


@pytest.fixture
def shuffled_log(tmp_path) -> str:
    """Write a three-file log with versions, ties, duplicates and tombstones in random order."""
    rng = random.Random(3)
    timestamps = ["2025-04-30 23:59:59", "2025-05-01 00:00:00", "2025-05-20 08:00:00"]
    rows = [
        rng.choice([version, version, tombstone])(
            f"order-{n}",
            user_id=f"user-{n % 4}",
            order_date=timestamps[n % 3],
            version=version_index * 40 * 86_400_000,
            status=rng.choice(["PENDING", "SHIPPED", "Cancelled"]),
            total_amount=rng.randrange(100),
        )
        for n in range(20)
        for version_index in range(rng.randint(1, 4))
    ]
    rows += rng.choices(rows, k=25)
    rng.shuffle(rows)
    march_order = version("lonely", order_date=MARCH)
    march_rows = (
        march_order,
        tombstone("lonely", order_date=MARCH, version=1),
        march_order,
    )
    for file_index, march_row in enumerate(march_rows):
        add_file(tmp_path / "source", "order_log", [*rows[file_index::3], march_row])
    return str(tmp_path / "source")


def test_load_refreshes_only_existing_rollups(spark, tmp_path, target):
    new_message = message(1, record("b", total_amount=5), "orders_analytics")
    source = make_store(
        tmp_path,
        outbox=[outbox_row(1, order_created_event("a"))],
        topic_messages=[new_message],
    )
    outbox_to_daily_sales(spark, source, target)
    stream_record_load(spark, source, target)
    assert stored(spark, target, DAILY_SALES, "order_count", "total_revenue") == [
        (2, 15)
    ]
    assert not Store(spark, target).table(USER_DAILY).exists()


def test_delta_signs_sum_to_0_or_1_per_order_after_each_batch(
    spark, shuffled_log, target
):
    changes.stream_deltas(spark, shuffled_log, target, pace=SINGLE_FILE_TRIGGER)
    table = Store(spark, target).table(changes.ORDER_CHANGES)
    sign_totals = Counter()
    march_order_totals = []
    for load in sorted(table.loads()):
        for order_id, sign in collect_sorted_tuples(
            table.read_loads(load), "order_id", "sign"
        ):
            sign_totals[order_id] += sign
        assert set(sign_totals.values()) <= {0, 1}
        march_order_totals.append(sign_totals["lonely"])
    assert march_order_totals == [1, 0, 0]


def test_hourly_windows_older_than_watermark_are_closed(
    spark, configure, tmp_path, target
):
    configure({"spark.sql.shuffle.partitions": "500"})
    on_time_ts = "2025-06-17 12:00:01"
    source = make_store(
        tmp_path, order_log=[version("new"), version("old", order_date=MARCH)]
    )
    rates.stream_status_per_hour(spark, source, target)
    new_rows = [
        version("too-late", order_date=MARCH),
        version("on-time", order_date=on_time_ts),
    ]
    add_file(source, "order_log", [*new_rows, version("new"), tombstone("new")])

    counts = collect_sorted_tuples(
        rates.stream_status_per_hour(spark, source, target).drop("status")
    )
    assert counts == [
        (parse_utc(MARCH), 1),
        (parse_utc("2025-06-17 12:00"), 1),
        (parse_utc("2025-06-18 12:00"), 2),
    ]
    checkpoint = f"{target}/_checkpoints/{rates.STATUS_PER_HOUR.name}"
    assert spark.read.format("statestore").load(checkpoint).count() == 2
    state_metadata_df = spark.read.format("state-metadata").load(checkpoint)
    assert collect_sorted_tuples(state_metadata_df, "numPartitions") == [
        (rates.STATE_PARTITIONS,)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_relay_publishes_each_row_once_before_writing_receipts(spark, tmp_path, target):
    first_row = outbox_row(1, order_created_event("a"), created_at=None)
    source = make_store(
        tmp_path, outbox=[first_row, outbox_row(2, "{}", processed=True)]
    )
    with stopped_at(TOPIC_MESSAGES, after_it=True):
        stream_outbox_relay(spark, source, target)
    assert not Store(spark, target).table(SEND_RECEIPTS).exists()
    stream_outbox_relay(spark, source, target)
    outcomes = collect_sorted_tuples(
        record_send_results(spark, [source, target]), "id", "outcome"
    )
    assert outcomes == [(1, "sent"), (2, "untouched")]

    # A newer outbox export lists the first row as pending again.
    add_file(
        source, "outbox", [first_row, outbox_row(3, "null", aggregate_type="Payment")]
    )
    sent = collect_sorted_tuples(
        stream_outbox_relay(spark, source, target), "outbox_id", "topic"
    )
    assert sent == [(1, "order.events"), (3, "payment.events")]
    for _, [header], sent_at in stored(
        spark, target, TOPIC_MESSAGES, "key", "headers", "sent_at"
    ):
        assert header["key"] == "event-time"
        event_time = datetime.fromisoformat(header["value"].decode())
        assert abs(sent_at - event_time) < timedelta(milliseconds=1)


def test_relay_transform_and_load_run_end_to_end(spark, tmp_path, target):
    outbox = [outbox_row(1, order_created_event("a")), outbox_row(2, "{}")]
    source = make_store(tmp_path, outbox=outbox, shop_orders=[order("a")])

    def run_pipeline() -> None:
        for stage in (stream_outbox_relay, stream_event_transform, stream_record_load):
            stage(spark, [target, source], target)

    run_pipeline()
    add_file(source, "shop_users", [user("ann")])
    add_file(source, "outbox", [outbox_row(3, deleted("a"))])
    run_pipeline()

    log_rows = stored(
        spark, target, ORDER_LOG, "is_deleted", "user_email", "deleted_at"
    )
    assert log_rows == [
        (0, "UNKNOWN", None),
        (1, "ann@example.com", parse_utc("2025-06-18 13:00")),
    ]
    assert stored(spark, target, DEAD_LETTERS, "stage", "source_id") == [("parse", "2")]
    sent = stored(spark, target, TOPIC_MESSAGES, "topic", "message_id", "key", "value")
    _, _, key, value = next(row for row in sent if row[0] == "orders_analytics")
    assert key == "a" and json.loads(value)["deleted_at"] is None


def test_stream_preserves_earlier_loads_after_checkpoint_loss(spark, tmp_path, target):
    for message_id, name in enumerate(("earlier", "later")):
        new_messages = [message(message_id, record(name), "orders_analytics")]
        stream_record_load(
            spark, make_store(tmp_path / name, topic_messages=new_messages), target
        )
        shutil.rmtree(f"{target}/_checkpoints")
    assert stored(spark, target, ORDER_LOG, "order_id") == [("earlier",), ("later",)]


def test_history_is_skipped_only_on_the_first_start(spark, tmp_path, target):
    source = make_store(
        tmp_path, topic_messages=[message(1, order_created_event("old"))]
    )
    assert stream_event_transform(spark, source, target, skip_history=True).isEmpty()
    add_file(source, "topic_messages", [message(2, order_created_event("new"))])
    records_df = stream_event_transform(spark, source, target, skip_history=True)
    assert collect_sorted_tuples(records_df, "order_id") == [("new",)]


def test_follow_mode_loads_new_messages_from_initially_empty_topic(spark, target):
    store = Store(spark, target)
    start_time = datetime.now(UTC)
    messages_table = store.table(TOPIC_MESSAGES)
    messages_table.append(make_df(spark, TOPIC_MESSAGES, []), "nothing")
    trigger = TriggerConfig(follow=True, interval="200 milliseconds")

    with ThreadPoolExecutor(1) as pool:
        load_future = pool.submit(
            stream_record_load, spark, target, target, pace=trigger
        )

        def wait_until(condition) -> None:
            deadline = time.monotonic() + 120
            while not (
                condition() or load_future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)

        try:
            wait_until(lambda: spark.streams.active)
            new_messages = [message(1, record("a"), "orders_analytics")]
            messages_table.append(
                make_df(spark, TOPIC_MESSAGES, new_messages), "something"
            )
            wait_until(lambda: store.root.has("_checkpoints/load/commits/0"))
        finally:
            for query in spark.streams.active:
                query.stop()

    [(order_id, loaded_at)] = collect_sorted_tuples(
        load_future.result(), "order_id", "created_at"
    )
    assert order_id == "a" and loaded_at >= start_time


def test_delete_is_applied_when_it_arrives_before_create(spark, tmp_path, target):
    source = make_store(
        tmp_path,
        shop_orders=[order("early"), order("march", created_at=MARCH)],
        order_log=[version("march", order_date=MARCH)],
        topic_messages=[
            message(1, deleted("early")),
            message(2, order_created_event("stays")),
        ],
    )
    add_file(
        source,
        "topic_messages",
        [message(3, order_created_event("early")), message(4, deleted("march"))],
    )
    with stopped_at(ORDER_LOG, write=3, after_it=True):
        stream_events_to_rollups(spark, source, target, pace=SINGLE_FILE_TRIGGER)
    daily_df = stream_events_to_rollups(spark, source, target, pace=SINGLE_FILE_TRIGGER)

    assert collect_sorted_tuples(daily_df, "order_date", "order_count") == [
        (parse_utc("2025-06-18").date(), 1)
    ]
    assert len(stored(spark, target, ORDER_LOG)) == 5
    assert_rollups_match_log(spark, target)


def test_requests_are_processed_exactly_once_across_batches_and_restarts(
    spark, tmp_path, target
):
    def make_order_request(request_id: str, amount: int) -> dict:
        items = [{"productId": "pen", "quantity": 1, "price": amount}]
        return create_order_request(
            request_id, {"userId": "ann", "totalAmount": amount, "items": items}
        )

    source = make_store(
        tmp_path,
        shop_users=[user("ann")],
        products=[product("pen")],
        shop_orders=[order("march", created_at=MARCH)],
        order_log=[version("march", order_date=MARCH)],
        api_requests=[delete_order_request("d1", "march")],
    )
    add_file(
        source,
        "api_requests",
        [
            make_order_request("c1", 1),
            make_order_request("c2", 2),
            delete_order_request("d1", "march"),
        ],
    )
    with stopped_at(OUTBOX, write=2, after_it=True):
        stream_requests_to_rollups(spark, source, target, pace=SINGLE_FILE_TRIGGER)
    second_order_id = dict(
        collect_sorted_tuples(
            current_orders(spark, source, target), "total_amount", "id"
        )
    )[2]
    delete_requests = [
        delete_order_request("d2", "march"),
        delete_order_request("d3", second_order_id),
    ]
    add_file(
        source,
        "api_requests",
        [make_order_request("c1", 1), make_order_request("c3", 4), *delete_requests],
    )
    stream_requests_to_rollups(spark, source, target, pace=SINGLE_FILE_TRIGGER)

    assert stored(spark, target, DAILY_SALES, "order_count", "total_revenue") == [
        (2, 5)
    ]
    active_df = current_orders(spark, source, target).filter("deleted_at IS NULL")
    assert collect_sorted_tuples(active_df, "total_amount") == [(1,), (4,)]
    assert stored(spark, target, ORDER_ITEMS, "id") == [(1,), (2,), (3,)]
    assert stored(spark, target, OUTBOX, "id") == [(1,), (2,), (3,), (4,), (5,)]
    assert stored(spark, target, DEAD_LETTERS, "source_id", "reason") == [
        ("d2", "already_deleted")
    ]
    assert len(stored(spark, target, ORDER_LOG)) == 6
    assert_rollups_match_log(spark, target)

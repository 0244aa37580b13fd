"""Jobs chained on the same store, and incremental reruns with new input."""

import shutil

import pytest

from orderlake.jobs import JOBS
from orderlake.schemas import DAILY_SALES, DEAD_LETTERS, ORDER_LOG
from tests.build import (
    add_file,
    parse_utc,
    order_created_event,
    deleted,
    make_store,
    message,
    order,
    outbox_row,
    record,
    version,
)
from tests.compare import assert_rollups_match_log, stored
from tests.sample import run_with_reference_params

RECORD_TOPIC = "orders_analytics"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Create a store with five same-day orders, a log backup, and pending events for that day."""
    store_dir = make_store(
        tmp_path_factory.mktemp("shop"),
        order_log=[version(f"old-{n}") for n in range(5)],
        shop_orders=[order("old-0")],
        outbox=[
            outbox_row(1, order_created_event("queued")),
            outbox_row(2, deleted("old-0")),
        ],
        topic_messages=[
            message(1, record("new"), RECORD_TOPIC),
            message(2, order_created_event("event")),
        ],
    )
    JOBS["backup_log"](spark, store_dir, store_dir)
    return store_dir


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    """Create a second store with its own order log and all four rollups."""
    base_dir = tmp_path_factory.mktemp("lake")
    rows = [version("own", user_id="bob"), version("ancient", order_date="2024-02-01")]
    JOBS["compact_log"](spark, make_store(base_dir, order_log=rows), f"{base_dir}/lake")
    JOBS["rebuild_rollups"](spark, f"{base_dir}/lake", f"{base_dir}/lake")
    return f"{base_dir}/lake"


@pytest.mark.parametrize(
    "name",
    [
        "compact_log",
        "discounted_daily_sales",
        "expire_deleted",
        "log_maintenance",
        "outbox_to_daily_sales",
        "refresh_touched_days",
        "replay_backfill",
        "restore_log",
        "stream_events_to_rollups",
        "stream_record_load",
        "stream_rollups",
    ],
)
def test_jobs_that_modify_the_log_keep_rollups_consistent(
    spark, shop, lake, target, name
):
    shutil.copytree(lake, target)
    run_with_reference_params(name, spark, shop, target)
    assert stored(spark, target, ORDER_LOG) != stored(spark, lake, ORDER_LOG)
    assert_rollups_match_log(spark, target)


def test_dropping_a_month_in_place_removes_it_from_rollups(spark, lake, target):
    shutil.copytree(lake, target)
    run_with_reference_params("log_maintenance", spark, target, target)
    assert stored(spark, target, DAILY_SALES, "order_date") == [
        (parse_utc("2025-06-18").date(),)
    ]
    assert_rollups_match_log(spark, target)


@pytest.mark.parametrize("name", ["stream_record_load", "discounted_daily_sales"])
def test_rollups_built_from_another_store_keep_their_history(spark, shop, target, name):
    JOBS["rebuild_rollups"](spark, shop, target)
    JOBS[name](spark, shop, target)
    assert stored(spark, target, DAILY_SALES, "order_count") == [(6,)]
    assert_rollups_match_log(spark, target)


def test_rebuild_rollups_rejects_target_with_its_own_log(spark, shop, lake):
    with pytest.raises(ValueError, match="log of its own"):
        JOBS["rebuild_rollups"](spark, shop, lake)


def test_incremental_refresh_processes_only_new_messages(spark, tmp_path, target):
    messages = [
        message(1, record("a"), RECORD_TOPIC),
        message(2, "broken", RECORD_TOPIC),
    ]
    source = make_store(tmp_path, topic_messages=messages)
    refresh = JOBS["refresh_touched_days"]
    refresh(spark, source, target, as_of=parse_utc("2025-07-01"))
    assert refresh(spark, source, target, as_of=parse_utc("2025-07-02")).isEmpty()
    add_file(source, "topic_messages", [message(3, record("b"), RECORD_TOPIC)])
    refresh(spark, source, target)
    assert stored(spark, target, ORDER_LOG, "order_id") == [("a",), ("b",)]
    assert stored(spark, target, DEAD_LETTERS, "source_id") == [("2",)]

"""Long-running streams: load compaction, maintenance between batches, and counts afterwards."""

import pytest

from orderlake import statements
from orderlake.jobs import JOBS
from orderlake.schemas import DEAD_LETTERS, ORDER_LOG, OUTBOX, SEND_RECEIPTS
from orderlake.sources.store import Store
from orderlake.streaming import changes
from orderlake.streaming.runner import TriggerConfig
from tests.build import (
    add_file,
    make_df,
    make_store,
    message,
    to_epoch_millis,
    create_order_request,
    outbox_row,
    record,
    tombstone,
    user,
    version,
)
from tests.compare import (
    assert_rollups_match_log,
    assert_rows_equal,
    collect_dicts,
    run_sql,
    stored,
    collect_sorted_tuples,
)
from tests.faults import stopped_at
from tests.sample import run_with_reference_params

FREQUENT_COMPACTION_TRIGGER = TriggerConfig(batch_size=1, fold_every=2)
NUM_BATCHES = 5
DECEMBER = "2024-12-01 10:00:00"


@pytest.fixture
def source(tmp_path) -> str:
    """Write one input file per table and micro-batch, mixing new and previously seen keys."""
    for n in range(NUM_BATCHES):
        late = record(f"late-{n}", order_date=to_epoch_millis(DECEMBER) // 1000)
        values = [
            record(f"new-{n}"),
            record("again", version=n),
            "broken",
            *[late] * (n == 3),
        ]
        messages = [
            message(9 * n + i, value, "orders_analytics")
            for i, value in enumerate(values)
        ]
        add_file(tmp_path / "source", "topic_messages", messages)
        log = [version(f"o{n}"), version("o0"), tombstone(f"o{n - 2}")]
        add_file(
            tmp_path / "source",
            "order_log",
            log + [version("old", order_date=DECEMBER)][n:],
        )
        add_file(
            tmp_path / "source", "outbox", [outbox_row(n, "{}"), outbox_row(99, "{}")]
        )
    return str(tmp_path / "source")


@pytest.mark.parametrize(
    ("name", "folded", "write"),
    [
        ("stream_record_load", ORDER_LOG, 4),
        ("stream_record_load", DEAD_LETTERS, 3),
        ("stream_dedupe", changes.UNIQUE_EVENTS, 4),
        ("stream_deltas", changes.ORDER_CHANGES, 5),
    ],
)
def test_failure_around_compaction_does_not_lose_or_duplicate_rows(
    spark, source, target, name, folded, write
):
    # A table's third and fourth writes belong to its first compaction; the fifth comes after it.
    with stopped_at(folded, write=write, after_it=True):
        run_with_reference_params(
            name, spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
        )
    result = run_with_reference_params(
        name, spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
    )
    assert_rows_equal(
        collect_dicts(result), run_sql(source, statements.load_statement(name))
    )
    table = Store(spark, target).table(folded)
    assert all(
        len(partition.loads()) <= 2 for partition in table.periods().values() or [table]
    )
    assert folded is not DEAD_LETTERS or table.read().count() == NUM_BATCHES


def test_compacted_receipts_prevent_duplicate_sends(spark, source, target):
    sent_df = JOBS["stream_outbox_relay"](
        spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
    )
    assert collect_sorted_tuples(sent_df, "outbox_id") == [
        (n,) for n in (*range(NUM_BATCHES), 99)
    ]
    assert len(Store(spark, target).table(SEND_RECEIPTS).loads()) == 2


def test_ids_stay_sequential_across_compactions_without_rescan(
    spark, monkeypatch, tmp_path, target
):
    scans = []
    monkeypatch.setattr(
        "orderlake.plans.shop.last_used_id", lambda df: scans.append(df) or 0
    )
    batches = [
        [create_order_request(f"c{n}", {"userId": "ann", "totalAmount": 1})]
        for n in range(3)
    ]
    source = make_store(tmp_path, shop_users=[user("ann")], api_requests=batches[0])
    for batch in batches[1:]:
        add_file(source, "api_requests", batch + batches[0])
    daily_df = JOBS["stream_requests_to_rollups"](
        spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
    )
    assert collect_sorted_tuples(daily_df, "order_count") == [(3,)] and len(scans) == 2
    assert stored(spark, target, OUTBOX, "id") == [(1,), (2,), (3,)]
    assert len(Store(spark, target).table(OUTBOX).loads()) == 2
    add_file(source, "outbox", [outbox_row(-1, "{}")])
    assert len(stored(spark, [target, source], OUTBOX)) == 4


def test_maintenance_between_batches_recovers_from_failure(spark, source, target):
    with stopped_at(ORDER_LOG, write=5):
        run_with_reference_params(
            "stream_log_upkeep", spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
        )
    result = run_with_reference_params(
        "stream_log_upkeep", spark, source, target, pace=FREQUENT_COMPACTION_TRIGGER
    )
    assert_rows_equal(
        collect_dicts(result),
        run_sql(source, statements.load_statement("stream_log_upkeep")),
    )
    assert len(stored(spark, target, DEAD_LETTERS)) == NUM_BATCHES
    assert_rollups_match_log(spark, target)


@pytest.mark.parametrize("name", ["stream_minute_rates", "stream_status_per_hour"])
def test_compacted_orders_are_counted_exactly_once(spark, tmp_path, target, name):
    lake = str(tmp_path / "lake")
    log = Store(spark, lake).table(ORDER_LOG)

    def count_orders_after(*steps: str) -> int:
        for step in steps:
            if step == "compact":
                JOBS["compact_log"](spark, lake, lake)
            else:
                log.append(make_df(spark, ORDER_LOG, [version(step)]), step)
        [(count,)] = collect_sorted_tuples(
            JOBS[name](spark, lake, target), "order_count"
        )
        return count

    assert count_orders_after("a") == 1
    assert count_orders_after("compact") == 1
    assert count_orders_after("b", "compact", "c") == 3
    assert count_orders_after("compact") == 3

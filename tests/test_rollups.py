"""Tests for rebuilding, refreshing, repairing, backfilling and querying materialized rollups."""

import logging
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from orderlake import statements
from orderlake.operators import summaries
from orderlake.operators.versions import active_orders
from orderlake.plans import reports, rollups
from orderlake.plans.audits import legacy_rollup_drift, rollup_drift
from orderlake.plans.backfill import replay_backfill
from orderlake.plans.estimates import merge_summaries
from orderlake.plans.publishing import sales_dashboard
from orderlake.schemas import (
    DAILY_SALES,
    DEAD_LETTERS,
    ORDER_LOG,
    OUTBOX,
    TOPIC_MESSAGES,
    USER_DAILY,
)
from orderlake.sources.periods import GRAIN_CONF_KEY
from orderlake.sources.store import Store
from tests.build import (
    AS_OF,
    add_file,
    order_created_event,
    list_data_files,
    deleted,
    make_df,
    make_store,
    message,
    to_epoch_millis,
    order,
    outbox_row,
    record,
    tombstone,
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

MARCH = "2025-03-10 10:00:00"
APRIL = "2025-04-10 10:00:00"
MAY = "2025-05-10 10:00:00"

LOG = [
    version("march", order_date=MARCH),
    version("april", order_date=APRIL),
    version("may", order_date=MAY),
    version("late-may", order_date="2025-05-31 23:59:59", status="CANCELLED"),
    version("early-may", order_date="2025-05-01 00:00:00"),
]


def april_files(store: str) -> set[Path]:
    return {path for path in list_data_files(store) if "=202504" in str(path)}


def test_rebuild_drops_empty_month_partitions(spark, tmp_path):
    store = make_store(tmp_path, order_log=LOG)
    with stopped_at(USER_DAILY):
        rollups.rebuild_rollups(spark, store, store)
    add_file(store, "order_log", [tombstone("march", order_date=MARCH)])

    totals = collect_sorted_tuples(
        rollups.rebuild_rollups(spark, store, store), "rollup_name", "total_orders"
    )
    assert totals == [("daily", 3), ("hourly", 3), ("status", 4), ("user", 4)]
    assert not list(Path(store).rglob("*=202503"))
    assert_rollups_match_log(spark, store)


@pytest.mark.parametrize("grain", ["month", "day"])
def test_refresh_rewrites_only_affected_partitions(
    spark, configure, tmp_path, target, grain
):
    configure({GRAIN_CONF_KEY: grain})
    source = make_store(tmp_path, order_log=LOG)
    assert rollups.refresh_touched_days(spark, source, target).isEmpty()
    april_files_before = april_files(target)
    new_records = [
        record(
            "march", order_date=to_epoch_millis(MARCH) // 1000, version=2, is_deleted=1
        ),
        record("another", order_date=to_epoch_millis(MAY) // 1000, user_id="bob"),
    ]
    messages = [
        message(n, value, "orders_analytics") for n, value in enumerate(new_records)
    ]
    add_file(source, "topic_messages", messages)

    with stopped_at(DAILY_SALES, after_it=True):
        rollups.refresh_touched_days(spark, source, target)
    refreshed_df = rollups.refresh_touched_days(spark, source, target)

    counts = collect_sorted_tuples(
        refreshed_df, "order_date", "order_count", "unique_customers"
    )
    assert counts == [(date(2025, 3, 10), 0, 0), (date(2025, 5, 10), 2, 2)]
    assert len(stored(spark, target, ORDER_LOG)) == len(LOG) + len(new_records)
    assert april_files_before and april_files(target) == april_files_before
    assert all(f"order_{grain}=" in str(path) for path in april_files_before)
    assert_rollups_match_log(spark, target)


def test_repair_detects_drift_even_when_totals_match(spark, tmp_path):
    store = make_store(tmp_path, order_log=LOG)
    rollups.rebuild_rollups(spark, store, store)
    april_files_before = april_files(store)
    shipped_version = version("may", order_date=MAY, version=2, status="SHIPPED")
    add_file(
        store, "order_log", [shipped_version, tombstone("march", order_date=MARCH)]
    )
    drift_df = rollup_drift(spark, store).filter("NOT in_sync")
    assert set(collect_sorted_tuples(drift_df, "order_date")) == {(date(2025, 3, 10),)}

    repairs = collect_sorted_tuples(rollups.repair_rollups(spark, store, store))
    expected_deletions = [
        (name, date(2025, 3, 10), 1, 0)
        for name in ("daily", "hourly", "status", "user")
    ]
    assert repairs == sorted([*expected_deletions, ("status", date(2025, 5, 10), 1, 1)])
    assert april_files(store) == april_files_before
    assert_rollups_match_log(spark, store)


def test_reports_require_only_materialized_rollups(spark, data_dir, target):
    source = str(data_dir / "sf0.001")
    rollups.rebuild_rollups(spark, source, target)
    for report in (
        reports.daily_sales_report,
        reports.hourly_sales_report,
        reports.status_report,
        partial(reports.top_customers, as_of=AS_OF),
        partial(sales_dashboard, as_of=AS_OF),
    ):
        assert_rows_equal(
            collect_dicts(report(spark, target)), collect_dicts(report(spark, source))
        )


def test_report_falls_back_to_log_for_non_materialized_policy(spark, tmp_path):
    store = make_store(tmp_path, order_log=LOG)
    rollups.rebuild_rollups(spark, store, store)
    report = partial(reports.daily_sales_report, spark, store, start=None, end=None)
    day_counts = {
        policy: report(policy=policy).count() for policy in ("net", "literal", "paid")
    }
    assert day_counts == {"net": 4, "literal": 5, "paid": 0}


def test_interrupted_replay_resumes_without_duplicates(spark, tmp_path, target, caplog):
    outbox = [
        outbox_row(1, order_created_event("a"), processed=True),
        outbox_row(2, deleted("unknown")),
        outbox_row(3, "{}", aggregate_type="Payment", event_type="PaymentFailed"),
        outbox_row(
            4,
            "{}",
            aggregate_type="Payment",
            event_type="PaymentFailed",
            processed=None,
        ),
    ]
    source = make_store(
        tmp_path, order_log=LOG, outbox=outbox, shop_orders=[order("a")]
    )
    with stopped_at(DAILY_SALES):
        replay_backfill(spark, source, target)
    with caplog.at_level(logging.WARNING):
        counts = dict(collect_sorted_tuples(replay_backfill(spark, source, target)))

    assert (
        counts.items()
        >= {"pending": 3, "appended": 1, "rejected": 1, "log_rows": 6}.items()
    )
    assert "the source has 1 orders but the log 6" in caplog.text
    assert stored(spark, target, OUTBOX, "processed") == [
        (True,),
        (True,),
        (True,),
        (None,),
    ]
    assert stored(spark, target, TOPIC_MESSAGES, "message_id", "topic") == [
        (3, "payment.events")
    ]
    assert stored(spark, target, DEAD_LETTERS, "source_id") == [("2",)]
    assert_rollups_match_log(spark, target)


def test_merged_summaries_can_be_merged_again(spark, target):
    def build_summary(*amounts: int):
        rows = [version(f"order-{amount}", total_amount=amount) for amount in amounts]
        return summaries.build_daily_summaries(
            active_orders(make_df(spark, ORDER_LOG, rows))
        )

    merge_summaries(build_summary(10, 20).union(build_summary(60)), target)
    merged_df = spark.read.parquet(f"{target}/daily_summaries.parquet")
    metrics_df = merge_summaries(merged_df.union(build_summary(110)))
    columns = ("partial_count", "order_count", "avg_order_value", "unique_customers")
    assert collect_sorted_tuples(metrics_df, *columns) == [(3, 4, 50.0, 1)]


def test_dashboard_falls_back_to_log_when_rollups_are_inconsistent(spark, tmp_path):
    store = make_store(tmp_path, order_log=[version("a"), version("b", user_id="bob")])
    rollups.rebuild_rollups(spark, store, store)
    user_rollup = Store(spark, store).table(USER_DAILY)
    user_rollup.replace(spark.createDataFrame(user_rollup.read().limit(1).toArrow()))
    dashboard_df = sales_dashboard(spark, store, as_of=AS_OF)
    assert collect_sorted_tuples(dashboard_df, "order_count", "distinct_customers") == [
        (2, 2)
    ]


def test_late_order_rewrites_one_daily_partition_of_large_user_rollup(
    spark, monkeypatch, tmp_path, target
):
    monkeypatch.setattr("orderlake.plans.warehouse.MONTHLY_USER_ORDERS", 3)
    late_message = message(
        1, record("late", order_date=to_epoch_millis(MAY) // 1000), "orders_analytics"
    )
    source = make_store(tmp_path, order_log=LOG, topic_messages=[late_message])
    rollups.rebuild_rollups(spark, source, target)
    rollups.refresh_touched_days(
        spark, make_store(tmp_path / "quiet", order_log=LOG), target
    )
    files_before = list_data_files(f"{target}/user_daily.parquet")
    rollups.refresh_touched_days(spark, source, target)
    assert {path.parent.name for path in files_before - list_data_files(target)} == {
        "order_day=20250510"
    }
    assert_rollups_match_log(spark, target)


def test_legacy_rollup_drift_matches_reference_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    expected = run_sql(source, statements.load_statement("drift_of_legacy_rollups"))
    assert_rows_equal(collect_dicts(legacy_rollup_drift(spark, source)), expected)
    assert {row["in_sync"] for row in expected} == {True, False}

"""In-place maintenance: the resulting file layout, and failure recovery without data loss."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlake.plans import maintenance, reports
from orderlake.plans.outbox import purge_outbox
from orderlake.plans.rollups import active_orders
from orderlake.schemas import ORDER_KEY, ORDER_LOG
from orderlake.sources.catalog import create_scratch_database
from orderlake.sources.store import Store
from orderlake.sources.table import IncompleteWriteError
from tests.build import (
    AS_OF,
    list_data_files,
    make_df,
    make_store,
    outbox_row,
    tombstone,
    version,
)
from tests.compare import stored, collect_sorted_tuples
from tests.faults import stopped_at

DECEMBER = "2024-12-31 23:59:59"
MARCH = "2025-03-01 00:00:00"

LOG = [
    version("old", order_date=DECEMBER),
    version("expired", order_date=MARCH),
    tombstone("expired", order_date=MARCH, deleted_at="2025-06-11 14:30:00"),
    version("fresh"),
    tombstone("fresh", deleted_at="2025-06-11 14:30:01"),
    version("live"),
    version("live"),
]

run_maintenance = partial(maintenance.log_maintenance, as_of=AS_OF, keep_from=202501)


@pytest.fixture
def store(spark, target) -> str:
    """Create a store with an order log partitioned by month."""
    Store(spark, target).table(ORDER_LOG).append(
        make_df(spark, ORDER_LOG, LOG), "first"
    )
    return target


def list_month_partitions(store: str) -> list[str]:
    return sorted(
        partition_dir.name[-6:] for partition_dir in Path(store).rglob("order_month=*")
    )


def test_files_are_sorted_by_key_and_do_not_overlap(spark, configure, data_dir, target):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    maintenance.compact_log(spark, str(data_dir / "sf0.01"), target)
    tables = (
        pq.read_table(path, columns=list(ORDER_KEY)) for path in list_data_files(target)
    )
    keys_per_file = sorted(
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > len(list_month_partitions(target))
    assert keys == sorted(keys)


def test_maintenance_drops_empty_partitions_and_is_idempotent(spark, store):
    run_maintenance(spark, store, store)
    assert stored(spark, store, ORDER_LOG, "order_id", "is_deleted") == [
        ("fresh", 1),
        ("live", 0),
    ]
    assert list_month_partitions(store) == ["202506"]

    files = list_data_files(f"{store}/order_log.parquet")
    assert collect_sorted_tuples(run_maintenance(spark, store, store)) == [
        (202506, 2, 0, 0, 0, 2)
    ]
    assert list_data_files(f"{store}/order_log.parquet") == files


def test_maintenance_rewrites_only_changed_partitions_when_none_become_empty(
    spark, store
):
    december_files = {path for path in list_data_files(store) if "202412" in str(path)}
    run_maintenance(spark, store, store, keep_from=202412, grace_days=30)
    retained_rows = stored(spark, store, ORDER_LOG, "order_id", "is_deleted")
    assert retained_rows == [("expired", 1), ("fresh", 1), ("live", 0), ("old", 0)]
    assert december_files and december_files < list_data_files(store)


def test_expiry_removes_all_versions_and_keeps_the_active_orders(spark, store):
    before = collect_sorted_tuples(active_orders(spark, store))
    assert (
        maintenance.expire_deleted(spark, store, store, as_of=AS_OF).count()
        == len(LOG) - 2
    )
    assert list_month_partitions(store) == ["202412", "202506"]
    assert collect_sorted_tuples(active_orders(spark, store)) == before


def test_compaction_rewrites_only_partitions_with_new_rows(spark, store):
    assert maintenance.compact_log(spark, store, store).count() == 4
    unchanged_files = {
        path for path in list_data_files(store) if "202506" not in str(path)
    }
    updates_df = make_df(
        spark, ORDER_LOG, [version("fresh"), version("live", version=5)]
    )
    Store(spark, store).table(ORDER_LOG).append(updates_df, "second")

    compacted = collect_sorted_tuples(
        maintenance.compact_log(spark, store, store), "order_id", "version"
    )
    assert compacted == [("expired", 2), ("fresh", 2), ("live", 5), ("old", 1)]
    assert unchanged_files < list_data_files(store) and len(list_data_files(store)) == 3


def test_failure_during_staging_leaves_log_unchanged(spark, store):
    with stopped_at(ORDER_LOG, after_it=True):
        run_maintenance(spark, store, store)
    assert len(stored(spark, store, ORDER_LOG)) == len(LOG)


@pytest.mark.parametrize("job", [maintenance.compact_log, maintenance.expire_deleted])
def test_failure_during_overwrite_does_not_lose_orders(spark, store, job):
    before = collect_sorted_tuples(active_orders(spark, store))
    with stopped_at(ORDER_LOG, write=2):
        job(spark, store, store)
    # Simulate an interrupted overwrite: the old files are deleted but no new ones are written.
    december_partition = Store(spark, store).table(ORDER_LOG).periods()[202412]
    december_partition.replace(make_df(spark, ORDER_LOG, []))
    with pytest.raises(IncompleteWriteError):
        active_orders(spark, store)

    job(spark, store, store)
    assert collect_sorted_tuples(active_orders(spark, store)) == before


def test_drop_months_preserves_files_in_other_partitions(spark, store):
    table = f"{create_scratch_database(spark)}.log"
    maintenance.drop_months(spark, store, table=table, keep_from=202401)
    files = [
        Path(uri.removeprefix("file://"))
        for uri in sorted(spark.table(table).inputFiles())
    ]

    for _ in range(2):
        remaining_df = maintenance.drop_months(
            spark, store, table=table, keep_from=202504
        )
        assert collect_sorted_tuples(remaining_df, "order_month", "row_count") == [
            (202506, 4)
        ]
    assert [path.exists() for path in files] == [False, False, True]


def test_purge_with_limit_deletes_oldest_processed_events_first(spark, tmp_path):
    processed_dates = {
        1: "2025-03-01",
        2: "2025-01-01",
        3: "2025-02-01",
        4: "2025-06-18",
    }
    rows = [
        outbox_row(id, "{}", processed=True, processed_at=day)
        for id, day in processed_dates.items()
    ]
    store = make_store(tmp_path, outbox=rows)
    assert collect_sorted_tuples(
        purge_outbox(spark, store, store, as_of=AS_OF, limit=2), "id"
    ) == [(1,), (4,)]
    assert collect_sorted_tuples(
        purge_outbox(spark, store, store, as_of=AS_OF), "id"
    ) == [(4,)]


def test_no_retention_or_report_cutoff_is_applied_by_default(spark, store):
    maintenance.log_maintenance(spark, store, store)
    assert list_month_partitions(store) == ["202412", "202506"]
    assert collect_sorted_tuples(
        maintenance.drop_months(spark, store), "order_month"
    ) == [(202412,), (202506,)]
    for report in (
        reports.daily_sales_report,
        reports.hourly_sales_report,
        reports.status_report,
    ):
        assert collect_sorted_tuples(
            report(spark, store), "position", "order_count"
        ) == [(1, 1), (2, 1)]


def test_in_place_partition_drop_preserves_files_in_other_partitions(spark, store):
    maintenance.compact_log(spark, store, store)
    retained_files = {
        path for path in list_data_files(store) if "=202412" not in str(path)
    }
    run_maintenance(spark, store, store, grace_days=30)
    assert list_data_files(f"{store}/order_log.parquet") == retained_files
    assert list_month_partitions(store) == ["202503", "202506"]

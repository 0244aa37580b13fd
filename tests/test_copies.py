"""Data ingestion and export: snapshots, backups, exports, dashboards and Kafka's row format."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from orderlake.operators.constraints import TableIntegrityError
from orderlake.plans import snapshots
from orderlake.plans.audits import constraint_violations
from orderlake.plans.monitoring import live_dashboard
from orderlake.plans.publishing import analytics_export, sales_dashboard
from orderlake.schemas import FACT_COLUMNS, OPERATIONAL_TABLES, ORDER_LOG
from orderlake.sources.jdbc import JDBC_TABLE_NAMES
from orderlake.sources.store import Store
from orderlake.sources.topics import from_kafka_rows
from tests import awkward
from tests.build import (
    AS_OF,
    add_file,
    list_data_files,
    make_df,
    make_store,
    order,
    tombstone,
    user,
    version,
)
from tests.compare import stored, collect_sorted_tuples


@pytest.fixture
def source(tmp_path) -> str:
    return make_store(tmp_path, **awkward.TABLES)


def load_json_lines(directory: str) -> list[dict]:
    contents = (path.read_text(encoding="utf-8") for path in list_data_files(directory))
    return [
        json.loads(line, parse_float=Decimal)
        for text in contents
        for line in text.splitlines()
    ]


def test_snapshot_preserves_values_and_overwrites_previous_snapshot(
    spark, data_dir, source, target
):
    snapshots.source_snapshot(spark, str(data_dir / "sf0.001"), target)
    snapshots.source_snapshot(spark, source, target)
    for spec in OPERATIONAL_TABLES:
        assert stored(spark, target, spec) == stored(spark, source, spec)


def test_jdbc_snapshot_reads_each_row_exactly_once(spark, source, target):
    # Derby is bundled with Spark and runs as an embedded in-memory database.
    url = "jdbc:derby:memory:shop;create=true"
    for spec in OPERATIONAL_TABLES:
        df = Store(spark, source).read(spec).toDF(*map(str.upper, spec.columns))
        column_types = ", ".join(
            f"{name} VARCHAR(999)" for name, dtype in df.dtypes if dtype == "string"
        )
        writer = df.na.fill("").write.option("createTableColumnTypes", column_types)
        writer.jdbc(url, JDBC_TABLE_NAMES.get(spec.name, spec.name))

    snapshots.source_snapshot(spark, url, target, connections=5)
    for spec in OPERATIONAL_TABLES:
        assert stored(spark, target, spec) == collect_sorted_tuples(
            Store(spark, source).read(spec).na.fill("")
        )


def test_snapshot_writes_nothing_on_schema_mismatch(spark, source, target):
    inventory = pa.table({"product_id": ["pen"], "id": ["s1"], "quantity": ["many"]})
    pq.write_table(inventory, f"{source}/inventory.parquet/part-000.parquet")
    expected_error = "inventory: quantity is string, expected int; reserved is missing"
    with pytest.raises(snapshots.SchemaMismatchError, match=expected_error):
        snapshots.source_snapshot(spark, source, target)
    assert not list_data_files(target)


def test_audit_raises_on_duplicate_keys_and_nulls_in_required_columns(spark, tmp_path):
    source = make_store(
        tmp_path, shop_users=[user("ann", name=None)], shop_orders=[order("a")] * 2
    )
    expected_error = (
        "shop_orders: repeated primary key.*shop_users: null in required column name"
    )
    with pytest.raises(TableIntegrityError, match=expected_error):
        constraint_violations(spark, source)


def test_restore_uses_latest_complete_backup(spark, source, target):
    with pytest.raises(FileNotFoundError):
        snapshots.restore_log(spark, target)
    backup_dir = Path(target, snapshots.BACKUP_FOLDER)
    snapshots.backup_log(spark, source, target)
    assert all(list(row) == list(FACT_COLUMNS) for row in load_json_lines(backup_dir))
    add_file(source, "order_log", [version("newer")])
    snapshots.backup_log(spark, source, target)
    (backup_dir / "000003").mkdir()

    snapshots.restore_log(spark, target, target)
    assert stored(spark, target, ORDER_LOG) == stored(spark, source, ORDER_LOG)


def test_corrupt_backup_does_not_overwrite_log(spark, target):
    log_df = make_df(
        spark, ORDER_LOG, [version("a", message_id=5, discount_amount="0.10")]
    )
    Store(spark, target).table(ORDER_LOG).replace(log_df)
    snapshots.backup_log(spark, target, target)
    snapshots.restore_log(spark, target, target)
    # Inject a synthetic, deliberately malformed JSON record.
    Path(target, snapshots.BACKUP_FOLDER, "000001", "part-9.json").write_text(
        '{"order_id": "cut'
    )

    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        snapshots.restore_log(spark, target, target)
    assert stored(spark, target, ORDER_LOG) == collect_sorted_tuples(log_df)


def test_export_overwrites_previous_export(spark, data_dir, tmp_path, target):
    analytics_export(spark, str(data_dir / "sf0.001"), target)
    source = make_store(tmp_path, order_log=[version("a", total_amount="0.10")])
    analytics_export(spark, source, target)
    amount = Decimal("0.10")
    metrics = {
        "total_revenue": amount,
        "avg_order_value": amount,
        "unique_customers": 1,
    }
    assert load_json_lines(f"{target}/reports/stats") == [{"total_orders": 1} | metrics]
    daily_row = {"order_date": "2025-06-18", "order_count": 1, "position": 1}
    assert load_json_lines(f"{target}/reports/daily_sales") == [daily_row | metrics]


def test_raw_dashboard_counts_deleted_order_twice(spark, tmp_path):
    source = make_store(tmp_path, order_log=[version("a"), tombstone("a")])
    assert collect_sorted_tuples(
        live_dashboard(spark, source, as_of=AS_OF, raw=True), "pending_orders"
    ) == [(2,)]


def test_kafka_rows_convert_to_messages_with_distinct_ids(spark):
    kafka_df = spark.range(4).selectExpr(
        "binary('k') AS key",
        "IF(id = 0, NULL, binary('주문')) AS value",
        "'order.events' AS topic",
        "int(id DIV 2) AS partition",
        "id % 2 AS offset",
        "current_timestamp() AS timestamp",
        "NULL AS headers",
    )
    ids, keys, values = zip(
        *collect_sorted_tuples(from_kafka_rows(kafka_df), "message_id", "key", "value")
    )
    assert len(set(ids)) == 4
    assert (set(keys), values) == ({"k"}, (None, "주문", "주문", "주문"))

"""Scalability tests for read pruning and data skew handling."""

import random
import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from orderlake.functions.times import (
    DAY,
    EPOCH,
    days_to_ranges,
    in_date_ranges,
    utc_day,
)
from orderlake.jobs import JOBS
from orderlake.operators.joins import lookup_join, prefilter_by_pushdown
from orderlake.plans import reports
from orderlake.plans.maintenance import compact_log
from orderlake.schemas import ORDER_ITEMS, ORDER_LOG, PAYMENTS, TOPIC_MESSAGES
from orderlake.sources.store import Store
from tests.build import list_data_files, make_df, version
from tests.compare import assert_rows_equal, collect_dicts, collect_sorted_tuples
from tests.sample import run_with_reference_params

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def find_scan_consumers(plan: str, table: str) -> list[str]:
    """Return the first broadcast join or shuffle downstream of each scan of ``table``."""
    nodes = re.findall(r"Exchange|BroadcastHashJoin|FileScan.*", plan)
    return [
        nodes[index - 1]
        for index, node in enumerate(nodes)
        if f"/{table}.parquet" in node
    ]


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def test_report_prunes_partitions_and_columns_and_pushes_down_date_filter(
    spark, plan_of, sample, target
):
    compact_log(spark, sample, target)
    start, end = date(2025, 3, 30), date(2025, 4, 2)
    report_df = reports.daily_sales_report(spark, target, start=start, end=end)
    months = {
        re.search(r"order_month=(\d+)", path)[1] for path in report_df.inputFiles()
    }
    assert months == {"202503", "202504"}
    plan = plan_of(report_df)
    assert (
        "GreaterThanOrEqual(order_date," in plan
        and "LessThanOrEqual(order_date," in plan
    )
    assert "payment_method" not in plan


@pytest.mark.parametrize("kind", ["date", "timestamp"])
def test_date_range_filter_is_exact_for_thousands_of_noncontiguous_days(spark, kind):
    day_offsets = random.Random(5).sample(range(-3000, 3000), 2500)
    days = sorted(EPOCH.date() + timedelta(days=offset) for offset in day_offsets)
    end_of_day = F.timestamp_seconds(F.col("id") * DAY + DAY - 1)
    df = spark.range(-3100, 3100).withColumns({"timestamp": end_of_day})
    df = df.withColumn("date", utc_day("timestamp"))
    filtered_df = df.filter(in_date_ranges(kind, kind, days_to_ranges(days)))
    assert collect_sorted_tuples(filtered_df, "date") == [(day,) for day in days]


def test_orders_are_deduplicated_map_side_before_single_shuffle(spark, plan_of, sample):
    plan = plan_of(JOBS["active_orders"](spark, sample))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit.*Partial", before_shuffle)


def test_only_months_with_new_rows_are_shuffled_after_compaction(
    spark, plan_of, sample, target
):
    compact_log(spark, sample, target)
    assert "Exchange" not in plan_of(JOBS["active_orders"](spark, target))
    expected = collect_dicts(JOBS["active_orders"](spark, sample))
    assert_rows_equal(collect_dicts(JOBS["active_orders"](spark, target)), expected)

    tombstone = expected.pop() | {"is_deleted": 1}
    Store(spark, target).table(ORDER_LOG).append(
        make_df(spark, ORDER_LOG, [tombstone]), "later"
    )
    assert_rows_equal(collect_dicts(JOBS["active_orders"](spark, target)), expected)


@pytest.mark.parametrize(
    "name", ["parse_events", "enrich_created", "validate_requests"]
)
def test_json_is_parsed_once_without_python_udfs(spark, plan_of, sample, name):
    plan = plan_of(JOBS[name](spark, sample))
    assert plan.count("parseJson") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_against_aggregated_table(
    spark, configure, plan_of, how
):
    configure(NO_BROADCAST_CONF)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    lookup_df = spark.range(0, 30_000, 2).groupBy(F.negative("id").alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", how)
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert "skew=true" in plan_of(joined_df)


def make_skewed_log(spark, **overrides: str) -> DataFrame:
    """Build 24,000 log rows, a third for order 'hot'; ``overrides`` are SQL expressions over ``id``."""
    [base_row] = make_df(spark, ORDER_LOG, [version("hot")]).toArrow().to_pylist()
    overrides = {"order_id": "IF(id % 3 = 0, 'hot', string(id))"} | overrides
    columns = {
        name: F.lit(base_row[name]).cast(dtype)
        for name, dtype in ORDER_LOG.columns.items()
    }
    columns |= {name: F.expr(sql) for name, sql in overrides.items()}
    return spark.range(0, 24_000, 1, 8).withColumns(columns).drop("id")


@pytest.mark.parametrize("name", ["expire_deleted", "log_backup_restore"])
def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, monkeypatch, tmp_path, target, name
):
    monkeypatch.setattr("orderlake.sources.table.MAX_TASK_ROWS", 2000)
    make_skewed_log(spark).write.parquet(f"{tmp_path}/source/order_log.parquet")
    JOBS[name](spark, f"{tmp_path}/source", target)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(f"{target}/order_log.parquet")
    ]
    assert sum(row_counts) == 24_000 and max(row_counts) < 24_000 / 5


def test_small_batch_prunes_snapshot_scan_via_pushdown(
    spark, configure, sample, target
):
    configure(NO_COALESCE_CONF)
    JOBS["source_snapshot"](spark, sample, target)
    items_df = Store(spark, target).read(ORDER_ITEMS)
    filtered_df = prefilter_by_pushdown(
        items_df, items_df.select("order_id").orderBy("order_id").limit(40), "order_id"
    )
    assert len(filtered_df.collect()) >= 40
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < items_df.count() / 4
    assert (
        prefilter_by_pushdown(items_df, items_df.select("order_id"), "order_id")
        is items_df
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("top_products", "order_items"), ("trace_deletions", "order_log")],
)
def test_large_table_is_prefiltered_by_broadcast_join(
    spark, configure, plan_of, sample, name, table
):
    configure(NO_BROADCAST_CONF)
    assert find_scan_consumers(
        plan_of(run_with_reference_params(name, spark, sample)), table
    ) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("name", ["series_summary", "status_report"])
def test_report_scans_log_once_without_materializing(spark, plan_of, sample, name):
    plan = plan_of(run_with_reference_params(name, spark, sample))
    assert plan.count("FileScan") == len(find_scan_consumers(plan, "order_log")) == 1
    assert plan.count("Exchange") <= 4


def test_audit_checks_all_table_constraints_in_one_scan(spark, plan_of, sample):
    plan = plan_of(run_with_reference_params("constraint_violations", spark, sample))
    assert [
        len(find_scan_consumers(plan, spec.name)) for spec in (ORDER_ITEMS, PAYMENTS)
    ] == [1, 1]

"""Streaming counts of incoming orders. Create events are counted on arrival and never retracted.

Compacting or collapsing the log redelivers the same rows to a stream in new files. Rewritten rows
carry their first write time, and each group tracks a high-water mark of that time. They bypass
Spark's running totals, and only those that the stream has not already processed are added.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum
from orderlake.functions.times import EPOCH, HOUR, MINUTE, floor_time, timestamp_literal
from orderlake.operators.joins import union_by_name
from orderlake.operators.ranking import first_per_key
from orderlake.schemas import MONEY_SUM, ORDER_LOG, TableSpec
from orderlake.session import cached
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# State grows with the time span, not with order volume. Using a large cluster's shuffle partition
# count would write thousands of nearly empty state files in every batch.
STATE_PARTITIONS = 8

# An update with a null ``rewrite`` is a group's new running total. Any other is an increment to it.
_PROGRESS_COLUMNS = {"seen_until": "timestamp", "rewrite": "string"}

MINUTE_RATES = TableSpec(
    "minute_rate_updates",
    {"order_minute": "timestamp", "order_count": "bigint", "revenue": MONEY_SUM}
    | _PROGRESS_COLUMNS,
    appendable=True,
)

STATUS_PER_HOUR = TableSpec(
    "status_per_hour_updates",
    {"order_hour": "timestamp", "status": "string", "order_count": "bigint"}
    | _PROGRESS_COLUMNS,
    appendable=True,
)

# All files of one write share the part of their names between the task number and the first dot.
_ARRIVAL_EXPRS = (
    "coalesce(stored_at, _metadata.file_modification_time) AS seen_until",
    r"nvl2(stored_at, regexp_extract(_metadata.file_name, r'\d-([^.]+)'), NULL) AS rewrite",
    "1L AS order_count",
    "total_amount AS revenue",
)


def _run_streaming_aggregation(
    inputs: Store,
    outputs: Store,
    spec: TableSpec,
    group_keys: dict[str, Column],
    aggregate: Callable[[DataFrame, Sequence[Column]], DataFrame],
    pace: TriggerConfig,
    state_partitions: int,
) -> DataFrame:
    """Append the groups updated by each batch, and return the current totals for all groups."""
    log_table = inputs.table(ORDER_LOG).traced()
    updates_table = outputs.table(spec)
    sums = [F.sum("order_count").alias("order_count")]
    sums += [money_sum("revenue").alias("revenue")] if "revenue" in spec.columns else []
    measures = [*sums, F.max("seen_until").alias("seen_until")]

    def publish_updates(batch_df: DataFrame, load_id: str) -> None:
        if not log_table.copies.exists():
            updates_table.append(batch_df, load_id)
            return
        with cached(batch_df):
            totals = batch_df.filter("rewrite IS NULL")
            existing_df = updates_table.read_without(load_id)
            unseen_df = _filter_unseen_rows(
                batch_df.filter("rewrite IS NOT NULL"), existing_df, list(group_keys)
            )
            updates_table.append(
                union_by_name(
                    totals, unseen_df.groupBy(*group_keys, "rewrite").agg(*measures)
                ),
                load_id,
            )

    stream_df = log_table.read_stream(pace.batch_size, _ARRIVAL_EXPRS).filter(
        "event_type = 'CREATED'"
    )
    stream_df = stream_df.withColumns(group_keys)
    new_df = stream_df.filter("stored_at IS NULL")
    rewritten_df = stream_df.filter("stored_at IS NOT NULL")
    totals = aggregate(new_df, measures).withColumn(
        "rewrite", F.lit(None).cast("string")
    )
    updates = totals.select(*spec.columns).union(rewritten_df.select(*spec.columns))
    options = {"appends": [spec], "state_partitions": state_partitions}
    run_stream(updates, outputs, spec.name, publish_updates, pace, **options)

    published_df = updates_table.read(missing_ok=True)
    latest_df = first_per_key(
        published_df.filter("rewrite IS NULL"),
        list(group_keys),
        [F.desc("order_count")],
    )
    return (
        union_by_name(latest_df, published_df.filter("rewrite IS NOT NULL"))
        .groupBy(*group_keys)
        .agg(*sums)
    )


def _filter_unseen_rows(
    rewritten_df: DataFrame, updates: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return rewritten rows first stored after their group's high-water mark from other writes."""
    high_water_marks = updates.groupBy(*group_keys, "rewrite").agg(
        F.max("seen_until").alias("seen_until")
    )
    key_conditions = [f"new.{name} <=> old.{name}" for name in group_keys]
    join_conditions = [
        *key_conditions,
        "NOT new.rewrite <=> old.rewrite",
        "new.seen_until <= old.seen_until",
    ]
    return rewritten_df.alias("new").join(
        high_water_marks.alias("old"), list(map(F.expr, join_conditions)), "left_anti"
    )


def stream_minute_rates(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    state_partitions: int = STATE_PARTITIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate incoming order counts and revenue per minute. Late rows are never dropped.

    The state holds one row per minute, regardless of order volume. Returns the current totals.
    """

    def aggregate_by_minute(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
        return df.groupBy("order_minute").agg(*measures)

    stores = open_source(spark, source), open_target(spark, target)
    group_keys = {"order_minute": floor_time("order_date", MINUTE)}
    return _run_streaming_aggregation(
        *stores, MINUTE_RATES, group_keys, aggregate_by_minute, pace, state_partitions
    )


def stream_status_per_hour(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    lateness: str = "24 hours",
    state_partitions: int = STATE_PARTITIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming orders per hour and status, using ``lateness`` as the watermark delay.

    Returns the current totals for both closed and open windows.
    """

    def aggregate_by_hour(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
        # The watermark starts at the epoch, so clamp earlier orders to avoid dropping them as late.
        return (
            df.withColumn("watched", F.greatest("order_date", timestamp_literal(EPOCH)))
            .withWatermark("watched", lateness)
            .groupBy(F.window("watched", "1 hour"), "order_hour", "status")
            .agg(*measures)
        )

    stores = open_source(spark, source), open_target(spark, target)
    group_keys = {
        "order_hour": floor_time("order_date", HOUR),
        "status": F.col("status"),
    }
    return _run_streaming_aggregation(
        *stores, STATUS_PER_HOUR, group_keys, aggregate_by_hour, pace, state_partitions
    )

"""Deduplication, top-N and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_to_parquet

Order = Sequence[Column | str]

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 100_000


def _rank(window) -> Column:
    return F.row_number().over(window).cast("bigint")


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    Spark keeps one row per key in each map task before the shuffle, so a hot key sends at most
    one row per task to its reducer.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with their ``position``; each task emits only its own top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", _rank(Window.orderBy(*order_by)))
    )


def with_position(
    df: DataFrame,
    order_by: Order,
    group: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. ``order_by`` must have no ties.

    Uses a plain window if every group fits in one task. Otherwise, rows are range-partitioned and
    numbered within each partition, and a group that spans partitions is offset by its row count in
    the preceding ones.
    """
    grouped = df.withColumn("_group", F.lit(0) if group is None else group)
    max_group_size = grouped.groupBy("_group").count().agg(F.max("count")).first()[0]
    if (max_group_size or 0) <= rows_per_task:
        group_window = Window.partitionBy("_group").orderBy(*order_by)
        return grouped.withColumn("position", _rank(group_window)).drop("_group")

    # Range boundaries are sampled, so checkpoint to keep partition assignments stable.
    partitioned = grouped.repartitionByRange("_group", *order_by)
    checkpointed = checkpoint_to_parquet(
        partitioned.withColumn("_range", F.spark_partition_id())
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - F.col("count")
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    offsets = (
        checkpointed.groupBy("_group", "_range")
        .count()
        .select(
            "_range", F.col("_group").alias("_carried"), prior_count.alias("_before")
        )
        .filter("_before > 0")
    )
    offset = F.when(F.col("_group").eqNullSafe(F.col("_carried")), F.col("_before"))
    local_position = _rank(Window.partitionBy("_range", "_group").orderBy(*order_by))
    position = local_position + F.coalesce(offset, F.lit(0))
    joined = checkpointed.join(F.broadcast(offsets), "_range", "left")
    return joined.select(*df.columns, position.alias("position"))

"""Stream records into the order log with periodic compaction and retention cleanup."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import in_date_ranges
from orderlake.operators import records
from orderlake.operators.retention import days_before_month
from orderlake.operators.rollups import order_day
from orderlake.plans import warehouse
from orderlake.plans.maintenance import clear_months, compact_in_place
from orderlake.schemas import DAILY_SALES, ORDER_LOG
from orderlake.sources.store import Folders, open_source, open_target
from orderlake.sources.topics import get_broker
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_log_upkeep(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    keep_from: int | None = None,
    as_of: datetime | None = None,
    kafka: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load analytics records, compacting the log and dropping expired months between batches.

    A target without a log is bootstrapped from the source. ``keep_from`` is the first month to
    retain, as YYYYMM; earlier records are not loaded, and None retains all months. Maintenance
    runs every ``pace.fold_every`` batches and when the input ends. The four rollups stay consistent
    with the log. Returns the log row counts and stored sales for each retained day.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target)
    log = target_store.table(ORDER_LOG)
    expired_days = days_before_month(keep_from)
    warehouse.bootstrap_target(source_store, target_store)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        should_load = F.col("reason").isNotNull() | ~in_date_ranges(
            "order_date", "timestamp", expired_days
        )
        warehouse.load_records(
            target_store, batch_df.filter(should_load), load_id, pace.now(as_of)
        )

    def maintain_log() -> None:
        clear_months(target_store, expired_days)
        compact_in_place(log)

    messages = get_broker(source_store, kafka).subscribe(
        records.RECORD_TOPIC, pace.batch_size
    )
    parsed = records.parse_records(messages)
    run_stream(
        parsed,
        target_store,
        "load",
        process_batch,
        pace,
        appends=warehouse.LOADED_TABLES,
        upkeep=maintain_log,
    )
    maintain_log()

    daily_counts = (
        log.read()
        .groupBy(order_day())
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(F.col("is_deleted") == 1).alias("tombstones"),
        )
    )
    sales = target_store.read(DAILY_SALES).drop("avg_order_value")
    return daily_counts.join(sales, "order_date", "left").fillna(0)

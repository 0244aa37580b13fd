"""Incrementally maintain the four rollups as versions, duplicates, deletes and late rows arrive.

A delete affects the original order date, no matter how old, so these streams have no watermark.
They use the stored log as their state: each batch is appended to it, and the affected dates are
recomputed from it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.events import EVENT_TOPIC, parse_events
from orderlake.operators.records import as_log_rows
from orderlake.operators.rollups import union_rollups
from orderlake.operators.versions import latest_versions
from orderlake.plans import warehouse
from orderlake.plans.shop import ShopTables, enriching, read_shop_tables
from orderlake.schemas import DAILY_SALES, ORDER_LOG
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.topics import get_broker
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_rollups(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the source's order log and keep the target's rollups up to date. Returns all four.

    A separate target stores the latest versions from each batch as its state. If the source is the
    target, its log serves as the state, and a batch only determines which dates to recompute.
    """
    outputs = open_target(spark, target)
    log_table = open_source(spark, source).table(ORDER_LOG)
    state_table = outputs.table(ORDER_LOG)
    stream_df = log_table.read_stream(pace.batch_size)

    def refresh_rollups(batch_df: DataFrame, load_id: str) -> None:
        warehouse.refresh_rollup_days(outputs, log_table.days_of(batch_df))

    def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
        refresh_rollups(state_table.append(latest_versions(batch_df), load_id), load_id)

    if log_table.is_same_as(state_table):
        run_stream(
            stream_df.select("order_date"), outputs, "rollups", refresh_rollups, pace
        )
    else:
        run_stream(
            stream_df, outputs, "rollups", ingest_batch, pace, appends=[ORDER_LOG]
        )
    return union_rollups(warehouse.read_stored_rollups(outputs))


def ingest_events(
    events: DataFrame,
    shop: ShopTables,
    target: Store,
    load_id: str,
    loaded_at: datetime,
) -> None:
    """Load a batch of parsed events into the log and the rollups, dead-lettering invalid ones."""
    with enriching(events, shop, micro_batch=True) as (enriched_df, rejected_df):
        warehouse.load(
            target, events, as_log_rows(enriched_df, loaded_at), rejected_df, load_id
        )


def stream_events_to_rollups(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    kafka: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest order events into the existing log and refresh the rollups after every batch.

    A target without a log is first bootstrapped from the source. Returns the daily rollup.
    """
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    warehouse.bootstrap_target(inputs, outputs)

    def ingest_batch(events: DataFrame, load_id: str) -> None:
        ingest_events(
            events, read_shop_tables(inputs), outputs, load_id, pace.now(as_of)
        )

    events = parse_events(
        get_broker(inputs, kafka).subscribe(EVENT_TOPIC, pace.batch_size)
    )
    run_stream(
        events, outputs, "events", ingest_batch, pace, appends=warehouse.LOADED_TABLES
    )
    return outputs.read(DAILY_SALES)

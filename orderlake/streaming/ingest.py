"""Streaming ingestion from the event topic to the record topic, and then into the order log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import records
from orderlake.operators.events import EVENT_TOPIC, parse_events
from orderlake.plans.shop import enriching, read_shop_tables
from orderlake.plans.warehouse import LOADED_TABLES, back_rollups, load_records
from orderlake.schemas import (
    DEAD_LETTERS,
    FACT_COLUMNS,
    ORDER_LOG,
    TOPIC_MESSAGES,
    to_ddl,
)
from orderlake.session import run_concurrently
from orderlake.sources.store import Folders, open_source, open_target
from orderlake.sources.topics import get_broker
from orderlake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    init_start_position,
    run_stream,
)


def stream_event_transform(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    skip_history: bool = False,
    kafka: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich order events from the operational tables and publish them as analytics records.

    The tables are reread for each batch. Invalid events go to the dead-letter table. With
    ``skip_history``, the first run skips existing messages. Returns the records in the target's
    topic.
    """
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    broker = get_broker(outputs, kafka)
    dead_letter_table = outputs.table(DEAD_LETTERS)

    def transform_batch(events: DataFrame, load_id: str) -> None:
        with enriching(events, read_shop_tables(inputs), micro_batch=True) as (
            enriched_df,
            rejected_df,
        ):
            run_concurrently(
                spark,
                partial(broker.send, records.to_messages(enriched_df), load_id),
                partial(dead_letter_table.append, rejected_df, load_id),
            )

    events = parse_events(
        get_broker(inputs, kafka).subscribe(EVENT_TOPIC, pace.batch_size)
    )
    init_start_position(events, outputs, "transform", skip_history)
    run_stream(
        events, outputs, "transform", transform_batch, pace, appends=[DEAD_LETTERS]
    )

    sent_df = outputs.table(TOPIC_MESSAGES).read_loads("transform-")
    record = F.from_json("value", to_ddl(records.WIRE_COLUMNS))
    return sent_df.withColumn("record", record).select("message_id", "record.*")


def stream_record_load(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    kafka: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load analytics records from their topic into the order log, dead-lettering invalid ones.

    Returns the rows that this stream has loaded.
    """
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    back_rollups(inputs, outputs)

    def load_batch(parsed_df: DataFrame, load_id: str) -> None:
        load_records(outputs, parsed_df, load_id, pace.now(as_of))

    messages = get_broker(inputs, kafka).subscribe(
        records.RECORD_TOPIC, pace.batch_size
    )
    run_stream(
        records.parse_records(messages),
        outputs,
        "load",
        load_batch,
        pace,
        appends=LOADED_TABLES,
    )
    return (
        outputs.table(ORDER_LOG).read_loads("load-").select("message_id", *FACT_COLUMNS)
    )

"""Outbox relay that publishes pending outbox rows as messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import json_fields as js
from orderlake.functions.times import EPOCH, timestamp_literal
from orderlake.operators.joins import unseen
from orderlake.operators.outbox import EVENT_TYPE, build_send_attempts, is_pending
from orderlake.schemas import OUTBOX, SEND_RECEIPTS, TOPIC_MESSAGES
from orderlake.session import cached
from orderlake.sources.store import Folders, open_source, open_target
from orderlake.sources.topics import get_broker
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_outbox_relay(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    kafka: str | None = None,
    max_bytes: int | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish pending outbox rows as keyed JSON messages on their aggregates' topics.

    A receipt is recorded only after the message is written, and a row with a receipt is not resent,
    even if the outbox files are rewritten. A row that the broker would reject, or whose message
    exceeds ``max_bytes``, is recorded as failed and stays pending for ``relay_cycle`` to retry.
    Returns the messages in the target's topics.
    """
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    broker = get_broker(outputs, kafka)
    receipts_table = outputs.table(SEND_RECEIPTS)

    def relay_batch(batch_df: DataFrame, load_id: str) -> None:
        already_sent_df = receipts_table.read_without(
            load_id, on_days_of=batch_df
        ).filter("sent_at IS NOT NULL")
        unsent_df = unseen(batch_df, already_sent_df, "id")
        sent_at = timestamp_literal(datetime.now(UTC))
        with cached(
            build_send_attempts(unsent_df, broker.accepts(max_bytes), "queued_at")
        ) as attempts:
            broker.send(attempts.filter("sent"), load_id)
            receipts_table.append(
                attempts.withColumn("sent_at", F.when(F.col("sent"), sent_at)), load_id
            )

    outbox = inputs.table(OUTBOX)
    # A checkpoint is tied to its number of sources. Receipts make it safe to start a new one.
    stream_name = f"relay-from{len(outbox.layers())}" if outbox.behind else "relay"
    pending_df = outbox.read_stream(pace.batch_size).filter(is_pending())
    queued_at = F.coalesce("created_at", timestamp_literal(EPOCH)).alias("queued_at")
    columns = (
        "id",
        "aggregate_id",
        "aggregate_type",
        "event_type",
        "payload",
        queued_at,
    )
    run_stream(
        pending_df.select(*columns),
        outputs,
        stream_name,
        relay_batch,
        pace,
        appends=[SEND_RECEIPTS],
    )

    sent_df = outputs.table(TOPIC_MESSAGES).read_loads("relay-")
    return js.decode(sent_df, "value", [EVENT_TYPE]).selectExpr(
        "message_id AS outbox_id",
        "topic",
        "key AS message_key",
        "value AS message_value",
        "eventType AS event_type",
    )

"""Outbox operations: enqueue events, convert them to messages and track delivery."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json_fields as js
from orderlake.functions.times import timestamp_literal
from orderlake.operators.joins import union_by_name
from orderlake.operators.ranking import top_n, with_position

ORDER_CREATED = "OrderCreated"
ORDER_DELETED = "OrderDeleted"

# A pending row is considered stuck once its retry count exceeds this.
MAX_RETRIES = 3

EVENT_TYPE = js.Field("eventType", js.TEXT)

# Payload timestamps are ISO 8601 strings in UTC with millisecond precision.
_PAYLOAD_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def build_order_events(
    changes: DataFrame,
    event_type: str,
    timestamp_col: str,
    payload: dict[str, Column | str],
) -> DataFrame:
    """Build a pending outbox row for each order change, without assigning an ``id``."""
    fields = [
        (F.col(v) if isinstance(v, str) else v).alias(name)
        for name, v in payload.items()
    ]
    return changes.select(
        "request_id",
        F.col("order_id").alias("aggregate_id"),
        F.lit("Order").alias("aggregate_type"),
        F.lit(event_type).alias("event_type"),
        F.to_json(F.struct(*fields), _PAYLOAD_JSON_OPTIONS).alias("payload"),
        F.lit(False).alias("processed"),
        F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(0).alias("retry_count"),
        F.col(timestamp_col).alias("created_at"),
    )


def is_pending() -> Column:
    """Return whether an outbox row is waiting to be sent. A null ``processed`` is not pending."""
    return F.col("processed").eqNullSafe(False)


def topic_name() -> Column:
    """Derive the topic name from an outbox row's aggregate type."""
    return F.concat(F.lower("aggregate_type"), F.lit(".events"))


def decode_outbox_messages(
    outbox: DataFrame, fields: Sequence[js.Field] = ()
) -> DataFrame:
    """Convert outbox rows to keyed messages, decoding ``eventType`` and any extra ``fields``.

    The message value is the payload plus the row's ``eventType``, unless the payload already has
    one. The field is spliced into the raw JSON string so all other fields are preserved exactly.
    """
    payload_has_type = F.col("json")[EVENT_TYPE.name].isNotNull()
    type_json_sql = f"to_json(struct(event_type AS {EVENT_TYPE.name}))"
    payload_tail_sql = "substr(payload, instr(payload, '{') + 1)"
    spliced = F.expr(
        f"trim(TRAILING '}}' FROM {type_json_sql}) || ',' || {payload_tail_sql}"
    )
    value = F.when(payload_has_type, F.col("payload")).when(F.size("json") > 0, spliced)
    event_type = F.when(payload_has_type, F.col(EVENT_TYPE.name)).otherwise(
        F.col("event_type")
    )
    return js.decode(outbox, "payload", (EVENT_TYPE, *fields)).withColumns(
        {
            "message_id": F.col("id"),
            "topic": topic_name(),
            "key": F.col("aggregate_id"),
            "value": value.otherwise(F.expr(type_json_sql)),
            EVENT_TYPE.name: event_type,
        }
    )


def to_messages(outbox: DataFrame) -> DataFrame:
    """Convert outbox rows to the messages that a relay publishes."""
    return decode_outbox_messages(outbox).select("message_id", "topic", "key", "value")


def build_send_attempts(
    outbox: DataFrame, is_success: Column, *extra_cols: str
) -> DataFrame:
    """Build each row's message, with its outbox ``id`` and a ``sent`` flag from ``is_success``."""
    sent = F.coalesce(is_success, F.lit(False)).alias("sent")
    return decode_outbox_messages(outbox).select(
        "id", "message_id", "topic", "key", "value", sent, *extra_cols
    )


def reset_order_events(outbox: DataFrame) -> DataFrame:
    """Reset all order create and delete events to pending."""
    should_replay = F.col("event_type").isin(ORDER_CREATED, ORDER_DELETED)
    return outbox.withColumn(
        "processed", F.when(should_replay, False).otherwise(F.col("processed"))
    )


def mark_sent(outbox: DataFrame, is_sent: Column, at: datetime) -> DataFrame:
    """Mark the rows matching ``is_sent`` as processed at the given time."""
    return outbox.withColumns(
        {
            "processed": F.when(is_sent, True).otherwise(F.col("processed")),
            "processed_at": F.when(is_sent, timestamp_literal(at)).otherwise(
                F.col("processed_at")
            ),
        }
    )


def apply_send_results(
    outbox: DataFrame, results: DataFrame, at: datetime
) -> DataFrame:
    """Apply send results ``(id, sent)`` to pending rows and add an ``outcome`` column.

    A row is marked processed if any attempt succeeded. If all failed, its retry count rises by one.
    """
    joined = outbox.join(
        results.groupBy("id").agg(F.bool_or("sent").alias("sent")), "id", "left"
    )
    outcome = (
        F.when(is_pending() & F.col("sent"), "sent")
        .when(is_pending() & ~F.col("sent"), "failed")
        .otherwise("untouched")
    )
    retries = F.col("retry_count").cast("bigint")
    incremented = F.when(
        F.col("outcome") == "failed", F.coalesce(retries, F.lit(0)) + 1
    )
    with_outcome = joined.withColumn("outcome", outcome).drop("sent")
    with_retries = with_outcome.withColumn(
        "retry_count", incremented.otherwise(retries)
    )
    return mark_sent(with_retries, F.col("outcome") == "sent", at)


def pending_events(outbox: DataFrame, limit: int | None) -> DataFrame:
    """Rank pending rows oldest first, up to ``limit`` if set. Null timestamps sort first."""
    pending = outbox.filter(is_pending())
    oldest_first = [F.asc_nulls_first("created_at"), "id"]
    if limit is None:
        return with_position(pending, oldest_first)
    return top_n(pending, limit, oldest_first)


def stuck_events(outbox: DataFrame, retry_threshold: int, limit: int) -> DataFrame:
    """Return up to ``limit`` pending rows above ``retry_threshold``, ranked by most retries."""
    stuck = outbox.filter(is_pending() & (F.col("retry_count") > retry_threshold))
    return top_n(stuck, limit, [F.desc("retry_count"), "id"])


def delivery_states(
    outbox: DataFrame, attempts: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return each row's processing state, attempt and message counts, and ``stuck`` flag."""
    published = messages.filter(F.col("topic").endswith(".events"))
    combined = union_by_name(
        attempts.selectExpr("id", "sent"),
        published.selectExpr("message_id AS id", "topic"),
    )
    counts = combined.groupBy("id").agg(
        F.count("sent").alias("attempts"), F.count("topic").alias("message_count")
    )
    states = outbox.select("id", "processed", "processed_at", "retry_count")
    is_stuck = (is_pending() & (F.col("retry_count") > MAX_RETRIES)).eqNullSafe(True)
    with_counts = states.join(counts, "id", "left").fillna(
        0, ["attempts", "message_count"]
    )
    return with_counts.withColumn("stuck", is_stuck)


def backlog(outbox: DataFrame) -> DataFrame:
    """Count pending, processed and null-flag rows by event type, plus the overall pending total."""
    counts_by_type = outbox.groupBy("event_type").agg(
        F.count_if(is_pending()).alias("pending_count"),
        F.count_if("processed").alias("processed_count"),
        F.count_if(F.col("processed").isNull()).alias("unflagged_count"),
    )
    return counts_by_type.withColumn(
        "all_pending", outbox.agg(F.count_if(is_pending())).scalar()
    )


def unsent_deletes(outbox: DataFrame) -> DataFrame:
    """Count pending delete events per order ``id``."""
    pending_deletes = outbox.filter(
        is_pending() & (F.col("event_type") == ORDER_DELETED)
    )
    by_order = pending_deletes.groupBy(F.col("aggregate_id").alias("id"))
    return by_order.agg(F.count("*").alias("unsent_deletes"))


def purge_sent(
    outbox: DataFrame, as_of: datetime, days: int, limit: int | None = None
) -> DataFrame:
    """Drop rows sent more than ``days`` ago, or only the oldest ``limit`` of them if set."""
    is_expired = F.col("processed") & (
        F.col("processed_at") < timestamp_literal(as_of - timedelta(days=days))
    )
    if limit is None:
        return outbox.filter(~is_expired.eqNullSafe(True))
    order_by = ["processed_at", "id"]
    ranked = with_position(outbox.filter(is_expired).select(*order_by), order_by)
    to_purge = ranked.filter(F.col("position") <= limit)
    return outbox.join(to_purge.select("id"), "id", "left_anti")

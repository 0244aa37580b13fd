"""Run the shop's write side in batches: ingest orders, apply deletes and publish their events."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import json_fields as js
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.outbox import EVENT_TYPE, ORDER_CREATED, ORDER_DELETED
from orderlake.plans.deletes import order_soft_delete
from orderlake.plans.intake import order_intake
from orderlake.plans.outbox import relay_cycle
from orderlake.schemas import (
    DELETE_OUTCOMES,
    INTAKE_OUTCOMES,
    ORDERS,
    OUTBOX,
    TOPIC_MESSAGES,
)
from orderlake.sources.store import Folders, Store, open_source, open_target


def process_requests(
    spark: SparkSession,
    source: Folders,
    target: str,
    *,
    until: datetime | None = None,
    as_of: datetime | None = None,
    kafka: str | None = None,
) -> DataFrame:
    """Process new order and delete requests, then publish all pending events.

    The target holds the changes from earlier batches and is overlaid on the source. Requests at or
    after ``until`` are deferred to a later batch. An interrupted batch resumes at the unfinished
    step. Returns the send attempts.
    """
    overlay_paths = open_target(spark, target).in_front_of(source)
    unfinished_jobs = Store(spark, overlay_paths).unfinished_jobs()
    if "relay_cycle" not in unfinished_jobs:
        if "order_soft_delete" not in unfinished_jobs:
            order_intake(spark, overlay_paths, target, until=until)
        order_soft_delete(spark, overlay_paths, target, until=until)
    return relay_cycle(spark, overlay_paths, target, as_of=as_of, kafka=kafka)


def process_request_backlog(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    cutoffs: Sequence[datetime] = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Process a request backlog in batches: one up to each cutoff and one for the remainder.

    Returns every message on the target's topics, along with the batch that sent it, the request or
    source outbox row it originated from, and the final state of its order.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=source_store)
    for until in (*sorted(cutoffs), None):
        process_requests(
            spark, source, target_store.root.path, until=until, as_of=as_of
        )

    messages_df = js.decode(
        target_store.table(TOPIC_MESSAGES).read_with_loads(), "value", [EVENT_TYPE]
    )
    sent_df = messages_df.selectExpr(
        "try_cast(substring_index(load_id, 'cycle-', -1) AS int) + 1 AS round_no",
        "message_id AS outbox_id",
        "topic",
        "key AS message_key",
        "eventType AS event_type",
    )
    source_outbox_df = source_store.read(OUTBOX).selectExpr(
        "id AS outbox_id", "string(id) AS given_id"
    )
    order_columns = ("user_id", "total_amount", "deleted_at")
    orders_df = target_store.read(ORDERS).selectExpr(
        "id AS message_key", *order_columns
    )
    enriched_df = lookup_join(
        lookup_join(sent_df, source_outbox_df, "outbox_id"), orders_df, "message_key"
    )
    return lookup_join(
        enriched_df,
        _read_accepted_requests(target_store),
        ["message_key", "event_type"],
    ).selectExpr(
        "IF(given_id IS NULL, 'request', 'outbox') AS origin",
        "coalesce(given_id, request_id) AS source_id",
        *sent_df.columns,
        *order_columns,
    )


def _read_accepted_requests(store: Store) -> DataFrame:
    """Read the requests that produced an event, with that event's message key and type."""
    accepted_dfs = [
        store.read(spec)
        .filter(F.col("outcome").isin("accepted", "deleted"))
        .selectExpr(
            "request_id", "order_id AS message_key", f"'{event_type}' AS event_type"
        )
        for spec, event_type in (
            (INTAKE_OUTCOMES, ORDER_CREATED),
            (DELETE_OUTCOMES, ORDER_DELETED),
        )
    ]
    return union_by_name(*accepted_dfs)

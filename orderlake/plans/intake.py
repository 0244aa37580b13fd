"""Order request ingestion."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import intake
from orderlake.operators.joins import semi_join, prefilter_by_pushdown, unseen
from orderlake.operators.requests import CREATE_ORDER, validate_orders
from orderlake.plans.shop import IdAllocator, read_requests
from orderlake.schemas import (
    DEAD_LETTERS,
    INTAKE_OUTCOMES,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    OUTBOX,
    PRODUCTS,
    USERS,
)
from orderlake.session import cached, checkpoint_to_parquet, run_concurrently
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import load_name


def process_new_order_requests(
    requests: DataFrame,
    source: Store,
    target: Store,
    load_id: str,
    *,
    micro_batch: bool = False,
) -> DataFrame:
    """Evaluate order requests not processed by another load and return the persisted decisions.

    Orders, line items, events and dead letters all derive from the persisted decisions, so they
    stay consistent even if an executor is lost or the users table changes during the writes. With
    ``micro_batch``, users and products are prefiltered to those the batch references.
    """
    outcomes = target.table(INTAKE_OUTCOMES)
    new_requests = unseen(
        requests, outcomes.read_without(load_id, on_days_of=requests), "request_id"
    )
    users = source.read(USERS)
    products = source.read(PRODUCTS)
    with cached(validate_orders(new_requests)) as validated:
        if micro_batch:
            user_ids = intake.referenced_user_ids(validated).select("id")
            users = semi_join(
                prefilter_by_pushdown(users, user_ids, "id"), user_ids, "id"
            )
            products = semi_join(
                products, intake.referenced_product_ids(validated), "id"
            )
        return outcomes.append(
            intake.evaluate_order_requests(validated, users, products), load_id
        )


def _preview_decisions(source: Store) -> DataFrame:
    """Evaluate valid requests, parsing each body once and discarding the raw text."""
    valid = validate_orders(read_requests(source, CREATE_ORDER)).filter(
        "reason IS NULL"
    )
    parsed = checkpoint_to_parquet(valid.withColumn("body", F.lit(None).cast("string")))
    return intake.evaluate_order_requests(
        parsed, source.read(USERS), source.read(PRODUCTS)
    )


def build_order_write_actions(
    target: Store, item_allocator: IdAllocator, decisions: DataFrame, load_id: str
) -> list[Callable[[], object]]:
    """Return callables that write a load's accepted orders and their line items."""
    items = intake.build_item_rows(decisions)
    item_key = ("request_id", "line_no")
    return [
        partial(
            target.table(ORDERS).append, intake.build_order_rows(decisions), load_id
        ),
        partial(item_allocator.append, items, item_key, load_id),
    ]


def order_intake(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    until: datetime | None = None,
) -> DataFrame:
    """Convert order requests into orders, line items and outbox events, atomically per request.

    Rejected requests go to the dead-letter table. Later runs skip processed requests. Retrying an
    interrupted run overwrites its partial load; until then no other job can read the target.
    Requests at or after ``until`` are deferred. Returns the outcome of every request recorded in
    the target.
    """
    inputs = open_source(spark, source, "order_intake")
    outputs = open_target(spark, target)
    requests = read_requests(inputs, CREATE_ORDER, until)
    item_allocator, outbox_allocator = (
        IdAllocator(inputs, outputs, spec) for spec in (ORDER_ITEMS, OUTBOX)
    )
    load_id = load_name("intake", outputs.completed_runs("order_intake"))
    with outputs.changing("order_intake"):
        decisions = process_new_order_requests(requests, inputs, outputs, load_id)
        events = intake.created_events(decisions)
        run_concurrently(
            spark,
            *build_order_write_actions(outputs, item_allocator, decisions, load_id),
            partial(outbox_allocator.append, events, ["request_id"], load_id),
            partial(
                outputs.table(DEAD_LETTERS).append,
                intake.build_order_dead_letters(decisions),
                load_id,
            ),
        )
    return outputs.read(INTAKE_OUTCOMES).drop("received_at", "lines", "body", "reason")


def validate_requests(spark: SparkSession, source: Folders) -> DataFrame:
    """Validate each order request body against the request schema and report any failure reason."""
    validated = validate_orders(read_requests(open_source(spark, source), CREATE_ORDER))
    return validated.selectExpr("request_id", "reason IS NULL AS is_valid", "reason")


def intake_items(spark: SparkSession, source: Folders) -> DataFrame:
    """Preview the line items that ``order_intake`` would write."""
    return intake.build_item_rows(_preview_decisions(open_source(spark, source))).drop(
        "order_id"
    )


def intake_events(spark: SparkSession, source: Folders) -> DataFrame:
    """Preview the events that ``order_intake`` would enqueue, with their parsed payload fields."""
    payload_schema = f"userId string, totalAmount {MONEY}, itemsCount bigint, status string, createdAt string"
    events = intake.created_events(_preview_decisions(open_source(spark, source)))
    return events.withColumn("said", F.from_json("payload", payload_schema)).selectExpr(
        "request_id",
        "aggregate_id",
        "aggregate_type",
        "event_type",
        "payload",
        "processed",
        "retry_count",
        "said.userId AS user_id",
        "said.totalAmount AS total_amount",
        "said.itemsCount AS items_count",
        "said.status AS status",
        "said.createdAt AS created_text",
    )

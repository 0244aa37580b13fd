"""End-to-end streaming pipeline from order create and delete requests to up-to-date rollups."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import deletes, intake, outbox
from orderlake.operators.events import parse_outbox
from orderlake.operators.joins import (
    semi_join,
    prefilter_by_pushdown,
    union_by_name,
    unseen,
)
from orderlake.operators.requests import CREATE_ORDER, DELETE_ORDER, calls_to
from orderlake.plans import warehouse
from orderlake.plans.intake import process_new_order_requests, build_order_write_actions
from orderlake.plans.shop import IdAllocator, ShopTables, read_shop_tables
from orderlake.schemas import (
    API_REQUESTS,
    DAILY_SALES,
    DEAD_LETTERS,
    DELETE_OUTCOMES,
    INTAKE_OUTCOMES,
    ORDER_ITEMS,
    ORDERS,
    OUTBOX,
    TableSpec,
)
from orderlake.session import run_concurrently
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.streaming.live_rollups import ingest_events
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def _read_combined_shop_tables(source: Store, target: Store) -> ShopTables:
    """Read the source tables, unioned with the orders and order items written by the stream."""
    users, orders, items, _ = read_shop_tables(source)
    orders = union_by_name(orders, target.table(ORDERS).read(missing_ok=True))
    return ShopTables(
        users,
        orders,
        union_by_name(items, target.table(ORDER_ITEMS).read(missing_ok=True)),
    )


def current_orders(spark: SparkSession, source: Folders, target: str) -> DataFrame:
    """Return the source and streamed orders with the request stream's soft deletes applied."""
    source_store = open_source(spark, source)
    target_store = open_source(spark, target)
    delete_outcomes = target_store.table(DELETE_OUTCOMES).read(missing_ok=True)
    return deletes.mark_deleted(
        _read_combined_shop_tables(source_store, target_store).orders, delete_outcomes
    )


def _process_new_delete_requests(
    calls: DataFrame, orders: DataFrame, target: Store, load_id: str
) -> DataFrame:
    """Process delete requests not handled by another load and return the persisted outcomes."""
    outcomes = target.table(DELETE_OUTCOMES)
    order_keys = calls.selectExpr("param AS id", "param AS order_id")
    prior_outcomes, requested_orders = (
        semi_join(
            prefilter_by_pushdown(df, order_keys.select(key), key), order_keys, key
        )
        for df, key in ((outcomes.read_without(load_id), "order_id"), (orders, "id"))
    )
    order_state = deletes.mark_deleted(requested_orders, prior_outcomes)
    new_requests = unseen(
        calls, outcomes.read_without(load_id, on_days_of=calls), "request_id"
    )
    return outcomes.append(deletes.decide_deletes(new_requests, order_state), load_id)


def _apply_requests(
    requests: DataFrame,
    source: Store,
    target: Store,
    id_allocators: dict[TableSpec, IdAllocator],
    load_id: str,
    now: datetime,
) -> DataFrame:
    """Write the results of a micro-batch's new requests as one load and return its outbox rows."""
    existing_orders = union_by_name(
        source.read(ORDERS), target.table(ORDERS).read_without(load_id)
    )
    create_requests = calls_to(requests, CREATE_ORDER)
    create_outcomes = process_new_order_requests(
        create_requests, source, target, load_id, micro_batch=True
    )
    orders = union_by_name(existing_orders, intake.build_order_rows(create_outcomes))
    delete_outcomes, *_ = run_concurrently(
        target.spark,
        partial(
            _process_new_delete_requests,
            calls_to(requests, DELETE_ORDER),
            orders,
            target,
            load_id,
        ),
        *build_order_write_actions(
            target, id_allocators[ORDER_ITEMS], create_outcomes, load_id
        ),
    )
    # This micro-batch also ingests these events, so mark them as sent to make the relay skip them.
    events = union_by_name(
        intake.created_events(create_outcomes), deletes.deleted_events(delete_outcomes)
    )
    events = outbox.mark_sent(events, F.lit(True), now)
    rejected = union_by_name(
        intake.build_order_dead_letters(create_outcomes),
        deletes.refused_deletes(delete_outcomes),
    )
    outbox_rows, _ = run_concurrently(
        target.spark,
        partial(id_allocators[OUTBOX].append, events, ["request_id"], load_id),
        partial(target.table(DEAD_LETTERS).append, rejected, f"{load_id}-calls"),
    )
    return outbox_rows


def stream_requests_to_rollups(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Stream create and delete requests through intake, outbox, enrichment, log and rollups.

    Each request is processed once, even if duplicates arrive in different micro-batches. Soft
    deletes are appended to the delete outcomes table because rewriting the orders in every batch
    is too expensive; ``current_orders`` applies them on read. Returns the daily rollup.
    """
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=source_store)
    warehouse.bootstrap_target(source_store, target_store)
    id_allocators = {
        spec: IdAllocator(source_store, target_store, spec)
        for spec in (ORDER_ITEMS, OUTBOX)
    }

    def process_batch(requests: DataFrame, load_id: str) -> None:
        now = pace.now(as_of)
        outbox_rows = _apply_requests(
            requests, source_store, target_store, id_allocators, load_id, now
        )
        ingest_events(
            parse_outbox(outbox_rows),
            _read_combined_shop_tables(source_store, target_store),
            target_store,
            load_id,
            now,
        )

    requests = source_store.table(API_REQUESTS).read_stream(pace.batch_size)
    write_requests = requests.filter(F.col("route").isin(CREATE_ORDER, DELETE_ORDER))
    appended_tables = (
        ORDERS,
        *id_allocators,
        INTAKE_OUTCOMES,
        DELETE_OUTCOMES,
        *warehouse.LOADED_TABLES,
    )
    run_stream(
        write_requests,
        target_store,
        "requests",
        process_batch,
        pace,
        appends=appended_tables,
    )
    return target_store.read(DAILY_SALES)

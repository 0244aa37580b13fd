"""Batch processing of order events: parsing, enrichment and dead-letter handling."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import default_to_now
from orderlake.operators import events, intake, records
from orderlake.operators.dead_letters import DEAD_LETTER_KEY, ENRICH_STAGE, to_messages
from orderlake.operators.joins import union_by_name
from orderlake.operators.requests import CREATE_ORDER, validate_orders
from orderlake.plans import warehouse
from orderlake.plans.shop import (
    ShopTables,
    enriching,
    read_requests,
    read_shop_tables,
    read_topic,
)
from orderlake.schemas import DEAD_LETTERS, ORDER_LOG, ORDERS, PRODUCTS, USERS
from orderlake.session import cached, run_concurrently
from orderlake.sources.rewrites import recover_rewrite, rewrite
from orderlake.sources.store import Folders, Store, open_source, open_target


def _read_parsed_events(store: Store) -> DataFrame:
    return events.parse_events(read_topic(store, events.EVENT_TOPIC))


def parse_events(spark: SparkSession, source: Folders) -> DataFrame:
    """Parse the order event topic into typed create and delete events, and rejects with reasons."""
    return _read_parsed_events(open_source(spark, source)).drop("raw")


def enrich_created(spark: SparkSession, source: Folders) -> DataFrame:
    """Enrich create events with customer emails to produce analytics records."""
    inputs = open_source(spark, source)
    return events.enrich_created(_read_parsed_events(inputs), inputs.read(USERS))


def resolve_deletes(messages: DataFrame, shop: ShopTables, target: Store) -> DataFrame:
    """Save and return tombstones for the delete events in ``messages``; dead-letter failures."""
    with enriching(events.parse_deletes(messages), shop) as (tombstones, rejected):
        saved_tombstones, _ = run_concurrently(
            target.spark,
            partial(target.save, "tombstones", tombstones),
            partial(
                target.table(DEAD_LETTERS).append_new,
                rejected,
                DEAD_LETTER_KEY,
                "enrich",
            ),
        )
    return saved_tombstones


def enrich_deleted(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Enrich delete events into full tombstones, dead-lettering deletes of unknown orders."""
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    return resolve_deletes(
        read_topic(inputs, events.EVENT_TOPIC), read_shop_tables(inputs), outputs
    )


def dead_letters(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Collect intake, event processing and load rejects in one deduplicated dead-letter table."""
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    dlq = outputs.table(DEAD_LETTERS)
    parsed_records = records.parse_records(read_topic(inputs, records.RECORD_TOPIC))
    with (
        cached(validate_orders(read_requests(inputs, CREATE_ORDER))) as validated,
        cached(
            _read_parsed_events(inputs).filter("kind <> 'created'")
        ) as non_create_events,
    ):
        decisions = intake.evaluate_order_requests(
            validated, inputs.read(USERS), inputs.read(PRODUCTS)
        )
        rejected = union_by_name(
            intake.build_order_dead_letters(decisions),
            events.refused_events(
                non_create_events, events.rebuildable_orders(inputs.read(ORDERS))
            ),
            records.refused_records(parsed_records),
        )
        dlq.append_new(rejected, DEAD_LETTER_KEY, "collected")
    return dlq.read()


def redrive_deletes(
    spark: SparkSession, source: Folders, target: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Retry the target's unmatched delete events against the source's updated tables.

    Recovered tombstones are appended idempotently to the target's log and any materialized rollups
    are refreshed. Only then are their dead letters removed. Returns the outcome of each retry.
    """
    as_of = default_to_now(as_of)
    inputs = open_source(spark, source)
    store = open_target(spark, target)
    shop = read_shop_tables(inputs)
    dlq = store.table(DEAD_LETTERS)
    log = store.table(ORDER_LOG)
    warehouse.back_rollups(inputs, store)
    recover_rewrite(dlq)
    retried = events.parse_events(
        to_messages(dlq.read().filter(F.col("stage") == ENRICH_STAGE))
    )
    with enriching(retried, shop) as (enriched, _):
        tombstones = records.as_log_rows(enriched, as_of)
        report, _ = run_concurrently(
            spark,
            partial(
                store.save, "redrive_outcomes", _redrive_outcomes(retried, tombstones)
            ),
            partial(
                log.append_new,
                tombstones,
                ("order_id", "version", "message_id"),
                "redrive",
            ),
        )
        warehouse.refresh_materialized_rollups(store, tombstones)
    recovered_keys = report.filter("outcome = 'recovered'").select(
        F.lit(ENRICH_STAGE).alias("stage"),
        F.col("message_id").cast("string").alias("source_id"),
    )
    rewrite(dlq, lambda df: df.join(recovered_keys, list(DEAD_LETTER_KEY), "left_anti"))
    return report


def _redrive_outcomes(retried: DataFrame, tombstones: DataFrame) -> DataFrame:
    enriched_cols = (
        "user_id",
        "user_email",
        "order_date",
        "total_amount",
        "items_count",
    )
    return (
        retried.select("message_id", "order_id", "version")
        .join(tombstones.select("message_id", *enriched_cols), "message_id", "left")
        .withColumn(
            "outcome",
            F.when(F.isnull("order_date"), "still_dead").otherwise("recovered"),
        )
        .select("message_id", "order_id", "version", "outcome", *enriched_cols)
    )

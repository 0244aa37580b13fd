"""Outbox monitoring, relay and cleanup jobs."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.defaults import GRACE_DAYS
from orderlake.functions.times import timestamp_literal, default_to_now
from orderlake.operators import outbox
from orderlake.operators.joins import semi_join, union_by_name
from orderlake.schemas import OUTBOX, SEND_ATTEMPTS, SEND_RECEIPTS, TOPIC_MESSAGES
from orderlake.session import cached, checkpoint_to_parquet, run_concurrently
from orderlake.sources.rewrites import (
    rewrite_from,
    recover_rewrite,
    overwrite_atomically,
)
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import Table, load_name
from orderlake.sources.topics import get_broker


def _cast_retry_count(table: Table) -> Column:
    """Cast ``retry_count`` to its stored type for an export (possibly int), otherwise to bigint."""
    is_export = not (table.takes_loads() or table.behind)
    dtype = (
        dict(table.read_as_stored().dtypes)["retry_count"] if is_export else "bigint"
    )
    return F.col("retry_count").cast(dtype)


def outbox_backlog(spark: SparkSession, source: Folders) -> DataFrame:
    """Count pending and processed outbox rows by event type and overall."""
    return outbox.backlog(open_source(spark, source).read(OUTBOX))


def pending_events(
    spark: SparkSession, source: Folders, *, limit: int | None = 100
) -> DataFrame:
    """Return the relay's next batch: the oldest ``limit`` pending rows, or all of them if None."""
    batch = outbox.pending_events(open_source(spark, source).read(OUTBOX), limit)
    return batch.drop("processed", "processed_at", "retry_count")


def stuck_events(
    spark: SparkSession,
    source: Folders,
    *,
    retries_above: int = outbox.MAX_RETRIES,
    limit: int = 10,
) -> DataFrame:
    """List the pending outbox rows with the highest retry counts."""
    table = open_source(spark, source).table(OUTBOX)
    stuck = outbox.stuck_events(table.read(), retries_above, limit)
    return stuck.select(
        "id", "event_type", _cast_retry_count(table), "created_at", "position"
    )


def record_send_results(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    results: DataFrame | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the outbox, marking sent rows as processed and incrementing retries for failed ones.

    ``results`` has one row ``(id, sent)`` per attempt and defaults to the relay's receipts in the
    source. Returns the outcome and the new state of every outbox row.
    """
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=source_store)
    if results is None:
        results = source_store.read(SEND_RECEIPTS).selectExpr(
            "id", "sent_at IS NOT NULL AS sent"
        )
    updated_outbox = outbox.apply_send_results(
        source_store.read(OUTBOX), checkpoint_to_parquet(results), as_of
    )
    outcomes = updated_outbox.select(
        "id", "outcome", "processed", "processed_at", "retry_count"
    )
    report, _ = run_concurrently(
        spark,
        partial(target_store.save, "send_outcomes", outcomes),
        partial(target_store.table(OUTBOX).replace, updated_outbox),
    )
    return report


def relay_cycle(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    kafka: str | None = None,
    max_bytes: int | None = None,
    deliverable: Column | None = None,
) -> DataFrame:
    """Try to send each pending row once; mark successes processed and count a retry for failures.

    The outbox is written to the target, and later cycles resume from it. A send fails if the broker
    would reject the message, if the message exceeds ``max_bytes``, or if the row and its message do
    not satisfy the ``deliverable`` predicate. A failure does not block other rows. An interrupted
    cycle is completed by the next call and counted once. Returns the cycle's send attempts.
    """
    as_of, target_store = default_to_now(as_of), open_target(spark, target)
    layered_store = open_source(spark, target_store.in_front_of(source), "relay_cycle")
    load_id = load_name("cycle", target_store.completed_runs("relay_cycle"))
    outbox_table = target_store.table(OUTBOX)
    attempts_table = target_store.table(SEND_ATTEMPTS)
    broker = get_broker(target_store, kafka)
    can_send = broker.accepts(max_bytes) & (
        True if deliverable is None else deliverable
    )

    def send_and_record() -> None:
        outbox_df = layered_store.read(OUTBOX)
        pending = outbox_df.filter(outbox.is_pending())
        stream_results = semi_join(
            _read_stream_send_results(layered_store), pending, "id"
        )
        with cached(
            outbox.build_send_attempts(
                pending.join(stream_results, "id", "left_anti"), can_send
            )
        ) as attempts:
            broker.send(attempts.filter("sent"), load_id)
            stored_attempts = attempts_table.append(
                attempts.withColumn("tried_at", timestamp_literal(as_of)), load_id
            )
        overwrite_atomically(
            outbox_table,
            outbox.apply_send_results(
                outbox_df, union_by_name(stored_attempts, stream_results), as_of
            ),
            load_id,
        )

    with target_store.changing("relay_cycle"):
        recover_rewrite(outbox_table)
        # The outbox is rewritten last, under the cycle's load id, which acts as the commit marker.
        if not outbox_table.has_load(load_id):
            send_and_record()
    return attempts_table.read_loads(load_id)


def _read_stream_send_results(store: Store) -> DataFrame:
    receipts = store.table(SEND_RECEIPTS).read(missing_ok=True)
    return receipts.filter("sent_at IS NOT NULL").selectExpr("id", "true AS sent")


def relay_report(spark: SparkSession, source: Folders) -> DataFrame:
    """Report each outbox row's delivery state, relay attempts and topic messages."""
    store = open_source(spark, source)
    return outbox.delivery_states(
        *map(store.read, (OUTBOX, SEND_ATTEMPTS, TOPIC_MESSAGES))
    )


def purge_outbox(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    grace_days: int = GRACE_DAYS,
    limit: int | None = None,
) -> DataFrame:
    """Remove the rows sent more than ``grace_days`` ago, or the oldest ``limit`` of them.

    The target may be the source. Returns the remaining outbox.
    """
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    target_table = open_target(spark, target).table(OUTBOX)
    recover_rewrite(target_table)
    source_table = source_store.table(OUTBOX)
    retry_count = _cast_retry_count(source_table)
    rewrite_from(
        target_table,
        source_table,
        lambda df: outbox.purge_sent(df, as_of, grace_days, limit),
    )
    return target_table.read().withColumn("retry_count", retry_count)

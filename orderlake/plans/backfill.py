"""Backfill the order log from the outbox event history."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum
from orderlake.functions.times import to_utc, default_to_now
from orderlake.operators import outbox
from orderlake.operators.events import EVENT_TOPIC, parse_outbox
from orderlake.operators.joins import union_by_name
from orderlake.operators.log_health import row_count_aggregates
from orderlake.operators.records import as_log_rows
from orderlake.operators.rollups import BY_STATUS, DAILY
from orderlake.plans import warehouse
from orderlake.plans.shop import enriching, read_outbox, read_shop_tables
from orderlake.schemas import DAILY_SALES, DEAD_LETTERS, ORDER_LOG, ORDERS, OUTBOX
from orderlake.session import run_concurrently
from orderlake.sources.rewrites import rewrite_from, recover_rewrite
from orderlake.sources.store import Folders, Store, open_source, open_target
from orderlake.sources.table import load_name
from orderlake.sources.topics import get_broker

logger = logging.getLogger(__name__)


def _parse_order_events(df: DataFrame) -> DataFrame:
    return parse_outbox(df.filter(outbox.topic_name() == EVENT_TOPIC))


def outbox_to_daily_sales(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute daily sales from the full event history in one run, excluding deleted orders.

    Every outbox row, published or not, is parsed and enriched into a new order log. Failed events
    go to the dead-letter table. Any other materialized rollups in the target are also rebuilt.
    Returns the daily rollup.
    """
    as_of = default_to_now(as_of)
    inputs = open_source(spark, source)
    outputs = open_target(spark, target, apart_from=inputs)
    shop = read_shop_tables(inputs)
    log = outputs.table(ORDER_LOG).sized_for(inputs.read(OUTBOX))
    with outputs.changing("outbox_to_daily_sales"):
        with enriching(_parse_order_events(read_outbox(inputs)), shop) as (
            records,
            rejected,
        ):
            run_concurrently(
                spark,
                partial(log.replace, as_log_rows(records, as_of)),
                partial(outputs.table(DEAD_LETTERS).append, rejected, "event-history"),
            )
        warehouse.rebuild_materialized_rollups(outputs, DAILY)
    return outputs.read(DAILY_SALES)


def replay_backfill(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    kafka: str | None = None,
) -> DataFrame:
    """Backfill the order log by replaying all order events, then reconcile it with the source.

    Replayed rows are written as one load whose ID comes from ``as_of`` or, if omitted, the run
    number, so a retry completes an interrupted run without appending duplicates. Pending events of
    other aggregates are published to their topics. Returns counts for the replayed events, the log
    and the rebuilt rollups.
    """
    inputs = open_source(spark, source, "replay_backfill")
    outputs = open_target(spark, target)
    run_id = (
        f"{to_utc(as_of):%Y%m%d%H%M%S}"
        if as_of
        else outputs.completed_runs("replay_backfill")
    )
    load_id, as_of = load_name("replay", int(run_id)), default_to_now(as_of)
    recover_rewrite(outputs.table(OUTBOX))
    shop = read_shop_tables(inputs)
    log = outputs.table(ORDER_LOG).sized_for(inputs.read(OUTBOX))
    pending = outbox.reset_order_events(read_outbox(inputs)).filter(outbox.is_pending())
    non_order_messages = outbox.to_messages(
        pending.filter(outbox.topic_name() != EVENT_TOPIC)
    )

    def mark_replayed(df: DataFrame) -> DataFrame:
        return outbox.mark_sent(
            outbox.reset_order_events(df), outbox.is_pending(), as_of
        )

    with outputs.changing("replay_backfill"):
        with enriching(_parse_order_events(pending), shop) as (records, rejected):
            run_concurrently(
                spark,
                partial(warehouse.import_log, inputs, outputs),
                partial(log.append, as_log_rows(records, as_of), load_id),
                partial(outputs.table(DEAD_LETTERS).append, rejected, load_id),
                partial(get_broker(outputs, kafka).send, non_order_messages, load_id),
            )
        warehouse.rebuild(outputs, warehouse.read_active(outputs))
        report = outputs.save(
            "replay_report", _replay_counts(inputs, outputs, pending, load_id)
        )
        rewrite_from(outputs.table(OUTBOX), inputs.table(OUTBOX), mark_replayed)

    counts = dict(report.collect())
    if counts["source_orders"] != counts["log_orders"]:
        logger.warning(
            "the source has %(source_orders)d orders but the log %(log_orders)d", counts
        )
    return report


def _replay_counts(
    inputs: Store, outputs: Store, pending: DataFrame, load_id: str
) -> DataFrame:
    rollups = warehouse.read_stored_rollups(outputs)
    dfs_by_metric = {
        "pending": pending,
        "appended": outputs.table(ORDER_LOG).read_loads(load_id),
        "rejected": outputs.table(DEAD_LETTERS).read_loads(load_id),
        "source_orders": inputs.read(ORDERS),
    } | {f"{rollup.name}_rows": df for rollup, df in rollups.items()}
    counts = [
        *(df.agg(F.count("*").alias(metric)) for metric, df in dfs_by_metric.items()),
        outputs.read(ORDER_LOG).agg(
            F.count("*").alias("log_rows"),
            *row_count_aggregates(),
            F.count_distinct("order_id").alias("log_orders"),
        ),
        rollups[BY_STATUS].agg(count_sum("order_count").alias("active_orders")),
    ]
    return union_by_name(*(df.unpivot([], None, "metric", "n") for df in counts))

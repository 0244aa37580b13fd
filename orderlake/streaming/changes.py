"""Feeds for downstream consumers: deduplicated events, and signed deltas of the active orders.

Both must retain every key indefinitely, since a duplicate or a delete may arrive months later.
Instead of a state store, they use a Parquet table partitioned by a date that is part of the key: a
batch reads only the affected dates, and duplicates of a hot key are reduced before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import changes
from orderlake.operators.joins import semi_join
from orderlake.operators.versions import PRECEDENCE_COLUMNS
from orderlake.schemas import FACT_COLUMNS, ORDER_KEY, ORDER_LOG, TableSpec
from orderlake.session import cached, run_concurrently
from orderlake.sources.store import Folders, open_source, open_target
from orderlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def _log_columns(*names: str) -> dict[str, str]:
    return {name: ORDER_LOG.columns[name] for name in names}


UNIQUE_EVENTS = TableSpec(
    "unique_events",
    FACT_COLUMNS | {"event_date": "date"},
    time_column="event_date",
    sort_by=("event_date", "version"),
    appendable=True,
    followed=True,
)

LATEST_ORDER_STATE = TableSpec(
    "latest_so_far",
    _log_columns(*ORDER_KEY, *PRECEDENCE_COLUMNS, "status", "total_amount"),
    time_column="order_date",
    sort_by=ORDER_KEY,
    appendable=True,
)

ORDER_CHANGES = TableSpec(
    "order_changes",
    _log_columns(*ORDER_KEY, "version", "status", "total_amount") | {"sign": "int"},
    appendable=True,
    followed=True,
)


def stream_dedupe(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate the log's events, regardless of how often or how late they are redelivered."""
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    events_table = outputs.table(UNIQUE_EVENTS)

    def deduplicate_batch(batch_df: DataFrame, load_id: str) -> None:
        dated_df = changes.with_event_date(batch_df)
        existing_df = events_table.read_without(load_id, on_days_of=dated_df)
        events_table.append(changes.deduplicate_events(dated_df, existing_df), load_id)

    stream_df = (
        inputs.table(ORDER_LOG).read_stream(pace.batch_size).select(*FACT_COLUMNS)
    )
    run_stream(
        stream_df, outputs, "dedupe", deduplicate_batch, pace, appends=[UNIQUE_EVENTS]
    )
    return events_table.read(missing_ok=True).select(*FACT_COLUMNS)


def stream_deltas(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Emit +1 when a row becomes an order's active version and -1 when it is no longer active.

    Consumers can sum the signed rows without tracking versions. Returns the net change per day
    and status.
    """
    inputs = open_source(spark, source)
    outputs = open_target(spark, target)
    state_table = outputs.table(LATEST_ORDER_STATE)
    changes_table = outputs.table(ORDER_CHANGES)

    def emit_deltas(batch_df: DataFrame, load_id: str) -> None:
        state_df = semi_join(
            state_table.read_without(load_id, on_days_of=batch_df), batch_df, ORDER_KEY
        )
        with cached(changes.compute_transitions(state_df, batch_df)) as transitions:
            run_concurrently(
                spark,
                partial(
                    changes_table.append, changes.to_signed_deltas(transitions), load_id
                ),
                partial(
                    state_table.append,
                    transitions.select(*ORDER_KEY, "after.*"),
                    load_id,
                ),
            )

    stream_df = (
        inputs.table(ORDER_LOG)
        .read_stream(pace.batch_size)
        .select(*LATEST_ORDER_STATE.columns)
    )
    run_stream(
        stream_df,
        outputs,
        "deltas",
        emit_deltas,
        pace,
        appends=[LATEST_ORDER_STATE, ORDER_CHANGES],
    )
    return changes.aggregate_net_changes(changes_table.read(missing_ok=True))

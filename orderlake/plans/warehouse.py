"""Steps that keep a store's order log and its four rollups consistent."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from orderlake.functions.times import DayRange, merge_ranges
from orderlake.operators.records import loaded_rows, refused_records
from orderlake.operators.rollups import BY_USER, ROLLUPS, Rollup
from orderlake.operators.versions import active_orders
from orderlake.schemas import DEAD_LETTERS, ORDER_LOG
from orderlake.session import cached, run_concurrently
from orderlake.sources.periods import Grain
from orderlake.sources.rewrites import recover_rewrite
from orderlake.sources.store import Store
from orderlake.sources.table import DayRanges

HISTORY_LOAD_ID = "history"
# A log partition that contains only this load has exactly one row per order key.
COMPACTED_LOAD_ID = "compacted"
# The user rollup is nearly as large as the log. Above this many orders it is partitioned by day, so
# a late order rewrites a day instead of a month. Below it, the extra files would cost more.
MONTHLY_USER_ORDERS = 500_000
# The tables that ``load`` appends to.
LOADED_TABLES = (ORDER_LOG, DEAD_LETTERS)


def read_active(store: Store, day_ranges: DayRanges = None) -> DataFrame:
    """Read the active orders from a store's log. Compacted partitions need no shuffle."""
    log = store.table(ORDER_LOG)
    if not any(
        period.has_load(COMPACTED_LOAD_ID)
        for period in log.periods(day_ranges).values()
    ):
        return active_orders(log.read(day_ranges))
    compacted_df, uncompacted_df = log.read_apart(COMPACTED_LOAD_ID, day_ranges)
    return compacted_df.filter("is_deleted = 0").unionByName(
        active_orders(uncompacted_df)
    )


def cache_rollup_input(active: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the active orders for a ``with`` block, keeping only the columns the rollups use."""
    return cached(
        active.select("order_date", "user_id", "user_email", "status", "total_amount")
    )


def read_stored_rollups(store: Store) -> dict[Rollup, DataFrame]:
    """Read the store's four rollups. A rollup that was never written is returned empty."""
    return {
        rollup: store.table(rollup.table).read(missing_ok=True) for rollup in ROLLUPS
    }


def read_rollup(
    store: Store, rollup: Rollup, day_range: DayRange, policy: str | None = None
) -> DataFrame:
    """Read a rollup for a date range, computing it from the log if it is not materialized.

    The sales rollups can be requested with a status ``policy`` other than the stored one.
    """
    uses_stored_policy = policy in (None, rollup.policy)
    if uses_stored_policy and store.table(rollup.table).exists():
        return store.read(rollup.table, [day_range])
    active = read_active(store, [day_range])
    return rollup.build(active) if uses_stored_policy else rollup.build(active, policy)


def list_materialized_rollups(store: Store) -> list[Rollup]:
    """List a store's materialized rollups. Any change to its active orders must update them all."""
    return [rollup for rollup in ROLLUPS if store.table(rollup.table).exists()]


def write_rollups(
    store: Store, active: DataFrame, rollups: Sequence[Rollup] = ROLLUPS
) -> None:
    """Overwrite the rollups from the given active orders, which should already be cached."""

    def overwrite_rollup(rollup: Rollup) -> None:
        is_large = rollup is BY_USER and active.count() > MONTHLY_USER_ORDERS
        store.table(rollup.table).replace(
            rollup.build(active), grain=Grain.DAY if is_large else None
        )

    run_concurrently(
        store.spark, *(partial(overwrite_rollup, rollup) for rollup in rollups)
    )


def rebuild(store: Store, active: DataFrame) -> None:
    """Rebuild all four rollups from the given active orders."""
    with cache_rollup_input(active) as orders_df:
        write_rollups(store, orders_df)


def rebuild_materialized_rollups(store: Store, *extra_rollups: Rollup) -> None:
    """Rebuild the materialized rollups and ``extra_rollups`` after the log is overwritten."""
    rollups = list(dict.fromkeys([*list_materialized_rollups(store), *extra_rollups]))
    if len(rollups) == 1:
        write_rollups(store, read_active(store), rollups)
    elif rollups:
        with cache_rollup_input(read_active(store)) as active:
            write_rollups(store, active, rollups)


def refresh_rollup_days(
    store: Store, days: Sequence[date], rollups: Sequence[Rollup] = ROLLUPS
) -> None:
    """Recompute the rollups for the given days from the stored log.

    Distinct counts cannot be subtracted, so each day is recomputed rather than updated
    incrementally. This also makes the refresh idempotent.
    """
    if not days:
        return
    stale_ranges = [DayRange(day, day) for day in days]
    for table in (store.table(rollup.table) for rollup in rollups):
        # A missing partition is new, or its overwrite was interrupted, so recompute all of it.
        grain, partitions = table.grain(), table.periods()
        stale_ranges += [
            grain.period_of(day) for day in days if grain.number(day) not in partitions
        ]
    stale_ranges = merge_ranges(stale_ranges)

    def overwrite_days(rollup: Rollup, active: DataFrame) -> None:
        store.table(rollup.table).replace_days(rollup.build(active), stale_ranges)

    with cache_rollup_input(read_active(store, stale_ranges)) as active:
        run_concurrently(
            store.spark,
            *(partial(overwrite_days, rollup, active) for rollup in rollups),
        )


def refresh_materialized_rollups(store: Store, appended_df: DataFrame) -> None:
    """Refresh any materialized rollups for the days affected by an append to the log."""
    if rollups := list_materialized_rollups(store):
        refresh_rollup_days(store, store.table(ORDER_LOG).days_of(appended_df), rollups)


def load(
    store: Store,
    messages_df: DataFrame,
    log_df: DataFrame,
    rejected_df: DataFrame,
    load_id: str,
) -> DataFrame:
    """Append the log rows and dead letters derived from cached messages, then refresh the rollups.

    Returns the log rows as stored.
    """
    appended_df, _ = run_concurrently(
        store.spark,
        lambda: store.table(ORDER_LOG).sized_for(messages_df).append(log_df, load_id),
        lambda: store.table(DEAD_LETTERS).append(rejected_df, load_id),
    )
    refresh_materialized_rollups(store, appended_df)
    return appended_df


def load_records(
    store: Store, parsed_df: DataFrame, load_id: str, loaded_at: datetime
) -> DataFrame:
    """Split parsed analytics records into log rows and dead letters, and ``load`` them."""
    with cached(parsed_df):
        return load(
            store,
            parsed_df,
            loaded_rows(parsed_df, loaded_at),
            refused_records(parsed_df),
            load_id,
        )


def import_log(source: Store, target: Store) -> None:
    """Copy the source's log into the target once, unless both refer to the same table."""
    source_log = source.table(ORDER_LOG)
    target_log = target.table(ORDER_LOG)

    def copy_log() -> None:
        history_df = source_log.read(missing_ok=True)
        target_log.sized_for(history_df).append(history_df, HISTORY_LOAD_ID)

    if not target_log.is_same_as(source_log):
        target.once("import-log", copy_log)


def back_rollups(source: Store, target: Store) -> None:
    """Backfill the target's log before the first append if its rollups were built from the source.

    Rollup days are refreshed from the target's own log, which would otherwise lack their history.
    """
    source_log = source.table(ORDER_LOG)
    target_log = target.table(ORDER_LOG)
    recover_rewrite(target_log)
    if not list_materialized_rollups(target) or target_log.loads() - {HISTORY_LOAD_ID}:
        return
    if not (source_log.exists() or target_log.exists()):
        raise ValueError(
            f"{target.root} has rollups, but neither it nor the source has their log"
        )

    def backfill() -> None:
        import_log(source, target)
        rebuild_materialized_rollups(target)

    if not target_log.is_same_as(source_log):
        target.once("back-rollups", backfill)


def require_matching_log(source: Store, target: Store) -> None:
    """Raise if the target has its own log, which rollups built from the source would not match."""
    target_log = target.table(ORDER_LOG)
    if target_log.exists() and not target_log.is_same_as(source.table(ORDER_LOG)):
        raise ValueError(
            f"{target.root} has a log of its own, which must be its rollups' source"
        )


def bootstrap_target(source: Store, target: Store) -> None:
    """On the first run, import the source's log, if any, and build the target's rollups."""
    source_log = source.table(ORDER_LOG)
    target_log = target.table(ORDER_LOG)

    def initialize_target() -> None:
        log_df = source_log.read(missing_ok=True)
        if not target_log.is_same_as(source_log):
            log_df = log_df.unionByName(target_log.read_without(HISTORY_LOAD_ID))
        build_rollups = partial(rebuild, target, active_orders(log_df))
        run_concurrently(
            target.spark, partial(import_log, source, target), build_rollups
        )

    target.once("first-rollups", initialize_target)

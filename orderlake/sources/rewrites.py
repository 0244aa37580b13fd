"""Rewrite tables in place without data loss if the job is interrupted.

The new data is fully staged next to the table before the table is modified. If the job is
interrupted after that, reads of the table fail until the next rewrite promotes the staged copy.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.files import Location
from orderlake.sources.table import BASE_LOAD_ID, LOAD_COLUMN, Table

Transform = Callable[[DataFrame], DataFrame]

_FULL_REWRITE_ID = "all"


def rewrite_from(
    table: Table, source: Table, transform: Transform, load_id: str = BASE_LOAD_ID
) -> None:
    """Overwrite ``table`` with ``transform`` applied to ``source``, which may be the same table."""
    if table.is_same_as(source):
        recover_rewrite(table)
        overwrite_atomically(table.traced(), transform(source.traced().read()), load_id)
    else:
        table.replace(transform(source.read()), load_id)


def rewrite(
    table: Table,
    transform: Transform,
    load_id: str = BASE_LOAD_ID,
    period: int | None = None,
) -> None:
    """Apply ``transform`` in place to a table or to one of its time partitions."""
    recover_rewrite(table)
    target = (table if period is None else table.periods()[period]).traced()
    _replace(table, target, transform(target.read()), load_id)


def overwrite_atomically(
    table: Table, df: DataFrame, load_id: str = BASE_LOAD_ID
) -> None:
    """Overwrite the table with ``df``, which may be read from that same table.

    An interruption leaves either the old or the new data.
    """
    _replace(table, table, df, load_id)


def fold_loads(table: Table, stream: str, running: str, most: int) -> None:
    """Compact a stream's loads into one in each partition that has more than ``most`` of them.

    Row data is unchanged. Loads from the ``running`` batch and from other jobs keep their ids, so
    that a retry can still overwrite them.
    """
    recover_rewrite(table)
    load_col = F.col(LOAD_COLUMN)
    is_compactable = load_col.startswith(f"{stream}-") & ~load_col.startswith(running)
    new_load_id = F.when(is_compactable, f"{stream}-folded").otherwise(load_col)
    traced_table = table.traced()
    for target in (
        traced_table.periods().values() if table.spec.time_column else [traced_table]
    ):
        if len(target.loads(f"{stream}-")) > most:
            df = target.read_with_loads()
            output_df = df if table.spec.sort_by else df.hint("rebalance")
            _replace(
                table,
                target,
                output_df,
                new_load_id,
                additions=target.holds_only_additions(),
            )


def _replace(
    table: Table,
    target: Table,
    df: DataFrame,
    load_id: str | Column,
    additions: bool = False,
) -> None:
    rewrite_id = (
        _FULL_REWRITE_ID if target.location is table.location else target.location.name
    )
    with table.copies.scratch(f"{rewrite_id}.") as staging_dir:
        target.write_copy(df, load_id, staging_dir)
        if additions:
            Table(target.spec, staging_dir).mark_as_additions()
        # The marker is deleted first, so a partially deleted copy is never treated as complete.
        with staging_dir.scratch("_COMPLETE"):
            _promote_staged_copy(table, staging_dir)


def recover_rewrite(table: Table) -> None:
    """Promote any complete staged copy left by an interrupted rewrite."""
    for staging_dir in table.waiting_copies():
        _promote_staged_copy(table, staging_dir)


def _promote_staged_copy(table: Table, staging_dir: Location) -> None:
    rewrite_id = staging_dir.name.partition(".")[0]
    target = table if rewrite_id == _FULL_REWRITE_ID else table.period(rewrite_id)
    target.traced().replace_by_copy(staging_dir)
    (staging_dir / "_TAKEN_OVER").touch()

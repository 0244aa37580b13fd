"""Typed snapshots of the operational tables, and backup and restore of the order log."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import union_by_name
from orderlake.plans.warehouse import rebuild_materialized_rollups
from orderlake.schemas import (
    FACT_COLUMNS,
    OPERATIONAL_TABLES,
    ORDER_ITEMS,
    ORDER_LOG,
    ORDERS,
    USERS,
    TableSpec,
)
from orderlake.session import checkpoint_to_parquet, run_concurrently
from orderlake.sources.jdbc import read_jdbc
from orderlake.sources.json_lines import read_json_lines, write_json_lines
from orderlake.sources.rewrites import recover_rewrite
from orderlake.sources.store import Folders, open_source, open_target

BACKUP_FOLDER = "order_log_backups"
_BACKUP_NAME_GLOB = "[0-9]" * 6

# Streams look up rows by these keys. Sorting the snapshot by them lets a batch skip most files.
_LOOKUP_KEYS = {USERS: ("id",), ORDERS: ("id",), ORDER_ITEMS: ("order_id",)}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source table or has a different type."""


def enforce_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Validate that ``df`` has each declared column with its expected type, and select them.

    An ``int`` is widened where a ``bigint`` is declared.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in spec.columns.items()
        if actual_types.get(name) != dtype
        and (actual_types.get(name), dtype) != ("int", "bigint")
    ]
    if mismatches:
        raise SchemaMismatchError(f"{spec.name}: {'; '.join(mismatches)}")
    return df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in spec.columns.items())
    )


def _column_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    null_count_exprs = [f"count(*) - count({name}) AS {name}" for name in spec.columns]
    counts = df.selectExpr("count(*) AS row_count", *null_count_exprs)
    per_column = counts.unpivot("row_count", None, "column_name", "null_count")
    table_name = F.lit(spec.name).alias("table_name")
    return per_column.select(table_name, "column_name", "row_count", "null_count")


def source_snapshot(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    connections: int = 16,
) -> DataFrame:
    """Copy the seven operational tables into a typed snapshot, overwriting any earlier one.

    ``source`` may be a ``jdbc:`` URL, read over ``connections`` per table. Nothing is written
    unless all tables pass schema validation. Returns the snapshot's row and null counts per column.
    """
    source_store = (
        None if str(source).startswith("jdbc:") else open_source(spark, source)
    )
    target_store = open_target(spark, target, apart_from=source_store)

    def read_table(spec: TableSpec) -> DataFrame:
        if source_store:
            return enforce_schema(source_store.table(spec).read_as_stored(), spec)
        return enforce_schema(read_jdbc(spark, source, spec, connections), spec)

    def copy_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        target_store.table(replace(spec, sort_by=_LOOKUP_KEYS.get(spec, ()))).replace(
            df
        )
        return _column_counts(target_store.read(spec), spec)

    tables = run_concurrently(
        spark, *(partial(read_table, spec) for spec in OPERATIONAL_TABLES)
    )
    with target_store.changing("source_snapshot"):
        copy_tasks = [
            partial(copy_table, spec, df)
            for spec, df in zip(OPERATIONAL_TABLES, tables)
        ]
        counts = run_concurrently(spark, *copy_tasks)
    return union_by_name(*counts)


def backup_log(spark: SparkSession, source: Folders, target: str) -> None:
    """Write the source's entire log as JSON Lines to a new backup in the target.

    Earlier backups are retained, so a backup that fails partway loses no data.
    """
    log_df = open_source(spark, source).read(ORDER_LOG)
    extra_columns = [name for name in ORDER_LOG.columns if name not in FACT_COLUMNS]
    non_null_counts = log_df.agg(
        *(F.count(name).alias(name) for name in extra_columns)
    ).first()
    all_null_columns = [name for name in extra_columns if not non_null_counts[name]]
    backup_root = open_target(spark, target).root / BACKUP_FOLDER
    backup_number = (
        max(
            (int(backup.name) for backup in backup_root.glob(_BACKUP_NAME_GLOB)),
            default=0,
        )
        + 1
    )
    write_json_lines(
        log_df.drop(*all_null_columns),
        backup_root / f"{backup_number:06d}",
        replace=False,
    )


def restore_log(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Overwrite the target's log with the source's latest complete backup and return it as stored.

    The target's materialized rollups are rebuilt from the restored log.
    """
    backup_root = open_source(spark, source, "restore_log").root / BACKUP_FOLDER
    complete_backups = [
        backup
        for backup in backup_root.glob(_BACKUP_NAME_GLOB)
        if backup.has("_SUCCESS")
    ]
    if not complete_backups:
        raise FileNotFoundError(f"there is no complete backup in {backup_root}")
    # Parse the whole backup first, so that a corrupt one fails before the log is modified.
    backup_df = checkpoint_to_parquet(
        read_json_lines(complete_backups[-1], ORDER_LOG.ddl)
    )
    target_store = open_target(spark, target)
    log = target_store.table(ORDER_LOG)
    recover_rewrite(log)
    with target_store.changing("restore_log"):
        log.sized_for(backup_df).replace(backup_df)
        rebuild_materialized_rollups(target_store)
    return log.read().select(*FACT_COLUMNS)


def log_backup_restore(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Test recovery by backing up the log to the target and restoring it there."""
    target_path = open_target(
        spark, target, apart_from=open_source(spark, source)
    ).root.path
    backup_log(spark, source, target_path)
    return restore_log(spark, target_path, target_path)

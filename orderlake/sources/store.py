"""A store is a directory of tables. Jobs read from a source store and write to a target store."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.times import DayRange
from orderlake.schemas import TableSpec
from orderlake.session import (
    REQUIRED_DEFAULTS,
    apply_defaults,
    new_scratch_path,
    run_concurrently,
)
from orderlake.sources.files import Location
from orderlake.sources.table import Table, IncompleteWriteError

# One or more directories; a table is read from the first that contains it. This lets a job's
# output, which has only the tables it changed, be overlaid on its input. If the job only appended
# orders, order lines or outbox rows, they are unioned with those in the underlying directories.
Folders = str | os.PathLike | Sequence[str]


class Store:
    """A set of tables at ``<directory>/<name>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, paths: Folders):
        self.spark = apply_defaults(spark, REQUIRED_DEFAULTS)
        paths = [paths] if isinstance(paths, str | os.PathLike) else paths
        self.folders = [Location(spark, path) for path in paths]
        self.root = self.folders[0]

    def table(self, spec: TableSpec) -> Table:
        *overlays, resolved = (
            Table(spec, folder / f"{spec.name}.parquet") for folder in self.folders
        )
        for table in filter(Table.exists, reversed(overlays)):
            extends_base = (
                table.holds_only_additions()
                and resolved.exists()
                and not table.is_same_as(resolved)
            )
            resolved = Table(
                spec, table.location, behind=resolved if extends_base else None
            )
        return resolved

    def read(
        self, spec: TableSpec, day_ranges: Sequence[DayRange] | None = None
    ) -> DataFrame:
        return self.table(spec).read(day_ranges)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the named table, overwriting any existing data, and read it back."""
        columns = {field.name: field.dataType.simpleString() for field in df.schema}
        table = self.table(TableSpec(name, columns))
        table.replace(df)
        return table.read()

    def save_all(
        self, subdir: str, results: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Concurrently ``save`` multiple results to a subdirectory."""
        actions = [
            partial(self.save, f"{subdir}/{name}", df) for name, df in results.items()
        ]
        return dict(zip(results, run_concurrently(self.spark, *actions)))

    def shares_folder_with(self, other: "Store") -> bool:
        own_uris = {folder.qualified() for folder in self.folders}
        return any(folder.qualified() in own_uris for folder in other.folders)

    def in_front_of(self, source: Folders) -> list[str]:
        """Return the deduplicated paths that overlay this store's changes on ``source``."""
        folders = (*self.folders, *Store(self.spark, source).folders)
        return list({folder.qualified(): folder.path for folder in folders}.values())

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run a setup step unless an earlier run has completed it in this store."""
        marker = self.root / "_steps" / step
        if not marker.exists():
            action()
            marker.touch()

    @contextmanager
    def changing(self, job: str) -> Iterator[None]:
        """Treat the writes in the block as a single all-or-nothing commit.

        Parquet has no multi-table transactions. Instead, other jobs reject this store as a source
        from the start of the block until a run of the same job completes it.
        """
        runs_dir = self.root / "_runs"
        attempt_id = f"{job}.{len(runs_dir.glob(f'{job}.*.begun')):06d}"
        (runs_dir / f"{attempt_id}.begun").touch()
        yield
        (runs_dir / f"{attempt_id}.done").touch()

    def completed_runs(self, job: str) -> int:
        """Count the job's runs that completed a ``changing`` block on this store."""
        return len(self.root.glob(f"_runs/{job}.*.done"))

    def unfinished_jobs(self) -> list[str]:
        """List the jobs whose latest write to any of the store's directories did not complete."""
        unfinished = []
        for folder in self.folders:
            markers = (marker.name.split(".") for marker in folder.glob("_runs/*.*.*"))
            latest_states = {job: state for job, _, state in markers}
            unfinished += [
                job for job, state in latest_states.items() if state != "done"
            ]
        return unfinished


def open_source(spark: SparkSession, source: Folders, job: str | None = None) -> Store:
    """Open a source store. After an incomplete write, only the ``job`` responsible may open it."""
    store = Store(spark, source)
    if not any(folder.exists() for folder in store.folders):
        raise FileNotFoundError(f"there is no store at {source}")
    if blocking_jobs := [name for name in store.unfinished_jobs() if name != job]:
        raise IncompleteWriteError(
            f"{source} is half written: run {', '.join(blocking_jobs)} again"
        )
    return store


def open_target(
    spark: SparkSession, target: str | None, apart_from: Store | None = None
) -> Store:
    """Open a target store, defaulting to a new one in the shared scratch directory.

    A job that overwrites several of its input tables must pass its source as ``apart_from``, which
    rejects a target that shares a directory with it.
    """
    store = Store(spark, target or new_scratch_path(spark))
    if apart_from and store.shares_folder_with(apart_from):
        raise ValueError(
            f"this job replaces tables that it reads: {target} cannot be its target"
        )
    return store

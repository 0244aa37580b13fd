"""A Parquet table with idempotent write operations, so that jobs are safe to rerun.

Tables are written as plain Hive-style partitions that any Parquet reader understands, such as
``order_month=202506/load_id=history``. A *period* is the month or day partition of a table with a
time column. A *load* is the data appended by one run or one micro-batch.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from orderlake.functions.times import DayRange, days_to_ranges, in_date_ranges, utc_day
from orderlake.schemas import TableSpec, to_ddl
from orderlake.sources.files import Location
from orderlake.sources.periods import Grain

LOAD_COLUMN = "load_id"
BASE_LOAD_ID = "base"
STORED_AT_COLUMN = "stored_at"
_ADDITIONS = "_ADDITIONS"

# Minimum and maximum rows per task when the size of a write is known.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 2_000_000

# Date ranges to filter on; None means no date filter.
DayRanges = Sequence[DayRange] | None


class IncompleteWriteError(RuntimeError):
    """A job was interrupted while modifying these tables and must be rerun."""


def load_name(prefix: str, number: int) -> str:
    """Return a load id that is zero-padded to sort in numeric order."""
    return f"{prefix}-{number:010d}"


def _safe_partition_value(value: Column) -> Column:
    """Return the value if it is a portable directory name, or else a shared fallback value."""
    return F.when(value.rlike(r"\A[\w.-]{1,200}\z"), value).otherwise("~")


class Table:
    """A Parquet file or directory that is read with a declared schema.

    An incremental table, which holds only added rows, may be given its base table as ``behind``.
    Reads then return the union of both.
    """

    def __init__(
        self,
        spec: TableSpec,
        location: Location,
        write_tasks: int | None = None,
        behind: "Table | None" = None,
    ):
        self.spec = spec
        self.location = location
        self.write_tasks = write_tasks
        self.behind = behind
        self.spark = location.spark
        self.copies = Location(self.spark, f"{location}.rewrites")

    # Metadata

    def exists(self) -> bool:
        return self.location.exists()

    def holds_only_additions(self) -> bool:
        """Return whether this is an incremental shop table rather than a full copy."""
        return (
            bool(self.spec.primary_key)
            and self.spec.appendable
            and self.location.has(_ADDITIONS)
        )

    def mark_as_additions(self) -> None:
        (self.location / _ADDITIONS).touch()

    def layers(self) -> list["Table"]:
        """Return each directory the table is read from as a standalone table."""
        return [
            Table(self.spec, self.location),
            *(self.behind.layers() if self.behind else []),
        ]

    def is_same_as(self, other: "Table") -> bool:
        return self.location.qualified() == other.location.qualified()

    def grain(self) -> Grain:
        """Return the existing partition grain (month or day), or the default for new tables."""
        existing = (
            grain for grain in Grain if self.location.has(self._period_folders(grain))
        )
        return next(existing, None) or Grain.for_new_tables(self.spark)

    def periods(self, ranges: DayRanges = None) -> dict[int, "Table"]:
        """Return existing periods by number, optionally only those that overlap ``ranges``."""
        partitions = {}
        for folder in self.location.glob(self._period_folders()):
            grain, _, number = folder.name.rpartition("_")[2].partition("=")
            if ranges is None or any(
                Grain(grain).overlaps(int(number), days) for days in ranges
            ):
                partitions[int(number)] = self.period(folder.name)
        return partitions

    def period(self, folder_name: str) -> "Table":
        """Return one period partition as a standalone table."""
        return Table(replace(self.spec, time_column=None), self.location / folder_name)

    def loads(self, prefix: str = "") -> set[str]:
        """Return the table's load ids that start with ``prefix``."""
        folders = self.location.glob(self._load_folders(f"{prefix}*"))
        return {folder.name.partition("=")[2] for folder in folders}

    def takes_loads(self) -> bool:
        """Return whether loads can be appended, which an unpartitioned export does not support."""
        return not (self.location.is_file() or self.location.has("*.parquet"))

    def traced(self) -> "Table":
        """Return the table with each row's first write time, if streams follow the table."""
        if not self.spec.followed:
            return self
        spec = replace(
            self.spec, columns=self.spec.columns | {STORED_AT_COLUMN: "timestamp"}
        )
        return Table(spec, self.location, self.write_tasks)

    def has_load(self, pattern: str = "*") -> bool:
        """Return whether any load id matches a glob pattern."""
        return self.location.has(self._load_folders(pattern))

    def days_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct dates in ``df``. The result grows with the date span, not rows."""
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def waiting_copies(self) -> list[Location]:
        """Return the complete staged copies that an interrupted rewrite has not yet committed."""
        complete = [copy for copy in self.copies.glob("*") if copy.has("_COMPLETE*")]
        return [copy for copy in complete if not copy.has("_TAKEN_OVER")]

    # Reading

    def read(self, ranges: DayRanges = None, *, missing_ok: bool = False) -> DataFrame:
        """Read the table's declared columns.

        Args:
            ranges: read only rows in these date ranges. Other partitions are not even listed.
            missing_ok: return an empty DataFrame if the table does not exist yet.
        """
        self._refuse_if_interrupted()
        if missing_ok and not self.exists():
            return self._no_rows()
        df = self._scan(self._folders(ranges), ranges)
        return df.union(self.behind.read(ranges)) if self.behind else df

    def read_value(self, value: str) -> DataFrame:
        """Read the rows whose ``folder_column`` equals ``value``."""
        return self._with_value(
            self._scan([self.location], further=[self._value_folder()]), value
        )

    def stream_value(self, value: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows whose ``folder_column`` equals ``value``."""
        return self._with_value(
            self.read_stream(files_per_batch, [self._value_folder()]), value
        )

    def _with_value(self, df: DataFrame, value: str) -> DataFrame:
        partition = F.col(self._value_folder())
        literal = F.lit(value)
        pruned_df = df.filter(
            partition.isNull() | (partition == _safe_partition_value(literal))
        )
        return pruned_df.filter(F.col(self.spec.folder_column) == literal).drop(
            self._value_folder()
        )

    def read_loads(self, prefix: str) -> DataFrame:
        """Read the loads whose id equals or starts with ``prefix``."""
        return self._scan(self.location.glob(self._load_folders(f"{prefix}*")))

    def read_with_loads(self) -> DataFrame:
        """Read all rows, including the ``load_id`` column."""
        return self._scan([self.location], further=[LOAD_COLUMN])

    def read_without(
        self, load_id: str, on_days_of: DataFrame | None = None
    ) -> DataFrame:
        """Read all loads except ``load_id``, so a retry sees the same data as its first attempt.

        If ``on_days_of`` is given, read only the dates present in that DataFrame.
        """
        if not self.has_load():
            return self._no_rows()
        ranges = (
            None if on_days_of is None else days_to_ranges(self.days_of(on_days_of))
        )
        df = self._scan(self._folders(ranges), ranges, further=[LOAD_COLUMN])
        return df.filter(F.col(LOAD_COLUMN) != load_id).drop(LOAD_COLUMN)

    def read_apart(
        self, load_id: str, ranges: DayRanges = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the periods that contain only this load, and all other periods."""
        self._refuse_if_interrupted()
        single_load_folders, other_folders = [], []
        for period in self.periods(ranges).values():
            if period.loads() == {load_id}:
                single_load_folders.append(
                    period.location / period._load_folders(load_id)
                )
            else:
                other_folders.append(period.location)
        return self._scan(single_load_folders, ranges), self._scan(
            other_folders, ranges
        )

    def read_as_stored(self) -> DataFrame:
        """Read the table with the merged schema of its files instead of the declared schema."""
        self._refuse_if_interrupted()
        df = self.spark.read.option("mergeSchema", True).parquet(self.location.path)
        return df.unionByName(self.behind.read_as_stored(), True) if self.behind else df

    def read_stream(
        self, files_per_batch: int | None = None, further: Sequence[str] = ()
    ) -> DataFrame:
        """Stream the table's existing and future files, oldest first.

        ``further`` lists extra SQL expressions over the partition columns and ``_metadata``.
        """
        # A stream's schema is fixed, so declare partition columns before any partitions exist.
        partition_columns = {
            name: "string" for name in self._folder_columns(self.grain())
        }
        data_columns = {
            name: dtype
            for name, dtype in self.spec.columns.items()
            if name not in partition_columns
        }
        reader = self.spark.readStream.schema(to_ddl(data_columns | partition_columns))
        # If a file has been rewritten in the meantime, its rows arrive in the new files.
        reader = reader.option("ignoreMissingFiles", self.spec.followed)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.location.path
        if self.location.is_file():
            # The file source needs a directory or a glob; this glob matches just the one file.
            folder, _, name = self.location.qualified().rpartition("/")
            path = f"{folder}/{{{name}}}"
        df = reader.parquet(path).selectExpr(*self.spec.columns, *further)
        return (
            df.union(self.behind.read_stream(files_per_batch, further))
            if self.behind
            else df
        )

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition ``df`` by ``key`` across all cores if the table is a single file.

        An export often has just one row group, so a single task would have to parse all its JSON.
        """
        if not self.location.is_file():
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism, key)

    def _folders(self, ranges: DayRanges) -> list[Location]:
        if ranges is None or not self.location.has(self._period_folders()):
            return [self.location]
        return [period.location for period in self.periods(ranges).values()]

    def _scan(
        self,
        folders: Sequence[Location],
        ranges: DayRanges = None,
        further: Sequence[str] = (),
    ) -> DataFrame:
        """Read the declared columns and the ``further`` partition columns from ``folders``."""
        columns = self.spec.columns | dict.fromkeys(further, "string")
        if not folders:
            return self._no_rows(columns)
        reader = self.spark.read.schema(to_ddl(columns))
        if folders[0] is not self.location:
            reader = reader.option("basePath", self.location.path)
        df = reader.parquet(*(folder.path for folder in folders))
        if STORED_AT_COLUMN in columns:
            first_stored_at = F.coalesce(
                STORED_AT_COLUMN, "_metadata.file_modification_time"
            )
            df = df.withColumn(STORED_AT_COLUMN, first_stored_at)
        if ranges is not None:
            df = df.filter(self._falls_in(ranges))
        return df.selectExpr(*columns)

    def _no_rows(self, columns: dict[str, str] | None = None) -> DataFrame:
        schema = columns or self.spec.columns
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _refuse_if_interrupted(self) -> None:
        if self.waiting_copies():
            raise IncompleteWriteError(
                f"a rewrite of {self.location} was stopped: run it again"
            )

    # Writing

    def sized_for(self, df: DataFrame) -> "Table":
        """Return this table with its sorted-write task count sized for ``df``, a scan or a cache.

        By default Spark coalesces range partitions by byte size. Duplicate rows compress to almost
        nothing, so the duplicates in a raw log would end up in a single task again.
        """
        row_count = df.count()
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(row_count // MIN_TASK_ROWS, cores), ceil(row_count / MAX_TASK_ROWS), 1
        )
        return Table(self.spec, self.location, num_tasks, self.behind)

    def replace(
        self, df: DataFrame, load_id: str = BASE_LOAD_ID, grain: Grain | None = None
    ) -> None:
        """Overwrite the whole table with ``df``, which must not read from it: see ``rewrites``."""
        self._overwrite(self.writer(df, load_id, grain), "static")

    def write_copy(
        self, df: DataFrame, load_id: str | Column, location: Location
    ) -> None:
        """Write ``df`` to ``location`` in the layout that ``replace`` would use."""
        Table(self.spec, location)._overwrite(self.writer(df, load_id), "static")

    def replace_by_copy(self, location: Location) -> None:
        """Overwrite the table with a staged copy. It is already sorted, so no shuffle is needed."""
        staged = Table(self.spec, location)
        writer = self._into_folders(
            staged.read_with_loads(), F.col(LOAD_COLUMN), staged.grain()
        )
        self._overwrite(writer, "static")
        if staged.holds_only_additions():
            self.mark_as_additions()

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append a load and return it as stored. Idempotent: a rerun overwrites the same load."""
        self._refuse_if_interrupted()
        if not self.takes_loads():
            raise ValueError(
                f"{self.location} is not stored in loads and cannot be appended to"
            )
        if self.spec.primary_key and not self.exists():
            self.mark_as_additions()
        existing_folders = self.location.glob(self._load_folders(load_id))
        self._replace_folders(existing_folders, self.writer(df, load_id))
        return self.read_loads(load_id)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], prefix: str
    ) -> None:
        """Append, as a new load, the rows of ``df`` whose key is not yet in the table."""
        existing_keys = self.read(missing_ok=True).select(*key_columns)
        last_number = max(
            (int(load.rpartition("-")[2]) for load in self.loads(f"{prefix}-")),
            default=-1,
        )
        self.append(
            df.join(existing_keys, list(key_columns), "left_anti"),
            load_name(prefix, last_number + 1),
        )

    def replace_days(self, df: DataFrame, ranges: Sequence[DayRange]) -> None:
        """Overwrite these date ranges with ``df``, leaving other periods' files untouched."""
        affected_folders = [period.location for period in self.periods(ranges).values()]
        retained_df = self._scan(affected_folders).filter(~self._falls_in(ranges))
        self._replace_folders(
            affected_folders, self.writer(df.unionByName(retained_df))
        )

    def clear_periods(self, ranges: Sequence[DayRange]) -> None:
        """Truncate only the period partitions that overlap these date ranges."""
        if not (period_numbers := list(self.periods(ranges))):
            return
        partition_columns = self._folder_columns(self.grain())
        schema = to_ddl(self.spec.columns | dict.fromkeys(partition_columns, "string"))
        # A separate session isolates the temp view and the overwrite mode from the caller.
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        for number in period_numbers:
            df = session.read.schema(schema).parquet(self.location.path)
            df.createOrReplaceTempView("cleared")
            partition_spec = ", ".join(
                [f"{partition_columns[0]} = '{number}'", *partition_columns[1:]]
            )
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(df.columns) - 1))} WHERE false"
            )
            session.sql(
                f"INSERT OVERWRITE cleared PARTITION ({partition_spec}) {empty_query}"
            )

    def writer(
        self,
        df: DataFrame,
        load_id: str | Column = BASE_LOAD_ID,
        grain: Grain | None = None,
    ) -> DataFrameWriter:
        """Build a writer for ``df`` in the table's layout, given one load id or a column of them.

        A sorted table is range-partitioned into equal row counts, so a skewed day or user is spread
        over many tasks and each file covers a narrow time range, which enables data skipping.
        """
        spec = self.spec
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
        ]
        df = df.selectExpr(
            *cast_exprs, *([LOAD_COLUMN] if isinstance(load_id, Column) else [])
        )
        if spec.sort_by:
            # Break ties by input partition id, so that duplicates of one key are distributed too.
            range_keys = (*spec.sort_by, F.spark_partition_id())
            num_tasks_arg = [self.write_tasks] if self.write_tasks else []
            df = df.repartitionByRange(*num_tasks_arg, *range_keys)
        return self._into_folders(df, load_id, grain or self.grain())

    def _into_folders(
        self, df: DataFrame, load_id: str | Column, grain: Grain
    ) -> DataFrameWriter:
        spec = self.spec
        if spec.time_column:
            df = df.withColumn(
                self._period_column(grain), grain.number_column(self._day())
            )
        if spec.folder_column:
            df = df.withColumn(
                self._value_folder(), _safe_partition_value(F.col(spec.folder_column))
            )
        if spec.appendable:
            df = df.withColumn(LOAD_COLUMN, F.lit(load_id))
        partition_columns = self._folder_columns(grain)
        if spec.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *spec.sort_by)
        return df.write.format("parquet").partitionBy(*partition_columns)

    def _overwrite(self, writer: DataFrameWriter, mode: str) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", mode).save(
            self.location.path
        )

    def _replace_folders(
        self, folders: Sequence[Location], writer: DataFrameWriter
    ) -> None:
        """Run the write, removing all existing rows from the given partitions.

        A dynamic overwrite replaces only the partitions that receive rows. The rest are identified
        by a marker file that survives the write, and are overwritten with an empty DataFrame.
        """
        for folder in folders:
            (folder / "_OUTDATED").touch()
        self._overwrite(writer, "dynamic")
        for folder in folders:
            if folder.has("_OUTDATED"):
                self._no_rows().write.mode("overwrite").parquet(folder.path)

    # Partition layout

    def _folder_columns(self, grain: Grain) -> list[str]:
        spec = self.spec
        period_column = self._period_column(grain) if spec.time_column else None
        load_column = LOAD_COLUMN if spec.appendable else None
        value_column = self._value_folder() if spec.folder_column else None
        return [name for name in (value_column, period_column, load_column) if name]

    def _value_folder(self) -> str:
        return f"{self.spec.folder_column}_folder"

    def _load_folders(self, load_pattern: str) -> str:
        parent_glob = "*=*/" if self.spec.time_column or self.spec.folder_column else ""
        return f"{parent_glob}{LOAD_COLUMN}={load_pattern}"

    def _period_folders(self, grain: str = "{month,day}") -> str:
        return f"{self._period_column(grain)}=*"

    def _period_column(self, grain: str) -> str:
        return f"{(self.spec.time_column or '').partition('_')[0]}_{grain}"

    def _day(self) -> Column:
        column = self.spec.time_column
        return F.col(column) if self.spec.columns[column] == "date" else utc_day(column)

    def _falls_in(self, ranges: Sequence[DayRange]) -> Column:
        return in_date_ranges(
            self.spec.time_column, self.spec.columns[self.spec.time_column], ranges
        )

"""Run checkpointed streaming queries that can be stopped and restarted at any point."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from orderlake.functions.times import default_to_now
from orderlake.schemas import TableSpec
from orderlake.session import at_most_partitions, run_concurrently
from orderlake.sources.files import Location
from orderlake.sources.rewrites import recover_rewrite, fold_loads
from orderlake.sources.store import Store
from orderlake.sources.table import load_name

BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a stream.

    Attributes:
        follow: Keep polling for new input; otherwise process the available input and stop.
        interval: Processing-time trigger interval, used when ``follow`` is set.
        batch_size: Maximum files or Kafka messages per micro-batch; None means no limit.
        fold_every: Number of micro-batches between compactions of the stream's load directories,
            which would otherwise slow it down; None disables compaction.
    """

    follow: bool = False
    interval: str = "5 seconds"
    batch_size: int | None = None
    fold_every: int | None = 50

    def is_time_to_fold(self, batch_id: int) -> bool:
        return (
            bool(self.fold_every) and batch_id > 0 and batch_id % self.fold_every == 0
        )

    def now(self, as_of: datetime | None) -> datetime:
        """Return the load time: ``as_of`` if given and ``follow`` is off, else the current time."""
        return default_to_now(None if self.follow else as_of)


AVAILABLE_NOW = TriggerConfig()


def _load_id_prefix(target: Store, checkpoint: Location) -> str:
    """Build a load ID prefix from the stream name and its checkpoint generation.

    Batch IDs restart at 0 when a checkpoint is lost. Without the generation, new batches would be
    treated as retries and overwrite the loads written under the previous checkpoint.
    """
    markers_dir = target.root / "_starts" / checkpoint.name
    if not checkpoint.exists():
        (markers_dir / str(len(markers_dir.glob("*")))).touch()
    return f"{checkpoint.name}-{len(markers_dir.glob('*')):03d}"


def run_stream(
    stream: DataFrame,
    target: Store,
    name: str,
    handler: BatchHandler,
    pace: TriggerConfig,
    *,
    appends: Sequence[TableSpec] = (),
    upkeep: Callable[[], object] | None = None,
    state_partitions: int | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and load ID until the input ends or the query stops.

    A failed batch is retried with the same rows and load ID. Handlers write under that ID and
    exclude it when reading state, so a retry idempotently overwrites the failed attempt.

    Every ``pace.fold_every`` batches, before the batch is processed, the ``upkeep`` callback runs
    and the stream's committed loads are compacted in the tables listed in ``appends``.

    Streaming aggregations set ``state_partitions`` and run in update mode, so each batch contains
    only the changed groups.
    """
    checkpoint = target.root / "_checkpoints" / name
    make_load_id = partial(load_name, _load_id_prefix(target, checkpoint))
    tables = [target.table(spec) for spec in appends]
    for table in tables:
        recover_rewrite(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pace.is_time_to_fold(batch_id):
            if upkeep:
                upkeep()
            compaction_args = name, make_load_id(batch_id), pace.fold_every // 2
            run_concurrently(
                target.spark,
                *(partial(fold_loads, table, *compaction_args) for table in tables),
            )
        handler(batch_df, make_load_id(batch_id))

    trigger = (
        {"processingTime": pace.interval} if pace.follow else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    if state_partitions is None:
        query = writer.start()
    else:
        with at_most_partitions(target.spark, state_partitions):
            query = writer.outputMode("update").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def init_start_position(
    stream: DataFrame, target: Store, name: str, skip_history: bool
) -> None:
    """On the first start only, checkpoint past the existing input if ``skip_history`` is set."""

    def skip_existing_input() -> None:
        if skip_history:
            run_stream(
                stream, target, name, lambda batch_df, load_id: None, AVAILABLE_NOW
            )

    target.once(f"start-{name}", skip_existing_input)

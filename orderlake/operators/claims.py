"""First-write-wins conflict resolution across two unique keys.

A line is accepted if no earlier accepted line has the same ``id`` or ``email``. A rejected line
reserves neither key, so a later line may be accepted and block another in turn. This dependency
chain is why a single window function or aggregation is not enough.
"""

from collections.abc import Iterator

from pyarrow import RecordBatch
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join, union_by_name, unseen
from orderlake.operators.ranking import with_position
from orderlake.session import checkpoint_to_parquet

# Maximum number of lines per group that one task resolves sequentially.
BLOCK_LINES = 100_000

_KEYS = ("id", "email")


def resolve_claims(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return the ``line_no`` of each accepted ``(line_no, id, email)`` row; exact for any input.

    A parallel pass accepts every line that is the earliest for both its keys, and rejects the
    lines that share a key with those. The remaining lines form groups with disjoint keys. Groups of
    up to ``block_lines`` are resolved in parallel, with the lines of each processed sequentially.
    """
    labelled = checkpoint_to_parquet(_with_first_lines(lines))
    accepted = [labelled.filter("line_no = id AND line_no = email")]
    unresolved = _drop_conflicting_lines(labelled, accepted[0])
    if not unresolved.isEmpty():
        grouped = _with_groups(unresolved)
        fits_in_block = F.col("group_lines") <= block_lines
        accepted.append(_resolve_groups(grouped.filter(fits_in_block)))
        accepted += _resolve_in_blocks(grouped.filter(~fits_in_block), block_lines)
    return union_by_name(*accepted).select("line_no")


def _with_groups(labelled: DataFrame) -> DataFrame:
    """Add each line's ``group`` (its connected component over shared keys) and the group size."""
    edges = labelled.selectExpr("id AS node", "email AS parent")
    roots = connected_components(edges).selectExpr("node AS id", "parent")
    grouped = lookup_join(labelled, roots, "id").selectExpr(
        "*", "nvl(parent, id) AS group"
    )
    sizes = grouped.groupBy("group").agg(F.count("*").alias("group_lines"))
    return checkpoint_to_parquet(lookup_join(grouped.drop("parent"), sizes, "group"))


def _resolve_in_blocks(grouped: DataFrame, block_lines: int) -> list[DataFrame]:
    """Resolve groups too large for one task, processing one block of every group per iteration.

    No line depends on a later one, so a block needs only the previously accepted lines whose keys
    occur again. For a simple dependency chain, these all come from the preceding block.
    """
    if grouped.isEmpty():
        return []
    numbered = _with_last_conflict_position(
        with_position(grouped, ["line_no"], F.col("group"), block_lines)
    )
    blocks = checkpoint_to_parquet(
        numbered.repartitionByRange("position").sortWithinPartitions("position")
    )
    results: list[tuple[DataFrame, int]] = []
    for start in range(1, blocks.agg(F.max("position")).first()[0] + 1, block_lines):
        block = blocks.filter(F.col("position").between(start, start + block_lines - 1))
        conflicts = [
            accepted.filter(F.col("reach") >= start)
            for accepted, max_reach in results
            if max_reach >= start
        ]
        for key in _KEYS if conflicts else ():
            block = unseen(block, union_by_name(*conflicts), key)
        accepted = checkpoint_to_parquet(_resolve_groups(block, "reach"))
        results.append((accepted, accepted.agg(F.max("reach")).first()[0] or 0))
    return [accepted.drop("reach") for accepted, _ in results]


def _with_last_conflict_position(numbered: DataFrame) -> DataFrame:
    """Add ``reach``: the position of the last line that shares either key with this one."""
    lines = joined = checkpoint_to_parquet(numbered)
    for key in _KEYS:
        last_positions = lines.groupBy(key).agg(F.max("position").alias(f"last_{key}"))
        joined = lookup_join(joined, last_positions, key, "inner")
    return joined.select(
        *lines.columns, F.greatest("last_id", "last_email").alias("reach")
    )


def _with_first_lines(lines: DataFrame) -> DataFrame:
    """Replace each key with a surrogate key: the line number of its first occurrence."""
    labelled = lines
    for key in _KEYS:
        earliest = lines.groupBy(key).agg(F.min("line_no").alias("earliest"))
        labelled = lookup_join(labelled, earliest, key, "inner")
        labelled = labelled.drop(key).withColumnRenamed("earliest", key)
    return labelled


def _drop_conflicting_lines(labelled: DataFrame, accepted: DataFrame) -> DataFrame:
    """Drop the lines that share either key with an accepted line."""
    for key in _KEYS:
        labelled = lookup_join(labelled, accepted.select(key), key, "left_anti")
    return checkpoint_to_parquet(labelled)


def _resolve_groups(grouped: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Scan each bounded-size group in line order and return the accepted lines."""

    def resolve_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        current_group, ids, emails = None, set(), set()
        for batch in batches:
            accepted_mask = []
            for group, id_, email in zip(
                *(batch[name].to_pylist() for name in ("group", *_KEYS))
            ):
                if group != current_group:
                    current_group, ids, emails = group, set(), set()
                accepted_mask.append(id_ not in ids and email not in emails)
                if accepted_mask[-1]:
                    ids.add(id_)
                    emails.add(email)
            yield batch.filter(accepted_mask)

    lines = grouped.select("group", "line_no", *_KEYS, *passthrough_cols).repartition(
        "group"
    )
    return lines.sortWithinPartitions("group", "line_no").mapInArrow(
        resolve_partition, lines.schema
    )

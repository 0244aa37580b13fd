"""Join and union helpers that handle data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinKey = str | Sequence[str]

# Maximum number of keys to push down to a scan, and Spark's pushdown limit per IN list.
PUSHED_KEYS, _KEYS_PER_LIST = 200, 10
# Number of buckets in the hash prefilter, which bounds the size of its broadcast.
PREFILTER_BUCKETS = 1 << 22


def _key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` with at most a few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    across tasks. Skew join optimization only applies when both sides read directly from a shuffle,
    which is not true of a table just grouped by the join key. Wrapping the lookup key in an
    equivalent expression forces a separate shuffle for the join.
    """
    keys = _key_columns(on)
    wrapped = {f"_lookup_{key}": F.greatest(key, key) for key in keys}
    conditions = [F.expr(f"{key} = {name}") for key, name in zip(keys, wrapped)]
    return df.join(lookup.withColumns(wrapped).drop(*keys), conditions, how).drop(
        *wrapped
    )


def shuffle_join(
    df: DataFrame, lookup: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` as a sort-merge join, for when both sides grow with the input.

    Spark estimates a stored table from its compressed size, and a Python function's output from its
    input. Either estimate can make millions of rows look small enough to broadcast.
    """
    return lookup_join(df, lookup.hint("merge"), on, how)


def semi_join(df: DataFrame, batch: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows of a large table whose join key appears in ``batch``.

    Spark broadcasts the keys of a small batch, so the table is scanned without a shuffle.
    """
    return lookup_join(df, batch.select(*_key_columns(on)).distinct(), on, "left_semi")


def prefilter_by_pushdown(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prefilter ``df`` to rows whose ``column`` is in ``keys``, using predicate pushdown.

    On a sorted table, the scan skips files and pages that lack the keys. A large key set would
    skip little, so in that case ``df`` is returned unchanged for a later join to filter.
    """
    values = [
        key for (key,) in keys.dropna().distinct().limit(PUSHED_KEYS + 1).collect()
    ]
    if len(values) > PUSHED_KEYS:
        return df
    starts = range(0, len(values), _KEYS_PER_LIST)
    predicates = (
        F.col(column).isin(values[start : start + _KEYS_PER_LIST]) for start in starts
    )
    return df.filter(reduce(or_, predicates, F.lit(False)))


def prefilter_by_hash(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys`` before ``df`` is shuffled.

    Like a Bloom filter, this allows false positives but no false negatives. Only the keys' hash
    buckets are broadcast, so the broadcast size is bounded regardless of the number of keys.
    """
    bucket = F.pmod(F.hash(on), F.lit(PREFILTER_BUCKETS))
    key_buckets = F.broadcast(keys.select(bucket.alias("_bucket")).distinct())
    return df.join(key_buckets, bucket == F.col("_bucket"), "left_semi")


def unseen(batch: DataFrame, seen: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows of ``batch`` (one per key) whose key is not in the large ``seen`` table."""
    existing_keys = semi_join(seen.select(*_key_columns(on)), batch, on)
    return batch.join(existing_keys, _key_columns(on), "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union by key replaces outer joins with a single shuffle, and partial aggregation
    reduces hot keys on the map side.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Exact top-k search using one KD-tree per vector shard.

Vectors are hashed into bounded-size shards whose trees are checkpointed once. Query blocks search
the shards in rounds that grow by a factor of 16, each using the k-th best score so far as its
threshold. This prunes bounding boxes and limits each query to about 16 * k candidates per round.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlake.llm.batches import to_list_array, spans
from orderlake.llm.kd_tree import METRICS, KdTree, sentinel_score
from orderlake.session import checkpoint_to_parquet

_WAVE_GROWTH = 16
_QUERY_BATCH_SIZE = 128
_TREE_COLUMNS = ("ids", "vectors", "low", "high")


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per vector."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * dim, values.dtype)
    matrix[spans(np.arange(len(vectors)) * dim, lengths)] = values
    return matrix.reshape(-1, dim)


def _filter_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, dtype: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(f"array<{dtype}>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    overflow_safe = squared_norm * F.size("vector") <= (
        2.0**60 if dtype == "long" else 1e300
    )
    return vectors.filter(F.col("id").isNotNull() & overflow_safe)


def _group_by_hash(df: DataFrame, num_buckets: int) -> DataFrame:
    """Hash rows into ``num_buckets`` buckets and collect the distinct rows of each."""
    bucket = F.pmod(F.xxhash64("id", "vector"), num_buckets).alias("number")
    return df.groupBy(bucket).agg(F.collect_set(F.struct(*df.columns)).alias("members"))


def _build_trees(
    vectors: DataFrame, num_shards: int, dim: int, leaf_size: int, dtype: str
) -> DataFrame:
    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, members in zip(batch["number"].to_pylist(), batch["members"]):
                ids, shard_vectors = members.values.flatten()
                tree = KdTree.build(
                    ids.to_numpy(), _to_padded_matrix(shard_vectors, dim), leaf_size
                )
                arrays = {name: getattr(tree, name).ravel() for name in _TREE_COLUMNS}
                columns = {
                    name: to_list_array(flat, [0, len(flat)])
                    for name, flat in arrays.items()
                }
                yield pa.record_batch({"shard": [shard]} | columns)

    schema = "shard long, ids array<long>, " + ", ".join(
        f"{n} array<{dtype}>" for n in _TREE_COLUMNS[1:]
    )
    return _group_by_hash(vectors, num_shards).mapInArrow(build_partition, schema)


def _search_trees(
    pairs: DataFrame, metric: str, k: int, dim: int, skip_own: bool, dtype: str
) -> DataFrame:
    """Search each row's KD-tree with the query block in the same row."""

    def search_block(tree: KdTree, block: pa.StructArray) -> pa.RecordBatch:
        ids, query_vectors, thresholds = block.flatten()
        ids = ids.to_numpy()
        sentinel = sentinel_score(tree.vectors.dtype)
        neighbor_ids, scores, _ = tree.search(
            metric,
            k,
            _to_padded_matrix(query_vectors, dim),
            thresholds.fill_null(sentinel).to_numpy(),
            ids if skip_own else None,
        )
        rows, cols = np.nonzero(scores > sentinel)
        return pa.record_batch(
            {
                "query_id": ids[rows],
                "vec_id": neighbor_ids[rows, cols],
                "score": scores[rows, cols],
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in enumerate(batch["members"]):
                ids, *arrays = (
                    batch[name][row].values.to_numpy() for name in _TREE_COLUMNS
                )
                tree = KdTree(ids, *(array.reshape(-1, dim) for array in arrays))
                for start in range(0, len(block), _QUERY_BATCH_SIZE):
                    yield search_block(
                        tree, block.values[start : start + _QUERY_BATCH_SIZE]
                    )

    return pairs.mapInArrow(
        search_partition, f"query_id long, vec_id long, score {dtype}"
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    metric: str = "dot",
    skip_own: bool = True,
    shard_rows: int = 4096,
    block_rows: int = 4096,
    leaf_size: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product (``dot``) or the negated squared distance (``euclidean``), as
    an exact long if both tables hold integers. Ties go to the smaller id, and ``skip_own`` excludes
    vectors with the query's id. Shorter vectors are zero-padded. Duplicate rows count once; queries
    with the same id share one result list. A row is dropped if its id or vector is null, if a
    component is null or not finite, or if its norm is large enough for a score to overflow.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"need k >= 1 and a metric of {METRICS}")
    array_types = (
        df.select(vector_col).schema[0].dataType for df in (vectors, queries)
    )
    dtype = (
        "long"
        if all(isinstance(t.elementType, IntegralType) for t in array_types)
        else "double"
    )
    vectors, queries = (
        _filter_valid_vectors(df, id_col, vector_col, dtype)
        for df in (vectors, queries)
    )
    queries = checkpoint_to_parquet(queries)
    (num_vectors, dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    )
    dim = max(dim or 0, query_dim or 0, 1)
    num_shards = num_vectors // shard_rows + 1
    num_blocks = num_queries // block_rows + 1
    trees = checkpoint_to_parquet(
        _build_trees(vectors, num_shards, dim, leaf_size, dtype)
    )

    spark = vectors.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_matches = spark.range(0).selectExpr(
        "id AS query_id", "0 AS rank", "id AS vec_id", f"CAST(id AS {dtype}) AS score"
    )
    start, end = 0, 1
    while start < num_shards:
        thresholds = top_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        query_blocks = _group_by_hash(
            queries.join(thresholds, "id", "left"), num_blocks
        )
        query_blocks = query_blocks.withColumn(
            "shard", F.expr(f"explode(sequence({start}L, {end - 1}L))")
        )
        round_trees = trees.filter(F.col("shard").between(start, end - 1))
        round_trees = round_trees.withColumn(
            "number", F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        )
        # Each pair is expensive to process for its size, so Spark must not coalesce partitions.
        left, right = (
            df.repartition(num_partitions, "shard", "number")
            for df in (round_trees, query_blocks)
        )
        candidates = _search_trees(
            left.join(right, ["shard", "number"]), metric, k, dim, skip_own, dtype
        )
        ranked = (
            top_matches.drop("rank")
            .union(candidates)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        top_matches = checkpoint_to_parquet(ranked.select(*top_matches.columns))
        start = end
        end = min(end * _WAVE_GROWTH, num_shards)
    return top_matches

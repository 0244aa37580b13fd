"""Parallel reads of the operational tables from a relational database."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import TableSpec

# Maps store table names to their names in the shop's database, where the two differ.
JDBC_TABLE_NAMES = {"shop_users": "users", "shop_orders": "orders"}


def build_partition_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that range-partition a string key, evenly if the keys are UUIDs.

    Every row matches exactly one predicate, regardless of its key.
    """
    bounds = sorted(
        {f"'{i * 0x10000 // num_partitions:04x}'" for i in range(1, num_partitions)}
    )
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def read_jdbc(
    spark: SparkSession, url: str, spec: TableSpec, num_partitions: int
) -> DataFrame:
    """Read a table over parallel JDBC connections, partitioned by primary key range."""
    table = JDBC_TABLE_NAMES.get(spec.name, spec.name)
    key = spec.primary_key
    if spec.columns[key] == "string":
        return spark.read.jdbc(
            url, table, predicates=build_partition_predicates(key, num_partitions)
        )
    bounds_query = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) bounds"
    low, high = spark.read.jdbc(url, bounds_query).first()
    return spark.read.jdbc(url, table, key, low or 0, high or 0, num_partitions)

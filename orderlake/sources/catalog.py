"""Catalog-managed tables, whose monthly partitions can be dropped without a rewrite."""

from uuid import uuid4

from pyspark.sql import SparkSession

from orderlake.session import new_scratch_path


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database at a new path in the shared scratch directory and return its name."""
    name = f"orderlake_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}", folder=new_scratch_path(spark)
    )
    return name


def drop_partitions_below(
    spark: SparkSession, table: str, column: str, cutoff: int
) -> list[int]:
    """Drop the partitions whose integer value is below ``cutoff``, and return those values.

    For a managed table, the catalog deletes the partition files without reading them.
    """
    sql_args = {"table": table}
    # Safe to collect: there is one row per monthly partition.
    partitions = spark.sql("SHOW PARTITIONS IDENTIFIER(:table)", sql_args).collect()
    values = (int(partition.removeprefix(f"{column}=")) for (partition,) in partitions)
    values_to_drop = sorted(value for value in values if value < cutoff)
    if values_to_drop:
        partition_specs = ", ".join(
            f"PARTITION ({column} = {value})" for value in values_to_drop
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partition_specs}", sql_args
        )
    return values_to_drop

"""Read and write directories of JSON Lines files, with one object per row."""

from pyspark.sql import DataFrame

from orderlake.sources.files import Location

# Preserve microsecond precision, which Spark's default timestamp format would truncate.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_json_lines(
    df: DataFrame, directory: Location, *, replace: bool = True
) -> None:
    """Write ``df``, including null fields. If ``replace`` is false, the path must not exist."""
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    writer.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(directory.path)


def read_json_lines(directory: Location, schema: str) -> DataFrame:
    """Read an export. A malformed line fails the job instead of producing a row of nulls."""
    reader = directory.spark.read.schema(schema)
    return reader.options(mode="FAILFAST", **_TIMESTAMP_OPTIONS).json(directory.path)

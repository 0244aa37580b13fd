import pytest


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """Return the path to the sample corpus."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def many_partitions(configure) -> None:
    """Force multi-partition shuffles by disabling AQE coalescing and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        }
    )

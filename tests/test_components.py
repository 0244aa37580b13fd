"""Connected components with edges distributed across multiple partitions."""

import random

from orderlake.operators.components import connected_components
from tests.compare import collect_sorted_tuples


def test_finds_components_of_path_and_star_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = random.Random(3).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (None, 60),
    ]
    edges_df = spark.createDataFrame(edges * 2, "node long, parent long").coalesce(2)
    expected = [(n, -40) for n in range(-39, 40)] + [
        (n, 100) for n in (*range(101, 400), 999)
    ]
    assert (
        collect_sorted_tuples(connected_components(edges_df, links_at_once=1))
        == expected
    )


def test_edges_are_not_broadcast_in_any_iteration(
    spark, no_room_to_broadcast, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges_df = spark.range(1, 9, 1, 2).selectExpr("id AS node", "id - 1 AS parent")
    assert collect_sorted_tuples(connected_components(edges_df, links_at_once=1)) == [
        (n, 0) for n in range(1, 9)
    ]

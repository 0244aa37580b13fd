"""Expose a store as SQL views for ad hoc queries that the built-in reports do not cover."""

from pyspark.sql import SparkSession

from orderlake.functions.times import DayRange
from orderlake.operators.rollups import ROLLUPS
from orderlake.operators.versions import latest_versions
from orderlake.plans.warehouse import read_active, read_rollup
from orderlake.schemas import OPERATIONAL_TABLES, ORDER_LOG
from orderlake.sources.store import Folders, open_source


def register_views(spark: SparkSession, source: Folders) -> list[str]:
    """Register temp views of a store's tables, current orders and rollups; return their names."""
    store = open_source(spark, source)
    existing_specs = [
        spec for spec in (*OPERATIONAL_TABLES, ORDER_LOG) if store.table(spec).exists()
    ]
    views = {spec.name: store.read(spec) for spec in existing_specs}
    if ORDER_LOG in existing_specs:
        views["latest_orders"] = latest_versions(views[ORDER_LOG.name])
        views["active_orders"] = read_active(store)
        for rollup in ROLLUPS:
            views[rollup.table.name] = read_rollup(store, rollup, DayRange())
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

"""Jobs that load users, products and inventory from an import."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.times import default_to_now
from orderlake.operators import master_data
from orderlake.operators.products import with_available_stock
from orderlake.schemas import IMPORT_ROWS, INVENTORY, PRODUCTS, USERS, TableSpec
from orderlake.session import run_concurrently
from orderlake.sources.store import Folders, Store, open_source, open_target

MergeFunction = Callable[[DataFrame, DataFrame, datetime], DataFrame]


def _upsert_entity(
    spec: TableSpec,
    entity: str,
    merge: MergeFunction,
    source: Store,
    target: Store,
    as_of: datetime,
) -> DataFrame:
    """Write and return the merged table, and quarantine the entity's incomplete import rows.

    The table is stored with the ``action`` column, which readers of its declared schema ignore.
    """
    import_rows = source.read(IMPORT_ROWS)
    merged, _ = run_concurrently(
        target.spark,
        lambda: target.save(spec.name, merge(source.read(spec), import_rows, as_of)),
        lambda: target.save(
            f"incomplete_{entity}s",
            master_data.filter_incomplete_lines(import_rows, entity),
        ),
    )
    return merged


_upsert_users = partial(_upsert_entity, USERS, "user", master_data.merge_users)
_upsert_products = partial(
    _upsert_entity, PRODUCTS, "product", master_data.merge_products
)


def upsert_users(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the imported accounts into users; a match by id or email updates only the name."""
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    users = _upsert_users(
        source_store, open_target(spark, target, apart_from=source_store), as_of
    )
    return users.select("id", "email", "name", "phone", "deleted_at", "action")


def upsert_products(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Upsert the imported products into the catalogue; a match by id updates only the name."""
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    products = _upsert_products(
        source_store, open_target(spark, target, apart_from=source_store), as_of
    )
    return products.drop("created_at", "updated_at")


def master_data_load(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    *,
    as_of: datetime | None = None,
    units: int = 100,
) -> DataFrame:
    """Upsert the imported users and products, then stock every product. Returns the inventory."""
    as_of = default_to_now(as_of)
    source_store = open_source(spark, source)
    target_store = open_target(spark, target, apart_from=source_store)

    def load_and_stock_products() -> DataFrame:
        products = _upsert_products(source_store, target_store, as_of)
        stock = master_data.stock_products(
            source_store.read(INVENTORY), products, units, as_of
        )
        return target_store.save(INVENTORY.name, stock)

    with target_store.changing("master_data_load"):
        inventory, _ = run_concurrently(
            spark,
            load_and_stock_products,
            partial(_upsert_users, source_store, target_store, as_of),
        )
    return with_available_stock(
        inventory.select("product_id", "action", "quantity", "reserved")
    )

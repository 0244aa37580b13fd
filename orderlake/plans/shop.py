"""Shared job helpers for a store's operational tables and topics."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import timestamp_literal
from orderlake.operators.events import enrich, orders_to_delete, refused_events
from orderlake.operators.ids import last_used_id, with_ids
from orderlake.operators.joins import semi_join, prefilter_by_pushdown, union_by_name
from orderlake.operators.requests import calls_to
from orderlake.schemas import (
    API_REQUESTS,
    ORDER_ITEMS,
    ORDERS,
    OUTBOX,
    TOPIC_MESSAGES,
    USERS,
    TableSpec,
)
from orderlake.session import cached
from orderlake.sources.store import Store


class ShopTables(NamedTuple):
    """The operational tables used to enrich events.

    In an export with one file per table, prefiltering on a batch's keys would skip no data.
    """

    users: DataFrame
    orders: DataFrame
    items: DataFrame
    is_export: bool = False


def read_shop_tables(store: Store) -> ShopTables:
    """Read the current users, orders and order items."""
    orders = store.table(ORDERS)
    return ShopTables(
        store.read(USERS),
        orders.read(),
        store.read(ORDER_ITEMS),
        orders.location.is_file(),
    )


def read_requests(store: Store, route: str, until: datetime | None = None) -> DataFrame:
    """Read a route's deduplicated requests, optionally only those received before ``until``."""
    requests = store.read(API_REQUESTS)
    if until:
        requests = requests.filter(requests.received_at < timestamp_literal(until))
    return calls_to(requests, route)


def read_topic(store: Store, topic: str) -> DataFrame:
    """Read the messages of one topic."""
    messages = store.table(TOPIC_MESSAGES)
    return messages.spread(messages.read_value(topic), "message_id")


def read_outbox(store: Store) -> DataFrame:
    """Read the outbox, partitioned for parallel payload parsing."""
    outbox = store.table(OUTBOX)
    return outbox.spread(outbox.read(), "id")


def listed(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Build a single-column DataFrame of the distinct ``values``."""
    if isinstance(values, str):
        raise TypeError(f"expected a list of values, not the single text {values!r}")
    distinct_values = F.lit(sorted(set(values))).cast("array<string>")
    return spark.tvf.explode(distinct_values).toDF(column)


@contextmanager
def enriching(
    events: DataFrame, shop: ShopTables, *, micro_batch: bool = False
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield enriched records and dead letters for parsed events; write both inside the block.

    Events are parsed once and each shop table is scanned once. A ``micro_batch`` references few
    users and orders, so those are filtered during the scans to avoid shuffling the full tables.
    """
    users, orders, items, is_export = shop
    with cached(events):
        if micro_batch and not is_export:
            lookup_keys = events.filter("kind = 'deleted'").select("order_id")
            orders, items = prefilter_by_pushdown(
                orders, lookup_keys, "id"
            ), prefilter_by_pushdown(items, lookup_keys, "order_id")
        with cached(orders_to_delete(events, orders, items)) as to_delete:
            if micro_batch:
                lookup_keys = union_by_name(events, to_delete).selectExpr(
                    "user_id AS id"
                )
                users = semi_join(
                    (
                        users
                        if is_export
                        else prefilter_by_pushdown(users, lookup_keys, "id")
                    ),
                    lookup_keys,
                    "id",
                )
            yield enrich(events, to_delete, users), refused_events(events, to_delete)


class IdAllocator:
    """Appends rows to a target table, assigning ids above the highest id used in either store.

    Only the first load of a run scans the tables; later loads continue from the last assigned id.
    """

    def __init__(self, source: Store, target: Store, spec: TableSpec):
        self.table = target.table(spec)
        layers = source.table(spec).layers()
        self.others = [layer for layer in layers if not layer.is_same_as(self.table)]
        self.last_id: int | None = None

    def append(self, df: DataFrame, key: Sequence[str], load_id: str) -> DataFrame:
        """Assign ids by the unique ``key``, append the rows as a load and return them as stored."""
        if self.last_id is None:
            other_dfs = (table.read(missing_ok=True) for table in self.others)
            self.last_id = last_used_id(
                union_by_name(self.table.read_without(load_id), *other_dfs)
            )
        appended = self.table.append(with_ids(df, key, self.last_id), load_id)
        self.last_id += appended.count()
        return appended

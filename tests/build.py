"""Builders for small test tables. All names, emails and password hashes are synthetic."""

import json
import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.schemas import TableSpec

INPUT_TABLES = (
    *schemas.OPERATIONAL_TABLES,
    schemas.API_REQUESTS,
    schemas.TOPIC_MESSAGES,
    schemas.CART_LINES,
    schemas.IMPORT_ROWS,
    TableSpec("order_log", schemas.FACT_COLUMNS),
)
_SPECS = {spec.name: spec for spec in INPUT_TABLES}
# The source system exports retry_count as an int, which the jobs widen.
_SPECS["outbox"] = TableSpec("outbox", schemas.OUTBOX.columns | {"retry_count": "int"})

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.MONEY: pa.decimal128(10, 2),
    schemas.TOPIC_MESSAGES.columns["headers"]: pa.list_(
        pa.struct([("key", pa.string()), ("value", pa.binary())])
    ),
}

NOON = "2025-06-18 12:00:00"

# Export timestamp of the sample tables.
AS_OF = datetime(2025, 6, 18, 14, 30, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(text: str) -> int:
    return round(parse_utc(text).timestamp() * 1000)


def to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Timestamps and amounts may be strings; missing values become null."""

    def cast_value(value, data_type: str):
        if value is not None and data_type == schemas.MONEY:
            return Decimal(str(value))
        return (
            parse_utc(value)
            if isinstance(value, str) and data_type == "timestamp"
            else value
        )

    unknown_columns = {name for row in rows for name in row} - set(spec.columns)
    assert not unknown_columns, unknown_columns
    return pa.table(
        {
            name: pa.array(
                [cast_value(row.get(name), data_type) for row in rows],
                _ARROW_TYPES[data_type],
            )
            for name, data_type in spec.columns.items()
        }
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(spec, rows))


def add_file(store: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file with the table's latest modification time, so streams read it last."""
    table_dir = Path(store) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(to_arrow_table(_SPECS[table], rows), path)
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def make_store(folder: Path, **tables: list[dict]) -> str:
    """Create a source store with all input tables and return its path. Omitted tables are empty."""
    assert set(tables) <= set(_SPECS)
    for name in _SPECS:
        add_file(folder / "source", name, tables.get(name, []))
    return str(folder / "source")


def list_data_files(folder: Path | str) -> set[Path]:
    return {path for path in Path(folder).rglob("part-*") if path.is_file()}


def user(id: str, **values) -> dict:
    defaults = {
        "email": f"{id}@example.com",
        "password_hash": "made-up",
        "name": id.title(),
    }
    return {"id": id} | defaults | values


def product(id: str, **values) -> dict:
    return {"id": id, "name": id.title(), "price": 10, "is_active": True} | values


def order(id: str, **values) -> dict:
    defaults = {
        "user_id": "ann",
        "total_amount": 10,
        "status": "PENDING",
        "created_at": NOON,
    }
    return {"id": id, "shipping_address": "1 Main St"} | defaults | values


def item(id: int, order_id: str, **values) -> dict:
    defaults = {"product_id": "pen", "quantity": 1, "price": 10}
    return {"id": id, "order_id": order_id} | defaults | values


def version(order_id: str, **values) -> dict:
    """Build an order log row."""
    return {
        "order_id": order_id,
        "user_id": "ann",
        "user_email": "ann@example.com",
        "order_date": NOON,
        "total_amount": 10,
        "items_count": 1,
        "status": "PENDING",
        "payment_method": "UNKNOWN",
        "payment_status": "PENDING",
        "created_at": NOON,
        "version": 1,
        "event_type": "CREATED",
        "is_deleted": 0,
    } | values


def tombstone(order_id: str, **values) -> dict:
    defaults = {
        "version": 2,
        "event_type": "DELETED",
        "is_deleted": 1,
        "deleted_at": NOON,
    }
    return version(order_id, **defaults | values)


def _to_json_text(value: dict | str | None) -> str | None:
    return json.dumps(value) if isinstance(value, dict) else value


def order_created_event(order_id: str, **fields) -> dict:
    """Build an OrderCreated event payload."""
    return {
        "eventType": "OrderCreated",
        "orderId": order_id,
        "userId": "ann",
        "totalAmount": 10,
        "itemsCount": 1,
        "status": "PENDING",
        "createdAt": "2025-06-18T12:00:00.000Z",
    } | fields


def deleted(order_id: str, **fields) -> dict:
    """Build an OrderDeleted event payload."""
    defaults = {
        "deletedAt": "2025-06-18T13:00:00.000Z",
        "version": to_epoch_millis("2025-06-18 13:00:00"),
    }
    return (
        {"eventType": "OrderDeleted", "orderId": order_id, "deletedBy": "root"}
        | defaults
        | fields
    )


def record(order_id: str, **fields) -> dict:
    """Build an analytics record payload."""
    row = version(order_id, order_date=to_epoch_millis(NOON) // 1000)
    del row["created_at"]
    return row | fields


def message(
    id: int, value: dict | str | None, topic: str = "order.events", **values
) -> dict:
    return {
        "message_id": id,
        "topic": topic,
        "value": _to_json_text(value),
        "sent_at": NOON,
    } | values


def outbox_row(id: int, payload: dict | str, **values) -> dict:
    fields = payload if isinstance(payload, dict) else {}
    return {
        "id": id,
        "aggregate_id": fields.get("orderId", "some-order"),
        "aggregate_type": "Order",
        "event_type": fields.get("eventType", "OrderCreated"),
        "payload": _to_json_text(payload),
        "processed": False,
        "retry_count": 0,
        "created_at": NOON,
    } | values


def api_request(id: str, route: str, param: str | None = None, **values) -> dict:
    return {
        "request_id": id,
        "received_at": NOON,
        "route": route,
        "param": param,
    } | values


def create_order_request(id: str, body: dict | str | None, **values) -> dict:
    return api_request(id, "create_order", body=_to_json_text(body), **values)


def delete_order_request(id: str, order_id: str | None, **values) -> dict:
    defaults = {"admin_id": "root", "received_at": "2025-06-18 13:00:00.250"}
    return api_request(id, "delete_order", order_id, **defaults | values)

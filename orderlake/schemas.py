"""Table definitions: columns, not-null constraints and storage layout. No schema is inferred."""

from dataclasses import dataclass

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
WIDE_MONEY_SUM = "decimal(30,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and storage layout.

    Attributes:
        name: the table name; its data is stored at ``<store>/<name>.parquet``.
        columns: column names with their Spark types, in order.
        required: columns that must not be null.
        primary_key: the column whose values are unique, if there is one.
        time_column: the table is partitioned by the UTC month or day of this column.
        folder_column: the table is partitioned by the value of this column.
        sort_by: the sort order of the rows within each file.
        appendable: rows are appended in loads, each written to its own directory.
        followed: streaming readers consume the table's files as they appear. Rows rewritten in
            place therefore record their original write time in an extra ``stored_at`` column.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    primary_key: str | None = None
    time_column: str | None = None
    folder_column: str | None = None
    sort_by: tuple[str, ...] = ()
    appendable: bool = False
    followed: bool = False

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Operational tables

USERS = TableSpec(
    "shop_users",
    {
        "id": "string",
        "email": "string",
        "password_hash": "string",
        "name": "string",
        "phone": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "deleted_at": "timestamp",
    },
    required=("id", "email", "password_hash", "name"),
    primary_key="id",
)

PRODUCTS = TableSpec(
    "products",
    {
        "id": "string",
        "name": "string",
        "description": "string",
        "price": MONEY,
        "category": "string",
        "image_url": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "deleted_at": "timestamp",
    },
    required=("id", "name", "price"),
    primary_key="id",
)

INVENTORY = TableSpec(
    "inventory",
    {
        "product_id": "string",
        "id": "string",
        "quantity": "int",
        "reserved": "int",
        "updated_at": "timestamp",
    },
    required=("product_id", "id", "quantity", "reserved"),
    primary_key="product_id",
)

ORDERS = TableSpec(
    "shop_orders",
    {
        "id": "string",
        "user_id": "string",
        "total_amount": MONEY,
        "status": "string",
        "shipping_address": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "deleted_at": "timestamp",
    },
    required=("id", "user_id", "total_amount"),
    primary_key="id",
    appendable=True,
)

ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "price": MONEY,
        "created_at": "timestamp",
    },
    required=("id", "order_id", "product_id", "quantity", "price"),
    primary_key="id",
    appendable=True,
)

PAYMENTS = TableSpec(
    "payments",
    {
        "id": "string",
        "order_id": "string",
        "amount": MONEY,
        "status": "string",
        "method": "string",
        "transaction_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    required=("id", "order_id", "amount", "method"),
    primary_key="id",
)

OUTBOX = TableSpec(
    "outbox",
    {
        "id": "bigint",
        "aggregate_id": "string",
        "aggregate_type": "string",
        "event_type": "string",
        "payload": "string",
        "processed": "boolean",
        "processed_at": "timestamp",
        "retry_count": "bigint",
        "created_at": "timestamp",
    },
    required=("id", "aggregate_id", "aggregate_type", "event_type", "payload"),
    primary_key="id",
    appendable=True,
)

OPERATIONAL_TABLES = (USERS, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS, PAYMENTS, OUTBOX)

# Inputs

API_REQUESTS = TableSpec(
    "api_requests",
    {
        "request_id": "string",
        "received_at": "timestamp",
        "route": "string",
        "param": "string",
        "admin_id": "string",
        "body": "string",
    },
)

TOPIC_MESSAGES = TableSpec(
    "topic_messages",
    {
        "message_id": "bigint",
        "topic": "string",
        "key": "string",
        "value": "string",
        "headers": "array<struct<key:string,value:binary>>",
        "sent_at": "timestamp",
    },
    folder_column="topic",
    appendable=True,
)

CART_LINES = TableSpec(
    "cart_lines", {"cart_id": "string", "product_id": "string", "quantity": "int"}
)

IMPORT_ROWS = TableSpec(
    "import_rows",
    {
        "line_no": "bigint",
        "entity": "string",
        "id": "string",
        "name": "string",
        "email": "string",
        "password_hash": "string",
        "phone": "string",
        "description": "string",
        "price": MONEY,
        "category": "string",
        "image_url": "string",
    },
)

# The order log

ORDER_KEY = ("order_date", "user_id", "order_id")

# One version of an order. order_date is the order time and created_at the load time.
FACT_COLUMNS = {
    "order_id": "string",
    "user_id": "string",
    "user_email": "string",
    "order_date": "timestamp",
    "total_amount": MONEY,
    "items_count": "bigint",
    "status": "string",
    "payment_method": "string",
    "payment_status": "string",
    "created_at": "timestamp",
    "version": "bigint",
    "event_type": "string",
    "deleted_at": "timestamp",
    "is_deleted": "int",
}

# Files may lack the last two columns, which are then read as null: the id of the row's source
# message, and the discount included in newer records.
ORDER_LOG = TableSpec(
    "order_log",
    FACT_COLUMNS | {"message_id": "bigint", "discount_amount": MONEY},
    time_column="order_date",
    sort_by=ORDER_KEY,
    appendable=True,
    followed=True,
)

# Rollups

DAILY_SALES = TableSpec(
    "daily_sales",
    {
        "order_date": "date",
        "order_count": "bigint",
        "total_revenue": MONEY_SUM,
        "avg_order_value": "double",
        "unique_customers": "bigint",
    },
    time_column="order_date",
    sort_by=("order_date",),
)

HOURLY_SALES = TableSpec(
    "hourly_sales",
    {
        "order_hour": "timestamp",
        "order_count": "bigint",
        "total_revenue": MONEY_SUM,
        "avg_order_value": "double",
    },
    time_column="order_hour",
    sort_by=("order_hour",),
)

USER_DAILY = TableSpec(
    "user_daily",
    {
        "user_id": "string",
        "user_email": "string",
        "order_date": "date",
        "order_count": "bigint",
        "total_spent": MONEY_SUM,
        "avg_order_value": "double",
        "net_orders": "bigint",
    },
    time_column="order_date",
    sort_by=("order_date", "user_id"),
)

STATUS_DAILY = TableSpec(
    "status_daily",
    {
        "order_date": "date",
        "status": "string",
        "order_count": "bigint",
        "total_amount": MONEY_SUM,
    },
    time_column="order_date",
    sort_by=("order_date", "status"),
)

# The legacy system's tables for the same four rollups; a group may span several rows.
LEGACY_ROLLUP_NAMES = {
    DAILY_SALES: "stored_daily",
    HOURLY_SALES: "stored_hourly",
    USER_DAILY: "stored_user",
    STATUS_DAILY: "stored_status",
}

OVERALL_STATS_COLUMNS = {
    "total_orders": "bigint",
    "total_revenue": MONEY_SUM,
    "avg_order_value": "double",
    "unique_customers": "bigint",
}

DISCOUNTED_DAILY_SALES = TableSpec(
    "discounted_daily_sales",
    {
        "order_date": "date",
        "order_count": "bigint",
        "total_discount": MONEY_SUM,
        "total_revenue": MONEY_SUM,
        "unique_customers": "bigint",
    },
    time_column="order_date",
    sort_by=("order_date",),
)

# Job audit and state tables

DEAD_LETTERS = TableSpec(
    "dead_letters",
    {"stage": "string", "source_id": "string", "raw": "string", "reason": "string"},
    appendable=True,
)

# The next three tables track processed inputs. They are partitioned by a timestamp that all
# duplicates of an input share, so a batch only needs to scan its own days to deduplicate.

INTAKE_OUTCOMES = TableSpec(
    "intake_outcomes",
    {
        "request_id": "string",
        "received_at": "timestamp",
        "outcome": "string",
        "order_id": "string",
        "user_id": "string",
        "total_amount": MONEY,
        "status": "string",
        "shipping_address": "string",
        "items_count": "bigint",
        "created_at": "timestamp",
        "lines": f"array<struct<productId:string,quantity:int,price:{MONEY}>>",
        "body": "string",
        "reason": "string",
    },
    time_column="received_at",
    appendable=True,
)

DELETE_OUTCOMES = TableSpec(
    "delete_outcomes",
    {
        "request_id": "string",
        "received_at": "timestamp",
        "order_id": "string",
        "outcome": "string",
        "deleted_by": "string",
        "deleted_at": "timestamp",
        "version": "bigint",
    },
    time_column="received_at",
    appendable=True,
)

# A receipt with a null sent_at records a failure.
SEND_RECEIPTS = TableSpec(
    "send_receipts",
    {"id": "bigint", "queued_at": "timestamp", "sent_at": "timestamp"},
    time_column="queued_at",
    appendable=True,
)

# The send attempts of each batch relay cycle.
SEND_ATTEMPTS = TableSpec(
    "send_attempts",
    {"id": "bigint", "sent": "boolean", "tried_at": "timestamp"},
    appendable=True,
)

# Messages on the record topic that batch jobs have loaded or rejected.
RECORD_RECEIPTS = TableSpec(
    "record_receipts", {"message_id": "bigint"}, appendable=True
)

"""Edge-case test data for every shop table.

All data is synthetic, including the intentionally malformed JSON.
"""

import json

from tests.build import (
    api_request,
    order_created_event,
    delete_order_request,
    deleted,
    item,
    message,
    order,
    create_order_request,
    outbox_row,
    product,
    record,
    tombstone,
    user,
    version,
)

BIG_ID = 2**62
MAX_AMOUNT = "99999999.99"
LAST_YEAR_END = "2024-12-31 23:59:59"
RECORD_TOPIC = "orders_analytics"
PEN_ITEM = {"productId": "pen", "quantity": 1, "price": 1}

USERS = [
    user("ann", created_at="2025-01-01 00:00:00"),
    user("bob", email="Böb@example.com", deleted_at="2025-02-01 00:00:00"),
    user("bob2", email="böb@EXAMPLE.com"),
    user("cy", email=" bob@example.com", phone="", deleted_at="2025-02-01 00:00:00"),
]

PRODUCTS = [
    product("pen", category="Café", price="49999.99"),
    product("ink", name="pen", category="CAFÉ", price="0.01"),
    product("pad", name="Pén 10", category="cafe", price=MAX_AMOUNT),
    product("pad9", name="Pen 9", category="cafe"),
    product("old", category="cafe", deleted_at=LAST_YEAR_END),
    product("off", category=" cafe", is_active=False),
    product("unsure", category="", is_active=None),
]

ORDERS = [
    order("plain"),
    order(
        "lonely",
        created_at="2025-03-01 00:00:00.750",
        user_id="bob",
        shipping_address="",
    ),
    order("no-status", status=None, user_id="bob", shipping_address=None),
    order("no-time", created_at=None),
    order("stranger", user_id="nobody", status="", total_amount=MAX_AMOUNT),
    order("due", deleted_at="2025-06-11 14:30:00", user_id="bob"),
    order("paid", deleted_at="2025-06-01 00:00:00"),
    order("not-due", deleted_at="2025-06-11 14:30:01"),
]

LOG = [
    version("plain"),
    version("plain"),
    version(
        "plain", user_email="new@example.com", created_at="2025-06-18 14:30:00.999"
    ),
    version("plain", order_date="2025-06-18 12:00:01", version=7),
    version(
        "lonely", order_date="2025-03-01 00:00:00", user_id="bob", user_email="UNKNOWN"
    ),
    version("tie", version=2),
    tombstone("tie"),
    tombstone("revived", deleted_at=LAST_YEAR_END),
    version(
        "revived",
        version=3,
        event_type="UPDATED",
        status="Cancelled",
        payment_method="CASH",
    ),
    tombstone("ghost", deleted_at=None),
    version("due", order_date="2025-02-28 23:59:59.999999"),
    tombstone(
        "due", order_date="2025-02-28 23:59:59.999999", deleted_at="2025-06-11 14:30:00"
    ),
    version("not-due", status="cancelled", order_date="2025-05-19 00:00:00"),
    version(
        "padded",
        status="CANCELLED ",
        order_date="2025-05-18 23:59:59",
        total_amount=MAX_AMOUNT,
    ),
    version(
        "newline", status="REFUNDED\n", order_date="2025-06-17 14:30:00", user_id=""
    ),
    version(
        "edge", status="SHIPPED", order_date="2025-06-18 13:30:00", total_amount=-5
    ),
    version("future", status="", order_date="2025-06-19 01:00:00", version=2**63 - 1),
    version(
        "ancient",
        order_date="1969-12-31 23:59:59.500",
        user_email='"quoted"\\ 주문 \U0001f600',
    ),
    version("last-year", order_date=LAST_YEAR_END),
]

EVENTS = [
    order_created_event("fresh"),
    order_created_event("fresh", totalAmount=12.345, status="cancelled"),
    order_created_event(
        "offset",
        createdAt="2025-06-01T08:59:59.9999+09:00",
        userId="nobody",
        itemsCount=None,
    ),
    order_created_event(
        "local",
        createdAt="2025-06-01T00:00:00",
        userId="bob",
        itemsCount=2.0,
        note=[{}],
    ),
    order_created_event("too-much", totalAmount=99999999.995),
    order_created_event("quoted", totalAmount="10"),
    order_created_event("no-day", createdAt="2025-02-30T00:00:00Z"),
    order_created_event("", eventType="ordercreated"),
    deleted("plain"),
    deleted("plain"),
    deleted("lonely", version=0),
    deleted("stranger"),
    deleted("no-status"),
    deleted("no-time"),
    deleted("unheard-of"),
    deleted("plain", version=-1),
    json.dumps(deleted("paid")).replace("OrderDeleted", "Order\\u0044eleted"),
    '{"eventType": "OrderCreated", "orderId": "cut',
    "[]",
    "null",
    "{}",
    "",
]

RECORD_VALUES = [
    record("plain", version=9, total_amount=20, discount_amount=25.005),
    record("plain", version=9, total_amount=30, discount_amount="none"),
    record(
        "lonely",
        order_date=1740787200,
        user_id="bob",
        version=2,
        is_deleted=1,
        deleted_at=0,
    ),
    record("", event_type=None, is_deleted=None, order_date=4294967295),
    record("too-late", order_date=4294967296),
    record("flag", is_deleted=2),
    record("typed", status=5),
    None,
]

REQUESTS = [
    create_order_request(
        "c1", {"userId": "ann", "totalAmount": "12.505", "items": [PEN_ITEM, PEN_ITEM]}
    ),
    create_order_request(
        "c1", {"userId": "ann", "totalAmount": "12.505", "items": [PEN_ITEM, PEN_ITEM]}
    ),
    create_order_request(
        "c2", {"userId": "bob", "totalAmount": 1, "status": "Completed", "items": None}
    ),
    create_order_request(
        "c3", {"userId": "ann", "totalAmount": 1, "status": "CANCELLED", "items": []}
    ),
    create_order_request(
        "c4",
        {
            "userId": "ann",
            "totalAmount": 1,
            "items": [PEN_ITEM, PEN_ITEM | {"productId": "?"}],
        },
    ),
    create_order_request(
        "c5",
        {"userId": "Ann", "totalAmount": 1, "items": [PEN_ITEM | {"productId": "?"}]},
    ),
    create_order_request("c6", {"userId": "ann", "totalAmount": 1, "coupon": None}),
    create_order_request("c7", None),
    delete_order_request(
        "d1", "lonely", admin_id="", received_at="2025-06-10 00:00:00"
    ),
    delete_order_request("d3", "lonely"),
    delete_order_request("d2", "lonely"),
    delete_order_request("d2", "lonely"),
    delete_order_request("d4", "no-status"),
    delete_order_request("d5", "due"),
    delete_order_request("d6", None),
    delete_order_request("d7", " plain"),
    api_request("r1", "get_order", "lonely"),
    api_request("r1", "get_order", "lonely"),
    api_request("r2", "get_order", None),
    api_request("r3", "user_orders", "ann"),
    api_request("r4", "user_orders", "ann"),
    api_request("r5", "user_orders", "nobody"),
    api_request("r6", "get_user", "bob"),
    api_request("r7", "get_user", "ann"),
    api_request("r8", "user_by_email", "BOB@example.com"),
    api_request("r9", "get_product", "off"),
    api_request("r10", "get_product", "old"),
    api_request("r11", "category_products", "CAFÉ"),
    api_request("r12", "category_products", "cafe"),
    api_request("r13", "category_products", None),
]

OUTBOX = [
    *(outbox_row(BIG_ID + n, event) for n, event in enumerate(EVENTS)),
    outbox_row(
        1,
        order_created_event("shouted"),
        aggregate_type="ORDER",
        created_at=None,
        retry_count=4,
    ),
    outbox_row(
        2, order_created_event("renamed"), event_type="OrderImported", processed=None
    ),
    outbox_row(3, deleted("due"), retry_count=None),
    outbox_row(8, deleted("not-due"), retry_count=2**31 - 1),
    outbox_row(
        4, "{}", aggregate_type="Payment", event_type="PaymentFailed", retry_count=9
    ),
    outbox_row(
        5,
        order_created_event("sent"),
        processed=True,
        processed_at="2025-06-11 14:29:59",
    ),
    outbox_row(
        6,
        order_created_event("paid"),
        processed=True,
        processed_at="2025-06-11 14:30:00",
    ),
    outbox_row(-7, order_created_event("sent"), processed=True),
]

TABLES = {
    "shop_users": USERS,
    "products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_log": LOG,
    "api_requests": REQUESTS,
    "outbox": OUTBOX,
    "topic_messages": [
        *(message(BIG_ID + n, event, key="stranger") for n, event in enumerate(EVENTS)),
        *(
            message(n, value, RECORD_TOPIC, key="no-time")
            for n, value in enumerate(RECORD_VALUES)
        ),
        message(
            -1, order_created_event("elsewhere"), "payment.events", key="some-order"
        ),
    ],
    "order_items": [
        item(1, "plain", quantity=2**31 - 1, price=MAX_AMOUNT),
        item(BIG_ID, "plain", product_id="ink", quantity=-1),
        item(3, "plain", product_id="?"),
        item(4, "due", quantity=0),
        item(5, "paid"),
        item(6, "unheard-of"),
    ],
    "payments": [
        {"id": "p1", "order_id": "paid", "amount": 1, "status": None, "method": "CASH"},
        {"id": "p2", "order_id": "?", "amount": 1, "status": "completed", "method": ""},
    ],
    "inventory": [
        {"product_id": "pen", "id": "s1", "quantity": 2**31 - 1, "reserved": -(2**31)},
        {"product_id": "?", "id": "s1", "quantity": -1, "reserved": 5},
    ],
    "cart_lines": [
        {"cart_id": cart_id, "product_id": product_id, "quantity": quantity}
        for cart_id, product_id, quantity in [
            ("short", "pen", 1),
            ("short", "off", 1),
            ("free", "pen", 1),
            ("free", "ink", 1),
            ("huge", "pad", 2**31 - 1),
            ("huge", "pad", 2**31 - 1),
            ("void", "unsure", 1),
        ]
    ],
    "import_rows": [
        {
            "line_no": 5,
            "entity": "product",
            "id": "new",
            "name": "Z",
            "price": 2,
            "category": "b",
        },
        {"line_no": -1, "entity": "product", "id": "new", "name": "A", "price": 1},
        {"line_no": 9, "entity": "product", "id": "new", "name": "No price"},
        {"line_no": 2, "entity": "product", "id": "old", "name": "Renamed", "price": 3},
        {
            "line_no": 3,
            "entity": "Product",
            "id": "other",
            "name": "Ignored",
            "price": 3,
        },
        {"line_no": 4, "entity": "user", **user("dee", email="BOB@example.com")},
        {"line_no": 6, "entity": "user", **user("dee")},
        {"line_no": 7, "entity": "user", **user("eve", name=None)},
    ],
}

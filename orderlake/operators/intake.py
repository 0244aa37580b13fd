"""Transform validated order requests into orders, line items and events.

Each request is evaluated once. Its order, line items and event all derive from a single decision
row, so a request yields all three or none of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.status import normalize_status
from orderlake.functions.text import derived_uuid, null_if_empty
from orderlake.functions.times import floor_time
from orderlake.operators import dead_letters
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.operators.outbox import ORDER_CREATED, build_order_events

DEFAULT_ADDRESS = "Not provided"


def referenced_user_ids(validated: DataFrame) -> DataFrame:
    """Return the user ``id`` referenced by each valid request."""
    return validated.filter("reason IS NULL").selectExpr("request_id", "userId AS id")


def referenced_product_ids(validated: DataFrame) -> DataFrame:
    """Return every product ``id`` referenced by each valid request."""
    valid = validated.filter("reason IS NULL")
    return valid.selectExpr("request_id", "explode(items.productId) AS id")


def check_references(
    validated: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Add each request's ``outcome``, and a ``reason`` where its user or a product is unknown.

    Soft-deleted users and inactive or deleted products count as existing. The lookups use only
    ids; the full requests are joined once, against the small set with unmatched references.
    """

    def find_unmatched(
        references: DataFrame, table: DataFrame, output_col: str
    ) -> DataFrame:
        return lookup_join(
            references, table.select("id"), "id", "left_anti"
        ).withColumnRenamed("id", output_col)

    unmatched = union_by_name(
        find_unmatched(referenced_user_ids(validated), users, "stray_user"),
        find_unmatched(referenced_product_ids(validated), products, "stray_product"),
    )
    reference_errors = unmatched.groupBy("request_id").agg(
        F.concat(F.lit("unknown user "), F.min("stray_user")).alias("no_user"),
        F.concat(F.lit("unknown product "), F.min("stray_product")).alias("no_product"),
    )
    outcome = (
        F.when(F.isnotnull("reason"), "invalid")
        .when(F.isnotnull("no_user"), "unknown_user")
        .when(F.isnotnull("no_product"), "unknown_product")
        .otherwise("accepted")
    )
    return (
        validated.join(reference_errors, "request_id", "left")
        .withColumns(
            {
                "outcome": outcome,
                "reason": F.coalesce("reason", "no_user", "no_product"),
            }
        )
        .drop("no_user", "no_product")
    )


def evaluate_order_requests(
    validated: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per request: the normalized order if accepted, else its body and a reason."""
    order_columns = {
        "order_id": derived_uuid("order", "request_id"),
        "user_id": F.col("userId"),
        "total_amount": F.col("totalAmount"),
        "status": normalize_status(F.col("status")),
        "shipping_address": F.coalesce(
            null_if_empty("shippingAddress"), F.lit(DEFAULT_ADDRESS)
        ),
        "items_count": F.coalesce(F.array_size("items"), F.lit(0)).cast("bigint"),
        "created_at": floor_time("received_at"),
        "lines": F.col("items"),
    }
    is_accepted = F.col("outcome") == "accepted"
    return check_references(validated, users, products).select(
        "request_id",
        "received_at",
        "outcome",
        *(
            F.when(is_accepted, expr).alias(name)
            for name, expr in order_columns.items()
        ),
        F.when(~is_accepted, F.col("body")).alias("body"),
        "reason",
    )


def _filter_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter("outcome = 'accepted'")


def build_order_rows(decisions: DataFrame) -> DataFrame:
    """Build rows for the orders table. The client's total is not checked against the line items."""
    return _filter_accepted(decisions).selectExpr(
        "order_id AS id",
        "user_id",
        "total_amount",
        "status",
        "shipping_address",
        "created_at",
        "created_at AS updated_at",
        "CAST(NULL AS timestamp) AS deleted_at",
    )


def build_item_rows(decisions: DataFrame) -> DataFrame:
    """Build one row per line item of each accepted request, using the price in the request."""
    line_items = _filter_accepted(decisions).select(
        "*", F.posexplode("lines").alias("place", "line")
    )
    return line_items.selectExpr(
        "request_id",
        "place + 1 AS line_no",
        "order_id",
        "line.productId AS product_id",
        "CAST(line.quantity AS int) AS quantity",
        "line.price AS price",
        "created_at",
    )


def created_events(decisions: DataFrame) -> DataFrame:
    """Build the creation event for each new order, without the email, address or line items."""
    payload = {
        "orderId": "order_id",
        "userId": "user_id",
        "totalAmount": "total_amount",
        "itemsCount": "items_count",
        "status": "status",
        "createdAt": "created_at",
    }
    return build_order_events(
        _filter_accepted(decisions), ORDER_CREATED, "created_at", payload
    )


def build_order_dead_letters(decisions: DataFrame) -> DataFrame:
    """Convert rejected requests to dead letters."""
    return dead_letters.to_dead_letters(
        decisions, dead_letters.INTAKE_STAGE, "request_id", "body"
    )

"""Order and payment statuses, and the policies that define which orders count as sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values in the operational tables.
ORDER_STATUSES = (
    "PENDING",
    "PAYMENT_PROCESSING",
    "PAYMENT_CONFIRMED",
    "PREPARING",
    "SHIPPED",
    "DELIVERED",
    "CANCELLED",
    "REFUNDED",
)
PAYMENT_STATUSES = ("PENDING", "PROCESSING", "COMPLETED", "FAILED", "REFUNDED")
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "BANK_TRANSFER", "PAYPAL", "CASH")

# Order statuses that indicate payment has been received.
PAID_STATUSES = ("PAYMENT_CONFIRMED", "PREPARING", "SHIPPED", "DELIVERED")

# Client-supplied aliases mapped to canonical order statuses.
STATUS_SYNONYMS = {"processing": "PREPARING", "completed": "DELIVERED"}

SALES_POLICIES = ("net", "literal", "paid")


def _matches_any_ignore_case(text: Column, *words: str) -> Column:
    """Check whether the entire text matches one of the ASCII words, ignoring case."""
    return text.rlike(rf"(?i)\A(?:{'|'.join(words)})\z")


def is_counted_by_policy(policy: str) -> Column:
    """Check whether a row's ``status`` counts under a policy. Statuses are never trimmed.

    ``net`` excludes cancelled and refunded orders case-insensitively, ``literal`` excludes only the
    lowercase spellings, ``paid`` keeps the four paid statuses and ``all`` keeps every order.
    """
    status = F.col("status")
    match policy:
        case "net":
            return ~_matches_any_ignore_case(status, "CANCELLED", "REFUNDED")
        case "literal":
            return ~status.isin("cancelled", "refunded")
        case "paid":
            return status.isin(*PAID_STATUSES)
        case "all":
            return F.lit(True)
    raise ValueError(f"unknown status policy {policy!r}: use net, literal, paid or all")


def normalize_status(raw_status: Column) -> Column:
    """Map a client's free-text status to a canonical order status, defaulting to PENDING."""
    status = F.when(
        _matches_any_ignore_case(raw_status, *ORDER_STATUSES), F.upper(raw_status)
    )
    for synonym, canonical_status in STATUS_SYNONYMS.items():
        status = status.when(
            _matches_any_ignore_case(raw_status, synonym), canonical_status
        )
    return status.otherwise("PENDING")

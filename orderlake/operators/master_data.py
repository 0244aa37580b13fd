"""Upserts for imported users and products, and for product inventory.

Each merge is equivalent to applying the import lines sequentially in ``line_no`` order, and adds
an ``action`` column: inserted, updated or kept.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import derived_uuid, folded
from orderlake.functions.times import to_utc, timestamp_literal
from orderlake.operators.claims import BLOCK_LINES, resolve_claims
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.schemas import PRODUCTS, USERS
from orderlake.session import checkpoint_to_parquet

# Columns that must be non-null for an import line to be stored, by entity.
REQUIRED_COLUMNS = {
    "user": ("name", "email", "password_hash"),
    "product": ("name", "price"),
}


def _missing_value_reason(entity: str) -> Column:
    reasons = (
        F.when(F.isnull(name), f"{name} is missing")
        for name in REQUIRED_COLUMNS[entity]
    )
    return F.coalesce(*reasons)


def filter_complete_lines(import_rows: DataFrame, entity: str) -> DataFrame:
    """Return the entity's import lines that have all required values."""
    return import_rows.filter(F.col("entity") == entity).dropna(
        subset=REQUIRED_COLUMNS[entity]
    )


def filter_incomplete_lines(import_rows: DataFrame, entity: str) -> DataFrame:
    """Return the entity's import lines that are missing a required value, with a ``reason``."""
    lines = import_rows.filter(F.col("entity") == entity)
    return lines.withColumn("reason", _missing_value_reason(entity)).filter(
        "reason IS NOT NULL"
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, update_cols: tuple[str, ...]
) -> DataFrame:
    """Insert unmatched ``source`` rows into ``target``; for matches, set only ``update_cols``."""
    old, new = F.col("old"), F.col("new")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            key, F.struct(*(c for c in target.columns if c != key)).alias(name)
        )

    def merge_column(column: str) -> Column:
        use_new = new.isNotNull() if column in update_cols else old.isNull()
        return F.when(use_new, new[column]).otherwise(old[column]).alias(column)

    action = (
        F.when(old.isNull(), "inserted").when(new.isNull(), "kept").otherwise("updated")
    )
    joined = pack_values(target, "old").join(pack_values(source, "new"), key, "full")
    columns = (
        column if column == key else merge_column(column) for column in target.columns
    )
    return joined.select(*columns, action.alias("action"))


def _with_audit_timestamps(lines: DataFrame, at: datetime) -> DataFrame:
    null_timestamp = F.lit(None).cast("timestamp")
    now = timestamp_literal(at)
    return lines.withColumns(
        {"created_at": now, "updated_at": now, "deleted_at": null_timestamp}
    )


def merge_products(
    products: DataFrame, import_rows: DataFrame, at: datetime
) -> DataFrame:
    """Insert each new product from its first import line; all other lines update only the name."""
    attributes = F.struct("description", "price", "category", "image_url")
    imported = (
        filter_complete_lines(import_rows, "product")
        .groupBy("id")
        .agg(
            F.max_by("name", "line_no").alias("name"),
            F.min_by(attributes, "line_no").alias("first"),
        )
        .selectExpr("id", "name", "first.*", "true AS is_active")
    )
    return upsert(
        products.select(*PRODUCTS.columns),
        _with_audit_timestamps(imported, at),
        "id",
        ("name",),
    )


def merge_users(
    users: DataFrame,
    import_rows: DataFrame,
    at: datetime,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Upsert users, matching by id and then by email. A match updates only the name.

    Email matching ignores case and accents. If several users share an email, the lowest id matches.
    """
    lines = filter_complete_lines(import_rows, "user").select(
        "line_no",
        "id",
        "email",
        "password_hash",
        "name",
        "phone",
        folded("email").alias("mailbox"),
    )
    ids_by_email = users.groupBy(folded("email").alias("mailbox")).agg(
        F.min("id").alias("old_by_email")
    )
    lines = lookup_join(lines, users.selectExpr("id", "id AS old_by_id"), "id")
    lines = checkpoint_to_parquet(lookup_join(lines, ids_by_email, "mailbox"))

    unmatched = lines.filter("old_by_id IS NULL AND old_by_email IS NULL")
    accepted = resolve_claims(
        unmatched.selectExpr("line_no", "id", "mailbox AS email"), block_lines
    )
    inserted = checkpoint_to_parquet(unmatched.join(accepted, "line_no", "left_semi"))

    all_users = union_by_name(
        users,
        _with_audit_timestamps(inserted, at).selectExpr(
            *USERS.columns, "true AS is_new"
        ),
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("last_name").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        all_users.join(_get_latest_names(lines, inserted), "id", "left")
        .withColumns({"name": F.coalesce("last_name", "name"), "action": action})
        .select(*USERS.columns, "action")
    )


def _get_latest_names(lines: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each user's name from the last import line that inserted or matched them."""
    lines = lookup_join(
        lines, inserted.selectExpr("id", "line_no AS id_taken_at"), "id"
    )
    lines = lookup_join(
        lines, inserted.selectExpr("mailbox", "id AS new_by_email"), "mailbox"
    )
    # A line cannot match the id of a user inserted by a later line.
    new_by_id = F.when(F.col("id_taken_at") <= F.col("line_no"), F.col("id"))
    user_id = F.coalesce("old_by_id", new_by_id, "old_by_email", "new_by_email").alias(
        "id"
    )
    return lines.groupBy(user_id).agg(F.max_by("name", "line_no").alias("last_name"))


def stock_products(
    inventory: DataFrame, products: DataFrame, units: int, at: datetime
) -> DataFrame:
    """Set each product's stock to ``units``, keeping reservations and rows for unknown products."""
    stock = products.select(
        F.col("id").alias("product_id"),
        derived_uuid(f"stock {to_utc(at).isoformat()}", "id").alias("id"),
        F.lit(units).alias("quantity"),
        F.lit(0).alias("reserved"),
        timestamp_literal(at).alias("updated_at"),
    )
    return upsert(inventory, stock, "product_id", ("quantity",))

"""Constraint checks on exports of the operational tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.status import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES
from orderlake.functions.text import folded
from orderlake.operators.joins import lookup_join, union_by_name
from orderlake.schemas import (
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    USERS,
    TableSpec,
)

Tables = Mapping[TableSpec, DataFrame]

AUDITED_TABLES = (USERS, PRODUCTS, INVENTORY, ORDERS, ORDER_ITEMS, PAYMENTS)

# Foreign key constraints: (table, rule name, foreign key column, referenced table).
REFERENCES = (
    (INVENTORY, "unknown_product", "product_id", PRODUCTS),
    (ORDERS, "unknown_user", "user_id", USERS),
    (ORDER_ITEMS, "unknown_order", "order_id", ORDERS),
    (ORDER_ITEMS, "unknown_product", "product_id", PRODUCTS),
    (PAYMENTS, "unknown_order", "order_id", ORDERS),
)


class TableIntegrityError(ValueError):
    """Raised when duplicate primary keys or missing required values make rows unidentifiable."""


def _unique_keys() -> list[tuple[TableSpec, str, Column]]:
    """Return the unique constraints as (table, rule name, key expression)."""
    return [
        (USERS, "duplicate_email", folded("email")),
        (INVENTORY, "duplicate_id", F.col("id")),
    ]


def _value_rules() -> list[tuple[TableSpec, str, Column]]:
    """Return the check constraints as (table, rule name, violation condition); null results pass."""
    return [
        (INVENTORY, "bad_quantity", F.col("quantity") < 0),
        (INVENTORY, "bad_reserved", F.col("reserved") < 0),
        (ORDERS, "bad_status", ~F.col("status").isin(*ORDER_STATUSES)),
        (ORDERS, "null_address", F.col("shipping_address").isNull()),
        (ORDER_ITEMS, "bad_quantity", F.col("quantity") <= 0),
        (PAYMENTS, "bad_status", ~F.col("status").isin(*PAYMENT_STATUSES)),
        (PAYMENTS, "bad_method", ~F.col("method").isin(*PAYMENT_METHODS)),
    ]


def _get_table_rules(spec: TableSpec, rules: Iterable[tuple]) -> list[tuple]:
    return [rule[1:] for rule in rules if rule[0] == spec]


def _flag_violations(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return each row's ``row_id`` and one boolean violation flag per rule."""
    foreign_keys = _get_table_rules(spec, REFERENCES)
    unique_keys = _get_table_rules(spec, _unique_keys())
    # For rules that need a join, the column holds the join key until the flag replaces it.
    flags = projected = tables[spec].select(
        F.col(spec.primary_key).cast("string").alias("row_id"),
        *(
            expr.alias(rule)
            for rule, expr in _get_table_rules(spec, _value_rules()) + unique_keys
        ),
        *(F.col(column).alias(rule) for rule, column, _ in foreign_keys),
    )

    def flag_by_lookup(
        rule: str, lookup_keys: DataFrame, is_violation: Column
    ) -> DataFrame:
        joined = lookup_join(
            flags, lookup_keys.toDF(rule).withColumn("found", F.lit(True)), rule
        )
        return joined.withColumn(rule, is_violation).drop("found")

    for rule, _, parent in foreign_keys:
        flags = flag_by_lookup(rule, tables[parent].select("id"), F.isnull("found"))
    for rule, _ in unique_keys:
        duplicate_keys = (
            projected.groupBy(rule).count().filter("count > 1").drop("count")
        )
        flags = flag_by_lookup(rule, duplicate_keys, F.isnotnull("found"))
    return flags


def find_violations(tables: Tables) -> DataFrame:
    """Return one row per table, row and violated rule. Soft-deleted rows count as existing.

    All rules of a table are checked in one pass over it. Primary keys must be unique; use
    ``validate_table_integrity`` to verify this.
    """
    violations = []
    for spec in AUDITED_TABLES:
        flags = _flag_violations(tables, spec)
        if rule_exprs := [F.when(F.col(rule), rule) for rule in flags.columns[1:]]:
            violated_rule = F.explode(F.array(*rule_exprs)).alias("rule")
            exploded = flags.select(
                F.lit(spec.name).alias("table_name"), "row_id", violated_rule
            )
            violations.append(exploded.filter(F.isnotnull("rule")))
    return union_by_name(*violations)


def validate_table_integrity(tables: Tables) -> None:
    """Raise ``TableIntegrityError`` on duplicate primary keys or nulls in required columns."""

    def select_key_and_null_mask(spec: TableSpec) -> DataFrame:
        # One bit per required column: unlike column names, a bitmask aggregates without a sort.
        null_mask = sum(
            F.isnull(name).cast("int") * 2**bit
            for bit, name in enumerate(spec.required)
        )
        key = F.col(spec.primary_key).cast("string")
        return (
            tables[spec]
            .select(F.lit(spec.name), key, null_mask)
            .toDF("table_name", "key", "nulls")
        )

    # Collect one row per invalid table, regardless of how many keys are affected.
    invalid_tables = (
        union_by_name(*map(select_key_and_null_mask, tables))
        .groupBy("table_name", "key")
        .agg((F.count("*") > 1).alias("repeated"), F.bit_or("nulls").alias("nulls"))
        .filter("repeated OR nulls > 0")
        .groupBy("table_name")
        .agg(F.bool_or("repeated"), F.bit_or("nulls"), F.count("*"), F.min("key"))
        .collect()
    )
    required_cols = {spec.name: spec.required for spec in tables}
    messages = []
    for table, has_duplicates, null_mask, key_count, first_key in sorted(
        invalid_tables
    ):
        null_cols = [
            name
            for bit, name in enumerate(required_cols[table])
            if null_mask >> bit & 1
        ]
        errors = ["repeated primary key"] if has_duplicates else []
        errors += [f"null in required column {name}" for name in null_cols]
        messages.append(
            f"{table}: {', '.join(errors)} ({key_count} keys, first {first_key!r})"
        )
    if messages:
        raise TableIntegrityError("; ".join(messages))

"""Incremental processing of log batches: event deduplication and signed deltas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import count_sum, money_sum
from orderlake.functions.times import DAY
from orderlake.operators.joins import semi_join, union_by_name
from orderlake.operators.ranking import first_per_key
from orderlake.operators.rollups import order_day
from orderlake.operators.versions import version_struct
from orderlake.schemas import ORDER_KEY

# Deduplication key: rows that match on these columns are deliveries of the same event.
EVENT_KEY = ("version", "order_id", "event_type")

# 9999-12-31 in days since the Unix epoch.
_MAX_EPOCH_DAY = 2_932_896


def with_event_date(log: DataFrame) -> DataFrame:
    """Add ``event_date``, derived from the version so that all deliveries of an event share it."""
    epoch_day = F.floor(F.col("version") / (DAY * 1000))
    clamped_day = F.least(F.greatest(epoch_day, F.lit(0)), F.lit(_MAX_EPOCH_DAY))
    return log.withColumn("event_date", F.date_from_unix_date(clamped_day.cast("int")))


def deduplicate_events(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest-loaded row of each incoming event that is not in ``existing``."""
    duplicate_keys = semi_join(existing.select(*EVENT_KEY), incoming, EVENT_KEY)
    order_by = ["created_at", "user_email", "order_date", "user_id", "is_deleted"]
    deduplicated = first_per_key(incoming, EVENT_KEY, order_by)
    return deduplicated.join(duplicate_keys, list(EVENT_KEY), "left_anti")


def compute_transitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` images for each key whose latest row ``incoming`` changes."""
    version = version_struct("status", "total_amount")
    versions = union_by_name(
        existing.select(*ORDER_KEY, version.alias("before")),
        incoming.select(*ORDER_KEY, version.alias("after")),
    )
    agg_exprs = (F.max(name).alias(name) for name in ("before", "after"))
    latest = versions.groupBy(*ORDER_KEY).agg(*agg_exprs)
    return latest.filter("after IS NOT NULL AND (before IS NULL OR after > before)")


def to_signed_deltas(transitions: DataFrame) -> DataFrame:
    """Emit each transition's old row with sign -1 and new row with +1, skipping deleted rows."""

    def with_sign(name: str, sign: int) -> Column:
        return F.struct(F.lit(sign).alias("sign"), F.col(name).alias("row"))

    deltas = transitions.select(
        *ORDER_KEY, F.inline(F.array(with_sign("before", -1), with_sign("after", 1)))
    )
    return deltas.filter("row.is_deleted = 0").select(
        *ORDER_KEY, "row.version", "row.status", "row.total_amount", "sign"
    )


def aggregate_net_changes(deltas: DataFrame) -> DataFrame:
    """Sum signed deltas into the net count and amount of active orders per day and status."""
    return (
        deltas.groupBy(order_day(), "status")
        .agg(
            count_sum("sign").alias("net_orders"),
            money_sum(F.col("sign") * F.col("total_amount")).alias("net_amount"),
        )
        .filter("net_orders <> 0")
    )

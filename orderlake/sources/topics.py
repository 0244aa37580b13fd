"""Message topics, backed by Kafka or by a store's ``topic_messages`` table."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import to_utc, timestamp_literal
from orderlake.schemas import TOPIC_MESSAGES
from orderlake.sources.store import Store

_OFFSET_BITS = 48
_SERVERS_OPTION = "kafka.bootstrap.servers"
# Valid Kafka topic names, and a message size just below Kafka's default limit.
_KAFKA_TOPIC_PATTERN = r"\A[\w.-]{1,249}\z"
_KAFKA_MAX_MESSAGE_BYTES = 1_000_000


def add_send_timestamp(messages: DataFrame, sent_at: datetime) -> DataFrame:
    """Add the send time to messages, as a column and as their ``event-time`` header."""
    iso_time = to_utc(sent_at).isoformat(timespec="milliseconds").replace("+00:00", "Z")
    header = F.struct(
        F.lit("event-time").alias("key"), F.lit(iso_time).cast("binary").alias("value")
    )
    return messages.withColumns(
        {"headers": F.array(header), "sent_at": timestamp_literal(sent_at)}
    )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to messages. Ids are unique per topic and increase within a partition."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return df.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        "topic",
        F.col("key").cast("string"),
        F.col("value").cast("string"),
        "headers",
        F.col("timestamp").alias("sent_at"),
    )


@dataclass(frozen=True)
class TableBroker:
    """A broker that stores topics as Parquet table partitions. Resending a load overwrites it."""

    store: Store

    def subscribe(self, topic: str, batch_size: int | None) -> DataFrame:
        """Stream the topic, reading up to ``batch_size`` files per micro-batch."""
        table = self.store.table(TOPIC_MESSAGES)
        return table.spread(table.stream_value(topic, batch_size), "message_id")

    def accepts(self, max_bytes: int | None = None) -> Column:
        """Return a predicate for valid messages. The only limit is ``max_bytes``, if given."""
        return (
            F.lit(True) if max_bytes is None else F.octet_length("value") <= max_bytes
        )

    def send(self, messages: DataFrame, load_id: str) -> None:
        self.store.table(TOPIC_MESSAGES).append(
            add_send_timestamp(messages, datetime.now(UTC)), load_id
        )


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka broker with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str

    def subscribe(self, topic: str, batch_size: int | None) -> DataFrame:
        """Stream the topic, reading up to ``batch_size`` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").option(
            _SERVERS_OPTION, self.servers
        )
        reader = reader.options(
            subscribe=topic, startingOffsets="earliest", includeHeaders=True
        )
        reader = reader.option(
            "minPartitions", self.spark.sparkContext.defaultParallelism
        )
        if batch_size:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return from_kafka_rows(reader.load())

    def accepts(self, max_bytes: int | None = None) -> Column:
        """Return a predicate for valid messages. One rejected by Kafka would fail its batch."""
        size = F.octet_length("value") + F.octet_length("key")
        return F.col("topic").rlike(_KAFKA_TOPIC_PATTERN) & (
            size <= (max_bytes or _KAFKA_MAX_MESSAGE_BYTES)
        )

    def send(self, messages: DataFrame, load_id: str) -> None:
        df = add_send_timestamp(messages, datetime.now(UTC)).select(
            "topic", "key", "value", "headers"
        )
        df.write.format("kafka").option(_SERVERS_OPTION, self.servers).save()


def get_broker(store: Store, kafka: str | None) -> TableBroker | KafkaBroker:
    """Return a Kafka broker if bootstrap servers are given, otherwise a table-backed broker."""
    return KafkaBroker(store.spark, kafka) if kafka else TableBroker(store)

"""Topic records: Kafka streams and landed topic tables share one envelope.

Envelope columns: ``topic``, ``kafka_partition``, ``kafka_offset``,
``msg_key``, ``value`` (text, NULL stays NULL) and ``ts`` (record time).  A
record is identified by (topic, kafka_partition, kafka_offset).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = ("topic", "kafka_partition", "kafka_offset", "msg_key", "value", "ts")

# Ingest cap per partition and trigger, and the default starting point.
RECORDS_PER_PARTITION = 10_000
STARTING_OFFSETS = "latest"


def kafka_options(bootstrap_servers: str, topic: str, partitions: list[int] | None = None,
                  num_partitions: int | None = None,
                  records_per_partition: int = RECORDS_PER_PARTITION,
                  starting_offsets: str = STARTING_OFFSETS,
                  fail_on_data_loss: bool = True) -> dict[str, str]:
    """Reader options for a rate-capped Kafka topic.

    With ``partitions`` the reader is assigned exactly those partitions;
    otherwise it subscribes to the whole topic.  Kafka's trigger cap is a
    total across partitions, so the per-partition cap is multiplied by the
    number of partitions read (``num_partitions`` when subscribing).  By
    default a gap in the offsets (records deleted before they were read)
    stops the query instead of silently leaving them out of the totals.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if partitions:
        opts["assign"] = json.dumps({topic: list(partitions)})
        n = len(partitions)
    else:
        opts["subscribe"] = topic
        if not num_partitions:
            raise ValueError("num_partitions is needed to cap a subscription per partition")
        n = num_partitions
    opts["maxOffsetsPerTrigger"] = str(records_per_partition * n)
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **kwargs) -> DataFrame:
    """Read a Kafka topic as a stream in the envelope layout (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, **kwargs)).load()
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source columns to the envelope: key and value as text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def topic_records(envelope: DataFrame) -> DataFrame:
    """Records as a consumer sees them: topic, partition, offset, key, value, ts."""
    return envelope.select("topic", "kafka_partition", "kafka_offset",
                           F.col("msg_key").alias("key"), "value", "ts")


def publish_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Writer options: every write waits for all in-sync replicas."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(key, value)`` rows to a topic with full acknowledgement."""
    messages.select("key", "value").write.format("kafka").options(
        **publish_options(bootstrap_servers, topic)).save()

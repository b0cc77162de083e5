"""Sources and sinks: text streams, delimited files, Kafka options, key-value and console sinks."""

from __future__ import annotations

import json
import os

from lineflow.sources import topics
from tests.conftest import rows


def test_kafka_options_assign_and_subscribe():
    assigned = topics.kafka_options("broker:9092", "sale-orders-json", partitions=[0])
    assert json.loads(assigned["assign"]) == {"sale-orders-json": [0]}
    assert assigned["startingOffsets"] == "latest"
    assert assigned["maxOffsetsPerTrigger"] == "10000"
    assert assigned["failOnDataLoss"] == "true"
    subscribed = topics.kafka_options("broker:9092", "t", num_partitions=3)
    assert subscribed["subscribe"] == "t" and "assign" not in subscribed
    assert subscribed["maxOffsetsPerTrigger"] == "30000"
    assert topics.publish_options("b:9092", "t")["kafka.acks"] == "all"


def test_kafka_columns_map_to_envelope(spark):
    raw = spark.createDataFrame([(b"k", b"v", "t", 2, 7, None), (None, None, "t", 0, 1, None)],
                                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = rows(topics.from_kafka_columns(raw))
    assert got == [("t", 2, 7, "k", "v", None), ("t", 0, 1, None, None, None)]


class RecordingClient:
    """A stand-in client that appends every call to a local file."""

    def __init__(self, path):
        self.path = path

    def hset_many(self, hash_name, mapping):
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps([hash_name, mapping]) + "\n")

    def close(self):
        pass

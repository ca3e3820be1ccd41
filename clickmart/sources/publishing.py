"""Serialize records of any type and publish them to a topic."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, when

from clickmart.functions.payloads import to_bytes
from clickmart.sources.topics import Topic


class PublishReport(NamedTuple):
    success_count: int
    fail_count: int
    sent_bytes: int


def to_messages(records: DataFrame, key: str, value: str) -> DataFrame:
    """Serialize two columns of any type as ``msg_key`` and ``msg_value``.

    Bytes pass through, strings become UTF-8 and other types become JSON. A null key stays null. A
    null value is sent as the JSON literal ``null``, since brokers treat null values as tombstones.
    """
    key_bytes, value_bytes = (
        to_bytes(col(name), records.schema[name].dataType) for name in (key, value)
    )
    return records.select(
        key_bytes.alias("msg_key"),
        coalesce(value_bytes, lit(b"null")).alias("msg_value"),
    )


def publish(
    messages: DataFrame, topic: Topic, max_value_bytes: int | None = None
) -> PublishReport:
    """Publish messages within ``max_value_bytes``, counting sent and rejected ones in one pass.

    Oversized messages are skipped without failing the batch. Topic write errors are raised.
    """
    size = octet_length("msg_value")
    within_limit = lit(True) if max_value_bytes is None else size <= max_value_bytes
    observation = Observation()
    observed = messages.observe(
        observation,
        count_if(within_limit).alias("success_count"),
        count_if(~within_limit).alias("fail_count"),
        coalesce(F.sum(when(within_limit, size)), lit(0)).alias("sent_bytes"),
    )
    topic.write(observed.filter(within_limit), batch=uuid.uuid4().hex)
    return PublishReport(**observation.get)

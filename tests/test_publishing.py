"""Tests for publishing to topics: lossless round trips, offsets and failure handling."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, collect_list, sort_array

from clickmart.operators.events import decode_events
from clickmart.plans.loading.publishing import message_publish, publish_counts
from clickmart.sources.publishing import publish
from clickmart.sources.tables import read_table
from clickmart.sources.topics import FolderTopic
from tests.compare import assert_same_rows, collect_records, select


def test_published_events_round_trip(spark, data_dir):
    published_df = message_publish(spark, data_dir)
    decoded_df = decode_events(published_df.select(col("payload").alias("msg_value")))
    assert_same_rows(decoded_df, read_table(spark, data_dir, "raw_events"))
    sql = """
        SELECT device_id AS msg_key, _id AS original_id, time_stamp, current_url,
            len(option)::INTEGER AS option_count
        FROM raw_events
    """
    assert_same_rows(published_df.drop("payload"), select(sql, data_dir))


def test_only_timestamp_is_serialized_as_unquoted_non_finite_value(spark, folder_of):
    json_like_id = ',"time_stamp":"NaN"'
    events = [{"_id": json_like_id, "time_stamp": float("-inf"), "ip": "NaN"}]
    (message,) = collect_records(message_publish(spark, folder_of(raw_events=events)))
    assert '"time_stamp":-Infinity,"ip":"NaN"' in message["payload"]
    assert message["original_id"] == json_like_id


def test_topic_contains_exactly_the_records_counted_as_sent(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    assert publish_counts(spark, awkward_dir, topic).first().fail_count == 1
    sql = """
        FROM (SELECT msg_key, coalesce(msg_value, 'null') AS msg_value FROM source_messages)
        WHERE octet_length(msg_value) <= 8192
    """
    assert_same_rows(
        topic.read(spark).select("msg_key", "msg_value"), select(sql, awkward_dir)
    )


def test_offsets_are_contiguous_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for num_partitions in (2, 3):
        df = spark.range(12, numPartitions=num_partitions)
        publish(
            df.selectExpr("NULL AS msg_key", "binary(string(id)) AS msg_value"), topic
        )
    sorted_offsets = sort_array(collect_list("msg_offset"))
    offsets_df = topic.read(spark).groupBy("msg_partition").agg(sorted_offsets)
    assert dict(offsets_df.collect()) == {
        0: [*range(10)],
        1: [*range(10)],
        2: [*range(4)],
    }


@pytest.mark.parametrize("job", [message_publish, publish_counts])
def test_job_fails_when_topic_is_not_writable(spark, awkward_dir, tmp_path, job):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        job(spark, awkward_dir, FolderTopic(str(tmp_path / "file" / "topic")))

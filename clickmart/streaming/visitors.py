"""Device-level streaming tables: sessions, recently viewed products and view-to-cart matches.

Events can arrive arbitrarily late, so none of these streams uses a watermark. Each micro-batch is
reduced first and then merged with only the stored rows or keyed state that it can affect.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    row_number,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from clickmart.functions.times import MINUTE, SECOND, floor_to
from clickmart.operators.events import decode_events, device_events, product_events
from clickmart.operators.joins import tiled_join
from clickmart.operators.pruning import batch_range_filter
from clickmart.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP,
    number_sessions,
    session_pieces,
)
from clickmart.schemas import CART_ADD, POSITION_COLUMNS, PRODUCT_VIEW, PURCHASE
from clickmart.session import cached, scratch_folder
from clickmart.sources.folders import AppendTable
from clickmart.sources.topics import Topic, local_topic
from clickmart.sources.upserts import UpsertTable
from clickmart.streaming.runner import Run, start_batches, start_stateful

LIVE_SESSION_SCHEMA = {
    "device_id": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
    "purchases": "bigint",
}

RECENT_VIEW_SCHEMA = {
    "device_id": "string",
    "position": "int",
    "product_id": "string",
    "last_viewed": "timestamp",
}

VIEW_TO_CART_SCHEMA = {
    "cart_partition": "bigint",
    "cart_offset": "bigint",
    "view_partition": "bigint",
    "view_offset": "bigint",
    "device_id": "string",
    "product_id": "string",
    "seconds_between": "double",
}

_PRODUCT_EVENT_SCHEMA = {
    "event_time": "timestamp",
    "device_id": "string",
    "product_id": "string",
    "collection": "string",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
}

_FIELDS = ["time_stamp", "device_id", "collection", "product_id"]

CART_LOOKBACK = 30 * MINUTE


def session_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``start_sessions``."""
    return UpsertTable(
        spark, f"{folder}/sessions", LIVE_SESSION_SCHEMA, ["session_start", "device_id"]
    )


def start_sessions(
    spark: SparkSession, topic: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Sessionize events by device. A late event may move a session start or merge two sessions."""
    table = session_table(spark, folder)

    def upsert_sessions(events: DataFrame, batch_id: str) -> None:
        purchases = count_if(col("collection") == PURCHASE).alias("purchases")
        with cached(
            session_pieces(events, count("*").alias("events"), purchases)
        ) as partial_sessions:
            starts = partial_sessions.select(
                timestamp_micros("first_at").alias("session_start")
            )
            range_filter = batch_range_filter(
                starts, "session_start", SESSION_GAP, until="session_end"
            )
            stored_sessions = table.read(
                partial_sessions.select("device_id").distinct(), range_filter
            )
            table.upsert(
                _session_changes(stored_sessions, partial_sessions),
                batch_id,
                gone="absorbed",
            )

    events = device_events(decode_events(topic.read_stream(spark), _FIELDS))
    return start_batches(
        events.select("device_id", "at", "collection"), upsert_sessions, run
    )


def _session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return sessions to upsert, plus superseded stored ones flagged ``absorbed`` for deletion."""
    stored_spans = stored_sessions.select(
        "device_id",
        unix_micros("session_start").alias("first_at"),
        unix_micros("session_end").alias("last_at"),
        "events",
        "purchases",
    )
    spans = number_sessions(
        partial_sessions.unionByName(stored_spans, allowMissingColumns=True)
    )
    session_window = Window.partitionBy(SESSION_KEYS)
    is_stored = isnull("piece")
    return spans.select(
        "device_id",
        timestamp_micros("first_at").alias("session_start"),
        timestamp_micros(F.max("last_at").over(session_window)).alias("session_end"),
        F.sum("events").over(session_window).alias("events"),
        F.sum("purchases").over(session_window).alias("purchases"),
        bool_or(~is_stored).over(session_window).alias("changed"),
        (row_number().over(session_window.orderBy("first_at")) == 1).alias("leads"),
        (is_stored & (col("first_at") > F.min("first_at").over(session_window))).alias(
            "absorbed"
        ),
    ).where("changed AND (leads OR absorbed)")


def stream_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic into device sessions and return them, including open sessions."""
    work_dir = work_dir or scratch_folder(spark, "sessions")
    start_sessions(
        spark, local_topic(data_dir), work_dir, Run.once(work_dir)
    ).awaitTermination()
    return session_table(spark, work_dir).read()


def recent_view_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table maintained by ``start_recently_viewed``."""
    return UpsertTable(
        spark, f"{folder}/recent_views", RECENT_VIEW_SCHEMA, ["device_id", "position"]
    )


def start_recently_viewed(
    spark: SparkSession, topic: Topic, folder: str, run: Run, size: int = 5
) -> StreamingQuery:
    """Maintain the ``size`` most recently viewed products for each device.

    The top-N list is the only state needed: an evicted product can only re-enter with a newer view.
    State is keyed by device, so a batch touches only the devices it contains. Each task reduces its
    views to top-N lists before the shuffle, so bot traffic does not skew the task holding its state.
    """

    def get_latest_views(views: pd.DataFrame) -> pd.DataFrame:
        sorted_views = views.sort_values(["at", "product_id"], ascending=[False, True])
        deduplicated = sorted_views.drop_duplicates(["device_id", "product_id"])
        return deduplicated.groupby("device_id", sort=False).head(size)

    def update_recent_views(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_views = list(zip(*state.get, strict=True)) if state.exists else []
        last_viewed = dict(previous_views)
        for views in batches:
            for product_id, viewed_at in zip(
                views["product_id"], views["at"].tolist(), strict=True
            ):
                last_viewed[product_id] = max(
                    viewed_at, last_viewed.get(product_id, viewed_at)
                )
        latest_views = sorted(
            last_viewed.items(), key=lambda view: (-view[1], view[0])
        )[:size]
        if latest_views != previous_views:
            product_ids, timestamps = map(list, zip(*latest_views, strict=True))
            state.update((product_ids, timestamps))
            yield pd.DataFrame(
                {"device_id": key, "products": [product_ids], "times": [timestamps]}
            )

    views = product_events(
        decode_events(topic.read_stream(spark), _FIELDS), PRODUCT_VIEW
    )
    views = views.select("device_id", "product_id", "at")
    state_schema = "products array<string>, times array<bigint>"
    changes = (
        views.mapInPandas(lambda batches: map(get_latest_views, batches), views.schema)
        .groupBy("device_id")
        .applyInPandasWithState(
            update_recent_views,
            f"device_id string, {state_schema}",
            state_schema,
            "update",
            "NoTimeout",
        )
        .selectExpr("device_id", "times", "posexplode(products) AS (place, product_id)")
        .withColumn("position", col("place") + 1)
        .withColumn("last_viewed", expr("timestamp_micros(times[place])"))
    )
    table = recent_view_table(spark, folder)
    return start_stateful(changes.select(*RECENT_VIEW_SCHEMA), table.upsert, run)


def stream_recently_viewed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the local topic and return each device's five most recently viewed products."""
    work_dir = work_dir or scratch_folder(spark, "recent-views")
    topic = local_topic(data_dir)
    start_recently_viewed(spark, topic, work_dir, Run.once(work_dir)).awaitTermination()
    return recent_view_table(spark, work_dir).read()


class CartMatches:
    """Cart additions joined to the device's views of the same product in the prior 30 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._events = UpsertTable(
            spark,
            f"{folder}/events",
            _PRODUCT_EVENT_SCHEMA,
            list(_PRODUCT_EVENT_SCHEMA),
        )
        self._pairs = AppendTable(spark, f"{folder}/view_to_cart", VIEW_TO_CART_SCHEMA)

    def add(self, events: DataFrame, batch_id: str) -> None:
        """Append the batch's new view-to-cart pairs, then upsert its events for later batches."""
        with cached(events) as new_events:
            join_keys = new_events.select("device_id", "product_id").distinct()
            stored_events = self._events.read(
                join_keys, batch_range_filter(new_events, "event_time", CART_LOOKBACK)
            )
            with cached(stored_events):
                new_cart_pairs = _pairs(
                    new_events, new_events.unionByName(stored_events)
                )
                self._pairs.append(
                    new_cart_pairs.unionByName(_pairs(stored_events, new_events)),
                    batch_id,
                )
            self._events.upsert(new_events, batch_id)

    def read(self) -> DataFrame:
        """Return all pairs, plus a row with null view columns per cart addition not yet matched."""
        pairs = self._pairs.read()
        cart_keys = ["cart_partition", "cart_offset"]
        unmatched = _select_join_side(self._events.read(), CART_ADD, "cart").join(
            pairs.select(cart_keys).distinct(), cart_keys, "left_anti"
        )
        return pairs.unionByName(unmatched.drop("cart_at"), allowMissingColumns=True)


def _select_join_side(events: DataFrame, event_type: str, prefix: str) -> DataFrame:
    return events.where(col("collection") == event_type).selectExpr(
        f"msg_partition AS {prefix}_partition",
        f"msg_offset AS {prefix}_offset",
        f"unix_micros(event_time) AS {prefix}_at",
        "device_id",
        "product_id",
    )


def _pairs(cart_source: DataFrame, view_source: DataFrame) -> DataFrame:
    """Join cart additions to views, using 30-minute buckets and tiling to limit device skew."""
    cart_bucket = floor_to(col("cart_at"), CART_LOOKBACK)
    carts = _select_join_side(cart_source, CART_ADD, "cart").withColumn(
        "half_hour", explode(array(cart_bucket - CART_LOOKBACK, cart_bucket))
    )
    views = _select_join_side(view_source, PRODUCT_VIEW, "view").withColumn(
        "half_hour", floor_to(col("view_at"), CART_LOOKBACK)
    )
    delay = col("cart_at") - col("view_at")
    return (
        tiled_join(carts, views, ["device_id", "product_id", "half_hour"])
        .where(delay.between(0, CART_LOOKBACK))
        .withColumn("seconds_between", delay / SECOND)
    )


def start_view_to_cart(
    spark: SparkSession, topic: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Maintain ``CartMatches`` in ``folder``, regardless of which side of a pair arrives first."""
    events = decode_events(topic.read_stream(spark), _FIELDS, keep=POSITION_COLUMNS)
    events = product_events(events, PRODUCT_VIEW, CART_ADD).select(
        *_PRODUCT_EVENT_SCHEMA
    )
    return start_batches(events, CartMatches(spark, folder).add, run)


def stream_view_to_cart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the local topic's cart additions with the views that preceded them."""
    work_dir = work_dir or scratch_folder(spark, "view-to-cart")
    topic = local_topic(data_dir)
    start_view_to_cart(spark, topic, work_dir, Run.once(work_dir)).awaitTermination()
    return CartMatches(spark, work_dir).read()

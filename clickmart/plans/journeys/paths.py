"""Path analysis: the sequences of event types within sessions.

A long-running bot session can produce a path too large for one task, so paths are stored as
fixed-length chunks. Sessions are counted by a fingerprint of their chunks, ties are broken chunk
by chunk, and only the top-N paths are reassembled.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    length,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickmart.functions.text import empty_as_null
from clickmart.operators.events import device_events
from clickmart.operators.joins import lookup
from clickmart.operators.sessions import (
    TIME_BUCKET_KEYS,
    SESSION_KEYS,
    number_sessions,
    with_time_bucket,
)
from clickmart.session import materialize, materialize_with_metrics, release
from clickmart.sources.tables import read_table

_FINGERPRINT_WORDS = 3


def common_paths(
    events: DataFrame, top_n: int = 100, chunk_length: int = 1024
) -> DataFrame:
    """Return the most common full paths, such as 'product_view>cart_add'.

    Consecutive events of the same type are collapsed into one step.
    """
    steps = materialize(_extract_path_steps(events), "steps")
    chunks = materialize(_chunk_paths(steps, chunk_length), "path-chunks")
    release(steps)
    paths, metrics = materialize_with_metrics(
        _counted(chunks), "paths", sessions=F.sum("sessions")
    )
    top_paths = paths.filter(
        col("fingerprint").isin(_select_top_fingerprints(paths, chunks, top_n))
    )
    sorted_chunks = sort_array(collect_list(struct("chunk", "text")))["text"]
    order_by = desc("sessions"), "path"
    return (
        chunks.join(broadcast(top_paths.drop("text")), SESSION_KEYS)
        .groupBy("fingerprint", "sessions", "devices")
        .agg(array_join(sorted_chunks, "").alias("path"))
        .select(
            row_number().over(Window.orderBy(*order_by)).alias("position"),
            "path",
            "sessions",
            "devices",
            try_divide("sessions", lit(metrics["sessions"] or 0)).alias("share"),
        )
    )


def _extract_path_steps(events: DataFrame) -> DataFrame:
    """Return the events where the event type (``kind``) changes within a time bucket.

    ``last_at`` is the bucket's last event time. ``written`` is the cumulative path length in
    characters within the bucket, including the current step.
    """
    event_type = coalesce(empty_as_null("collection"), lit("unknown")).alias("kind")
    bucket_window = Window.partitionBy(TIME_BUCKET_KEYS)
    ordered_window = bucket_window.orderBy("at", "kind")
    return (
        with_time_bucket(
            device_events(events).select("device_id", "at", event_type).distinct()
        )
        .withColumn("previous", lag("kind").over(ordered_window))
        .withColumn("last_at", F.max("at").over(bucket_window))
        .filter("kind IS DISTINCT FROM previous")
        .withColumn("written", F.sum(length("kind") + 1).over(ordered_window))
        .drop("previous")
    )


def _chunk_paths(steps: DataFrame, chunk_length: int) -> DataFrame:
    """Split each session's path into ``text`` chunks of up to ``chunk_length`` characters."""
    buckets = steps.groupBy(TIME_BUCKET_KEYS).agg(
        F.min("at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        min_by("kind", "written").alias("first_kind"),
        max_by("kind", "written").alias("last_kind"),
        F.max("written").alias("characters"),
    )
    session_window = Window.partitionBy(SESSION_KEYS).orderBy("first_at")
    is_repeated_step = col("first_kind") == lag("last_kind").over(session_window)
    # Each step is encoded as '>kind'; subtract 1 to drop the path's leading separator.
    offset = (
        F.sum(expr("characters - repeated")).over(session_window)
        - col("characters")
        - 1
    )
    bucket_offsets = (
        number_sessions(buckets)
        .withColumn(
            "repeated", when(is_repeated_step, length("first_kind") + 1).otherwise(0)
        )
        .select(*TIME_BUCKET_KEYS, "session_number", "repeated", offset.alias("origin"))
    )
    chunk_index_expr = (
        f"explode(sequence(start div {chunk_length}, (stop - 1) div {chunk_length}))"
    )
    fragment_expr = (
        f"substr(step, begin - start + 1, (chunk + 1) * {chunk_length} - begin)"
    )
    fragments = (
        lookup(steps, bucket_offsets, TIME_BUCKET_KEYS, "inner")
        .filter("written > repeated")
        .selectExpr(
            *SESSION_KEYS, "concat('>', kind) AS step", "origin + written AS stop"
        )
        .withColumn("start", expr("stop - length(step)"))
        .withColumn("chunk", expr(chunk_index_expr))
        .withColumn("begin", expr(f"greatest(start, chunk * {chunk_length})"))
        .withColumn("text", expr(fragment_expr))
    )
    sorted_fragments = sort_array(collect_list(struct("start", "text")))["text"]
    chunks = fragments.filter("chunk >= 0").groupBy(*SESSION_KEYS, "chunk")
    return chunks.agg(array_join(sorted_fragments, "").alias("text"))


def _counted(chunks: DataFrame) -> DataFrame:
    """Count sessions and devices per path, keeping its first chunk and an example session."""

    def hash_chunks(seed: int) -> Column:
        return F.hex(bit_xor(xxhash64(lit(seed), "chunk", "text")))

    return (
        chunks.groupBy(SESSION_KEYS)
        .agg(
            concat_ws("-", *map(hash_chunks, range(_FINGERPRINT_WORDS))).alias(
                "fingerprint"
            ),
            min_by("text", "chunk").alias("text"),
        )
        .groupBy("fingerprint", "text")
        .agg(
            count("*").alias("sessions"),
            count_distinct("device_id").alias("devices"),
            F.min(struct(*SESSION_KEYS)).alias("example"),
        )
        .select("fingerprint", "text", "sessions", "devices", "example.*")
    )


def _select_top_fingerprints(
    candidates: DataFrame, chunks: DataFrame, top_n: int
) -> list[str]:
    """Return the fingerprints of the top paths by descending session count, then by path text.

    Ties that span the top-N cutoff are broken iteratively by comparing the first chunk in which
    any of the tied paths differ.
    """

    def get_rank_key(path: Row) -> tuple:
        return path.sessions, path.text

    fingerprints = []
    while True:
        remaining = top_n - len(fingerprints)
        top_paths = candidates.orderBy(desc("sessions"), "text").take(remaining + 1)
        cutoff = (
            get_rank_key(top_paths[remaining]) if len(top_paths) > remaining else None
        )
        fingerprints += [
            path.fingerprint for path in top_paths if get_rank_key(path) != cutoff
        ]
        if cutoff is None or len(fingerprints) == top_n:
            return fingerprints
        candidates = candidates.filter(
            (col("sessions") == cutoff[0]) & (col("text") == cutoff[1])
        )
        candidates, metrics = materialize_with_metrics(
            candidates.drop("text"), "tied-paths", paths=count("*")
        )
        candidate_chunks = lookup(chunks, candidates, SESSION_KEYS, "left_semi")
        differs = (count("*") < metrics["paths"]) | (F.min("text") != F.max("text"))
        differing_chunks = (
            candidate_chunks.groupBy("chunk")
            .agg(differs.alias("differs"))
            .filter("differs")
        )
        tiebreak_chunks = chunks.filter(
            col("chunk") == differing_chunks.agg(F.min("chunk")).first()[0]
        )
        candidates = candidates.join(
            tiebreak_chunks.drop("chunk"), SESSION_KEYS, "left"
        ).fillna("", "text")


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most common sequences of event types across sessions."""
    return common_paths(read_table(spark, data_dir, "raw_events"))

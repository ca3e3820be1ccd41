"""Pack documents into fixed-length training sequences, splitting only those that do not fit.

Best-fit decreasing depends only on lengths, so it runs on a length histogram whose size is
independent of the corpus. Each piece is then assigned a slot by its rank among equal-length pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from clickmart.llm.arrays import lengths_to_offsets, ranges
from clickmart.llm.numbering import section_count, with_rank
from clickmart.llm.tokens import ID_TYPE, BatchEncoder, default_tokenizer_path
from clickmart.llm.words import text_slices
from clickmart.session import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _PickleByValue:
    """Wrap ``value`` to unpickle without clickmart installed, as broadcasts use plain pickle."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def tokenize_and_split(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), its ``start`` token offset in the document, its
    ``length`` and its ``ids`` as little-endian 32-bit integers. Only a document's first piece can
    be shorter than ``capacity``.

    Null or empty text yields only ``end_id``, and long text is never truncated. Rows are processed
    independently, so duplicate rows produce duplicate pieces and null ids pass through. Other
    columns are ignored, and empty input produces empty output.
    """
    encoder = BatchEncoder(tokenizer_path or default_tokenizer_path())
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing from a histogram of piece lengths.

    Sequences with the same layout form one run and are filled together. Each length adds at most
    two runs and visits each run at most once, so the plan size is bounded by the capacity alone.
    """
    if any(not 0 < (length or 0) <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    # Runs are (free space, first sequence, sequence count), sorted by ascending free space.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            free_space, first_seq, n_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - n_placed)
            n_filled = min(n_seqs, (count - n_placed) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    n_placed + n_filled * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            n_placed += n_filled * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, n_filled))
            if n_filled < n_seqs:
                insort(runs, (free_space, first_seq + n_filled, n_seqs - n_filled))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; a null or out-of-range length raises
    ``ValueError``. Every row gets its own slot, and equal lengths are ranked deterministically by
    row values. Other columns are kept; existing ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=SlotRange._fields)
    )

    # Salt each length in proportion to its frequency to avoid skew, mainly from full-length pieces.
    rows_per_section = max(1, sum(histogram.values()) // section_count(pieces))
    sections = slots.groupBy("length").agg(
        ceil(F.max("end_rank") / rows_per_section).alias("n")
    )
    nested = pieces.select("length", struct("*").alias("row"))
    salted = nested.join(broadcast(sections), "length").select(
        "length", "row", pmod(xxhash64("row.doc_id", "row.piece"), "n").alias("section")
    )
    ranked = with_rank(salted, ["length"], ["row.doc_id", xxhash64(to_json("row"))])
    return (
        ranked.join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (lengths_to_offsets(ends - starts) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        }
    )

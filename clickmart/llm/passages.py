"""Deduplicate passages across documents with Aho-Corasick automata, keeping the earliest copy.

Scanning the corpus against every part of one growing dictionary would be quadratic. Instead,
documents are hashed into small shards, and each shard's automata get only the relevant passages:

1. Identical windows share an *anchor* (minimizer), the minimum hash of their shorter n-grams. Only
   about one window in eighteen has a new anchor, so a small shuffle rules out most of the corpus.
2. Windows with a shared anchor are fingerprinted and deduplicated within each shard. Confirmed
   duplicates are annotated with their first occurrence.
3. Runs of duplicate windows are extracted from that first document as passages.
4. Each shard compiles its passages into automata and scans all its documents with them.

Only exact word-for-word matches are removed. Texts are shuffled once, and every step reuses that
shuffle. Each key has at most one row per shard, however frequent the passage.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from clickmart.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    ranges,
    to_single_array,
)
from clickmart.llm.words import SLICE_BYTES, PhraseHasher, Words
from clickmart.operators.joins import lookup

# Shards emit words in pages of this many windows, once per page however many runs reference it.
_PAGE_WINDOWS = 256
# An automaton uses about 80 bytes of memory per byte of passage text.
_AUTOMATON_BYTES = 2**20
_BYTES_PER_ROW = 64

_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_ANCHORS_SCHEMA = "anchor bigint, shard int, recurs boolean"
_WINDOWS_SCHEMA = (
    "fingerprint bigint, doc_id bigint, place int, opens boolean, recurs boolean"
)
_RUNS_SCHEMA = "shard int, first_doc bigint, page int, skipped int, length int"
_PAGES_SCHEMA = "home int, page int, words string"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed array<struct<start:bigint,end:bigint>>"
)


def remove_repeated_passages(
    documents: DataFrame, window_size: int = 50, shard_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Remove every run of ``window_size`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_words``,
    ``n_removed``, and the ``removed`` spans as end-exclusive word positions. Words are split on
    ASCII whitespace and compared exactly. A word is removed with its trailing whitespace; all
    other text is preserved. Matching runs on the original input, not the text left after removal.

    Null and empty texts have no words and are kept. Texts of any length are searched in full.
    Passages repeated only within a document, or across rows with the same id, are kept. Rows with
    a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
    n_shards = math.ceil((texts.agg(total_bytes).first()[0] or 1) / shard_bytes)

    def assign_shard(id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(n_shards)).cast("int")

    sharded = texts.withColumn("shard", assign_shard("doc_id")).groupBy("shard")

    anchors = sharded.applyInArrow(
        lambda key, docs: _extract_anchors(key, docs, window_size), _ANCHORS_SCHEMA
    )
    in_other_shards = count("*").over(Window.partitionBy("anchor")) > 1
    shared_anchors = anchors.withColumn(
        "recurs", col("recurs") | in_other_shards
    ).filter("recurs")

    windows = sharded.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        lambda docs, anchors: _find_candidate_windows(docs, anchors, window_size),
        _WINDOWS_SCHEMA,
    )
    duplicates = _with_first_occurrence(windows).filter("recurs OR first_doc < doc_id")
    runs = (
        duplicates.withColumn("shard", assign_shard("doc_id"))
        .select("shard", "place", "opens", "first_doc", "first_place")
        .groupBy("shard")
        .applyInArrow(
            lambda key, windows: _merge_consecutive_windows(key, windows, window_size),
            _RUNS_SCHEMA,
        )
        .withColumn("home", assign_shard("first_doc"))
    )

    page_keys = runs.select("home", "page").distinct()
    pages = sharded.cogroup(page_keys.groupBy("home")).applyInArrow(
        lambda docs, page_keys: _extract_pages(docs, page_keys, window_size),
        _PAGES_SCHEMA,
    )
    words = F.slice(split("words", " "), col("skipped") + 1, col("length"))
    passages = lookup(runs, pages, ["home", "page"], "inner").select(
        "shard", "first_doc", array_join(words, " ").alias("passage")
    )
    return sharded.cogroup(passages.groupBy("shard")).applyInArrow(
        _remove_passages, _RESULT_SCHEMA
    )


def _with_first_occurrence(windows: DataFrame) -> DataFrame:
    by_fingerprint = Window.partitionBy("fingerprint").orderBy("doc_id")
    frame = by_fingerprint.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return windows.withColumns(
        {
            "first_doc": first("doc_id").over(frame),
            "first_place": first("place").over(frame),
        }
    )


class _Shard:
    """A shard's documents, sorted so that word positions (``place``) are stable across steps."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = documents["doc_id"].to_numpy()
        self.texts = to_single_array(documents["text"])
        self.words = Words(self.texts)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, positions, side="right") - 1


def _extract_anchors(key: tuple, documents: pa.Table, window_size: int) -> pa.Table:
    """Return the shard's distinct anchors; ``recurs`` flags those in several of its documents."""
    shard = _Shard(documents)
    rows, positions = shard.words.windows(window_size)
    anchors = _window_minimizers(positions, PhraseHasher(shard.words), window_size)
    occurrences = pa.table({"anchor": anchors, "id": shard.ids[rows]})
    id_ranges = occurrences.group_by("anchor", use_threads=False).aggregate(
        [("id", "min"), ("id", "max")]
    )
    return pa.table(
        {
            "anchor": id_ranges["anchor"],
            "shard": pa.repeat(key[0], len(id_ranges)),
            "recurs": pc.less(id_ranges["id_min"], id_ranges["id_max"]),
        }
    )


def _find_candidate_windows(
    documents: pa.Table, shared_anchors: pa.Table, window_size: int
) -> pa.Table:
    """Return the first occurrence in the shard of each distinct window with a shared anchor.

    A window starts a passage (``opens``) unless it and its predecessor only ever occur together
    in this shard. So wherever one window of a passage occurs in the shard, the whole passage does.
    """
    shard = _Shard(documents)
    hasher = PhraseHasher(shard.words)
    rows, positions = shard.words.windows(window_size)
    is_candidate = pc.is_in(
        _window_minimizers(positions, hasher, window_size), shared_anchors["anchor"]
    )
    candidates = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    rows = rows[candidates]
    positions = positions[candidates]
    fingerprints, first_idx, group_ids, counts = np.unique(
        hasher.hashes(positions, window_size).view(np.int64),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )

    def varies_in_group(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                group_ids[values != values[first_idx][group_ids]],
                minlength=len(first_idx),
            )
            > 0
        )

    has_prev = _increments_by(positions, 1) & _increments_by(rows, 0)
    prev_group = np.where(has_prev, np.roll(group_ids, 1), -1)
    return pa.table(
        {
            "fingerprint": fingerprints,
            "doc_id": shard.ids[rows[first_idx]],
            "place": positions[first_idx].astype(np.int32),
            "opens": varies_in_group(prev_group)
            | ~has_prev[first_idx]
            | (counts[prev_group[first_idx]] != counts),
            "recurs": varies_in_group(shard.ids[rows]),
        }
    )


def _merge_consecutive_windows(
    key: tuple, duplicates: pa.Table, window_size: int
) -> pa.Table:
    """Merge windows that are consecutive both in this shard and on a page of the first document."""
    duplicates = duplicates.sort_by("place")
    first_doc, first_position = (
        duplicates[name].to_numpy() for name in ("first_doc", "first_place")
    )
    page, page_offset = np.divmod(first_position, np.int32(_PAGE_WINDOWS))
    extends_run = (
        _increments_by(duplicates["place"].to_numpy(), 1)
        & ~duplicates["opens"].to_numpy()
    )
    extends_run &= (
        _increments_by(first_doc, 0)
        & _increments_by(page, 0)
        & _increments_by(page_offset, 1)
    )
    run_starts = np.flatnonzero(~extends_run)
    lengths = np.diff(run_starts, append=len(duplicates)) + window_size - 1
    return pa.table(
        {
            "shard": pa.repeat(key[0], len(run_starts)),
            "first_doc": first_doc[run_starts],
            "page": page[run_starts],
            "skipped": page_offset[run_starts],
            "length": lengths.astype(np.int32),
        }
    )


def _extract_pages(
    documents: pa.Table, page_keys: pa.Table, window_size: int
) -> pa.Table:
    """Return the words of each requested page, joined by spaces."""
    words = _Shard(documents).words.values
    starts = page_keys["page"].to_numpy().astype(np.int64) * _PAGE_WINDOWS
    lengths = np.minimum(_PAGE_WINDOWS + window_size - 1, len(words) - starts)
    page_words = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), words.take(ranges(starts, lengths))
    )
    return page_keys.append_column("words", pc.binary_join(page_words, " "))


def _remove_passages(documents: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove all occurrences of each passage from documents after the first that contains it."""
    shard = _Shard(documents)
    coverage_deltas = np.zeros(len(shard.words.values) + 1, np.int64)
    for starts, ends, first_doc in _find_occurrences(shard.words.values, passages):
        rows = shard.row_at(starts)
        is_duplicate = (ends <= shard.words.bounds[rows + 1]) & (
            first_doc < shard.ids[rows]
        )
        np.add.at(coverage_deltas, starts[is_duplicate], 1)
        np.add.at(coverage_deltas, ends[is_duplicate], -1)
    return _remove_words(shard, np.cumsum(coverage_deltas[:-1]) > 0)


def _window_minimizers(
    positions: np.ndarray, hasher: PhraseHasher, window_size: int
) -> np.ndarray:
    """Return the minimum n-gram hash in each window, where n is a third of the window size."""
    ngram_size = max(1, window_size // 3)
    ngrams_per_window = window_size - ngram_size + 1
    starts = np.arange(positions[-1] + ngrams_per_window if len(positions) else 0)
    min_hashes = hasher.hashes(starts, ngram_size).view(np.int64)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes[positions]


def _increments_by(values: np.ndarray, step: int) -> np.ndarray:
    """Flag values equal to the previous value plus ``step``. The first flag is always false."""
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1] + step
    return mask


def _find_occurrences(
    words: pa.Array, passages: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start, end and first document of every passage match in ``words``, per automaton.

    Every word in the text and passages is surrounded by spaces, so only whole words match.
    Both are decoded as Latin-1, so string positions equal byte offsets.
    """
    distinct = passages.group_by("passage", use_threads=False).aggregate(
        [("first_doc", "min")]
    )
    patterns = [
        b" %b " % passage
        for passage in distinct["passage"].cast(pa.binary()).to_pylist()
    ]
    lengths = np.array([pattern.count(b" ") - 1 for pattern in patterns])
    first_docs = distinct["first_doc_min"].to_numpy()
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    text = (b" %b " % joined.cast(pa.binary())[0].as_py()).decode("latin-1")
    space_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    for chunk in slices_by_size(
        np.array([*map(len, patterns)], np.int64), _AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(patterns[chunk], chunk.start):
            automaton.add_word(pattern.decode("latin-1"), pattern_id)
        automaton.make_automaton()
        matches = np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        ends = np.searchsorted(space_offsets, matches[0::2])
        pattern_ids = matches[1::2]
        yield ends - lengths[pattern_ids], ends, first_docs[pattern_ids]


def _remove_words(shard: _Shard, is_removed: np.ndarray) -> pa.Table:
    bounds = shard.words.bounds
    n_removed = np.diff(lengths_to_offsets(is_removed)[bounds])
    texts = shard.texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        text = texts[row]
        drop_mask = is_removed[bounds[row] : bounds[row + 1]]
        indent = text[: len(text) - len(text.lstrip())]
        texts[row] = indent + b"".join(
            compress(_WORD_AND_SPACE.findall(text), (~drop_mask).tolist())
        )
        edges = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)).tolist()
        spans[row] = list(zip(edges[0::2], edges[1::2], strict=True))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.table(
        {
            "doc_id": shard.ids,
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": shard.words.counts,
            "n_removed": n_removed,
            "removed": pa.array(spans, pa.list_(span_type)),
        }
    )

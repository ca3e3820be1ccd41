"""Document quality scoring with an ordinal regression model trained on hashed text features."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, xxhash64

from clickmart.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    splitmix64_mix,
    to_single_array,
)
from clickmart.llm.ordinal import SparseRows, fit_ordinal
from clickmart.llm.tables import deduplicate_by_key
from clickmart.llm.words import Words, string_hashes, text_slices
from clickmart.session import materialize, release

NUM_FEATURES = 2**18

_FEATURES_SCHEMA = "doc_id bigint, grade int, features array<int>, values array<float>"
_ENTRIES_PER_BATCH = 2**19
_SATURATION_RATE = 1 / 100
# Added to the word count to smooth term frequencies, so one word cannot dominate a short text.
_PADDING_WORDS = 50
_STEM_LENGTHS = (4, 6)
# Scale of a weight's prior per unit of evidence.
_PRIOR_SCALE = 8.0
# Minimum evidence for features in most texts: presence says little, but frequency may matter.
_EVIDENCE_IF_COMMON = 0.5

# Maps each byte to its word-shape class. Non-ASCII bytes are treated as lowercase letters.
_BYTE_SHAPES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature, and the ascending score thresholds between grades."""

    weights: np.ndarray
    thresholds: tuple[float, ...]


def training_sample(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 2**23,
    seed: int = 0,
) -> pa.Table:
    """Collect a reproducible random sample of the rated documents, sorted by id.

    Features are computed on the executors. The sample is capped at ``max_rows`` documents and
    ``max_features`` feature entries in total.
    """
    grades = ratings.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    order = xxhash64("doc_id", lit(seed)), "doc_id"
    sampled = (
        texts.select("doc_id").join(grades, "doc_id").orderBy(*order).limit(max_rows)
    )
    rated = texts.join(broadcast(sampled), "doc_id")
    featurized = materialize(
        rated.mapInArrow(_featurize_batches, _FEATURES_SCHEMA), "rated"
    )
    sizes = (
        featurized.selectExpr("doc_id", "size(features) AS size")
        .orderBy(*order)
        .limit(max_rows)
    )
    totals = sizes.select(
        "doc_id", F.sum("size").over(Window.orderBy(*order)).alias("total")
    )
    within_budget = broadcast(totals.filter(col("total") <= max_features))
    sample = featurized.join(within_budget, "doc_id", "left_semi").toArrow()
    release(featurized)
    return sample.sort_by("doc_id")


def fit_quality_model(
    documents: DataFrame, ratings: DataFrame, levels: int, **sample_options: int
) -> QualityModel:
    """Fit a model to ``ratings``, which map ``doc_id`` to a ``grade`` from 0 to ``levels`` - 1.

    Trains on the bounded ``training_sample``, to which ``sample_options`` are forwarded.

    Null or out-of-range grades and ratings of missing or wordless documents are ignored. A document
    with multiple ratings gets its lowest grade, and duplicate ids resolve to the text that sorts
    first. With no ratings, the model predicts the top grade for every text.
    """
    if levels < 2:
        raise ValueError("There must be at least two grades")
    ratings = ratings.filter(col("grade").between(0, levels - 1))
    batches = _to_training_batches(
        training_sample(documents, ratings, **sample_options)
    )
    weights, thresholds = fit_ordinal(batches, levels, _prior_scale(batches, levels))
    return QualityModel(weights, tuple(thresholds.tolist()))


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept`` columns, without a shuffle.

    ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the top
    grade. ``kept`` is true when that probability is at least ``min_probability``.

    No rows are dropped, and identical texts get identical results. Null or wordless texts get grade
    0 with probability 1; all others are scored without truncation. Existing columns are preserved,
    except that any with the same name as an output column is overwritten.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in text_slices(texts):
            rows = text_features(texts[chunk])
            scores[chunk] = np.where(
                rows.counts > 0, rows.scores(weights.value), -np.inf
            )
        return pa.array(scores)

    score = score_texts("text")
    tail_probs = [1 / (1 + exp(threshold - score)) for threshold in model.thresholds]
    tail_prob = tail_probs[min_grade - 1]
    return documents.withColumns(
        {
            "expected_grade": sum(tail_probs),
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed term, word-shape and repetition features from each text.

    Words are lowercased, stripped of surrounding punctuation and weighted by term frequency, capped
    at 1% so that common words do not outweigh informative ones. Stems (fixed-length prefixes) are
    weighted the same way and generalize to unseen inflections and compounds. Word shapes, such as
    ``Aaa.`` or ``AA!!``, and repetition buckets use the square root of their relative frequency.
    """
    words = Words(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    word_rows = np.repeat(np.arange(len(texts)), words.counts)

    def count_features(
        row_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            row_ids * NUM_FEATURES + hashes.view(np.int64) % NUM_FEATURES,
            return_counts=True,
        )

    def relative_freq(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts / words.counts[keys // NUM_FEATURES]

    def saturated_freq(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        padded_lengths = words.counts[keys // NUM_FEATURES] + _PADDING_WORDS
        return np.minimum(counts / padded_lengths / _SATURATION_RATE, 1)

    normalized = pc.ascii_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    word_lengths = pc.utf8_length(normalized).to_numpy()[codes]

    def count_stems(length: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64_mix(
            string_hashes(pc.utf8_slice_codeunits(normalized, 0, length))
        )
        return count_features(
            word_rows[word_lengths >= length], hashes[codes[word_lengths >= length]]
        )

    term_keys, term_counts = count_features(word_rows, string_hashes(normalized)[codes])
    term_groups = [(term_keys, term_counts), *map(count_stems, _STEM_LENGTHS)]
    shapes = count_features(word_rows, _shape_hashes(encoded.dictionary)[codes])
    # Bucket each word by sqrt(repeat count / words in the text), in steps of 0.1.
    bucket_hashes = splitmix64_mix(
        (10 * np.sqrt(relative_freq(term_keys, term_counts - 1))).astype(np.uint64)
    )
    repeats = count_features(
        np.repeat(term_keys // NUM_FEATURES, term_counts),
        np.repeat(bucket_hashes, term_counts),
    )

    style_groups = [shapes, repeats]
    keys = np.concatenate([group_keys for group_keys, _ in term_groups + style_groups])
    values = np.concatenate(
        [saturated_freq(*group) for group in term_groups]
        + [np.sqrt(relative_freq(*group)) for group in style_groups]
    )
    order = np.argsort(keys, kind="stable")
    row_ids, features = np.divmod(keys[order], NUM_FEATURES)
    counts = np.bincount(row_ids, minlength=len(texts))
    return SparseRows(
        counts, features.astype(np.int32), values[order].astype(np.float32)
    )


def _shape_hashes(words: pa.StringArray) -> np.ndarray:
    """Hash the shape classes of the first two and last two bytes of each word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    data = np.frombuffer(data_buffer, np.uint8)
    first, last = offsets[:-1], offsets[1:] - 1
    shape = np.zeros(len(words), np.uint64)
    for position in (first, first + 1, last - 1, last):
        shape = (shape << np.uint64(8)) | _BYTE_SHAPES[
            data[np.clip(position, first, last)]
        ]
    return splitmix64_mix(shape)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            rows = text_features(batch["text"][chunk])
            offsets = lengths_to_offsets(rows.counts)
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "grade": batch["grade"][chunk],
                "features": pa.ListArray.from_arrays(offsets, rows.features),
                "values": pa.ListArray.from_arrays(offsets, rows.values),
            }
            yield pa.record_batch(columns).filter(rows.counts > 0)


def _to_training_batches(sample: pa.Table) -> list[tuple[SparseRows, np.ndarray]]:
    features = to_single_array(sample["features"])
    values = to_single_array(sample["values"])
    counts = features.value_lengths().to_numpy()
    grades = sample["grade"].to_numpy()

    def slice_rows(chunk: slice) -> SparseRows:
        flattened = (
            column[chunk].flatten().to_numpy() for column in (features, values)
        )
        return SparseRows(counts[chunk], *flattened)

    return [
        (slice_rows(chunk), grades[chunk])
        for chunk in slices_by_size(counts, _ENTRIES_PER_BATCH)
    ]


def _prior_scale(
    batches: list[tuple[SparseRows, np.ndarray]], levels: int
) -> np.ndarray:
    """Scale each weight's prior by how much its feature's frequency differs between adjacent grades.

    Most words carry no quality signal and would otherwise cause overfitting. Uses the log-count
    ratio of Wang and Manning, "Baselines and Bigrams" (2012), minus two standard errors.
    """
    counts = np.zeros((levels, NUM_FEATURES))
    for rows, grades in batches:
        np.add.at(counts, (np.repeat(grades, rows.counts), rows.features), 1)
    counts = counts[counts.any(axis=1)]
    is_common = 2 * counts.sum(axis=0) > sum(len(grades) for _, grades in batches)
    evidence = is_common * _EVIDENCE_IF_COMMON
    for lower, upper in zip(counts[:-1], counts[1:], strict=True):
        lower_share = lower.sum() / (lower.sum() + upper.sum())
        lower = lower + lower_share
        upper = upper + 1 - lower_share
        log_ratio = np.abs(
            np.log(lower / lower_share) - np.log(upper / (1 - lower_share))
        )
        evidence = np.maximum(evidence, log_ratio - 2 * np.sqrt(1 / lower + 1 / upper))
    return _PRIOR_SCALE * evidence

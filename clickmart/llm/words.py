"""Vectorized word splitting and n-gram hashing for batches of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clickmart.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    ranges,
    splitmix64_mix,
    to_single_array,
)

# Texts are processed in slices of about this size, regardless of Spark's batch size.
SLICE_BYTES = 2 * 2**20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a column into slices of whole texts to limit memory use."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words:
    """The flattened words of a batch of texts, split on ASCII whitespace. Null texts have no words.

    Text ``i`` has ``counts[i]`` words, starting at offset ``bounds[i]`` in ``values``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        parts = pc.ascii_split_whitespace(
            to_single_array(texts).cast(pa.string()).fill_null("")
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        self.values = parts.values.filter(is_word)
        self.bounds = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``width``-word window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), ranges(
            self.bounds[:-1], counts
        )


class PhraseHasher:
    """A rolling hash of any word n-gram in constant time. Hashes are consistent across batches."""

    def __init__(self, words: Words):
        encoded = words.values.dictionary_encode()
        terms = string_hashes(encoded.dictionary)[encoded.indices.to_numpy()]
        terms *= np.cumprod(np.full(len(terms), _BASE, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._rewind = np.cumprod(np.full(len(terms), _BASE_INVERSE, np.uint64))

    def hashes(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return the 64-bit hashes of the ``width``-word phrases that begin at ``starts``."""
        return splitmix64_mix(
            (self._sums[starts + width] - self._sums[starts]) * self._rewind[starts]
        )

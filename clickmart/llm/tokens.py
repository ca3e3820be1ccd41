"""Batch tokenization of texts using a ``tokenizers`` file."""

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickmart.llm.arrays import lengths_to_offsets, ranges

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 150
_PARTS_PER_CALL = 512
_MODEL_EXTRAS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class BatchEncoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across word boundaries, so each distinct word is
    encoded once and cached. Other tokenizers encode whole texts. The tokenizer file is read when
    the encoder is constructed, so executors do not need a copy.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._token_bytes = _token_bytes(json.loads(self._definition))
        self._by_word = self._token_bytes is not None
        self._loaded: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        parts, text_offsets = (
            _split_at_word_boundaries(texts)
            if self._by_word
            else (texts, np.arange(len(texts) + 1))
        )
        distinct = parts.dictionary_encode()
        encoded = self._encoded(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        codes = distinct.indices.to_numpy()
        indices = ranges(lengths_to_offsets(lengths)[codes], lengths[codes])
        return (
            np.frombuffer(b"".join(encoded), ID_TYPE)[indices],
            lengths_to_offsets(lengths[codes])[text_offsets],
        )

    def _encoded(self, parts: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, parts))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        tokenize = self._word_ids if self._by_word else self._text_ids
        for start in range(0, len(cache_misses), _PARTS_PER_CALL):
            indices = cache_misses[start : start + _PARTS_PER_CALL]
            texts = [parts[i].decode(errors="replace") for i in indices]
            for i, ids in zip(indices, tokenize(texts), strict=True):
                encoded[i] = self._known[parts[i]] = ids
                self._known_bytes += len(parts[i]) + len(ids) + _BYTES_PER_ENTRY
        # Common words are cached early, so evict the newest entries first.
        if self._known_bytes > _MAX_CACHE_BYTES:
            while self._known_bytes > _MAX_CACHE_BYTES * 3 // 4:
                self._known_bytes -= (
                    sum(map(len, self._known.popitem())) + _BYTES_PER_ENTRY
                )
        return encoded

    def _text_ids(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, ID_TYPE).tobytes()

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in one call, then split the ids per word using token byte lengths."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = np.array(
            self._tokenizer.encode_batch_fast([words], **options)[0].ids, ID_TYPE
        )
        word_offsets = lengths_to_offsets(
            np.array([len(word.encode()) for word in words])
        )
        splits = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets)
            * ID_TYPE.itemsize
        )
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise(splits.tolist()))

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless the tokenizer is lossless and splits on words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and not any(map(definition["model"].get, _MODEL_EXTRAS))
        and all(char in definition["model"]["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token["content"]) for token in added_tokens)
    )
    if not is_plain_byte_level:
        return None
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_at_word_boundaries(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries; return the parts and per-text offsets into them.

    Splits before a space or newline that follows non-whitespace, and before a period or comma that
    follows a lowercase ASCII letter. UTF-8 encodes non-ASCII whitespace as C2 plus one byte, or E1
    to E3 plus two bytes, so no split is made after any character with those lead bytes.
    """
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[3:-1] = (
        ((data[3:] == 0x20) | (data[3:] == 0x0A))
        & (data[2:-1] > 0x20)
        & (data[1:-2] != 0xC2)
        & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
    )
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_boundary[1:-1] |= (
        is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return parts, np.searchsorted(boundaries, offsets)

"""Tests comparing tokenization with the reference tokenizer, and packing with naive best-fit."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickmart.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from clickmart.llm.queries import best_fit_packing
from clickmart.llm.tables import read_corpus
from clickmart.llm.tokens import BatchEncoder, default_tokenizer_path
from tests.llm.samples import random_words, texts_table


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def gapless_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    parts = [
        *" \n\t\r\x0b\x1c\x00\x85\xa0é😀'’.1a",
        "  ",
        " ",
        " ",
        "'s",
        "the",
        "a.",
        ",",
    ]
    parts += [
        "<|endoftext|>",
        "\n\n",
        "語",
        *map(chr, (0x1680, 0x2003, 0x2028, 0x3000)),
    ]
    rng = random.Random(4)
    path = str(Path(default_tokenizer_path()).with_name(name))
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    encoder = BatchEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for batch in (pa.array([*texts, None])[3:], pa.array([None, ""]), pa.array(["a"])):
        batch_ids, offsets = encoder.encode(batch)
        for text, ids in zip(
            batch.to_pylist(), np.split(batch_ids, offsets[1:-1]), strict=True
        ):
            assert (
                ids.tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )


def test_histogram_plan_matches_best_fit_decreasing():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.randint(1, 40)
        length_choices = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(length_choices, k=rng.randrange(120))
        placements = [
            (
                slots.first_sequence + sequence,
                slots.first_offset + n * slots.length,
                slots.length,
            )
            for slots in plan_slots(Counter(lengths), capacity)
            for rank in range(slots.end_rank - slots.first_rank)
            for sequence, n in [divmod(rank, slots.per_sequence)]
        ]
        assert gapless_loads(placements) == best_fit_loads(lengths, capacity)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(6)
    assert (
        len(plan_slots({n: rng.randrange(2 * 10**9) for n in range(1, 1025)}, 1024))
        < 10_000
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({length: 1}, 8)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, " ".join(random_words(n, n % 9))) for n in range(80)]
    rows += [
        (None, "no id"),
        (90, None),
        (91, " the" * 15),
        (92, " the" * 20_000),
        *rows[:9],
    ]
    pieces = tokenize_and_split(texts_table(spark, rows), 16, end_id=2)
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS rank", "2 AS offset", "3 AS row"), 16
    )
    actual = packed.collect()
    assert Counter(row[:5] for row in actual) == Counter(expected_pieces(rows, 16))
    loads = gapless_loads([(row.sequence_id, row.offset, row.length) for row in actual])
    assert loads == best_fit_loads([row.length for row in actual], 16)
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    for row in actual:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        assert (row["rank"], row["row"]) == (1, 3)


def test_corpus_packing_matches_best_fit_decreasing(spark, sample_dir):
    rows = (
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    actual = best_fit_packing(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    loads = gapless_loads([(row.sequence_id, row.offset, row.length) for row in actual])
    assert loads == best_fit_loads([row.length for row in actual], 1024)

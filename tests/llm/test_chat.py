"""Tests for lossless round-tripping of formatted conversations. All chat turns are synthetic."""

import random
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col

from clickmart.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from clickmart.llm.tables import SCHEMAS, read_corpus
from tests.llm.samples import is_native, physical_plan, table

CHAT_ML = ChatTemplate(
    "<|bos|>", "<|im_start|>", "<|im_sep|>", "<|im_more|>", "<|im_end|>"
)


def turns_table(spark, rows):
    return table(spark, SCHEMAS["conversations"], rows)


def test_groups_consecutive_turns_by_role_and_escapes_markers(spark):
    rows = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "a</s>\\"),
        (1, 1, "assistant", "😀"),
    ]
    example = format_conversations(turns_table(spark, rows)).first()
    assert example.formatted == (
        "<s>[INST]user[/INST]a<\\/s>\\</s>[INST]assistant[/INST]😀[SEP]b</s>"
    )
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        "😀",
        "b",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_ML])
def test_edge_case_conversations_round_trip(spark, template):
    rng, markers = random.Random(3), astuple(template)
    fragments = [*markers, *(m[0] for m in markers), *(m[1:] for m in markers)]
    fragments += ["\\", "\\", "\n", "😀$1"]
    roles = ["user", "assistant", "assistant", "tool", None, markers[2]]

    def make_turn(conv_id: int) -> tuple:
        text = "".join(rng.choices(fragments, k=rng.randrange(9)))
        turn_index = rng.choice([None, *range(6)])
        return (
            conv_id,
            turn_index,
            rng.choice(roles),
            rng.choice([text, text, text, None]),
        )

    rows = [make_turn(rng.randrange(60)) for _ in range(600)] + [
        make_turn(99) for _ in range(3000)
    ]
    rows += [*rows[:20], (98, 0, "assistant", markers[4] * 30_000)]
    examples = format_conversations(
        turns_table(spark, [*rows, (None, 0, "user", "")]), template
    )
    formatted = col("formatted")
    parsed_rows = examples.select(
        "conv_id",
        parse_turns(formatted, template),
        extract_trained_text(formatted, col("loss_spans"), template),
    ).collect()
    assert sorted(row.conv_id for row in parsed_rows) == sorted(
        {row[0] for row in rows}
    )
    for conv_id, turns, trained_text in parsed_rows:
        input_turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in input_turns
        )
        assert [tuple(turn) for turn in turns] == [row[2:] for row in sorted_turns]
        assert trained_text == "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )


def test_splits_long_conversation_into_parts(spark):
    turns = turns_table(spark, [(1, n, "user", str(n)) for n in range(5)])
    parts = format_conversations(turns, turns_per_part=2)
    texts = parts.select("part", parse_turns(col("formatted"))["text"])
    assert dict(texts.collect()) == {0: ["0", "1"], 1: ["2", "3"], 2: ["4"]}


def test_formatting_is_native_and_shuffles_once(spark, sample_dir):
    examples = format_conversations(read_corpus(spark, sample_dir, "conversations"))
    assert is_native(examples) and physical_plan(examples).count("Exchange") == 1


def test_empty_input_returns_no_examples(spark):
    assert format_conversations(turns_table(spark, [])).collect() == []


@pytest.mark.parametrize("marker", ["<", "<s>>", "a[b", "<\\s>"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(next_turn=marker)

"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from clickmart.llm.expressions import bind, extract_spans, prefix_scan
from clickmart.operators.ranking import nulls_last


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of ``<s>[INST]role[/INST]text[SEP]more text</s>[INST]role...``.

    A control string inside a text gets a backslash after its first character, so no tokenizer can
    take it for a marker. One that already has backslashes there gets one more, which makes the
    escape reversible and leaves every other backslash alone.
    """

    begin: str = "<s>"
    open_role: str = "[INST]"
    close_role: str = "[/INST]"
    next_turn: str = "[SEP]"
    end_block: str = "</s>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        tails = "".join(marker[1:] for marker in markers)
        has_prefix_overlap = any(a.startswith(b) for a, b in permutations(markers, 2))
        if has_prefix_overlap or any(marker[0] in tails for marker in markers):
            raise ValueError("Control strings must not be able to overlap")

    def escape(self, text: Column) -> Column:
        pattern = "|".join(rf"{head}(?=\\*+{tail})" for head, tail in self._halves())
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"(?<={head}\\)(?=\\*+{tail})" for head, tail in self._halves()
        )
        return regexp_replace(text, rf"\\(?:{pattern})", "")

    def _halves(self) -> list[tuple[str, str]]:
        return [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in astuple(self)
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one example per conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``: the ``start`` and
    exclusive ``end`` offsets, in code points, of each message from ``trained_role``. Consecutive
    turns with the same role are merged into one block, with a separator between them.

    Each example is a single value and must fit in a task's memory. For longer conversations, set
    ``turns_per_part`` to emit each range of that many turn numbers as a separate ``part``.

    Null turn numbers sort last, and ties are broken by role and text. Duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are
    dropped. Text is never truncated, other columns are ignored, and empty input gives empty output.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    message_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list("turn"))
    blocks_df = (
        turns_df.filter(col("conv_id").isNotNull())
        .select(
            "conv_id",
            part.alias("part"),
            struct(*nulls_last("turn"), *message_cols).alias("turn"),
        )
        .groupBy("conv_id", "part")
        .agg(
            bind(
                sorted_turns, lambda turns: _group_turns_by_role(turns, template)
            ).alias("blocks")
        )
    )
    return blocks_df.select(
        "conv_id",
        "part",
        _render_blocks(col("blocks"), template).alias("formatted"),
        _loss_spans(col("blocks"), template, trained_role).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_block(header_and_body: Column) -> Column:
        role = template.unescape(
            substring_index(header_and_body[0], template.open_role, -1)
        )
        return transform(
            split(header_and_body[1], re.escape(template.next_turn)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = array_remove(split(formatted, re.escape(template.end_block)), "")
    split_blocks = transform(
        blocks, lambda block: split(block, re.escape(template.close_role))
    )
    return flatten(transform(split_blocks, parse_block))


def extract_trained_text(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Unescape the text in each loss span and concatenate it without a separator."""
    return array_join(transform(extract_spans(formatted, spans), template.unescape), "")


def _group_turns_by_role(turns: Column, template: ChatTemplate) -> Column:
    """Group consecutive sorted turns with the same ``role`` into blocks of escaped ``texts``."""
    indices = sequence(lit(0), F.size(turns) - 1)
    block_starts = F.filter(
        indices, lambda i: ~get(turns, i)["role"].eqNullSafe(get(turns, i - 1)["role"])
    )

    def build_block(start: Column, next_start: Column) -> Column:
        block_turns = F.slice(
            turns, start + 1, coalesce(next_start, F.size(turns)) - start
        )
        role = template.escape(get(turns, start)["role"]).alias("role")
        return struct(
            role, transform(block_turns["text"], template.escape).alias("texts")
        )

    return bind(
        block_starts,
        lambda starts: transform(
            starts, lambda x, i: build_block(x, get(starts, i + 1))
        ),
    )


def _role_header(block: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.open_role), block["role"], lit(template.close_role))


def _render_blocks(blocks: Column, template: ChatTemplate) -> Column:
    def render_block(block: Column) -> Column:
        body = array_join(block["texts"], template.next_turn)
        return concat(_role_header(block, template), body, lit(template.end_block))

    return concat(lit(template.begin), array_join(transform(blocks, render_block), ""))


def _loss_spans(blocks: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Compute loss spans from a prefix sum of ``advance`` (text length plus preceding markers)."""

    def measure_block(block: Column, block_idx: Column) -> Column:
        delimiter_length = when(block_idx == 0, len(template.begin)).otherwise(
            len(template.end_block)
        )
        prefix_length = delimiter_length + length(_role_header(block, template))
        is_trained = block["role"] == template.escape(lit(trained_role))

        def measure_turn(text: Column, i: Column) -> Column:
            size = length(text)
            advance = (
                when(i == 0, prefix_length).otherwise(len(template.next_turn)) + size
            )
            return struct(
                size.alias("size"),
                advance.alias("advance"),
                is_trained.alias("trained"),
            )

        return transform(block["texts"], measure_turn)

    def build_span(turn: Column, end: Column) -> Column:
        start = end - turn["size"]
        return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

    return bind(
        flatten(transform(blocks, measure_block)),
        lambda turns: array_compact(
            zip_with(turns, prefix_scan(turns["advance"]), build_span)
        ),
    )

"""Credential detection and redaction in text, using only Spark expressions and no shuffle.

Known formats are matched by regex. Unknown ones are detected by entropy: a window slides over
each run of a character class, and the run is flagged if any window has high entropy.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clickmart.llm.expressions import bind, extract_spans, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known format. ``group`` captures the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with its window size and entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # Numbers and UUIDs
    r"[0-9_/+-]+",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Long words, camel-case names, and paths or slugs made of words and numbers
    r"(?:(?:(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}+|[A-Z]++|[A-Za-z]?[0-9]*+)(?:[_/+-]|$))++",
    # Documentation placeholders and alphabet sequences
    r"(?i:.*(?:example|placeholder|abcdefghij|0123456789).*)",
)

_MATCHES_TYPE = "array<struct<value:string,start:int,end:int>>"


def scan_secrets(
    documents: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each finding in ``text``.

    Positions are zero-based code point offsets. Findings are sorted by start, then by rule order,
    and findings of different kinds may overlap. The allow-list applies only to entropy findings.
    A pattern finding covers just the secret or, with ``whole_matches``, the full regex match,
    including for example the keyword of an assignment.

    All rows are returned, including duplicates. Null or empty text has no findings, and long text
    is never truncated. Other columns are preserved; an existing ``secrets`` is overwritten.
    """
    text = coalesce("text", lit(""))
    findings = [
        _tag_matches(_find_pattern_secrets(text, rule, whole_matches), rank)
        for rank, rule in enumerate(patterns)
    ]
    if char_classes:
        findings.append(
            _find_high_entropy_runs(
                text, char_classes, allow_list, first_rank=len(patterns)
            )
        )
    kinds = lit([rule.kind for rule in (*patterns, *char_classes)])

    def resolve_kind(span: Column) -> Column:
        return struct(get(kinds, span["rank"]).alias("kind"), *_span_bounds(span))

    return documents.withColumn(
        "secrets", transform(sort_array(concat(*findings)), resolve_kind)
    )


def redact_secrets(scanned: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each ``scan_secrets`` finding in ``text`` with ``placeholder``.

    Overlapping or adjacent findings share one placeholder. Text with no findings is unchanged.
    """
    text, spans = col("text"), col("secrets")

    def find_clean_spans(max_ends: Column) -> Column:
        gaps = transform(
            spans,
            lambda span, i: _span(
                coalesce(get(max_ends, i - 1), lit(0)), span["start"]
            ),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (i == 0) | (gap["start"] < gap["end"])
        )
        return concat(valid_gaps, array(_span(array_max(max_ends), length(text))))

    clean_parts = extract_spans(
        text, bind(prefix_scan(spans["end"], greatest), find_clean_spans)
    )
    redacted = when(size(spans) > 0, array_join(clean_parts, placeholder)).otherwise(
        text
    )
    return scanned.withColumn("text", redacted)


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits, of a run of ``char_class``.

    With n the count of each character, a window's entropy is log2(w) - sum(n log2 n) / w. Each step
    changes only two counts, so the sum is updated incrementally instead of recomputed.
    """
    width = char_class.window
    # The increase in n log2 n when a count goes from n to n + 1.
    deltas = lit([math.log2((n + 1) ** (n + 1) / n**n) for n in range(width)])
    initial_state = struct(
        array_repeat(lit(0), len(char_class.alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(math.inf).alias("least"),
    )

    def slide_window(codes: Column, state: Column, i: Column) -> Column:
        incoming = get(codes, i)
        outgoing = coalesce(get(codes, i - width), lit(-1))
        counts = state["counts"]
        decrease = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0.0))
        increase = get(
            deltas, get(counts, incoming) - (incoming == outgoing).cast("int")
        )
        total = state["total"] - decrease + increase
        new_counts = transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        min_total = least(state["least"], when(i >= width - 1, total))
        return struct(
            new_counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def compute_max_entropy(codes: Column) -> Column:
        indices = sequence(lit(0), size(codes) - 1)
        final_state = aggregate(
            indices, initial_state, lambda state, i: slide_window(codes, state, i)
        )
        return math.log2(width) - final_state["least"] / width

    alphabet = lit(char_class.alphabet)
    return bind(
        transform(split(run, ""), lambda char: instr(alphabet, char) - 1),
        compute_max_entropy,
    )


def _find_pattern_secrets(text: Column, rule: SecretPattern, whole: bool) -> Column:
    matches = _find_matches(text, rule.pattern, rule.group, whole=whole)
    return F.filter(matches, lambda match: length(match["value"]) >= rule.min_length)


def _find_high_entropy_runs(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    """Find candidates in one pass over the text, then scan only those for each character class."""

    def find_candidates(
        source: Column, alphabet: str, min_length: int, origin: Column | int = 0
    ) -> Column:
        runs = _find_matches(
            source, f"[{re.escape(alphabet)}]{{{min_length},}}", origin=origin
        )
        return F.filter(
            runs, lambda run: ~run["value"].rlike(f"^(?:{'|'.join(allow_list)})$")
        )

    def apply_rule(candidate: Column, rule: CharacterClass) -> Column:
        runs = find_candidates(
            candidate["value"], rule.alphabet, rule.window, candidate["start"]
        )
        return F.filter(
            runs, lambda run: max_window_entropy(run["value"], rule) >= rule.min_entropy
        )

    def scan_candidate(candidate: Column) -> Column:
        ranked_rules = enumerate(char_classes, first_rank)
        return concat(
            *(
                _tag_matches(apply_rule(candidate, rule), rank)
                for rank, rule in ranked_rules
            )
        )

    all_chars = "".join(
        sorted({char for rule in char_classes for char in rule.alphabet})
    )
    candidates = find_candidates(
        text, all_chars, min(rule.window for rule in char_classes)
    )
    return flatten(transform(candidates, scan_candidate))


def _find_matches(
    text: Column,
    pattern: str,
    group: int = 0,
    origin: Column | int = 0,
    whole: bool = False,
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of the trailing capture ``group`` of each match.

    Spark has no function for these offsets, so they are cumulative sums of gap and match lengths.
    With ``whole``, ``start`` is the start of the full match rather than of the group.
    """

    def build_match(value: Column, full_match: Column, end: Column) -> Column:
        start = origin + end - length(full_match if whole else value)
        return struct(
            value.alias("value"), start.alias("start"), (origin + end).alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = bind(
            ends,
            lambda offsets: transform(
                values, lambda value, i: build_match(value, matches[i], offsets[i])
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_MATCHES_TYPE))

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _tag_matches(matches: Column, rank: int) -> Column:
    """Convert matches to (start, rank, end) structs, whose field order defines their sort order."""

    def add_rank(match: Column) -> Column:
        start, end = _span_bounds(match)
        return struct(start, lit(rank).alias("rank"), end)

    return transform(matches, add_rank)


def _span_bounds(span: Column) -> tuple[Column, Column]:
    return span["start"].alias("start"), span["end"].alias("end")


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))

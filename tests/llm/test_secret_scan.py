"""Tests comparing the secret scan with Python regexes and brute-force sliding-window entropy.

All credentials in this file are dummy test values.
"""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clickmart.llm.queries import secret_scan
from clickmart.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from clickmart.llm.tables import read_corpus
from tests.llm.samples import is_native, physical_plan, texts_table

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    ("assign", ASSIGNMENT, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Ks6Wd3Hf5Jm0Gy"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"

NON_SECRETS = (
    "Donaudampfschifffahrtsgesellschaft thequickbrownfoxjumpsoverthelazydog",
    "AbstractSingletonProxyFactoryBean usr/local/lib/python3/site-packages/numpy",
    "550e8400-e29b-41d4-a716-446655440000 31415926535897932384626",
    f"{RANDOM_KEY}EXAMPLE XXXXXXXXXXXXXXXXXXXXXXXXXXXXXX how-to-fix-my-squeaky-door-in-2024",
    "oneVeryLong-path/" * 30_000,
)
REDACTIONS = {
    None: None,
    "": "",
    f"😀 {RANDOM_KEY} é": "😀 [REDACTED] é",
    f'token = "{HEX_KEY}".': 'token = "[REDACTED]".',
    f"{HEX_KEY.upper()} and {HEX_KEY}": "[REDACTED] and [REDACTED]",
    f"x {'a' * 300}{RANDOM_KEY}{'z' * 300} y": "x [REDACTED] y",
    f"secret=zz.{HEX_KEY}.zz.{HEX_KEY}.zz end": "secret=[REDACTED] end",
    "é password=hunter22\n" * 20_000: "é password=[REDACTED]\n" * 20_000,
    **{text: text for text in NON_SECRETS},
}


def find_rule_matches(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    matches = (
        (match.start(0 if whole else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def scanned(spark):
    parts = [
        "token",
        "PassWd",
        "api_key",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "😀",
        "\n",
        "AKIA",
    ]
    parts += ["abc", "0123456789ab", "ABCDEFGH12", "deadbeefcafe", "token=", "secret: "]
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    rows = [
        *enumerate([*REDACTIONS, *fuzz_texts]),
        (None, fuzz_texts[0]),
        (None, fuzz_texts[0]),
    ]
    scanned_df = scan_secrets(texts_table(spark, rows)).withColumn(
        "before", col("text")
    )
    result = redact_secrets(scanned_df).collect()
    assert len(result) == len(rows)
    return result


def test_rule_based_spans_match_python_regex(scanned):
    for row in scanned:
        rule_spans = [
            tuple(span) for span in row.secrets if not span.kind.startswith("entropy")
        ]
        assert rule_spans == find_rule_matches(row.before)


def test_redacts_secrets_and_preserves_other_text(scanned):
    redacted = {row.before: row.text for row in scanned}
    assert {text: redacted[text] for text in REDACTIONS} == REDACTIONS
    assert all(row["a.b"] == "extra" for row in scanned)


def test_allow_list_applies_only_to_entropy_matches(spark):
    text = f"{RANDOM_KEY} token={RANDOM_KEY}. thequickbrownfoxjumpsoverthelazydog"
    spans = (
        scan_secrets(texts_table(spark, [(1, text)]), allow_list=["q7Z.*"])
        .first()
        .secrets
    )
    assert [(span.kind, span.start) for span in spans] == [
        ("assign", 38),
        ("entropy_base64", 71),
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def compute_entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    window_size = characters.window
    alphabets = [characters.alphabet[: rng.randint(1, 70)] for _ in range(60)]
    texts = [
        "".join(rng.choices(chars, k=window_size + n))
        for n, chars in enumerate(alphabets)
    ]
    df = texts_table(spark, enumerate(texts))
    for text, actual in df.select(
        "text", max_window_entropy(col("text"), characters)
    ).collect():
        windows = (
            text[i : i + window_size] for i in range(len(text) - window_size + 1)
        )
        assert actual == pytest.approx(max(map(compute_entropy, windows)), abs=1e-9)


def test_corpus_scan_uses_native_operators_and_hashes_rule_matches(spark, sample_dir):
    result = secret_scan(spark, sample_dir)
    assert is_native(result) and "Exchange" not in physical_plan(result)
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in result.collect():
        spans = find_rule_matches(texts.pop(row.doc_id), whole=True)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert [row[f"n_{kind}"] for kind, *_ in RULES] == [
            counts[kind] for kind, *_ in RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(expected_spans)
    assert not texts


def test_corpus_scan_assignment_spans_start_at_keyword(spark, tmp_path):
    expected = {
        None: "",
        "password = short": "",
        "😀 PassWd: 'hunter22' token=abc secret=sixsix": "assign:2:19,assign:31:44",
        f"é token={'a' * 24}": "assign:2:32,hex:8:32",
        f"api_key=AKIA{'A' * 16}": "assign:0:28,access:8:28",
    }
    documents = spark.createDataFrame(
        list(enumerate(expected)), "doc_id bigint, text string"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected_spans in zip(actual, expected.values(), strict=True):
        counts = [expected_spans.count(kind) for kind, *_ in RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        )

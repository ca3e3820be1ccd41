"""Tests comparing passage deduplication with a brute-force index of all sliding windows."""

import random
from collections import Counter

import pytest

from clickmart.llm.passages import remove_repeated_passages
from clickmart.llm.queries import substring_dedup
from clickmart.statements import build_statement
from tests.compare import assert_same_rows, run_sql
from tests.llm.samples import physical_plan, random_words, texts_table, split_words


def brute_force_matches(rows: list[tuple], window: int) -> Counter:
    documents = sorted(
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, words in documents:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed
        )
        results[
            doc_id, remaining_words, len(words), len(removed), tuple(sorted(removed))
        ] += 1
    return results


def automaton_matches(
    spark, rows: list[tuple], window: int, shard_bytes: int
) -> Counter:
    results = Counter()
    for row in remove_repeated_passages(
        texts_table(spark, rows), window, shard_bytes
    ).collect():
        removed = tuple(i for span in row.removed for i in range(*span))
        results[
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            row.n_removed,
            removed,
        ] += 1
    return results


@pytest.mark.parametrize(
    ("window", "letters", "shard_bytes"), [(1, 900, 3000), (9, 2, 2000)]
)
def test_matches_brute_force_on_random_overlapping_repeats(
    spark, window, letters, shard_bytes
):
    rows = [
        (n // 2 * 7 % 50 - 9, " ".join(random_words(n, n % 40, letters)))
        for n in range(120)
    ]
    assert automaton_matches(spark, rows, window, shard_bytes) == brute_force_matches(
        rows, window
    )


@pytest.mark.parametrize("shard_bytes", [20_000, 10**8])
def test_matches_brute_force_on_excerpts_duplicates_and_edge_cases(spark, shard_bytes):
    rng = random.Random(7)
    source = random_words(0, 1500)

    def make_text_with_excerpt(seed: int) -> str:
        start = rng.randrange(1000)
        length = rng.choice([49, 50, 51, 120, 500])
        words = (
            random_words(seed, seed % 4)
            + source[start : start + length]
            + ["é\xa0😀"] * (seed % 3)
        )
        return "".join(
            word + rng.choice([" ", " ", "\t\x0b", "\r\n\x0c"]) for word in words
        )

    long_text = " ".join(random_words(1, 40_000))
    rows = [
        (rng.randrange(10**12), make_text_with_excerpt(seed)) for seed in range(2, 90)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, long_text),
        (4, long_text),
        *rows[:3],
    ]
    rows += [
        (5, f"x{long_text}x"),
        (6, "ha " * 400),
        (7, " ha" * 70),
        (8, "ha ho " * 99),
    ]
    assert automaton_matches(spark, rows, 50, shard_bytes) == brute_force_matches(
        rows, 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b  c"),
        (2, "\tx\n\na\nb c  y\n"),
        (3, "xa b c A b c"),
        (4, None),
        (5, "a b"),
    ]
    rows.append((6, "c"))
    texts = remove_repeated_passages(texts_table(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert dict(texts.collect()) == dict(rows) | {2: "\tx\n\ny\n"}


def test_substring_dedup_matches_reference_sql_and_scans_corpus_once(spark, sample_dir):
    result = substring_dedup(spark, sample_dir)
    assert_same_rows(result, run_sql(build_statement("substring_dedup"), sample_dir))
    assert physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1

"""Tests for the pipeline stages on a synthetic corpus, and for every query on empty tables."""

import pytest

import corpus_pipeline
from clickmart.llm import __main__ as command_line
from clickmart.llm import queries
from clickmart.llm.tables import SCHEMAS, read_corpus
from clickmart.session import materialize
from clickmart.sources.tables import write_table
from tests.llm.samples import random_words, table

QUERIES = (*queries.QUERIES, corpus_pipeline.run)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> tuple:
    return doc_id, text, "en", source, None if text is None else len(text)


def write_corpus_folder(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        write_table(
            table(spark, schema, tables.get(name, [])).drop("a.b", "c d"), folder, name
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus_folder(spark, tmp_path_factory.mktemp("corpus"))


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [make_document(n, " ".join(random_words(n, 80))) for n in range(100)]
    rare_source = [
        make_document(n, " ".join(random_words(n, 80)), None) for n in range(100, 110)
    ]
    spam = [make_document(n, f"BUY!! NOW{n}!! " * 30) for n in range(200, 240)]
    # This password is a dummy test value.
    secret_doc = make_document(
        300, " ".join(random_words(300, 80)) + " password=hunter22", None
    )
    duplicates = [
        make_document(301, clean[0][1]),
        make_document(302, clean[1][1] + " w1"),
    ]
    labels = [(n, int(n < 200), 0) for n in range(0, 240, 2)]
    rows = [*clean, *rare_source, *spam, secret_doc, *duplicates]
    folder = write_corpus_folder(spark, tmp_path, documents=rows, labels=labels)

    docs = read_corpus(spark, folder, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        stage_outputs.append(sorted(map(tuple, docs.collect())))
    filtered, deduplicated, redacted, mixed, packed = stage_outputs
    assert (
        filtered == [*clean, *rare_source, secret_doc, *duplicates]
        and deduplicated == filtered[:-2]
    )
    assert redacted == [
        *clean,
        *rare_source,
        make_document(300, secret_doc[1][:-8] + "[REDACTED]", None),
    ]
    assert (
        set(rare_source) < set(mixed) < set(redacted)
        and len(set(mixed)) == len(mixed) == 89
    )
    assert [piece[0] for piece in packed] == [row[0] for row in mixed]
    assert sorted(map(tuple, corpus_pipeline.run(spark, folder).collect())) == packed


def test_each_stage_handles_edge_case_rows(spark, empty_corpus, start_all):
    rows = [
        make_document(1, None),
        make_document(2, ""),
        (3, "a b", None, None, None),
        (None,) * 5,
    ]
    rows += [
        make_document(4, "twice", "x"),
        make_document(4, "twice", "x"),
        make_document(5, "long " * 200_000),
    ]
    docs = table(spark, SCHEMAS["documents"], rows)
    stages = dict(corpus_pipeline.STAGES)
    futures = start_all(
        lambda name: stages[name](spark, docs, empty_corpus).collect(), stages
    )
    *doc_outputs, packed = (future.result() for future in futures.values())
    assert [sorted(row.doc_id or 0 for row in output) for output in doc_outputs] == [
        [3, 4, 4, 5],
        [1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 4, 5],
        [3, 4, 5],
    ]
    assert {tuple(output[0].asDict()) for output in doc_outputs} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert sorted(row.doc_id or 0 for row in packed if not row.piece) == [
        0,
        1,
        2,
        3,
        4,
        4,
        5,
    ]


def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, start_all):
    futures = start_all(lambda query: query(spark, empty_corpus).collect(), QUERIES)
    assert [future.result() for future in futures.values()] == [[]] * len(QUERIES)


def test_queries_handle_nulls_in_all_non_id_columns(spark, tmp_path, start_all):
    def make_null_rows(num_null_columns: int) -> list[tuple]:
        return [(n, *[None] * num_null_columns) for n in (0, 20)]

    tables = {
        "documents": make_null_rows(4),
        "labels": make_null_rows(2),
        "embeddings": make_null_rows(2),
    }
    folder = write_corpus_folder(
        spark, tmp_path, **tables, conversations=make_null_rows(3)
    )
    futures = start_all(lambda query: query(spark, folder).collect(), QUERIES)
    expected_empty = (
        queries.neighbour_search,
        queries.temperature_mix,
        corpus_pipeline.run,
    )
    for query, future in futures.items():
        ids = sorted(row[0] for row in future.result())
        assert ids == ([] if query in expected_empty else [0, 20])


def test_cli_writes_query_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)
    folder = write_corpus_folder(spark, tmp_path, documents=[make_document(1, "a")])
    command_line.main(["temperature_mix", folder, "--output", f"{folder}/draws"])
    assert [
        draw.doc_id for draw in spark.read.parquet(f"{folder}/draws").collect()
    ] == [1]

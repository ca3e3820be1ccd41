"""Small synthetic corpora and brute-force reference helpers shared across tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmart.llm.expressions import WORD_PATTERN

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "count",
        "size",
        "position",
        "section",
        "shard",
        "slot",
        "block",
        "offset",
    ),
    *(
        "kept",
        "score",
        "epoch",
        "secrets",
        "original",
        "copies",
        "part",
        "grade",
        "a.b",
        "c d",
    ),
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns that expose column name collisions in operators."""
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if f" {name} " not in f" {schema}"
    ]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(2)
        .select("*", *extra_columns)
        .cache()
    )


def texts_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{n}" for n in random.Random(seed).choices(range(vocab_size), k=length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node id to its degree and the lowest id in its connected component."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (len(neighbours), component_ids[node])
        for node, neighbours in adjacency.items()
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", physical_plan(df))

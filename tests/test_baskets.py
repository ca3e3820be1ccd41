"""Tests that results match an all-pairs join without generating every pair in large baskets."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmart.operators.baskets import Baskets
from clickmart.plans.products.affinity import also_viewed, similar_audiences, view_rules
from clickmart.sources.tables import read_table
from clickmart.statements import build_statement
from tests.columns import make_dataframe
from tests.compare import assert_same_rows, run_sql
from tests.folders import event, write_folder

OPERATORS = {
    "product_coviews": also_viewed,
    "approx_similar_products": similar_audiences,
    "product_view_rules": view_rules,
}
CASES = [(job, small_size) for job in OPERATORS for small_size in (1, 4, 25)]


@pytest.fixture(scope="module")
def crawled_dir(tmp_path_factory):
    """Write events where shoppers view a few products and crawlers much or all of the catalog."""
    rng = Random(8)
    basket_sizes = [rng.randint(1, 6) for _ in range(120)] + [
        12,
        15,
        20,
        30,
        45,
        60,
        90,
        90,
    ]
    events = [
        event(f"d{device}", 0, product_id=f"p{product}")
        for device, size in enumerate(basket_sizes)
        for product in rng.sample(range(90 if size > 6 else 40), size)
    ]
    return write_folder(tmp_path_factory.mktemp("crawled"), {"raw_events": events})


@pytest.fixture(scope="module")
def results(spark, crawled_dir, start_all):
    def run_case(case: tuple[str, int]):
        job, small_size = case
        events = read_table(spark, crawled_dir, "raw_events")
        return OPERATORS[job](events, small_size=small_size).toArrow()

    return start_all(run_case, CASES)


@pytest.mark.parametrize(("job", "small_size"), CASES)
def test_results_are_independent_of_small_basket_threshold(
    results, crawled_dir, job, small_size
):
    assert_same_rows(
        results[job, small_size].result(), run_sql(build_statement(job), crawled_dir)
    )


def test_pair_count_is_linear_for_full_catalog_crawlers(spark):
    num_products, num_crawlers = 5000, 4
    basket_items = spark.range(num_products * num_crawlers).selectExpr(
        f"id div {num_products} AS basket", f"id % {num_products} AS id"
    )
    baskets = Baskets.of(basket_items, min_support=2)
    assert baskets.closest_pairs(10).count() <= 11 * num_products
    assert baskets.frequent_pairs(lit(5), lit(5)).count() == 0


def test_independent_crawlers_produce_only_top_k_candidate_pairs(spark):
    num_products, num_crawlers = 1500, 24
    viewed = np.random.default_rng(9).random((num_products, num_crawlers)) < 0.5
    basket_items = make_dataframe(
        spark, map(tuple, np.argwhere(viewed).tolist()), id="int", basket="int"
    )
    pairs = (
        Baskets.of(basket_items, min_support=2)
        .closest_pairs(10)
        .select("a.id", "b.id", "shared")
    )
    actual = {frozenset(row[:2]): row.shared for row in pairs.collect()}
    assert len(actual) <= 10 * num_products
    coview_counts = (
        viewed.astype(int) @ viewed.T * (1 - np.eye(num_products, dtype=int))
    )
    for product, top_k in enumerate(
        np.argsort(-coview_counts, kind="stable")[:, :10].tolist()
    ):
        assert [actual[frozenset((product, n))] for n in top_k] == [
            *coview_counts[product, top_k]
        ]

"""Compare graph jobs with brute-force reference implementations in Python and NumPy."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from clickmart.operators.communities import detect_communities
from clickmart.operators.graph import connected_components, nearest_sources, page_rank
from clickmart.operators.markov import BUY, LEAVE, START, removal_effects
from clickmart.plans.journeys.attribution import markov_attribution
from clickmart.plans.products.navigation import (
    product_click_depth,
    product_communities,
    product_pagerank,
)
from clickmart.statements import build_statement
from tests.columns import make_dataframe
from tests.compare import assert_same_rows, run_sql, select
from tests.folders import event


@pytest.fixture(scope="module")
def rows_of(spark, data_dir, start_all):
    jobs = [
        product_communities,
        product_pagerank,
        product_click_depth,
        markov_attribution,
    ]
    futures = start_all(lambda job: job(spark, data_dir).collect(), jobs)
    return lambda job: futures[job].result()


def load_transitions(data_dir: str) -> list[tuple]:
    transitions = run_sql(build_statement("product_transitions"), data_dir)
    return [tuple(row.values()) for row in transitions.to_pylist()]


def reference_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, *_, probability in edges:
        transition_matrix[node_index[target], node_index[source]] = probability
    uniform = np.ones(len(nodes)) / max(len(nodes), 1)
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = uniform[:, None]
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, 0.15 * uniform
    )
    return dict(zip(nodes, scores, strict=True))


def test_product_pagerank_matches_reference(rows_of, data_dir):
    scores = dict(rows_of(product_pagerank))
    assert scores == pytest.approx(
        reference_page_rank(load_transitions(data_dir)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1 if scores else 0)


def test_page_rank_handles_cycles_dangling_nodes_and_sources(spark):
    edges = [
        (0, 1, 1.0),
        (1, 0, 1.0),
        *((n, target, 0.5) for n in range(3, 40) for target in (0, 2)),
    ]
    scores_df = page_rank(
        make_dataframe(spark, edges, src="int", dst="int", probability="double")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(edges), rel=1e-3
    )


def test_click_depths_match_breadth_first_search(rows_of, data_dir):
    sql = """
        SELECT product_id, bool_or(trim(utm_source, ' ') != '') AS lands FROM raw_events
        WHERE collection = 'product_view' AND product_id != '' GROUP BY ALL
    """
    products = {
        row["product_id"]: row["lands"] for row in select(sql, data_dir).to_pylist()
    }
    nearest = {
        product: (0, product) for product, is_landing in products.items() if is_landing
    }
    edges = load_transitions(data_dir)
    for _ in products:
        for source, target, *_ in edges:
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
    actual = sorted(map(tuple, rows_of(product_click_depth)))
    assert actual == [
        (product, *nearest.get(product, (None, None))) for product in sorted(products)
    ]


def test_nearest_sources_follows_long_chains_and_omits_unreachable_nodes(spark):
    edges = [*pairwise(range(20)), (19, 3), (100, 1), (50, 0)]
    actual = nearest_sources(
        make_dataframe(spark, edges, src="int", dst="int"),
        make_dataframe(spark, [(100,), (0,)], node="int"),
    )
    assert sorted(map(tuple, actual.collect())) == [
        *((n, n, 0) for n in range(20)),
        (100, 0, 100),
    ]


def test_connected_components_span_long_chains_and_hubs(spark):
    rng = Random(9)
    shuffled = rng.sample(range(300), 300)
    ordered = range(300, 400)
    star = range(400, 600)
    edges = [
        *pairwise(shuffled),
        *pairwise(ordered),
        *((599, n) for n in star),
        (700, 700),
    ]
    actual = connected_components(
        make_dataframe(spark, edges, src="int", dst="int")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, min(group))
        for group in (shuffled, ordered, star)
        for node in sorted(group)[1:]
    ]


def modularity(edges: list[tuple], community: dict) -> float:
    total = sum(edge[2] for edge in edges)
    internal_weight = 0
    degrees = Counter()
    for source, target, weight, *_ in edges:
        internal_weight += weight * (community[source] == community[target])
        degrees[community[source]] += weight
        degrees[community[target]] += weight
    return internal_weight / total - sum(
        (degree / (2 * total)) ** 2 for degree in degrees.values()
    )


def test_community_ids_and_sizes_match_members(rows_of, data_dir):
    rows = rows_of(product_communities)
    edges = load_transitions(data_dir)
    members = defaultdict(list)
    for row in rows:
        members[row["community_id"], row["community_size"]].append(row["product_id"])
    assert all(label == (min(group), len(group)) for label, group in members.items())
    assert sorted(row["product_id"] for row in rows) == sorted(
        {n for edge in edges for n in edge[:2]}
    )
    if len(rows) >= 300:
        assert (
            modularity(edges, {row["product_id"]: row["community_id"] for row in rows})
            >= 0.5
        )


def test_detects_planted_communities_regardless_of_partitioning(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges_df = make_dataframe(
        spark, [*edges, (0, 6, 1), (7, 12, 1)], src="int", dst="int", weight="bigint"
    )
    communities_df = detect_communities(edges_df)
    members = defaultdict(set)
    for node, community in communities_df.collect():
        members[community].add(node)
    assert sorted(map(sorted, members.values())) == list(map(list, cliques))
    assert_same_rows(detect_communities(edges_df.repartition(5)), communities_df)


def test_detects_communities_without_broadcast(spark, folder_of):
    views = [
        event(path, millis, product_id=product)
        for path in ("abcabcabca", "xyzxyzxyzx", "cx")
        for millis, product in enumerate(path)
    ]
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    actual = product_communities(
        no_broadcast_session, folder_of(raw_events=views)
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (product, group[0], 3) for group in ("abc", "xyz") for product in group
    ]


def reference_removal_effects(
    transitions: Counter, channels: list[str] | None = None
) -> dict:
    """Compute removal effects by solving the Markov chain with and without each channel."""
    states = [START, *sorted({state for state, _ in transitions} - {START})]
    counts = np.array(
        [[transitions[a, b] for b in (*states, BUY, LEAVE)] for a in states], float
    )

    def conversion_rate(removed_channel: str | None = None) -> float:
        probs = counts / counts.sum(axis=1, keepdims=True)
        if removed_channel:
            probs[states.index(removed_channel)] = 0
        return np.linalg.solve(np.eye(len(states)) - probs[:, :-2], probs[:, -2])[0]

    return {
        name: 1 - conversion_rate(name) / conversion_rate()
        for name in channels or states[1:]
    }


def test_removal_effects_match_reference(rows_of, data_dir):
    sql = """
        WITH marked AS (
            SELECT DISTINCT device_id, micros, lower(trim(utm_source, ' ')) AS channel,
                min(micros) FILTER (collection = 'purchase') OVER (PARTITION BY device_id) AS bought
            FROM device_events
        )
        SELECT min(bought) IS NOT NULL AS buys, list(channel ORDER BY micros, channel)
            FILTER (channel != '' AND micros <= coalesce(bought, micros)) AS touches
        FROM marked GROUP BY device_id
    """
    transitions = Counter()
    for journey in select(sql, data_dir, uses="device_events").to_pylist():
        transitions.update(
            pairwise(
                [START, *(journey["touches"] or []), BUY if journey["buys"] else LEAVE]
            )
        )
    expected = reference_removal_effects(transitions)
    actual = rows_of(markov_attribution)
    assert {row.channel: row.removal_effect for row in actual} == pytest.approx(
        expected, abs=1e-12
    )
    for row in actual:
        assert row.credit_share == pytest.approx(
            row.removal_effect / sum(expected.values())
        )


def step_table(spark, transitions: Counter):
    rows = [(*pair, count) for pair, count in transitions.items()]
    return make_dataframe(
        spark, rows, state="string", next_state="string", steps="bigint"
    )


def test_removal_effects_are_independent_of_tile_size(spark):
    journeys = [[START, "a", "a", "b", "a", BUY], [START, "c", LEAVE], [START, BUY]]
    journeys += [[START, "a", LEAVE], [START, "b", BUY]] * 40
    transitions = Counter(pair for journey in journeys for pair in pairwise(journey))
    actual = dict(
        removal_effects(step_table(spark, transitions), tile_channels=1).collect()
    )
    assert actual == pytest.approx(reference_removal_effects(transitions), abs=1e-9)


def test_removal_effects_are_exact_with_many_channels_and_long_cyclic_journey(spark):
    rng = Random(10)
    channels = [f"c{number}" for number in range(80)]
    journeys = [
        [START, *rng.choices(channels, k=4), rng.choice([BUY, LEAVE])]
        for _ in range(2000)
    ]
    journeys.append([START, "c0", *["ping", "pong"] * 50_000, BUY])
    transitions = Counter(pair for journey in journeys for pair in pairwise(journey))
    actual = dict(removal_effects(step_table(spark, transitions)).collect())
    assert actual == pytest.approx(reference_removal_effects(transitions), abs=1e-9)


def test_removal_effects_scale_to_thousands_of_channels_with_long_cyclic_journey(spark):
    rng = Random(11)
    channels = [f"c{number}" for number in range(1999)]
    journeys = [
        [START, name, rng.choice(channels), rng.choice([BUY, LEAVE])]
        for name in channels
    ]
    journeys.append([START, "c0", *["ping", "pong"] * 5000, BUY])
    transitions = Counter(pair for journey in journeys for pair in pairwise(journey))
    actual = dict(removal_effects(step_table(spark, transitions)).collect())
    expected = reference_removal_effects(transitions, ["c0", "c7", "pong"])
    assert len(actual) == 2001
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected, abs=1e-9
    )


def test_credit_share_is_null_on_division_by_zero(spark, folder_of):
    touchpoints = [event("a", 0, utm_source="mail")]
    for events, effect in (
        (touchpoints, None),
        ([*touchpoints, event("b", 0, "purchase")], 0.0),
    ):
        actual = markov_attribution(spark, folder_of(raw_events=events)).collect()
        assert list(map(tuple, actual)) == [("mail", effect, None)]

"""Test the iterative operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.odd_shop import generate_edge_case_shop
from tests.support import assert_same_rows
from tillroll.operators import markov
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import extend_itemsets, find_frequent_itemsets
from tillroll.operators.markov import compute_absorption_probabilities
from tillroll.reports.browsing import page_purchase_probability


@pytest.mark.parametrize("few_edges", [0, 10_000])
def test_connected_components_of_chain_star_and_cycle(
    spark, hot_from_three_rows, few_edges
):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 140)
    chain = nodes[:100]
    star = nodes[100:137]
    cycle = nodes[137:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle),
        (7, 7),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in connected_components(edges_df, few_edges).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(chain)]


def test_frequent_itemsets_with_baskets_containing_every_item(spark):
    rng = random.Random(1)
    baskets = [rng.sample(range(12), rng.randint(1, 5)) for _ in range(80)]
    baskets += [list(range(40))] * 3
    counts = Counter(
        s
        for basket in baskets
        for size in (1, 2, 3)
        for s in combinations(sorted(basket), size)
    )
    basket_items_df = spark.createDataFrame(
        [(n, i) for n, b in enumerate(baskets) for i in b], "basket long, item long"
    )
    actual = {
        tuple(items): count
        for items, count in find_frequent_itemsets(basket_items_df, 4, 3).collect()
    }
    assert actual == {items: count for items, count in counts.items() if count >= 4}


@pytest.mark.usefixtures("hot_from_three_rows")
def test_extend_itemsets_splits_large_basket_across_tasks(spark):
    schema = "basket long, stem array<long>, choices array<long>, baskets long"
    pairs_df = extend_itemsets(
        spark.createDataFrame([(1, [], list(range(400)), 1)], schema).coalesce(1)
    )
    rows_per_task = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task)
        == pairs_df.select("items").distinct().count()
        == 400 * 399 / 2
    )
    assert len(rows_per_task) >= 4 and max(rows_per_task) < 0.45 * sum(rows_per_task)


def simulate_markov_chain(transitions, goal):
    """Return each state's visit count and probability of reaching `goal`, by value iteration."""
    visits = Counter()
    for (state, _), count in transitions.items():
        visits[state] += count
    probabilities = defaultdict(float)
    for _ in range(3000):
        next_probabilities = defaultdict(float)
        for (state, next_state), count in transitions.items():
            next_probabilities[state] += (
                probabilities[next_state] * count / visits[state]
            )
        probabilities = defaultdict(float, {**next_probabilities, goal: 1.0})
    return [(state, count, probabilities[state]) for state, count in visits.items()]


@pytest.mark.parametrize("block_states", [1, 100])
def test_absorption_probabilities_with_single_and_multiple_blocks(spark, block_states):
    transitions = {
        ("home", "cart"): 300,
        ("home", "help"): 100,
        ("cart", "home"): 1,
        ("cart", "goal"): 999,
        ("cart", None): 1000,
        ("help", None): 5,
        ("goal", None): 999,
    }
    transitions_df = spark.createDataFrame(
        [(*transition, n) for transition, n in transitions.items()],
        "state string, next_state string, count long",
    )
    actual = compute_absorption_probabilities(
        transitions_df, "goal", block_states
    ).collect()
    assert_same_rows(actual, simulate_markov_chain(transitions, "goal"))
    assert {row.state: row.probability for row in actual}["help"] == 0


def test_absorption_probabilities_converge_on_large_graph_with_crawler_cycles_and_chains(
    spark,
):
    rng, transitions = random.Random(0), Counter()
    for _ in range(6_000):
        pages = [f"page{rng.randrange(2_300)}" for _ in range(rng.randint(1, 3))]
        transitions.update(
            pairwise(["home", *pages, *["goal"] * (rng.random() < 0.2), None])
        )
    cycle_pages = [f"loop{rng.randrange(6)}" for _ in range(200_000)]
    chain_pages = [f"run{i}" for i in range(300)]
    transitions.update(
        pairwise([*cycle_pages, *["stuck"] * 1_000, *chain_pages, "home", None])
    )
    transitions.update(pairwise(["ring0", "ring1"] * 50 + [None]))

    states = sorted({state for state, _ in transitions})
    index = {s: i for i, s in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for (state, next_state), count in transitions.items():
        matrix[index[state], index[state]] += count
        if next_state and state != "goal":
            matrix[index[state], index[next_state]] -= count
    expected = np.linalg.solve(matrix, matrix[:, index["goal"]].clip(0))

    rows = [(*transition, count) for transition, count in transitions.items()]
    transitions_df = spark.createDataFrame(
        rows, "state string, next_state string, count long"
    )
    actual = {
        row.state: row.probability
        for row in compute_absorption_probabilities(transitions_df, "goal").collect()
    }
    assert [actual[state] for state in states] == pytest.approx(expected, abs=1e-9)
    assert len(states) > 2_000 and actual["loop0"] > 0.1 and actual["ring0"] == 0


def test_long_bidirectional_path_converges_in_few_iterations(spark, monkeypatch):
    pages = [
        f"page{page_id}" for page_id in random.Random(0).sample(range(10**6), 4_500)
    ]
    transitions = Counter(pairwise([*pages, "goal", None])) + Counter(
        pairwise([*pages[::-1], None])
    )
    rows = [(*transition, count) for transition, count in transitions.items()]
    transitions_df = spark.createDataFrame(
        rows, "state string, next_state string, count long"
    )
    iteration_budget = iter(range(5))
    original_step = markov._LinearSystem._with_direction

    def step_with_limit(system, states):
        assert next(iteration_budget, None) is not None
        return original_step(system, states)

    monkeypatch.setattr(markov._LinearSystem, "_with_direction", step_with_limit)
    actual = {
        row.state: row.probability
        for row in compute_absorption_probabilities(transitions_df, "goal").collect()
    }
    assert [actual[page] for page in pages] == pytest.approx(
        np.arange(1, 4_501) / 4_501, abs=1e-9
    )


@pytest.mark.parametrize("hot", [False, True])
def test_page_purchase_probability(spark, odd, request, hot):
    if hot:
        request.getfixturevalue("hot_from_three_rows")
    sessions = defaultdict(list)
    for pageview_id, created_at, session_id, url in {
        tuple(row.values())
        for row in generate_edge_case_shop(seed=1)["website_pageviews"]
    }:
        if None not in (created_at, session_id, url):
            sessions[session_id].append(
                (created_at, pageview_id, url.partition("?")[0].lower())
            )
    transitions = Counter()
    for pageviews in sessions.values():
        pages = [page for *_, page in sorted(pageviews)]
        pages = (
            pages[: pages.index("/thank-you") + 1] if "/thank-you" in pages else pages
        )
        transitions.update(pairwise([*pages, None]))
    assert_same_rows(
        page_purchase_probability(spark, odd).collect(),
        simulate_markov_chain(transitions, "/thank-you"),
    )

from itertools import pairwise
from random import Random

from isotick.operators.graph import connected_components, follow_chains
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_connected_components_of_path_star_cycle_and_isolated_nodes(spark):
    nodes = Random(1).sample(range(-5000, 5000), 700)
    path = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:690]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    actual = connected_components(
        make_df(spark, zip(nodes, nodes), "member bigint, node bigint"),
        make_df(spark, edges + edges[::7], "a bigint, b bigint"),
    )
    assert_same_rows(actual, brute_force.groups(nodes, edges))


def test_chains_resolve_to_terminal_node(spark):
    long_chain = [(node, node + 1, f"step {node}") for node in range(150)]
    branches = [(1000 + node, 140, "branch") for node in range(20)]
    edges = [*long_chain, *branches, (-1, -2, "alone")]
    expected = [
        *((node, 150, "step 149", 150 - node) for node in range(150)),
        *((source, 150, "step 149", 11) for source, _, _ in branches),
        (-1, -2, "alone", 1),
    ]
    actual = follow_chains(
        make_df(spark, edges, "source int, target int, label string")
    )
    assert_same_rows(actual, expected)

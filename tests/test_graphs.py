"""Test hierarchy operators and connected components against brute force, and on deep and heavily skewed graphs."""

from random import Random

import pytest

from cohort_catalog.operators.components import connected_components
from cohort_catalog.operators.frames import local_table
from cohort_catalog.operators.hierarchy import find_roots, aggregate_subtrees
from tests.support import assert_same_rows, largest_task_share, recorded_plans, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_parent_graph(seed):
    """Build a parent map with a long chain, a hub, cycles of several lengths with tails, random edges and shuffled IDs."""
    rng = Random(seed)
    parents = {node: node - 1 for node in range(1, 20 + 50 * seed)} | {0: None}
    for cycle_length, tail_length in [(1, 0), (2, 3), (8, 1), (37 - 30 * seed, 20)]:
        start = len(parents)
        parents |= {
            start + i: start + (i + 1) % cycle_length for i in range(cycle_length)
        }
        parents |= {
            start + cycle_length + i: start + cycle_length + i - 1
            for i in range(tail_length)
        }
    for node in range(len(parents), 200):
        parents[node] = rng.choice(
            [None, 200, 3, 3, rng.randrange(200), rng.randrange(200)]
        )
    ids = dict(enumerate(rng.sample(range(-500, 500), 201))) | {None: None}
    return {ids[node]: ids[parent] for node, parent in parents.items()}


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("seed", range(2))
def test_roots_and_subtrees_match_brute_force_traversal(spark, seed):
    parents = generate_parent_graph(seed)
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    items = [
        (node, Random(node).choice([None, *range(150)])) for node in [*parents, 9999]
    ]
    nodes_df = local_table(spark, parents.items(), "node bigint, parent bigint")

    root_rows = [
        (node, path[-1], len(path) - 1, parents[path[-1]])
        for node, path in paths.items()
    ]
    assert_same_rows(
        find_roots(nodes_df),
        [(row[0], None, None, None) if row[3] in parents else row for row in root_rows],
    )

    subtrees = {
        root: {node for node, path in paths.items() if root in path} for root in parents
    }
    expected_totals = [
        (
            root,
            len(subtree) - 1,
            len({item for node, item in items if node in subtree} - {None}),
        )
        for root, subtree in subtrees.items()
    ]
    assert_same_rows(
        aggregate_subtrees(
            nodes_df, local_table(spark, items, "node bigint, item bigint")
        ),
        expected_totals,
    )


def test_components_match_naive_union_find(spark):
    rng = Random(3)
    nodes = rng.sample(range(1000), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:150]),
    ]
    edges += [tuple(rng.choices(nodes[150:], k=2)) for _ in range(80)]
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        local_table(spark, zip(nodes), "node int"),
        local_table(spark, [*edges, (nodes[0], None)], "a int, b int"),
    )
    assert_same_rows(
        components_df,
        [(node, min(component)) for node, component in component_by_node.items()],
    )


def test_long_chain_converges_in_few_iterations(spark):
    length = 20_000
    chain_df = spark.range(length).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    assert (
        connected_components(chain_df.select("node"), chain_df.toDF("a", "b"))
        .filter("component = 0")
        .count()
        == length
    )
    assert find_roots(chain_df).filter("top = 0 AND depth = node").count() == length
    totals_df = aggregate_subtrees(
        chain_df, chain_df.selectExpr("node", "node DIV 5000 AS item")
    )
    assert (
        totals_df.filter(
            f"n_descendants = {length - 1} - node AND n_items = 4 - node DIV 5000"
        ).count()
        == length
    )


def test_skewed_hierarchy_is_distributed_across_partitions_without_aqe(spark):
    n_nodes = 400_000
    skewed_df = spark.range(n_nodes).selectExpr(
        "id AS node", "nullif(least(id - 1, 2), -1) AS parent"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        roots_df = find_roots(skewed_df).filter(
            "top = 0 AND depth = least(node, 3) AND top_parent IS NULL"
        )
        assert roots_df.count() == n_nodes and largest_task_share(roots_df) < 0.55
        cyclic_totals_df = aggregate_subtrees(
            skewed_df.fillna(2), skewed_df.selectExpr("node", "node % 5 AS item")
        )
        assert_same_rows(
            cyclic_totals_df.groupBy("n_descendants", "n_items").count(),
            [(n_nodes - 1, 5, 3), (0, 1, n_nodes - 3)],
        )


def test_hub_nodes_with_min_and_max_ids_are_salted(spark):
    n_nodes = 300_000
    nodes_df = spark.range(n_nodes).toDF("node")
    edges_df = nodes_df.selectExpr("node AS a", f"node % 2 * {n_nodes - 1} AS b")
    with recorded_plans() as plans:
        assert (
            connected_components(nodes_df, edges_df)
            .filter("component = node % 2")
            .count()
            == n_nodes
        )
    low_id_join, high_id_join, *_ = (
        line for plan in plans for line in plan.splitlines() if "SortMergeJoin" in line
    )
    assert "_salt" in low_id_join and "_salt" in high_id_join

"""Check iterative graph operators against exact solutions on hubs, long chains and planted communities."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from editlife.operators import communities
from editlife.operators.chains import trace_to_roots
from editlife.operators.communities import modularity_communities
from editlife.operators.graphs import symmetrize_edges, connected_components, pagerank
from editlife.operators.groups import Groups
from editlife.operators.similarity import find_similar_sets
from editlife.plans.network import queries
from editlife.session import session_settings
from tests.comparing import assert_same_rows, fetch_statement_rows
from tests.measuring import measured

EDGE_SCHEMA = "node string, other string, weight long"


def exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[index[target], index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    transitions = 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - transitions, np.full(len(nodes), 0.15 / len(nodes))
            ),
        )
    )


def assert_ranks(actual, edges):
    actual = dict(actual.collect())
    assert actual == pytest.approx(exact_pagerank(edges), rel=0.01)
    assert sum(actual.values()) == pytest.approx(1)


def test_pagerank_with_hub_chain_and_dangling_nodes(hot_spark):
    edges = [("hub", f"leaf {n}", n + 1) for n in range(60)] + [
        (f"leaf {n}", "hub", 1) for n in range(0, 60, 2)
    ]
    edges += [(f"link {n}", f"link {n + 1}", 1) for n in range(12)] + [
        ("a", "b", 1),
        ("b", "a", 9),
        ("hub", "a", 40),
    ]
    assert_ranks(pagerank(hot_spark.createDataFrame(edges, EDGE_SCHEMA)), edges)


def test_pagerank_does_not_shuffle_edges_every_iteration(spark):
    edges = [
        (f"node {a}", f"node {b}", 1 + a * b % 7)
        for a in range(200)
        for b in range(a + 2)
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured(spark) as metrics:
        ranks = pagerank(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert_ranks(ranks, edges)
    partial_sum_rows = 32 * 200 * spark.sparkContext.defaultParallelism
    assert metrics.rows_shuffled < 3 * len(edges) + partial_sum_rows


def test_replacement_authority_matches_exact_pagerank(spark, small_data):
    edges = [
        (row["replaced"], row["replacer"], row["replacements"])
        for row in fetch_statement_rows(small_data, "replacement_graph")
    ]
    assert_ranks(queries.replacement_authority(spark, small_data), edges)


def test_connected_components_with_long_chain_and_star(hot_spark):
    edges = [(f"chain {n}", f"chain {n + 1}", 1) for n in range(150)]
    edges += [("star 0", f"star {n}", 1) for n in range(1, 99)]
    edges.append(("pair 0", "pair 1", 1))
    labels = connected_components(
        symmetrize_edges(hot_spark.createDataFrame(edges, EDGE_SCHEMA))
    ).collect()
    sizes = Counter((node.split()[0], label) for node, label in labels)
    assert sorted((shape, size) for (shape, _), size in sizes.items()) == [
        ("chain", 151),
        ("pair", 2),
        ("star", 99),
    ]
    assert len({label for _, label in sizes}) == 3


def test_trace_to_roots_across_arrow_batches(hot_spark):
    rng = random.Random(2)
    nodes = list(range(300))
    rng.shuffle(nodes)
    edges = [(1, node, parent) for node, parent in zip(nodes, [None, *nodes])]
    expected = [
        (1, node, nodes[0], depth, "rooted") for depth, node in enumerate(nodes)
    ]
    edges += [(2, node, (node + 1) % 40) for node in range(45)] + [(3, 0, 0)]
    expected += [(2, node, None, None, "cyclic") for node in range(45)] + [
        (3, 0, None, None, "cyclic")
    ]
    edges += [(4, 0, -1)] + [(4, node, 0) for node in range(1, 200)]
    expected += [(4, node, 0, min(node, 1), "orphaned") for node in range(200)]
    with session_settings(
        hot_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = trace_to_roots(
            hot_spark.createDataFrame(edges, "tree long, node long, parent long")
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sets_match_brute_force_jaccard(hot_spark, threshold):
    rng = random.Random(3)
    sets = {
        owner: {0, *rng.sample(range(14), rng.randint(1, 9))} for owner in range(70)
    }
    sets |= {70: set(range(200)), 71: set(range(50, 200)), 72: sets[0], 73: sets[1]}
    members = hot_spark.createDataFrame(
        [(owner, item) for owner in sets for item in sets[owner]], "owner int, item int"
    )
    pairs = [
        (a, b, sets[a] & sets[b], sets[a] | sets[b])
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 3
    ]
    expected = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in pairs
        if len(intersection) >= threshold * len(union)
    ]
    assert expected
    assert_same_rows(find_similar_sets(members, threshold, min_size=3), expected)


def test_detects_planted_communities_despite_hub(spark):
    rng = random.Random(4)
    nodes = [f"{group} {n}" for group in "abcde" for n in range(20)]
    edges = [
        (a, b, rng.randint(1, 3))
        for a, b in combinations(nodes, 2)
        if rng.random() < (0.5 if a[0] == b[0] else 0.01)
    ]
    edges += [("hub", node, 3) for node in nodes]
    labels = modularity_communities(
        symmetrize_edges(spark.createDataFrame(edges, EDGE_SCHEMA))
    ).filter(F.col("node") != "hub")
    group_labels = {(node[0], label) for node, label in labels.collect()}
    assert len(group_labels) == len({label for _, label in group_labels}) == 5


def test_communities_cover_all_contributors_and_exceed_modularity_threshold(
    spark, small_data
):
    members = {
        row.contributor: row
        for row in queries.editor_communities(spark, small_data).collect()
    }
    assert members.keys() == {
        row["contributor"] for row in fetch_statement_rows(small_data, "clean_edits")
    } - {None}
    sizes = Counter(row.community for row in members.values())
    assert all(
        row.community <= name and row.community_size == sizes[row.community]
        for name, row in members.items()
    )

    degree = Counter()
    internal_degree = Counter()
    volume = defaultdict(int)
    for edge in fetch_statement_rows(small_data, "replacement_graph"):
        for name, neighbor in [
            (edge["replaced"], edge["replacer"]),
            (edge["replacer"], edge["replaced"]),
        ]:
            degree[name] += edge["replacements"]
            volume[members[name].community] += edge["replacements"]
            internal_degree[name] += edge["replacements"] * (
                members[name].community == members[neighbor].community
            )
    assert all(
        members[name].inside_share
        == pytest.approx(internal_degree[name] / degree[name])
        for name in degree
    )
    assert (
        internal_degree.total() / degree.total()
        - sum((vol / degree.total()) ** 2 for vol in volume.values())
        > 0.25
    )


def test_community_detection_does_not_collect_nodes_to_driver(spark):
    def hash_id(node_id):
        return F.sha2(node_id.cast("string"), 512)

    edge_columns = (
        hash_id(F.col("id")),
        hash_id(F.col("id") + 20_000 - F.col("id") % 4),
        F.lit(1),
    )
    star_edges = symmetrize_edges(
        spark.range(16_000).select(*edge_columns).toDF("node", "other", "weight")
    )
    with measured(spark) as metrics:
        labels = modularity_communities(star_edges, min_gain=0.2)
    assert (
        labels.count() == 20_000 and labels.select("label").distinct().count() < 15_000
    )
    assert metrics.bytes_to_driver < 100_000


def test_local_moves_run_to_convergence_and_clean_up_intermediate_results(
    spark, tmp_path, monkeypatch
):
    calls, original = [], communities._choices
    monkeypatch.setattr(communities, "_MOVING_SHARE", 0.05)
    monkeypatch.setattr(
        communities, "_choices", lambda *args: calls.append(1) or original(*args)
    )
    monkeypatch.setattr(
        "editlife.sources.folders.shared_folder", lambda _: str(tmp_path)
    )
    edges = [
        (f"{group} {a}", f"{group} {b}", 1)
        for group in "abcdef"
        for a, b in combinations(range(4), 2)
    ]
    labels, _ = communities._run_local_moves(
        symmetrize_edges(spark.createDataFrame(edges, EDGE_SCHEMA)),
        Groups(("node",)),
        1e-6,
        0,
    )
    group_labels = {(row.node[0], row.label) for row in labels.collect()}
    assert (
        len(calls) > 12
        and len(group_labels) == len({label for _, label in group_labels}) == 6
    )
    assert len(list(tmp_path.iterdir())) == 1

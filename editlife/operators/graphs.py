"""Iterative graph algorithms on an edge table ``(node, other, weight)``.

Each pass joins the edges to a node table, salting high-degree nodes, and materializes the result in shared storage.
This keeps query plans short and limits the cost of a lost executor to one pass. Each result is released once the next
has been written.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import Groups, salted_join
from editlife.sources.folders import materialize, materialize_with_aggregates, release

_RANK_STEPS_PER_PASS = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("node", "other"))
    )


def with_shuffle_hint(nodes: DataFrame) -> DataFrame:
    """Request a shuffle hash join for a node table. Broadcasts go through the driver and accumulate in a loop."""
    return nodes.hint("shuffle_hash")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Return ``node`` and ``rank`` for weighted edges from ``node`` to ``other``, within a relative ``tolerance``.

    Ranks sum to 1, and dangling nodes distribute their rank to all nodes. A node's ``intake`` is the rank it receives
    in one pass from the uniform teleport term alone. Once no rank changes by more than a fraction of its intake, each
    is within the same fraction of its limit. This convergence criterion is no stricter for a hub than for a leaf,
    regardless of graph size.

    Edges are partitioned by source once. Each step shuffles only the ranks and the partial sums of their contributions.
    """
    edges = materialize(edges)
    source_groups = Groups.measure(edges, "node")
    endpoints = edges.select("node", "weight").union(edges.select("other", F.lit(0)))
    nodes, (node_count,) = materialize_with_aggregates(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")), F.count("*")
    )
    transition_weight = damping * F.col("weight") / F.col("outflow")
    transitions = materialize(
        source_groups.join(edges, with_shuffle_hint(nodes)).select(
            "node", "other", transition_weight.alias("share")
        )
    )
    release(edges)
    with source_groups.joining(transitions) as join_edges:
        ranks = _iterate_until_converged(
            join_edges, nodes, node_count, damping, tolerance
        )
    release(transitions)
    return ranks


def _iterate_until_converged(
    join_edges: Callable[[DataFrame], DataFrame],
    nodes: DataFrame,
    node_count: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    rank = F.col("rank")

    def run_pass(state: DataFrame, teleport: float) -> DataFrame:
        """Run one pass starting from the ranks in ``before`` and add the result as ``rank``."""
        passthrough_columns = [
            F.max(name).alias(name) for name in state.columns if name != "node"
        ]
        ranks = state.withColumn("rank", F.col("before"))
        for _ in range(_RANK_STEPS_PER_PASS):
            ranks = (
                join_edges(ranks.select("node", "rank"))
                .select(
                    F.col("other").alias("node"),
                    (F.col("share") * rank).alias("inflow"),
                )
                .unionByName(
                    state.withColumn("inflow", F.lit(teleport)),
                    allowMissingColumns=True,
                )
                .groupBy("node")
                .agg(*passthrough_columns, F.sum("inflow").alias("rank"))
            )
        return ranks

    # The first pass starts from zero ranks, so it yields the intakes. Later passes normalize ranks to a mean of 1.
    teleport = 1.0
    ranks = run_pass(nodes.withColumn("before", F.lit(0.0)), teleport).withColumn(
        "intake", rank
    )
    state = nodes
    while True:
        previous_state = state
        state, (total_rank, dangling_rank, max_change) = materialize_with_aggregates(
            ranks,
            F.sum(rank),
            F.sum(F.when(F.col("outflow") == 0, rank).otherwise(0)),
            F.max(F.abs(rank - F.col("before")) / F.col("intake")),
        )
        release(previous_state)
        if not node_count or max_change <= teleport * tolerance / 2:
            return state.select("node", (rank / (total_rank or 1)).alias("rank"))
        teleport = 1 - damping + damping * dangling_rank / total_rank
        ranks = run_pass(
            state.select(
                "node",
                "outflow",
                "intake",
                (rank * (node_count / total_rank)).alias("before"),
            ),
            teleport,
        )


def relabel_edges(
    edges: DataFrame, node_groups: Groups, labels: DataFrame
) -> DataFrame:
    """Replace both endpoints of symmetric ``edges`` with their ``label``. Measure ``node_groups`` on the same edges."""
    labels = with_shuffle_hint(labels.select("node", "label"))
    attributes = [name for name in edges.columns if name not in ("node", "other")]
    half_relabelled = node_groups.join(edges, labels).select(
        F.col("other").alias("node"), F.col("label").alias("other"), *attributes
    )
    return node_groups.join(half_relabelled, labels).select(
        F.col("label").alias("node"), "other", *attributes
    )


def compose_labels(fine_labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    """Map each label in ``fine_labels`` through ``coarse_labels``, leaving unmatched labels unchanged."""
    label_mapping = coarse_labels.select(
        F.col("node").alias("label"), F.col("label").alias("coarser")
    )
    joined = salted_join(
        fine_labels.select("node", "label"),
        with_shuffle_hint(label_mapping),
        ["label"],
        "left",
    )
    return joined.select("node", F.coalesce("coarser", "label").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component's ``label``, for symmetric edges without self-loops.

    Randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the lowest
    hash. The graph shrinks by a constant factor on average, so even a long chain takes logarithmically many passes.
    """
    edges = materialize(edges.select("node", "other"))
    levels = []
    for seed in count():
        neighbours = edges.select(
            "node", F.explode(F.array("node", "other")).alias("near")
        )
        levels.append(
            materialize(
                neighbours.groupBy("node").agg(
                    F.min_by("near", F.xxhash64("near", F.lit(seed))).alias("label")
                )
            )
        )
        previous_edges = edges
        contracted = relabel_edges(edges, Groups.measure(edges, "node"), levels[-1])
        edges, (edge_count,) = materialize_with_aggregates(
            contracted.filter(F.col("node") != F.col("other")).distinct(), F.count("*")
        )
        release(previous_edges)
        if not edge_count:
            break
    labels = levels.pop()
    for fine_labels in reversed(levels):
        labels = compose_labels(fine_labels, labels)
    return labels

"""Modularity-based community detection on weighted graphs, following the Louvain method (Blondel et al., 2008)."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.operators.graphs import compose_labels, with_shuffle_hint, relabel_edges
from editlife.operators.groups import Groups, salted_join
from editlife.sources.folders import materialize, materialize_with_aggregates, release

# Nodes move simultaneously, each assuming the others are fixed. Moving only this fraction stops pairs from swapping.
_MOVING_SHARE = 0.7


def modularity_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each ``node`` with its community ``label``.

    ``edges`` must be symmetric ``(node, other, weight)`` rows with integer weights. In each sweep, nodes move to the
    neighbouring community that increases modularity most, until the expected gain falls below ``min_gain``. Only then
    is each community contracted into a node, since contraction is irreversible. This repeats until a level gains less
    than ``min_gain``. The result is deterministic.
    """
    graph, labels = materialize(edges), None
    for level in count():
        node_groups = Groups.measure(graph, "node")
        level_labels, gain = _run_local_moves(graph, node_groups, min_gain, level)
        to_release = [graph, level_labels, labels] if level else [graph]
        labels = (
            materialize(compose_labels(labels, level_labels)) if level else level_labels
        )
        if gain < min_gain:
            release(*to_release)
            return labels.select("node", "label")
        grouped_edges = relabel_edges(graph, node_groups, level_labels).groupBy(
            "node", "other"
        )
        graph = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
        release(*to_release)


def _run_local_moves(
    graph: DataFrame, node_groups: Groups, min_gain: float, level: int
) -> tuple[DataFrame, float]:
    """Return each node's final ``label`` at this level, and the modularity gain over singleton communities.

    Each sweep scores the labels it starts with. Moves that did not increase modularity are rolled back and retried
    with half as many nodes, but always at least one, so the loop terminates on any graph.
    """
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"))
    best, (node_count, total) = materialize_with_aggregates(
        degrees.withColumn("label", F.col("node")), F.count("*"), F.sum("degree")
    )
    if not total:
        return best, 0.0
    non_loop_edges = node_groups.join(
        graph.filter(F.col("node") != F.col("other")), with_shuffle_hint(best)
    )
    self_loops = best.select(
        "node", F.col("node").alias("mover"), "degree", F.lit(0).alias("weight")
    )
    edges = materialize(
        self_loops.union(non_loop_edges.select("other", "node", "degree", "weight"))
    )
    nodes = best
    move_fraction = _MOVING_SHARE
    scores = []
    with node_groups.joining(edges) as join_edges:
        for sweep in count():
            candidates = _candidate_communities(join_edges, nodes)
            choices = node_groups.split(
                candidates,
                lambda subset, groups: _choices(groups.gathered(subset), total),
            )
            random_draw = F.when(
                F.col("promised") > 0,
                _hash_to_unit_interval("node", F.lit(level), F.lit(sweep)),
            )
            scored_nodes, (score, *move_stats) = materialize_with_aggregates(
                choices.withColumn("lot", random_draw),
                F.sum("held"),
                F.sum("promised") * (2 / total),
                F.min("lot"),
            )
            if not scores or score > scores[-1]:
                release(best)
                best, (expected_gain, min_draw), move_fraction = (
                    scored_nodes,
                    move_stats,
                    _MOVING_SHARE,
                )
                scores.append(score)
            else:
                release(scored_nodes)
                move_fraction /= 2
            if expected_gain * move_fraction < min_gain:
                break
            should_move = F.col("lot") <= max(move_fraction, min_draw)
            nodes = best.withColumn(
                "label", F.when(should_move, F.col("choice")).otherwise(F.col("label"))
            )
    release(edges)
    return best, float(scores[-1] - scores[0]) / total


def _candidate_communities(
    join_edges: Callable[[DataFrame], DataFrame], nodes: DataFrame
) -> DataFrame:
    """Return the candidate communities for each ``node`` (its own and its neighbours'), with their ``volume``."""
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    candidates = join_edges(
        salted_join(
            nodes.select("node", "label"), with_shuffle_hint(volumes), ["label"]
        )
    )
    is_own = (F.col("mover") == F.col("node")).alias("is_own")
    return candidates.select(
        F.col("mover").alias("node"), "degree", "label", "volume", "weight", is_own
    )


def _choices(offers: DataFrame, total: int) -> DataFrame:
    """Select the best candidate community for each node as ``choice``.

    ``held`` is the node's edge weight within its current community minus the weight expected by chance.
    ``promised`` is how much that score would increase if the node moved to ``choice``.
    """
    community_weights = offers.groupBy("node", "degree", "label", "volume").agg(
        F.sum("weight").alias("weight"), F.bool_or("is_own").alias("is_own")
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("degree")
    ).otherwise(0)
    # Use decimals so that sums do not depend on the order of addition.
    gain = (F.col("weight") - F.col("degree") * (volume_without_node / total)).cast(
        "decimal(24, 9)"
    )
    current_gain = F.max(F.when(F.col("is_own"), F.col("gain")))
    return (
        community_weights.withColumn("gain", gain)
        .groupBy("node", "degree")
        .agg(
            F.max(F.when(F.col("is_own"), F.col("label"))).alias("label"),
            F.max_by(
                "label",
                F.struct("gain", "is_own", _hash_to_unit_interval("label"), "label"),
            ).alias("choice"),
            current_gain.alias("held"),
            (F.max("gain") - current_gain).alias("promised"),
        )
    )


def _hash_to_unit_interval(*seeds: Column | str) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(1 << 20)) / (1 << 20)

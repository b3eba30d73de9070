"""Build the contributor replacement graph and derive authority scores, conflict groups and communities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.defaults import QUICK_SECONDS
from editlife.functions.aggregates import count_where, safe_divide
from editlife.operators.communities import modularity_communities
from editlife.operators.graphs import (
    symmetrize_edges,
    connected_components,
    pagerank,
    with_shuffle_hint,
)
from editlife.operators.groups import Groups, salted_join
from editlife.plans.history.edits import EditHistory
from editlife.sources.folders import materialize


def replacement_edges(history: EditHistory) -> DataFrame:
    """Return one edge per (``replaced``, ``replacer``) pair of contributors with consecutive edits on a page."""
    return (
        history.edits.filter(F.col("contributor") != F.col("next_contributor"))
        .groupBy(
            F.col("contributor").alias("replaced"),
            F.col("next_contributor").alias("replacer"),
        )
        .agg(
            F.count("*").alias("replacements"),
            count_where(F.col("life") < QUICK_SECONDS).alias("quick_replacements"),
            F.count_distinct("page_id").alias("pages"),
            safe_divide(F.sum("life"), F.count("*")).alias("mean_life"),
        )
    )


def _to_weighted_edges(edges: DataFrame, weight_column: str) -> DataFrame:
    return edges.select("replaced", "replacer", weight_column).toDF(
        "node", "other", "weight"
    )


def compute_authority(edges: DataFrame) -> DataFrame:
    """Run PageRank over ``replacement_edges``, with edges directed from the replaced contributor to the replacer."""
    return pagerank(_to_weighted_edges(edges, "replacements")).toDF(
        "contributor", "authority"
    )


def conflict_groups(edges: DataFrame, min_replacements: int = 2) -> DataFrame:
    """Find connected components of rivals: pairs with at least ``min_replacements`` quick replacements each way."""
    conflict_edges = _to_weighted_edges(edges, "quick_replacements").filter(
        F.col("weight") >= min_replacements
    )
    mutual_edges = materialize(
        symmetrize_edges(conflict_edges)
        .groupBy("node", "other")
        .count()
        .filter(F.col("count") == 2)
    )
    members = (
        mutual_edges.groupBy("node")
        .agg(F.count("*").alias("rivals"))
        .join(connected_components(mutual_edges), "node")
    )
    return _with_group_aggregates(members).select(
        F.col("node").alias("contributor"), "rivals", "group_name", "group_size"
    )


def communities(history: EditHistory) -> DataFrame:
    """Group named contributors into communities that mostly edit after one another, with per-member metrics.

    ``community`` is the lexicographically smallest member name. ``inside_share`` is the fraction of a contributor's
    replacements, in either direction, that involve another member; it is null for isolated contributors, who form
    singleton communities. ``peer_ratio`` is their mean lifetime divided by that of all the community's edits.
    """
    edits = materialize(
        history.named_edits.select("page_id", "contributor", "next_contributor", "life")
    )
    replaced_edits = edits.filter(F.col("contributor") != F.col("next_contributor"))
    edges = symmetrize_edges(
        replaced_edits.select(
            F.col("contributor").alias("node"), F.col("next_contributor").alias("other")
        )
    )
    edges = materialize(
        edges.groupBy("node", "other").agg(F.count("*").alias("weight"))
    )
    labels = with_shuffle_hint(modularity_communities(edges))

    by_node = Groups.measure(edges, "node")
    neighbour_labels = by_node.join(edges, labels).select(
        F.col("other").alias("node"), F.col("label").alias("far_label"), "weight"
    )
    inside_share = safe_divide(
        F.sum(
            F.when(F.col("label") == F.col("far_label"), F.col("weight")).otherwise(0)
        ),
        F.sum("weight"),
    )
    connected_nodes = (
        by_node.join(neighbour_labels, labels)
        .groupBy("node", "label")
        .agg(inside_share.alias("inside_share"))
    )

    lifetime_totals = edits.groupBy(F.col("contributor").alias("node")).agg(
        F.sum("life").alias("seconds"), F.count("*").alias("edits")
    )
    # Labels are member names, so using an isolated contributor's own name cannot collide with another community's label.
    members = lifetime_totals.join(
        with_shuffle_hint(connected_nodes), "node", "left"
    ).withColumn("label", F.coalesce("label", "node"))
    members_with_stats = _with_group_aggregates(
        members, safe_divide(F.sum("seconds"), F.sum("edits")).alias("community_avg")
    )
    score_avg = safe_divide("seconds", "edits")
    return members_with_stats.select(
        F.col("node").alias("contributor"),
        F.col("group_name").alias("community"),
        F.col("group_size").alias("community_size"),
        "inside_share",
        score_avg.alias("score_avg"),
        "community_avg",
        safe_divide(score_avg, "community_avg").alias("peer_ratio"),
    )


def _with_group_aggregates(members: DataFrame, *aggregates) -> DataFrame:
    members = materialize(members)
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size"), *aggregates
    )
    return salted_join(members, with_shuffle_hint(groups), ["label"])

"""Detect possible sockpuppet accounts: contributors who edit nearly the same articles."""

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame

from editlife.operators.similarity import find_similar_sets
from editlife.plans.history.edits import EditHistory


def lookalike_accounts(
    history: EditHistory, similarity: Fraction = Fraction(3, 5), min_pages: int = 5
) -> DataFrame:
    """Find all contributor pairs with at least ``min_pages`` pages each whose page sets meet the Jaccard threshold."""
    contributor_pages = (
        history.copies.select("contributor", "page_id")
        .dropna()
        .distinct()
        .toDF("owner", "item")
    )
    pairs = find_similar_sets(
        contributor_pages,
        similarity,
        min_pages,
        replace(history.by_page, keys=("item",)),
    )
    return pairs.toDF("contributor_a", "contributor_b", "shared_pages", "similarity")

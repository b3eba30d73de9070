"""Revision lineage from parent links, used to detect imported, merged and broken histories."""

from pyspark.sql import DataFrame

from editlife.operators.chains import trace_to_roots
from editlife.plans.history.edits import EditHistory


def revision_lineage(history: EditHistory) -> DataFrame:
    """Follow each edit's parent links and return its root revision, depth and chain status."""
    links = history.copies.select("page_id", "revision_id", "parent_id").toDF(
        "tree", "node", "parent"
    )
    return trace_to_roots(links).toDF(
        "page_id", "revision_id", "root_id", "depth", "status"
    )

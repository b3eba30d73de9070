"""Nest flat revisions into page rows of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.epochs import floor_div
from editlife.operators.groups import Groups
from editlife.operators.running import running_row_number, running_sum

# A history larger than this many bytes is split across multiple rows.
ROW_BYTES = 8 * 1024 * 1024

# Estimated size of a revision excluding its text. This also bounds the number of revisions in a row.
_REVISION_BYTES = 256


def nest_revisions(
    revisions: DataFrame, page_groups: Groups, row_bytes: int = ROW_BYTES
) -> DataFrame:
    """Return rows with the group keys, a ``revision`` array sorted by timestamp, and the array's ``first_position``.

    ``revisions`` must contain the keys of ``page_groups`` and the flat columns ``revision_id``, ``parent_id``,
    ``saved_at``, ``contributor`` and ``text``.
    """
    size_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _REVISION_BYTES
    )
    with_offsets = page_groups.scan(
        revisions,
        ["saved_at", "revision_id"],
        position=running_row_number(),
        bytes_so_far=running_sum(size_bytes),
    )
    revision = F.struct(
        F.col("revision_id").alias("id"),
        F.col("parent_id").alias("parentid"),
        F.col("saved_at").alias("timestamp"),
        "contributor",
        "text",
    )
    sorted_revisions = F.sort_array(
        F.collect_list(F.struct("position", revision.alias("revision")))
    )["revision"]
    return (
        with_offsets.groupBy(
            *page_groups.keys,
            floor_div(F.col("bytes_so_far") - size_bytes, row_bytes).alias("row_no")
        )
        .agg(
            sorted_revisions.alias("revision"),
            F.min("position").alias("first_position"),
        )
        .drop("row_no")
    )

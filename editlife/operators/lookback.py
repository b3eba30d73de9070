"""Partition windows with a short lookback or lookahead over an integer column into blocks of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.functions.epochs import floor_div

BLOCK = "block"
IS_OWN_BLOCK = "is_own_block"


def overlapping_blocks(
    rows: DataFrame, order_col: str, lookback: int, block_size: int
) -> DataFrame:
    """Assign each row a ``block`` by ``order_col``, and replicate the rows that an adjacent block needs.

    Each block spans ``block_size`` values. With a positive ``lookback``, every row's block also covers that many values
    before the row; with a negative one, that many after it. Partition the window by the group keys and ``block``, then
    filter on ``is_own_block``.
    """
    if abs(lookback) > block_size:
        raise ValueError("a row can only reach into the neighbouring block")
    own_block = floor_div(F.col(order_col), block_size)
    overlap_block = floor_div(F.col(order_col) + lookback, block_size)
    replicated = rows.withColumn(
        BLOCK, F.explode(F.array_distinct(F.array(own_block, overlap_block)))
    )
    return replicated.withColumn(IS_OWN_BLOCK, F.col(BLOCK) == own_block)

"""Tests for dropping redelivered records and for map-side deduplication before the shuffle."""

import pytest
from pyspark.sql import functions as F

from editlife.operators.repeats import find_new_records
from editlife.sources.batch_table import BatchTable
from editlife.streaming.jobs import insert_new_revisions
from tests.comparing import assert_same_rows
from tests.measuring import measured


@pytest.mark.parametrize("held", [3, 100_000], ids=["small table", "large table"])
def test_find_new_records_drops_existing_and_duplicate_keys(spark, held):
    batch_df = spark.range(-2, 2).union(spark.range(-1, 1))
    assert_same_rows(
        find_new_records(batch_df, spark.range(held), ["id"]), [(-2,), (-1,)]
    )


def test_deduplicates_before_shuffle(spark, tmp_path):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("revision_id")
    )
    batch_df = spark.range(9000, numPartitions=2).select(skewed_key)
    table = BatchTable(spark, str(tmp_path), "revision_id long")
    with measured(spark) as metrics:
        inserted_df = insert_new_revisions(table, 0, batch_df, "revision_id")
    assert_same_rows(inserted_df, batch_df.distinct().collect())
    assert metrics.rows_shuffled <= inserted_df.count() + 1
    assert_same_rows(
        insert_new_revisions(table, 1, batch_df.union(spark.range(3)), "revision_id"),
        [(1,), (2,)],
    )

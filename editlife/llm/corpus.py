"""Document join keys and shared Spark helpers for the corpus operators."""

from collections.abc import Iterable
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.llm.expressions import text_or_empty
from editlife.session import session_settings


def document_key(*extra_columns: Column) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text and any ``extra_columns``."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_columns).alias("digest")
    ).alias("key")


def keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all document columns in a ``row`` struct to avoid column name collisions in joins."""
    return docs.select(key, F.struct("*").alias("row"))


def field_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL schema fragment."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def shuffle_partition_count(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted after each write instead of at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )

"""User names that pass for somebody else's."""

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlife.operators.groups import scan
from editlife.operators.running import running_min
from editlife.plans.history.edits import EditHistory


def confusable_names(history: EditHistory) -> DataFrame:
    """Find accounts whose name differs only in case or Unicode form from an earlier editor's, given in ``resembles``.

    Scoring treats these names as distinct, but they look alike to readers. Each match is either an impersonator or
    one person whose score is split across accounts.
    """
    accounts = (
        history.copies.filter("is_registered")
        .groupBy("contributor")
        .agg(F.count("*").alias("edits"), F.min("start_epoch").alias("first_epoch"))
        .withColumn("folded", _normalize_name(F.col("contributor")))
    )
    order_cols = ["first_epoch", "contributor"]
    accounts_with_oldest = scan(
        accounts, ["folded"], order_cols, oldest=running_min(F.struct(*order_cols))
    )
    return accounts_with_oldest.filter(
        F.col("contributor") != F.col("oldest.contributor")
    ).select(
        "contributor",
        "edits",
        "first_epoch",
        F.col("oldest.contributor").alias("resembles"),
    )


def _normalize_name(name: Column) -> Column:
    """Apply NFKC normalization and full case folding. Uses a UDF because Spark has no built-in for either."""

    @F.arrow_udf("string")
    def normalize_udf(names: pa.Array) -> pa.Array:
        normalized = (
            normalize("NFKC", normalize("NFKC", raw).casefold())
            for raw in names.fill_null("").to_pylist()
        )
        return pa.array(normalized, pa.string())

    return normalize_udf(name)

"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key row size score copies words fingerprint data start range rows weight target count".split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    syllables = "ba de ki lo mu ran ser tin vo zé".split()
    words = (
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text``, optional ``source`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})
    )


def with_clashing(row: tuple) -> tuple:
    """Pad a row and append the ``CONFLICTING_COLUMNS`` values to match the output of ``create_corpus_df``."""
    return (
        *row,
        *[None] * (3 - len(row)),
        *(f"own {name}" for name in CONFLICTING_COLUMNS),
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, null and duplicate ids, and a duplicate row."""
    rng = random.Random(first_id)
    duplicate_row = first_id + 5, generate_text(rng, 60)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r "),
        (first_id + 3, "ÉCOLE Straße x İ 𝒳 \x00 one"),
        (first_id + 4, generate_text(rng, 30_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(rng, 40)),
        (None, generate_text(rng, 50)),
        (None, None),
        (-(2**62) - 1, "Word"),
        (2**62 + 1, "two words"),
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

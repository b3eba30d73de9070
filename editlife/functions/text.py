"""Column expressions for page text: tokenization, link host extraction, hashing and word diffs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"(?i)https?://(?=([a-z0-9.-]+))"


def _normalize_separators(text: Column) -> Column:
    for separator in "\t\n\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """Split text on spaces, tabs, line feeds and carriage returns, dropping empty tokens."""
    return F.array_remove(F.split(_normalize_separators(text), " "), "")


def linked_hosts(text: Column) -> Column:
    """Extract the distinct lowercased hosts of ``http://`` and ``https://`` URLs."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(text, F.lit(_HOST), 1), F.lower)
    )


def text_digest(text: Column) -> Column:
    """Hash the full text with SHA-256 so texts can be compared without shuffling them. Return null for null input."""
    return F.unhex(F.sha2(text, 256))


def word_difference(before: Column, after: Column) -> Column:
    """Return a bag-of-words diff as ``{words, words_added, words_removed}``, treating a null ``before`` as empty.

    Spark's array functions compare sets rather than multisets, so this step uses a vectorized Arrow UDF.
    """

    @F.arrow_udf("words long, words_added long, words_removed long")
    def difference(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        token_lists = pc.split_pattern(pa.concat_arrays([old_texts, new_texts]), " ")
        is_new, pair_indices = np.divmod(
            pc.list_parent_indices(token_lists).to_numpy(), len(new_texts)
        )
        tokens = pa.table(
            {"pair": pair_indices, "word": token_lists.flatten(), "is_new": is_new}
        ).filter(pc.field("word") != "")
        word_counts = tokens.group_by(["pair", "word"], use_threads=False).aggregate(
            [("is_new", "sum"), ("is_new", "count")]
        )
        new_counts = word_counts["is_new_sum"].to_numpy()
        deltas = 2 * new_counts - word_counts["is_new_count"].to_numpy()
        metrics = {
            "words": new_counts,
            "words_added": deltas.clip(min=0),
            "words_removed": (-deltas).clip(min=0),
        }
        totals = [
            np.bincount(word_counts["pair"].to_numpy(), counts, len(new_texts)).astype(
                np.int64
            )
            for counts in metrics.values()
        ]
        return pa.StructArray.from_arrays(totals, list(metrics))

    return difference(_normalize_separators(before), _normalize_separators(after))

"""Column expressions for text normalization, word splitting and sliding windows. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split ``text`` on the regex character class ``separators``, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def word_count(text: Column, separators: str = WHITE_SPACE) -> Column:
    return F.size(split_words(text, separators)).cast("long")


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(*window)`` to each sliding window of ``window_size`` items.

    A non-empty array shorter than ``window_size`` produces a single null-padded window.
    """

    # Read each window element by element: inside a lambda, ``slice`` copies the whole array on every call.
    def map_windows(array: Column) -> Column:
        first_items = F.slice(
            array, 1, F.greatest(F.size(array) - (window_size - 1), F.lit(1))
        )
        return F.transform(
            first_items,
            lambda first, i: func(
                first, *(F.get(array, i + offset) for offset in range(1, window_size))
            ),
        )

    return once(items, map_windows)


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Hash each word shingle with XXH64 (seed 42), after lowercasing A-Z and joining its words with spaces."""
    return map_sliding_windows(
        split_words(ascii_lower(text)),
        shingle_size,
        lambda *words: F.xxhash64(F.concat_ws(" ", *words)),
    )

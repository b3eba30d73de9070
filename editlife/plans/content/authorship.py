"""Attribution of each passage in the current articles to its original author.

A word is attributed to the earliest edit containing any of its current contexts, as in de Alfaro and Shavlovsky's
earliest plausible attribution (2013). A context is a skip-gram of three words from one sentence with at most one
word skipped, or an entire shorter sentence. Moving a sentence, or deleting and restoring it, therefore does not
change attribution, and rewording it credits only the new words. Case and punctuation are ignored, so copy-editing
earns no credit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlife.functions.aggregates import safe_divide
from editlife.functions.text import words
from editlife.plans.content.wording import get_edits_with_text
from editlife.plans.history.edits import EditHistory
from editlife.plans.scoring.revisions import REVISION_KEY
from editlife.sources.folders import materialize

_SENTENCE_BREAK = r"\n|(?<=[.!?])[ \t\r]"
_PUNCTUATION = r"[^ \p{L}\p{M}\p{N}]"

# Offsets of a context's three words, relative to the first.
_CONTEXT_OFFSETS = [(0, 1, 2), (0, 1, 3), (0, 2, 3)]


def passage_authors(history: EditHistory) -> DataFrame:
    """Split each article's latest known text into numbered passages, each with its original edit and contributor."""
    first_edit_aggs = [
        F.min("position").alias("position"),
        F.min_by("revision_id", "position").alias("revision_id"),
    ]

    # Consecutive revisions share nearly all their sentences, so deduplicate them map-side before building contexts.
    current_no = F.when(F.col("is_current"), F.col("sentence_no"))
    numbered_sentences = F.posexplode(F.split("text", _SENTENCE_BREAK)).alias(
        "sentence_no", "sentence"
    )
    sentences = materialize(
        get_edits_with_text(history)
        .select(*REVISION_KEY, "position", "is_current", numbered_sentences)
        .groupBy("page_id", "sentence", current_no.alias("current_no"))
        .agg(*first_edit_aggs)
        # Co-locate each page's sentences so contexts also deduplicate map-side. Rebalancing still splits hot pages.
        .hint("rebalance", "page_id")
        .sortWithinPartitions("page_id")
        .withColumn("words", words(F.col("sentence")))
        .withColumn("tokens", _hash_tokens(F.col("words")))
        .withColumn("words", F.when(F.col("current_no").isNotNull(), F.col("words")))
        .drop("sentence")
    )
    first_seen = (
        _explode_contexts(sentences).groupBy("page_id", "context").agg(*first_edit_aggs)
    )

    current_contexts = _explode_contexts(sentences.dropna(subset="current_no")).select(
        "page_id", "context", "current_no", "covered"
    )
    # Force a sort-merge join: the planner underestimates the contexts from the sentence files and would broadcast them.
    with_origin = current_contexts.join(
        first_seen.hint("merge"), ["page_id", "context"]
    )
    with_origin = with_origin.select("*", F.inline("covered")).dropna(subset="word")
    attributed_words = with_origin.groupBy(
        "page_id", "current_no", "word_no", "word"
    ).agg(*first_edit_aggs)
    passages = _group_into_passages(attributed_words).join(history.copies, REVISION_KEY)
    return passages.select(
        "page_id",
        "passage_no",
        "contributor",
        "revision_id",
        "start_epoch",
        "words",
        "passage",
    )


def aggregate_author_totals(passages: DataFrame, dump_time: int) -> DataFrame:
    """Aggregate ``passage_authors`` output into surviving words and their mean age at dump time per named contributor."""
    age = (dump_time - F.col("start_epoch")).cast("double")
    return (
        passages.dropna(subset="contributor")
        .groupBy("contributor")
        .agg(
            F.count_distinct("page_id").alias("pages"),
            F.count("*").alias("passages"),
            F.sum("words").alias("words"),
            safe_divide(F.sum(F.col("words") * age), F.sum("words")).alias(
                "mean_word_age"
            ),
        )
    )


def _hash_tokens(raw_words: Column) -> Column:
    """Hash each word, ignoring case and punctuation. Zero-pad sentences that are too short for a context."""
    normalized_words = F.split(
        F.lower(F.regexp_replace(F.array_join(raw_words, " "), _PUNCTUATION, "")), " "
    )
    hashes = F.zip_with(
        raw_words,
        normalized_words,
        lambda raw, normalized: F.xxhash64(
            F.when(normalized == "", raw).otherwise(normalized)
        ),
    )
    return F.concat(
        hashes,
        F.array_repeat(
            F.lit(0).cast("long"), len(_CONTEXT_OFFSETS[0]) - F.size(raw_words)
        ),
    )


def _explode_contexts(sentences: DataFrame) -> DataFrame:
    """Explode each sentence into one row per ``context``, with its words and their indices in ``covered``."""
    start_tokens = sentences.select("*", F.posexplode("tokens").alias("start", "token"))
    with_offsets = start_tokens.withColumn(
        "shape", F.explode(F.lit([list(offsets) for offsets in _CONTEXT_OFFSETS]))
    )
    word_indices = [F.col("start") + F.col("shape")[index] for index in range(3)]
    context_words = (
        F.struct(word_index.alias("word_no"), F.get("words", word_index).alias("word"))
        for word_index in word_indices
    )
    return (
        with_offsets.filter(word_indices[-1] < F.size("tokens"))
        .withColumn(
            "context",
            F.xxhash64(*(F.get("tokens", word_index) for word_index in word_indices)),
        )
        .withColumn("covered", F.array(*context_words))
    )


def _group_into_passages(attributed_words: DataFrame) -> DataFrame:
    """Group consecutive words from the same edit into passages.

    The per-page window is safe because it only covers the current text, which already fit in a single row.
    """
    page_window = Window.partitionBy("page_id").orderBy("current_no", "word_no")
    is_passage_start = ~F.col("revision_id").eqNullSafe(
        F.lag("revision_id").over(page_window)
    )
    numbered = attributed_words.withColumn(
        "begins", is_passage_start.cast("long")
    ).withColumn("passage_no", F.sum("begins").over(page_window))
    ordered_words = F.sort_array(
        F.collect_list(F.struct("current_no", "word_no", "word"))
    )["word"]
    return numbered.groupBy("page_id", "passage_no", "revision_id").agg(
        F.count("*").alias("words"), F.array_join(ordered_words, " ").alias("passage")
    )

"""Run the corpus operators with production settings on a directory of ``NAME.parquet`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.llm.attention import GatedAttention
from editlife.llm.backoff import leave_one_out_scores
from editlife.llm.decontamination import measure_contamination
from editlife.llm.html_extraction import (
    extract_main_text,
    load_sample_blocks,
    train_block_tree,
)
from editlife.llm.mixing import MixConfig, plan_mix, repeating_weights
from editlife.llm.quality import THRESHOLD, quality_scores, train_quality_model
from editlife.llm.repeated_spans import remove_repeated_spans
from editlife.llm.simhash import near_duplicate_groups
from editlife.llm.token_counts import count_tokens
from editlife.llm.token_files import read_token_files, write_token_files
from editlife.llm.tokenizing import TokenizerFile
from editlife.operators.partitioning import spread
from editlife.sources.folders import scratch_folder
from editlife.sources.tables import table_path

SOURCE_MIX = MixConfig(repeating_weights([1, 2, 3]), budget=1.0, max_epochs=3)

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# New output directory for the token files. If unset, they go to scratch space that is removed when the job ends.
TOKEN_FOLDER_SETTING = "spark.editlife.tokenFolder"

# Tables with fewer bytes per core than this are repartitioned before text processing.
_TARGET_BYTES_PER_CORE = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_across_cores(texts: DataFrame) -> DataFrame:
    return spread(texts, _TARGET_BYTES_PER_CORE)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents whose labels are excluded from quality model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> GatedAttention:
    return train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def export_and_read_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files, then read back each document's offset, token count and checksum."""
    output_dir = (
        spark.conf.get(TOKEN_FOLDER_SETTING, None)
        or f"{scratch_folder(spark, 'tokens')}/files"
    )
    write_token_files(docs, output_dir, TokenizerFile.named(TRAINING_TOKENIZER), END_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to token files and return the location and checksum of each document's token ids."""
    return export_and_read_tokens(spark, documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 1, 2, 3."""
    plan = plan_mix(documents(spark, data_dir), SOURCE_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    texts = extract_main_text(
        repartition_across_cores(read_corpus_table(spark, data_dir, "pages")),
        train_block_tree(load_sample_blocks(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = quality_scores(
        repartition_across_cores(docs), fit_quality_model(spark, docs, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with benchmark items, and a digest of the matching item ids."""
    report = measure_contamination(
        documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context window."""
    counts = count_tokens(
        documents(spark, data_dir), TokenizerFile.named(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Stupid Backoff score and perplexity, using corpus-wide trigram counts."""
    return leave_one_out_scores(documents(spark, data_dir))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles, and the minimum id in its connected component.

    Documents are connected when the Hamming distance between their fingerprints is at most 2.
    """
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )

"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes to a new folder."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from editlife.llm.backoff import (
    BackoffConfig,
    backoff_scores,
    count_ngrams,
    leave_one_out_scores,
)
from editlife.llm.decontamination import ContaminationRule, decontaminate
from editlife.llm.html_extraction import (
    extract_main_text,
    load_sample_blocks,
    train_block_tree,
)
from editlife.llm.minhash import MinHashConfig, compute_fingerprints
from editlife.llm.mixing import MixConfig, mixed, named_weights
from editlife.llm.quality import THRESHOLD, filter_by_quality, train_quality_model
from editlife.llm.repeated_spans import RepeatSearchConfig, remove_repeated_spans
from editlife.llm.simhash import SimHashConfig, without_near_duplicates
from editlife.llm.token_counts import count_tokens
from editlife.llm.token_files import write_token_files
from editlife.llm.tokenizing import TokenizerFile
from editlife.reporting import RunReport, log
from editlife.session import get_session
from editlife.sources.folders import (
    LARGE_ROW_OPTIONS,
    require_paths_absent,
    scratch_scope,
)


def _extract(pages: DataFrame, options: Namespace) -> None:
    """Extract the main text from web pages, using page_id as the doc_id."""
    extracted_pages = extract_main_text(
        pages, train_block_tree(load_sample_blocks(pages.sparkSession))
    )
    _save(extracted_pages.withColumnRenamed("page_id", "doc_id"), options)


def _filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Train a quality classifier on the labelled documents and keep all documents that meet the threshold."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    _save(filter_by_quality(docs, model, options.threshold), options)


def _score_language(docs: DataFrame, options: Namespace) -> None:
    """Compute each document's stupid backoff score and perplexity."""
    config = BackoffConfig(options.order)
    if options.corpus:
        _save(
            backoff_scores(
                docs,
                count_ngrams(docs.sparkSession.read.parquet(options.corpus), config),
            ),
            options,
        )
    else:
        _save(leave_one_out_scores(docs, config), options)


def _fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Compute each document's packed MinHash fingerprint."""
    _save(compute_fingerprints(docs, MinHashConfig(bins=options.bins)), options)


def _deduplicate(docs: DataFrame, options: Namespace) -> None:
    """Remove near-duplicates, keeping one document per SimHash cluster."""
    _save(
        without_near_duplicates(docs, SimHashConfig(max_distance=options.max_distance)),
        options,
    )


def _remove_repeated_spans(docs: DataFrame, options: Namespace) -> None:
    """Remove long repeated substrings, and output the spans and the remaining bytes."""
    _save(remove_repeated_spans(docs, RepeatSearchConfig(options.min_bytes)), options)


def _decontaminate(docs: DataFrame, options: Namespace) -> None:
    """Drop documents whose overlap with a benchmark reaches the contamination threshold."""
    benchmark = docs.sparkSession.read.parquet(options.benchmark)
    _save(
        decontaminate(docs, benchmark, ContaminationRule(options.window_words)), options
    )


def _mix(docs: DataFrame, options: Namespace) -> None:
    """Upsample and downsample documents to match the given source weights."""
    _save(
        mixed(
            docs,
            MixConfig(
                named_weights(dict(options.weights)), options.budget, options.max_epochs
            ),
        ),
        options,
    )


def _count_tokens(docs: DataFrame, options: Namespace) -> None:
    """Count each document's tokens."""
    _save(count_tokens(docs, TokenizerFile.read(options.tokenizer)), options)


def _write_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write the documents as token files, in the order of their ids."""
    write_token_files(
        docs, options.output, TokenizerFile.read(options.tokenizer), options.end_id
    )


def _save(df: DataFrame, options: Namespace) -> None:
    df.write.options(**LARGE_ROW_OPTIONS).parquet(options.output)


def source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "--labels": dict(
        required=True, help="a Parquet table of doc_id and quality, 0 or 1"
    ),
    "--threshold": dict(
        type=float, default=THRESHOLD, help="the least score that is kept"
    ),
    "--corpus": dict(
        help="the Parquet table whose n-grams are counted; by default the input itself"
    ),
    "--order": dict(
        type=int, default=BackoffConfig.order, help="the words in the longest n-gram"
    ),
    "--bins": dict(
        type=int,
        default=MinHashConfig.bins,
        help="the bins of a fingerprint, a power of two",
    ),
    "--max-distance": dict(
        type=int,
        default=SimHashConfig.max_distance,
        help="the bits in which linked texts may differ",
    ),
    "--min-bytes": dict(
        type=int,
        default=RepeatSearchConfig.min_bytes,
        help="the shortest repeat that is cut",
    ),
    "--benchmark": dict(required=True, help="a Parquet table of item_id and text"),
    "--window-words": dict(
        type=int,
        default=ContaminationRule.window_words,
        help="the words that make a hit",
    ),
    "--weights": dict(
        required=True,
        nargs="+",
        type=source_weight,
        help="SOURCE=WEIGHT; other sources are left out",
    ),
    "--budget": dict(
        type=float,
        default=MixConfig.budget,
        help="the words of the mix, as a multiple of the input's",
    ),
    "--max-epochs": dict(
        type=float,
        default=MixConfig.max_epochs,
        help="how often a source may be gone through",
    ),
    "--tokenizer": dict(required=True, help="a tokenizer's .json file"),
    "--end-id": dict(
        required=True, type=int, help="the id that is put after each document"
    ),
}

_COMMANDS = {
    "extract": (_extract, []),
    "filter-quality": (_filter_quality, ["--labels", "--threshold"]),
    "score-language": (_score_language, ["--corpus", "--order"]),
    "fingerprint": (_fingerprint, ["--bins"]),
    "deduplicate": (_deduplicate, ["--max-distance"]),
    "cut-repeats": (_remove_repeated_spans, ["--min-bytes"]),
    "decontaminate": (_decontaminate, ["--benchmark", "--window-words"]),
    "mix": (_mix, ["--weights", "--budget", "--max-epochs"]),
    "count-tokens": (_count_tokens, ["--tokenizer"]),
    "write-tokens": (_write_tokens, ["--tokenizer", "--end-id"]),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser("python -m editlife.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser.parse_args(argv)


def run_command(spark: SparkSession, options: Namespace) -> None:
    require_paths_absent(spark, options.output)
    with scratch_scope(), RunReport("corpus").stage(options.command):
        options.job(spark.read.parquet(options.input), options)


def main() -> None:
    options = parse()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    with get_session(f"editlife {options.command}") as spark:
        run_command(spark, options)

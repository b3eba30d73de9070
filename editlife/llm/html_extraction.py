"""Main text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

A decision tree classifies each block as content or boilerplate from the word counts and link densities of the block
and its neighbours. Those features alone may not separate an ad from a short paragraph, so the tree also uses the
block's ``BlockRole`` and ``PageRegion``. During extraction only HTML parsing runs in Python; the features and the
tree are column expressions, and no shuffle is needed.
"""

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.llm.batches import split_batches
from editlife.llm.corpus import field_ddl
from editlife.llm.decision_tree import Tree, predict_with_tree, fit_tree
from editlife.llm.html_blocks import PageRegion, BlockRole, extract_text_blocks

_BLOCKS = "blocks array<struct<text string, words long, link_density double, role long, place long>>"
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int64(),
        "link_density": pa.float64(),
        "role": pa.int64(),
        "place": pa.int64(),
    }
)
_MAX_BATCH_BYTES = 2 * 1024 * 1024


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``blocks`` in document order, as parsed by ``html_blocks``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", _MAX_BATCH_BYTES):
            blocks = [
                extract_text_blocks(html or "") for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "blocks", pa.array(blocks, pa.list_(_BLOCK_TYPE))
            )

    schema = f"{field_ddl(pages, 'page_id')}, {field_ddl(pages, 'url')}, {_BLOCKS}"
    return pages.select("page_id", "url", "html").mapInArrow(parse_batches, schema)


def load_sample_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training data: labelled blocks from synthetic pages with common layouts."""
    blocks_pdf = csv.read_csv(
        pa.py_buffer((files(__package__) / "labelled_blocks.csv").read_bytes())
    ).to_pandas()
    blocks_pdf["role"] = [BlockRole[name.upper()].value for name in blocks_pdf["role"]]
    blocks_pdf["place"] = [
        PageRegion[name.upper()].value for name in blocks_pdf["place"]
    ]
    return spark.createDataFrame(
        pa.Table.from_pandas(blocks_pdf.reset_index(names="position"))
    )


def train_block_tree(
    labelled_blocks: DataFrame, max_depth: int = 8, max_rows: int = 200_000
) -> Tree:
    """Fit a decision tree to a table of ``page``, ``position``, ``is_content`` and the numeric block fields.

    At most ``max_rows`` blocks are sampled, deterministically by hash. Blocks with nulls are excluded from the
    training rows but still contribute to their neighbours' features.
    """
    block = F.struct("position", "words", "link_density", "role", "place", "is_content")
    pages = labelled_blocks.groupBy("page").agg(
        F.sort_array(F.collect_list(block)).alias("blocks")
    )
    features = _block_features(F.col("blocks"), F.col("at"))
    exploded_blocks = pages.select(
        "page", "blocks", F.posexplode("blocks.is_content").alias("at", "is_content")
    )
    training_data = exploded_blocks.withColumns(features).drop("blocks").dropna()
    sample = training_data.orderBy(F.xxhash64("page", "at")).limit(max_rows).toArrow()
    feature_arrays = {name: sample[name].to_numpy() for name in features}
    return fit_tree(
        feature_arrays,
        sample["is_content"].to_numpy().astype(bool),
        max_depth,
        first="place",
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages``.

    The blocks that ``tree`` classifies as content are joined with spaces. Pages with null or empty ``html``, or with
    no content blocks, produce an empty string. Rows with null or duplicate IDs or URLs are processed independently,
    other columns are ignored, and empty input returns no rows.
    """
    blocks = F.col("blocks")
    content_blocks = F.filter(
        blocks, lambda _, index: predict_with_tree(tree, _block_features(blocks, index))
    )
    return extract_page_blocks(pages).select(
        "page_id", "url", F.array_join(content_blocks["text"], " ").alias("text")
    )


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for the block at ``index``. Neighbour features default to 0 at page boundaries."""
    features = {
        name: F.get(blocks, index)[name]
        for name in ("place", "link_density", "words", "role")
    }
    for neighbour, offset in (("previous", -1), ("next", 1)):
        for name in ("link_density", "words"):
            features[f"{neighbour}_{name}"] = F.coalesce(
                F.get(blocks, index + offset)[name], F.lit(0)
            )
    return features

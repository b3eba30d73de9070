"""A quality classifier that learns which passages matter from document-level labels.

Each passage is featurized by ``passages`` and weighted by ``attention``. The model is trained on a bounded sample of
the labelled documents. Scoring is a single pass over the corpus with no shuffle, and uses only the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlife.llm.attention import GatedAttention, TrainingConfig, fit_gated_attention
from editlife.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches,
    text_slice_bounds,
)
from editlife.llm.corpus import document_key, field_ddl
from editlife.llm.passages import N_FEATURES, passage_features
from editlife.operators.groups import salted_join
from editlife.sources.folders import materialize, release

THRESHOLD = 0.5

_MAX_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``documents`` and ``passages`` in the training sample. Whole documents are sampled in hash order."""

    documents: int = 10_000
    passages: int = 60_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> GatedAttention:
    """Train the model on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Null and invalid labels are ignored, multiple labels for an id are averaged, and documents are deduplicated.
    If all labels are equal, the score is constant. With no labels it is 0.5, which filters nothing out.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled_ids = (
        salted_join(docs.select("doc_id"), mean_labels, ["doc_id"])
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(labelled_ids.limit(limits.documents)), "doc_id"
    )
    unique_docs = texts.select(
        F.xxhash64(document_key()).alias("lot"), "label", "text"
    ).dropDuplicates(["lot"])
    features_df = materialize(
        unique_docs.mapInArrow(
            _featurize_batches, "lot long, label double, size long, features binary"
        )
    )

    selected_hashes = []
    remaining_passages = limits.passages
    for doc_hash, n_passages in (
        features_df.select("lot", "size").orderBy("lot").take(limits.documents)
    ):
        if n_passages <= remaining_passages:
            selected_hashes.append(doc_hash)
            remaining_passages -= n_passages
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    sample = features_df.join(F.broadcast(selected_df), "lot").toArrow().sort_by("lot")
    release(features_df)
    features = (
        flatten_bytes(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_FEATURES)
    )
    return fit_gated_attention(
        features, sample["size"].to_numpy(), sample["label"].to_numpy(), config
    )


def quality_scores(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and per-passage ``attention`` weights for each row of ``docs``.

    Null and empty texts are scored as a single passage with no words. Rows with null or duplicate ids are each
    scored. Empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
            features, n_passages = passage_features(batch["text"])
            scores, attention = model.predict(features, n_passages)
            attention_by_doc = pa.ListArray.from_arrays(
                np.cumsum([0, *n_passages]), attention.astype(np.float32)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "attention": attention_by_doc,
                }
            )

    schema = f"{field_ddl(docs, 'doc_id')}, score double, attention array<float>"
    return docs.select("doc_id", "text").mapInArrow(score_batches, schema)


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``quality_scores`` score is at least ``threshold``."""

    @F.arrow_udf("boolean")
    def meets_threshold(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, length)
            for start, length in text_slice_bounds(texts, _MAX_BATCH_BYTES)
        )
        return pa.array(
            np.concatenate(
                [model.predict(*passage_features(batch))[0] for batch in batches]
            )
            >= threshold
        )

    return docs.filter(meets_threshold("text"))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        features, n_passages = passage_features(batch["text"])
        features_by_doc = to_binary_array(
            features.ravel(), np.cumsum([0, *n_passages]) * N_FEATURES
        )
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "label": batch["label"],
                "size": n_passages,
                "features": features_by_doc,
            }
        )

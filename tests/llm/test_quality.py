"""Test the quality model on held-out documents. The texts, injected spam and labels are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from editlife.llm.attention import (
    GatedAttention,
    TrainingConfig,
    fit_gated_attention,
    compute_gradients,
)
from editlife.llm.passages import PASSAGE_WORDS, passage_features
from editlife.llm.quality import (
    SampleLimits,
    filter_by_quality,
    quality_scores,
    train_quality_model,
)
from tests.comparing import assert_same_rows
from tests.llm.made_up_corpus import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_clashing,
)

LABEL_SCHEMA = "doc_id long, quality int"
NUM_PASSAGES = 6


@pytest.fixture(scope="module")
def rows():
    """Generate documents. Those with odd IDs have one spam passage, at index ``doc_id // 2 % NUM_PASSAGES``."""
    rng = random.Random(1)

    def generate_document(doc_id):
        passages = [generate_text(rng, PASSAGE_WORDS) for _ in range(NUM_PASSAGES)]
        if doc_id % 2:
            passages[doc_id // 2 % NUM_PASSAGES] = (
                generate_text(rng, PASSAGE_WORDS, 5).upper().replace(" ", "!! ")
            )
        return " ".join(passages)

    return [(doc_id, generate_document(doc_id)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (9000, 0),
    ]
    return train_quality_model(
        create_corpus_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_spam_passage_determines_prediction_and_has_highest_attention(
    spark, rows, model
):
    held_out = quality_scores(create_corpus_df(spark, rows[200:]), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in held_out)
    assert all(
        np.argmax(row.attention) == row.doc_id // 2 % NUM_PASSAGES
        for row in held_out
        if row.doc_id % 2
    )


def test_edge_cases_are_scored_and_filtered_consistently(spark, rows, model):
    input_rows = make_edge_case_rows() + rows[:4]
    expected_scores = [
        float(model.predict(*passage_features(pa.array([text or ""])))[0][0])
        for _, text in input_rows
    ]
    assert all(0 <= score <= 1 for score in expected_scores)
    scores_df = quality_scores(create_corpus_df(spark, input_rows), model).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores_df, [(row[0], score) for row, score in zip(input_rows, expected_scores)]
    )
    expected_rows = [
        with_clashing(row)
        for row, score in zip(input_rows, expected_scores)
        if score >= 0.5
    ]
    assert_same_rows(
        filter_by_quality(create_corpus_df(spark, input_rows), model), expected_rows
    )
    assert quality_scores(create_corpus_df(spark, []), model).collect() == []


def test_model_without_labels_rejects_nothing(spark):
    docs_df = create_corpus_df(spark, make_edge_case_rows())
    untrained_model = train_quality_model(
        docs_df, spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row.score for row in quality_scores(docs_df, untrained_model).collect()
    } == {0.5}


@pytest.mark.parametrize(
    "bound, expected", [(SampleLimits(documents=7), 7), (SampleLimits(passages=20), 3)]
)
def test_training_sample_respects_limits(spark, rows, monkeypatch, bound, expected):
    monkeypatch.setattr(
        "editlife.llm.quality.fit_gated_attention",
        lambda _, sizes, *args: sizes.tolist(),
    )
    labels_df = spark.createDataFrame([(doc_id, 1) for doc_id, _ in rows], LABEL_SCHEMA)
    assert (
        train_quality_model(create_corpus_df(spark, rows * 2), labels_df, bound)
        == [NUM_PASSAGES] * expected
    )


def test_batch_features_match_per_document_features():
    texts = [text for _, text in make_edge_case_rows()] + [
        " lead",
        "trail \n",
        "x " * 65,
    ]
    batch_features, sizes = passage_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([passage_features(pa.array([t], pa.string()))[0] for t in texts]),
    )
    assert sizes.tolist() == [1, 1, 1, 1, 469, *[1] * 9, 2]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 0.5])
    instances = rng.normal(size=(7, 5))
    initial_weights = fit_gated_attention(
        instances, sizes, labels, TrainingConfig(4, 3, steps=0)
    ).weights
    weights = {
        name: rng.normal(size=weight.shape) for name, weight in initial_weights.items()
    }

    def compute_loss(name, delta):
        perturbed_model = GatedAttention(
            np.zeros(5), np.ones(5), weights | {name: weights[name] + delta}
        )
        scores, _ = perturbed_model.predict(instances, sizes)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, grad in compute_gradients(weights, instances, sizes, labels).items():
        step = 1e-6 * rng.normal(size=grad.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


@pytest.mark.parametrize("block_bytes", [1, 700, 20_000])
def test_features_are_independent_of_block_size(rows, block_bytes):
    texts = pa.array([text for _, text in make_edge_case_rows() + rows[:20]])
    for actual, expected in zip(
        passage_features(texts, block_bytes), passage_features(texts, 2**40)
    ):
        assert np.array_equal(actual, expected)


def test_peak_memory_is_bounded_for_large_text():
    texts = pa.array([generate_text(random.Random(5), 20_000) * 100])
    tracemalloc.start()
    passage_features(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes

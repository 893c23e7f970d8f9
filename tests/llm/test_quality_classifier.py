"""Test the byte network's gradients, full-text coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from loadbay.llm import byte_network, jobs, quality_classifier
from loadbay.llm.byte_network import (
    ByteNetwork,
    Chunks,
    fit_network,
    compute_gradients,
    predict_proba,
)
from loadbay.llm.quality_classifier import score_quality, train_quality_classifier
from tests.comparing import to_multiset
from tests.llm import corpus
from tests.llm.corpus import prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, count):
    """Generate synthetic low-quality text."""
    return prose(seed, count).replace(" ", "### ")


@pytest.fixture(scope="module")
def network():
    texts = [generate(n, 60) for n in range(50) for generate in (junk, prose)]
    return fit_network(pa.array(texts), np.arange(100) % 2, steps=100, seed=0)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in byte_network.init_network(rng)]
    weights = [rng.normal(0, 0.2, shape) for shape in shapes]
    texts = pa.array([prose(1, 12), junk(2, 8), ""])
    labels = np.array([1, 0, 0])

    def compute_loss(index, delta):
        perturbed = [
            values + delta if n == index else values for n, values in enumerate(weights)
        ]
        return -np.log(
            abs(1 - labels - predict_proba(ByteNetwork(*perturbed), texts))
        ).mean()

    for index, gradient in enumerate(
        compute_gradients(ByteNetwork(*weights), Chunks(texts)[:], labels)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_diff = compute_loss(index, step) - compute_loss(index, -step)
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=0.02)


@pytest.mark.parametrize("length", [5, 127, 128, 129, 252, 253, 1000])
def test_chunks_cover_every_five_byte_window(length):
    text = bytes(
        np.random.default_rng(length).integers(128, size=length, dtype=np.uint8)
    )
    chunks = Chunks(pa.array([b"before", text, b"after"]))
    text_chunks = [bytes(chunk).rstrip(b"\xff") for chunk in chunks[chunks.owners == 1]]
    assert all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[n : n + 5] in chunk for chunk in text_chunks)
        for n in range(length - 4)
    )


def test_junk_lowers_score_at_either_end_of_long_text(network):
    clean_text = prose(1, 2000)
    junk_text = junk(2, 8000)
    scores = predict_proba(
        network, pa.array([clean_text, clean_text + junk_text, junk_text + clean_text])
    )
    assert scores[0] > 0.9 and max(scores[1:]) < 0.3


def test_held_out_recall_is_high_without_label_leakage(
    spark, larger_data_dir, tmp_path
):
    docs_df, labels_df = (
        jobs.read_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    scored_df = jobs.compute_quality_scores(spark, larger_data_dir)
    labeled_df = scored_df.join(labels_df, "doc_id")
    accuracy = avg((col("predicted") == col("quality")).cast("int"))
    recall = dict(
        labeled_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.8

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labeled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rescored_df = jobs.compute_quality_scores(spark, str(tmp_path))
    scores = [
        dict(df.select("doc_id", "score").collect()) for df in (scored_df, rescored_df)
    ]
    assert len(scores[0]) == docs_df.count() and scores[0] == pytest.approx(
        scores[1], abs=1e-5
    )


def test_training_sample_respects_example_and_byte_limits(
    documents, frame, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "fit_network", lambda texts, *_: texts.to_pylist()
    )
    docs_df = documents(
        [(n, "x" * (100 if n % 50 else 9000), "s") for n in range(1000)]
    )
    labels_df = frame([(n, n % 2) for n in range(1000)], LABEL_SCHEMA)
    assert len(train_quality_classifier(docs_df, labels_df, max_examples=70)) == 70
    assert (
        train_quality_classifier(docs_df, labels_df, max_bytes=20_050)
        == [b"x" * 100] * 200
    )


def test_handles_edge_case_rows_and_conflicting_columns(documents, frame):
    docs_df = corpus.with_conflicting_columns(
        documents(corpus.make_edge_case_documents())
    )
    labels_df = frame(
        [(1, 0), (2, 0), (2, 0), (4, 1), (5, 1), (6, None), (7, 3), (None, 0)],
        LABEL_SCHEMA,
    )
    scored_df = score_quality(
        docs_df, train_quality_classifier(docs_df, labels_df, steps=60)
    )
    scores = scored_df.select("text", "score").collect()
    assert len(scores) == len(corpus.make_edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[None] == pytest.approx(dict(scores)[""]) and dict(scores)[""] < 0.3
    )
    corpus.assert_extra_columns_preserved(scored_df, "score")


def test_handles_empty_labels_and_empty_input(documents, frame, network):
    docs_df = documents([(1, "a text", "s")])
    untrained_network = train_quality_classifier(docs_df, frame([], LABEL_SCHEMA))
    assert to_multiset(
        score_quality(docs_df, untrained_network).select("score")
    ) == to_multiset([(0.5,)])
    assert score_quality(documents([]), network).collect() == []

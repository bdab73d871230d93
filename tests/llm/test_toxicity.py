"""Gradient checks and held-out accuracy tests for the toxicity classifier. The offensive words are synthetic."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df
from wattloom.llm import toxicity
from wattloom.llm.queries import toxicity_scores
from wattloom.llm.text_cnn import iter_embedding_indices, train
from wattloom.llm.toxicity import calibrate_thresholds, score_toxicity


def example(doc_id):
    insult = "You ZORBLAX, snarfle!" if doc_id % 4 == 0 else "you"
    return f"{generate_text(doc_id, 15, 200)} {insult} {generate_text(doc_id + 5000, 15, 200)}"


def test_gradients_match_finite_differences():
    texts = pa.array([example(i) for i in range(40)])
    model = train(texts, [int(i % 4 == 0) for i in range(40)])
    embedding_indices, gradient = model.gradients(
        next(iter_embedding_indices(texts)), 0
    )
    embedding_grads = np.zeros_like(model.table)
    np.add.at(embedding_grads, embedding_indices, gradient.table)
    for weights, grads in (
        (model.filters, gradient.filters),
        (model.table, embedding_grads),
        (model.output, gradient.output),
    ):
        index, losses = np.abs(grads).argmax(), []
        for delta in (1e-2, -2e-2, 1e-2):
            weights.flat[index] += delta
            losses.append(-math.log(1 - model.probabilities(texts[:1])[0]))
        assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(
            grads.flat[index], rel=0.05
        )


def test_wide_filters_learn_word_order():
    def make_text(seed):
        return f"{generate_text(seed, 5, 30)} {'go away' if seed % 2 else 'away go'} {generate_text(seed + 5000, 5, 30)}"

    model = train(pa.array(map(make_text, range(300))), [i % 2 for i in range(300)])
    scores = model.probabilities(pa.array(map(make_text, range(300, 400))))
    assert np.mean((scores >= 0.5) == np.arange(300, 400) % 2) >= 0.95


def test_scores_long_and_edge_case_documents_with_bounded_training_sample(
    spark, monkeypatch
):
    training_samples = []
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels: training_samples.append(texts) or train(texts, labels),
    )
    rows = [(doc_id, example(doc_id), "en") for doc_id in range(300)]
    rows += [(*row, None) for row in make_edge_case_documents()] + [
        (500, f"{generate_text(1, 40_000, 200)} zorblax snarfle", "xx")
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    labels = create_df(spark, labels, "doc_id long, toxic int")
    scored_df = score_toxicity(
        documents(spark, rows, "lang string"),
        labels,
        max_examples=200,
        max_example_bytes=15_000,
    )
    scored_rows = scored_df.collect()
    assert_extra_columns_preserved(scored_df, scored_rows)
    assert 14_000 < sum(len(text) for text in training_samples[0].to_pylist()) <= 15_000
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.threshold == 0.5 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.flagged} == {
        *range(0, 300, 4),
        500,
    }


def test_calibrates_thresholds_per_language(spark):
    labeled_scores = [
        ("shy", 1, 0.305),
        ("shy", 0, 0.1),
        ("bold", 1, 0.9),
        (None, 0, 0.7),
        ("bold", 0, 0.695),
    ] * 50
    labeled_scores += [("rare", 1, 0.02), ("rare", 0, 0.03)]
    thresholds = calibrate_thresholds(
        create_df(spark, labeled_scores, "language string, toxic int, score double")
    )
    assert_same_rows(
        thresholds, [("shy", 0.3), ("bold", 0.7), (None, 0.5), ("rare", 0.5)]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(doc_id, example(doc_id), "en", "web", 0) for doc_id in range(200)]
    labels = [
        (doc_id, 1, int(doc_id % 4 == 0))
        for doc_id in range(200)
        if crc32(b"%d" % doc_id) % 5 == 0
    ]
    scored_rows = toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == {
        doc_id for doc_id, _, _ in labels
    }
    assert len({(row.score, row.predicted) for row in scored_rows}) == 1


def test_query_meets_minimum_f1_on_held_out_documents(spark, medium_extract):
    labels = dict(read_input_rows(medium_extract, "labels", "doc_id", "toxic"))
    held_out_rows = [
        row
        for row in toxicity_scores(spark, medium_extract).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted * labels[row.doc_id] for row in held_out_rows)
    assert (
        2
        * true_positives
        / sum(row.predicted + labels[row.doc_id] for row in held_out_rows)
        >= 0.8
    )

import random

import numpy as np
import pytest

from metricloom.llm.queries import toxicity_scores
from metricloom.llm.tables import read_table
from metricloom.llm.toxicity import (
    SparseExamples,
    TrainingOptions,
    fit_toxicity_model,
    minimise_risk,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words


def examples_from_dense(matrix: np.ndarray) -> SparseExamples:
    rows, columns = np.nonzero(matrix)
    return SparseExamples(rows, columns, matrix[rows, columns], len(matrix))


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    corpus = str(data_root / "sf0.1")
    scores = (
        toxicity_scores(spark, corpus)
        .join(read_table(spark, corpus, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scores) == read_table(spark, corpus, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    assert (
        np.mean([row.predicted for row in scores if row.held_out and row.toxic == 1])
        > 0.9
    )
    assert (
        np.mean([row.predicted for row in scores if row.held_out and row.toxic == 0])
        < 0.02
    )


def test_class_prior_prevents_learning_unlabelled_positives_as_negative():
    unlabelled = (np.arange(1000) < 300).astype(float)[:, None]
    weights = minimise_risk(
        examples_from_dense(np.ones((20, 1))),
        examples_from_dense(unlabelled),
        1,
        0.3,
        TrainingOptions(),
    )
    assert weights.sum() > 2 and weights[-1] < -2


def test_risk_stays_non_negative_when_overfitting_labelled_positives():
    toxic = examples_from_dense(np.eye(20))
    unlabelled = examples_from_dense(np.zeros((500, 20)))
    weights = minimise_risk(toxic, unlabelled, 20, 0.3, TrainingOptions())
    toxic_loss, unlabelled_loss = (
        np.logaddexp(0, examples.margins(weights)).mean()
        for examples in (toxic, unlabelled)
    )
    clean_risk = unlabelled_loss - 0.3 * toxic_loss
    assert clean_risk > -0.02


def test_detects_unseen_slur_variants_with_capped_samples_and_edge_case_rows(
    spark, documents
):
    def make_document(seed: int, toxic: bool) -> str:
        # The slur is made up for this test.
        slurs = [
            f"zorgh{random.Random(seed + i).randrange(10**6)}" for i in range(3 * toxic)
        ]
        return " ".join(generate_words(seed, 90) + slurs)

    training_rows = [(n, make_document(n, n % 5 == 0)) for n in range(600)]
    docs = documents(
        *training_rows, *enumerate(EDGE_CASE_TEXTS, 600), (None, "a"), (1, "b")
    )
    positive_ids = spark.createDataFrame(
        [(n,) for n in [*range(0, 400, 5), 0, None, 600, -1]], "doc_id BIGINT"
    )
    model = fit_toxicity_model(
        docs, positive_ids, 0.2, TrainingOptions(max_toxic=60, max_unlabelled=400)
    )
    held_out_rows = [(n, make_document(n, n % 2)) for n in range(1000, 1040)]
    rows = score_toxicity(
        documents(
            *held_out_rows, *[(None, edge_case) for edge_case in EDGE_CASE_TEXTS]
        ),
        model,
    ).collect()
    assert len(rows) == 40 + len(EDGE_CASE_TEXTS)
    assert all((row.score >= 0.3) == bool((row.doc_id or 0) % 2) for row in rows)


def test_score_falls_back_to_prior_without_labelled_positives(documents):
    for docs in (documents(), documents((1, None)), documents((1, "a b c"))):
        model = fit_toxicity_model(docs, documents(), 0.1)
        assert score_toxicity(
            documents((1, "a")), model
        ).first().score == pytest.approx(0.1)
    assert score_toxicity(documents(), model).collect() == []

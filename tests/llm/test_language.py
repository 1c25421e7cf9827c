from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from metricloom.llm.arrays import sizes_to_offsets
from metricloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_languages,
    predict_languages,
    viterbi,
)
from metricloom.llm.queries import document_languages
from metricloom.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words

SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "zeit ung sch würf tz",
    "cc": "до ре ми фа ля",
}


def generate_text(language: str, length: int, seed: int = -1) -> str:
    return " ".join(generate_words(seed, length, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(documents):
    training_rows = [
        (n, generate_text(language, 60, n), language)
        for n in range(8)
        for language in SYLLABLES
    ]
    return fit_language_model(
        documents(
            *training_rows,
            (None, None, "aa"),
            (9, generate_text("aa", 9), None),
            (9, "noise", "und"),
        )
    )


def test_viterbi_finds_highest_scoring_path():
    def score_path(rows: np.ndarray, path) -> float:
        return rows[np.arange(len(rows)), list(path)].sum() - 2 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(0, 7, 80))
    scores = rng.integers(-5, 1, (offsets[-1], 3)).astype(np.float32)
    path = viterbi(scores, offsets, 2.0)
    for rows, decoded_path in zip(
        np.split(scores, offsets[1:-1]), np.split(path, offsets[1:-1])
    ):
        assert score_path(rows, decoded_path) == max(
            score_path(rows, candidate)
            for candidate in product(range(3), repeat=len(rows))
        )


def test_predicts_language_of_held_out_documents(spark, corpus):
    ground_truth = read_table(spark, corpus, "documents").select("doc_id", "lang")
    rows = document_languages(spark, corpus).join(ground_truth, "doc_id").collect()
    assert len(rows) == ground_truth.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.97


def test_creates_spans_for_quotations_but_not_for_single_same_script_loan_word(model):
    with_loan_word = f" {generate_text('aa', 15)} zeitung {generate_text('aa', 15)}\n"
    segments = [
        ("aa", with_loan_word),
        ("bb", f"{generate_text('bb', 8)} "),
        ("cc", "доре "),
        ("aa", generate_text("aa", 9)),
    ]
    predictions = predict_languages(
        pa.array(["".join(segment for _, segment in segments)]), model, 12.0
    )
    offsets = sizes_to_offsets([len(segment) for _, segment in segments]).tolist()
    expected = [
        {"lang": lang, "start": start, "end": end}
        for (lang, _), start, end in zip(segments, offsets, offsets[1:])
    ]
    assert predictions["spans"].to_pylist() == [expected]
    assert (
        predictions["lang_pred"].to_pylist() == ["aa"]
        and 0.6 < predictions["score"][0] < 0.8
    )


def test_handles_edge_case_documents(documents, model):
    docs = documents(
        *enumerate(EDGE_CASE_TEXTS),
        (7, "12 + 3 ́"),
        (8, "ελληνικά μόνο"),
        *[(None, generate_text("cc", 5), "aa")] * 2,
    )
    rows = identify_languages(docs, model).collect()
    predictions = {row.doc_id: row[1:3] for row in rows}
    assert len(rows) == docs.count() and all(
        bool(row.spans) == (row.lang_pred != "und") for row in rows
    )
    assert [predictions[n] for n in (0, 1, 2, 7, 8, None)] == [("und", 0.0)] * 4 + [
        ("aa", 0.0),
        ("cc", 1.0),
    ]
    assert (
        filter_languages(docs, model, ["cc"]).collect()
        == docs.filter("doc_id IS NULL").collect()
    )
    assert (
        predict_languages(pa.array([None, ""], pa.string()), model, 12.0)[
            "lang_pred"
        ].to_pylist()
        == ["und"] * 2
    )


def test_handles_empty_inputs_and_enforces_max_languages(documents, model):
    assert identify_languages(documents(), model).collect() == []
    assert identify_languages(
        documents((1, "word")), fit_language_model(documents())
    ).collect() == [(1, "und", 0.0, [])]
    null_text_model = fit_language_model(documents((1, None, "aa")))
    assert identify_languages(documents((1, "word")), null_text_model).first()[1:3] == (
        "aa",
        0.0,
    )
    with pytest.raises(ValueError):
        fit_language_model(documents((1, "a", "aa"), (2, "b", "bb")), max_languages=1)

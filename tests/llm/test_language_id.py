"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import pyarrow as pa
import pytest

from floodmark.llm import language_id, queries
from floodmark.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows, read_stored_rows

# Two synthetic languages that share an alphabet and differ only in letter order.
LABELLED_DOCUMENTS = [
    (n, f"{word} " * (5 + n), lang)
    for n in range(20)
    for word, lang in [("abc", "up"), ("cba", "down")]
]


def labelled(spark, rows, partitions=3):
    return documents(spark, rows, partitions, lang=pa.string())


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(50, "abc", None), (51, None, "silent"), (52, "123", "digits")]
    return fit_language_classifier(
        labelled(spark, LABELLED_DOCUMENTS + invalid_rows), steps=80
    )


def test_prediction_does_not_truncate_long_text(classifier):
    assert classifier.languages == ("down", "up")
    texts = [b"abc abc", b"cba cba", b"abc " * 10_000 + b"cba " * 30_000]
    up, down, mixed = classifier.predict(pa.array(texts)).to_pylist()
    assert (up["lang_pred"], down["lang_pred"], mixed["lang_pred"]) == (
        "up",
        "down",
        "down",
    )
    assert mixed["score"] == pytest.approx(0.75, abs=0.02)


def test_texts_without_letters_are_undetermined(spark, classifier):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + ½ 😀"), (2, "語")]
    predictions = identify_languages(documents(spark, rows), classifier).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in classifier.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_undetermined_and_low_confidence_documents(spark, classifier):
    docs = documents(
        spark, [(1, "abc " * 40), (2, "abc " * 40 + "cba " * 40), (3, "?"), (4, None)]
    )
    assert (
        filter_by_language_score(docs, classifier, 0.8).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    def collect_sample(rows, partitions):
        return language_id._sample_passages(
            labelled(spark, rows, partitions), 6, 9, 16, 0
        ).to_pylist()

    sample = collect_sample(LABELLED_DOCUMENTS, 1)
    assert len(sample) == 9 and {len(row["passage"]) for row in sample} == {16}
    assert collect_sample(LABELLED_DOCUMENTS[::-1] * 10, 4) == sample


def test_classifier_fit_on_empty_input_predicts_undetermined(spark):
    empty_classifier = fit_language_classifier(labelled(spark, []))
    assert identify_languages(labelled(spark, []), empty_classifier).isEmpty()
    assert (
        identify_languages(documents(spark, [(1, "abc")]), empty_classifier)
        .first()
        .lang_pred
        == "und"
    )


def test_language_predictions_query_is_accurate_on_held_out_documents(
    spark, medium_data
):
    labels = dict(read_stored_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, medium_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98

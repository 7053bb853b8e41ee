"""Tests for masked pseudo-likelihood scoring, evaluated on held-out documents."""

import dataclasses
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from floodmark.llm import lm_scoring, queries, window_network
from floodmark.llm.lm_scoring import SMOOTHING, fit_masked_model, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    read_stored_rows,
    split_on_whitespace,
)


@pytest.fixture(scope="module")
def split(medium_data):
    rows = read_stored_rows(medium_data, "documents", "doc_id", "text")
    return rows[100:], [
        row for row in rows[:100] if len(set(split_on_whitespace(row[1]))) > 80
    ]


@pytest.fixture(scope="module")
def model(spark, split):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "WORDS_PER_COPY", 100_000)
        return fit_masked_model(documents(spark, split[0]), words_in_memory=3000)


def compute_log_likelihoods(spark, rows, model):
    scores_df = score_documents(documents(spark, rows), model).orderBy("doc_id")
    return scores_df.toArrow()["log_likelihood"].to_numpy()


def test_original_text_scores_higher_than_shuffled_text(spark, split, model):
    shuffle = random.Random(0).sample
    shuffled = [
        (
            doc_id,
            " ".join(
                shuffle(split_on_whitespace(text), len(split_on_whitespace(text)))
            ),
        )
        for doc_id, text in split[1]
    ]
    assert (
        compute_log_likelihoods(spark, split[1], model)
        > compute_log_likelihoods(spark, shuffled, model)
    ).mean() > 0.9


def test_context_model_outperforms_unigram_baseline(spark, split, model):
    unigram_weights = model.weights | {
        "output": 0 * model.weights["output"],
        "output_bias": np.log(model.vocabulary.class_counts, dtype=np.float32)[:, None],
    }
    unigram_scores = compute_log_likelihoods(
        spark, split[1], dataclasses.replace(model, weights=unigram_weights)
    )
    assert (
        compute_log_likelihoods(spark, split[1], model) > unigram_scores
    ).mean() > 0.95


def test_context_disambiguates_words_with_same_suffix(spark):
    # The filler in these synthetic texts uses up all the single-word classes.
    filler = " ".join(f"w{i}" for i in range(lm_scoring.WORD_CLASSES))

    def make_rows(phrases):
        return list(enumerate(f"{filler} {phrase}" for phrase in phrases))

    train_phrases = ["purring cat", "gnawing rat"]
    swapped_phrases = ["purring rat", "gnawing cat"]
    model = fit_masked_model(documents(spark, make_rows(train_phrases * 4000)))
    scores = compute_log_likelihoods(
        spark, make_rows(train_phrases + swapped_phrases), model
    )
    assert scores[:2].min() > scores[2:].max() + 1


def test_score_sums_word_log_probabilities_using_exact_counts(spark, split, model):
    counts = Counter(word for _, text in split[0] for word in split_on_whitespace(text))
    assert sorted(model.word_counts.toArrow()["count"].to_pylist()) == sorted(
        counts.values()
    )

    def reference_log_likelihood(text):
        words, total = split_on_whitespace(text), 0
        for i, word in enumerate(words):
            window = " ".join(words[max(i - 2, 0) : i + 3])
            tokens = model.vocabulary.tokens(pa.array([window]))
            target_idx = [min(i, 2)]
            context = tokens.contexts[:, target_idx]
            word_class = tokens.classes[target_idx]
            path = model.vocabulary.paths(tokens.keys[target_idx], word_class)
            total += window_network.log_probabilities(
                model.weights, context, word_class, path
            ).item()
            total += math.log(
                (counts[word] + SMOOTHING)
                / model.vocabulary.class_counts[word_class[0]]
            )
        return total

    rows = split[1][:4]
    expected = [reference_log_likelihood(text) for _, text in sorted(rows)]
    assert compute_log_likelihoods(spark, rows, model) == pytest.approx(
        expected, rel=1e-5
    )


def test_masked_word_probabilities_sum_to_one_over_vocabulary(spark, split, model):
    counts = Counter(word for _, text in split[0] for word in split_on_whitespace(text))
    total = np.exp(compute_log_likelihoods(spark, list(enumerate(counts)), model)).sum()
    assert 0.98 < total < 1.0001


def test_scores_every_edge_case_document(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    scores = score_documents(docs_df, fit_masked_model(docs_df)).collect()
    token_counts = [
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(row[:2] for row in scores) == sort_rows(token_counts)
    assert all(
        row.perplexity > 1 if row.n_tokens else row[2:] == (0, None) for row in scores
    )


def test_empty_corpus_produces_usable_model(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_masked_model(empty_df)
    assert score_documents(empty_df, untrained_model).isEmpty()
    assert np.isfinite(
        compute_log_likelihoods(spark, [(1, "some words")], untrained_model)
    ).all()


def test_pseudo_likelihood_query_scores_every_document(spark, small_data):
    scores = (
        queries.pseudo_likelihood(spark, small_data)
        .select("doc_id", "n_tokens")
        .collect()
    )
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    assert sort_rows(scores) == sort_rows(
        (doc_id, len(split_on_whitespace(text))) for doc_id, text in rows
    )

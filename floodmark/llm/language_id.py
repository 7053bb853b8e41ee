"""Identify document languages with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled passages. At inference, each text is split
into segments of `SEGMENT_BYTES` and every byte is classified. A document's language probabilities
are the mean over all its bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.llm import gru
from floodmark.llm.arrays import (
    flatten_bytes,
    lengths_to_parent_indices,
    concat_ranges,
    struct_array,
)
from floodmark.llm.frames import (
    prepare_for_kernels,
    apply_kernel,
    text_bytes,
    with_struct_fields,
)
from floodmark.llm.learning import Adam, Weights
from floodmark.operators.ordering import top_n_per_group

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_LETTER = r"\p{L}"
_SEGMENTS_PER_STEP = 64
_SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained language classifier: its language labels and GRU weights."""

    languages: tuple[str, ...]
    weights: Weights

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, or `und` and 0 if empty."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        n_segments = -(-lengths // SEGMENT_BYTES) * bool(self.languages)
        text_indices = lengths_to_parent_indices(n_segments)
        starts = offsets[text_indices] + SEGMENT_BYTES * concat_ranges(
            np.zeros_like(lengths), n_segments
        )
        prob_sums = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(starts), _SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
            segments = _build_padded_segments(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            byte_probs = gru.label_probabilities(self.weights, segments)
            byte_probs *= (segments != gru.PADDING)[:, None]
            np.add.at(prob_sums[:, 1:], text_indices[batch], byte_probs.sum(0).T)
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                prob_sums.argmax(1)
            ),
            score=np.minimum(prob_sums.max(1) / np.maximum(lengths, 1), 1),
        )


def fit_language_classifier(
    labelled: DataFrame,
    passages_per_language: int = 1000,
    max_passages: int = 32_000,
    passage_bytes: int = 1024,
    state_size: int = 16,
    embedding_size: int = 8,
    steps: int = 400,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on `text` and `lang`, skipping rows with a null language or no letters.

    Samples one passage of `passage_bytes` at a random offset from each of `passages_per_language`
    documents, up to `max_passages` in total. Sampling uses a hash of the text, so the model does
    not depend on row order or partitioning. For more than a handful of languages, increase
    `state_size` and `steps`. If there are no usable rows, the classifier has no languages.
    """
    sample = _sample_passages(
        labelled, passages_per_language, max_passages, passage_bytes, seed
    )
    sample_langs = sample["lang"].to_numpy()
    languages, labels = np.unique(sample_langs, return_inverse=True)
    if not len(languages):
        return LanguageClassifier((), {})

    data, offsets = flatten_bytes(sample["passage"].combine_chunks())
    balanced_probs = 1 / (len(languages) * np.bincount(labels)[labels])
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(rng, len(languages), state_size, embedding_size)
    optimizer = Adam(weights)
    for step in range(steps):
        batch = rng.choice(len(labels), _SEGMENTS_PER_STEP, p=balanced_probs)
        min_starts = offsets[batch]
        ends = offsets[batch + 1]
        starts = rng.integers(
            min_starts, np.maximum(ends - SEGMENT_BYTES // 4, min_starts + 1)
        )
        gradients = gru.loss_gradients(
            weights, _build_padded_segments(data, starts, ends), labels[batch]
        )
        optimizer.step(gradients, learning_rate * min(1, 2 * (1 - step / steps)))
    return LanguageClassifier(tuple(languages), weights)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using the full `text` as the only feature.

    A text that is null or has no letters gets `und` and 0, as does every text if the classifier
    has no languages. Ties go to the first language by code point. Duplicate rows are preserved.
    """
    return with_struct_fields(prepare_for_kernels(docs), _predict_language(classifier))


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose text scores at least `min_score` for a known language, adding no columns.

    The default threshold keeps a text that is split evenly between two known languages.
    """
    return prepare_for_kernels(docs).where(
        _predict_language(classifier).score >= max(min_score, 1e-12)
    )


def _predict_language(classifier: LanguageClassifier) -> Column:
    input_bytes = F.when(F.col("text").rlike(_LETTER), text_bytes()).otherwise(
        F.lit(b"")
    )
    return apply_kernel(
        classifier.predict, input_bytes, "lang_pred string, score double"
    )


def _sample_passages(
    labelled: DataFrame, per_language: int, max_passages: int, size: int, seed: int
) -> pa.Table:
    text_hash = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(text_hash, F.greatest(F.octet_length("text") - size + 1, F.lit(1))) + 1
    )
    passages = labelled.where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    ).select(
        F.col("lang").cast("string"),
        text_hash.alias("draw"),
        F.substring(text_bytes(), start.cast("int"), size).alias("passage"),
    )
    # Downsample each language to slightly above its sample size first, so that the largest does not
    # become a hot key. Duplicate texts have the same hash and count once.
    text_counts = passages.groupBy("lang").agg(
        F.count_distinct("draw").alias("n_texts")
    )
    top_languages = F.broadcast(
        text_counts.orderBy(F.desc("n_texts"), "lang").limit(max_passages)
    )
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "n_texts"
    ) <= 1.5 * per_language + 50
    candidates = passages.join(top_languages, "lang").where(is_candidate).distinct()
    sample = top_n_per_group(candidates, ["lang"], ["draw"], per_language)
    return sample.orderBy("position", "lang").limit(max_passages).toArrow()


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a byte matrix with one segment per column, padded from each end offset onward."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(gru.PADDING)
    )

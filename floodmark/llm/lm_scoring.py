"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word in turn is masked and predicted from its left and right context, and the conditional
log-probabilities are summed. To keep the softmax small for any vocabulary, it is factored by
class (Goodman, 2001):

    P(word | context) = P(class of word | context) * P(word | its class, context)

A window network predicts the first factor. The most frequent words each have their own class, and
the rest are grouped by word form: their last byte, and whether they are capitalized. The second
factor is based on exact corpus word counts, which stay in a distributed table. It is a hierarchical
softmax (Morin and Bengio, 2005): hash bits assign the words of a class to the leaves of a binary
tree, and the network adjusts the odds at each branch. Words that collide in a leaf (one pair in
4,096) split its probability in proportion to their counts.
"""

from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm import window_network
from floodmark.llm.arrays import (
    Batches,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch_by_text_size,
)
from floodmark.llm.frames import (
    prepare_for_kernels,
    materialize_with_row_key,
    text_bytes,
)
from floodmark.llm.hashing import HashTable
from floodmark.llm.learning import Adam, Weights
from floodmark.llm.words import Words
from floodmark.storage.scratch import materialize

# Additive smoothing, applied to the count of every word and of one unseen word per class.
SMOOTHING = 0.5

EMBEDDED_WORDS = 2048
WORD_CLASSES = 48
FORM_CLASSES = 48
N_WORD_FORMS = 512
TREE_DEPTH = 12

# Corpus fractions after which the per-task model replicas are averaged. Averaging early aligns the
# replicas' hidden units, so that they can train independently for longer afterwards.
AVERAGING_SCHEDULE = (1 / 64, 1 / 8, 1)
WORDS_PER_COPY = 500_000

_BOUNDARY_TOKEN = EMBEDDED_WORDS + N_WORD_FORMS
_N_LEAVES = 2**TREE_DEPTH
_WORDS_PER_STEP = 1024
_CHUNKS_PER_COUNT = 8
# Fixed-point resolution. Summing integer multiples of it makes totals independent of row order.
_QUANTUM = 2.0**-30


class _Tokens(NamedTuple):
    """Model inputs for the words in a batch of texts."""

    per_text: np.ndarray
    keys: np.ndarray
    corpus_counts: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Corpus statistics sent to tasks: `ranks` of the most frequent words and `counts` by rank."""

    ranks: HashTable
    counts: np.ndarray
    form_classes: np.ndarray
    class_counts: np.ndarray
    turns: np.ndarray
    reach: int

    def tokens(self, texts: pa.Array) -> _Tokens:
        """Encode texts as model inputs. Words outside the in-memory vocabulary get a count of 0."""
        words = Words(texts)
        keys = _hash_words(words)
        ranks = self.ranks.get(keys)
        forms = keys & N_WORD_FORMS - 1
        counts = np.append(self.counts, 0).take(ranks, mode="clip")
        classes = np.where(ranks < WORD_CLASSES, ranks, self.form_classes[forms])

        positions = np.arange(len(words)) + self.reach * (
            lengths_to_parent_indices(words.counts) + 1
        )
        padded_ids = np.full(
            len(words) + self.reach * (len(texts) + 1), _BOUNDARY_TOKEN, np.int16
        )
        padded_ids[positions] = np.where(
            ranks < EMBEDDED_WORDS, ranks, EMBEDDED_WORDS + forms
        )
        contexts = [
            padded_ids[positions + offset]
            for offset in range(-self.reach, self.reach + 1)
            if offset
        ]
        return _Tokens(words.counts, keys, counts, classes, np.stack(contexts))

    def paths(self, keys: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the signed branch probabilities from each word's class root to its leaf."""
        nodes = (_N_LEAVES + _leaf_indices(keys)).astype(np.int32)
        nodes = nodes >> np.arange(TREE_DEPTH, dtype=np.int32)[::-1, None]
        nodes += classes.astype(np.int32) * self.turns.shape[1]
        return self.turns.take(nodes)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its vocabulary, and the `count` of each `word` (by hash) in the corpus."""

    weights: Weights
    vocabulary: Vocabulary
    word_counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    context_radius: int = 2,
    embedding_size: int = 12,
    hidden_size: int = 32,
    epochs: int = 1,
    learning_rate: float = 0.01,
    words_in_memory: int = 2**18,
    seed: int = 0,
) -> MaskedModel:
    """Count all words in the corpus and train on each with `context_radius` words on either side.

    Uses local SGD with model averaging: each task trains a replica on its own documents, and Spark
    averages the replicas. The same files therefore give the same model, while different
    partitioning gives a slightly different one. `words_in_memory` limits the word counts held by
    each task; the rest are joined in when scoring. Null texts are treated as empty, and rows are
    not deduplicated.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), 2**20) / 2**20
    texts = prepare_for_kernels(docs.select(text_bytes(), draw.alias("draw")))
    word_counts = materialize(
        texts.select("text")
        .mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(
        word_counts, max(words_in_memory, EMBEDDED_WORDS), context_radius
    )
    rng = np.random.default_rng(seed)
    class_counts = vocabulary.class_counts
    weights = window_network.initial_weights(
        rng,
        _BOUNDARY_TOKEN + 1,
        2 * context_radius,
        class_counts,
        embedding_size,
        hidden_size,
        TREE_DEPTH,
    )
    split_bounds = [*pairwise([0, *AVERAGING_SCHEDULE]), *[(0, 1)] * (epochs - 1)]
    for round_num, (low, high) in enumerate(split_bounds, 1):
        n_words = class_counts.sum() * (high - low)
        split = texts.where(f"draw >= {low} AND draw < {high}").select("text")
        shards = split.coalesce(int(n_words // WORDS_PER_COPY) + 1)
        weights = _train_and_average_replicas(
            shards,
            vocabulary,
            weights,
            learning_rate / round_num**0.5,
            seed + round_num,
        )
    return MaskedModel(weights, vocabulary, word_counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each full text.

    `log_likelihood` is the pseudo-log-likelihood in nats, and `perplexity` is exp of its negative
    mean per word. Higher perplexity means the text is less like the corpus. A text that is null or
    has no words gets 0 and null. Returns one row per input row; ids may be null or duplicated.
    """
    vocabulary = model.vocabulary
    weights = model.weights

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            tokens = vocabulary.tokens(batch["text"])
            in_class_probs = (
                tokens.corpus_counts + SMOOTHING
            ) / vocabulary.class_counts[tokens.classes]
            log_probs = np.log(in_class_probs)
            targets = tokens.classes, vocabulary.paths(tokens.keys, tokens.classes)
            log_probs += window_network.log_probabilities(
                weights, tokens.contexts, *targets
            )
            is_rare = tokens.corpus_counts == 0
            rare_offsets = lengths_to_offsets(is_rare)[
                lengths_to_offsets(tokens.per_text)
            ]
            log_likelihoods = np.bincount(
                lengths_to_parent_indices(tokens.per_text), log_probs, len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.per_text,
                    "as_if_unseen": log_likelihoods.astype(float),
                    "rare_words": list_array(tokens.keys[is_rare], rare_offsets),
                }
            )

    texts = prepare_for_kernels(docs.select(F.col("doc_id").cast("long"), text_bytes()))
    schema = "doc_id long, n_tokens long, as_if_unseen double, rare_words array<long>"
    scored = materialize_with_row_key(texts.mapInArrow(score_batches, schema), "row")
    rare_words = scored.select("row", F.explode("rare_words").alias("word"))
    word_correction = F.rint(F.log1p(F.col("count") / SMOOTHING) / _QUANTUM).cast(
        "long"
    )
    # The corpus's most frequent words never reach this join. Both sides are plain scans, so
    # adaptive query execution can handle skew from a word that is frequent only in other documents.
    doc_corrections = (
        rare_words.join(model.word_counts, "word")
        .groupBy("row")
        .agg((F.sum(word_correction) * _QUANTUM).alias("gain"))
    )
    log_likelihood = F.col("as_if_unseen") + F.zeroifnull("gain")
    return scored.join(doc_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        F.exp(-F.try_divide(log_likelihood, "n_tokens")).alias("perplexity"),
    )


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word, storing its word form in the lowest bits."""
    first_bytes, last_bytes = words.outer_bytes()
    forms = last_bytes + 256 * ((first_bytes >= ord("A")) & (first_bytes <= ord("Z")))
    return words.hashes()[0].view(np.int64) & -N_WORD_FORMS | forms


def _leaf_indices(keys: np.ndarray) -> np.ndarray:
    return keys // N_WORD_FORMS & _N_LEAVES - 1


def _count_words(batches: Batches) -> Batches:
    keys = (
        _hash_words(Words(batch["text"])) for batch in rebatch_by_text_size(batches)
    )
    for key_chunks in batched(keys, _CHUNKS_PER_COUNT):
        words, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        yield pa.record_batch({"word": words, "count": counts})


def _build_vocabulary(
    word_counts: DataFrame, size: int, context_radius: int
) -> Vocabulary:
    top_words = word_counts.orderBy(F.desc("count"), "word").limit(size).toArrow()
    keys, counts = (column.to_numpy() for column in top_words.columns)
    grouped_by_form = word_counts.groupBy(F.pmod("word", N_WORD_FORMS))
    form_counts = np.zeros(N_WORD_FORMS)
    for form, total in grouped_by_form.agg(F.sum(F.col("count") + SMOOTHING)).collect():
        form_counts[form] = total
    word_class_counts = counts[:WORD_CLASSES] + SMOOTHING
    np.subtract.at(form_counts, keys[:WORD_CLASSES] % N_WORD_FORMS, word_class_counts)

    form_ranks = np.argsort(np.argsort(-form_counts, kind="stable"))
    form_classes = WORD_CLASSES + np.minimum(form_ranks, FORM_CLASSES - 1)
    class_counts = np.bincount(form_classes, form_counts) + SMOOTHING
    class_counts[: len(word_class_counts)] = word_class_counts
    ranks = HashTable(keys, np.arange(len(keys)), missing=size)

    class_id = F.lit(form_classes.tolist())[
        F.pmod("word", N_WORD_FORMS).cast("int")
    ].alias("kind")
    leaf = F.floor(F.pmod("word", N_WORD_FORMS * _N_LEAVES) / N_WORD_FORMS).alias(
        "leaf"
    )
    form_class_words = word_counts.where(
        ~F.col("word").isin(keys[:WORD_CLASSES].tolist())
    )
    leaf_totals = (
        form_class_words.groupBy(class_id, leaf)
        .agg(F.sum(F.col("count") + SMOOTHING))
        .toArrow()
    )
    class_ids, leaves, totals = (column.to_numpy() for column in leaf_totals.columns)
    # A class's unseen word is equally likely in any leaf.
    leaf_counts = np.full((len(class_counts), _N_LEAVES), SMOOTHING / _N_LEAVES)
    leaf_counts[class_ids, leaves] += totals
    branch_probs = _signed_branch_probabilities(leaf_counts)
    branch_probs[: len(word_class_counts)] = 1
    return Vocabulary(
        ranks, counts, form_classes, class_counts, branch_probs, context_radius
    )


def _signed_branch_probabilities(counts: np.ndarray) -> np.ndarray:
    """Divide each node's count by its parent's, negating the result for left children.

    The children of node n are 2n and 2n + 1.
    """
    branch_probs = np.ones((len(counts), 2 * _N_LEAVES), np.float32)
    while (width := counts.shape[1]) > 1:
        parent_counts = counts[:, ::2] + counts[:, 1::2]
        branch_probs[:, width : 2 * width] = counts / parent_counts.repeat(2, axis=1)
        counts = parent_counts
    branch_probs[:, ::2] *= -1
    return branch_probs


def _train_and_average_replicas(
    texts: DataFrame,
    vocabulary: Vocabulary,
    start: Weights,
    learning_rate: float,
    seed: int,
) -> Weights:
    """Train one model replica per task and average them, weighted by words processed."""

    def train_replica(batches: Batches) -> Batches:
        weights = {name: value.copy() for name, value in start.items()}
        optimizer = Adam(weights)
        rng = np.random.default_rng(seed)
        n_words = 0
        for batch in rebatch_by_text_size(batches):
            tokens = vocabulary.tokens(batch["text"])
            shuffled_indices = rng.permutation(len(tokens.classes))
            n_words += len(shuffled_indices)
            for offset in range(0, len(shuffled_indices), _WORDS_PER_STEP):
                minibatch = shuffled_indices[offset : offset + _WORDS_PER_STEP]
                contexts = tokens.contexts.take(minibatch, axis=1)
                classes = tokens.classes[minibatch]
                targets = classes, vocabulary.paths(tokens.keys[minibatch], classes)
                optimizer.step(
                    window_network.loss_gradients(weights, contexts, *targets),
                    learning_rate,
                )
        if n_words:
            flat_weights = np.concatenate([value.ravel() for value in weights.values()])
            yield pa.record_batch(
                {
                    "position": np.arange(len(flat_weights)),
                    "quanta": np.rint(flat_weights / _QUANTUM).astype(np.int64),
                    "n_words": np.full(len(flat_weights), n_words),
                }
            )

    means = (
        texts.mapInArrow(train_replica, "position long, quanta long, n_words long")
        .groupBy("position")
        .agg(
            F.expr(
                "double(sum(cast(quanta AS decimal(18)) * n_words)) / sum(n_words) AS quanta"
            )
        )
        .toArrow()
    )
    if not len(means):
        return start
    flat_weights = (means.sort_by("position")["quanta"].to_numpy() * _QUANTUM).astype(
        np.float32
    )
    parts = np.split(flat_weights, np.cumsum([value.size for value in start.values()]))
    return {
        name: part.reshape(value.shape)
        for (name, value), part in zip(start.items(), parts)
    }

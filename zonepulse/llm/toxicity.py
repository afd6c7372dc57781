"""A toxicity classifier: a bidirectional GRU with attention pooling that scores every window of a text.

A word's input features are its mean character trigram embedding, its word embedding, and evidence features fitted
on labelled texts for the word, its prefixes and its suffixes. Labels are per text, not per window, so training
backpropagates through the pooling of each text's windows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from zonepulse.llm import recurrent
from zonepulse.llm.arrays import lengths_to_offsets, lookup_indices, concat_ranges
from zonepulse.llm.evidence import NUM_EVIDENCE_FEATURES, Evidence, fit_evidence
from zonepulse.llm.labelled import LabelledSample, sample_labelled_documents, sigmoid
from zonepulse.llm.texts import map_texts
from zonepulse.llm.word_inputs import TRIGRAM_BUCKETS, Reading, Windows

HIDDEN_UNITS = 8

# Embedding slices of a word's input vector. The evidence features come after them.
_WORD, _CHARACTERS = slice(0, 3), slice(3, 7)
_NUM_FEATURES = _CHARACTERS.stop + NUM_EVIDENCE_FEATURES

_WINDOW_BATCH_SIZE = 256
_TEXTS_PER_LABEL = 12
_TRAINING_WINDOWS = 64
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.1
_LABEL_NOISE_RATE = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and lookup tables.

    ``words`` has one row per sorted word hash, plus a final zero row for out-of-vocabulary words.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    trigrams: np.ndarray
    evidence: Evidence | None
    network: recurrent.Weights | None
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null texts and texts without words score 0."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return toxicity probabilities for a batch of texts."""
        tokenized, logits = Reading.of(texts), 0.0
        if self.network is not None:
            embeddings = self.embeddings(tokenized, np.arange(len(tokenized.hashes)))
            vectors = np.hstack([embeddings, self.evidence.of(tokenized.forms)])
            windows = Windows.over(tokenized.counts)
            logits = windows.pool(
                self.window_logits(
                    _append_padding_vector(vectors.take(tokenized.tokens, axis=0)),
                    windows,
                )
            )
        return np.where(tokenized.counts > 0, sigmoid(logits + self.prior), 0.0)

    def embeddings(self, tokenized: Reading, word_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word and mean trigram embeddings for the given word ids."""
        trigrams, lengths = tokenized.trigrams_of(word_ids)
        trigram_sums = np.add.reduceat(
            self.trigrams.take(trigrams, axis=0), lengths_to_offsets(lengths)[:-1]
        )
        word_embeddings = self.words.take(
            lookup_indices(self.vocabulary, tokenized.hashes[word_ids]), axis=0
        )
        return np.hstack(
            [word_embeddings, trigram_sums / lengths[:, None].astype(np.float32)]
        )

    def window_logits(self, inputs: np.ndarray, windows: Windows) -> np.ndarray:
        """Compute each window's logit, given one input vector per token position."""
        batches = np.array_split(
            windows.places,
            math.ceil(windows.places.shape[1] / _WINDOW_BATCH_SIZE),
            axis=1,
        )
        return np.concatenate(
            [
                recurrent.forward(self.network, inputs.take(idx, axis=0), idx >= 0)[0]
                for idx in batches
            ]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 6 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity classifier, where label 1 means toxic.

    Training data comes from ``sample_labelled_documents``, capped at ``max_rows`` and ``max_bytes`` per label.
    If either class is missing, the model predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    if not (sample.negatives and sample.positives):
        return ToxicityModel(
            np.empty(0), np.empty(0), np.empty(0), None, None, sample.prior
        )
    trainer = _Trainer(sample, np.random.default_rng(seed))
    for step in range(steps):
        trainer.step(min(1.0, 2 * (1 - step / steps)))
    return trainer.model


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Null and empty texts are kept."""
    return docs.filter(model.score(text_column) < threshold)


def _append_padding_vector(vectors: np.ndarray) -> np.ndarray:
    """Append the zero vector selected by padding index -1."""
    return np.pad(vectors, ((0, 1), (0, 0)))


def _loss_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the cross-entropy gradient, modelling label noise to avoid overfitting to mislabelled texts."""
    probs = sigmoid(logits)
    scale = 1 - 2 * _LABEL_NOISE_RATE
    noisy_probs = _LABEL_NOISE_RATE + scale * probs
    return (
        (noisy_probs - labels)
        * scale
        * probs
        * (1 - probs)
        / (noisy_probs * (1 - noisy_probs))
    )


class _Trainer:
    """Stochastic gradient descent on class-balanced mini-batches."""

    def __init__(self, sample: LabelledSample, rng: np.random.Generator):
        self._random = rng
        self._reading = Reading.of(sample.negatives + sample.positives)
        self._labels = np.repeat([0, 1], [len(sample.negatives), len(sample.positives)])
        self._bounds = lengths_to_offsets(self._reading.counts)
        evidence, self._token_evidence = fit_evidence(self._reading, self._labels)

        vocabulary = np.sort(
            self._reading.hashes[np.bincount(self._reading.tokens) > 1]
        )
        word_embeddings = np.zeros((len(vocabulary) + 1, _WORD.stop), np.float32)
        trigram_embeddings = np.zeros(
            (TRIGRAM_BUCKETS, _CHARACTERS.stop - _CHARACTERS.start), np.float32
        )
        network = recurrent.initialize_weights(_NUM_FEATURES, HIDDEN_UNITS, rng)
        # Initialize the bias so that a median-length text starts with a pooled logit near 0.
        network["output_bias"] -= np.log(
            np.median(Windows.over(self._reading.counts).counts)
        )
        self.model = ToxicityModel(
            vocabulary,
            word_embeddings,
            trigram_embeddings,
            evidence,
            network,
            sample.prior,
        )
        self._optimiser = recurrent.Adam(network)

    def step(self, lr_scale: float) -> None:
        """Score all windows in a mini-batch and backpropagate through those with the largest absolute gradients."""
        indices_by_label = [np.flatnonzero(self._labels == label) for label in (0, 1)]
        text_indices = np.concatenate(
            [
                self._random.choice(indices, _TEXTS_PER_LABEL)
                for indices in indices_by_label
            ]
        )
        tokens, inputs = self._inputs(text_indices)
        windows = Windows.over(self._reading.counts[text_indices])
        logits = self.model.window_logits(inputs, windows)
        text_logits = windows.pool(logits)
        text_grads = _loss_gradient(text_logits, self._labels[text_indices]) / len(
            text_indices
        )
        logit_grads = np.repeat(text_grads, windows.counts) * np.exp(
            logits - np.repeat(text_logits, windows.counts)
        )

        top_windows = np.argsort(-np.abs(logit_grads), kind="stable")[
            :_TRAINING_WINDOWS
        ]
        positions = windows.places[:, top_windows]
        _, backward = recurrent.forward(
            self.model.network, inputs[positions], positions >= 0
        )
        weight_grads, input_grads = backward(
            logit_grads[top_windows].astype(np.float32)
        )
        self._optimiser.step(weight_grads, lr_scale * _LEARNING_RATE)
        self._move_embeddings(
            tokens[positions[positions >= 0]],
            lr_scale * _EMBEDDING_LEARNING_RATE * input_grads[positions >= 0],
        )

    def _inputs(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and input vectors of the selected texts."""
        lengths = self._reading.counts[text_indices]
        positions = concat_ranges(self._bounds[text_indices], lengths)
        tokens = self._reading.tokens[positions]
        unique_tokens, inverse_indices = np.unique(tokens, return_inverse=True)
        embeddings = self.model.embeddings(self._reading, unique_tokens)[
            inverse_indices
        ]
        return tokens, _append_padding_vector(
            np.hstack([embeddings, self._token_evidence[positions]])
        )

    def _move_embeddings(self, tokens: np.ndarray, updates: np.ndarray) -> None:
        vocab_indices = lookup_indices(
            self.model.vocabulary, self._reading.hashes[tokens]
        )
        np.subtract.at(self.model.words, vocab_indices, updates[:, _WORD])
        self.model.words[-1] = 0
        trigrams, lengths = self._reading.trigrams_of(tokens)
        trigram_updates = updates[:, _CHARACTERS] / lengths[:, None].astype(np.float32)
        np.subtract.at(
            self.model.trigrams, trigrams, np.repeat(trigram_updates, lengths, axis=0)
        )

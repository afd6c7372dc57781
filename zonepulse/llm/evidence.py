"""Word features based on the log-count ratio between two labels (Wang and Manning, 2012).

Prefixes and suffixes are also counted, so the features generalize to inflected forms and compounds not seen in
training. Each word gets three features: its own ratio, its highest prefix ratio and its highest suffix ratio.
Ratios that favour label 0 are clipped to zero so that benign words cannot offset toxic ones.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from zonepulse.llm.arrays import lengths_to_offsets, mix64, lookup_indices
from zonepulse.llm.word_inputs import FORM_KINDS, Reading

NUM_EVIDENCE_FEATURES = max(FORM_KINDS) + 1

_SMOOTHING = 4.0
_MIN_COUNT = 2


@dataclass(frozen=True)
class Evidence:
    """Log-count ``ratios`` of the sorted ``forms`` that favour label 1, with a trailing zero for all other forms."""

    forms: np.ndarray
    ratios: np.ndarray

    def of(self, forms: np.ndarray) -> np.ndarray:
        """Return features of shape (word, feature) for word forms of shape (form, word)."""
        return _max_ratio_by_kind(
            np.array([self.ratios[lookup_indices(self.forms, row)] for row in forms])
        )


def fit_evidence(corpus: Reading, labels: np.ndarray) -> tuple[Evidence, np.ndarray]:
    """Fit log-count ratios on labelled texts and return them with leave-one-out features for each token.

    A token's features exclude the counts from its own text, to match how unseen text is scored.
    """
    word_counts, words_by_doc = _count_contexts(corpus, labels)
    totals = word_counts.sum(axis=1) + 1
    label_fractions = (totals / totals.sum()).astype(np.float32)
    forms, counts = _count_forms(corpus, word_counts)
    form_indices = np.array(
        [lookup_indices(forms, row).astype(np.int32) for row in corpus.forms]
    )

    features = np.empty((len(corpus.tokens), NUM_EVIDENCE_FEATURES), np.float32)
    for label, doc_words, (start, end) in zip(
        labels, words_by_doc, pairwise(lengths_to_offsets(corpus.counts))
    ):
        words, doc_word_counts = np.unique(doc_words, return_counts=True)
        doc_form_indices, inverse = np.unique(
            form_indices[:, words].ravel(), return_inverse=True
        )
        loo_counts = counts[:, doc_form_indices]
        loo_counts[label] -= np.bincount(
            inverse, np.tile(doc_word_counts, len(form_indices))
        )
        ratios = _compute_log_ratios(np.maximum(loo_counts, 0), label_fractions)[
            inverse
        ].reshape(len(form_indices), len(words))
        features[start:end] = _max_ratio_by_kind(ratios)[
            np.searchsorted(words, corpus.tokens[start:end])
        ]

    global_ratios = _compute_log_ratios(counts[:, :-1], label_fractions)
    return (
        Evidence(
            forms[global_ratios > 0], np.pad(global_ratios[global_ratios > 0], (0, 1))
        ),
        features,
    )


def _compute_log_ratios(counts: np.ndarray, label_fractions: np.ndarray) -> np.ndarray:
    log_negative, log_positive = np.log(counts / label_fractions[:, None] + _SMOOTHING)
    return np.where(
        counts[1] >= _MIN_COUNT, np.maximum(log_positive - log_negative, 0), 0
    )


def _max_ratio_by_kind(ratios: np.ndarray) -> np.ndarray:
    """Take the maximum ratio per form kind, reducing shape (form, word) to (word, feature)."""
    return np.column_stack(
        [
            ratios[np.equal(FORM_KINDS, kind)].max(axis=0)
            for kind in range(NUM_EVIDENCE_FEATURES)
        ]
    )


def _count_contexts(
    corpus: Reading, labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return word counts of shape (label, word) and each text's words deduplicated by context.

    A word is counted once per distinct pair of neighbours, so duplicated passages do not inflate the counts.
    """
    contexts, words_by_doc = [], []
    for start, end in pairwise(lengths_to_offsets(corpus.counts)):
        tokens = corpus.tokens[start:end]
        hashes = corpus.hashes[tokens]
        doc_contexts, first_indices = np.unique(
            mix64(mix64(np.roll(hashes, 1)) + hashes) + np.roll(hashes, -1),
            return_index=True,
        )
        contexts.append(doc_contexts)
        words_by_doc.append(tokens[first_indices])

    word_counts = []
    for doc_indices in (np.flatnonzero(labels == label) for label in (0, 1)):
        _, first_indices = np.unique(
            np.concatenate([contexts[i] for i in doc_indices]), return_index=True
        )
        words = np.concatenate([words_by_doc[i] for i in doc_indices])[first_indices]
        word_counts.append(np.bincount(words, minlength=len(corpus.hashes)))
    return np.array(word_counts), words_by_doc


def _count_forms(
    corpus: Reading, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted forms that reach ``_MIN_COUNT`` under label 1, and their per-label counts.

    The counts have a trailing column of zeros for all other forms.
    """
    forms, counts = [], []
    for row in corpus.forms:
        unique_forms, inverse = np.unique(row, return_inverse=True)
        form_counts = np.array(
            [np.bincount(inverse, label_counts) for label_counts in word_counts],
            np.float32,
        )
        forms.append(unique_forms[form_counts[1] >= _MIN_COUNT])
        counts.append(form_counts[:, form_counts[1] >= _MIN_COUNT])
    sorted_forms, first_indices = np.unique(np.concatenate(forms), return_index=True)
    return sorted_forms, np.pad(np.hstack(counts)[:, first_indices], ((0, 0), (0, 1)))

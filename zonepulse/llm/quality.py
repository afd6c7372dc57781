"""A compression-based text quality classifier using two Zstandard dictionaries.

One dictionary is trained on high-quality texts and the other on low-quality texts. The difference in compressed
size, normalised by text length, is converted to a probability by a logistic curve fitted on texts held out from
dictionary training.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from zonepulse.llm.labelled import sample_labelled_documents, sigmoid
from zonepulse.llm.texts import map_texts

# Maximum compression chunk size. In longer inputs, back-references into the text itself outweigh the dictionary.
_CHUNK_BYTES = 512
# Text length at which the evidence gets half weight. Shrinkage stops one chance match from dominating a short text.
_SHRINKAGE_BYTES = 64
_COMPRESSION_LEVEL = 3
_CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class QualityModel:
    """Holds both dictionaries, the prior log odds of high quality, and the linear calibration coefficients."""

    good: bytes
    bad: bytes
    prior: float
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null and empty texts get the class prior."""
        # Copy the model to drop the cached compressors, which cannot be serialised to the executors.
        model = replace(self)
        return map_texts(
            text, lambda texts: pa.array(model.probabilities(texts)), "double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the quality score for each text in a block."""
        sizes = np.array([len(text) for text in texts])
        log_likelihood_ratios = self.slope * self.advantages(texts) + self.intercept
        return sigmoid(
            self.prior + sizes / (sizes + _SHRINKAGE_BYTES) * log_likelihood_ratios
        )

    def advantages(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes saved by the ``good`` dictionary relative to ``bad``, per input byte of each text."""
        chunked_texts = [_split_into_chunks(text) for text in texts]
        good_sizes, bad_sizes = (
            np.array(
                [
                    sum(len(compressor.compress(chunk)) for chunk in chunks)
                    for chunks in chunked_texts
                ]
            )
            for compressor in self._compressors
        )
        return (bad_sizes - good_sizes) / np.maximum([len(text) for text in texts], 1)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        dictionaries = (
            zstandard.ZstdCompressionDict(data) if data else None
            for data in (self.good, self.bad)
        )
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, dictionary, write_dict_id=False
            )
            for dictionary in dictionaries
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
    dictionary_bytes: int = 384 << 10,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` and ``max_bytes`` per class, where label 1 means high quality.

    Texts come from ``sample_labelled_documents``. Two thirds train the dictionaries and the rest are held out for
    calibration. If either class has fewer than two distinct texts, the model always predicts the smoothed
    proportion of label 1, which is 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    texts_by_class = [
        list(dict.fromkeys(texts)) for texts in (sample.positives, sample.negatives)
    ]
    if min(map(len, texts_by_class)) < 2:
        return QualityModel(b"", b"", sample.prior)
    positives, negatives = (
        [text for i, text in enumerate(texts) if i % 3 != 1] for texts in texts_by_class
    )
    # Use the same size for both dictionaries to avoid bias towards the class with more training text.
    size = min(
        dictionary_bytes, *(sum(map(len, texts)) for texts in (positives, negatives))
    )
    model = QualityModel(
        _train_dictionary(positives, size),
        _train_dictionary(negatives, size),
        sample.prior,
    )
    slope, intercept = _calibrate(
        *(model.advantages(texts[1::3]) for texts in texts_by_class)
    )
    return replace(model, slope=slope, intercept=intercept)


def _split_into_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to a raw-content dictionary if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *texts])[:size]


def _calibrate(positives: np.ndarray, negatives: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept of the high-quality log odds under equal class priors."""
    raw_scores = np.concatenate([positives, negatives])
    mean = raw_scores.mean()
    std = raw_scores.std() or 1.0
    features = np.column_stack([(raw_scores - mean) / std, np.ones(len(raw_scores))])
    targets = np.repeat(
        [(len(positives) + 1) / (len(positives) + 2), 1 / (len(negatives) + 2)],
        [len(positives), len(negatives)],
    )
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_STEPS):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probabilities - targets))
        coefficients -= step / max(1.0, np.abs(step).max())
    slope = coefficients[0] / std
    return float(slope), float(
        coefficients[1] - slope * mean - math.log(len(positives) / len(negatives))
    )

"""Input features for the toxicity network: lowercased words, character trigrams and sliding windows."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from zonepulse.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from zonepulse.llm.texts import WHITE_SPACE, Words

TRIGRAM_BUCKETS = 1 << 14
WINDOW_WORDS = 64
WINDOW_STRIDE = 48

# A word's forms are the whole word (kind 0) and its prefixes (1) and suffixes (2) of these byte lengths.
AFFIX_BYTES = range(4, 9)
FORM_KINDS = (0, *[1] * len(AFFIX_BYTES), *[2] * len(AFFIX_BYTES))

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()


@dataclass(frozen=True)
class Reading:
    """A tokenized batch: ``tokens`` holds the concatenated dictionary-encoded word ids, ``counts[i]`` for text ``i``.

    Word ``n`` has the form hashes ``forms[:, n]`` and the ``trigrams`` from ``trigram_bounds[n]`` to the next offset.
    """

    tokens: np.ndarray
    counts: np.ndarray
    forms: np.ndarray
    trigrams: np.ndarray
    trigram_bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Reading":
        words = Words.split(
            [text.decode(errors="replace").lower().encode() for text in texts],
            _SEPARATORS,
        )
        encoded = pa.array(words.hashes()).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        word_positions = np.empty(len(encoded.dictionary), np.int64)
        word_positions[tokens] = np.arange(len(tokens))
        starts = words.starts[word_positions]
        lengths = words.lengths[word_positions]
        affix_sizes = np.minimum(lengths, np.array(AFFIX_BYTES)[:, None])
        affixes = [
            mix64(words.bytes_at(offsets, affix_sizes))
            for offsets in (starts, starts + lengths - affix_sizes)
        ]
        forms = np.vstack([encoded.dictionary.to_numpy(), *affixes])
        # Salt with the row index so that identical bytes hash differently for each form.
        forms += np.arange(len(forms), dtype=np.uint64)[:, None]
        # Padded with a space on each side, a word has one trigram per byte.
        trigrams = mix64(
            words.bytes_at(concat_ranges(starts - 1, lengths), 3)
        ) & np.uint64(TRIGRAM_BUCKETS - 1)
        return cls(
            tokens,
            words.counts,
            forms,
            trigrams.astype(np.uint16),
            lengths_to_offsets(lengths),
        )

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each whole word."""
        return self.forms[0]

    def trigrams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated trigrams of the given words and the trigram count per word."""
        starts = self.trigram_bounds[word_ids]
        lengths = self.trigram_bounds[word_ids + 1] - starts
        return self.trigrams[concat_ranges(starts, lengths)], lengths


@dataclass(frozen=True)
class Windows:
    """Overlapping windows covering all words in a batch of texts. ``counts`` holds the window count per text.

    ``places`` indexes the concatenated words and has shape (step, window). A text's last window ends at its last
    word. A text shorter than the window size gets a single window, padded with index -1.
    """

    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def over(cls, word_counts: np.ndarray) -> "Windows":
        last_starts = np.maximum(word_counts - WINDOW_WORDS, 0)
        counts = -(-last_starts // WINDOW_STRIDE) + 1
        text_idx = np.repeat(np.arange(len(counts)), counts)
        positions = (
            np.minimum(concat_ranges(0, counts) * WINDOW_STRIDE, last_starts[text_idx])
            + np.arange(WINDOW_WORDS)[:, None]
        )
        return cls(
            np.where(
                positions < word_counts[text_idx],
                positions + lengths_to_offsets(word_counts)[text_idx],
                -1,
            ),
            counts,
        )

    def pool(self, logits: np.ndarray) -> np.ndarray:
        """Pool window logits per text with log-sum-exp. This sums their odds, so one toxic window can flag a text."""
        return np.logaddexp.reduceat(
            logits.astype(np.float64), lengths_to_offsets(self.counts)[:-1]
        )

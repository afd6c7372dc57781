"""MinHash signatures of word shingles, as LSH band keys for candidate search and odd sketches for verification.

In an odd sketch (Mitzenmacher, Pagh and Pham, 2014) every sample flips one bit of a bitmap. Samples that two
documents share cancel in the XOR of their bitmaps, so its population count measures the few that differ.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from zonepulse.llm.arrays import lengths_to_offsets, to_list_array, mix64, concat_ranges
from zonepulse.llm.texts import Words

SKETCH_TYPE = "struct<n_shingles: long, bands: array<long>, odd: binary>"


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches for finding document pairs with a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold shares no band with probability at most ``miss_chance``, and fails sketch
    verification only if the estimate is ``sigmas`` standard errors too low. Both false negative rates fall
    quickly above the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 384
    sketch_bits: int = 512
    miss_chance: float = 1e-6
    sigmas: float = 5.0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Shingles need a word, the threshold must be in (0, 1], and sketches whole 64-bit words."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and samples per band, using the widest bands that satisfy ``miss_chance``."""
        for band_size in range(self.samples, 0, -1):
            for num_bands in range(1, self.samples // band_size + 1):
                if (1 - self.threshold**band_size) ** num_bands <= self.miss_chance:
                    return num_bands, band_size
        raise ValueError(
            f"{self.samples} samples are too few for a threshold of {self.threshold}."
        )

    def similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def most_odd_bits(self) -> int:
        """Return the maximum Hamming distance at which a pair may still reach the threshold."""
        num_bits = self.sketch_bits
        num_unshared = 2 * self.samples * (1 - self.threshold)
        sampling_var = 2 * num_unshared * self.threshold
        collision_var = (
            num_bits / 4 * math.expm1(4 * num_unshared / num_bits) - num_unshared
        )
        min_similarity = self.threshold - self.sigmas * math.sqrt(
            sampling_var + collision_var
        ) / (2 * self.samples)
        return (
            int(
                np.count_nonzero(
                    self.similarity(np.arange(num_bits + 1)) >= min_similarity
                )
            )
            - 1
        )

    def sketch(self, texts: list[bytes]) -> pa.StructArray:
        """Compute a ``SKETCH_TYPE`` struct for each text. A text without words has no bands."""
        shingles, sizes = self._shingle_sets(texts)
        nonempty = np.flatnonzero(sizes)
        signatures = self._samples(shingles, lengths_to_offsets(sizes)[nonempty])
        num_bands, band_size = self.banding()
        band_keys = (
            signatures[:, : num_bands * band_size]
            .reshape(-1, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        bit_indices = (signatures % np.uint64(self.sketch_bits)).astype(
            np.int64
        ) + nonempty[:, None] * self.sketch_bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * self.sketch_bits)
            & 1
        )
        odd_sketches = pa.array(
            [row.tobytes() for row in np.packbits(parities).reshape(len(texts), -1)],
            pa.binary(),
        )
        fields = [
            pa.array(sizes),
            to_list_array(band_keys, (sizes > 0) * num_bands),
            odd_sketches,
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "bands", "odd"])

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return the distinct shingles after ASCII lowercasing. A text below the shingle size forms one shingle."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def _shingle_sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit hashes of each text's ``shingle_set``, and the size of each set."""
        words = Words.split([text.lower() for text in texts])
        # Zero-pad each text so that a short text still fills one shingle.
        padded_offsets = lengths_to_offsets(words.counts + self.shingle_words)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        rolling_hashes = padded_hashes
        for shift in range(1, self.shingle_words):
            rolling_hashes = mix64(rolling_hashes[:-1]) + padded_hashes[shift:]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = shingles != np.roll(shingles, 1)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], np.diff(
            lengths_to_offsets(distinct_mask)[offsets]
        )

    def _samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each permutation's minimum together with the permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(hashes)
        minima = np.empty((self.samples, len(starts)), np.uint32)
        for multiplier, row in zip(
            mix64(permutation_ids).astype(np.uint32) | np.uint32(1), minima
        ):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return mix64(minima.T + (permutation_ids << np.uint64(32)))

"""MinHash signatures of word shingles, and a sequential Bayesian test for comparing them.

The test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012), using the variant that only prunes candidates before exact verification.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import xxhash

from footfall.llm.arrays import find_run_starts, mix64

SIGNATURE_DTYPE = np.dtype("<u2")

_PARITY_WORDS = 64
_SHINGLE_BATCH_SIZE = 1024
_WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters.

    Two texts are similar if the Jaccard similarity of their shingles is at least ``threshold``.

    ``miss_probability`` is the accepted false negative rate for a pair exactly at the threshold;
    the rate drops steeply above it. Half of this budget sets the number of bands of ``band_rows``
    hashes, and the other half is split across the tests run after each ``batch`` of hashes.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 5
    batch: int = 32
    seed: int = 0

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - float(self.threshold) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability / 2, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def hashes(self) -> int:
        return math.ceil(self.bands * self.band_rows / self.batch) * self.batch

    @property
    def profile_type(self) -> np.dtype:
        """The record dtype for comparing candidates: signature, shingle count and parity bitmap."""
        signature_field = ("signature", SIGNATURE_DTYPE, self.hashes)
        return np.dtype(
            [
                signature_field,
                ("size", np.int64),
                ("parities", np.uint64, _PARITY_WORDS),
            ]
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles of a text after ASCII lowercasing.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def is_similar(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )


class Sketcher:
    """Computes fixed-size sketches of texts."""

    def __init__(self, minhash: MinHash):
        rng = np.random.default_rng(minhash.seed)
        self._permutations = (
            rng.integers(2**32, size=(minhash.hashes, 1), dtype=np.uint32) | 1
        )
        self._shingle_words = minhash.shingle_words
        self._profile_type = minhash.profile_type

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the shingle count, a digest of the normalized text, and the MinHash signature."""
        words = text.lower().split()
        if not words:
            return 0, None, None
        shingles = self._hashed_shingles(words)
        digest = hashlib.sha256(b" ".join(words)).digest()
        return len(shingles), digest, self._signature(shingles).tobytes()

    def profile(self, text: bytes) -> bytes:
        """Return the text's profile as a serialized ``MinHash.profile_type`` record."""
        shingles = self._hashed_shingles(text.lower().split())
        num_bits = 64 * _PARITY_WORDS
        counts = np.bincount(shingles.view(np.int64) % num_bits, minlength=num_bits)
        record = (
            self._signature(shingles),
            len(shingles),
            np.packbits(counts & 1).view(np.uint64),
        )
        return np.array(record, self._profile_type).tobytes()

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(
                min_hashes, (self._permutations * batch).min(axis=1), out=min_hashes
            )
        # XOR-folding to 16 bits can only add matches, so it introduces no false negatives.
        return (min_hashes ^ min_hashes >> 16).astype(SIGNATURE_DTYPE)

    def _hashed_shingles(self, words: list[bytes]) -> np.ndarray:
        word_hashes = shingles = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        for offset in range(1, min(self._shingle_words, len(words))):
            shingles = shingles[:-1] * _WORD_FACTOR + word_hashes[offset:]
        shingles = np.sort(mix64(shingles))
        return shingles[find_run_starts(shingles)]


class SequentialTest:
    """Compares signatures batch by batch, and prunes a pair once it is unlikely to be similar.

    Signatures of this length cannot distinguish a similarity of 0.70 from 0.75, and many edits of
    one text produce a quadratic number of such pairs. An exact bound is therefore applied next
    (Sandes et al., "Bitmap filter", 2020): the Hamming distance between two parity bitmaps is a
    lower bound on the size of the symmetric difference of their shingle sets.
    """

    def __init__(self, minhash: MinHash):
        self._batch = minhash.batch
        self._most_differing = (1 - minhash.threshold) / (1 + minhash.threshold)
        hash_counts = range(minhash.batch, minhash.hashes + 1, minhash.batch)
        threshold = float(minhash.threshold)
        # A pair at the threshold fails a test with probability at most cutoff / (1 - threshold).
        cutoff = minhash.miss_probability / 2 / len(hash_counts) * (1 - threshold)
        self.least_matches = [
            sum(
                posterior <= cutoff
                for posterior in posterior_similar(num_hashes, threshold)
            )
            for num_hashes in hash_counts
        ]

    def survivors(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_indices: np.ndarray,
        right_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose ``left`` and ``right`` profiles pass both filters."""
        match_counts = np.zeros(len(left_indices), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            hash_slice = slice(
                batch_index * self._batch, (batch_index + 1) * self._batch
            )
            match_mask = (
                left["signature"][left_indices, hash_slice]
                == right["signature"][right_indices, hash_slice]
            )
            match_counts += match_mask.sum(axis=1, dtype=np.uint16)
            remaining = np.flatnonzero(match_counts >= min_matches)
            left_indices = left_indices[remaining]
            right_indices = right_indices[remaining]
            match_counts = match_counts[remaining]
            if not len(remaining):
                return left_indices, right_indices
        parity_diff = left["parities"][left_indices] ^ right["parities"][right_indices]
        hamming_distances = np.bitwise_count(parity_diff).sum(axis=1)
        max_distances = float(self._most_differing) * (
            left["size"][left_indices] + right["size"][right_indices]
        )
        within_bound = hamming_distances <= np.ceil(max_distances)
        return left_indices[within_bound], right_indices[within_bound]


def posterior_similar(num_hashes: int, threshold: float) -> list[float]:
    """Return P(similarity >= threshold) for each match count from 0 to ``num_hashes``.

    A uniform prior gives a beta posterior, whose upper tail is a binomial sum.
    """
    trials = num_hashes + 1
    return list(
        accumulate(
            math.comb(trials, successes)
            * threshold**successes
            * (1 - threshold) ** (trials - successes)
            for successes in range(trials)
        )
    )

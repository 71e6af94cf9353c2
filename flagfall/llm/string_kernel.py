"""A gap-weighted subsequence kernel on words, and support vector machines over Nyström landmarks.

Based on Lodhi et al. (JMLR 2002). Word similarity is measured by shared subsequences of three or
more characters, with a decay factor applied for each skipped character. Subsequences span at most
five characters, so the cost is linear in word length. Start and end markers count as characters,
and the kernel is normalized to 1 for identical words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from flagfall.llm.learning import Linear, squared_hinge_loss

DECAY = 0.7
MAX_SPAN = 5

_PATTERNS = [
    (0, *tail)
    for tail_length in range(2, MAX_SPAN)
    for tail in combinations(range(1, MAX_SPAN), tail_length)
]
_HASH_BITS = 20
_GAP_BITS = 2
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class Subsequences:
    """Sparse, unit-norm feature vectors for a batch of words. Their inner products give the kernel.

    Each subsequence is identified by a hash. The features of word ``i`` are stored between offsets
    ``bounds[i]`` and ``bounds[i + 1]``.
    """

    ids: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str], dtype: type = np.float32) -> "Subsequences":
        """Vectorize one or more words. Words must be non-empty and contain no spaces."""
        # Preallocate and fill in place, since concatenating batches would double memory usage.
        capacity = len(_PATTERNS) * sum(map(len, words))
        ids = np.empty(capacity, np.int32)
        weights = np.empty(capacity, dtype)
        offsets = [0]
        for batch_ids, batch_weights, counts in map(
            _extract_subsequences, batched(words, _WORDS_PER_BATCH)
        ):
            batch_slice = slice(offsets[-1], offsets[-1] + len(batch_ids))
            ids[batch_slice], weights[batch_slice] = batch_ids, batch_weights
            offsets += (batch_slice.start + counts.cumsum()).tolist()
        return cls(ids[: offsets[-1]], weights[: offsets[-1]], np.array(offsets))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the word index of each subsequence."""
        return offsets_to_segment_ids(self.bounds)

    def parts(self) -> Iterator["Subsequences"]:
        """Yield consecutive batches of words, each small enough to fit in the CPU cache."""
        for start in range(0, len(self), _WORDS_PER_BATCH):
            offsets = self.bounds[start : start + _WORDS_PER_BATCH + 1]
            batch_slice = slice(offsets[0], offsets[-1])
            yield Subsequences(
                self.ids[batch_slice], self.weights[batch_slice], offsets - offsets[0]
            )

    def kernel(self, other: "Subsequences") -> np.ndarray:
        """Compute the kernel matrix between these words and ``other``, which should be small."""
        order = np.argsort(other.ids)
        columns = other.owners()[order]
        weights = other.weights[order]
        feature_ids, posting_counts = np.unique(other.ids, return_counts=True)
        posting_offsets = lengths_to_offsets(np.append(posting_counts, 0))
        blocks = []
        for batch in self.parts():
            indices = (
                pc.index_in(batch.ids, pa.array(feature_ids))
                .fill_null(len(feature_ids))
                .to_numpy()
            )
            counts = posting_offsets[indices + 1] - posting_offsets[indices]
            match_indices = concat_ranges(posting_offsets[indices], counts)
            flat_indices = (
                np.repeat(batch.owners() * len(other), counts) + columns[match_indices]
            )
            products = np.repeat(batch.weights, counts) * weights[match_indices]
            blocks.append(
                np.bincount(flat_indices, products, len(batch) * len(other)).astype(
                    np.float32
                )
            )
        return np.concatenate(blocks).reshape(len(self), len(other))


@dataclass(frozen=True)
class KernelMachine:
    """A support vector machine whose margin is a weighted sum of kernels with its landmarks.

    The sum is precomputed as one weight per subsequence, so the cost of scoring a word does not
    depend on the number of landmarks.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: Subsequences,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Subsequences,
    ) -> "KernelMachine":
        """Train a linear SVM on Nyström features (whitened kernel values against the landmarks)."""
        eigenvalues, eigenvectors = np.linalg.eigh(landmarks.kernel(landmarks))
        whitening_matrix = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        linear_svm = Linear.fit(
            words.kernel(landmarks) @ whitening_matrix,
            labels,
            sample_weights,
            squared_hinge_loss,
        )
        landmark_coefs = whitening_matrix @ linear_svm.weights
        weighted_features = landmarks.weights * landmark_coefs[landmarks.owners()]
        weights = np.bincount(landmarks.ids, weighted_features, 2**_HASH_BITS)
        return cls(weights.astype(np.float32), linear_svm.bias)

    def margins(self, words: Subsequences) -> np.ndarray:
        """Return each word's signed distance from the decision boundary, positive for class 1."""
        dot_products = [
            np.add.reduceat(
                self.weights.take(batch.ids) * batch.weights, batch.bounds[:-1]
            )
            for batch in words.parts()
        ]
        return np.concatenate(dot_products) + np.float32(self.bias)


def _extract_subsequences(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the subsequence ids, their weights, and the number of subsequences per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    padded_text = " " + "  ".join(words) + " " * MAX_SPAN
    chars = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_indices = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = lengths[word_indices] - concat_ranges(0, lengths)

    keys_by_pattern = []
    for pattern in _PATTERNS:
        hashes = np.zeros(len(word_indices), np.uint32)
        for offset in pattern:
            hashes = (
                hashes ^ hashes >> 15 ^ chars[offset : offset + len(word_indices)]
            ) * _HASH_MULTIPLIER
        gaps = pattern[-1] + 1 - len(pattern)
        keys = (
            word_indices << _HASH_BITS | hashes >> (32 - _HASH_BITS)
        ) << _GAP_BITS | gaps
        keys_by_pattern.append(keys[remaining_chars > pattern[-1]])

    keys = np.sort(np.concatenate(keys_by_pattern))
    decays = (DECAY ** np.arange(2**_GAP_BITS)).astype(np.float32)[
        keys & (2**_GAP_BITS - 1)
    ]
    keys >>= _GAP_BITS
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[run_starts]
    weights = np.add.reduceat(decays, run_starts)
    counts = np.bincount(keys >> _HASH_BITS)
    norms = np.sqrt(np.add.reduceat(weights * weights, lengths_to_offsets(counts)[:-1]))
    return (
        (keys & (2**_HASH_BITS - 1)).astype(np.int32),
        weights / np.repeat(norms, counts),
        counts,
    )

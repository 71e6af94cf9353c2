"""Arrow helpers for processing batches of text in bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 3 << 20
_CACHE_ENTRIES = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_CACHE_MISS_BATCH_SIZE = 8192


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of a few megabytes each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // _SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build strings from bytes and ``offsets``; the zero-copy inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position between the first and last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the ``words`` of texts delimited by ``offsets``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        return cls.of(
            words.filter(non_empty),
            lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one integer per distinct word."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])


def get_or_compute(
    cache: dict, words: pa.Array, compute: Callable[[list[str]], Sequence]
) -> list:
    """Return each word's value from ``cache``, calling ``compute`` on cache misses.

    A full cache evicts its newest half, because frequent words tend to be cached first.
    """
    words = words.to_numpy(zero_copy_only=False).tolist()
    values = list(map(cache.get, words))
    miss_indices = [index for index, value in enumerate(values) if value is None]
    for batch_indices in batched(miss_indices, _CACHE_MISS_BATCH_SIZE):
        if len(cache) > _CACHE_ENTRIES:
            for _ in range(len(cache) // 2):
                cache.popitem()
        batch_words = [words[index] for index in batch_indices]
        for index, word, value in zip(
            batch_indices, batch_words, compute(batch_words), strict=True
        ):
            values[index] = value
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = value
    return values

"""Vectorized splitting and hashing of text batches, without creating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_bytes(strings: pa.Array, target_bytes: int = 1 << 18) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each. Long strings are never split."""
    slice_ids = to_byte_buffer(strings)[1][:-1] // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(strings)])
    ]


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair, using the SplitMix64 finalizer."""
    mixed = first.view(np.uint64) * _HASH_MULTIPLIER + second.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def sliding_reduce(merge: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by merging subwindows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words and starts at
    word index ``bounds[t]`` and byte offset ``edges[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.edges = to_byte_buffer(texts)
        self._inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.edges] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.edges)
        self.counts = np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return from_byte_buffer(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, n_blocks) + 8 * ranges(0, n_blocks)
        remaining = np.repeat(self.ends, n_blocks) - block_starts
        blocks = uint64_view[block_starts] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )
        return np.diff(
            lengths_to_offsets(combined(remaining, blocks))[
                lengths_to_offsets(n_blocks)
            ]
        )

    def cutter(self) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
        """Return a function that extracts spans by first word index and word count.

        Every word in a span is followed by a space.
        """
        lengths = self.ends - self.starts
        normalized = np.insert(
            self.data[self._inside], np.cumsum(lengths), 32
        ).tobytes()
        offsets = lengths_to_offsets(lengths + 1)

        def extract_spans(first: np.ndarray, n_words: np.ndarray) -> pa.Array:
            spans = zip(offsets[first].tolist(), offsets[first + n_words].tolist())
            return pa.array(
                [normalized[start:end] for start, end in spans], pa.binary()
            )

        return extract_spans


class MemoizedFunction:
    """Memoizes a vectorized function of byte strings within a task.

    The earliest strings seen, which include the frequent ones, are cached with their results
    across batches, up to about ``max_bytes``.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 12 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_binary())
        self._values = compute(self._known)

    def __call__(self, strings: pa.Array) -> pa.Array:
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        misses = encoded.dictionary[n_cached:]
        computed = (self._compute(misses[batch]) for batch in slice_by_bytes(misses))
        values = pa.concat_arrays([self._values, *computed])
        capacity = (
            len(values)
            * self._max_bytes
            // (encoded.dictionary.nbytes + values.nbytes + 1)
        )
        self._known, self._values = encoded.dictionary[:capacity], values[:capacity]
        result = values.take(encoded.indices[n_cached:])
        # Arrow would otherwise retain its hash table's memory while NumPy allocates separately.
        pa.default_memory_pool().release_unused()
        return result

    def token_ids(
        self, data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.ListArray:
        """Tokenize texts in chunks. ``split_mask`` marks the bytes at which a token must start."""
        is_boundary = np.append(split_mask, True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids = self(from_byte_buffer(data, chunk_offsets))
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

"""Array arithmetic that several operators use inside their tasks."""

from functools import cached_property

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive segments, the number of its segment and its place in that."""
    segment = np.repeat(np.arange(len(sizes)), sizes)
    return segment, np.arange(len(segment)) - sizes_to_offsets(sizes)[segment]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit integers one to one onto random-looking ones, as the SplitMix64 generator does."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings or binaries, end to end, and their bounds. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between each two consecutive bounds, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive values as Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), width)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or lie from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordSpans:
    """The words of some texts, numbered through. A word is a run of bytes that are not blank.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = to_byte_buffer(texts)
        self._inside = ~is_whitespace(self.data)
        continued = np.zeros(len(self.data) + 1, bool)
        continued[1:-1] = self._inside[1:] & self._inside[:-1]
        continued[self.text_bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continued[:-1])
        self.ends = np.flatnonzero(self._inside & ~continued[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_bounds)
        self.per_text = np.diff(self.first)

    @cached_property
    def array(self) -> pa.Array:
        return to_binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )

    def span(self, first: int, end: int) -> bytes:
        """The text from the start of word ``first`` to the end of the word before ``end``."""
        return self.data[self.starts[first] : self.ends[end - 1]].tobytes()

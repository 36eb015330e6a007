"""Many sequences of different lengths in one flat array, for use inside tasks.

Sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``, which is also how Arrow stores texts and
lists, so converting between the two copies little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

# Byte translations: A-Z to a-z, and the same with every other ASCII character turned into a space.
LOWER_CASE = bytes(range(256)).lower()
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER_CASE)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of its sequence."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_sequences(
    values: np.ndarray,
    bounds: np.ndarray,
    how: np.ufunc = np.add,
    dtype: type | None = None,
) -> np.ndarray:
    """The sum, or another reduction, of each sequence; zero for an empty one."""
    filled = np.diff(bounds) > 0
    result = np.zeros((len(filled), *values.shape[1:]), dtype or values.dtype)
    result[filled] = how.reduceat(values, bounds[:-1][filled], dtype=result.dtype)
    return result


def split_into_windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences into windows: the bounds of the windows, and of each sequence among them."""
    counts = -(-np.diff(bounds) // size)
    starts = np.repeat(bounds[:-1], counts) + size * concat_ranges(0, counts)
    return np.append(starts, bounds[-1]), lengths_to_bounds(counts)


def iter_timesteps(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """The sequences' numbers, longest first, and their first, second, ... values in that order.

    A recurrence can then advance all sequences at once; those that end drop off the back.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts = bounds[order]
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return order, (
        values[step:].take(starts[:count]) for step, count in enumerate(running)
    )


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of texts or binary values. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each sequence as one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of lists of numbers. Null is empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_bounds(np.asarray(lengths))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Each sequence as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Runs of whole texts of about ``block_bytes``, which bound a task's working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    if not len(ends):
        return []
    even_marks = np.linspace(0, ends[-1], ends[-1] // block_bytes + 2)[1:-1]
    cuts = np.unique([0, *np.searchsorted(ends, even_marks), len(ends)]).tolist()
    return [slice(*pair) for pair in zip(cuts, cuts[1:])]


def split_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of one column."""
    for batch in batches:
        for block in block_slices(batch[column], block_bytes):
            yield batch[block]


def split_words(
    texts: pa.Array, translation: bytes = LOWER_CASE
) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space after a byte translation, and each text's bounds."""
    data, bounds = from_binary(texts)
    translated = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    parts = pc.ascii_split_whitespace(to_binary(translated, bounds).view(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_bounds(is_word)[parts.offsets.to_numpy()],
    )

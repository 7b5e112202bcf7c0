"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return offsets + np.arange(len(offsets))


def is_run_start(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative integer columns, and each input row's index into them."""
    order = _argsort_rows(columns)
    sorted_columns = [column[order] for column in columns]
    is_first = is_run_start(sorted_columns)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    first_indices = np.flatnonzero(is_first)
    return [column[first_indices] for column in sorted_columns], inverse


def _argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows by a packed int64 key. Only rows whose values do not all fit in the key are sorted again."""
    key = columns[0].astype(np.int64)
    for i, column in enumerate(columns[1:], start=1):
        radix = int(column.max(initial=0)) + 1
        max_radix = np.iinfo(np.int64).max // (int(key.max(initial=0)) + 1)
        key *= min(radix, max_radix)
        if radix > max_radix:
            key += np.minimum(column, max_radix - 1)
            order = np.argsort(key)
            needs_tiebreak = (column >= max_radix - 1)[order] | (i + 1 < len(columns))
            row_indices = order[needs_tiebreak]
            ranks = np.cumsum(is_run_start([key[row_indices]]))
            order[needs_tiebreak] = row_indices[
                _argsort_rows(
                    [ranks, *(remaining[row_indices] for remaining in columns[i:])]
                )
            ]
            return order
        key += column
    return np.argsort(key)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but encode each list as bytes, which Spark copies in bulk rather than per element."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> np.ndarray:
    """Decode a column built by :func:`to_binary_array` into a flat array, preserving order."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def row_lengths(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> np.ndarray:
    """Return the number of values in each row of a column built by :func:`to_binary_array`."""
    return (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row that brings its total ``text`` size to at least ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, each word's vocabulary index, and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )

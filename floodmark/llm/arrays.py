"""Arrow/NumPy conversion and batching helpers for kernels that run on executors."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Target amount of text per kernel call, independent of Spark's batch size.
CHUNK_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`, given in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()


def iter_chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice texts or lists into chunks that exceed `limit` elements by less than one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(values)])
    )


def rebatch_by_text_size(batches: Batches, limit: int = CHUNK_BYTES) -> Batches:
    """Rebatch rows so that each batch has about `limit` bytes in its `text` column."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= limit:
            combined, buffer, n_bytes = pa.concat_batches(buffer), [], 0
            yield from (
                combined[chunk] for chunk in iter_chunk_slices(combined["text"], limit)
            )
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever `keys` change, so that a group of any size can be streamed."""
    for batch in filter(len, batches):
        key_values = np.stack(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys], axis=1
        )
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:stop]

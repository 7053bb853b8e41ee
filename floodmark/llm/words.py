"""Vectorised word tokenisation. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from floodmark.llm.arrays import binary_array, flatten_bytes, list_array, concat_ranges
from floodmark.llm.hashing import splitmix64_finalize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words of up to this many bytes use vectorised hashing, in eight-byte blocks.
_SHORT_WORD = 48


class Words:
    """The words in a batch of non-null UTF-8 texts, indexed consecutively across the batch.

    Text `i` has `counts[i]` words, starting at word index `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        self._data, text_offsets = flatten_bytes(texts)
        is_word_byte = np.zeros(len(self._data) + 2, bool)
        is_word_byte[1:-1] = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        self._starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        self.lengths = np.flatnonzero(is_boundary & is_word_byte[:-1]) - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def outer_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last byte of each word."""
        return self._data[self._starts], self._data[self._starts + self.lengths - 1]

    def hashes(self, n_hashes: int = 1) -> np.ndarray:
        """Return `n_hashes` rows of independent unsigned 64-bit hashes, one column per word."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=(1,))
        seeds = splitmix64_finalize(
            np.arange(1, n_hashes * _SHORT_WORD + 1, dtype=np.uint64)
        ).reshape(n_hashes, -1)
        hashes = seeds.take(self.lengths - 1, axis=1, mode="clip")
        pending = slice(None)
        for offset in range(0, _SHORT_WORD, 8):
            excess_bits = 8 * np.maximum(offset + 8 - self.lengths[pending], 0)
            block = uint64_view[self._starts[pending] + offset] << excess_bits.view(
                np.uint64
            )
            for row in hashes:
                row[pending] = splitmix64_finalize(row[pending] ^ block)
            pending = np.flatnonzero(self.lengths > offset + 8)
        for index in pending:
            word = self._data[self._starts[index] :][: self.lengths[index]]
            hashes[:, index] = [
                xxhash.xxh64_intdigest(word, seed) for seed in range(n_hashes)
            ]
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, keeping only those in `mask` if given."""
        indices = np.arange(len(self)) if mask is None else np.flatnonzero(mask)
        boundaries = np.full(2 * len(self) + 1, len(self._data))
        boundaries[:-1:2], boundaries[1::2] = self._starts, self._starts + self.lengths
        words = binary_array(self._data, boundaries).take(2 * indices)
        return pc.binary_join(
            list_array(words, np.searchsorted(indices, self.offsets)), b" "
        )

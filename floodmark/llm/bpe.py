"""Byte-level BPE encoding and decoding, without a shuffle."""

import base64
from collections.abc import Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from floodmark.llm.frames import prepare_for_kernels, apply_kernel, text_bytes
from floodmark.llm.merging import MergeTable, merge_pieces
from floodmark.llm.pieces import split_pieces


class Tokenizer:
    """Byte-level BPE tokenizer that uses ranks as token ids and has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pairs = MergeTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as token ids, running BPE only once per distinct piece."""
        pieces, text_offsets = split_pieces(texts)
        pieces = pieces.dictionary_encode()
        ids, offsets = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        return list_array(
            ids[concat_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any id is not in the vocabulary."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(list_array(tokens, _list_offsets(ids)), b"")

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        # A piece in the vocabulary becomes one token, even if no merge sequence would produce it.
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        piece_ids = np.fromiter(
            map(self._ranks.get, piece_bytes, repeat(-1)), np.int32, len(pieces)
        )
        in_vocab = piece_ids >= 0
        ids[starts[in_vocab]], lengths[in_vocab] = piece_ids[in_vocab], 1
        return merge_pieces(self._pairs, ids, starts, lengths)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full `text` and add the columns `token_ids` and `n_tokens`.

    A null or empty text has no tokens. Among pairs of equal rank the leftmost merges first.
    Duplicate rows are preserved.
    """
    token_ids = apply_kernel(tokenizer.encode, text_bytes(), "array<int>")
    encoded = prepare_for_kernels(docs).withColumn("token_ids", token_ids)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_token_ids(token_ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes: empty for a null list, and null if any id is null or unknown."""
    return apply_kernel(tokenizer.decode, token_ids, "binary")


def packed(token_ids: Column) -> Column:
    """Pack token ids as little-endian uint32 values, the usual format of training files."""

    def pack(ids: pa.Array) -> pa.Array:
        return binary_array(ids.flatten().to_numpy().astype("<u4"), _list_offsets(ids))

    return apply_kernel(pack, token_ids, "binary")


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())

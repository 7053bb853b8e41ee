"""Vectorized byte-pair encoding (BPE) merges over padded matrices of pieces."""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np

from floodmark.llm.arrays import lengths_to_offsets, concat_ranges
from floodmark.llm.hashing import HashTable

# Sentinel for padding in token arrays and for unmergeable pairs in rank arrays.
NO_TOKEN = np.iinfo(np.int32).max

# A row needs one O(width) iteration per merge. Longer pieces, which only occur in junk text, use a
# heap-based algorithm that applies the same merges.
MAX_MATRIX_WIDTH = 1024


class MergeTable:
    """A hash table mapping a pair of adjacent tokens to their merged token.

    A token's id is its rank, so the merge with the smallest result has the highest priority.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._table = HashTable(
            *np.array(merges, np.int64).reshape(-1, 2).T, missing=NO_TOKEN
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token for each pair, or `NO_TOKEN` if it cannot be merged."""
        return self._table.get((left.astype(np.int64) << 32 | right).ravel()).reshape(
            left.shape
        )


def merge_pieces(
    table: MergeTable, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to each piece of `tokens` and return the new tokens and piece offsets.

    Pieces are bucketed by length, so that less than half of any matrix is padding.
    """
    tokens, lengths = tokens.copy(), lengths.copy()
    widths = 1 << np.ceil(np.log2(lengths)).astype(int)
    for width in np.unique(widths[(widths > 1) & (widths <= MAX_MATRIX_WIDTH)]):
        bucket = np.flatnonzero(widths == width)
        matrix = tokens.take(starts[bucket, None] + np.arange(width), mode="clip")
        matrix[np.arange(width) >= lengths[bucket, None]] = NO_TOKEN
        for row_ids, merged in _merge_rows(table, matrix):
            piece_ids = bucket[row_ids]
            is_token = merged != NO_TOKEN
            lengths[piece_ids] = is_token.sum(1)
            tokens[concat_ranges(starts[piece_ids], lengths[piece_ids])] = merged[
                is_token
            ]
    for piece_id in np.flatnonzero(widths > MAX_MATRIX_WIDTH):
        piece_view = tokens[starts[piece_id] : starts[piece_id] + lengths[piece_id]]
        merged = _merge_long_piece(table, piece_view)
        piece_view[: len(merged)], lengths[piece_id] = merged, len(merged)
    return tokens[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def _merge_rows(
    table: MergeTable, matrix: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly merge each row's leftmost lowest-rank pair, yielding rows as they finish."""
    row_ids = np.arange(len(matrix))
    matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_TOKEN)
    ranks = table.merged(matrix[:, :-1], matrix[:, 1:])
    while len(row_ids):
        pos = ranks.argmin(1)
        min_ranks = ranks[np.arange(len(row_ids)), pos]
        can_merge = min_ranks != NO_TOKEN
        yield row_ids[~can_merge], matrix[~can_merge]
        row_ids, matrix, ranks, pos, min_ranks = (
            arr[can_merge] for arr in (row_ids, matrix, ranks, pos, min_ranks)
        )

        is_before_merge = np.arange(ranks.shape[1]) < pos[:, None]
        matrix = np.where(is_before_merge, matrix[:, :-1], matrix[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        active_rows = np.arange(len(row_ids))
        matrix[active_rows, pos] = min_ranks
        ranks[active_rows, pos - 1] = table.merged(
            matrix[active_rows, pos - 1], min_ranks
        )
        ranks[active_rows, pos] = table.merged(min_ranks, matrix[active_rows, pos + 1])


def _merge_long_piece(table: MergeTable, piece: np.ndarray) -> list[int]:
    tokens = [NO_TOKEN, *piece.tolist(), NO_TOKEN]
    next_pos = list(range(1, len(tokens) + 1))
    prev_pos = list(range(-1, len(tokens) - 1))
    rank_cache: dict[tuple[int, int], int] = {}

    def get_pair_rank(pos: int) -> int:
        pair = tokens[pos], tokens[next_pos[pos]]
        if pair not in rank_cache:
            rank_cache[pair] = table.merged(*np.array(pair)[:, None]).item()
        return rank_cache[pair]

    heap = sorted((get_pair_rank(pos), pos) for pos in range(len(piece)))
    while heap[0][0] != NO_TOKEN:
        rank, pos = heapq.heappop(heap)
        if get_pair_rank(pos) == rank:
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return [token for token in tokens if token != NO_TOKEN]

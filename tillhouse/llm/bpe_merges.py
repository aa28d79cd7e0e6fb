"""Apply BPE merges using a segment tree over each piece's byte positions.

Each active token is indexed by the position of its first byte. Its leaf stores
rank * num_leaves + position for the pair it forms with the next token, so the minimum at the root
identifies the leftmost lowest-ranked pair. A merge updates three leaves: those of the two merged
tokens and of their left neighbour. A piece of n bytes takes O(n log n) time in the worst case.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NO_RANK = 1 << 31
_NO_PART = -1
# Minimum number of equal-length pieces at which vectorized merging outperforms a per-piece loop.
_MIN_VECTORIZED_PIECES = 32
_BYTES_PER_STEP = 1 << 16


class BatchMerger:
    """Applies BPE merges to batches of pieces using precomputed vocabulary lookup tables."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pair_ranks[np.iinfo(np.int64).max] = _NO_RANK
        self._pairs, self._pair_ranks = map(np.array, zip(*sorted(pair_ranks.items())))

    def merge_all(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token IDs. A piece in the vocabulary maps directly to its ID."""
        is_token = pc.is_in(pieces, self._tokens)
        lengths = pc.if_else(is_token, 0, pc.binary_length(pieces)).to_numpy()
        order = np.argsort(lengths)
        sorted_pieces = pieces.take(order)
        results = [pa.array([], pa.list_(pa.int32()))]
        groups = np.unique(lengths[order], return_index=True, return_counts=True)
        for length, offset, count in zip(*groups):
            step = _BYTES_PER_STEP // max(length, 1) + 1
            for start in range(0, count, step):
                chunk = sorted_pieces.slice(
                    offset + start, min(step, count - start)
                ).to_pylist()
                vectorize = length > 0 and len(chunk) >= _MIN_VECTORIZED_PIECES
                results.append(
                    self._in_lockstep(chunk) if vectorize else self._one_by_one(chunk)
                )
        return pa.concat_arrays(results).take(np.argsort(order))

    def _one_by_one(self, pieces: list[bytes]) -> pa.ListArray:
        return pa.array(
            [merge_piece(piece, self._ranks) for piece in pieces], pa.list_(pa.int32())
        )

    def _in_lockstep(self, pieces: list[bytes]) -> pa.ListArray:
        """Run a vectorized ``merge_piece`` over equal-length pieces.

        Each row has its own segment tree and performs one merge per iteration.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
        ids = np.pad(self._byte_ids[data], [(0, 0), (1, 1)], constant_values=_NO_PART)
        positions = np.broadcast_to(np.arange(ids.shape[1]), ids.shape)
        next_pos, prev_pos = positions + 1, positions - 1
        height = data.shape[1].bit_length()
        num_leaves = 1 << height
        trees = np.full((len(pieces), 2 * num_leaves), _NO_RANK * num_leaves)
        initial_leaves = (
            self._rank_of(ids[:, :-1], ids[:, 1:]) * num_leaves + positions[:, :-1]
        )
        trees[:, num_leaves : num_leaves + initial_leaves.shape[1]] = initial_leaves
        for node in range(num_leaves - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        active = np.arange(len(pieces))
        while len(active := active[trees[active, 1] < _NO_RANK * num_leaves]):
            merged_ids, pos = np.divmod(trees[active, 1], num_leaves)
            left_pos = prev_pos[active, pos]
            right_pos = next_pos[active, pos]
            end = next_pos[active, pos] = next_pos[active, right_pos]
            prev_pos[active, end] = pos
            ids[active, pos], ids[active, right_pos] = merged_ids, _NO_PART
            for leaf_pos, rank in (
                (right_pos, _NO_RANK),
                (left_pos, self._rank_of(ids[active, left_pos], merged_ids)),
                (pos, self._rank_of(merged_ids, ids[active, end])),
            ):
                node = num_leaves + leaf_pos
                value = rank * num_leaves + leaf_pos
                for _ in range(height):
                    trees[active, node] = value
                    node, value = node >> 1, np.minimum(value, trees[active, node ^ 1])
                trees[active, 1] = value

        is_token = ids != _NO_PART
        offsets = np.concatenate([[0], is_token.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[is_token].astype(np.int32)
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._pair_ranks[indices], _NO_RANK
        )


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece and return its token IDs."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    num_leaves = 1 << (size - 1).bit_length()
    no_pair = _NO_RANK * num_leaves
    tree = [no_pair] * (2 * num_leaves)
    for pos in range(size - 1):
        tree[num_leaves + pos] = (
            get_rank(piece[pos : pos + 2], _NO_RANK) * num_leaves + pos
        )
    for node in range(num_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    while tree[1] < no_pair:
        pos = tree[1] % num_leaves
        left_pos, right_pos = prev_pos[pos], next_pos[pos]
        end = next_pos[pos] = next_pos[right_pos]
        prev_pos[end] = pos
        next_rank = (
            get_rank(piece[pos : next_pos[end]], _NO_RANK) if end < size else _NO_RANK
        )
        _set_leaf(tree, num_leaves + right_pos, no_pair)
        if left_pos >= 0:
            _set_leaf(
                tree,
                num_leaves + left_pos,
                get_rank(piece[left_pos:end], _NO_RANK) * num_leaves + left_pos,
            )
        _set_leaf(tree, num_leaves + pos, next_rank * num_leaves + pos)

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Apply a point update, stopping at the first ancestor whose minimum is unchanged."""
    while node and tree[node] != value:
        tree[node] = value
        sibling = tree[node ^ 1]
        if sibling < value:
            value = sibling
        node >>= 1

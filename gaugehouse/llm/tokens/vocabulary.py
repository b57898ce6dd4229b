"""A byte-level BPE vocabulary in which a token's id is also its merge rank."""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from pathlib import Path

import numpy as np

from gaugehouse.llm.arrays.ragged import Ragged, find_sorted_indices, lengths_to_offsets

# Vectorized merging takes one pass per merge of the longest piece, so longer pieces use a heap.
MAX_VECTORIZED_PIECE_BYTES = 64
_NO_MERGE = 2**31 - 1


class Vocabulary:
    """BPE encoder and decoder compatible with tiktoken.

    A piece found in the vocabulary is encoded as a single token. Otherwise, the adjacent pair that
    forms the lowest-ranked token is merged, leftmost first on ties, until no pair forms a token.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        single_bytes = [bytes([value]) for value in range(256)]
        if not all(token in ranks for token in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[token] for token in single_bytes])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = Ragged.of_strings(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)]
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges] + [_NO_MERGE])
        self._byte_pair_ranks = self._merged[
            find_sorted_indices(
                self._pairs, (self._byte_ids[:, None] << 32 | self._byte_ids).ravel()
            )
        ].reshape(256, 256)

    @staticmethod
    def read(path: str) -> "Vocabulary":
        """Read a local `.tiktoken` file: a Base64 token and its rank on each line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return Vocabulary({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece. Pieces must be non-empty."""
        piece_bytes = pieces.to_binary().to_numpy(zero_copy_only=False)
        exact_match_ids = np.array(
            [self._ranks.get(piece, -1) for piece in piece_bytes], np.int32
        )
        use_heap = (exact_match_ids < 0) & (pieces.lengths > MAX_VECTORIZED_PIECE_BYTES)
        use_vectorized = (exact_match_ids < 0) & ~use_heap
        return (
            Ragged(exact_match_ids, np.arange(len(pieces) + 1))
            .replacing(use_vectorized, self._merge_in_step(pieces.take(use_vectorized)))
            .replacing(
                use_heap,
                Ragged.of_lists(
                    [*map(self._merge_one, piece_bytes[use_heap])], np.int32
                ),
            )
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes. Raise `ValueError` for an unknown id."""
        in_range = (ids.values >= 0) & (ids.values < len(self.tokens))
        if not (in_range.all() and self.tokens.lengths.take(ids.values).all()):
            raise ValueError("an id is not in the vocabulary")
        return Ragged.from_binary(self.tokens.to_binary().take(ids.values)).joined(
            ids.lengths
        )

    def _merge_in_step(self, pieces: Ragged) -> Ragged:
        """Apply vectorized BPE merges, at most one per piece in each pass."""
        ids = self._byte_ids[pieces.values]
        lengths = pieces.lengths
        is_last = np.zeros(len(ids), bool)
        is_last[pieces.lasts] = True
        ranks = self._byte_pair_ranks[pieces.values, np.roll(pieces.values, -1)]
        ranks[pieces.lasts] = _NO_MERGE
        while True:
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), lengths_to_offsets(lengths)[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            if not has_merge.any():
                return Ragged.of_lengths(ids.astype(np.int32), lengths)
            left = best[has_merge] & 0xFFFFFFFF
            ids[left + 1] = ranks[left]
            remaining = np.delete(np.arange(len(ids)), left)
            ids = ids[remaining]
            ranks = ranks[remaining]
            is_last = is_last[remaining]
            lengths = lengths - has_merge
            merged_indices = left - np.arange(len(left))
            affected = np.concatenate([merged_indices - 1, merged_indices])
            affected = affected[~is_last[affected]]
            ranks[affected] = self._merged[
                find_sorted_indices(
                    self._pairs, ids[affected] << 32 | ids[affected + 1]
                )
            ]

    def _merge_one(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece in O(n log n) time, using a min-heap of adjacent pairs."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_merge_candidate(middle: int) -> None:
            if 0 < middle < len(piece):
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for boundary in range(len(piece)):
            push_merge_candidate(boundary)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_merge_candidate(start)
                push_merge_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]

"""Cache the token ids of short text pieces, since most pieces repeat frequently."""

from collections.abc import Callable

import numpy as np

from gaugehouse.llm.arrays.hashing import combine_hashes, read_uint64_prefixes
from gaugehouse.llm.arrays.ragged import Ragged, span_indices

_KEY_WORDS = 3
# Keys store the piece's bytes and length, so a hash collision cannot cause a false cache hit.
MAX_CACHED_PIECE_BYTES = 8 * _KEY_WORDS - 1
_IDS_PER_SLOT = 4
_MAX_LOAD_FACTOR = 0.7


class PieceCache:
    """Hash table that caches `encode_fn` results, with vectorized lookups and 48 bytes per slot.

    The whole cache is cleared when it would exceed its maximum load factor or token id capacity.
    """

    def __init__(self, encode_fn: Callable[[Ragged], Ragged], slots: int):
        self._encode = encode_fn
        self._keys = np.zeros((slots, _KEY_WORDS), np.uint64)
        self._spans = np.zeros((slots, 2), np.int32)
        self._store = np.zeros(slots * _IDS_PER_SLOT, np.int32)
        self._pieces = self._stored = 0

    def encode(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece. Pieces must be non-empty."""
        dict_encoded = pieces.to_binary().dictionary_encode()
        distinct = Ragged.from_binary(dict_encoded.dictionary)
        keys = _keys(distinct)
        is_cacheable = distinct.lengths <= MAX_CACHED_PIECE_BYTES
        slots, is_hit = self._look_up(keys, np.flatnonzero(is_cacheable))

        starts, counts = self._spans.take(slots, axis=0).T
        ids = Ragged.of_lengths(
            self._store[span_indices(starts, counts * is_hit)], counts * is_hit
        )
        if not is_hit.all():
            ids = ids.replacing(~is_hit, self._encode(distinct.take(~is_hit)))
            to_insert = np.flatnonzero(is_cacheable & ~is_hit)
            # Insert one piece per free slot. Colliding pieces can be cached on a later call.
            to_insert = to_insert[np.unique(slots[to_insert], return_index=True)[1]]
            self._remember(slots[to_insert], keys[to_insert], ids.take(to_insert))
        return ids.take(dict_encoded.indices.to_numpy().astype(np.intp))

    def _look_up(
        self, keys: np.ndarray, pending: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pending key's matching or next free slot (linear probing), and a hit mask."""
        slots = (combine_hashes(keys.T) % len(self._keys)).astype(np.intp)
        is_hit = np.zeros(len(keys), bool)
        while len(pending):
            stored_keys = self._keys.take(slots[pending], axis=0)
            is_hit[pending] = is_match = (stored_keys == keys[pending]).all(axis=1)
            pending = pending[~is_match & (stored_keys[:, -1] != 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return slots, is_hit

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: Ragged) -> None:
        piece_count = self._pieces + len(slots)
        end = self._stored + len(ids.values)
        if piece_count > _MAX_LOAD_FACTOR * len(self._keys) or end > len(self._store):
            self._keys[:] = self._pieces = self._stored = 0
            return
        self._keys[slots] = keys
        self._spans[slots] = np.column_stack([self._stored + ids.starts, ids.lengths])
        self._store[self._stored : end] = ids.values
        self._pieces, self._stored = piece_count, end


def _keys(pieces: Ragged) -> np.ndarray:
    offsets = 8 * np.arange(_KEY_WORDS)[:, None]
    keys = read_uint64_prefixes(
        pieces.values, pieces.starts + offsets, pieces.lengths - offsets
    )
    keys[-1] |= pieces.lengths.view(np.uint64) << 56
    return keys.T

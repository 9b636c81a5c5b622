"""Cached tokenization that encodes each distinct text fragment once.

A subword tokenizer never merges across certain boundaries, such as the start of a word. Texts are split
there, and only fragments missing from the worker's cache reach the tokenizer; the rest is vectorized.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayfare.llm.batches import get_utf8_buffers

CACHE_BYTES = 24 * 2**20
_MAX_NEW_FRAGMENTS_PER_BATCH = 10_000
_ID_LIST_TYPE = pa.list_(pa.int32())


class FragmentEncoder:
    """Encodes texts using a size-bounded fragment cache, which affects speed but never the token ids.

    `find_boundaries` takes UTF-8 bytes and returns, for each adjacent pair, whether a fragment may end
    between them. `encode_fragments` returns the token ids of each fragment in a list.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_fragments: Callable[[list[str]], list[list[int]]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._find_cuts = find_boundaries
        self._encode_fragments = encode_fragments
        self._cache_bytes = cache_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text; a null text gives an empty list."""
        # Arrow's memory pool would otherwise retain every stale copy of the cache.
        pa.default_memory_pool().release_unused()
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._find_cuts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = fragments.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        self._forget_surplus()
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, text_offsets)), ids.values
        )

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        fragment_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(fragment_indices >= 0)
        cache_indices = np.full(len(fragments), -1, np.int32)
        cache_indices[fragment_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_fragments = fragments.take(misses)
        encoded = [
            pa.array(
                self._encode_fragments(
                    new_fragments[
                        start : start + _MAX_NEW_FRAGMENTS_PER_BATCH
                    ].to_pylist()
                ),
                _ID_LIST_TYPE,
            )
            for start in range(0, len(new_fragments), _MAX_NEW_FRAGMENTS_PER_BATCH)
        ]
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        return cache_indices

    def _forget_surplus(self) -> None:
        """Evict the newest entries when the cache exceeds its limit, since frequent fragments tend to appear early."""
        used_bytes = self._known.nbytes + self._known_ids.nbytes
        if used_bytes > self._cache_bytes:
            n_retained = len(self._known) * 3 * self._cache_bytes // (4 * used_bytes)
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )

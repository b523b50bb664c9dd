"""A per-word encoding cache for tokenizers whose tokens never span two words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stitchplan.llm.tasks import get_offsets
from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ENTRY_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_list(pa.int32())})
_NUM_PARTS = 32


class WordCache:
    """A size-bounded cache from words to token ids, backed by Arrow arrays.

    Args:
        find_boundaries: Returns the offsets in UTF-8 bytes that no token spans.
        encode_words: Returns the token ids of each word, encoded as a standalone text.
        most_bytes: The maximum cache size. Entries are evicted from the middle of the insertion
            order, since frequent words tend to be inserted early.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        most_bytes: int = 48 * 2**20,
    ):
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._most_bytes = most_bytes
        self._known = _ENTRY_SCHEMA.empty_table()

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text to a list of token ids."""
        text_array = pa.array(texts, pa.large_string())
        offsets = get_offsets(text_array)
        data = text_array.buffers()[2]
        is_start = np.zeros(offsets[-1] + 1, bool)
        is_start[offsets] = is_start[
            self._find_cuts(np.frombuffer(data, "u1", offsets[-1]))
        ] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), data
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        text_starts = get_offsets(ids)[np.searchsorted(starts, offsets)]
        return pa.LargeListArray.from_arrays(text_starts, ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any misses.

        The requested words are the build side of the lookup and the cached words the probe side,
        which avoids building a hash table over the whole cache.
        """
        match_indices = pc.index_in(self._known["word"], distinct_words)
        hits = self._known["ids"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        self._remember(pa.record_batch([new_words, new_ids], _ENTRY_SCHEMA))
        ids = pa.concat_arrays([*hits.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Add entries to the cache, then evict until it is within the size limit.

        Entries are stored in several batches, so an insert never copies the whole cache.
        """
        batches = self._known.to_batches()
        if batches and batches[-1].nbytes < self._most_bytes / _NUM_PARTS:
            entries = pa.concat_batches([batches.pop(), entries])
        batches.append(entries)
        while sum(batch.nbytes for batch in batches) > self._most_bytes:
            del batches[len(batches) // 2]
        self._known = pa.Table.from_batches(batches, _ENTRY_SCHEMA)

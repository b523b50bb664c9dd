"""Batched Viterbi segmentation of words into pieces.

Words of equal length form the rows of a matrix of code points. Rolling hashes of their substrings
are looked up in the sorted piece keys, and then all rows advance through the lattice together: one
vectorized argmax per position, which determines the backpointer.
"""

from collections.abc import Callable, Iterator

import numpy as np

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_CHARACTERS_AT_ONCE = 2**17


class Segmenter:
    """Splits words into the pieces with the highest total score. Ties favor the longer last piece.

    Args:
        ids: Mapping from piece to piece id.
        scores: Scores indexed by piece id, including ``unk_id``.
        unk_id: The id used for out-of-vocabulary characters.
        is_valid_transition: Vectorized predicate for whether two pieces can be adjacent. It must
            allow exactly one segmentation of every word.
    """

    def __init__(
        self,
        ids: dict[str, int],
        scores: np.ndarray,
        unk_id: int,
        is_valid_transition: (
            Callable[[np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
    ):
        keys = {"": 1}
        for piece in ids:
            for end, character in enumerate(piece):
                keys[piece[: end + 1]] = (
                    keys[piece[:end]] * _HASH_BASE + ord(character)
                ) % 2**64
        if len(set(keys.values())) < len(keys):
            raise ValueError("Two pieces of the vocabulary have the same hash")
        prefixes = sorted(filter(None, keys), key=keys.get)
        self._keys = np.array([keys[prefix] for prefix in prefixes], "u8")
        self._last_characters = np.array([ord(prefix[-1]) for prefix in prefixes], "u4")
        self._ids = np.array([ids.get(prefix, NO_PIECE) for prefix in prefixes], "i4")
        self._longest = max(map(len, ids))
        self._scores = np.append(scores, -np.inf)
        self._unknown = unk_id
        self._may_follow = is_valid_transition

    def split(self, codepoints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words delimited by ``offsets``.

        Returns the id of the piece that ends at each code point, or ``NO_PIECE`` if none does.
        """
        pieces = np.empty(len(codepoints), "i4")
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            batch_size = _CHARACTERS_AT_ONCE // length + 1
            for batch_start in range(0, len(starts), batch_size):
                indices = starts[
                    batch_start : batch_start + batch_size, None
                ] + np.arange(length)
                pieces[indices] = self._best_paths(codepoints[indices])
        return pieces

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice of candidate pieces.

        ``lattice[w, e, -n]`` is the piece of n characters that ends at character e of word w.

        A substring is extended only while it is a prefix of some piece. The shorter substring has
        already matched, so an equal hash and an equal last character rule out a hash collision.
        """
        (num_words, length), text = words.shape, words.ravel()
        lattice = np.full(
            (num_words * length, min(length, self._longest)), NO_PIECE, "i4"
        )
        ends = np.arange(num_words * length)
        hashes = np.ones(num_words * length, "u8")
        for size in range(1, lattice.shape[1] + 1):
            codepoints = text[ends]
            hashes = hashes * _HASH_BASE + codepoints
            index = np.searchsorted(self._keys[:-1], hashes)
            matches = (self._keys[index] == hashes) & (
                self._last_characters[index] == codepoints
            )
            lattice[ends[matches], -size] = self._ids[index[matches]]
            can_extend = matches & ((ends + 1) % length != 0)
            ends = ends[can_extend] + 1
            hashes = hashes[can_extend]
        lattice[lattice[:, -1] == NO_PIECE, -1] = self._unknown
        return lattice.reshape(num_words, length, -1)

    def _endings(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the lattice one position at a time, building it in chunks for very long words."""
        for start in range(0, words.shape[1], _CHARACTERS_AT_ONCE):
            overlap = min(start, self._longest)
            lattice = self._lattice(
                words[:, start - overlap : start + _CHARACTERS_AT_ONCE]
            )
            yield from lattice.swapaxes(0, 1)[overlap:]

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        num_words, length = words.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        last_piece = np.full((num_words, length + 1), self._unknown, "i4")
        backpointer = np.zeros((num_words, length + 1), "i4")
        for end, candidates in enumerate(self._endings(words), start=1):
            start = max(end - self._longest, 0)
            pieces = candidates[:, start - end :]
            scores = best_scores[:, start:end] + self._scores[pieces]
            if self._may_follow:
                self._forbid(scores, last_piece[:, start:end], pieces)
            best_idx = scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                scores[rows, best_idx],
                pieces[rows, best_idx],
            )
            backpointer[:, end] = start + best_idx
        path = np.full((num_words, length), NO_PIECE, "i4")
        ends = np.full(num_words, length)
        while len(rows):
            path[rows, ends - 1] = last_piece[rows, ends]
            ends = backpointer[rows, ends]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return path

    def _forbid(
        self, scores: np.ndarray, prev_pieces: np.ndarray, pieces: np.ndarray
    ) -> None:
        """Set the scores of invalid transitions to ``-inf`` in place.

        Any piece is allowed at the start of a word or next to an unknown character.
        """
        known = (
            (pieces != NO_PIECE)
            & (pieces != self._unknown)
            & (prev_pieces != self._unknown)
        )
        scores[known] += np.where(
            self._may_follow(prev_pieces[known], pieces[known]), 0, -np.inf
        )

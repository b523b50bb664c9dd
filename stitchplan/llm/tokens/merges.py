"""Determine which pieces can be adjacent in byte-pair encoding (BPE) output.

A segmentation of a word is its BPE segmentation if and only if every pair of adjacent pieces,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, 2023). That turns
the merge rules into transitions between pieces, which a Viterbi pass can follow.
"""

import math
from itertools import pairwise

import numpy as np

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MEMO_SLOTS = 1_048_573


class MergeRules:
    """The BPE merge sequence of each piece, used to detect merges across piece boundaries.

    The lowest-cost merge is applied first, with ties broken by the leftmost position.

    Attributes:
        reachable: The pieces whose characters merge back into the piece itself. BPE never
            produces any other piece.
    """

    def __init__(self, ids: dict[str, int], costs: np.ndarray):
        self._size = len(costs)
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: costs[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        } | {self._size**2: math.inf}
        self._pairs = np.array(sorted(merges))
        self._pair_costs = np.array([merges[pair] for pair in sorted(merges)])
        shape = (self._size, max(map(len, ids)))
        self._next_cost = np.full(shape, math.inf)
        self._first = np.zeros(shape, "i4")
        self._last = np.zeros(shape, "i4")
        piece_costs = {piece: float(costs[piece_id]) for piece, piece_id in ids.items()}
        self.reachable = {
            piece: ids[piece] for piece in ids if self._grow(piece, ids, piece_costs)
        }
        self._memo = np.full(_MEMO_SLOTS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each concatenated (left, right) pair encodes to the same two pieces."""
        pairs = left.astype("i8") * self._size + right
        entries = self._memo[pairs % _MEMO_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = pairs[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[pairs[misses] % _MEMO_SLOTS] = entries[misses]
        return entries & 1 == 1

    def _grow(
        self, piece: str, ids: dict[str, int], piece_costs: dict[str, float]
    ) -> bool:
        """Run BPE on the piece's characters and return whether they merge into one symbol.

        Records the first symbol, last symbol and next merge cost at every step.
        """
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            costs = [
                piece_costs.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            min_cost = min(costs, default=math.inf)
            if min_cost == math.inf:
                break
            self._next_cost[piece_id, step], index = min_cost, costs.index(min_cost)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return len(symbols) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges and return True where no cross-boundary merge comes first."""
        compatible, active = np.ones(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), "i4")
        while len(active):
            boundary = self._last[left, left_step].astype("i8") * self._size
            boundary += self._first[right, right_step]
            index = np.searchsorted(self._pairs, boundary)
            cross_cost = np.where(
                self._pairs[index] == boundary, self._pair_costs[index], math.inf
            )
            left_cost = self._next_cost[left, left_step]
            right_cost = self._next_cost[right, right_step]
            merges_across = (cross_cost < left_cost) & (cross_cost <= right_cost)
            compatible[active[merges_across]] = False
            still_active = ~merges_across & (
                np.minimum(left_cost, right_cost) < math.inf
            )
            left_step += left_cost <= right_cost
            right_step += left_cost > right_cost
            active, left, right, left_step, right_step = (
                values[still_active]
                for values in (active, left, right, left_step, right_step)
            )
        return compatible

"""Bin packing from a histogram of chunk lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP minimizes the
fractional number of configurations needed to cover the demand for every length (Gilmore and
Gomory, 1961). It is solved by multiplicative weights (after Plotkin, Shmoys and Tardos, 1995): each
length has a dual price that increases while its demand is unmet, and a knapsack dynamic program
finds the highest-value configurations at those prices. The solution is rounded down, and the few
remaining chunks are packed using best-fit decreasing.

Running time is quadratic in the capacity and independent of the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# (length, multiplicity) pairs in descending order of length.
Configuration = tuple[tuple[int, int], ...]

_MAX_PRICING_ROUNDS = 30
_UPDATES_PER_PRICING = 100
_SETTLING_UPDATES = 5
_PRICE_STEP = 0.03
_MIN_PRICE = 1e-6
_TOLERANCE = 2e-4
_ROUNDING_SLACK = 0.01
# Fractions of a length's demand: initial allocation to new configurations, and pruning threshold.
_ENTRY_SHARE, _EXIT_SHARE = 0.1, 0.005
# Fraction of the best knapsack gain within which choices are treated as near ties.
_TIE_SHARE = 0.1
_NEGLIGIBLE_LOG_ODDS = -50


@dataclass(frozen=True)
class LpRelaxation:
    """Fractional configuration amounts and a lower bound on the number of sequences needed."""

    amounts: dict[Configuration, float]
    lower_bound: float


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly the chunks in the histogram."""
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    remaining, plan = Counter(histogram), Counter()
    amounts = solve_relaxation(histogram, capacity).amounts
    for configuration in sorted(amounts, reverse=True):
        num_needed = int(amounts[configuration] + _ROUNDING_SLACK)
        while num_needed and (items := _clip_to_remaining(configuration, remaining)):
            count = min(
                num_needed,
                *(remaining[length] // multiplicity for length, multiplicity in items),
            )
            remaining.subtract(
                {length: multiplicity * count for length, multiplicity in items}
            )
            plan[items] += count
            num_needed -= count
    return _pack_best_fit_decreasing(plan, +remaining, capacity)


def solve_relaxation(histogram: Mapping[int, int], capacity: int) -> LpRelaxation:
    """Solve the LP by alternately pricing new configurations and reweighting existing ones.

    For any prices, no sequence's value exceeds the knapsack optimum, so the total value of all
    chunks divided by that optimum is a lower bound. Configurations from a greedy packing are
    always included as candidates, giving the LP a reasonable starting solution.
    """
    if not histogram:
        return LpRelaxation({}, 0.0)
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    lengths = np.arange(capacity + 1).clip(min=1)
    prices = lengths / capacity
    max_prices = 1 / (capacity // lengths)
    amounts = {}
    lower_bound = 0.0
    rng = np.random.default_rng(0)
    greedy_configs = list(
        _pack_best_fit_decreasing(Counter(), Counter(histogram), capacity)
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        capped_prices = np.minimum(prices, max_prices) * (demand > 0)
        best_value = _solve_knapsack(capped_prices)
        lower_bound = max(lower_bound, demand @ capped_prices / best_value)
        candidates = dict.fromkeys(
            [
                *greedy_configs,
                *_generate_configurations(capped_prices, best_value, demand, rng),
            ],
            0.0,
        )
        amounts, prices, unmet_demand = _update_weights(
            candidates | amounts, prices, demand
        )
        if sum(amounts.values()) + unmet_demand @ max_prices <= lower_bound * (
            1 + _TOLERANCE
        ):
            break
    return LpRelaxation(amounts, lower_bound)


def _solve_knapsack(prices: np.ndarray) -> float:
    """Return the maximum value of one sequence, using the unbounded knapsack dynamic program."""
    values = np.zeros(len(prices))
    for space in range(1, len(prices)):
        values[space] = (prices[1 : space + 1] + values[space - 1 :: -1]).max()
    return values[-1]


def _generate_configurations(
    prices: np.ndarray, best_value: float, demand: np.ndarray, rng: np.random.Generator
) -> list[Configuration]:
    """For each length, generate a near-optimal configuration that contains it.

    Uses the knapsack recurrence with a soft maximum: near ties are broken randomly, weighted by
    the frequency of all the chunks in each choice. With a hard maximum, every configuration would
    rely on the same few lengths, and there would not be enough chunks of those lengths.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    temperature = _TIE_SHARE * max(best_value - 1, _MIN_PRICE)
    scores = prices[lengths] / temperature + np.log(demand[lengths] / demand.sum())
    contents = [{}] * capacity
    values = np.zeros(capacity)
    for space, sample in enumerate(rng.random(capacity).tolist()):
        if num_feasible := lengths.searchsorted(space, "right"):
            logits = scores[:num_feasible] + values[space - lengths[:num_feasible]]
            max_logit = logits.max()
            cum_weights = np.exp(
                (logits - max_logit).clip(min=_NEGLIGIBLE_LOG_ODDS)
            ).cumsum()
            values[space] = max_logit + np.log(cum_weights[-1])
            length = int(lengths[cum_weights.searchsorted(sample * cum_weights[-1])])
            contents[space] = _add_pieces(contents[space - length], length, 1)
    return [
        _to_configuration(_add_pieces(contents[capacity - length], length, 1))
        for length in lengths.tolist()
    ]


def _update_weights(amounts: dict, prices: np.ndarray, demand: np.ndarray) -> tuple:
    """Return updated amounts, updated prices and the resulting unmet demand for each length.

    Each amount is multiplied by its configuration's value, so it grows if that exceeds the cost of
    one sequence. Each price is multiplied by a small power of its length's demand/coverage ratio.
    """
    entries = [(index, *item) for index, items in enumerate(amounts) for item in items]
    config_idx, lengths, multiplicities = np.array(entries).T.copy()

    def compute_coverage(weights: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, weights[config_idx] * multiplicities, len(demand))

    def sum_by_configuration(per_length: np.ndarray) -> np.ndarray:
        return np.bincount(config_idx, per_length[lengths] * multiplicities)

    weights, counts = np.array(list(amounts.values())), demand.clip(min=1)
    is_new = weights == 0
    weights[is_new] = (
        _ENTRY_SHARE / sum_by_configuration(compute_coverage(is_new) / counts)[is_new]
    )
    for iteration in range(_UPDATES_PER_PRICING):
        demand_ratio = demand / compute_coverage(weights).clip(min=1e-100)
        weights *= sum_by_configuration(prices * demand_ratio)
        if iteration >= _SETTLING_UPDATES:
            prices = (prices * demand_ratio**_PRICE_STEP).clip(_MIN_PRICE, 1)
    weights[weights * sum_by_configuration(1 / counts) < _EXIT_SHARE] = 0
    nonzero_amounts = {
        items: amount
        for items, amount in zip(amounts, weights.tolist(), strict=True)
        if amount
    }
    return nonzero_amounts, prices, (demand - compute_coverage(weights)).clip(min=0)


def _clip_to_remaining(
    configuration: Configuration, remaining: Counter
) -> Configuration:
    """Cap multiplicities at the remaining chunk counts, since the LP may over-cover a length."""
    return tuple(
        (length, min(multiplicity, remaining[length]))
        for length, multiplicity in configuration
        if remaining[length]
    )


def _pack_best_fit_decreasing(
    plan: Counter, histogram: Counter, capacity: int
) -> Counter[Configuration]:
    """Pack chunks, longest first, into the fullest sequences that fit them, or into new ones.

    Identical sequences are filled in bulk, so the step count does not grow with the chunk count.
    """
    bins_by_space = defaultdict(list, {capacity: [((), histogram.total() + 1)]})
    for configuration, count in plan.items():
        space = capacity - sum(
            length * multiplicity for length, multiplicity in configuration
        )
        bins_by_space[space].append((configuration, count))
    free_spaces = sorted(bins_by_space)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            space = free_spaces[bisect_left(free_spaces, length)]
            configuration, count = bins_by_space[space].pop()
            multiplicity = min(space // length, remaining)
            num_filled = min(count, remaining // multiplicity)
            if num_filled < count:
                bins_by_space[space].append((configuration, count - num_filled))
            elif not bins_by_space[space]:
                free_spaces.remove(space)
            new_space = space - multiplicity * length
            if not bins_by_space[new_space]:
                insort(free_spaces, new_space)
            bins_by_space[new_space].append(
                (
                    _to_configuration(
                        _add_pieces(dict(configuration), length, multiplicity)
                    ),
                    num_filled,
                )
            )
            remaining -= multiplicity * num_filled
    result = Counter()
    for space in free_spaces[:-1]:
        for configuration, count in bins_by_space[space]:
            result[configuration] += count
    return result


def _add_pieces(
    contents: dict[int, int], length: int, multiplicity: int
) -> dict[int, int]:
    return contents | {length: contents.get(length, 0) + multiplicity}


def _to_configuration(contents: dict[int, int]) -> Configuration:
    return tuple(sorted(contents.items(), reverse=True))

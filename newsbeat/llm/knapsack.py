"""Select how many documents of each length to sample to meet a token budget."""

from __future__ import annotations

import numpy as np

# Maximum number of tokens withheld from proportional allocation for the knapsack solver to fill.
MAX_RESERVE = 1 << 22


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the `counts` documents of each positive length to use for `budget` tokens.

    Every length is sampled at the same rate to avoid bias towards short or long documents. Part of
    the budget is reserved for a knapsack solver to fill. If there is no exact fit, the reserve
    grows up to `MAX_RESERVE`, so budgets within that limit get the closest possible total.
    """
    if not len(lengths) or budget <= 0:
        return np.zeros_like(counts)
    rng = np.random.default_rng(seed)
    length_gcd = np.gcd.reduce(lengths)
    reserve = 4 * int(lengths.max())
    while True:
        reserve = min(reserve, budget, MAX_RESERVE)
        selected = _allocate_proportionally(lengths, counts, budget - reserve, rng)
        order = np.argsort(rng.exponential(size=len(counts)) / counts)
        remaining = budget - int(selected @ lengths)
        selected[order] += bounded_knapsack(
            lengths[order], (counts - selected)[order], remaining
        )
        if 2 * abs(budget - selected @ lengths) <= length_gcd or reserve == min(
            budget, MAX_RESERVE
        ):
            return selected
        reserve *= 4


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of each count, randomly rounding up without exceeding `budget`."""
    fractions, integer_parts = np.modf(counts * min(1, budget / (counts @ lengths)))
    selected = integer_parts.astype(np.int64)
    candidates = np.flatnonzero(fractions)
    draws = rng.random(len(candidates))
    probs = fractions[candidates]
    order = candidates[np.argsort(draws / (1 - draws) * (1 - probs) / probs)]
    selected[order[np.cumsum(lengths[order]) <= budget - selected @ lengths]] += 1
    return selected


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return quantities, capped by `counts`, whose total length is closest to `budget`.

    Each count is binary-split into bundles of 1, 2, 4, ... documents. The DP table records the
    first bundle to reach each sum, and backtracking recovers the solution. Ties go to the smaller
    total, and earlier lengths are preferred.
    """
    table_size = max(budget, 0) + min(max(budget, 0), int(lengths.max())) + 1
    bundles = []
    for item, remaining in enumerate(
        np.minimum(counts, (table_size - 1) // lengths).tolist()
    ):
        bundle_size = 1
        while remaining:
            bundles.append((item, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size

    reachable = np.arange(table_size) == 0
    backpointers = np.zeros(table_size, np.int32)
    for bundle_idx, (item, bundle_size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = lengths[item] * bundle_size
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(counts), np.int64)
    while total:
        item, bundle_size = bundles[backpointers[total]]
        selected[item] += bundle_size
        total -= lengths[item] * bundle_size
    return selected

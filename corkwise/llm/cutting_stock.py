"""Plan the packing of items into fixed-size sequences using only a histogram of their lengths.

A *pattern* is a list of lengths that fit in one sequence. The configuration linear program (LP)
minimises the number of sequences, allowing fractional pattern counts, while covering the demand for
every length (Gilmore and Gomory, 1961). It is solved by multiplicative weights (Garg and Könemann,
1998): each length has a price, an unbounded knapsack finds the highest-value pattern, a small
amount of that pattern is added, and the prices of its lengths decay exponentially with the
fraction of their demand that is covered.

The solution is rounded down and the LP is solved again for the residual demand. The last few items
are placed by best-fit decreasing. The cost depends on the capacity, not on the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

# Initial prices are slightly superlinear in length, because long items are harder to place.
_START_POWER = 1.01
# Stop improving a plan once its padding is within this fraction, plus one sequence.
_NEGLIGIBLE_PADDING = 0.002


class StepSchedule(NamedTuple):
    """Parameters of the multiplicative weights price update."""

    # A length's price decays by a factor of exp(-rate) as its full demand is covered.
    rate: float
    # Maximum fraction of any length's demand that one step may cover.
    step: float
    # A pattern is used if its value is at least this fraction of the best pattern's value.
    nearly_best: float


# When items can fill sequences exactly, their lengths are the optimal prices and need little change.
_STEP_SCHEDULES = (StepSchedule(0.004, 0.5, 0.995), StepSchedule(1.0, 0.05, 0.95))


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every item has exactly one slot."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = sum(length * count for length, count in histogram.items()) / capacity
    plans = []
    for schedule in _STEP_SCHEDULES:
        plans.append(_rounded_plan(demand.copy(), schedule))
        if plans[-1].total() <= lower_bound * (1 + _NEGLIGIBLE_PADDING) + 1:
            break
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray, schedule: StepSchedule) -> Counter[Pattern]:
    """Return fractional pattern counts covering `demand[length]` for each length up to capacity."""
    uncovered = demand.astype(float)
    prices = np.where(demand > 0, np.arange(len(demand)) ** _START_POWER, 0)
    amounts: Counter[Pattern] = Counter()
    while prices.any():
        knapsack = _Knapsack(prices)
        for pattern in knapsack.patterns_worth(
            schedule.nearly_best * knapsack.best[-1]
        ):
            counts = Counter(pattern).items()
            amount = min(
                min(schedule.step * demand[size], uncovered[size]) / n
                for size, n in counts
            )
            amounts[pattern] += amount
            for size, n in counts:
                uncovered[size] -= n * amount
                has_demand = uncovered[size] > 1e-12 * demand[size]
                prices[size] *= has_demand * math.exp(
                    -schedule.rate * n * amount / demand[size]
                )
    return amounts


def _rounded_plan(demand: np.ndarray, schedule: StepSchedule) -> Counter[Pattern]:
    plan: Counter[Pattern] = Counter()
    while rounded := {
        p: int(x) for p, x in solve_relaxation(demand, schedule).items() if x >= 1
    }:
        previous_total = plan.total()
        for pattern, count in rounded.items():
            count = min(
                count, *(int(demand[size]) // n for size, n in Counter(pattern).items())
            )
            np.subtract.at(demand, list(pattern), count)
            plan[pattern] += count
        if plan.total() == previous_total:
            break
        schedule = _STEP_SCHEDULES[0]
    return _add_by_best_fit(+plan, demand)


class _Knapsack:
    """Unbounded knapsack table: `best[c]` is the maximum value of lengths summing to at most `c`.

    Prices only decrease, so stale entries remain upper bounds. They are updated lazily on use.
    """

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self.best = np.zeros(len(prices))
        for capacity in range(1, len(prices)):
            self._choose(capacity)

    def patterns_worth(self, min_value: float) -> Iterator[Pattern]:
        """Yield patterns worth at least `min_value` at current prices, longest lengths first."""
        capacity = len(self.best) - 1
        is_candidate = (self.prices > 0) & (self.prices + self.best[::-1] >= min_value)
        for first in np.flatnonzero(is_candidate)[::-1].tolist():
            while self.prices[first]:
                remaining, lengths = capacity - first, [first]
                while self.best[remaining] > 0:
                    lengths.append(self._choose(remaining))
                    remaining -= lengths[-1]
                if self.prices[lengths].sum() < min_value:
                    break
                yield tuple(
                    sorted(
                        (size for size in lengths if self.prices[size]), reverse=True
                    )
                )

    def _choose(self, capacity: int) -> int:
        """Recompute `best[capacity]` and return the longest length that achieves it."""
        values = self.prices[capacity:0:-1] + self.best[:capacity]
        remaining = int(values.argmax())
        self.best[capacity] = values[remaining]
        return capacity - remaining


def _add_by_best_fit(plan: Counter[Pattern], demand: np.ndarray) -> Counter[Pattern]:
    """Add the remaining items to the plan using best-fit decreasing."""
    capacity = len(demand) - 1
    by_free_space = sorted((capacity - sum(pattern), pattern) for pattern in plan)
    for length in np.repeat(np.arange(capacity + 1), demand)[::-1].tolist():
        index = bisect_left(by_free_space, (length, ()))
        free_space, pattern = (
            by_free_space[index] if index < len(by_free_space) else (capacity, ())
        )
        plan[pattern] -= 1
        if pattern and not plan[pattern]:
            del by_free_space[index]
        plan[(*pattern, length)] += 1
        if plan[(*pattern, length)] == 1:
            insort(by_free_space, (free_space - length, (*pattern, length)))
    return +plan

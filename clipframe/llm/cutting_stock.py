"""The cutting-stock problem by column generation.

How many sequences of a fixed size hold given numbers of pieces of each
length?  A linear program chooses among patterns (pieces that fit a sequence
together); its prices make a knapsack problem, whose solution is the next
pattern worth having.  The work depends on the number of lengths, never on the
number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]  # (length, pieces of it), longest first


def _knapsack(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Best price for each capacity, and the piece taken last (-1: none)."""
    best, taken = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        n = np.searchsorted(lengths, room, "right")
        best[room], taken[room] = best[room - 1], -1
        if n:
            value = best[room - lengths[:n]] + prices[:n]
            i = int(value.argmax())
            if value[i] > best[room] + 1e-12:
                best[room], taken[room] = value[i], i
    return best, taken


def _unpack(i: int, lengths: np.ndarray, taken: np.ndarray, size: int) -> Counter:
    """The best pattern that holds piece ``i``."""
    found, room = Counter([i]), size - int(lengths[i])
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            found[int(taken[room])] += 1
            room -= int(lengths[taken[room]])
    return found


def _first_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[list[Counter], np.ndarray, np.ndarray]:
    """As many patterns as lengths, and their use, that place all pieces: the
    longest piece left with the best company, until one of them runs out.  Also
    returns the inverse of the patterns' matrix."""
    place = {int(length): i for i, length in enumerate(lengths)}
    left = np.zeros(size + 1)
    left[lengths] = demand
    columns, used, ended = [], [], []
    while len(columns) < len(lengths):
        pattern = _fullest(np.ceil(left), size)
        times, out = min((left[length] / n, length) for length, n in pattern)
        for length, n in pattern:
            left[length] = max(left[length] - times * n, 1e-9)
        left[out] = 0
        columns.append(Counter({place[length]: n for length, n in pattern}))
        used.append(times)
        ended.append(place[out])
    # No pattern has a length that ran out before it, so the inverse follows
    # row by row.
    inverse = np.zeros((len(lengths), len(lengths)))
    holds: list[list[tuple[int, int]]] = [[] for _ in lengths]
    for j, column in enumerate(columns):
        for i, n in column.items():
            holds[i].append((j, n))
    for j, i in enumerate(ended):
        inverse[j, i] = 1
        for earlier, n in holds[i]:
            if earlier < j:
                inverse[j] -= n * inverse[earlier]
        inverse[j] /= columns[j][i]
    return columns, np.array(used), inverse


def solve_relaxed(lengths: np.ndarray, demand: np.ndarray, size: int, gap: float = 5e-4,
                  rounds: int = 100) -> list[tuple[Counter, float]]:
    """Patterns and how often to use each, as real numbers, so that every piece
    finds a place; within ``gap`` of the fewest sequences."""
    columns, used, inverse = _first_patterns(lengths, demand, size)
    prices = inverse.sum(0)
    least = float(lengths @ demand) / size
    for _ in range(rounds):
        best, taken = _knapsack(lengths, prices, size)
        total = float(used.sum())
        least = max(least, total / max(best[size], 1.0))
        if total <= least * (1 + gap) or best[size] <= 1 + 1e-9:
            break
        worth = prices + best[size - lengths]
        for i in np.argsort(-worth)[:64]:
            if worth[i] <= 1 + 1e-9:
                break
            column = _unpack(int(i), lengths, taken, size)
            rows, counts = np.array(list(column)), np.array(list(column.values()), float)
            gain = prices[rows] @ counts - 1
            if gain <= 1e-9:
                continue
            along = inverse[:, rows] @ counts
            up = np.flatnonzero(along > 1e-9)
            r = int(up[(used[up] / along[up]).argmin()])
            step = used[r] / along[r]
            used -= step * along
            used[r] = step
            pivot = inverse[r] / along[r]
            prices = prices - gain * pivot
            touched = np.flatnonzero(along)
            inverse[touched] -= np.outer(along[touched], pivot)
            inverse[r] = pivot
            columns[r] = column
    return [(c, float(x)) for c, x in zip(columns, used) if x > 1e-9]


def _fullest(left: np.ndarray, size: int) -> Pattern:
    """The longest piece left, with those that fill its sequence best."""
    longest = int(np.flatnonzero(left)[-1])
    reach, steps = 1 << longest, []
    full, within = 1 << size, (1 << size + 1) - 1
    for length in range(longest, 0, -1):
        for _ in range(min(int(left[length]) - (length == longest), size // length)):
            steps.append((length, reach))
            reach |= reach << length & within
            if reach & full:
                break
        if reach & full:
            break
    at, found = reach.bit_length() - 1, Counter([longest])
    for length, before in reversed(steps):
        if not before >> at & 1:
            found[length] += 1
            at -= length
    return tuple(sorted(found.items(), reverse=True))


def plan_sequences(demand: dict[int, int], size: int) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, so that exactly ``demand``
    (pieces by length, 1 to ``size``) is placed.

    The relaxed solution is rounded down; then each pattern is used once more
    while its pieces last, those with the largest remainder first; and the few
    pieces that are left fill further sequences one by one.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in demand.items():
        left[length] = n
    lengths = np.flatnonzero(left)
    plan: Counter = Counter()
    if not len(lengths):
        return []
    relaxed = solve_relaxed(lengths, left[lengths].astype(float), size)
    for extra in (False, True):
        for column, x in sorted(relaxed, key=lambda c: (-(c[1] % 1), sorted(c[0].items()))):
            rows, counts = lengths[list(column)], np.array(list(column.values()))
            times = min(1 if extra else int(x + 1e-6), int((left[rows] // counts).min()))
            if times > 0:
                left[rows] -= times * counts
                plan[tuple(sorted(zip(rows.tolist(), counts.tolist()), reverse=True))] += times
    while left.any():
        pattern = _fullest(left, size)
        times = min(int(left[length]) // n for length, n in pattern)
        for length, n in pattern:
            left[length] -= times * n
        plan[pattern] += times
    return sorted(plan.items(), reverse=True)

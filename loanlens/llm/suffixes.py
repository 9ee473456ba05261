"""Repeated windows of a text block, found by sorting its suffixes.

Suffixes are sorted only as deep as a window is long. The text's
difference-cover sample, a fifth of its positions, is ranked first. Any two
positions reach sample positions after the same number of steps, fewer than
the cover's period, so suffixes that agree for that long are compared by two
precomputed ranks instead of by their text. Suffixes are sorted one bucket at a
time, which bounds the memory beside the ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 31
# A perfect difference set: each of 1 to 30 is the difference of two members, modulo 31.
COVER = np.array([0, 1, 3, 8, 12, 18])
SHALLOW = 32  # bytes by which every position is ranked
SHORTEST_WINDOW = 2 * SHALLOW + PERIOD
BUCKET_SUFFIXES = 1 << 18


def _steps() -> np.ndarray:
    """Steps after which two positions, given by their remainders, both lie in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    both = [[inside[a : a + PERIOD] & inside[b : b + PERIOD] for b in range(PERIOD)] for a in range(PERIOD)]
    return np.argmax(both, axis=2)


STEPS = _steps()


def _ranks(first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Dense ranks of numbers, or of pairs of ranks."""
    return np.unique(first if second is None else first << 32 | second, return_inverse=True)[1]


def _ahead(ranks: np.ndarray, by: int) -> np.ndarray:
    return np.r_[ranks[by:], np.zeros(min(by, len(ranks)), np.int64)]


def shallow_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of each position by its next 32 bytes, as if zeros followed the text."""
    padded = np.r_[text, np.zeros(SHALLOW, np.uint8)]
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").ravel()
    ranks = _ranks(eight.astype(np.uint64))
    ranks = _ranks(ranks, _ahead(ranks, 8))
    return _ranks(ranks, _ahead(ranks, 16))[: len(text)]


def sample_ranks(shallow: np.ndarray, links: int) -> np.ndarray:
    """Rank of each cover position by its next ``PERIOD * (links - 1) + SHALLOW`` bytes.

    A period on from a sample position lies another one, so ranks are strung
    together in doubling steps within the sample. Position ``q`` is found at
    ``slot(q)``.
    """
    periods = -(-len(shallow) // PERIOD) or 1
    padded = np.r_[shallow, np.zeros(periods * PERIOD - len(shallow), np.int64)]
    ranks, strung = padded.reshape(periods, PERIOD)[:, COVER].ravel(), 1
    while strung < links:
        further = min(strung, links - strung)
        ranks = _ranks(ranks, _ahead(ranks, further * len(COVER)))
        strung += further
    return ranks


_PLACE = np.searchsorted(COVER, np.arange(PERIOD))


def slot(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _PLACE[positions % PERIOD]


def _buckets(order: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
    """``order``, sorted by ``keys``, in parts that never split equal keys."""
    ends = np.flatnonzero(np.diff(keys[order])) + 1
    begin = 0
    while begin < len(order):
        later = np.searchsorted(ends, begin + BUCKET_SUFFIXES)
        end = ends[later] if later < len(ends) else len(order)
        yield order[begin:end]
        begin = end


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, whether the ``length`` bytes from there equal those from another start.

    All windows must lie within ``text``, an array of bytes.
    """
    if length < SHORTEST_WINDOW:
        raise ValueError(f"windows must have at least {SHORTEST_WINDOW} bytes")
    found = np.zeros(len(starts), bool)
    shallow = shallow_ranks(text)
    deep = sample_ranks(shallow, (length - PERIOD - SHALLOW) // PERIOD + 1)

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 for suffixes that agree in their first 32 bytes."""
        steps = STEPS[a % PERIOD, b % PERIOD]
        order = np.sign(deep[slot(a + steps)] - deep[slot(b + steps)])
        for back in (2 * SHALLOW, SHALLOW):  # what the sample ranks don't reach
            order = np.where(order == 0, np.sign(shallow[a + length - back] - shallow[b + length - back]), order)
        return order

    keys = shallow[starts]
    for part in _buckets(np.argsort(keys, kind="stable"), keys):
        group = keys[part]
        # Quicksort of all groups of ties at once: each is parted around a member of its own.
        while len(part):
            order = np.argsort(group, kind="stable")
            part, group = part[order], group[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            size = np.diff(np.r_[first, len(part)])
            number = np.repeat(np.arange(len(first)), size)
            side = compare(starts[part], starts[part[first + size // 2]][number])
            equal = side == 0
            found[part[equal]] = np.bincount(number[equal], minlength=len(first))[number[equal]] > 1
            part, group = part[~equal], (2 * number + (side > 0))[~equal]
    return found

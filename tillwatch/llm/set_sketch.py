"""SetSketch (Ertl, VLDB 2021): a set sketch that is mergeable like HyperLogLog and estimates similarity like MinHash.

Each element draws an exponentially distributed value for each register. A register stores the minimum, quantized
to its base-`BASE` logarithm so that it fits in two bytes.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import GOLDEN_GAMMA, mix64, owners

BASE, RATE, TOP = 1.001, 20.0, 65535
# Reject a similarity that is e**16 times less likely than the best estimate (5.6 standard deviations).
_REJECTION_THRESHOLD = 16.0
_SIMILARITY_GRID = np.linspace(0, 1, 41)


def sketches(
    elements: np.ndarray, bounds: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute a row of registers for each set of 64-bit hashes. An empty set yields all zeros.

    Each element generates ascending values as cumulative sums of exponential spacings, each for a random
    register. It stops once they exceed all minima of its set, so most elements of a large set draw only one.
    """
    minima = np.full((len(bounds) - 1, num_registers), np.inf)
    set_ids = owners(bounds)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        steps = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        random_bits = mix64(elements + (steps * GOLDEN_GAMMA)[:, None])
        spacings = -np.log(
            ((random_bits >> np.uint64(16)).view(np.int64) + 0.5) * 2.0**-48
        )
        values = last_values + np.cumsum(spacings, axis=0)
        register_ids = (random_bits.view(np.int64) & 0xFFFF) * num_registers >> 16
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            values.ravel(),
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_values = values[-1][active]
        num_draws = num_draws + len(steps)
    return (
        np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
        .clip(0, TOP)
        .astype("<u2")
    )


def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair of sketches, given their set sizes."""
    grid = (np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes))[
        :, None
    ] * _SIMILARITY_GRID
    likelihoods = _log_likelihood(left, right, left_sizes, right_sizes, grid)
    return grid[np.arange(len(grid)), likelihoods.argmax(axis=1)]


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of pairs for which a likelihood-ratio test cannot reject a similarity of at least `threshold`."""
    upper_bound = np.minimum(left_sizes, right_sizes) / np.maximum(
        left_sizes, right_sizes
    )
    estimate = estimate_jaccard(left, right, left_sizes, right_sizes)
    hypotheses = np.column_stack([estimate, np.clip(threshold, estimate, upper_bound)])
    estimate_loglik, threshold_loglik = _log_likelihood(
        left, right, left_sizes, right_sizes, hypotheses
    ).T
    return (upper_bound >= threshold - 1e-9) & (
        estimate_loglik - threshold_loglik <= _REJECTION_THRESHOLD
    )


def _log_likelihood(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    similarities: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood of each similarity, given the counts of greater, smaller and equal registers."""
    num_greater, num_less = (
        np.count_nonzero(mask, axis=1, keepdims=True)
        for mask in (left > right, left < right)
    )
    left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
    only_left = left_fraction - (1 - left_fraction) * similarities
    only_right = 1 - left_fraction - left_fraction * similarities
    p_greater, p_less = (
        -np.log1p(-fraction * (BASE - 1) / BASE) / np.log(BASE)
        for fraction in (only_left, only_right)
    )
    outcomes = (
        (num_greater, p_greater),
        (num_less, p_less),
        (left.shape[1] - num_greater - num_less, 1 - p_greater - p_less),
    )
    return sum(
        count * np.log(np.maximum(probability, 1e-12))
        for count, probability in outcomes
    )

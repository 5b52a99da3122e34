"""SetSketch (Ertl, "Filling the gap between MinHash and HyperLogLog", 2021).

Every element draws an exponential value per register. Each register stores the minimum, quantized
to a power of ``BASE``, as a 16-bit exponent. Sketches therefore merge by element-wise maximum, and
two sets have equal registers with a probability close to their Jaccard similarity.
"""

import numpy as np

from roomtide.llm.blocks import mix64

REGISTERS = 160
BASE = 1.001
RATE = 20.0

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_GRID = np.linspace(0, 1, 65)


def sketch_sets(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the sets' concatenated 64-bit element hashes.

    Each element generates increasing values with exponential spacing, each for a random register.
    An element is dropped once it cannot lower any of its set's minima, which happens almost
    immediately in a large set.
    """
    minima = np.full((len(sizes), REGISTERS), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_values = np.zeros(len(hashes))
    n_draws = 0
    while len(hashes):
        draw_indices = np.arange(
            n_draws, n_draws + min(1 + n_draws // 3, 64), dtype=np.uint64
        )
        draws = mix64(draw_indices[:, None] * _STRIDE + hashes)
        uniform = ((draws >> np.uint64(12)).view(np.int64) + 0.5) / 2**52
        values = last_values - np.cumsum(np.log(uniform), axis=0) / (RATE * REGISTERS)
        register = (draws.view(np.int64) & 0xFFFFFF) * REGISTERS >> 24
        np.minimum.at(
            minima.ravel(), (set_ids * REGISTERS + register).ravel(), values.ravel()
        )
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_values = values[-1, active]
        n_draws += len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 0xFFFF).astype("<u2")


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of one set to each of the others, given their exact sizes.

    Maximizes the likelihood of the observed counts of greater, smaller and equal registers.
    """
    share = (size / (size + other_sizes))[:, None]
    similarity = _GRID * np.minimum(share / (1 - share), (1 - share) / share)

    def exceedance_probability(fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (fraction - (1 - fraction) * similarity) * (1 / BASE - 1)
        ) / np.log(BASE)

    p_greater = exceedance_probability(share)
    p_smaller = exceedance_probability(1 - share)
    p_equal = 1 - p_greater - p_smaller
    outcomes = (
        (sketch > others, p_greater),
        (sketch < others, p_smaller),
        (sketch == others, p_equal),
    )
    log_likelihood = sum(
        observed.sum(axis=1, keepdims=True) * np.log(np.maximum(probability, 1e-12))
        for observed, probability in outcomes
    )
    return similarity[np.arange(len(others)), log_likelihood.argmax(axis=1)]

"""Pairwise moments of series over their common points, mergeable across time ranges.

The first axis of a moments array holds the count, the sum of cross products, and each side's mean, sum of squares,
minimum and maximum. Squares and products are centred, and are merged using Chan, Golub and LeVeque (1979).
"""

import numpy as np

# A series whose range is within this tolerance is treated as constant, so its correlation is undefined.
CONSTANT_RANGE_TOLERANCE = 1e-6

# A centred sum of squares below this fraction of the raw one has lost precision to cancellation.
_CONDITIONING_THRESHOLD = 1e-3
_COUNT, _PRODUCTS = 0, 1
_MEANS, _SQUARES, _LOWS, _HIGHS = (slice(start, start + 2) for start in (2, 4, 6, 8))


def pair_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the moments of each row of ``left`` with each row of ``right``. NaN marks a missing point.

    The minimum and maximum are only used to detect constant series, so they are left at -inf and inf for pairs
    whose variance already rules that out.
    """
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    mean_x, mean_y = (
        np.nanmean(values, axis=1, keepdims=True) for values in (left, right)
    )
    x = np.nan_to_num(left - mean_x)
    y = np.nan_to_num(right - mean_y)
    count = has_x @ has_y.T
    sums = np.array([x @ has_y.T, has_x @ y.T])
    raw_squares = np.array([x**2 @ has_y.T, has_x @ (y**2).T])
    offsets = sums / np.maximum(count, 1)

    moments = np.empty((10, *count.shape))
    moments[_COUNT], moments[_PRODUCTS] = count, x @ y.T - sums[0] * offsets[1]
    moments[_MEANS], moments[_SQUARES] = (
        mean_x + offsets[0],
        mean_y.T + offsets[1],
    ), raw_squares - sums * offsets
    moments[_LOWS], moments[_HIGHS] = -np.inf, np.inf
    moments[:, count == 0] = 0
    is_stable = (
        moments[_SQUARES]
        > _CONDITIONING_THRESHOLD * raw_squares + count * CONSTANT_RANGE_TOLERANCE**2
    ).all(axis=0)
    needs_recompute = (count > 0) & ~is_stable
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        moments[:, row, needs_recompute[row]] = _compute_stable_moments(
            left[row], right[needs_recompute[row]]
        )
    return moments


def merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint time ranges."""
    merged = one + other
    other_fraction = other[_COUNT] / np.maximum(merged[_COUNT], 1)
    deltas = other[_MEANS] - one[_MEANS]
    weight = one[_COUNT] * other_fraction
    merged[_MEANS] = one[_MEANS] + deltas * other_fraction
    merged[_SQUARES] += deltas**2 * weight
    merged[_PRODUCTS] += deltas[0] * deltas[1] * weight
    for extrema, combine in ((_LOWS, np.minimum), (_HIGHS, np.maximum)):
        merged[extrema] = np.where(
            weight > 0, combine(one[extrema], other[extrema]), merged[extrema]
        )
    return merged


def compute_correlations(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's common point count and Pearson correlation, which is NaN if either side is constant."""
    both_vary = (moments[_HIGHS] - moments[_LOWS] > CONSTANT_RANGE_TOLERANCE).all(
        axis=0
    )
    denominator = np.where(both_vary, np.sqrt(moments[_SQUARES].prod(axis=0)), np.nan)
    return moments[_COUNT], (moments[_PRODUCTS] / denominator).clip(-1, 1)


def _compute_stable_moments(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Compute the moments of ``series`` with each peer, centring each pair on the means of its common points."""
    is_present = np.isfinite(series)
    peers = peers[:, is_present]
    pairs = np.array([np.where(np.isfinite(peers), series[is_present], np.nan), peers])
    means = np.nanmean(pairs, axis=2)
    centred = np.nan_to_num(pairs - means[:, :, None])
    totals = np.isfinite(peers).sum(axis=1), centred.prod(axis=0).sum(axis=1)
    return np.vstack(
        [
            *totals,
            means,
            (centred**2).sum(axis=2),
            np.nanmin(pairs, axis=2),
            np.nanmax(pairs, axis=2),
        ]
    )

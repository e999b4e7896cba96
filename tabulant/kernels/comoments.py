"""Means and co-moments for all column pairs, computed over the rows where both are finite."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = (
    "x int, y int, gaps_as_zero boolean, scale_x int, scale_y int, rows double,"
    " mean_x double, mean_y double, squares_x double, squares_y double, products double"
)

# A centered sum of squares below this fraction of the raw sum may be cancellation error.
_CANCELLATION_THRESHOLD = 1e-7
# Each column is scaled so that its largest magnitude has this binary exponent. Scaling by a power
# of two is exact, and this exponent avoids overflow in sums of squares and underflow in small values.
_MAX_EXPONENT = 400


class CoMoments(NamedTuple):
    """Square matrices; ``[i, j]`` describes column ``i`` over rows where ``j`` is also finite."""

    rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def accumulate(
    gap_rules: Sequence[bool], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's pairwise co-moments for each missing-value policy in ``gap_rules``."""
    totals: dict[bool, CoMoments] = {}
    max_abs, scales = np.finfo(float).smallest_subnormal, None
    for batch in batches:
        values = np.vstack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        max_abs = np.maximum(
            max_abs, np.abs(values).max(1, initial=0, where=np.isfinite(values))
        )
        prev_scales, scales = scales, np.frexp(max_abs)[1] - _MAX_EXPONENT
        totals = {
            rule: _rescale_moments(total, prev_scales - scales)
            for rule, total in totals.items()
        }
        values = np.ldexp(values, -scales[:, None])
        for fill_zero in gap_rules:
            moments = _compute_block_moments(
                np.where(np.isfinite(values), values, 0.0) if fill_zero else values
            )
            totals[fill_zero] = (
                _merge_moments(totals[fill_zero], moments)
                if fill_zero in totals
                else moments
            )
    for fill_zero, total in totals.items():
        x, y = np.nonzero(np.triu(total.rows, 1))
        yield pa.record_batch(
            {
                "x": x.astype(np.int32),
                "y": y.astype(np.int32),
                "gaps_as_zero": np.full(len(x), fill_zero),
                "scale_x": scales[x],
                "scale_y": scales[y],
                "rows": total.rows[x, y],
                "mean_x": total.means[x, y],
                "mean_y": total.means[y, x],
                "squares_x": total.squares[x, y],
                "squares_y": total.squares[y, x],
                "products": total.products[x, y],
            }
        )


def _compute_block_moments(values: np.ndarray) -> CoMoments:
    """Compute co-moments in four matrix products, shifting each column by its first finite value."""
    is_finite = np.isfinite(values)
    first = values[np.arange(len(values)), is_finite.argmax(axis=1)]
    origin = np.where(np.isfinite(first), first, 0.0)[:, None]
    shifted = np.where(is_finite, values - origin, 0.0)
    weights = is_finite.astype(np.float64)
    counts = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = shifted**2 @ weights.T
    offsets = sums / np.maximum(counts, 1.0)
    moments = CoMoments(
        counts,
        origin + offsets,
        raw_squares - sums * offsets,
        shifted @ shifted.T - sums * offsets.T,
    )
    # Recompute pairs whose values are far from the shift, so constants have exactly zero variance.
    for i, j in np.argwhere(moments.squares < _CANCELLATION_THRESHOLD * raw_squares):
        pair = values[[i, j]][:, is_finite[i] & is_finite[j]]
        shifted_pair = pair - pair[:, :1]
        centered = shifted_pair - shifted_pair.mean(axis=1, keepdims=True)
        moments.means[i, j] = pair[0, 0] + shifted_pair[0].mean()
        moments.squares[i, j] = centered[0] @ centered[0]
        moments.products[i, j] = moments.products[j, i] = centered[0] @ centered[1]
    return moments


def _rescale_moments(moments: CoMoments, shifts: np.ndarray) -> CoMoments:
    exponents = shifts[:, None]
    return CoMoments(
        moments.rows,
        np.ldexp(moments.means, exponents),
        np.ldexp(moments.squares, 2 * exponents),
        np.ldexp(moments.products, exponents + exponents.T),
    )


def _merge_moments(a: CoMoments, b: CoMoments) -> CoMoments:
    """Merge with the Chan-Golub-LeVeque pairwise update, which avoids catastrophic cancellation."""
    counts = a.rows + b.rows
    weight = b.rows / np.maximum(counts, 1.0)
    delta = b.means - a.means
    return CoMoments(
        counts,
        np.where(a.rows > 0, a.means + delta * weight, b.means),
        a.squares + b.squares + a.rows * weight * delta * delta,
        a.products + b.products + a.rows * weight * delta * delta.T,
    )

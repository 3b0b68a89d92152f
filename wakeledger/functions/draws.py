"""Quasi-Monte Carlo estimation for quantities that depend on a few uncertain parameters."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

_PRIMES = (2, 3, 5, 7, 11, 13, 17, 19)

# Number of values computed per chunk, chosen to fit in the CPU cache.
_MAX_CHUNK_VALUES = 1 << 15


def sample_hammersley(
    ranges: Mapping[str, tuple[float, float]], n_draws: int
) -> dict[str, np.ndarray]:
    """Sample independent uniform parameters using a Hammersley point set.

    The points are deterministic and cover the space far more evenly than random samples. The first
    parameter increases linearly; each of the others uses the radical inverse of the draw index in
    a prime base.
    """
    indices = np.arange(n_draws)
    unit_samples = [(indices + 0.5) / n_draws]
    for base in _PRIMES[: len(ranges) - 1]:
        powers = float(base) ** np.arange(n_draws.bit_length())
        radical_inverse = (indices[:, None] // powers % base / powers).sum(axis=1)
        unit_samples.append((radical_inverse.argsort().argsort() + 0.5) / n_draws)
    dimensions = zip(ranges.items(), unit_samples, strict=True)
    return {
        name: low + (high - low) * samples
        for (name, (low, high)), samples in dimensions
    }


def mean_and_quantiles(
    terms: Sequence[tuple[Column, np.ndarray]], probabilities: Sequence[float]
) -> Column:
    """Return an array of the mean followed by the quantiles of a sum of terms over all draws.

    Each term is a per-row coefficient times a per-draw factor. Rows are not exploded by draw, and
    terms are summed in a fixed order, so each row's result is independent of the other rows.
    """
    factors = np.stack([factor for _, factor in terms])
    n_draws = factors.shape[1]
    ranks = np.minimum((np.array(probabilities) * n_draws).astype(int), n_draws - 1)
    chunk_size = max(_MAX_CHUNK_VALUES // n_draws, 1)

    def summarize(batch: pa.Array) -> pa.Array:
        coefficients = (
            batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(factors), 1)
        )
        stats = np.empty((len(batch), 1 + len(ranks)))
        for start in range(0, len(batch), chunk_size):
            chunk = coefficients[start : start + chunk_size]
            values = np.sort(
                sum(chunk[:, i] * factor for i, factor in enumerate(factors))
            )
            stats[start : start + chunk_size] = np.column_stack(
                [values.mean(axis=1), values[:, ranks]]
            )
        return pa.ListArray.from_arrays(
            np.arange(0, stats.size + 1, stats.shape[1]), stats.ravel()
        )

    return arrow_udf(summarize, "array<double>")(
        array(*(coefficient for coefficient, _ in terms))
    )

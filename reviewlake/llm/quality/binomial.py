"""Exact binomial tests of an error rate."""

import math
from bisect import bisect_right

import numpy as np

# Terms this many standard deviations below the last one underflow in double precision.
_TAIL_STD_DEVS = 40


def max_allowed_errors(trials: int, rate: float, significance: float) -> int:
    """Return the maximum errors in `trials` that still certify an error rate below `rate`, or -1 if even zero fails.

    This is the largest count whose one-sided Clopper-Pearson bound at this `significance` is at most `rate`.
    """
    if not (0 < rate < 1 and 0 < significance < 0.5):
        raise ValueError(
            "The rate must lie between 0 and 1, and the significance between 0 and 0.5."
        )
    candidate_counts = range(math.ceil(trials * rate) + 1)
    return (
        bisect_right(
            candidate_counts,
            significance,
            key=lambda errors: _binomial_cdf(errors, trials, rate),
        )
        - 1
    )


def _binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return the probability of at most `errors` errors, summing from the last term downwards."""
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(errors + 1)
        - math.lgamma(trials - errors + 1)
    )
    log_pmf = (
        log_coefficient
        + errors * math.log(rate)
        + (trials - errors) * math.log1p(-rate)
    )
    counts = np.arange(
        errors, max(errors - _TAIL_STD_DEVS * (math.isqrt(trials) + 1), 0), -1
    )
    tail_log_pmfs = log_pmf + np.cumsum(
        np.log(counts * (1 - rate) / ((trials - counts + 1) * rate))
    )
    return math.exp(log_pmf) + float(np.exp(tail_log_pmfs).sum())

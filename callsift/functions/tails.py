"""Tail probabilities for the drift tests. These use series expansions and are meant for one row per feature and day."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DEGREES = 10

_GAMMA_TERMS = 200
_CHI_SQUARE_CUTOFF = 100.0
_KOLMOGOROV_TERMS = 30
_KOLMOGOROV_LOWER_CUTOFF = 0.2


def _clip_probability(value: Column) -> Column:
    return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for up to ``MAX_DEGREES`` degrees of freedom, using the incomplete gamma series."""
    shape, half_stat = dof / 2, statistic / 2
    gammas = F.lit([math.gamma(n / 2 + 1) for n in range(MAX_DEGREES + 1)])
    series = F.aggregate(
        F.sequence(F.lit(_GAMMA_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * half_stat / (shape + k),
    )
    cdf = F.pow(half_stat, shape) * F.exp(-half_stat) * series / F.get(gammas, dof)
    return F.when(statistic > _CHI_SQUARE_CUTOFF, 0.0).otherwise(
        _clip_probability(1 - cdf)
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal Z, whose square is chi-square with one degree of freedom."""
    return chi_square_tail(z * z, F.lit(1))


def kolmogorov_tail(x: Column) -> Column:
    """Return P(K >= x) for the limiting distribution of the scaled Kolmogorov-Smirnov statistic."""
    alternating_sum = F.aggregate(
        F.sequence(F.lit(_KOLMOGOROV_TERMS), F.lit(1)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2 * F.pow(k * x, 2)) - acc,
    )
    return F.when(x < _KOLMOGOROV_LOWER_CUTOFF, 1.0).otherwise(
        _clip_probability(2 * alternating_sum)
    )

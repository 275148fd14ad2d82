"""Tail probabilities for the experiment tests.

Both are applied to aggregated rows (one per experiment variant or step),
never to raw events, through Arrow-batched pandas UDFs.  The normal tail
uses ``math.erfc``; the chi-square tail is a finite sum.

The module is pickled by value with its UDFs, so Python workers do not need
this package installed to evaluate them.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_two_sided_p(z: float) -> float:
    """``2 * (1 - Phi(|z|))`` for a standard normal ``Phi``."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi_square_upper_tail(statistic: float, dof: int) -> float:
    """``P(X >= statistic)`` for ``X`` chi-square with ``dof`` degrees of freedom.

    For whole degrees of freedom this is a finite sum of Poisson-like terms,
    plus a normal tail when they are odd.  Zero degrees of freedom (a single
    observed group) gives 1.0.
    """
    if dof <= 0 or statistic <= 0.0:
        return 1.0
    half, odd = statistic / 2.0, dof % 2
    powers = [i + odd / 2.0 for i in range(dof // 2)]
    tail = math.fsum(math.exp(p * math.log(half) - half - math.lgamma(p + 1.0)) for p in powers)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(T.DoubleType())
def _normal_p_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if pd.isna(v) else normal_two_sided_p(float(v)))


@F.pandas_udf(T.DoubleType())
def _chi_square_p_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([
        None if pd.isna(s) or pd.isna(k) else chi_square_upper_tail(float(s), int(k))
        for s, k in zip(stat, dof)])


def normal_p_value(z: Column) -> Column:
    """Two-sided normal p-value of a z column; NULL stays NULL."""
    return _normal_p_udf(z)


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Upper chi-square tail of ``statistic`` with ``dof`` degrees of freedom."""
    return _chi_square_p_udf(statistic, dof)


def even_split_p(a: int, b: int) -> float:
    """Inverse evidence, at most 1, that ``a`` and ``b`` successes do not come at equal rates.

    The evidence is the likelihood ratio of a share drawn evenly from 0 to 1
    against one half.  Without an effect it exceeds ``1 / p`` at any time with
    probability ``p`` at most, so it may be read as often as wanted.
    """
    log_evidence = (a + b) * math.log(2.0) + math.lgamma(a + 1) + math.lgamma(b + 1) - math.lgamma(a + b + 2)
    return math.exp(-max(log_evidence, 0.0))


@F.pandas_udf(T.DoubleType())
def _even_split_p_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([even_split_p(int(x), int(y)) for x, y in zip(a, b)], dtype=float)


def running_test_p_value(successes: Column, control_successes: Column) -> Column:
    """``even_split_p`` of two count columns."""
    return _even_split_p_udf(successes, control_successes)

"""Reproducible pseudo-random numbers keyed by row content.

``u(salt, id)`` is the first 8 hex digits of MD5(salt + ':' + id) read as an
unsigned integer over 2^32.  It depends only on the key, never on partitioning,
file order or retries, and other engines can compute the same value, so splits,
samples and bootstrap weights are reproducible everywhere.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(salt, key) -> Column:
    """u(salt, key) in [0, 1); ``salt`` is a Python string or a string column."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(salt_col, F.lit(":"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def _poisson1_cdf(limit: float = 1.0) -> list[float]:
    """F(k) = e^-1 * sum_{j<=k} 1/j! for k = 0, 1, ... until it reaches 1.0."""
    values, term, total, k = [], math.exp(-1.0), 0.0, 0
    while True:
        total += term
        values.append(total)
        k += 1
        term /= k
        if total >= limit or k > 40:
            return values


POISSON1_CDF = _poisson1_cdf()


def poisson1_count(u) -> Column:
    """Number of k >= 0 with F(k) <= u: a Poisson(1) draw by inversion of u.

    A chain of comparisons that stops at the first F(k) above u; most draws
    end after one or two.
    """
    x = _col(u)
    expr = None
    for k, v in enumerate(POISSON1_CDF):
        cond = x < F.lit(v)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(POISSON1_CDF))).cast("int")


def poisson1_of_digest(digest: Column) -> Column:
    """``poisson1_count`` of the number that the first 8 hex digits of ``digest`` stand for.

    Lower-case hex text sorts like the number, so each F(k) is compared as text and
    the digest needs no conversion.
    """
    bounds = [math.ceil(v * _TWO_POW_32) for v in POISSON1_CDF]
    reached = [b for b in bounds if b < _TWO_POW_32]  # no 8 digits reach the others
    expr = F.when(digest < F.lit(f"{reached[0]:08x}"), F.lit(0))
    for k, bound in enumerate(reached[1:], start=1):
        expr = expr.when(digest < F.lit(f"{bound:08x}"), F.lit(k))
    return expr.otherwise(F.lit(len(reached))).cast("int")

"""Two-sided p-value of Student's t distribution as a Spark column.

With x = df / (df + t^2) the p-value is the regularised incomplete beta function
I_x(df / 2, 1 / 2), which a continued fraction gives for every df.  It converges
fast below x = (a + 1) / (a + b + 2); above, 1 - I_{1-x}(b, a) is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = 20
# Gamma(z + 1/2) / (Gamma(z) sqrt(z)) in falling powers of z, for large z.
_GAMMA_RATIO = [1, -1 / 8, 1 / 128, 5 / 1024, -21 / 32768, -399 / 262144, 869 / 4194304]
_SQRT_PI = 1.7724538509055159


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _gamma_ratio(a: Column) -> Column:
    """Gamma(a + 1/2) / Gamma(a), from the series at ``a + _SHIFT``."""
    z = a + _SHIFT
    series = F.lit(0.0)
    for factor in reversed(_GAMMA_RATIO):
        series = series / z + factor
    ratio = F.sqrt(z) * series
    for i in range(_SHIFT):
        ratio = ratio * (a + i) / (a + i + 0.5)
    return ratio


def _fraction(a: Column, b: Column, x: Column, steps: Column) -> Column:
    """The continued fraction of the incomplete beta function, by Lentz's method."""
    first = 1 / (1 - (a + b) * x / (a + 1))
    start = F.struct(
        a.alias("a"), b.alias("b"), x.alias("x"), F.lit(1.0).alias("c"), first.alias("d"), first.alias("h")
    )

    def advance(s: Column, factor: Column) -> Column:
        c, d = 1 + factor / s["c"], 1 / (1 + factor * s["d"])
        return F.struct(s["a"].alias("a"), s["b"].alias("b"), s["x"].alias("x"), c.alias("c"), d.alias("d"), (s["h"] * c * d).alias("h"))

    def step(s: Column, i: Column) -> Column:
        m = F.floor(i / 2).cast("double")
        even = m * (s["b"] - m) * s["x"] / ((s["a"] + 2 * m - 1) * (s["a"] + 2 * m))
        odd = -(s["a"] + m) * (s["a"] + s["b"] + m) * s["x"] / ((s["a"] + 2 * m) * (s["a"] + 2 * m + 1))
        return advance(s, F.when(i % 2 == 0, even).otherwise(odd))

    return F.aggregate(F.sequence(F.lit(2), steps), start, step, lambda s: s["h"])


def student_t_two_sided_p(t, df) -> Column:
    """2 * P(T >= |t|) for T ~ Student(df); null when t or df is null or df < 1."""
    t_abs = F.abs(_col(t).cast("double"))
    v = _col(df).cast("long").cast("double")
    valid = t_abs.isNotNull() & ~F.isnan(t_abs) & (v >= 1)
    a, b = v / 2, F.lit(0.5)
    square = t_abs * t_abs
    rest = F.when(square > 0, 1 / (1 + v / square)).otherwise(0.0)  # 1 - x
    x = v / (v + square)
    power = F.exp(-a * F.log1p(square / v)) * F.sqrt(rest) * _gamma_ratio(a) / _SQRT_PI
    direct = x < (a + 1) / (a + b + 2)
    # The steps needed grow with the root of the larger parameter.
    steps = (200 + 10 * F.sqrt(a)).cast("int")
    fraction = _fraction(
        F.when(direct, a).otherwise(b), F.when(direct, b).otherwise(a), F.when(direct, x).otherwise(rest), steps
    )
    p = F.when(direct, power * fraction / a).otherwise(1 - power * fraction / b)
    return F.when(valid, F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))

"""Statistical helpers as Column expressions.

Test statistics are aggregated in Spark; the p-values are closed forms or
short series over the one-row result, so no SciPy and no driver-side loop
is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    """Complementary error function (Chebyshev fit, relative error < 1.2e-7)."""
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    coeffs = (
        -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
        0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
    )
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(x >= 0, ans).otherwise(F.lit(2.0) - ans)


def chi_square_sf(stat: Column, dof: int) -> Column:
    """Upper tail P(X > stat) of a chi-square with integer ``dof``.

    Even dof: ``exp(-x/2) * sum_{j<k/2} (x/2)^j / j!``.  Odd dof:
    ``erfc(sqrt(x/2)) + sqrt(2x/pi) exp(-x/2) * sum_{j=1}^{(k-1)/2} x^(j-1) / (3*5*...*(2j-1))``.
    """
    x = F.greatest(stat, F.lit(0.0))
    half = x / 2.0
    if dof % 2 == 0:
        total = F.lit(0.0)
        for j in range(dof // 2):
            total = total + F.pow(half, F.lit(float(j))) / F.lit(float(math.factorial(j)))
        return F.exp(-half) * total
    series = F.lit(0.0)
    denom = 1.0
    for j in range(1, (dof - 1) // 2 + 1):
        denom *= 2 * j - 1 if j > 1 else 1
        series = series + F.pow(x, F.lit(float(j - 1))) / F.lit(denom)
    return erfc(F.sqrt(half)) + F.sqrt(F.lit(2.0) * x / F.lit(math.pi)) * F.exp(-half) * series


def kolmogorov_sf(lam: Column, terms: int = 100) -> Column:
    """Asymptotic Kolmogorov distribution tail ``2 sum (-1)^(j-1) exp(-2 j^2 lam^2)``,
    clipped to [0, 1]."""
    total = F.lit(0.0)
    for j in range(1, terms + 1):
        sign = 1.0 if j % 2 == 1 else -1.0
        total = total + F.lit(2.0 * sign) * F.exp(F.lit(-2.0 * j * j) * lam * lam)
    return F.when(lam < 1e-3, F.lit(1.0)).otherwise(F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0)))


def ks_p_value(d: Column, n: Column, m: Column) -> Column:
    """Two-sample KS p-value from the statistic and the two sample sizes."""
    en = F.sqrt(n * m / (n + m))
    return kolmogorov_sf((en + F.lit(0.12) + F.lit(0.11) / en) * d)


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF by a piecewise rational approximation
    (relative error about 1e-9), accurate enough to draw reference samples."""
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
    lo = 0.02425

    def horner(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out

    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = horner(c, q_low) / (horner(d, q_low) * q_low + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = horner(a, r) * q / (horner(b, r) * r + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -horner(c, q_high) / (horner(d, q_high) * q_high + F.lit(1.0))
    return F.when(p < lo, low).when(p > 1 - lo, high).otherwise(mid)


def hashed_uniform(*cols: Column) -> Column:
    """A repeatable uniform in (0, 1) from the hash of the given columns."""
    h = F.xxhash64(*cols)
    bits = F.pmod(h, F.lit(1 << 40)).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 40))

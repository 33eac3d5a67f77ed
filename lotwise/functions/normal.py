"""Normal-distribution functions as Spark column expressions.

Spark has no inverse normal CDF, so `inverse_normal` writes out Wichura's
algorithm AS 241 (PPND16, Applied Statistics 37, 1988), accurate to about
1e-16, with the published coefficients.  `normal_upper_tail` uses the
relation 1 - Phi(z) = erfc(z / sqrt 2) / 2 with W. J. Cody's rational
approximations of erfc (Math. Comp. 23, 1969) as tabulated in his SPECFUN
CALERF routine, accurate to double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _poly(coeffs: list[float], x: Column) -> Column:
    """Horner evaluation; `coeffs` from the highest power down to the constant."""
    out = F.lit(coeffs[0])
    for c in coeffs[1:]:
        out = out * x + F.lit(c)
    return out


# AS 241 coefficients, highest power first, for |q| <= 0.425.
_A = [2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
      13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608]
_B = [5226.495278852545925, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
      5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0]
# For r = sqrt(-log(min(p, 1 - p))) - 1.6 when r <= 5 before the shift.
_C = [7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
      1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
      4.6303378461565452959, 1.42343711074968357734]
_D = [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
      0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
      2.05319162663775882187, 1.0]
# For r - 5 otherwise.
_E = [2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
      0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
      5.4637849111641143699, 6.6579046435011037772]
_F = [2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
      7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
      0.59983220655588793769, 1.0]


def inverse_normal(p: Column) -> Column:
    """Standard normal quantile of p in (0, 1)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    near = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= F.lit(5.0), near).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= F.lit(0.425), central).otherwise(tail)


# Cody's erf/erfc coefficients (lowest power first, as published).
_ERF_A = [3.16112374387056560e00, 1.13864154151050156e02, 3.77485237685302021e02,
          3.20937758913846947e03, 1.85777706184603153e-1]
_ERF_B = [2.36012909523441209e01, 2.44024637934444173e02, 1.28261652607737228e03,
          2.84423683343917062e03]
_ERFC_C = [5.64188496988670089e-1, 8.88314979438837594e00, 6.61191906371416295e01,
           2.98635138197400131e02, 8.81952221241769090e02, 1.71204761263407058e03,
           2.05107837782607147e03, 1.23033935479799725e03, 2.15311535474403846e-8]
_ERFC_D = [1.57449261107098347e01, 1.17693950891312499e02, 5.37181101862009858e02,
           1.62138957456669019e03, 3.29079923573345963e03, 4.36261909014324716e03,
           3.43936767414372164e03, 1.23033935480374942e03]
_ERFC_P = [3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1,
           1.60837851487422766e-2, 6.58749161529837803e-4, 1.63153871373020978e-2]
_ERFC_Q = [2.56852019228982242e00, 1.87295284992346725e00, 5.27905102951428412e-1,
           6.05183413124413191e-2, 2.33520497626869185e-3]


def _erfc_nonneg(y: Column) -> Column:
    """erfc(y) for y >= 0 by Cody's three ranges."""
    # |x| <= 0.5: erfc = 1 - erf
    ysq = y * y
    xnum = F.lit(_ERF_A[4]) * ysq
    xden = ysq
    for i in range(3):
        xnum = (xnum + F.lit(_ERF_A[i])) * ysq
        xden = (xden + F.lit(_ERF_B[i])) * ysq
    small = F.lit(1.0) - y * (xnum + F.lit(_ERF_A[3])) / (xden + F.lit(_ERF_B[3]))
    # 0.5 < y <= 4
    xnum = F.lit(_ERFC_C[8]) * y
    xden = y
    for i in range(7):
        xnum = (xnum + F.lit(_ERFC_C[i])) * y
        xden = (xden + F.lit(_ERFC_D[i])) * y
    mid_ratio = (xnum + F.lit(_ERFC_C[7])) / (xden + F.lit(_ERFC_D[7]))
    # y > 4
    zsq = F.lit(1.0) / (y * y)
    xnum = F.lit(_ERFC_P[5]) * zsq
    xden = zsq
    for i in range(4):
        xnum = (xnum + F.lit(_ERFC_P[i])) * zsq
        xden = (xden + F.lit(_ERFC_Q[i])) * zsq
    big_ratio = (F.lit(1.0 / math.sqrt(math.pi)) - zsq * (xnum + F.lit(_ERFC_P[4])) / (xden + F.lit(_ERFC_Q[4]))) / y
    ysq16 = F.floor(y * 16) / 16
    dell = (y - ysq16) * (y + ysq16)
    scale = F.exp(-ysq16 * ysq16) * F.exp(-dell)
    return (
        F.when(y <= 0.5, small)
        .when(y <= 4.0, scale * mid_ratio)
        .when(y < 26.543, scale * big_ratio)
        .otherwise(F.lit(0.0))
    )


def normal_upper_tail(z: Column) -> Column:
    """1 - Phi(z), accurate in both tails."""
    y = z / F.lit(math.sqrt(2.0))
    pos = F.lit(0.5) * _erfc_nonneg(F.abs(y))
    return F.when(z >= 0, pos).otherwise(F.lit(1.0) - pos)

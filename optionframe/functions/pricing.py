"""Pricing formulas as Spark column expressions.

Model: under the risk-neutral measure the underlying at year fraction t is
S = spot * exp((rate - iv^2/2) * t + iv * sqrt(t) * z) with z standard
normal; a call pays max(0, S - strike), a put max(0, strike - S), and the
price is exp(-rate * t) times the expected payoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionframe.functions.parsing import is_finite


def inputs_valid(spot: Column, strike: Column, iv: Column, rate: Column, t: Column) -> Column:
    """The null rule: every input finite, iv not negative, spot and strike above 0."""
    return (is_finite(spot) & is_finite(strike) & is_finite(iv) & is_finite(rate) & is_finite(t)
            & (iv >= 0) & (spot > 0) & (strike > 0))


def side_sign(option_type: Column) -> Column:
    """+1 for a call, -1 for a put: payoff = max(0, sign * (S - strike))."""
    return F.when(option_type == "call", F.lit(1.0)).when(option_type == "put", F.lit(-1.0))


def forward_amplitude(spot: Column, iv: Column, rate: Column, t: Column) -> Column:
    """spot * exp((rate - iv^2/2) * t): the terminal price at z = 0."""
    return spot * F.exp((rate - iv * iv / 2.0) * t)


def discount(rate: Column, t: Column) -> Column:
    return F.exp(-rate * t)


def intrinsic_at_forward(spot, strike, rate, t, sign) -> Column:
    """Discounted payoff at the forward price: the exact price when iv is 0."""
    return discount(rate, t) * F.greatest(F.lit(0.0), sign * (spot * F.exp(rate * t) - strike))


# Coefficients of the double-precision normal distribution function of
# Hart (1968), in the form given by West (2005), "Better approximations to
# cumulative normal functions".  Numerator and denominator polynomials in |x|,
# highest power first; absolute error below 1e-14.
_HART_NUMERATOR = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_HART_DENOMINATOR = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)


def _horner(coefficients, x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function N(x), accurate to about 1e-14."""
    a = F.abs(x)
    gauss = F.exp(-a * a / 2.0)
    near = gauss * _horner(_HART_NUMERATOR, a) / _horner(_HART_DENOMINATOR, a)
    # Continued fraction for the far tail.
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = gauss / cf / F.lit(math.sqrt(2.0 * math.pi))
    tail = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def with_black_scholes(df: DataFrame, out: str, spot: str = "spot", strike: str = "strike",
                       iv: str = "iv", rate: str = "rate", t: str = "t",
                       sign: Column | None = None) -> DataFrame:
    """Add column ``out``: the closed-form European price, NULL under the null rule.

    d1 and d2 are staged as columns so each distribution-function evaluation
    reads a column instead of repeating the whole expression (which would
    overflow the generated code).  When iv or t is 0 the price is the discounted
    payoff at the forward price.
    """
    S, K, v, r, tt = F.col(spot), F.col(strike), F.col(iv), F.col(rate), F.col(t)
    if sign is None:
        sign = side_sign(F.col("option_type"))
    staged = (df.withColumn("_bs_sign", sign)
              .withColumn("_bs_volt", v * F.sqrt(tt))
              .withColumn("_bs_d1", F.try_divide(F.log(F.try_divide(S, K)) + (r + v * v / 2.0) * tt,
                                                 F.col("_bs_volt")))
              .withColumn("_bs_d2", F.col("_bs_d1") - F.col("_bs_volt"))
              .withColumn("_bs_n1", norm_cdf(F.col("_bs_d1")))
              .withColumn("_bs_n2", norm_cdf(F.col("_bs_d2")))
              .withColumn("_bs_m1", norm_cdf(-F.col("_bs_d1")))
              .withColumn("_bs_m2", norm_cdf(-F.col("_bs_d2"))))
    disc = discount(r, tt)
    sg = F.col("_bs_sign")
    call = S * F.col("_bs_n1") - K * disc * F.col("_bs_n2")
    put = K * disc * F.col("_bs_m2") - S * F.col("_bs_m1")
    price = F.greatest(F.lit(0.0), F.when(sg > 0, call).otherwise(put))
    valid = F.coalesce(inputs_valid(S, K, v, r, tt), F.lit(False)) & sg.isNotNull()
    value = (F.when(~valid, F.lit(None).cast("double"))
             .when((v == 0) | (tt == 0), intrinsic_at_forward(S, K, r, tt, sg))
             .otherwise(price))
    return staged.withColumn(out, value).drop(
        "_bs_sign", "_bs_volt", "_bs_d1", "_bs_d2", "_bs_n1", "_bs_n2", "_bs_m1", "_bs_m2")


# Range and number of halvings of the search for an implied volatility.
IMPLIED_LOW, IMPLIED_HIGH, IMPLIED_STEPS = 0.001, 5.0, 48


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def implied_volatility(price: Column, spot: Column, strike: Column, rate: Column, t: Column, sign: Column) -> Column:
    """The volatility at which the closed-form price equals ``price``, else NULL.

    The price never falls as volatility rises, so halving steps from
    ``IMPLIED_LOW`` close in on it within ``IMPLIED_HIGH``.
    """
    def price_at(vol: Column) -> Column:
        spread = vol * F.sqrt(t)
        d1 = (F.log(spot / strike) + (rate + vol * vol / 2.0) * t) / spread
        return sign * (spot * _bound(sign * d1, norm_cdf)
                       - strike * discount(rate, t) * _bound(sign * (d1 - spread), norm_cdf))

    width = IMPLIED_HIGH - IMPLIED_LOW
    steps = F.array(*[F.lit(width / 2.0 ** i) for i in range(1, IMPLIED_STEPS + 1)])
    found = F.aggregate(steps, F.lit(IMPLIED_LOW), lambda low, step: _bound(
        low + step, lambda vol: F.when(price_at(vol) <= price, vol).otherwise(low)))
    known = inputs_valid(spot, strike, F.lit(IMPLIED_LOW), rate, t) & (t > 0) & is_finite(price)
    return F.when(known, F.when((price_at(F.lit(IMPLIED_LOW)) <= price) & (price <= price_at(F.lit(IMPLIED_HIGH))), found))

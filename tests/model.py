"""Closed-form moments of the option payoff, for checking simulated prices.

Written with the standard library only, independently of the Spark code.
"""

from __future__ import annotations

import math
from statistics import NormalDist

_N = NormalDist().cdf


def valid(spot, strike, iv, rate, t) -> bool:
    vals = (spot, strike, iv, rate, t)
    if any(v is None or not math.isfinite(v) for v in vals):
        return False
    return iv >= 0 and spot > 0 and strike > 0


def payoff_moments(spot, strike, iv, rate, t, side):
    """Price and standard deviation of the discounted payoff (None when invalid)."""
    if not valid(spot, strike, iv, rate, t):
        return None, None
    disc = math.exp(-rate * t)
    sign = 1.0 if side == "call" else -1.0
    if iv == 0:
        return disc * max(0.0, sign * (spot * math.exp(rate * t) - strike)), 0.0
    s = iv * math.sqrt(t)
    amp = spot * math.exp((rate - iv * iv / 2) * t)
    zs = math.log(strike / amp) / s
    if sign > 0:
        m1 = amp * math.exp(s * s / 2) * _N(s - zs)
        m2 = amp * amp * math.exp(2 * s * s) * _N(2 * s - zs)
        p = _N(-zs)
    else:
        m1 = amp * math.exp(s * s / 2) * _N(zs - s)
        m2 = amp * amp * math.exp(2 * s * s) * _N(zs - 2 * s)
        p = _N(zs)
    mean = sign * (m1 - strike * p)
    second = m2 - 2 * strike * m1 + strike * strike * p
    var = max(0.0, second - mean * mean)
    return disc * mean, disc * math.sqrt(var)


def allowed_error(spot, strike, iv, rate, t, side, n) -> float:
    """4 sd / sqrt(n) + 1e-4: the tolerance of a simulated price."""
    _, sd = payoff_moments(spot, strike, iv, rate, t, side)
    if sd is None or not math.isfinite(sd):
        return math.inf
    return 4 * sd / math.sqrt(n) + 1e-4

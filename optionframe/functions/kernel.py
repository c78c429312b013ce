"""Vectorised Monte Carlo payoff sums, run inside Spark tasks.

Spark decides which grid rows and which block of draws meet in a task; this
module only turns one such pairing into two numbers per row: the sum of the
payoffs and the sum of their squares.  Draws come from a counter-based
generator, so draw ``j`` of a stream is a pure function of the stream key
and ``j`` and never depends on how the work is split.

Generator: splitmix64 (Steele, Lea and Flood, 2014) applied to
``key + (2j + 1) * golden`` and ``key + (2j + 2) * golden`` gives two
uniforms in (0, 1), and the Box-Muller (1958) transform gives one normal.
"""

from __future__ import annotations

import math
import sys
import types
from collections import OrderedDict

import numpy as np
import pyarrow as pa

# Draws per block.  A task holds one block of shared draws in memory
# (8 MiB for 2^20 doubles); larger draw counts are spread over blocks that
# Spark schedules as separate work items.
BLOCK = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_UNIT = 2.0 ** -53
# Coefficients of sin(2 pi x) in odd powers of x.
_SINE = [(-1) ** k * (2.0 * math.pi) ** (2 * k + 1) / math.factorial(2 * k + 1) for k in range(11)]

# Columns that the valuation plan adds for the kernel, which
# consumes them (``_block`` is passed through to order the block sums).
CONSUMED_COLUMNS = ["_amp", "_vol", "_strike", "_sign", "_ok", "_rkey", "_disc", "_spot", "_iv", "_rate", "_t", "_day", "_days"]


def _mix(x: np.ndarray) -> np.ndarray:
    shifted = x >> np.uint64(30)
    x = x ^ shifted
    x *= _M1
    x ^= np.right_shift(x, np.uint64(27), out=shifted)
    x *= _M2
    x ^= np.right_shift(x, np.uint64(31), out=shifted)
    return x


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) of the high 53 bits of ``x``."""
    u = (x >> np.uint64(11)).view(np.int64).astype(np.float64)
    u += 0.5
    u *= _UNIT
    return u


def _cosine(u: np.ndarray) -> np.ndarray:
    """cos(2 pi u) for u in (0, 1), by the sine's series within a quarter turn."""
    turn = np.abs(u - 0.5)
    turn -= 0.25
    square = turn * turn
    total = np.full_like(square, _SINE[-1])
    for c in _SINE[-2::-1]:
        total *= square
        total += c
    total *= turn
    return total


def stream_key(seed: int) -> np.uint64:
    """Key of the shared stream of draws for ``seed``."""
    with np.errstate(over="ignore"):
        return _mix(np.array([seed], dtype=np.int64).view(np.uint64) ^ _GOLDEN)[0]


def normals(key, start: int, count: int) -> np.ndarray:
    """Draws start..start+count-1 of the stream(s) ``key``.

    ``key`` is a scalar (one stream, result of shape (count,)) or an array of
    shape (R, 1) (R streams, result of shape (R, count)).
    """
    return normals_at(key, np.arange(start, start + count, dtype=np.uint64))


def normals_at(key, j: np.ndarray) -> np.ndarray:
    """Draws number ``j`` (0-based, any order) of the stream(s) ``key``."""
    j = np.asarray(j, dtype=np.uint64)
    with np.errstate(over="ignore"):
        base = key + (np.uint64(2) * j + np.uint64(1)) * _GOLDEN
        return _normal(_uniform(_mix(base)), _uniform(_mix(base + _GOLDEN)))


def _normal(u1: np.ndarray, u2: np.ndarray) -> np.ndarray:
    return np.sqrt(-2.0 * np.log(u1)) * _cosine(u2)


def block_size(n: int, block: int) -> int:
    """Number of draws in block ``block`` of an n-draw stream."""
    return max(0, min(BLOCK, n - block * BLOCK))


def _process_cache() -> OrderedDict:
    """A cache that lives as long as the Python worker process.

    The kernel module is shipped to executors by value, so its own globals
    are rebuilt for every task; the cache is kept on an entry of
    ``sys.modules`` instead, which reused workers keep between tasks.
    """
    holder = sys.modules.get(_CACHE_HOLDER)
    if holder is None:
        holder = types.ModuleType(_CACHE_HOLDER)
        holder.entries = OrderedDict()
        sys.modules[_CACHE_HOLDER] = holder
    return holder.entries


_CACHE_HOLDER = "optionframe_draw_cache"
_CACHE_ENTRIES = 3

# Sums of exp(u * z) over a tail of sorted draws.  The draws lie in bins of width
# 1 / _BINS.  Over all bins beyond one, the sum is a smooth function of u: for each cell
# of u (width 1 / _CELLS) it is kept as a polynomial.  Inside a bin, power moments about
# its centre are kept at every _STEP-th draw, and the draws up to there are summed one by one.
# Truncation stays below rounding.  Above _MAX_VOL few draws count, which are summed directly.
_BINS = 32
_FINE = 8
_FINE_ORDER = 7
_CELLS = 16
_NODES = 9
_STEP = 16
_ORDER = 12
_LOW_ORDER = 8
_LOW_VOL = 4.0
_MAX_VOL = 30.0
# exp(-_NEGLIGIBLE) times any number of draws is below rounding.
_NEGLIGIBLE = 60.0
_ROWS_PER_CHUNK = 2048
_CUTS_AT_ONCE = 1 << 12
_FACTORIALS = np.array([float(np.prod(np.arange(1, m + 1))) for m in range(_ORDER + 1)])


def _polynomial(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Value at x[r] of the polynomial with coefficients[r, m], in a fixed order per row."""
    total = coefficients[:, -1].copy()
    for m in range(coefficients.shape[1] - 2, -1, -1):
        total *= x
        total += coefficients[:, m]
    return total


class _Tail:
    """What ``SortedDraws`` keeps for the tails on one side."""

    def __init__(self, draws: SortedDraws, upper: bool):
        self.draws, self.upper = draws, upper
        # Pages of cells that no row needs are never touched.
        cells = int(2 * _MAX_VOL * _CELLS) + 1
        self.beyond = np.empty((cells, len(draws.centres), _NODES))
        self.known = np.zeros(cells, dtype=bool)

    def _learn(self, cell: int) -> None:
        """The polynomials of one cell, from the sums at its Chebyshev nodes."""
        draws = self.draws
        nodes = np.cos(np.pi * (np.arange(_NODES) + 0.5) / _NODES)
        u = (cell + 0.5 + nodes / 2) / _CELLS
        series = (u[:, None] ** np.arange(_FINE_ORDER + 1) / _FACTORIALS[:_FINE_ORDER + 1]) @ draws.fine_moments
        sums = (np.exp(u[:, None] * draws.fine_centres) * series).reshape(_NODES, -1, _FINE).sum(axis=2)
        beyond = np.zeros_like(sums)
        if self.upper:
            beyond[:, :-1] = np.cumsum(sums[:, :0:-1], axis=1)[:, ::-1]
        else:
            beyond[:, 1:] = np.cumsum(sums[:, :-1], axis=1)
        self.beyond[cell] = np.linalg.solve(np.vander(nodes, increasing=True), beyond).T
        self.known[cell] = True

    def sums(self, v: np.ndarray, threshold: np.ndarray, order: int):
        """count, Sum exp(v z) and Sum exp(2 v z) over the tail, for many rows."""
        draws = self.draws
        z, n = draws.z, draws.n
        cut = np.searchsorted(z, threshold, side="right" if self.upper else "left")
        if self.upper:
            bin_ = draws.bin_of(np.minimum(cut, n - 1))
            end = draws.starts[bin_ + 1]
            stop = -(-cut // _STEP)
            within = stop * _STEP < end
            single = cut[:, None] + np.arange(_STEP)
            keep = single < np.minimum(stop * _STEP, end)[:, None]
        else:
            bin_ = draws.bin_of(np.maximum(cut - 1, 0))
            start = draws.starts[bin_]
            stop = cut // _STEP
            within = stop * _STEP > start
            single = cut[:, None] - 1 - np.arange(_STEP)
            keep = single >= np.maximum(stop * _STEP, start)[:, None]
        e = np.exp(v[:, None] * z[np.clip(single, 0, n - 1)])
        e *= keep
        centre = np.exp(v * draws.centres[bin_]) * within
        moments = draws.at_stop[np.minimum(stop, len(draws.at_stop) - 1), :order + 1] - draws.at_bin[bin_ + self.upper, :order + 1]
        if self.upper:
            np.negative(moments, out=moments)
        out = []
        for u, scale, singles in ((v, centre, e), (2.0 * v, centre * centre, e * e)):
            cell = (u * _CELLS).astype(np.int64)
            for new in np.unique(cell[~self.known[cell]]):
                self._learn(new)
            out.append(_polynomial(self.beyond[cell, bin_], 2.0 * (u * _CELLS - cell) - 1.0)
                       + scale * _polynomial(moments, u) + singles.sum(axis=1))
        return (n - cut if self.upper else cut), *out


class SortedDraws:
    """One segment of shared draws, sorted, with what is needed to sum over their tails.

    For a row the payoff is positive on one side of a threshold z*, so its
    sums need the count, Sum exp(v z) and Sum exp(2 v z) over a tail of the
    sorted draws.  These are the sums over every draw, to rounding, at a cost of
    some twenty exponentials per row, whatever the number of draws.
    """

    def __init__(self, z: np.ndarray):
        self.z, self.n = z, len(z)
        self.tails = {}
        if not self.n:
            return
        self.first = int(np.floor(z[0] * _BINS))
        nbins = int(np.floor(z[-1] * _BINS)) - self.first + 1
        self.centres = (np.arange(nbins) + self.first + 0.5) / _BINS
        self.starts = np.searchsorted(z, (np.arange(nbins + 1) + self.first) / _BINS, side="left")
        self.fine_centres = (np.arange(nbins * _FINE) + self.first * _FINE + 0.5) / (_BINS * _FINE)
        self.fine_moments = np.zeros((_FINE_ORDER + 1, nbins * _FINE))
        # Power moments of all draws before each stop and each bin, every draw about the centre of its bin.
        cuts = np.union1d(np.arange(0, self.n, _STEP), self.starts[:-1])
        before = np.zeros((len(cuts) + 1, _ORDER + 1))
        for lo in range(0, len(cuts), _CUTS_AT_ONCE):
            some = cuts[lo:lo + _CUTS_AT_ONCE]
            piece = z[some[0]:cuts[lo + _CUTS_AT_ONCE] if lo + _CUTS_AT_ONCE < len(cuts) else self.n]
            fine = np.floor(piece * (_BINS * _FINE)).astype(np.int64) - self.first * _FINE
            d, power = piece - self.fine_centres[fine], np.ones(len(piece))
            for m in range(_FINE_ORDER + 1):
                self.fine_moments[m] += np.bincount(fine, weights=power, minlength=nbins * _FINE)
                power *= d
            d, power = piece - self.centres[fine // _FINE], np.ones(len(piece))
            for m in range(_ORDER + 1):
                before[lo + 1:lo + 1 + len(some), m] = np.add.reduceat(power, some - some[0])
                power *= d
        np.cumsum(before, axis=0, out=before)
        before /= _FACTORIALS
        self.at_stop = before[np.searchsorted(cuts, np.arange(0, self.n + 1, _STEP))]
        self.at_bin = before[np.searchsorted(cuts, self.starts)]

    def bin_of(self, draw: np.ndarray) -> np.ndarray:
        """The bin that the draws at these places lie in."""
        return np.floor(self.z[draw] * _BINS).astype(np.int64) - self.first

    def _direct(self, v, threshold, upper):
        """Sums for a very large volatility, where only draws next to the greatest of the tail count."""
        cut = int(np.searchsorted(self.z, threshold, side="right" if upper else "left"))
        tail = self.z[cut:] if upper else self.z[:cut]
        if not len(tail):
            return 0, 0.0, 0.0
        e = np.exp(v * tail[np.searchsorted(tail, tail[-1] - _NEGLIGIBLE / v):])
        return len(tail), float(e.sum()), float(np.dot(e, e))

    def tail_sums_many(self, v: np.ndarray, threshold: np.ndarray, upper: np.ndarray):
        """count, Sum exp(v z) and Sum exp(2 v z) over draws above (upper) or
        below the threshold, for many rows."""
        count, s1, s2 = np.zeros((3, len(v)))
        if self.n == 0:
            return count, s1, s2
        for i in np.flatnonzero(v > _MAX_VOL):
            count[i], s1[i], s2[i] = self._direct(v[i], threshold[i], bool(upper[i]))
        low = v <= _LOW_VOL
        for side in (True, False):
            for rows, order in ((low, _LOW_ORDER), (~low & (v <= _MAX_VOL), _ORDER)):
                part = np.flatnonzero(rows & (upper == side))
                if len(part) and side not in self.tails:
                    self.tails[side] = _Tail(self, side)
                for lo in range(0, len(part), _ROWS_PER_CHUNK):
                    chunk = part[lo:lo + _ROWS_PER_CHUNK]
                    count[chunk], s1[chunk], s2[chunk] = self.tails[side].sums(v[chunk], threshold[chunk], order)
        return count, s1, s2

    def payoff_sums_many(self, amp, vol, strike, sign):
        """Sums of payoffs and of squared payoffs of many rows over these draws.

        On the in-the-money side p = sign * (amp * e - strike) with
        e = exp(vol * z), so Sum p and Sum p^2 follow from the count,
        Sum e and Sum e^2.
        """
        amp = np.asarray(amp, dtype=np.float64)
        vol = np.asarray(vol, dtype=np.float64)
        strike = np.asarray(strike, dtype=np.float64)
        sign = np.asarray(sign, dtype=np.float64)
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            threshold = np.log(strike / amp) / vol
            bad = np.isnan(threshold)
            count, se, se2 = self.tail_sums_many(vol, np.where(bad, 0.0, threshold), sign > 0)
            s1 = sign * (amp * se - strike * count)
            s2 = amp * amp * se2 - 2.0 * amp * strike * se + strike * strike * count
        s1 = np.where(bad, np.nan, np.maximum(s1, 0.0))
        s2 = np.where(bad, np.nan, np.maximum(s2, 0.0))
        return s1, s2

    def payoff_sums(self, amp: float, vol: float, strike: float, sign: float):
        """``payoff_sums_many`` for one row."""
        s1, s2 = self.payoff_sums_many([amp], [vol], [strike], [sign])
        return float(s1[0]), float(s2[0])


def sorted_block(seed: int, block: int, n: int) -> SortedDraws:
    """The shared draws of one block, sorted and binned; cached per worker."""
    count = block_size(n, block)
    cache = _process_cache()
    key = ("block", seed, block, count)
    hit = cache.get(key)
    if hit is None:
        hit = SortedDraws(np.sort(normals(stream_key(seed), block * BLOCK, count)))
        cache[key] = hit
        while len(cache) > _CACHE_ENTRIES:
            cache.popitem(last=False)
    else:
        cache.move_to_end(key)
    return hit


def _shared_sums(draws: SortedDraws, amp, vol, strike, sign):
    """Payoff sums of each row over one block of shared draws."""
    return draws.payoff_sums_many(amp, vol, strike, sign)


# Independent draws made at once: enough that few calls are made, few enough to stay in a processor's cache.
_DRAWS_AT_ONCE = 1 << 15


def _independent_sums(keys, start, count, amp, vol, strike, sign):
    """Payoff sums over each row's own draws start..start+count-1.

    A draw is at most sqrt(-2 log(u1)), so for an option out of the money the first
    uniform number already rules out most draws that pay nothing.  In or near the money most
    draws remain, and all are worked out side by side.
    """
    s1, s2 = np.zeros((2, len(amp)))
    with np.errstate(all="ignore"):
        threshold = np.log(strike / amp) / vol
        most = np.exp(-0.5 * threshold * threshold) * (1 + 1e-9)
        # The same for the random bits, of which the uniform number is made.
        bound = (np.minimum(most, 0.5) * 2.0 ** 64).astype(np.uint64)
        first = (np.uint64(2) * np.arange(start, start + count, dtype=np.uint64) + np.uint64(1)) * _GOLDEN
        step = max(1, _DRAWS_AT_ONCE // max(count, 1))
        outside = (sign * threshold > 0) & (most < 0.5)
        rows = np.flatnonzero(~outside)
        for own in (rows[lo:lo + step] for lo in range(0, len(rows), step)):
            base = keys[own, None] + first
            z = _normal(_uniform(_mix(base)), _uniform(_mix(base + _GOLDEN)))
            z *= vol[own, None]
            p = np.exp(z, out=z)
            p *= (sign[own] * amp[own])[:, None]
            p -= (sign[own] * strike[own])[:, None]
            np.maximum(p, 0.0, out=p)
            s1[own] = p.sum(axis=1)
            s2[own] = np.einsum("ij,ij->i", p, p)
        rows = np.flatnonzero(outside)
        for own in (rows[lo:lo + step] for lo in range(0, len(rows), step)):
            base = keys[own, None] + first
            bits = _mix(base)
            can_pay = bits <= bound[own, None]
            row = np.repeat(np.arange(len(own)), np.count_nonzero(can_pay, axis=1))
            can_pay = np.flatnonzero(can_pay)
            z = _normal(_uniform(bits.ravel()[can_pay]), _uniform(_mix(base.ravel()[can_pay] + _GOLDEN)))
            z *= vol[own][row]
            p = np.exp(z, out=z)
            p *= (sign[own] * amp[own])[row]
            p -= (sign[own] * strike[own])[row]
            np.maximum(p, 0.0, out=p)
            s1[own] = np.bincount(row, weights=p, minlength=len(own))
            p *= p
            s2[own] = np.bincount(row, weights=p, minlength=len(own))
    return s1, s2


def _columns(batch: pa.RecordBatch, names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names.split()]


def _with_results(batch: pa.RecordBatch, **results: np.ndarray) -> pa.RecordBatch:
    """The batch without what only the kernel needs, and with its results.  Other columns stay as they are."""
    kept = [name for name in batch.schema.names if name not in CONSUMED_COLUMNS]
    return pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *(r if isinstance(r, pa.Array) else pa.array(r) for r in results.values())],
                                      names=[*kept, *results])


def payoff_sums(batches, n: int, seed: int, shared: bool):
    """mapInArrow body: add ``_s1`` and ``_s2`` (payoff sums) to each row.

    Rows flagged not ``_ok`` (invalid inputs, or zero volatility, which the
    plan prices exactly) get zeros.
    """
    for batch in batches:
        keys = None if shared else _columns(batch, "_rkey")[0]
        ok, blocks, strike, sign = _columns(batch, "_ok _block _strike _sign")
        s1, s2 = _sums(ok, blocks, *_amplitude(*_columns(batch, "_spot _iv _rate _t")), strike, sign, keys, n, seed)
        yield _with_results(batch, _s1=s1, _s2=s2)


def _amplitude(spot, iv, rate, t):
    """Terminal price at a draw of 0, and the volatility up to then."""
    with np.errstate(all="ignore"):
        return spot * np.exp((rate - iv * iv / 2.0) * t), iv * np.sqrt(t)


def _sums(ok, blocks, amp, vol, strike, sign, keys, n: int, seed: int):
    """Payoff sums of options over their blocks of draws: shared ones, or without shared ones those of their ``keys``."""
    s1, s2 = np.zeros((2, len(ok)))
    for b in np.unique(blocks[ok]):
        idx = np.flatnonzero(ok & (blocks == b))
        option = amp[idx], vol[idx], strike[idx], sign[idx]
        if keys is None:
            s1[idx], s2[idx] = _shared_sums(sorted_block(seed, int(b), n), *option)
        else:
            s1[idx], s2[idx] = _independent_sums(keys[idx].view(np.uint64), int(b) * BLOCK, block_size(n, int(b)), *option)
    return s1, s2


# Days priced at once, whatever the number of rows in a batch.
_DAYS_AT_ONCE = 1 << 15


def run_payoff_sums(batches, n: int, seed: int, shared: bool, days_per_year: float):
    """mapInArrow body: like ``payoff_sums``, for runs of days.

    A row has its first day in ``_day`` and the number of days in ``_days``; ``_s1`` and
    ``_s2`` are arrays with a sum for each of them.
    """
    for batch in batches:
        ends = np.cumsum(_columns(batch, "_days")[0], dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _DAYS_AT_ONCE, prepend=0, append=-1))
        for lo, hi in zip([0, *cuts[:-1]], cuts, strict=True):
            if lo == hi:
                continue
            part = batch.slice(lo, hi - lo)
            first, days, spot, iv, rate = _columns(part, "_day _days _spot _iv _rate")
            starts = np.append(0, np.cumsum(days, dtype=np.int64))
            row = np.repeat(np.arange(len(days)), days)
            t = (first[row] + np.arange(starts[-1]) - starts[row]) / days_per_year
            amp, vol = _amplitude(spot[row], iv[row], rate[row], t)
            ok, blocks, strike, sign = (c[row] for c in _columns(part, "_ok _block _strike _sign"))
            keys = None if shared else part.column("_rkey").flatten().to_numpy()
            sums = _sums(ok, blocks, amp, vol, strike, sign, keys, n, seed)
            yield _with_results(part, **{name: pa.ListArray.from_arrays(starts.astype(np.int32), s) for name, s in zip(("_s1", "_s2"), sums, strict=True)})


# ---------------------------------------------------------------- convergence

def convergence_counts(start: int = 1000, levels: int = 14) -> list[int]:
    """Draw counts tried in turn: start * 2^k for k = 0..levels-1."""
    return [start * 2 ** k for k in range(levels)]


def sorted_prefixes(seed: int, counts: tuple[int, ...]) -> list[SortedDraws]:
    """The first counts[k] draws of the shared stream, sorted, for each k."""
    stream = np.concatenate([normals(stream_key(seed), lo, min(BLOCK, counts[-1] - lo)) for lo in range(0, counts[-1], BLOCK)])
    return [SortedDraws(np.sort(stream[:n])) for n in counts]


def _std_error(s1: np.ndarray, s2: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (s2 - s1 ** 2 / n) / (n - 1)) / n)


class LeastErrors:
    """Lower bounds of the standard error at each draw count, from a grid of volatilities and thresholds.

    Take payoffs in units of the strike.  Over the same draws, a call's spread rises with
    the volatility and falls with the threshold.  A put's spread, in units of the forward, rises
    with the threshold, and grows no faster than the volatility.  So the next grid point bounds
    the error of any option, and counts at which it cannot meet a target need no evaluation.
    """

    LEAST_VOL, RATIO, RANGE = 0.002, 1.05, 6

    def __init__(self, prefixes: list[SortedDraws]):
        self.prefixes = prefixes
        self.edges = np.arange(-self.RANGE * _BINS, self.RANGE * _BINS + 1) / _BINS
        self.rows = int(np.log(_LOW_VOL / self.LEAST_VOL) / np.log(self.RATIO)) + 2
        self.errors = np.empty((2, self.rows, len(self.edges), len(prefixes)))
        self.known = np.zeros((2, self.rows), dtype=bool)

    def _learn(self, upper: int, row: int) -> None:
        v = np.full(len(self.edges), self.LEAST_VOL * self.RATIO ** row)
        strike = np.exp(v * self.edges)
        for k, draws in enumerate(self.prefixes):
            sums = draws.payoff_sums_many(np.ones_like(v), v, strike, np.full(len(v), 1.0 if upper else -1.0))
            self.errors[upper, row, :, k] = _std_error(*sums, draws.n) / strike * (1 - 1e-6)
        self.known[upper, row] = True

    def can_meet(self, target: np.ndarray, amp, vol, strike, sign) -> np.ndarray:
        """For each option and draw count, whether the error may be at most ``target``; always at the last count."""
        possible = np.ones((len(amp), len(self.prefixes)), dtype=bool)
        with np.errstate(all="ignore"):
            threshold = np.log(strike / amp) / vol
        for upper in (0, 1):
            # Beyond the grid a call above it and a put below it have no bound.
            at = np.flatnonzero((sign > 0 if upper else sign < 0) & (vol >= self.LEAST_VOL) & (vol <= _LOW_VOL)
                                & (threshold < self.RANGE if upper else threshold > -self.RANGE) & np.isfinite(threshold))
            v = vol[at]
            row = np.floor(np.log(v / self.LEAST_VOL) / np.log(self.RATIO) + (-1e-9 if upper else 1 + 1e-9)).astype(np.int64)
            at, v, row = (x[row >= 0] for x in (at, v, row))
            edge = np.clip(np.floor(threshold[at] * _BINS).astype(np.int64) + self.RANGE * _BINS + upper, 0, len(self.edges) - 1)
            for new in np.unique(row[~self.known[upper, row]]):
                self._learn(upper, new)
            unit = strike[at] if upper else amp[at] * np.exp(v * self.edges[edge]) * v / (self.LEAST_VOL * self.RATIO ** row)
            possible[at] = self.errors[upper, row, edge] <= (target[at] / unit)[:, None]
        possible[:, -1] = True
        return possible


def converge(batches, seed: int, target: float, counts: tuple[int, ...]):
    """mapInArrow body: raise each row's draw count through ``counts`` until
    the standard error of its price is at most ``target``.

    Adds ``_n`` (count used), ``_s1`` and ``_s2`` (payoff sums over the first
    ``_n`` shared draws).  All rows of a batch advance together, level by
    level, and a row leaves as soon as it meets the target.  Levels at which a row
    cannot meet it are passed over.
    """
    cache = _process_cache()
    least = ("least errors", seed, counts)
    for batch in batches:
        rows = batch.num_rows
        n_used = np.zeros(rows, dtype=np.int64)
        s1 = np.zeros(rows)
        s2 = np.zeros(rows)
        ok, amp, vol, strike, sign, disc = _columns(batch, "_ok _amp _vol _strike _sign _disc")
        active = np.flatnonzero(ok)
        if len(active):
            if least not in cache:
                cache[least] = LeastErrors(sorted_prefixes(seed, counts))
            possible = np.zeros((rows, len(counts)), dtype=bool)
            possible[active] = cache[least].can_meet(target / disc[active], amp[active], vol[active], strike[active], sign[active])
            for level, draws in enumerate(cache[least].prefixes):
                tried = active[possible[active, level]]
                s1[tried], s2[tried] = draws.payoff_sums_many(amp[tried], vol[tried], strike[tried], sign[tried])
                n_used[tried] = draws.n
                std_error = disc[tried] * _std_error(s1[tried], s2[tried], draws.n)
                done = np.zeros(rows, dtype=bool)
                done[tried] = (std_error <= target) | ~np.isfinite(std_error)
                active = active[~done[active]]
        yield _with_results(batch, _n=n_used, _s1=s1, _s2=s2)


def draw_rows(batches, seed: int):
    """mapInPandas body: the shared draw of every ``draw_id`` (1-based)."""
    key = stream_key(seed)
    for pdf in batches:
        ids = pdf["draw_id"].to_numpy(dtype=np.int64)
        out = pdf[["draw_id"]].copy()
        out["z"] = normals_at(key, (ids - 1).astype(np.uint64)) if len(ids) else np.zeros(0)
        yield out

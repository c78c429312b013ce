"""Monte Carlo valuation: closed form, draws, kernel, null rule and the laws
of shared and independent draws."""

from __future__ import annotations

import math

import numpy as np
import pytest

import model
from optionframe import jobs
from optionframe.functions import kernel
from optionframe.operators import horizon, valuation

GRID_SCHEMA = ("request_id long, option_type string, row_no long, variation_no int, day int, "
               "t double, date date, spot double, strike double, iv double, rate double")


def _grid(spark, cases):
    """cases: (side, spot, strike, iv, rate, day); one grid row each."""
    import datetime as dt
    data = [(i, side, i, 0, day, day / 365.0, dt.date(2024, 1, 1) + dt.timedelta(days=day),
             spot, strike, iv, rate) for i, (side, spot, strike, iv, rate, day) in enumerate(cases)]
    return spark.createDataFrame(data, GRID_SCHEMA)


# Three single-contract parameter sets: (spot, strike, iv, rate).
FIXED_SETS = [(7.37, 7.0, 0.3672, 0.0024), (160.38, 140.0, 0.5171, 0.0072),
              (838.21, 835.5, 0.2240, 0.0076)]


def test_closed_form_matches_independent_formula(spark):
    cases = [(side, s, k, v, r, day) for s, k, v, r in FIXED_SETS for side in ("call", "put")
             for day in (1, 18, 200)]
    cases += [("call", 110.0, 100.0, 0.0, 0.0, 5), ("put", 110.0, 100.0, 0.0, 0.0, 5)]
    got = valuation.black_scholes_value(_grid(spark, cases)).orderBy("request_id").collect()
    for (side, s, k, v, r, day), row in zip(cases, got):
        want, _ = model.payoff_moments(s, k, v, r, day / 365.0, side)
        assert abs(row.bs_price - want) < 1e-9 * max(1.0, want)
    assert got[-2].bs_price == 10.0 and got[-1].bs_price == 0.0


def test_published_closed_form_values(spark):
    # Black-Scholes values of the first parameter set at day 1 and day 18.
    cases = [("call", 7.37, 7.0, 0.3672, 0.0024, 1), ("put", 7.37, 7.0, 0.3672, 0.0024, 1),
             ("call", 7.37, 7.0, 0.3672, 0.0024, 18), ("put", 7.37, 7.0, 0.3672, 0.0024, 18)]
    got = [r.bs_price for r in valuation.black_scholes_value(_grid(spark, cases)).orderBy("request_id").collect()]
    assert [round(x, 4) for x in got] == [0.3702, 0.0002, 0.4644, 0.0935]


def test_shared_draw_prices_within_error(spark):
    cases = [(side, s, k, v, r, day) for s, k, v, r in FIXED_SETS for side in ("call", "put")
             for day in (1, 18)]
    n = 200_000
    got = valuation.value_shared(_grid(spark, cases), n=n, seed=3).orderBy("request_id").collect()
    for (side, s, k, v, r, day), row in zip(cases, got):
        want, _ = model.payoff_moments(s, k, v, r, day / 365.0, side)
        assert abs(row.price - want) <= model.allowed_error(s, k, v, r, day / 365.0, side, n)


def test_more_than_one_block_of_draws(spark):
    n = kernel.BLOCK + 4321
    cases = [("call", 100.0, 100.0, 0.3, 0.01, 30), ("put", 100.0, 95.0, 0.5, 0.02, 90)]
    got = valuation.simulate(_grid(spark, cases), valuation.GRID_KEY, n, seed=5,
                             with_error=True).orderBy("request_id").collect()
    z = np.concatenate([kernel.normals(kernel.stream_key(5), 0, kernel.BLOCK),
                        kernel.normals(kernel.stream_key(5), kernel.BLOCK, 4321)])
    for (side, s, k, v, r, day), row in zip(cases, got):
        t = day / 365.0
        sign = 1.0 if side == "call" else -1.0
        pay = np.maximum(sign * (s * np.exp((r - v * v / 2) * t + v * math.sqrt(t) * z) - k), 0.0)
        disc = math.exp(-r * t)
        assert math.isclose(row.price, disc * pay.mean(), rel_tol=1e-10)
        assert math.isclose(row.std_error, disc * pay.std(ddof=1) / math.sqrt(n), rel_tol=1e-7)


def test_null_rule_and_zero_volatility(spark):
    cases = [("call", 110.0, 100.0, 0.0, 0.0, 10), ("put", 110.0, 100.0, 0.0, 0.0, 10),
             ("call", 100.0, 100.0, None, 0.01, 10), ("call", 100.0, 100.0, float("nan"), 0.01, 10),
             ("call", 100.0, 100.0, -0.1, 0.01, 10), ("call", 0.0, 100.0, 0.2, 0.01, 10),
             ("put", 100.0, -5.0, 0.2, 0.01, 10), ("call", 100.0, 100.0, 0.2, float("inf"), 10),
             ("call", 100.0, 90.0, 0.0, 0.05, 30)]
    grid = _grid(spark, cases)
    for priced in (valuation.value_shared(grid, n=1000), valuation.value_independent(grid, n=50)):
        got = [r.price for r in priced.orderBy("request_id").collect()]
        assert got[0] == 10.0 and got[1] == 0.0
        assert got[2:8] == [None] * 6
        t = 30 / 365
        assert got[8] == math.exp(-0.05 * t) * max(0.0, 100.0 * math.exp(0.05 * t) - 90.0)
    errs = valuation.valuation_with_error(grid, n=1000).orderBy("request_id").collect()
    assert errs[0].std_error == 0.0 and errs[2].std_error is None


def test_shared_draws_give_exact_parity_and_monotone_strikes(spark):
    strikes = [80.0, 90.0, 100.0, 110.0, 120.0]
    cases = [(side, 100.0, k, 0.35, 0.02, 45) for side in ("call", "put") for k in strikes]
    got = valuation.value_shared(_grid(spark, cases), n=20_000, seed=1).orderBy("request_id").collect()
    calls = [r.price for r in got[:5]]
    puts = [r.price for r in got[5:]]
    assert all(a >= b for a, b in zip(calls, calls[1:]))
    assert all(a <= b for a, b in zip(puts, puts[1:]))
    disc = math.exp(-0.02 * 45 / 365)
    assert all(0.0 <= p <= k * disc for p, k in zip(puts, strikes))
    assert all(c >= 0.0 for c in calls)
    forward_terms = [c - p + k * disc for c, p, k in zip(calls, puts, strikes)]
    assert max(forward_terms) - min(forward_terms) < 1e-9


def test_prices_do_not_depend_on_partitioning(spark):
    cases = [(side, 50.0 + i, 50.0, 0.25 + i / 100, 0.01, 1 + i) for i in range(20)
             for side in ("call", "put")]
    grid = _grid(spark, cases)
    a = {r.request_id: r.price for r in valuation.value_independent(grid.repartition(1), n=300).collect()}
    b = {r.request_id: r.price for r in valuation.value_independent(grid.repartition(7), n=300).collect()}
    c = {r.request_id: r.price for r in valuation.value_shared(grid.repartition(3), n=3000).collect()}
    d = {r.request_id: r.price for r in valuation.value_shared(grid.repartition(5), n=3000).collect()}
    assert a == b
    assert all(math.isclose(c[k], d[k], rel_tol=1e-12, abs_tol=1e-15) for k in c)


def test_independent_rows_do_not_share_draws(spark):
    n = 100
    cases = [("call" if i % 2 else "put", 100.0, 100.0 + (i % 7), 0.3, 0.01, 20) for i in range(3000)]
    got = valuation.value_independent(_grid(spark, cases), n=n, seed=11).orderBy("request_id").collect()
    far = 0
    for (side, s, k, v, r, day), row in zip(cases, got):
        want, sd = model.payoff_moments(s, k, v, r, day / 365.0, side)
        far += abs(row.price - want) > 2 * sd / math.sqrt(n)
    assert 0.02 < far / len(cases) < 0.09


def test_draw_stream_properties():
    key = kernel.stream_key(0)
    z = kernel.normals(key, 0, 1_000_000)
    assert abs(z.mean()) < 0.005 and abs(z.std() - 1) < 0.005
    assert np.array_equal(kernel.normals(key, 0, 1000), z[:1000])
    assert np.array_equal(kernel.normals(key, 500, 10), z[500:510])
    assert not np.array_equal(kernel.normals(kernel.stream_key(1), 0, 1000), z[:1000])


@pytest.mark.parametrize("n", [1000, 50_000, 600_000])
def test_binned_sums_equal_direct_sums(n):
    rng = np.random.default_rng(7)
    draws = kernel.SortedDraws(np.sort(kernel.normals(kernel.stream_key(2), 0, n)))
    for _ in range(50):
        amp, vol = rng.uniform(1, 900), rng.uniform(0.0005, 3.0)
        strike, sign = amp * rng.uniform(0.3, 2.0), rng.choice([-1.0, 1.0])
        p = np.maximum(sign * (amp * np.exp(vol * draws.z) - strike), 0.0)
        s1, s2 = draws.payoff_sums(amp, vol, strike, sign)
        assert math.isclose(s1, p.sum(), rel_tol=1e-9, abs_tol=1e-9 * amp)
        assert math.isclose(s2, np.dot(p, p), rel_tol=1e-9, abs_tol=1e-9 * amp * amp)


def test_convergence_laws_against_brute_force(spark):
    cases = [("call", 100.0, 100.0, 0.3, 0.01, 30), ("put", 500.0, 480.0, 0.4, 0.02, 90),
             ("call", 100.0, 200.0, 0.2, 0.01, 5), ("call", 100.0, 90.0, 0.0, 0.01, 5),
             ("put", 100.0, 90.0, None, 0.01, 5)]
    target, start, levels = 0.05, 100, 6
    got = valuation.convergence_run(_grid(spark, cases), target=target, seed=4, start=start,
                                    levels=levels).orderBy("request_id").collect()
    counts = [start * 2 ** k for k in range(levels)]
    z = kernel.normals(kernel.stream_key(4), 0, counts[-1])
    for (side, s, k, v, r, day), row in zip(cases[:3], got):
        t = day / 365.0
        sign = 1.0 if side == "call" else -1.0
        pay = np.maximum(sign * (s * np.exp((r - v * v / 2) * t + v * math.sqrt(t) * z) - k), 0.0)
        disc = math.exp(-r * t)
        want_n = counts[-1]
        for c in counts:
            if disc * pay[:c].std(ddof=1) / math.sqrt(c) <= target:
                want_n = c
                break
        assert row.n_used == want_n
        assert math.isclose(row.price, disc * pay[:want_n].mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert row.converged == (row.std_error <= target)
        assert row.converged or row.n_used == counts[-1]
    assert (got[3].n_used, got[3].std_error, got[3].converged) == (start, 0.0, True)
    assert (got[4].n_used, got[4].price, got[4].converged) == (None, None, False)


def test_plan_stays_in_the_jvm_until_the_kernel(spark):
    grid = _grid(spark, [("call", 100.0, 100.0, 0.3, 0.01, 30)])
    plan = valuation.value_shared(grid, n=1000)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" in plan or "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_many_blocks_give_identical_prices_however_split(spark):
    n = 2 * kernel.BLOCK + 17
    cases = [(side, 100.0 + i, 100.0, 0.2 + i / 50, 0.01, 10 + i) for i in range(6) for side in ("call", "put")]
    grid = _grid(spark, cases)
    a = {r.request_id: r.price for r in valuation.value_shared(grid.repartition(1), n=n, seed=9).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.request_id: r.price for r in valuation.value_shared(grid.repartition(5), n=n, seed=9).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_draw_table_is_the_shared_stream(spark):
    from optionframe.sources.draws import draw_table
    rows_ = draw_table(spark, 5000, seed=0, partitions=7).orderBy("draw_id").collect()
    assert [r.draw_id for r in rows_] == list(range(1, 5001))
    assert np.array_equal(np.array([r.z for r in rows_]), kernel.normals(kernel.stream_key(0), 0, 5000))


def test_standard_errors_match_the_model(spark):
    n = 20_000
    cases = [(side, s, k, v, r, day) for s, k, v, r in FIXED_SETS for side in ("call", "put")
             for day in (5, 60)]
    got = valuation.valuation_with_error(_grid(spark, cases), n=n, seed=2).orderBy("request_id").collect()
    for (side, s, k, v, r, day), row in zip(cases, got):
        _, sd = model.payoff_moments(s, k, v, r, day / 365.0, side)
        if sd > 1e-6:
            assert abs(row.std_error - sd / math.sqrt(n)) <= 0.1 * sd / math.sqrt(n)
        assert row.ci_low <= row.price <= row.ci_high


def test_only_counts_that_cannot_meet_the_target_are_passed_over():
    counts = tuple(kernel.convergence_counts(levels=6))
    least = kernel.LeastErrors(kernel.sorted_prefixes(3, counts))
    rng = np.random.default_rng(1)
    vol, strike = np.exp(rng.uniform(np.log(0.001), np.log(6.0), 3000)), rng.uniform(50.0, 200.0, 3000)
    amp, sign = np.full(3000, 100.0) * np.exp(-vol ** 2 / 2), rng.choice([-1.0, 1.0], 3000)
    target = np.full(3000, 0.2)
    possible = least.can_meet(target, amp, vol, strike, sign)
    meets = np.column_stack([kernel._std_error(*d.payoff_sums_many(amp, vol, strike, sign), d.n) <= target for d in least.prefixes])
    assert not (meets & ~possible).any()
    assert (possible & ~meets)[:, :-1].mean() < 0.1


def test_tail_sums_at_any_volatility():
    z = np.sort(kernel.normals(kernel.stream_key(9), 0, 20_011))
    draws = kernel.SortedDraws(z)
    for v in (0.01, 0.7, 3.99, 4.01, 29.0, 31.0):
        for threshold in (-9.0, z[0], -1.3, z[16], z[-17], 2.9, z[-1], 9.0):
            for upper in (True, False):
                got = [x[0] for x in draws.tail_sums_many(np.array([v]), np.array([threshold]), np.array([upper]))]
                tail = z[z > threshold] if upper else z[z < threshold]
                assert np.allclose(got, [len(tail), np.exp(v * tail).sum(), np.exp(2 * v * tail).sum()], rtol=1e-9, atol=0)


@pytest.mark.parametrize(("n", "shared"), [(2000, True), (kernel.BLOCK + 7, True), (60, False)])
def test_runs_of_days_are_priced_like_single_days(spark, n, shared):
    """Also with invalid and with zero volatility, and over more days than a run holds."""
    contracts = spark.sql("""
        SELECT * FROM VALUES (1L, 'call', 110D, 0.3D, 300), (2L, 'put', 60D, 0.2D, 129), (3L, 'call', 90D, 0D, 3),
                             (4L, 'put', 90D, CAST(NULL AS DOUBLE), 2), (5L, 'put', 120D, 0.4D, 1), (6L, 'call', 90D, 0.1D, 0)
        AS (request_id, option_type, strike, iv, length)""").selectExpr(
        "*", "0L AS row_no", "100D AS spot", "0.02D AS rate", "date'2024-01-01' AS valuation_date",
        "date_add(date'2024-01-01', length) AS requested_expiry")
    single, runs = ({(r.request_id, r.day): r for r in valuation.simulate(
        horizon.horizon_expand(contracts, in_runs=in_runs), valuation.GRID_KEY, n, 3, shared, with_error=True).collect()}
        for in_runs in (False, True))
    assert len(single) == 435 and single.keys() == runs.keys()
    for key, want in single.items():
        got = runs[key]
        assert (got.t, got.date, got.variation) == (want.t, want.date, want.variation)
        if want.price is None:
            assert key[0] == 4 and got.price is None and got.std_error is None
        else:
            assert got.price == pytest.approx(want.price, rel=1e-9, abs=1e-12)
            assert got.std_error == pytest.approx(want.std_error, rel=1e-6, abs=1e-9)


def test_days_pass_to_the_kernel_in_runs(spark, sf_small):
    plan = jobs.independent_value(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate posexplode(_s1") < plan.index("MapInArrow")

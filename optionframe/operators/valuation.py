"""Monte Carlo valuation of a grid of (contract, scenario, day) rows.

Work is (grid rows) x (draws).  The plan splits the draws into fixed blocks
of ``kernel.BLOCK``: each grid row is paired with every block index (a
broadcast of at most ceil(n / BLOCK) integers), the pairs are hash-spread
over the cluster, and a vectorised kernel inside ``mapInArrow`` returns the
payoff sum and sum of squares per pair.  With more than one block a final
aggregation adds the blocks up per row.  Nothing is collected to the driver
and no task holds more than one block of draws, whatever n is.

Two draw regimes:

* shared: every row uses the same stream of n draws (one per seed), which
  makes curves smooth, scenarios comparable and put-call parity exact;
* independent: every row has its own stream, keyed by a hash of the seed and
  the row's key, as when each price is simulated on its own.
"""

from __future__ import annotations

import functools
import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optionframe.functions import kernel
from optionframe.functions.pricing import (
    discount,
    forward_amplitude,
    inputs_valid,
    intrinsic_at_forward,
    side_sign,
    with_black_scholes,
)
from optionframe.operators.horizon import DAYS_PER_YEAR

# The kernel travels with each job, so executors need not have this package
# installed.
cloudpickle.register_pickle_by_value(kernel)


def _parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism * 2)


def spread(contracts: DataFrame, key: list[str]) -> DataFrame:
    """Deal contracts evenly to the tasks that will expand their days and price them.

    So the shuffle carries one row a contract, not one a day.
    """
    parts = _parallelism(contracts)
    return (contracts.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))
            .repartitionById(parts, "_part").drop("_part"))


def _one_row_a_day(runs: DataFrame) -> DataFrame:
    """Runs of days with arrays ``_s1`` and ``_s2`` as one row per day."""
    step = F.col("_step")
    days = runs.select(*[c for c in runs.columns if c != "_s1"], F.posexplode("_s1").alias("_step", "_s1"))
    moved = {"_s2": F.get("_s2", step), "day": F.col("day") + step, "t": (F.col("day") + step) / F.lit(DAYS_PER_YEAR)}
    if "date" in runs.columns:
        moved["date"] = F.date_add("date", step)
    return days.withColumns(moved).drop("_step", "run_days")


def simulate(grid: DataFrame, key: list[str], n: int, seed: int = 0, shared: bool = True,
             option_col: str = "option_type", with_error: bool = False, is_spread: bool = False) -> DataFrame:
    """Add ``price`` (and with ``with_error`` also ``std_error``) to each grid row.

    ``grid`` needs ``spot``, ``strike``, ``iv``, ``rate``, ``t`` and the side
    column; ``key`` identifies a row (and keys its independent stream).
    A grid in runs of days (see ``horizon.expand_days``) gives the same rows, one per day, in a
    fraction of the time: a run passes to the kernel as one row and comes back with an array of sums.
    Prices are NULL under the null rule; iv = 0 is priced exactly as the
    discounted payoff at the forward.  Rows of a grid that ``is_spread`` already (see
    ``spread``) stay where they are, unless there are several blocks of draws.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    spot, strike, iv, rate, t = (F.col(c) for c in ("spot", "strike", "iv", "rate", "t"))
    sign = side_sign(F.col(option_col))
    valid = inputs_valid(spot, strike, iv, rate, t) & sign.isNotNull()
    in_runs = "run_days" in grid.columns
    when = [F.col("day").alias("_day"), F.col("run_days").alias("_days")] if in_runs else [t.alias("_t")]
    params = grid.select(
        "*",
        *when,
        spot.alias("_spot"),
        iv.alias("_iv"),
        rate.alias("_rate"),
        strike.alias("_strike"),
        sign.alias("_sign"),
        F.coalesce(valid & (iv > 0), F.lit(False)).alias("_ok"),
    )
    if not shared:
        def row_key(day):
            return F.xxhash64(F.lit(seed), *[day if c == "day" else F.col(c) for c in key])

        days = F.sequence("day", F.col("day") + F.col("run_days") - 1) if in_runs else None
        params = params.withColumn("_rkey", F.transform(days, row_key) if in_runs else row_key(F.col("day")))
    blocks = math.ceil(n / kernel.BLOCK)
    if blocks == 1:
        work = params.withColumn("_block", F.lit(0).cast("long"))
    else:
        # At most ceil(n / BLOCK) rows: a bounded broadcast.
        block_ids = grid.sparkSession.range(blocks).withColumnRenamed("id", "_block")
        work = params.crossJoin(F.broadcast(block_ids))
    if blocks > 1 or not is_spread:
        # Spread the (row, block) pairs over the cluster.  Each block gets its own
        # share of partitions, so a task meets few blocks of shared draws, and
        # rows are sorted by block so the kernel generates each block once.
        per_block = max(1, _parallelism(grid) // blocks)
        place = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(per_block))
        work = (work.withColumn("_part", (F.col("_block") * per_block + place).cast("int"))
                .repartitionById(blocks * per_block, "_part")
                .drop("_part")
                .sortWithinPartitions("_block"))

    out_fields = [f for f in work.schema.fields if f.name not in kernel.CONSUMED_COLUMNS]
    sums_type = T.ArrayType(T.DoubleType()) if in_runs else T.DoubleType()
    out_schema = T.StructType(out_fields + [T.StructField("_s1", sums_type), T.StructField("_s2", sums_type)])
    if in_runs:
        body = functools.partial(kernel.run_payoff_sums, n=n, seed=seed, shared=shared, days_per_year=DAYS_PER_YEAR)
    else:
        body = functools.partial(kernel.payoff_sums, n=n, seed=seed, shared=shared)
    sums = work.mapInArrow(body, out_schema)
    if blocks > 1:
        # A row has at most ``blocks`` partial sums: add them in block order,
        # so the price does not depend on the order partials arrive in.
        others = [f.name for f in out_fields if f.name not in key + ["_block"]]
        parts = F.array_sort(F.collect_list(F.struct("_block", "_s1", "_s2")))

        def added(name):
            if in_runs:
                return F.transform(F.sequence(F.lit(0), F.col("run_days") - 1), lambda i: F.aggregate(
                    "_parts", F.lit(0.0), lambda acc, x: acc + F.get(x[name], i)))
            return F.aggregate("_parts", F.lit(0.0), lambda acc, x: acc + x[name])

        sums = (sums.groupBy(*key)
                .agg(*[F.first(c).alias(c) for c in others], parts.alias("_parts"))
                .withColumn("_s1", added("_s1")).withColumn("_s2", added("_s2"))
                .drop("_parts"))
    if in_runs:
        sums = _one_row_a_day(sums)

    disc = discount(rate, t)
    price = (F.when(~F.coalesce(valid, F.lit(False)), F.lit(None).cast("double"))
             .when(iv == 0, intrinsic_at_forward(spot, strike, rate, t, sign))
             .otherwise(disc * F.col("_s1") / F.lit(float(n))))
    result = sums.drop("_block").withColumn("price", price)
    if with_error:
        if n > 1:
            var = F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1))
            se = disc * F.sqrt(var) / F.lit(math.sqrt(n))
        else:
            se = F.lit(None).cast("double")
        std_error = (F.when(F.col("price").isNull(), F.lit(None).cast("double"))
                     .when(iv == 0, F.lit(0.0))
                     .otherwise(se))
        result = result.withColumn("std_error", std_error)
    return result.drop("_s1", "_s2")


VALUE_COLUMNS = ["request_id", "option_type", "row_no", "variation_no", "day", "t", "date",
                 "strike", "price"]

GRID_KEY = ["request_id", "option_type", "row_no", "variation_no", "day"]

# What a price depends on, besides the side.
INPUTS = ["spot", "strike", "iv", "rate", "t"]


def value_shared(grid: DataFrame, n: int = 10_000, seed: int = 0,
                 key: list[str] | None = None, is_spread: bool = False) -> DataFrame:
    """Price every grid row as the discounted mean payoff over one shared set of n draws."""
    return simulate(grid, key or GRID_KEY, n, seed, shared=True, is_spread=is_spread)


def value_independent(grid: DataFrame, n: int = 100, seed: int = 0,
                      key: list[str] | None = None, is_spread: bool = False) -> DataFrame:
    """Price every grid row with its own n draws, independent of every other row."""
    return simulate(grid, key or GRID_KEY, n, seed, shared=False, is_spread=is_spread)


def call_value(grid: DataFrame, n: int = 10_000, seed: int = 0, is_spread: bool = False) -> DataFrame:
    """Calls of the grid priced with shared draws."""
    calls = grid.filter(F.col("option_type") == "call")
    return value_shared(calls, n, seed, is_spread=is_spread).select(*VALUE_COLUMNS)


def put_value(grid: DataFrame, n: int = 10_000, seed: int = 0, is_spread: bool = False) -> DataFrame:
    """Puts of the grid priced with shared draws."""
    puts = grid.filter(F.col("option_type") == "put")
    return value_shared(puts, n, seed, is_spread=is_spread).select(*VALUE_COLUMNS)


def independent_value(grid: DataFrame, n: int = 100, seed: int = 0, is_spread: bool = False) -> DataFrame:
    """Both sides of the grid, each row with its own draws."""
    return value_independent(grid, n, seed, is_spread=is_spread).select(*VALUE_COLUMNS)


def black_scholes_value(grid: DataFrame) -> DataFrame:
    """Closed-form price of every grid row: what the estimates converge to."""
    return with_black_scholes(grid, "bs_price").select(
        "request_id", "option_type", "row_no", "variation_no", "day", "t", "strike", "bs_price")


def valuation_with_error(grid: DataFrame, n: int = 10_000, seed: int = 0, is_spread: bool = False) -> DataFrame:
    """Shared-draw price with its standard error and 95% confidence interval."""
    needed = [c for c in grid.columns if c in (*GRID_KEY, *INPUTS, "run_days")]
    priced = simulate(grid.select(*needed), GRID_KEY, n, seed, shared=True, with_error=True, is_spread=is_spread)
    half = F.lit(1.96) * F.col("std_error")
    return priced.select("request_id", "option_type", "row_no", "variation_no", "day", "price",
                         "std_error", (F.col("price") - half).alias("ci_low"),
                         (F.col("price") + half).alias("ci_high"))


CONVERGENCE_COLUMNS = ["request_id", "option_type", "row_no", "variation_no", "day", "n_used",
                       "price", "std_error", "converged"]


def convergence_run(grid: DataFrame, target: float = 0.005, seed: int = 0,
                    start: int = 1000, levels: int = 14, is_spread: bool = False) -> DataFrame:
    """Raise each row's draw count (start, 2*start, ... up to start * 2^(levels-1))
    until its standard error is at most ``target``.

    Counts are prefixes of one shared stream.  Levels at which a row's error cannot
    meet the target yet are passed over (see ``kernel.LeastErrors``).
    ``n_used`` is the first count meeting the target, or the cap with
    ``converged`` false.  Rows with invalid inputs get NULLs; zero volatility
    converges at once with the exact price.

    The error is estimated from the draws themselves.  With a very high volatility
    (about 40, so 4,000 %) all of the first draws can pay nothing; the row then counts as
    converged although its price is far off.
    """
    counts = tuple(kernel.convergence_counts(start, levels))
    spot, strike, iv, rate, t = (F.col(c) for c in ("spot", "strike", "iv", "rate", "t"))
    sign = side_sign(F.col("option_type"))
    valid = F.coalesce(inputs_valid(spot, strike, iv, rate, t) & sign.isNotNull(), F.lit(False))
    params = grid.select(
        *GRID_KEY, "spot", "strike", "iv", "rate", "t",
        forward_amplitude(spot, iv, rate, t).alias("_amp"),
        (iv * F.sqrt(t)).alias("_vol"),
        strike.alias("_strike"),
        sign.alias("_sign"),
        F.lit(0).cast("long").alias("_block"),
        discount(rate, t).alias("_disc"),
        (valid & (iv > 0)).alias("_ok"),
    )
    if not is_spread:
        params = params.repartition(_parallelism(grid), *[F.col(c) for c in GRID_KEY])
    out_fields = [f for f in params.schema.fields if f.name not in kernel.CONSUMED_COLUMNS]
    out_schema = T.StructType(out_fields + [
        T.StructField("_n", T.LongType()),
        T.StructField("_s1", T.DoubleType()),
        T.StructField("_s2", T.DoubleType()),
    ])
    body = functools.partial(kernel.converge, seed=seed, target=target, counts=counts)
    sums = params.mapInArrow(body, out_schema)
    n = F.col("_n").cast("double")
    disc = discount(rate, t)
    mc_se = disc * F.sqrt(F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n)
                                     / (n - 1)) / n)
    zero_vol = iv == 0
    n_used = (F.when(~valid, F.lit(None).cast("long"))
              .when(zero_vol, F.lit(counts[0]).cast("long"))
              .otherwise(F.col("_n")))
    price = (F.when(~valid, F.lit(None).cast("double"))
             .when(zero_vol, intrinsic_at_forward(spot, strike, rate, t, sign))
             .otherwise(disc * F.col("_s1") / n))
    std_error = (F.when(~valid, F.lit(None).cast("double"))
                 .when(zero_vol, F.lit(0.0))
                 .otherwise(mc_se))
    return (sums.select(*GRID_KEY, n_used.alias("n_used"), price.alias("price"),
                        std_error.alias("std_error"))
            .withColumn("converged", F.coalesce(F.col("std_error") <= F.lit(target), F.lit(False)))
            .select(*CONVERGENCE_COLUMNS))

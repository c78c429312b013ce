"""What-if scenarios: ladders of additive shocks applied to contracts.

A shock set is an ordered list of steps.  Scenario v carries the sum of the
first v steps, so scenario 0 is the unshifted contract and the last step is
never applied.  Strike, volatility, spot and rate move together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optionframe.operators.horizon import expand_days, variation_label
from optionframe.operators.intake import SPEC_INTAKE_SQL
from optionframe.sources.tables import SHOCK_STEPS

SHIFTS = (("strike", "d_strike", "c_strike"), ("iv", "d_iv", "c_iv"),
          ("spot", "d_spot", "c_spot"), ("rate", "d_rate", "c_rate"))

# The default ladder: three steps alternating an up shock and a down shock,
# as (d_strike, d_iv, d_spot, d_rate).
DEFAULT_UP_SHOCK = (1.5, 0.0852, 3.16, 0.00035)
DEFAULT_DOWN_SHOCK = (-1.0, -0.0626, -2.44, -0.000175)
DEFAULT_SHOCK_SET = "default"
DEFAULT_STEPS = 3

# A scenario ladder joins every contract, so it is broadcast; this many rows

LADDER_COLUMNS = ["shock_set", "variation_no", "variation", "c_strike", "c_iv", "c_spot", "c_rate"]


def default_shocks(spark: SparkSession, steps: int = DEFAULT_STEPS) -> DataFrame:
    """The default shock set: up and down shocks alternating, ``steps`` rows."""
    rows = [(DEFAULT_SHOCK_SET, i) + (DEFAULT_UP_SHOCK if i % 2 == 0 else DEFAULT_DOWN_SHOCK)
            for i in range(steps)]
    return spark.createDataFrame(rows, SHOCK_STEPS)


def scenario_ladder(shocks: DataFrame) -> DataFrame:
    """Scenarios of every shock set: cumulative shocks of the steps before each."""
    order = Window.partitionBy("shock_set").orderBy("step")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = [F.coalesce(F.sum(d).over(before), F.lit(0.0)).alias(c) for _, d, c in SHIFTS]
    variation_no = (F.row_number().over(order) - 1).cast("int")
    return (shocks.select("shock_set", variation_no.alias("variation_no"), *cumulative)
            .withColumn("variation", variation_label(F.col("variation_no")))
            .select(*LADDER_COLUMNS))


def attach_scenarios(df: DataFrame, ladder: DataFrame, shock_set: str) -> DataFrame:
    """Pair every row of ``df`` with every scenario of ``shock_set``.

    The scenarios of one set are few; Spark decides from their size whether to
    broadcast them.
    """
    return df.crossJoin(ladder.filter(F.col("shock_set") == shock_set).drop("shock_set"))


def shift(df: DataFrame) -> DataFrame:
    """Add each scenario's cumulative shocks to strike, iv, spot and rate."""
    for col, _, c in SHIFTS:
        df = df.withColumn(col, F.col(col) + F.col(c))
    return df.drop(*[c for _, _, c in SHIFTS])


APPLY_COLUMNS = ["spec_id", "variation_no", "variation", "option_type", "spot", "strike", "iv",
                 "rate", "start_date", "days"]


def scenario_apply(specs: DataFrame, ladder: DataFrame, shock_set: str = "base") -> DataFrame:
    """Every valued spec shifted by each scenario of ``shock_set``.

    A shift may make an input invalid; valuation then gives a NULL price.
    An unknown set gives no rows.
    """
    return shift(attach_scenarios(specs, ladder, shock_set)).select(*APPLY_COLUMNS)


GRID_COLUMNS = ["spec_id", "variation_no", "day", "variation", "option_type", "t", "date",
                "spot", "strike", "iv", "rate"]


def scenario_grid(applied: DataFrame) -> DataFrame:
    """Each shifted spec over days 1..days, expiry day included."""
    return expand_days(applied, F.col("days"), F.col("start_date")).select(*GRID_COLUMNS)


# Reference SQL (DuckDB) for the scenario ladders.
SCENARIO_LADDER_SQL = """
SELECT shock_set, CAST(row_number() OVER w - 1 AS INTEGER) AS variation_no,
  CASE WHEN row_number() OVER w = 1 THEN 'Original' ELSE CAST(row_number() OVER w - 1 AS VARCHAR) END AS variation,
  coalesce(sum(d_strike) OVER p, 0.0) AS c_strike, coalesce(sum(d_iv) OVER p, 0.0) AS c_iv,
  coalesce(sum(d_spot) OVER p, 0.0) AS c_spot, coalesce(sum(d_rate) OVER p, 0.0) AS c_rate
FROM shock_steps
WINDOW w AS (PARTITION BY shock_set ORDER BY step),
       p AS (PARTITION BY shock_set ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Reference SQL (DuckDB) for valued specs shifted by the scenarios of the 'base' set.
SCENARIO_APPLY_SQL = f"""
WITH s AS (SELECT * FROM ({SPEC_INTAKE_SQL}) AS i WHERE status IN ('ok', 'bad_inputs')),
l AS (SELECT * FROM ({SCENARIO_LADDER_SQL}) AS x WHERE shock_set = 'base')
SELECT s.spec_id, l.variation_no, l.variation, s.option_type, s.spot + l.c_spot AS spot,
  s.strike + l.c_strike AS strike, s.iv + l.c_iv AS iv, s.rate + l.c_rate AS rate, s.start_date, s.days
FROM s CROSS JOIN l
"""

# Reference SQL (DuckDB) for the scenario grid of the 'base' set.
SCENARIO_GRID_SQL = f"""
WITH a AS ({SCENARIO_APPLY_SQL}),
d AS (SELECT *, unnest(generate_series(1, CAST(days AS BIGINT))) AS day FROM a WHERE days >= 1)
SELECT spec_id, variation_no, day, variation, option_type, day / 365 AS t,
  CAST(start_date + CAST(day AS INTEGER) AS DATE) AS date, spot, strike, iv, rate
FROM d
"""

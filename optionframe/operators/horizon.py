"""Expanding contracts over their daily maturities.

Each output row is today's value of an option maturing ``day`` calendar days
after the valuation date (weekends count, a year has 365 days).  It is not a
forecast of the contract's price on that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optionframe.operators.matching import MATCHED_CONTRACTS_SQL

DAYS_PER_YEAR = 365.0

CONTRACT_KEY = ["request_id", "option_type", "row_no"]

GRID_COLUMNS = [
    "request_id", "option_type", "row_no", "variation_no", "variation", "day", "t", "date",
    "strike", "iv", "spot", "rate",
]


# Most days in a run: rows stay small however far away an expiry is.
RUN_DAYS = 128


def expand_days(df: DataFrame, last_day, start_date, in_runs: bool = False) -> DataFrame:
    """One row per day 1..last_day, with year fraction ``t`` and ``date``.

    Rows whose range is empty are dropped before ``sequence`` is called
    (``sequence(1, 0)`` would count down).  With ``in_runs`` there is one row per run of up
    to ``RUN_DAYS`` days: its first day, and in ``run_days`` their number.  ``valuation.simulate``
    takes either form, and gives one row per day.
    """
    last = last_day.cast("int")
    step = RUN_DAYS if in_runs else 1
    days = df.filter(last_day >= 1).withColumn("day", F.explode(F.sequence(F.lit(1), last, F.lit(step))))
    if in_runs:
        days = days.withColumn("run_days", F.least(F.lit(step), last - F.col("day") + 1))
    return (days
            .withColumn("t", F.col("day") / F.lit(DAYS_PER_YEAR))
            .withColumn("date", F.date_add(start_date, F.col("day"))))


def variation_label(variation_no):
    """'Original' for scenario 0, else the scenario number as text."""
    return F.when(variation_no == 0, F.lit("Original")).otherwise(variation_no.cast("string"))


def horizon_expand(contracts: DataFrame, include_expiry: bool = True,
                   keep: list[str] | None = None, in_runs: bool = False) -> DataFrame:
    """Matched contracts expanded to one row per day up to the requested expiry.

    D is the requested expiry minus the valuation date (the asked expiry, not
    the matched one).  Days run 1..D, or 1..D-1 without the expiry day.
    ``in_runs`` is that of ``expand_days``.
    """
    d = F.datediff(F.col("requested_expiry"), F.col("valuation_date"))
    last = d if include_expiry else d - 1
    cols = GRID_COLUMNS + [c for c in (keep or []) if c not in GRID_COLUMNS] + ["run_days"] * in_runs
    return (expand_days(contracts, last, F.col("valuation_date"), in_runs)
            .withColumn("variation_no", F.lit(0))
            .withColumn("variation", F.lit("Original"))
            .select(*cols))


def result_order(grid: DataFrame) -> DataFrame:
    """1-based position of each row within its request and side, in the order
    files list them: chain row, then scenario, then day.

    The window is partitioned by request and side, whose size is bounded by
    one request's strikes times its days.
    """
    w = (Window.partitionBy("request_id", "option_type")
         .orderBy("row_no", "variation_no", "day"))
    return grid.select("request_id", "option_type", "row_no", "variation_no", "day",
                       F.row_number().over(w).cast("long").alias("seq"))


# Reference SQL (DuckDB) for the grid of matched contracts, expiry day included.

HORIZON_EXPAND_SQL = f"""
WITH m AS ({MATCHED_CONTRACTS_SQL}),
d AS (SELECT *, unnest(generate_series(1, CAST(requested_expiry - valuation_date AS BIGINT))) AS day
      FROM m WHERE requested_expiry - valuation_date >= 1)
SELECT request_id, option_type, row_no, 0 AS variation_no, 'Original' AS variation, day,
  day / 365 AS t, CAST(valuation_date + CAST(day AS INTEGER) AS DATE) AS date, strike, iv, spot, rate
FROM d
"""

# Reference SQL (DuckDB) for the file order of grid rows.
RESULT_ORDER_SQL = f"""
SELECT request_id, option_type, row_no, variation_no, day,
  row_number() OVER (PARTITION BY request_id, option_type ORDER BY row_no, variation_no, day) AS seq
FROM ({HORIZON_EXPAND_SQL}) AS g
"""

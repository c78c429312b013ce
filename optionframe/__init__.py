"""optionframe: Monte Carlo valuation of European options over Spark DataFrames.

Users bring tables of pricing requests, opening quotes, downloaded option
chains, hand-entered contracts, shock sets and the text files of earlier
runs.  The library cleans and joins them, expands every contract over its
daily maturities and what-if scenarios, estimates call and put prices from
repeatable normal draws, and writes the results as CSV files, text logs,
partitioned tables and SQL views.  Every step is a function from DataFrames
to DataFrames, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"

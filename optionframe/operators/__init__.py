"""Table operators: intake, market data, matching, horizons, scenarios,
valuation and result-file loading."""

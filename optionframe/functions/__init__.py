"""Column expressions (parsing, pricing formulas) and the vectorised payoff
kernel that runs inside Spark tasks."""

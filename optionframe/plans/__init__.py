"""End-to-end jobs that compose the operators into one Spark plan each."""

"""Writers: chain snapshots, result CSVs, scenario reports, price logs and the
standing price table."""

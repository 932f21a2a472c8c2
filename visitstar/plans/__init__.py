"""Table builders, loads, quality checks and analytic queries."""

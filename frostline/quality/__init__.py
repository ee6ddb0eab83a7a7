"""Data quality: checks that return violating rows, the rule catalogue, and result aggregation."""

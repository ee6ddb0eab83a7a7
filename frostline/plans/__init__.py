"""Pipeline jobs that chain operators, write their output and record audit logs. Every job is safe to rerun."""

"""Reusable DataFrame operators: share of total, ranking and top-n, period
series, scalable prefix sums, sessions, checks and table changes."""

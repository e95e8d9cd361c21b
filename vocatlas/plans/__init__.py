"""Logical plans: indicators, benchmarks, reports, checks and profiling."""

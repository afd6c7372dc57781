"""Batch jobs that run operators and write their output. Each takes its target as an argument and is safe to rerun."""

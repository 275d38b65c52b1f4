"""Batch jobs that apply operators to tables. Each job is safe to interrupt at any point and rerun."""

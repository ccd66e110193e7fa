"""Batch jobs that run an analysis, write its tables safely and report metrics."""

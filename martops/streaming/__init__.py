"""Structured Streaming jobs: continuous event loading and task-failure alerts."""

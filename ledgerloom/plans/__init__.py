"""Batch jobs. Each reads input tables, applies operators and writes output tables."""

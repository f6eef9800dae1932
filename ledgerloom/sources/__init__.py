"""Storage layer: input extracts, data lake tables and scratch space."""

"""Operators on DataFrames and targets: map, publish, merge, compare and profile."""

"""Warehouse table models, each defined as a function from input DataFrames to an output DataFrame."""

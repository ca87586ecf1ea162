"""Data profiling of the raw trips, used to define the cleaning rules."""

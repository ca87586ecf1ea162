"""Demand, market and fleet analytics."""

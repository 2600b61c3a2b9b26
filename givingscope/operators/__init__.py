"""Reusable DataFrame jobs of the donor analytics: each takes and returns DataFrames."""
